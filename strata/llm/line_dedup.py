"""Removal of lines that repeat across a corpus, up to two edits.

Two lines of at least 40 characters count as the same if two insertions, deletions or
replacements of characters turn one into the other. If the shorter one has 20 to 39
characters, one edit is allowed, and lines below that must be equal. Blank lines of fewer
than 20 characters part paragraphs and stay. The search cuts the shorter line into one
segment more than there may be edits. They leave one of them whole, so it occurs in the
longer line, and only at a few places. Hashes of segments and of those substrings are joined, and what meets
is verified by a banded bit-parallel edit distance.

Of each group of such lines the first by document id and place stays, also within one
document. Rows with the same id and text count as one document. NULL texts stay NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.grouping import components_from_keys
from strata.llm.shingles import mix, span_hasher
from strata.llm.tables import settled

EDITS = 2
#: Characters from which on one edit is allowed, and from which on all are.
LEAST_LENGTH = 20
LEAST_EDITED = 40

#: Characters handled at a time, so that their hashes stay in the cache.
_BLOCK = 1 << 18

#: Characters that leave a line blank.
_BLANKS = [9, 11, 12, 13, 32, 0xA0, 0x3000]

_LINES = "doc long, id long, place int, line long, length int, letters long, neighbours long"
_KEYS = "key long, id long, own boolean"

#: Bits of the bitmap of shared keys: those of a block, which one call fills, and at most.
_BLOCK_BITS = 1 << 20
_MOST_BITS = 1 << 28


def probes(edits: int = EDITS) -> list[tuple[int, int, int]]:
    """(length difference, segment, shift) of every substring that a segment may equal.

    A line's own segments, at no difference and no shift, come first. At most as many
    edits as there are segments on either side can have moved a whole segment.
    """
    found = [
        (shorter, segment, shift)
        for shorter in range(edits + 1)
        for segment in range(edits + 1)
        for shift in range(
            max(-segment, shorter - (edits - segment)), min(segment, shorter + edits - segment) + 1
        )
    ]
    return sorted(found, key=lambda p: (p[0] != 0 or p[2] != 0, p))


def line_keys(spans: Callable[[np.ndarray, np.ndarray], np.ndarray], start: np.ndarray, end: np.ndarray, edits: int) -> np.ndarray:
    """One row of keys per line, given a hasher of spans and the lines' bounds.

    The first ``edits`` + 1 keys are those of own segments.
    """
    keys = []
    for shorter, segment, shift in probes(edits):
        length = end - start - shorter
        first = start + length * segment // (edits + 1) + shift
        last = start + length * (segment + 1) // (edits + 1) + shift
        first, last = np.clip(first, start, end), np.clip(last, start, end)
        keys.append(mix(spans(first, last) + (length * (edits + 1) + segment).astype(np.uint64)))
    return np.stack(keys, axis=1).view(np.int64)


def _blocks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts with about ``_BLOCK`` characters."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _BLOCK or i == len(texts) - 1:
            yield first, i + 1
            first, size = i + 1, 0


class _Lines(NamedTuple):
    """The lines of some texts: each one's row, place in its text and bounds in ``codes``."""

    codes: np.ndarray
    row: np.ndarray
    place: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _lines(batch: pa.RecordBatch) -> Iterator[_Lines]:
    texts = [text or "" for text in batch.column("text").to_pylist()]
    for first, last in _blocks(texts):
        codes = np.frombuffer("\n".join(texts[first:last]).encode("utf-32-le"), np.uint32)
        breaks = np.flatnonzero(codes == 10)
        counts = np.array([text.count("\n") + 1 for text in texts[first:last]])
        place = np.arange(len(breaks) + 1) - np.repeat(np.cumsum(counts) - counts, counts)
        start, end = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(codes)]])
        yield _Lines(codes, np.repeat(np.arange(first, last), counts), place, start, end)


def _symbols(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1))


def _odd(symbols: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Bit k tells whether symbols of class k occur an odd number of times in a span."""
    odd = np.zeros(len(symbols) + 1, np.uint64)
    np.bitwise_xor.accumulate(np.uint64(1) << (symbols & np.uint64(63)), out=odd[1:])
    return (odd[end] ^ odd[start]).view(np.int64)


def _list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that may be removed, with their hash, length, letters and neighbouring letters."""
    for batch in batches:
        for codes, row, place, start, end in _lines(batch):
            filled = np.concatenate([[0], np.cumsum(~np.isin(codes, _BLANKS))])
            chosen = np.flatnonzero((filled[end] > filled[start]) | (end - start >= LEAST_LENGTH))
            start, end, rows = start[chosen], end[chosen], pa.array(row[chosen])
            symbols = _symbols(codes)
            neighbours = mix(symbols[:-1] * np.uint64(3) + symbols[1:])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(rows),
                    batch.column("id").take(rows),
                    pa.array(place[chosen], pa.int32()),
                    pa.array(span_hasher(symbols)(start, end).view(np.int64)),
                    pa.array(end - start, pa.int32()),
                    pa.array(_odd(symbols, start, end)),
                    pa.array(_odd(neighbours, start, np.maximum(end - 1, start))),
                ],
                ["doc", "id", "place", "line", "length", "letters", "neighbours"],
            )


def _held(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where the hashes are whose bit is set."""
    slot = hashes & (8 * len(bitmap) - 1)
    return np.flatnonzero(bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)


def _line_reader(wanted: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (line, text) of the lines whose bit in ``wanted`` is set."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(wanted.value, np.uint8)
        for batch in batches:
            for codes, _, _, start, end in _lines(batch):
                lines = span_hasher(_symbols(codes))(start, end).view(np.int64)
                held = _held(bitmap, lines)
                texts = [codes[start[i] : end[i]].tobytes().decode("utf-32-le") for i in held]
                yield pa.RecordBatch.from_arrays([pa.array(lines[held]), pa.array(texts, pa.string())], ["line", "text"])

    return read


def _key_lister(wanted: Broadcast | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (key, id, own) of all lines that allow edits, or those whose bit in ``wanted`` is set.

    A line of ``LEAST_EDITED`` characters has the keys of both limits: it may be one edit
    from a shorter one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = None if wanted is None else np.frombuffer(wanted.value, np.uint8)
        for batch in batches:
            for codes, _, _, start, end in _lines(batch):
                spans, length = span_hasher(_symbols(codes)), end - start
                for edits, chosen in (
                    (EDITS, length >= LEAST_EDITED),
                    (1, (length >= LEAST_LENGTH) & (length <= LEAST_EDITED)),
                ):
                    keys = line_keys(spans, start[chosen], end[chosen], edits)
                    ids = np.repeat(spans(start[chosen], end[chosen]).view(np.int64), keys.shape[1])
                    own = np.tile(np.arange(keys.shape[1]) <= edits, len(keys))
                    keys = keys.ravel()
                    if bitmap is not None:
                        held = _held(bitmap, keys)
                        keys, ids, own = keys[held], ids[held], own[held]
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids), pa.array(own)], ["key", "id", "own"])

    return cut


def _pack(slots: pa.Table) -> pa.Table:
    """The bitmap of one block of slots."""
    bits = np.zeros(_BLOCK_BITS, np.uint8)
    bits[slots.column("slot").to_numpy() % _BLOCK_BITS] = 1
    return pa.table({"block": slots.column("block")[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})


def _marked(hashes: DataFrame, column: str) -> Broadcast:
    """A bitmap of limited size with the bit of every hash set, and of few others."""
    bits, enough = _BLOCK_BITS, min(16 * hashes.count(), _MOST_BITS)
    while bits < enough:
        bits *= 2
    slots = hashes.select(F.col(column).bitwiseAND(F.lit(bits - 1)).alias("slot")).distinct()
    blocks = (
        slots.withColumn("block", F.shiftright("slot", _BLOCK_BITS.bit_length() - 1))
        .groupBy("block")
        .applyInArrow(_pack, "block long, bits binary")
        .collect()
    )
    bitmap = bytearray(bits // 8)
    for block, packed in blocks:
        bitmap[block * len(packed) : (block + 1) * len(packed)] = packed
    return hashes.sparkSession.sparkContext.broadcast(bytes(bitmap))


def _shared_keys(texts: DataFrame) -> DataFrame:
    """Distinct rows (key, id, own) with all keys that two different lines have, and a few more.

    Most keys belong to one line. So the first pass only finds which ones do not, and
    marks them in a bitmap of limited size. The second pass sends the lines of marked keys.
    """
    shared = settled(
        texts.mapInArrow(_key_lister(), _KEYS)
        .groupBy("key")
        .agg(F.min("id").alias("least"), F.max("id").alias("most"))
        .filter("least < most")
        .select("key")
    )
    marked = _marked(shared, "key")
    return texts.mapInArrow(_key_lister(marked), _KEYS).groupBy("key", "id").agg(F.max("own").alias("own"))


def _common_start(a: str, b: str) -> int:
    """Length of the longest common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within_edits(a: str, b: str, edits: int = EDITS) -> bool:
    """Whether at most ``edits`` edits turn ``a`` into ``b``.

    Bit d of ``reached[e]`` says that the part of ``a`` read so far becomes, with e
    edits, the part of ``b`` that is d - edits characters longer.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    same = _common_start(a, b)
    a, b = a[same:], b[same:]
    same = _common_start(a[::-1], b[::-1])
    a, b = a[: len(a) - same], b[: len(b) - same]
    places: dict[str, int] = {}
    for j, letter in enumerate(b):
        places[letter] = places.get(letter, 0) | 1 << (j + edits)
    band = (1 << (2 * edits + 1)) - 1
    reached = [((2 << e) - 1) << edits & band for e in range(edits + 1)]
    for i, letter in enumerate(a):
        equal = places.get(letter, 0) >> i
        before, after = 0, 0
        for e in range(edits + 1):
            now = reached[e]
            after = ((now & equal) | before | before >> 1 | after << 1) & band
            before, reached[e] = now, after
        if not after:
            return False
    return bool(reached[edits] >> (edits + len(b) - len(a)) & 1)


def _allowed(a: str, b: str) -> int:
    return EDITS if min(len(a), len(b)) >= LEAST_EDITED else 1


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist(), strict=True)
        yield batch.select(["a", "b"]).filter(pa.array([within_edits(a, b, _allowed(a, b)) for a, b in texts], pa.bool_()))


def _may_be_same(a: str, b: str) -> Column:
    """One line's own segment met the other, and their lengths and letters allow it."""
    edits = F.when(F.least(f"{a}.length", f"{b}.length") >= LEAST_EDITED, EDITS).otherwise(1)
    near = F.abs(F.col(f"{a}.length") - F.col(f"{b}.length")) <= edits
    # An edit changes how often two characters occur at most.
    letters = F.bit_count(F.col(f"{a}.letters").bitwiseXOR(F.col(f"{b}.letters"))) <= 2 * edits
    # A replaced character takes two pairs of neighbours away and adds two.
    letters &= F.bit_count(F.col(f"{a}.neighbours").bitwiseXOR(F.col(f"{b}.neighbours"))) <= 4 * edits
    return near & letters & (F.col(f"{a}.own") | F.col(f"{b}.own"))


def remove_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with the text that is left, and the columns n_lines and n_removed.

    Columns of these two names are replaced.
    """
    doc = F.xxhash64(id_column, text_column)
    texts = documents.select(
        doc.alias("doc"), F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    places = texts.mapInArrow(_list_lines, _LINES)
    distinct = settled(
        places.groupBy("line").agg(
            F.min(F.struct("id", "doc", "place")).alias("owner"),
            F.count(F.lit(1)).alias("copies"),
            F.first("length").alias("length"),
            F.first("letters").alias("letters"),
            F.first("neighbours").alias("neighbours"),
        )
    )
    details = distinct.select(F.col("line").alias("id"), "length", "letters", "neighbours")

    def verified(pairs: DataFrame) -> DataFrame:
        ends = settled(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct())
        found = texts.mapInArrow(_line_reader(_marked(ends, "line")), "line long, text string")
        found = settled(found.dropDuplicates(["line"]).join(ends, "line", "left_semi"))
        a = found.select(F.col("line").alias("a"), F.col("text").alias("text_a"))
        b = found.select(F.col("line").alias("b"), F.col("text").alias("text_b"))
        return pairs.join(a, "a").join(b, "b").mapInArrow(_verify, "a long, b long")

    groups = components_from_keys(_shared_keys(texts), verified, lambda opened: opened.join(details, "id"), _may_be_same, F.max("own"))
    groups = groups.withColumnRenamed("id", "line")
    grouped = distinct.select("line", "owner", "copies").join(groups, "line", "left")
    owners = grouped.filter("component IS NOT NULL").groupBy("component").agg(F.min("owner").alias("first"))
    repeated = (
        grouped.join(owners, "component", "left")
        .filter("copies > 1 OR first IS NOT NULL")
        .select("line", F.coalesce("first", "owner").alias("first"))
    )
    removed = (
        places.select("doc", "place", "line")
        .join(repeated, "line")
        .filter((F.col("doc") != F.col("first.doc")) | (F.col("place") != F.col("first.place")))
        .groupBy("doc")
        .agg(F.collect_set("place").alias("removed"))
    )
    held = documents.select(F.struct("*").alias("row"), doc.alias("key"))
    marked = held.join(removed, F.col("key") == removed["doc"], "left").select(
        "row",
        F.split(F.col("row")[text_column], "\n", -1).alias("lines"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    left = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    text = F.when(F.size("removed") > 0, left).otherwise(F.col("row")[text_column]).alias(text_column)
    return marked.select(
        *[text if c == text_column else F.col("row")[c].alias(c) for c in documents.columns if c not in ("n_lines", "n_removed")],
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.size("removed").cast("long").alias("n_removed"),
    )
