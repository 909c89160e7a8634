"""Fluency scores of documents by a stupid-backoff word-pair model of the whole corpus.

A word's score after its predecessor is the pair's share of all that follows the
predecessor. If no other document has the pair, it is 0.4 times the word's share of the
corpus.

Documents fall into blocks by a hash. Each block sends its distinct word pairs and words
with their counts to the partitions of one count table, by ranges of their hashes, and gets
the corpus-wide totals back in the order of what it sent, so no hash travels twice. With
these its documents are scored. What moves are distinct pairs of blocks, and a task holds
one block.

Words are those of ``strata.llm.shingles``, known by a 64-bit hash, and so are pairs.
Documents with the same id are scored as one text; one without words has a NULL score.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from strata.llm.shingles import mix, text_blocks, word_hashes

BACKOFF = 0.4

#: Words of a block of documents, which is scored by one call.
BLOCK_WORDS = 1 << 21
#: Partitions of the count table per block, and at most.
PARTITIONS_PER_BLOCK = 4
MOST_PARTITIONS = 10_000


def _words(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word's pair with its predecessor, the word, and the number of words of each text.

    The first word of a text follows 0.
    """
    pairs, words, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in texts.to_batches():
        for _, data, bounds in text_blocks(batch.column("text")):
            found, ends = word_hashes(data, bounds)
            before = np.roll(found, 1)
            before[ends[:-1][np.diff(ends) > 0]] = 0
            pairs.append(mix(mix(before) + found))
            words.append(found)
            lengths.append(np.diff(ends))
    return np.concatenate(pairs), np.concatenate(words), np.concatenate(lengths)


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers as all their lowest bytes, all their second ones and so on.

    The upper bytes of small numbers are then long runs of zeros, which compress to nothing.
    """
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def _counter(partitions: int) -> Callable[[pa.Table], pa.Table]:
    """The distinct pairs and words of a block, one row per partition of the count table.

    A pair has its occurrences and its texts; a word has its occurrences and those that
    another word follows. Hashes ascend, and each is given by its distance to the one before.
    """

    def count(texts: pa.Table) -> pa.Table:
        pairs, words, lengths = _words(texts)
        text = np.repeat(np.arange(len(lengths)), lengths)
        rows = []
        for is_word, keys in ((False, pairs), (True, words)):
            # The order is stable, so equal keys stay in the order of texts.
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            first = np.append(True, np.diff(keys) != 0)[: len(keys)]
            if is_word:
                marked = np.append(np.diff(text) == 0, False)[order]
            else:
                marked = first | np.append(True, np.diff(text[order]) != 0)[: len(keys)]
            new = np.flatnonzero(first)
            times = np.diff(new, append=len(keys))
            held = np.add.reduceat(marked.astype(np.int64), new) if len(new) else times
            keys = keys[new]
            part = ((keys >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)).astype(np.int64)
            starts = np.flatnonzero(np.append(True, np.diff(part) != 0)[: len(part)])
            for start, end in zip(starts, np.append(starts[1:], len(part)), strict=True):
                steps = np.diff(keys[start:end], prepend=np.uint64(0)).view(np.int64)
                rows.append((part[start], is_word, _packed(steps), _packed(times[start:end]), _packed(held[start:end])))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = [pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()]
        block = pa.array([texts.column("block")[0].as_py()] * len(rows), pa.int64())
        return pa.table(
            [block, *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
            ["block", "part", "is_word", "keys", "times", "held"],
        )

    return count


def _total(counts: pa.Table) -> pa.Table:
    """Each block's counts replaced by those of all blocks; pairs of a single text have none."""
    steps = [_unpacked(row).view(np.uint64) for row in counts.column("keys").to_pylist()]
    _, place = np.unique(np.concatenate([np.cumsum(s) for s in steps]), return_inverse=True)
    times, held = (
        np.bincount(place, np.concatenate([_unpacked(row) for row in counts.column(c).to_pylist()])).astype(np.int64)
        for c in ("times", "held")
    )
    if not counts.column("is_word")[0].as_py():
        times, held = np.where(held > 1, times, 0), np.zeros_like(held)
    rows = np.split(place, np.cumsum([len(s) for s in steps])[:-1])
    return counts.select(["block", "part", "is_word"]).append_column(
        "times", pa.array([_packed(times[row]) for row in rows], pa.binary())
    ).append_column("held", pa.array([_packed(held[row]) for row in rows], pa.binary()))


def _scorer(size: int, filled: int, kind: pa.DataType) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Words and summed score of each text of a block, given its counts in a corpus of ``size`` words.

    ``filled`` texts of the corpus have words.
    """

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        pairs, words, lengths = _words(texts)
        sums = np.zeros(len(lengths))
        if len(pairs):
            counts = counts.sort_by([("is_word", "ascending"), ("part", "ascending")])
            of_words = counts.column("is_word").to_numpy()

            def totals(column: str, is_word: bool) -> np.ndarray:
                rows = counts.column(column).filter(pa.array(of_words == is_word)).to_pylist()
                return np.concatenate([_unpacked(row) for row in rows])

            shared = totals("times", False)[np.unique(pairs, return_inverse=True)[1]]
            place = np.unique(words, return_inverse=True)[1]
            seen = totals("times", True)[place]
            follow = np.roll(totals("held", True)[place], 1)
            follow[(np.cumsum(lengths) - lengths)[lengths > 0]] = filled
            share = np.where(shared > 0, shared / np.maximum(follow, 1), BACKOFF * seen / size)
            sums = np.bincount(np.repeat(np.arange(len(lengths)), lengths), np.log10(share), len(lengths))
        return pa.table({"id": texts.column("id").cast(kind), "n_words": lengths, "sum": sums})

    return score


def score_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, n_words, score) per document id; score is the mean log10 per word."""
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    size, filled = texts.agg(F.coalesce(F.sum(words), F.lit(0)), F.count_if(words > 0)).first()
    blocks = size // BLOCK_WORDS + 1
    partitions = min(PARTITIONS_PER_BLOCK * blocks, MOST_PARTITIONS)
    placed = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    placed = placed.repartition(min(blocks, MOST_PARTITIONS), "block")
    counts = placed.groupBy("block").applyInArrow(
        _counter(partitions), "block long, part long, is_word boolean, keys binary, times binary, held binary"
    )
    found = (
        counts.repartition(partitions, "part")
        .groupBy("part", "is_word")
        .applyInArrow(_total, "block long, part long, is_word boolean, times binary, held binary")
    )
    scored = placed.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        _scorer(size, filled, to_arrow_type(kind)), f"id {kind.simpleString()}, n_words long, sum double"
    )
    return (
        scored.groupBy("id")
        .agg(F.sum("n_words").alias("n_words"), F.sum("sum").alias("sum"))
        .select(F.col("id").alias(id_column), "n_words", F.try_divide("sum", "n_words").alias("score"))
    )
