"""Byte-level BPE encoding and decoding of whole texts, long ones in overlapping chunks.

A text is first split into pre-tokens by the vocabulary's pattern, then each pre-token is
encoded on its own. Splitting is what makes a long text serial, so texts beyond a chunk
are split in parallel: neighbouring chunks overlap, and from the first boundary that both
see in the overlap on they agree, because the pattern looks only ahead. That boundary is
the seam, and each chunk encodes the pre-tokens between its two seams. A text of which
two neighbours share no boundary, such as one endless word, is split as a whole.

Decoding concatenates the bytes of the ids. NULL is encoded as the empty text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.wordpiece_counts import read_pieces

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and how far it reads into the next one.
CHUNK = 32_768
OVERLAP = 2_048
#: Pre-tokens whose ids a task remembers; the memory starts afresh beyond it.
REMEMBERED = 400_000


class ByteEncoder:
    """Encodes pre-tokens by ranks, and decodes ids."""

    def __init__(self, pieces: list[bytes], pattern: str = PATTERN):
        self.pieces = pieces
        self.split = regex.compile(pattern).findall
        self.bounds = regex.compile(pattern).finditer
        ranks = {piece: rank for rank, piece in enumerate(pieces)}
        self._encode = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._known: dict[str, str] = {}

    def encode(self, text: str) -> str:
        """The decimal ids of a text that starts and ends at pre-token boundaries."""
        known, found = self._known, []
        if len(known) > REMEMBERED:
            known.clear()
        for part in self.split(text):
            ids = known.get(part)
            if ids is None:
                ids = ",".join(map(str, self._encode(part)))
                if len(part) < 64:
                    known[part] = ids
            found.append(ids)
        return ",".join(found)

    def decode(self, ids: str) -> bytes:
        """The bytes that comma-joined decimal ids stand for."""
        return b"".join([self.pieces[int(i)] for i in ids.split(",")]) if ids else b""


def _split_chunks(encoder, chunk: int, overlap: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Boundaries that each chunk sees in the overlaps with its neighbours."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder()
        for batch in batches:
            heads, tails = [], []
            for text in batch.column("text").to_pylist():
                ends = [m.end() for m in own.bounds(text)]
                heads.append([e for e in ends if e <= overlap])
                # What touches the chunk's end may go on behind it.
                tails.append([e - chunk for e in ends[:-2] if e > chunk])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(heads, pa.list_(pa.int32())), pa.array(tails, pa.list_(pa.int32()))],
                [*batch.schema.names, "heads", "tails"],
            )

    return split


def _encode_parts(encoder) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder()
        for batch in batches:
            ids = [own.encode(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["row", "part", "id"]).columns, pa.array(ids, pa.string())], ["row", "part", "id", "ids"]
            )

    return encode


def _encode_whole(encoder) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder()
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                yield _digests(own, part.column("id"), [own.encode(t or "") for t in part.column("text").to_pylist()])

    return encode


def _join_parts(encoder) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder()
        for batch in batches:
            yield _digests(own, batch.column("id"), batch.column("ids").to_pylist())

    return join


def _digests(encoder: ByteEncoder, keys: pa.Array, encoded: list[str]) -> pa.RecordBatch:
    decoded = [encoder.decode(ids) for ids in encoded]
    return pa.RecordBatch.from_arrays(
        [
            keys,
            pa.array([ids.count(",") + 1 if ids else 0 for ids in encoded], pa.int64()),
            pa.array(encoded, pa.string()),
            pa.array(decoded, pa.binary()),
        ],
        ["id", "n_tokens", "ids", "decoded"],
    )


def encode_documents(
    documents: DataFrame,
    vocabulary: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk: int = CHUNK,
) -> DataFrame:
    """One row (id, n_tokens, ids, decoded) per document: decimal ids joined by commas, and
    the bytes that they decode to. ``vocabulary`` is a rank file's path."""
    pieces = documents.sparkSession.sparkContext.broadcast(read_pieces(vocabulary))
    overlap = min(OVERLAP, chunk // 2)

    def encoder() -> ByteEncoder:
        return ByteEncoder(pieces.value)

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = dict(texts.dtypes)["id"]
    result = f"id {kind}, n_tokens long, ids string, decoded binary"
    length = F.length("text")
    short = texts.filter(F.coalesce(length <= chunk + overlap, F.lit(True)))
    encoded = short.mapInArrow(_encode_whole(encoder), result)

    long = texts.filter(length > chunk + overlap).select(F.monotonically_increasing_id().alias("row"), "id", "text")
    last = F.ceil((length - overlap) / chunk).cast("int") - 1
    chunks = long.select("row", "id", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("part"), "text")
    chunks = chunks.withColumn("text", F.substring("text", F.col("part") * chunk + 1, F.lit(chunk + overlap)))
    in_order = Window.partitionBy("row").orderBy("part")
    all_parts = Window.partitionBy("row")
    seen = chunks.repartition("row", "part").mapInArrow(
        _split_chunks(encoder, chunk, overlap),
        f"row long, id {kind}, last int, part int, text string, heads array<int>, tails array<int>",
    )
    seam = F.array_min(F.array_intersect("tails", F.lead("heads").over(in_order)))
    seams = seen.withColumn("seam", seam)
    start = F.when(F.col("part") == 0, 0).otherwise(F.lag("seam").over(in_order))
    end = F.when(F.col("part") == F.col("last"), F.length("text")).otherwise(F.col("seam") + chunk)
    parts = seams.withColumns({"start": start, "end": end}).withColumn(
        "joined", F.min(F.col("start").isNotNull() & F.col("end").isNotNull()).over(all_parts)
    )
    # Without a seam the first chunk stands for the whole text, which is put together again.
    whole = (
        parts.filter(~F.col("joined"))
        .groupBy("row", "id")
        .agg(F.array_sort(F.collect_list(F.struct("part", "last", "text"))).alias("parts"))
        .select("id", F.array_join(F.transform("parts", _own_text(chunk)), "").alias("text"))
    )
    pieces_of_text = parts.filter("joined").select(
        "row", "part", "id", F.substring("text", F.col("start") + 1, F.col("end") - F.col("start")).alias("text")
    )
    ids = pieces_of_text.repartition("row", "part").mapInArrow(
        _encode_parts(encoder), f"row long, part int, id {kind}, ids string"
    )
    gathered = ids.groupBy("row", "id").agg(F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("parts"))
    joined = gathered.select("id", F.array_join("parts.ids", ",").alias("ids"))
    return (
        encoded.unionByName(joined.mapInArrow(_join_parts(encoder), result))
        .unionByName(whole.mapInArrow(_encode_whole(encoder), result))
        .withColumnRenamed("id", id_column)
    )


def _own_text(chunk: int) -> Callable[[Column], Column]:
    """A chunk's text without what the next chunk repeats."""
    return lambda p: F.when(p["part"] == p["last"], p["text"]).otherwise(F.substring(p["text"], F.lit(1), F.lit(chunk)))
