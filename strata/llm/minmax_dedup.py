"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct five-word shingles (``strata.llm.shingles`` says
what a word is). Every permutation of the hash space contributes both its smallest and
its largest value over the set, so 64 permutations give a signature of 128 values. Four
values at a time form 32 band keys; two documents with a similarity of 0.75 share no
key with a probability of about 5 in a million. Documents with a common key are
compared on their full shingle sets, which decides alone whether they are linked.

Documents with equal sets are one item from the start, and ``components_from_keys``
avoids comparing all pairs of a large group of copies. Many documents that share one long
passage meet in bands as well without being similar enough. So those that are left after
the first comparisons meet again by their rarest shingles: similar sets share one among the
rarest quarter of each, and a common passage is seldom among them.

NULL, empty and blank texts have no shingles and are linked with nothing. Rows sharing
a document id count as one document that has the links of each of its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.grouping import components_from_keys
from strata.llm.shingles import mix, shingle_hashes, text_blocks, word_hashes
from strata.llm.tables import settled

SHINGLE_WORDS = 5
#: Least similarity of linked documents, in hundredths.
SIMILARITY = 75
PERMUTATIONS = 64
BAND_VALUES = 4


def _permutations(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    turn = mix(np.arange(seed, seed + 2 * count, dtype=np.uint64)).astype(np.uint32)
    return turn[:count, None], turn[count:, None] | np.uint32(1)


_BANDED = _permutations(PERMUTATIONS, 1)
#: Shingles hashed at a time, so that all permutations of a block stay in the cache.
_BLOCK = 1024

_SIGNED = "id long, n_shingles long, set_low long, set_high long, bands array<long>"
_SIGNED_ARROW = pa.schema([
    ("id", pa.int64()),
    ("n_shingles", pa.int64()),
    ("set_low", pa.int64()),
    ("set_high", pa.int64()),
    ("bands", pa.list_(pa.int64())),
])


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest and the largest value of a non-empty set under every permutation."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    flip, factor = _BANDED
    low = np.full(len(flip), 0xFFFFFFFF, np.uint32)
    high = np.zeros(len(flip), np.uint32)
    for first in range(0, len(values), _BLOCK):
        turned = (values[None, first : first + _BLOCK] ^ flip) * factor
        turned ^= turned >> np.uint32(15)
        turned *= np.uint32(0x2C1B3C6D)
        np.minimum(low, turned.min(axis=1), out=low)
        np.maximum(high, turned.max(axis=1), out=high)
    return np.concatenate([low, high])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, bounds in text_blocks(texts):
        runs, ends = shingle_hashes(*word_hashes(data, bounds), SHINGLE_WORDS)
        for i in range(len(ends) - 1):
            yield np.unique(runs[ends[i] : ends[i + 1]])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.num_rows
        sizes, low, high = (np.zeros(rows, np.int64) for _ in range(3))
        signatures = np.zeros((rows, 2 * PERMUTATIONS), np.uint32)
        for i, shingles in enumerate(shingle_sets(batch.column("text"))):
            sizes[i] = len(shingles)
            if len(shingles):
                low[i] = shingles.sum(dtype=np.uint64).view(np.int64)
                high[i] = mix(shingles).sum(dtype=np.uint64).view(np.int64)
                signatures[i] = min_max_signature(shingles)
        n_bands = 2 * PERMUTATIONS // BAND_VALUES
        # Both ends of a permutation go to different bands, since they are alike in small sets.
        signatures[:, PERMUTATIONS:] = np.roll(signatures[:, PERMUTATIONS:], n_bands // 2, axis=1)
        parts = signatures.reshape(rows, BAND_VALUES, n_bands).astype(np.uint64)
        bands = np.broadcast_to(np.arange(n_bands, dtype=np.uint64), (rows, n_bands))
        for k in range(BAND_VALUES):
            bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + parts[:, k])
        counts = np.where(sizes > 0, n_bands, 0)
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array(sizes),
                pa.array(low),
                pa.array(high),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands[sizes > 0].view(np.int64).ravel())),
            ],
            schema=_SIGNED_ARROW,
        )


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = np.zeros(batch.num_rows, bool)
        pairs = zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b")), strict=True)
        for i, (one, other) in enumerate(pairs):
            common = len(np.intersect1d(one, other, assume_unique=True))
            kept[i] = common > 0 and 100 * common >= SIMILARITY * (len(one) + len(other) - common)
        yield batch.select(["a", "b"]).filter(pa.array(kept))


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, shingles in enumerate(shingle_sets(batch.column("text"))):
            ids = batch.column("id").take(pa.array(np.full(len(shingles), i)))
            low = np.full(len(shingles), shingles.sum(dtype=np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), ids, pa.array(low)], ["shingle", "id", "set_low"])


def _by_rare_shingles(texts: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` (id, component, set_low, n_shingles) with keys from their rarest shingles.

    All shingles are put in one order, the rarest among ``texts`` first. Two sets with at
    least three quarters in common share one of the first quarter plus one of either set.
    Shingles that the same texts have, such as those of a passage, make one key. ``rest``
    is how many of a set's shingles come no earlier than the key's and are not its own.
    """
    text = F.xxhash64("id", "set_low").alias("set")
    listed = texts.mapInArrow(_list_shingles, "shingle long, id long, set_low long").select("shingle", text)
    holders = (
        listed.groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("texts"), F.bit_xor(F.xxhash64("set")).alias("holders"))
        .filter("texts > 1")
    )
    passages = listed.join(holders, "shingle").groupBy("set", "texts", "holders").agg(F.count(F.lit(1)).alias("size"))
    rarest_last = Window.partitionBy("set").orderBy(F.desc("texts"), F.desc("holders"))
    placed = passages.withColumn("rest", F.sum("size").over(rarest_last))
    return (
        placed.join(members.withColumn("set", text), "set")
        .filter(100 * F.col("rest") >= SIMILARITY * F.col("n_shingles"))
        .select(F.xxhash64("texts", "holders").alias("key"), "id", "component", "n_shingles", "rest")
    )


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, n_shingles, component_id and kept.

    component_id is the smallest id reachable over links of at least 0.75 similarity,
    the document itself included; kept marks the one document of each group that has
    this id. Rows with a NULL id are returned with a NULL component and kept.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = settled(texts.mapInArrow(_sign, _SIGNED))
    filled = signed.filter("n_shingles > 0 AND id IS NOT NULL")
    same_set = ["set_low", "set_high", "n_shingles"]
    items = filled.groupBy(*same_set).agg(
        F.min("id").alias("item"),
        F.first("bands").alias("bands"),
    )

    repeated = not filled.groupBy("id").count().filter("count > 1").isEmpty()
    named = texts.filter("id IS NOT NULL").dropDuplicates(["id", "text"]) if repeated else texts

    def narrowed(opened: DataFrame) -> DataFrame:
        members = opened.select("id", "component").distinct()
        sets = filled.select("id", "set_low", "n_shingles").distinct()
        return _by_rare_shingles(named.join(members, "id", "left_semi"), members.join(sets, "id"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        a = named.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
        b = named.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
        return pairs.join(a, "a").join(b, "b").mapInArrow(_confirm, "a long, b long").distinct()

    keys = items.select(F.explode("bands").alias("key"), F.col("item").alias("id"))
    found = components_from_keys(keys, confirmed, narrowed, _may_be_linked)
    placed = items.join(found.withColumnRenamed("id", "item"), "item", "left").select(
        *same_set, F.coalesce("component", "item").alias("component")
    )
    members = filled.select("id", *same_set).join(placed, same_set).select("id", "component")
    if repeated:
        members = connected_components(members, "id", "component")
    moved = members.filter("id <> component")
    result = signed.select("id", "n_shingles").join(moved, "id", "left")
    component = F.coalesce("component", "id")
    return result.select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def _may_be_linked(a: str, b: str) -> Column:
    """Whether what two sets have from their first common key on suffices for a link."""
    total = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    common = F.least(f"{a}.rest", f"{b}.rest")
    return 100 * common >= SIMILARITY * (total - common)
