"""Which filter removes what: an audit of document filters over a sparse term matrix.

The words of all documents are numbered by one dictionary. Documents are held in shards,
each a sparse matrix in compressed rows: ``bounds`` says where a document's entries start
and end, ``terms`` and ``counts`` hold its word numbers and how often each occurs. A
document's length is the sum of its row, its number of distinct words the count of its
entries, and both come from the shard without looking at the text again.

The audit applies the filters in every order. The outcome of any order depends only on the
set of filters that a document fails, so documents are first counted by that set and only
the few counts are run through the orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import new_folder, settled
from strata.operators.keys import with_surrogate_key

#: Bytes of text in one shard (a longer text is a shard of its own).
SHARD_BYTES = 8 << 20

#: The audited filters by letter; ``failures`` states when a document fails each.
FILTERS = "ABCDE"


def _shards(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a text column that hold about ``SHARD_BYTES`` each, with their first row."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + SHARD_BYTES, "right")))
        yield first, texts[first:last]
        first = last


def _compressed_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Bounds, columns and counts of a shard, and the word that each column stands for."""
    split = pc.ascii_split_whitespace(texts)
    owner = pc.list_parent_indices(split).to_numpy()
    words = split.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(filled).dictionary_encode()
    owner = owner[filled.to_numpy(zero_copy_only=False)]
    width = max(1, len(coded.dictionary))
    entries, counts = np.unique(owner * width + coded.indices.to_numpy().astype(np.int64), return_counts=True)
    bounds = np.searchsorted(entries, np.arange(len(texts) + 1) * width)
    return bounds, entries % width, counts, coded.dictionary


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards of (attributes, text) rows with columns numbered within the shard."""
    for batch in batches:
        texts = batch.column("text").cast(pa.large_string())
        attributes = batch.column("attributes")
        for first, part in _shards(texts):
            bounds, columns, counts, words = _compressed_rows(part)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([attributes[first : first + len(part)]], pa.list_(attributes.type)),
                    pa.array([bounds.astype(np.int32)], pa.list_(pa.int32())),
                    pa.array([columns.astype(np.int32)], pa.list_(pa.int32())),
                    pa.array([counts.astype(np.int32)], pa.list_(pa.int32())),
                    pa.array([words.cast(pa.string())], pa.list_(pa.string())),
                ],
                ["documents", "bounds", "columns", "counts", "words"],
            )


def term_matrix(documents: DataFrame, text: Column, attributes: Column) -> tuple[DataFrame, DataFrame]:
    """The sparse term matrix of a corpus and its dictionary.

    Returns the shards (documents, bounds, terms, counts) and the dictionary (term, word),
    with terms numbered from 1 in the order of the words. ``documents`` holds the struct
    ``attributes`` of each row in the shard. Words are runs without white space, compared
    exactly; a NULL text has none. Each shard sends every word once to the dictionary, so
    a frequent word costs no more than a rare one.
    """
    spark = documents.sparkSession
    rows = documents.select(attributes.alias("attributes"), F.coalesce(text, F.lit("")).alias("text"))
    kind = rows.schema["attributes"].dataType.simpleString()
    counted = rows.mapInArrow(
        _count_words,
        f"documents array<{kind}>, bounds array<int>, columns array<int>, counts array<int>, words array<string>",
    )
    path = new_folder(spark, "terms")
    counted.withColumn("shard", F.expr("uuid()")).write.parquet(path)
    shards = spark.read.parquet(path)
    words = shards.select("shard", F.posexplode("words").alias("column", "word"))
    dictionary = settled(with_surrogate_key(words.select("word").distinct(), "term", [F.col("word")]))
    numbers = F.transform(F.sort_array(F.collect_list(F.struct("column", "term"))), lambda pair: pair["term"])
    numbered = words.join(dictionary, "word").groupBy("shard").agg(numbers.alias("numbers"))
    matrix = shards.drop("words").join(numbered, "shard", "left").select(
        "documents", "bounds", F.transform("columns", lambda c: F.get("numbers", c)).alias("terms"), "counts"
    )
    return matrix, dictionary


def row_statistics(matrix: DataFrame) -> DataFrame:
    """One row per document: its attributes, n_words (row sum) and n_distinct (entries)."""
    kind = matrix.schema["documents"].dataType.elementType

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                documents, bounds, counts = (batch.column(c)[i].values for c in ("documents", "bounds", "counts"))
                bounds = bounds.to_numpy().astype(np.int64)
                total = np.concatenate([[0], np.cumsum(counts.to_numpy(), dtype=np.int64)])
                yield pa.RecordBatch.from_arrays(
                    [documents, pa.array(total[bounds[1:]] - total[bounds[:-1]]), pa.array(np.diff(bounds))],
                    ["document", "n_words", "n_distinct"],
                )

    return matrix.select("documents", "bounds", "counts").mapInArrow(
        summed, f"document {kind.simpleString()}, n_words long, n_distinct long"
    )


def failed_filters(documents: DataFrame) -> DataFrame:
    """One row (doc_id, source, failed) per document; bit i of failed is filter i.

    A  fewer than 50 words
    B  fewer than 65 distinct words in a hundred
    C  more than 5 capital letters (A-Z) in a hundred characters
    D  any of the characters # $ % & * |
    E  the same text as a document with a smaller doc_id

    A NULL text counts as empty. Rows that share a doc_id are no copies of each other, and a
    row without one is neither a copy nor an original.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    attributes = F.struct(
        "doc_id",
        "source",
        F.unhex(F.sha2(text, 256)).alias("digest"),
        (100 * capitals.cast("long") > 5 * F.length(text)).alias("c"),
        text.rlike("[#$%&*|]").alias("d"),
    )
    matrix, _ = term_matrix(documents, F.col("text"), attributes)
    rows = settled(row_statistics(matrix).select("document.*", "n_words", "n_distinct"))
    # The originals are joined by their own ids, so a text with many copies is no hot key.
    originals = (
        rows.filter("doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("original", F.lit(True))
    )
    repeated = F.col("doc_id").isNotNull() & F.col("original").isNull()
    tests = [F.col("n_words") < 50, 100 * F.col("n_distinct") < 65 * F.col("n_words"), F.col("c"), F.col("d"), repeated]
    bits = [F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests)]
    return rows.join(originals, ["doc_id", "digest"], "left").select(
        "doc_id", "source", reduce(Column.__add__, bits).alias("failed")
    )


def _all_orders() -> Column:
    """Every step of every order: the order, the step, its filter's bit and the earlier ones."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        letters = "".join(FILTERS[i] for i in order)
        for step, i in enumerate(order):
            steps.append((letters, step + 1, 1 << i, sum(1 << j for j in order[:step])))
    columns = zip(*steps, strict=True)
    names = ("filter_order", "step", "own", "earlier")
    arrays = [F.lit(list(values)).alias(name) for name, values in zip(names, columns, strict=True)]
    return F.arrays_zip(*arrays)


def filter_interactions(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, per source.

    ``failed`` is the result of ``failed_filters``; ``labels`` marks documents of known
    quality (doc_id, quality, toxic). A document that several label rows call good or toxic
    counts once; one without a label is neither. Rows without a source form the part ''.

    kept, removed and redundant (failing, but removed earlier) count documents after, in
    and before the step; unique_fails counts those that fail this filter alone; good_lost
    and toxic_lost the labelled ones among the removed. shapley is the filter's removals
    over all orders.
    """
    known = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    groups = (
        failed.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.col("failed").alias("mask"))
        .join(known, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )
    steps = groups.withColumn("s", F.explode(_all_orders())).select("*", "s.*")
    fails = F.col("mask").bitwiseAND(F.col("own")) != 0
    gone = F.col("mask").bitwiseAND(F.col("earlier")) != 0

    def total(condition: Column, count: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    audit = steps.groupBy("part", "filter_order", "step", "own").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("mask") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    shares = audit.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return audit.join(shares, ["part", "own"]).drop("own")
