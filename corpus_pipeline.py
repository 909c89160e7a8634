"""Cleans a corpus of documents for language-model training and encodes what is left.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written and read
again as the next stage's docs. All stages but the last return the columns of documents:

language   documents without a recognisable language go; a missing label is filled in
lines      lines that repeat across the corpus stay only in their first place, and
           documents that consist of such repeats go
copies     one document of each group of near copies stays
benchmark  documents that hold benchmark items go
encode     the texts' token ids
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_bpe import encode_documents
from strata.llm.decontamination import leaked_items
from strata.llm.language_id import UNKNOWN, identify_languages
from strata.llm.line_dedup import LEAST_LENGTH, remove_repeated_lines
from strata.llm.minmax_dedup import near_duplicates
from strata.llm.queries import training_rows, vocabulary_file
from strata.llm.tables import new_folder, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text has no language."""
    found = identify_languages(docs, training_rows(docs), returned=docs.columns)
    return found.filter(F.col("lang_pred") != UNKNOWN).select(
        *[F.coalesce("lang", "lang_pred").alias("lang") if c == "lang" else c for c in docs.columns]
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop repeated lines, and documents of which hardly a line is left."""
    cleaned = remove_repeated_lines(docs)
    left = F.length(F.trim("text"))
    return cleaned.filter((F.col("n_removed") == 0) | (left >= LEAST_LENGTH)).select(
        *[F.length("text").cast(kind).alias(c) if c == "n_chars" else c for c, kind in docs.dtypes]
    )


def keep_one_of_each_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop near copies of a document with a smaller id, and repeated rows."""
    copies = near_duplicates(docs).filter("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    leaks = leaked_items(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    ids = F.filter(F.split("ids", ","), lambda i: i != "").cast("array<int>")
    return encode_documents(docs, vocabulary_file()).select("doc_id", "n_tokens", ids.alias("ids"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("copies", keep_one_of_each_copy),
    ("benchmark", drop_benchmark_leaks),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``; returns the encoded documents."""
    docs = read_table(spark, folder, "documents")
    path = new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
