"""The corpus operators applied to whole tables: each function takes the session and the
folder of Parquet tables and returns one operator's full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.backoff_scores import score_documents
from strata.llm.byte_bpe import encode_documents
from strata.llm.decontamination import leaked_items
from strata.llm.language_id import identify_languages
from strata.llm.line_dedup import remove_repeated_lines
from strata.llm.line_quality import clean_lines
from strata.llm.minmax_dedup import near_duplicates
from strata.llm.personal_data import KINDS, find_personal_data, span_count, span_text
from strata.llm.tables import new_folder, read_table
from strata.llm.term_matrix import failed_filters, filter_interactions
from strata.llm.vector_graph import near_duplicate_vectors
from strata.llm.web_archive import read_archives, write_archives
from strata.llm.wordpiece_counts import count_tokens


def vocabulary_file() -> str:
    """The byte-level vocabulary for many languages in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"))


def held_out() -> Column:
    """Whether a document is kept from training: a third of them, by a checksum of the id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def training_rows(documents: DataFrame) -> DataFrame:
    """The documents that a language model may learn from."""
    return documents.filter(~held_out())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    found = identify_languages(documents, training_rows(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that point in nearly the same direction within one label."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_tokens(read_table(spark, folder, "documents"), vocabulary_file())


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    encoded = encode_documents(read_table(spark, folder, "documents"), vocabulary_file())
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers.

    Counts and the digest are those of the pattern matches; spans lists the learnt ones too.
    """
    found = find_personal_data(read_table(spark, folder, "documents"))
    counts = [span_count(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
        span_text(F.array_sort(F.concat("base", "learnt"))).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, as they are or with other numbers and names."""
    return leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back, without their payloads."""
    path = new_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def fluency_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean log probability per word of every document under the corpus' own word pairs."""
    return score_documents(read_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that an earlier place in the corpus has."""
    cleaned = remove_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in every order, per source."""
    audit = filter_interactions(
        failed_filters(read_table(spark, folder, "documents")), read_table(spark, folder, "labels")
    )
    return audit.select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def line_cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether enough prose is left after cleaning its lines."""
    return clean_lines(read_table(spark, folder, "documents")).drop("text")
