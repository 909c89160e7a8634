"""Line-first cleaning: lines that are no prose go, then documents that lose too much.

A line is removed when it

* does not end like a sentence (list entries, headings, cut-off teasers),
* is navigation: its entries stand between separators such as ``|`` or ``»``, or
* holds a phrase that pages repeat around their content, such as a licence notice.

A document is dropped when more than half of its words stood in removed lines, when it is
shorter than ``LEAST_WORDS``, or when most of its words repeat earlier three-word runs.

Everything is a Spark expression over one row, so the operator is a single pass without a
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents with fewer words are dropped.
LEAST_WORDS = 50
#: Documents with a larger share of repeated words (in percent) are dropped.
MOST_REPEATED = 50
#: Documents that lose a larger share of their words (in percent) with their lines are dropped.
MOST_LOST = 50
#: A line with more separators in a hundred bytes is navigation.
MOST_SEPARATORS = 2
#: Words in the runs that are searched for repeats.
RUN = 3

#: White space between words: the space and U+0009 to U+000D.
WHITE_SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
#: The last characters of sentences, and what may follow them: spaces, quotes, brackets.
SENTENCE_ENDS = (".", "!", "?", ":", ";", "…", "。", "！", "？")
CLOSERS = " \t\r\x0b\f\"'”’»)]*_"
#: Characters that are counted as symbols, and those that part the entries of a menu.
SYMBOLS = "#*$%&|<>"
SEPARATORS = "|<>«»‹›·•"
#: Phrases that sites repeat on every page, in lines of up to this many bytes.
LONGEST_NOTICE = 300
BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "enable javascript",
    "click here",
    "sign up for",
    "log in to",
    "share this",
    "subscribe to our newsletter",
    "lorem ipsum",
)


def _without(characters: str, others: str) -> str:
    return "".join(c for c in characters if c not in others)


def words_of(text: Column) -> Column:
    """The words of a text in order."""
    inner = F.trim(text, F.lit(WHITE_SPACE))
    return F.when(inner != "", F.split(inner, SPACES)).otherwise(F.array().cast("array<string>"))


def _is_prose(line: Column, separators: Column) -> Column:
    """Whether a line passes every rule; lines without a word pass."""
    trimmed = F.rtrim(line, F.lit(CLOSERS))
    ended = reduce(Column.__or__, [trimmed.endswith(end) for end in SENTENCE_ENDS])
    lowered = F.lower(line)
    repeated = reduce(Column.__or__, [lowered.contains(phrase) for phrase in BOILERPLATE])
    notice = (F.octet_length(line) <= LONGEST_NOTICE) & repeated
    return (ended & (100 * separators <= MOST_SEPARATORS * F.octet_length(line)) & ~notice) | ~_has_word(line)


def _has_word(line: Column) -> Column:
    return F.trim(line, F.lit(WHITE_SPACE)) != ""


def _run(words: Column, place: Column) -> Column:
    """A hash of the run of words that begins at a place."""
    return F.xxhash64(*[F.get(words, place + k) for k in range(RUN)])


def _next_to_equal(items: Column, same: Callable[[Column, Column], Column]) -> Column:
    """The items of a sorted array that have an equal neighbour."""
    return F.filter(
        items,
        lambda item, i: F.coalesce(same(F.get(items, i - 1), item), F.lit(False))
        | F.coalesce(same(F.get(items, i + 1), item), F.lit(False)),
    )


def _covered(places: Column) -> Column:
    """How many words lie in runs that begin at the given places, in order."""
    start = F.struct(F.lit(-RUN).alias("last"), F.lit(0).alias("words"))
    return F.aggregate(
        places,
        start,
        lambda seen, place: F.struct(
            place.alias("last"), (seen["words"] + F.least(F.lit(RUN), place - seen["last"])).alias("words")
        ),
        lambda seen: seen["words"],
    )


def clean_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The cleaned text of every document, what was measured, and whether it is kept.

    Returns one row per input row: the id, n_words, word_chars (characters of words),
    n_symbols, n_dup_lines (lines equal to an earlier one), n_repeat_words (words in
    three-word runs found more than once), n_lines, n_removed_lines, words_left,
    base_failed (too short or too repetitive), kept and text (without the removed lines).

    A NULL or empty text has no words and is dropped. Repeated rows are judged alike, and
    other columns are ignored.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    words, lines = F.col("words"), F.col("lines")
    places = F.when(F.size(words) >= RUN, F.sequence(F.lit(0), F.size(words) - RUN)).otherwise(
        F.array().cast("array<int>")
    )
    # Only symbols, separators and line ends: one pass over the text serves all lines.
    marks = F.regexp_replace("text", f"[^{SYMBOLS}{SEPARATORS}\\n]+", "")
    # Each step is a projection of its own: later ones read its arrays several times.
    split = texts.select(
        "id", "text", words_of(F.col("text")).alias("words"), F.split("text", "\n").alias("lines"), marks.alias("marks")
    )
    parted = split.select(
        "*",
        F.split(F.translate("marks", _without(SYMBOLS, SEPARATORS), ""), "\n").alias("separators"),
        F.transform(places, lambda i: _run(words, i)).alias("hashes"),
    )
    prose = F.filter(lines, lambda line, i: _is_prose(line, F.length(F.get("separators", i))))
    # Half a hash and the place fit into one number, and numbers are sorted fast. Runs whose
    # half hashes meet are few; they are compared by their whole hashes.
    half = F.lit(-1 << 32)
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    places_by_hash = F.sort_array(F.transform("hashes", lambda run, i: run.bitwiseAND(half) + i))
    packed = parted.select(
        "*",
        prose.alias("left"),
        F.when(repeats, places_by_hash).otherwise(F.array().cast("array<bigint>")).alias("packed"),
    )
    similar = _next_to_equal(F.col("packed"), lambda a, b: a.bitwiseAND(half) == b.bitwiseAND(half))
    similar = F.transform(similar, lambda key: (key - key.bitwiseAND(half)).cast("int"))
    hashed = packed.withColumn("similar", similar).withColumn(
        "runs",
        F.sort_array(F.transform("similar", lambda i: F.struct(_run(words, i).alias("hash"), i.alias("place")))),
    )
    repeated = _next_to_equal(F.col("runs"), lambda a, b: a["hash"] == b["hash"])
    filled = F.filter(lines, _has_word)
    measured = hashed.select(
        "id",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.translate("marks", _without(SEPARATORS + "\n", SYMBOLS), "")).cast("long").alias("n_symbols"),
        (F.size(filled) - F.size(F.array_distinct(filled))).cast("long").alias("n_dup_lines"),
        _covered(F.sort_array(F.transform(repeated, lambda run: run["place"]))).cast("long").alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size("left")).cast("long").alias("n_removed_lines"),
        F.array_join("left", "\n").alias("text"),
    )
    words_left = F.when(F.col("n_removed_lines") == 0, F.col("n_words")).otherwise(F.size(words_of(F.col("text"))))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    lost = 100 * (F.col("n_words") - F.col("words_left"))
    return (
        measured.withColumn("words_left", words_left.cast("long"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (lost <= MOST_LOST * F.col("n_words")))
        .withColumnRenamed("id", id_column)
    )
