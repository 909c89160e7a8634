"""Personal data in texts: fixed patterns, and contexts learnt from what they find.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern,
with their character positions. These seeds then teach the corpus' own habits: the last
word and the last two words before a seed in its line are lexical patterns of its kind. Patterns and the identifier-like
tokens that follow them form a graph. A pattern is worth the mean of its tokens' scores,
a token what its best patterns say. Tokens that well-proven patterns introduce count as
seeds of the next round, so that they prove further patterns, and after a few rounds what
proven patterns introduce is reported as further identifiers of that kind.

Everything is built from SQL functions. NULL texts count as empty and hold no spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import settled

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")

# The patterns below match what these simpler ones do, in one pass over any text:
#   email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip     [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card   [0-9]([\x20-]?[0-9])+
#   phone  \+[0-9][\x20().0-9-]+[0-9]
# A match can only start where a run of its characters does or where the last one ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without these has no match.
_NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}

#: Tokens that may be identifiers: groups of digits with single spaces between them, or 6 to
#: 64 characters with an @ or at least four digits.
_GROUPS = r"(?<!\S)(?<![0-9] )(?=(?: ?[0-9]){6})[0-9]{1,5}(?: [0-9]{1,8}+){1,7}+(?! [0-9])(?=[.,;:!?)]*+(?!\S))"
IDENTIFIER = _GROUPS + r"|(?<!\S)(?<!\S)(?=\S{6,64}(?!\S))(?:[^\s@]++@[^\s@]++(?!\S)|(?:[^\s0-9]*+[0-9]){4}\S*+)"
#: What a learnt token has to look like to count as one of its kind.
SHAPES = {
    "email": r"^[^@]+@[^@]+$",
    "ip": r"^[0-9a-fA-F]*([.:][0-9a-fA-F]*){3,7}$",
    "card": r"^([^0-9]*[0-9]){12,19}[^0-9]*$",
    "phone": r"^[^A-Za-z@]*$",
}
#: Different seeds that a lexical pattern must introduce, and the score that it and its tokens need.
LEAST_SEEDS = 5
LEAST_SCORE = 0.9
ROUNDS = 3

_FOUND = "array<struct<start:int,end:int,value:string,before:string>>"
_SPANS = "array<struct<start:int,kind:int,end:int,value:string,before:string>>"


def _located(text: Column, pattern: str) -> Column:
    """Array of (start, end, value, before) of a pattern's matches in a text.

    The stretches between the matches and the matches themselves, laid end to end, give
    the positions, since SQL's pattern functions return no offsets.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("found"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        match = F.struct(
            start.alias("start"), end.alias("end"), pair["value"].alias("value"), F.right(pair["gap"], F.lit(80)).alias("before")
        )
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(match)).alias("found"))

    pairs = F.zip_with(
        F.split(text, pattern, -1), values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))
    )
    matched = F.filter(pairs, lambda p: p["value"].isNotNull())
    return F.aggregate(matched, nothing, add, lambda state: state["found"])


def _luhn(digits: Column) -> Column:
    """Whether a string of digits ends with the right check digit."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _accepted(kind: str, value: Column) -> Column:
    """The checks that a match of a kind's pattern has to pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return F.length(digits).between(12, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def pattern_spans(text: Column) -> Column:
    """All accepted pattern matches of a text, ordered by start and then kind."""
    return F.array_sort(F.concat(*[_kind_spans(text, number, kind) for number, kind in enumerate(KINDS)]))


def _kind_spans(text: Column, number: int, kind: str) -> Column:
    """The accepted matches of one kind's pattern, in order."""
    found = F.filter(_located(text, PATTERNS[kind]), lambda m: _accepted(kind, m["value"]))
    named = F.transform(
        found,
        lambda m: F.struct(
            m["start"].alias("start"),
            F.lit(number).alias("kind"),
            m["end"].alias("end"),
            m["value"].alias("value"),
            m["before"].alias("before"),
        ),
    )
    need = _NEEDS[kind]
    possible = text.contains(need) if need else text.rlike("[0-9]")
    return F.when(possible, named).otherwise(F.array().cast(_SPANS))


def _contexts(before: Column) -> Column:
    """The last word and the last two words before a token in its line, in lower case
    without punctuation; the longer one comes last."""
    line = F.substring_index(before, "\n", -1)
    found = [F.regexp_extract(line, pattern, 0) for pattern in (r"\S+\s*$", r"\S+\s+\S+\s*$")]
    return F.array_distinct(F.array(*[F.trim(F.regexp_replace(F.lower(words), r"[^\p{L}\p{N}]+", " ")) for words in found]))


def _learnt_patterns(seeds: DataFrame, unknown: DataFrame) -> DataFrame:
    """Rows (context, kind): lexical patterns that nearly always introduce one kind.

    ``seeds`` are rows (context, value, kind) and ``unknown`` rows (context, value). In
    each round a pattern's score for a kind is that kind's share among what it is known
    to introduce; unknown values then take the best score of their patterns and count
    as known to that degree in the next round, in all their contexts. Those that reach
    the needed score also count as seeds there.
    """
    seeds = settled(seeds.filter("context <> ''").distinct().withColumn("score", F.lit(1.0)))
    links = settled(unknown.filter("context <> ''").distinct())
    known, patterns = seeds, None
    for _ in range(ROUNDS):
        proven = F.count(F.when(F.col("score") >= LEAST_SCORE, 1))
        by_kind = known.groupBy("context", "kind").agg(F.sum("score").alias("mass"), proven.alias("seeds"))
        whole = known.groupBy("context").agg(F.sum("score").alias("total"))
        patterns = settled(
            by_kind.filter(F.col("seeds") >= LEAST_SEEDS)
            .join(whole, "context")
            .select("context", "kind", (F.col("mass") / F.col("total")).alias("score"))
        )
        values = links.join(patterns, "context").filter(_shaped()).groupBy("value", "kind").agg(F.max("score").alias("score"))
        known = seeds.unionByName(links.join(values, "value").select("context", "value", "kind", "score"))
    return patterns.filter(F.col("score") >= LEAST_SCORE)


def _shaped() -> Column:
    """Whether the column value looks like its kind."""
    shape = F.lit(False)
    for number, kind in enumerate(KINDS):
        shape |= (F.col("kind") == number) & F.col("value").rlike(SHAPES[kind])
    return shape


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, base, learnt) per document.

    base holds the pattern matches and learnt the further identifiers that contexts gave
    away, both as arrays of (start, kind, end, value) with kind a number in ``KINDS``.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    scanned = settled(
        texts.select(
            F.monotonically_increasing_id().alias("row"),
            "id",
            pattern_spans(F.col("text")).alias("base"),
            F.when(F.col("text").rlike("[0-9@]"), _located(F.col("text"), IDENTIFIER))
            .otherwise(F.array().cast(_FOUND))
            .alias("tokens"),
        )
    )
    seeds = scanned.select(F.explode("base").alias("s")).select(
        F.explode(_contexts(F.col("s.before"))).alias("context"), F.col("s.value").alias("value"), F.col("s.kind").alias("kind")
    )
    apart = F.filter(
        "tokens", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))
    )
    tokens = scanned.select("row", F.explode(apart).alias("t")).select(
        "row", F.posexplode(_contexts(F.col("t.before"))).alias("longer", "context"), "t.start", "t.end", "t.value"
    )
    patterns = _learnt_patterns(seeds, tokens.select("context", "value"))
    learnt = (
        tokens.join(patterns, "context")
        .filter(_shaped())
        .groupBy("row", "start", "end", "value")
        .agg(F.max_by("kind", F.struct("longer", "score", -F.col("kind"))).alias("kind"))
        .groupBy("row")
        .agg(F.array_sort(F.collect_set(F.struct("start", "kind", "end", "value"))).alias("learnt"))
    )
    base = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["value"].alias("value")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    return scanned.join(learnt, "row", "left").select(
        F.col("id").alias(id_column), base.alias("base"), F.coalesce("learnt", none).alias("learnt")
    )


def span_count(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    parts = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return F.array_join(parts, ",")
