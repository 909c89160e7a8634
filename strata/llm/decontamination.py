"""Benchmark questions in documents, also when their numbers and names were changed.

Texts are brought to templates: a number, a unit after a number and a name become typed
placeholders, other words lose case and punctuation. Windows of template words from the
benchmark are joined with those of the documents by hash. Where they meet, the words
behind the placeholders are compared: a question asked again with other values replaces
each of them in the same way throughout, while a chance meeting of templates does not.
Windows of the plain words are joined as well. They find what was copied word for word,
whatever its case and length, so an item of one word is found wherever that word stands.

Everything is built from SQL functions. NULL and empty texts on either side match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import settled

#: Template words of a window; an item with fewer is one window of all its words.
WINDOW = 8
#: Least words of a window with placeholders that are no numbers or units, and least words
#: that are no names either. Other windows are always searched.
LEAST_WORDS = 4
LEAST_PLAIN = 2
#: Share of an item's words that a document must hold to count as leaked, or else the
#: words in a row that are enough of an item of any length.
LEAST_COVERED = 0.5
LEAST_RUN = 20
#: Share of the placeholders whose replacement is the same throughout the passage.
LEAST_CONSISTENT = 0.8
#: Benchmark windows that are sent to every task; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

UNITS = (
    "mm cm m km mg g kg t ml l s sec min h hr hrs ms kb mb gb tb hz khz mhz ghz w kw v a "
    "inch inches ft feet yd mi mile miles meter meters metre metres kilometer kilometers "
    "gram grams kilogram kilograms liter liters litre litres second seconds minute minutes "
    "hour hours day days week weeks month months year years dollar dollars euro euros cent "
    "cents percent degree degrees pound pounds ounce ounces"
).split()

#: Characters of scripts that put no spaces between words; each counts as a word.
_UNSPACED = (
    r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]\p{M}*+"
)
#: The blocks that hold those scripts, which is quicker to test than the scripts are.
_PERHAPS_UNSPACED = r"[\u0E00-\u17FF\u3040-\x{3FFFF}]"
#: Words are runs of letters, marks and digits; numbers may have inner points and commas.
_WORD_RUN = r"[\p{L}\p{M}0-9]++"
_WORD = rf"[0-9]+(?:[.,:/][0-9]+)*|{_WORD_RUN}"
#: Words with a capital are names, also where they start a sentence, since only the text
#: around them could tell the two apart; the mark is put before them.
_NAME, _NAME_MARK = r"(?<![\p{L}\p{M}0-9])(?=\p{Lu}[\p{Ll}\p{M}])", "\u0002"
#: What follows a number may be a unit, which gets a mark as well.
_UNIT, _UNIT_MARK = rf"(?<=[0-9][ \n]?)(?=(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{M}}0-9]))", "\u0003"


def words(text: Column) -> Column:
    """The words of a text in lower case; names and units carry a mark in front.

    Names with only a space between them are one word, so that a longer name can stand
    for a shorter one. A line break ends a name, as a heading may stand before it.
    """
    spaced = F.translate(text, f"{_NAME_MARK}{_UNIT_MARK}\r\t", "    ")
    spaced = F.when(spaced.rlike(_PERHAPS_UNSPACED), F.regexp_replace(spaced, _UNSPACED, " $0 ")).otherwise(spaced)
    named = F.lower(F.regexp_replace(spaced, _NAME, _NAME_MARK))
    marked = F.when(named.rlike("[0-9]"), F.regexp_replace(named, _UNIT, _UNIT_MARK)).otherwise(named)
    return F.regexp_extract_all(marked, F.lit(f"{_NAME_MARK}{_WORD_RUN}(?: {_NAME_MARK}{_WORD_RUN})*+|{_UNIT_MARK}?(?:{_WORD})"), F.lit(0))


def template(written: Column) -> Column:
    """The template words of ``words``: typed placeholders, or the word itself."""
    return F.transform(
        written,
        lambda word: F.when(word > ":", word)
        .when(word.startswith(_NAME_MARK), "<name>")
        .when(word.startswith(_UNIT_MARK), "<unit>")
        .otherwise("<number>"),
    )


def plain_words(written: Column) -> Column:
    """The words of ``words`` without marks."""
    return F.split(F.translate(F.array_join(written, " "), f"{_NAME_MARK}{_UNIT_MARK}", ""), " ")


def _window_key(hashes: Column, place: Column, length: int, kind: str) -> Column:
    """Key of the window that starts at a place of a text's hashed words; NULL past the last one."""
    key = F.xxhash64(F.slice(hashes, place + 1, length), F.lit(kind))
    return F.when(place <= F.size(hashes) - length, key)


def _places(hashes: Column) -> Column:
    """Array of the places 0, 1, ... of a text's words."""
    return F.when(F.size(hashes) > 0, F.sequence(F.lit(0), F.size(hashes) - 1))


def _searched(template_words: Column) -> Column:
    """Whether a window says enough besides its placeholders, if it has any."""
    plain = F.size(F.filter(template_words, lambda w: ~w.startswith("<")))
    spoken = plain + F.size(F.filter(template_words, lambda w: w == "<name>"))
    return (plain == F.size(template_words)) | ((spoken >= LEAST_WORDS) & (plain >= LEAST_PLAIN))


def _longest_run(places: Column) -> Column:
    """Length of the longest run of successive numbers in a sorted array."""
    start = F.struct(F.lit(-2).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("best"))

    def add(state: Column, place: Column) -> Column:
        run = F.when(place == state["last"] + 1, state["run"] + 1).otherwise(1)
        return F.struct(place.alias("last"), run.alias("run"), F.greatest(state["best"], run).alias("best"))

    return F.aggregate(places, start, add, lambda state: state["best"])


def leaked_items(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """One row (id, item, covered, replaced) per document and benchmark item it holds.

    covered is the share of the item's words found in one passage of the document, and
    replaced the number of different placeholders that stand for other words there.
    """
    read = benchmark.select(F.col(item_column).alias("item"), words(F.col(item_text_column)).alias("item_words"))
    read = read.filter(F.size("item_words") > 0)
    plain = read.select("item", plain_words(F.col("item_words")).alias("item_words"))
    # Within a sentence of the document the item's first word has no capital.
    text = F.col(item_text_column)
    within = words(F.concat(F.lower(F.left(text, F.lit(1))), F.substr(text, F.lit(2))))
    inner = benchmark.select(F.col(item_column).alias("item"), within.alias("item_words")).filter(F.size("item_words") > 0)
    items = settled(
        read.select("item", F.lit("start").alias("form"), F.lit("template").alias("kind"), "item_words", template(F.col("item_words")).alias("item_template"))
        .unionByName(inner.select("item", F.lit("inner").alias("form"), F.lit("template").alias("kind"), "item_words", template(F.col("item_words")).alias("item_template")))
        .unionByName(plain.select("item", F.lit("plain").alias("form"), F.lit("plain").alias("kind"), "item_words", F.col("item_words").alias("item_template")))
        .withColumn("length", F.least(F.size("item_template"), F.lit(WINDOW)))
    )
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter("text IS NOT NULL")
    searched = sorted((r.kind, r.length) for r in items.select("kind", "length").distinct().collect())
    matches = _matches(texts, items, searched) if searched else None
    if matches is None:
        return texts.select(
            F.col("id").alias(id_column), F.lit(None).cast("long").alias(item_column), F.lit(0.0).alias("covered"), F.lit(0).alias("replaced")
        ).filter(F.lit(False))
    return _consistent(settled(matches), texts, items).select(
        F.col("id").alias(id_column), F.col("item").alias(item_column), "covered", "replaced"
    )


def _matches(texts: DataFrame, items: DataFrame, searched: list[tuple[str, int]]) -> DataFrame:
    """Rows (id, item, form, shift, item_place, length) where windows of both sides meet.

    ``searched`` lists the kinds and lengths of the items' windows.
    """
    wanted = None
    for kind, length in searched:
        own = items.filter((F.col("kind") == kind) & (F.col("length") == length))
        hashes = F.transform("item_template", lambda w: F.xxhash64(w))
        found = (
            own.select("item", "form", "length", "item_template", hashes.alias("hashes"))
            .select("item", "form", "length", "item_template", "hashes", F.explode(_places(F.col("hashes"))).alias("item_place"))
            .withColumn("key", _window_key(F.col("hashes"), F.col("item_place"), length, kind))
            .filter("key IS NOT NULL")
            .filter(F.lit(kind == "plain") | _searched(F.slice("item_template", F.col("item_place") + 1, length)))
            .select("item", "form", "length", "item_place", "key")
        )
        wanted = found if wanted is None else wanted.unionByName(found)
    wanted = settled(wanted)
    keys = wanted.select("key").distinct()
    if keys.count() <= BROADCAST_WINDOWS:
        keys = F.broadcast(keys)
    written = texts.select("id", words(F.col("text")).alias("words"))
    hashed = written.select(
        "id",
        F.transform(template(F.col("words")), lambda w: F.xxhash64(w)).alias("template"),
        F.transform(plain_words(F.col("words")), lambda w: F.xxhash64(w)).alias("plain"),
    )
    # Keys are made row by row after the places are spread, which Spark compiles; within a
    # lambda over the places it would not. A text has at least as many plain words as template words.
    spread = hashed.select("id", "template", "plain", F.explode(_places(F.col("plain"))).alias("place"))
    windows = F.array(*[_window_key(F.col(kind), F.col("place"), length, kind) for kind, length in searched])
    seen = spread.select("id", "place", F.explode(windows).alias("key")).filter("key IS NOT NULL")
    # The few windows of the benchmark are found first, and their items looked up then.
    met = seen.join(keys, "key", "left_semi").join(wanted, "key")
    shift = (F.col("place") - F.col("item_place")).alias("shift")
    return met.select("id", "item", "form", shift, "item_place", "length").distinct()


def _passages(matches: DataFrame, items: DataFrame) -> DataFrame:
    """Rows (id, item, form, found): the item's places that one passage holds, with shifts.

    A word more or less in the document moves what follows, so shifts that lie close
    together belong to one passage. A place found at several of them takes the one that
    most places have.
    """
    item = Window.partitionBy("id", "item", "form")
    spread = F.explode(F.sequence(F.col("item_place"), F.col("item_place") + F.col("length") - 1)).alias("at")
    sizes = items.select("item", "form", F.greatest(F.lit(WINDOW), F.size("item_template") / 2).alias("near"))
    places = matches.select("id", "item", "form", "shift", spread).distinct()
    shifts = places.groupBy("id", "item", "form", "shift").agg(F.count(F.lit(1)).alias("held")).join(sizes, ["item", "form"])
    apart = F.col("shift") - F.lag("shift").over(item.orderBy("shift")) > F.col("near")
    shifts = shifts.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    shifts = shifts.withColumn("passage", F.sum("apart").over(item.orderBy("shift")))
    return (
        places.join(shifts.select("id", "item", "form", "shift", "held", "passage"), ["id", "item", "form", "shift"])
        .groupBy("id", "item", "form", "passage", "at")
        .agg(F.max(F.struct("held", "shift")).alias("best"))
        .groupBy("id", "item", "form", "passage")
        .agg(F.array_sort(F.collect_list(F.struct("at", "best.shift"))).alias("found"))
    )


def _consistent(matches: DataFrame, texts: DataFrame, items: DataFrame) -> DataFrame:
    """Items that a document covers well enough and with consistent replacements."""
    passages = settled(
        _passages(matches, items)
        .join(items.select("item", "form", "item_words", "item_template"), ["item", "form"])
        .withColumn("covered", F.size("found") / F.size("item_template"))
        .filter((F.col("covered") >= LEAST_COVERED) | (_longest_run(F.col("found.at")) >= LEAST_RUN))
    )
    written = texts.join(passages.select("id").distinct(), "id", "left_semi").select("id", words(F.col("text")).alias("words"))
    slots = F.filter("found", lambda p: F.get("item_template", p["at"]).startswith("<"))
    pairs = F.transform(
        slots,
        lambda p: F.struct(
            F.get("item_words", p["at"]).alias("was"), F.get("words", p["at"] + p["shift"]).alias("now")
        ),
    )
    compared = passages.join(written, "id").withColumn("pairs", F.array_distinct(pairs))
    different = F.size(F.array_distinct(F.col("pairs.was")))
    return (
        compared.filter((F.size("pairs") == 0) | (different >= LEAST_CONSISTENT * F.size("pairs")))
        .withColumn("replaced", F.size(F.filter("pairs", lambda p: p["was"] != p["now"])))
        .groupBy("id", "item")
        .agg(F.max("covered").alias("covered"), F.min("replaced").alias("replaced"))
    )
