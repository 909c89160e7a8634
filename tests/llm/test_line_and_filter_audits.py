"""Line cleaning and the filter audit against plain Python over made-up rows."""

import collections
import itertools
import random
import re

from strata.llm.line_quality import clean_lines
from strata.llm.term_matrix import failed_filters, filter_interactions, term_matrix
from pyspark.sql import functions as F

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, source string, n_words long, original boolean"


def made_up_texts():
    """Random words in lines, with repeats, capitals and symbols, and odd texts."""
    draw = random.Random(7)
    texts = []
    for size in (3, 49, 50, 51, 120, 400):
        for variety in (5, 60, 900):
            words = [f"w{draw.randrange(variety)}" for _ in range(size)]
            words[size // 2] = draw.choice(["AND", "$5", "a|b", "é", "end."])
            texts.append("".join(w + draw.choice([" ", " ", " ", "\n", "\t"]) for w in words))
    return [*texts, *texts[:4], None, "", " \n\x0b ", "Ä" * 60, "W " * 30_000, "same.\nsame.\n\nsame. "]


def table(spark, texts):
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 2}", 0, True) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_measures_equal_those_of_plain_python(spark):
    texts = made_up_texts()
    expected = {}
    for i, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        runs = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected[i] = (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words),
        )
    got = clean_lines(table(spark, texts)).collect()
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r.doc_id: tuple(r[m] for m in measures) for r in got} == expected
    assert not any(r.kept for r in got if r.base_failed)
    assert clean_lines(table(spark, texts).limit(0)).count() == 0


def test_lines_that_are_no_prose_go_and_so_do_documents_that_lose_most(spark):
    prose = [" ".join(f"word{20 * n + k}" for k in range(20)) + "." for n in range(8)]
    menu = " | ".join(f"entry{k}" for k in range(90)) + "."
    cases = [
        ("\n".join(prose), "\n".join(prose)),
        ("\n".join([*prose, "Read more", "All rights reserved.", 'She said: "no!"']), "\n".join([*prose, 'She said: "no!"'])),
        ("\n".join([*prose[:3], "", menu]), None),
        (" ".join(prose)[:-1], None),
    ]
    got = {r.doc_id: r for r in clean_lines(table(spark, [text for text, _ in cases])).collect()}
    for i, (_, cleaned) in enumerate(cases):
        assert got[i].kept == (cleaned is not None)
        if cleaned is not None:
            assert got[i].text == cleaned


def test_matrix_holds_every_word_count(spark):
    texts = made_up_texts()
    matrix, dictionary = term_matrix(table(spark, texts), F.col("text"), F.struct("doc_id"))
    words = {r.term: r.word for r in dictionary.collect()}
    assert sorted(words) == list(range(1, len(words) + 1))
    got = {}
    for shard in matrix.collect():
        for k, document in enumerate(shard.documents):
            part = slice(shard.bounds[k], shard.bounds[k + 1])
            got[document.doc_id] = dict(zip([words[t] for t in shard.terms[part]], shard.counts[part]))
    assert got == {i: dict(collections.Counter(WORD.findall(text or ""))) for i, text in enumerate(texts)}


def test_audit_equals_applying_the_filters_in_every_order(spark):
    texts = made_up_texts()
    marks = {i: (i % 3 == 0, i % 4 == 0) for i in range(0, len(texts), 2)}
    labels = [(i, int(good), int(toxic)) for i, (good, toxic) in marks.items()]
    first = {}
    for i, text in enumerate(texts):
        first.setdefault(text or "", i)
    parts = collections.defaultdict(list)
    for i, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < i,
        }
        parts["" if i % 7 == 0 else f"s{i % 2}"].append((fails, *marks.get(i, (False, False))))
    expected, removals = {}, collections.Counter()
    for part, rows in parts.items():
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                removed = [r for r in left if r[0][name]]
                left = [r for r in left if not r[0][name]]
                failing = [r for r in rows if r[0][name]]
                removals[part, name] += len(removed)
                expected[part, "".join(order), step] = (
                    len(left), len(removed), len(failing) - len(removed), sum(sum(r[0].values()) == 1 for r in failing),
                    sum(r[1] for r in removed), sum(r[2] for r in removed),
                )
    audit = filter_interactions(
        failed_filters(table(spark, texts)), spark.createDataFrame([*labels, labels[0]], "doc_id long, quality int, toxic int")
    )
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    got = audit.collect()
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in counts) for r in got} == expected
    assert all(r.shapley == removals[r.part, r.filter_order[r.step - 1]] for r in got)
    assert len(got) == len(expected)


def test_rows_without_an_id_are_no_copies(spark):
    rows = [(None, "x", None, 0, True), (None, "x", None, 0, True), (4, "x", "a", 0, True), (4, "x", "a", 0, True), (5, "x", "a", 0, True)]
    failed = failed_filters(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.failed & 16) for r in failed) == [(0, 0), (0, 0), (4, 0), (4, 0), (5, 16)]
    assert failed_filters(spark.createDataFrame([], SCHEMA)).count() == 0
