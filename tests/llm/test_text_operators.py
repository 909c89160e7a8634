"""Text operators against plain Python over small made-up rows, odd ones included."""

import collections
import math
import os
import random
import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from plans import plan_text
from pyspark.sql import functions as F

from strata.llm.backoff_scores import _counter, _total, score_documents
from strata.llm.byte_bpe import PATTERN, encode_documents
from strata.llm.decontamination import _matches, leaked_items
from strata.llm.language_id import identify_languages
from strata.llm.line_dedup import remove_repeated_lines, within_edits
from strata.llm.minmax_dedup import near_duplicates
from strata.llm.personal_data import find_personal_data, span_text
from strata.llm.wordpiece_counts import PieceCounter, count_tokens, read_pieces

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
SCHEMA = "doc_id long, text string, lang string, score double"


def words(seed, count):
    """Made-up words in a fixed order."""
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 7))) for _ in range(count)]


def table(spark, texts):
    """Documents 0, 1, ... with an extra column named like a result of some operators."""
    return spark.createDataFrame([(i, t, None, 0.5) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t", "x", "long " * 20_000, "ä🙂 É\n" * 30]


def test_near_duplicates_are_the_components_of_exact_similarity(spark):
    base = words(1, 200)
    texts = [" ".join(base), " ".join(base).upper(), " ".join([*base[:-8], *words(2, 8)])]
    texts += [" ".join(base[:60] + words(3, 140)), "one two", "ONE  two", *ODD, *ODD[4:]]
    sets = []
    for text in texts:
        w = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    lowest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    lowest[i] = min(lowest[i], lowest[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(table(spark, texts)).collect()}
    assert got == {i: (len(s), lowest[i], lowest[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates(table(spark, []).limit(0)).count() == 0


def test_edit_distance_up_to_two():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a):
            new = [i + 1]
            for j, y in enumerate(b):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
            row = new
        return row[-1]

    pick = random.Random(4)
    for _ in range(2_000):
        a, b = ("".join(pick.choice("ab") for _ in range(pick.randint(0, 7))) for _ in "ab")
        assert within_edits(a, b) == (distance(a, b) <= 2)


def test_repeated_lines_stay_in_their_first_place(spark):
    line = " ".join(words(5, 12))
    edited = line[:9] + "Z" + line[10:-3] + line[-2:]
    far = "ZZZ" + line[3:]
    texts = [f"head\n{line}", f"{edited}\nhead\n{far}", f"{line}\n{line}", "a line of thirty characters...", "a line of thirty characters..!", *ODD[:4]]
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(table(spark, texts)).collect()}
    assert got == {
        0: (texts[0], 0), 1: (far, 2), 2: ("", 2), 4: ("", 1), **{i: (t, 0) for i, t in enumerate(texts) if i not in (0, 1, 2, 4)}
    }


def test_short_lines_repeat_exactly_and_longer_ones_up_to_one_edit(spark):
    line = "abcdefghij klmnopqrst uvwxyz 0123456789"
    texts = [f"Log in\n\r\n{line}", f"Log in\n\r\nLog on\n{line[:5]},{line[5:]}", f"{line[1:]}\n#{line[1:-1]}#"]
    got = {r.doc_id: r.text for r in remove_repeated_lines(table(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "\r\nLog on", 2: f"#{line[1:-1]}#"}


def test_scores_are_those_of_counted_word_pairs(spark):
    texts = ["the cat sat on the mat", "The cat ran", "a dog", *ODD]
    pairs, contexts, seen, texts_with = (collections.Counter() for _ in range(4))
    by_text = []
    for text in texts:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        own = list(zip([None, *w], w))
        by_text.append(own)
        pairs.update(own)
        contexts.update(a for a, _ in own)
        seen.update(w)
        texts_with.update(set(own))
    for r in score_documents(table(spark, texts)).collect():
        logs = [
            math.log10(pairs[p] / contexts[p[0]] if texts_with[p] > 1 else 0.4 * seen[p[1]] / sum(seen.values()))
            for p in by_text[r.doc_id]
        ]
        assert r.n_words == len(logs)
        assert r.score == (pytest.approx(sum(logs) / len(logs)) if logs else None)


def test_word_pair_counts_travel_in_few_bytes():
    """A distinct pair takes less than its 64-bit hash on the way to the totals, and hardly a byte back."""
    texts = pa.table({"block": [3] * 50, "text": [" ".join(words(i, 400)) for i in range(50)]})
    sent = _counter(1)(texts)
    pairs = sent.filter(pc.invert(sent.column("is_word")))
    n = len(pairs.column("keys")[0].as_py()) // 8

    def size(table):
        columns = [table.column(c)[0].as_py() for c in ("keys", "times", "held") if c in table.column_names]
        return sum(len(pa.compress(c, "lz4", asbytes=True)) for c in columns)

    assert n > 15_000
    assert size(pairs) < 7.5 * n
    assert size(_total(pairs)) < n


def test_ids_equal_those_of_the_tokenizer_library_in_every_chunk_size(spark):
    texts = [*ODD, "we'll  see\n\n 12 " * 40, "x" * 900]
    ranks = {piece: i for i, piece in enumerate(read_pieces(VOCABULARY))}
    library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in encode_documents(table(spark, texts), VOCABULARY, chunk=500).collect():
        ids = library.encode_ordinary(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids) == (len(ids), ",".join(map(str, ids)))
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")


def test_piece_counts_equal_greedy_cutting(spark):
    pieces = [bytes([b]) for b in range(256)] + [b"ab", b"abc", b"bcd", b"cdab", b"abcdab"]
    automaton, pick = PieceCounter(pieces), random.Random(6)
    for _ in range(500):
        word = rest = bytes(pick.choice(b"abcd") for _ in range(pick.randint(0, 12)))
        count = 0
        while rest:
            rest = rest[max(len(p) for p in pieces if rest.startswith(p)) :]
            count += 1
        assert automaton.count(word) == count
    counted = {r.doc_id: r.n_words for r in count_tokens(table(spark, ODD), VOCABULARY).collect()}
    assert counted == {i: len((t or "").split()) for i, t in enumerate(ODD)}


def test_languages_of_unseen_texts(spark):
    # Two made-up languages with letters of their own.
    pick = random.Random(7)
    rows = [
        (i, " ".join("".join(pick.choice(("aeiourst", "bdgklmnz")[i % 2]) for _ in range(5)) for _ in range(40)), "xy"[i % 2], 0.0)
        for i in range(120)
    ]
    known = spark.createDataFrame(rows[:80], SCHEMA)
    found = {r.doc_id: r.lang_pred for r in identify_languages(spark.createDataFrame(rows[80:], SCHEMA), known).collect()}
    assert sum(found[i] == lang for i, _, lang, _ in rows[80:]) >= 38
    odd = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(table(spark, ODD[:3]), known).collect()}
    assert set(odd.values()) == {("und", 0.0)}
    assert identify_languages(table(spark, ["word"]), known.limit(0)).first().lang_pred == "und"


def test_benchmark_items_are_found_with_other_values(spark):
    item = "If Anna buys 12 pears and gives 5 pears to Boris how many pears does Anna still have at home"
    other = item.replace("Anna", "Clara").replace("12", "40").replace("5", "17").replace("Boris", "Dora")
    texts = [f"So it goes. {item}", f"Well, {other} then", " ".join(words(8, 60)), *ODD]
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.replaced for r in leaked_items(table(spark, texts), items).collect()}
    assert got.keys() == {(0, 7), (1, 7)} and got[0, 7] == 0 and got[1, 7] >= 3
    assert leaked_items(table(spark, texts), items.limit(0)).count() == 0


def test_window_keys_of_documents_are_compiled(spark):
    """Within a lambda each window would be cut and hashed by interpreted code."""
    items = spark.createDataFrame([(1, "start", "template", ["a", "b"], 2)], "item long, form string, kind string, item_template array<string>, length int")
    plan = plan_text(_matches(table(spark, ["a b c"]).select(F.col("doc_id").alias("id"), "text"), items, [("template", 2)]))
    assert "xxhash64(slice(" in plan
    assert not re.search(r"lambdafunction\(\w*struct\(place", plan)


def test_benchmark_items_are_found_word_for_word_in_any_case_and_length(spark):
    german = "Wenn Anna im Laden Birnen und Boris im Garten Kirschen holt wer hat dann mehr Obst im Korb"
    short, unspaced = "What is 12 * 7 + 30?", "小明有五个苹果和三个梨"
    items = spark.createDataFrame([(1, german), (2, short), (3, unspaced)], "item_id long, text string")
    texts = [german.upper(), f"so {german.lower()}", f"Well. {short} Ask.", "What is 13 * 7 + 30?", f"他说{unspaced}吗", *ODD]
    got = {(r.doc_id, r.item_id): r.covered for r in leaked_items(table(spark, texts), items).collect()}
    assert got == {(0, 1): 1.0, (1, 1): 1.0, (2, 2): 1.0, (4, 3): 1.0}


def test_benchmark_items_are_found_with_longer_names_more_words_and_in_part(spark):
    anna = "If Anna buys 12 pears and Boris gives 5 pears to Anna then how many pears does Anna still have at home"
    tom = "Tom has 5 red apples. Tom gives 2 apples away. Tom eats 1 apple. How many apples are left?"
    long = " ".join(words(9, 90))
    items = spark.createDataFrame([(1, anna), (2, tom), (3, long)], "item_id long, text string")
    texts = [
        anna.replace("Anna", "Mary Ann").replace("12", "30"),
        tom.replace("Tom", "Clara").replace("5", "8").replace("2", "3"),
        " and ".join(" ".join(long.split()[i : i + 15]) for i in range(0, 90, 15)),
        " ".join(long.split()[30:60]),
        " ".join(long.split()[30:42]),
        f"we ask {anna[0].lower()}{anna[1:]}".replace("Anna", "Eve"),
        *ODD,
    ]
    got = {(r.doc_id, r.item_id): r.covered for r in leaked_items(table(spark, texts), items).collect()}
    assert got.keys() == {(0, 1), (1, 2), (2, 3), (3, 3), (5, 1)}
    assert got[0, 1] == got[1, 2] == got[2, 3] == got[5, 1] == 1.0


def test_personal_data_by_pattern_and_by_learnt_context(spark):
    # All addresses and numbers are made up for the test.
    texts = [
        "mail a.b@c-d.org, 10.0.0.1 or 300.1.1.1",
        "card 4111 1111 1111 1111 call +49 (30) 123-4567",
        *[f"please write to user{i}@mail.org" for i in range(8)],
        "please write to someone@intranet",
        *ODD,
    ]
    found = find_personal_data(table(spark, texts))
    got = {r.doc_id: (r.base, r.learnt) for r in found.select("doc_id", span_text(F.col("base")).alias("base"), span_text(F.col("learnt")).alias("learnt")).collect()}
    assert got[0] == ("email:5:16,ip:18:26", "")
    assert got[1] == ("card:5:24,phone:30:47", "")
    assert got[10] == ("", "email:16:32")
    assert all(got[i] == ("", "") for i in range(11, len(texts)))


def test_learnt_identifiers_prove_further_contexts(spark):
    # All addresses are made up for the test.
    texts = [f"please write to user{i}@mail.org" for i in range(6)]
    texts += [f"{start} staff{i}@intranet" for i in range(6) for start in ("please write to", "forward it via")]
    texts += ["forward it via someone@intranet"]
    found = find_personal_data(table(spark, texts)).select("doc_id", span_text(F.col("learnt")).alias("learnt"))
    assert {r.doc_id: r.learnt for r in found.collect()}[len(texts) - 1] == "email:15:31"


def test_labels_at_line_starts_introduce_numbers_in_groups(spark):
    # All numbers are made up for the test.
    texts = [f"{word}\nTel: +49 30 123456{i}" for i, word in enumerate(words(10, 6))]
    texts += ["office\nTel: 030 1234 567", "Tel: 0171 2345678."]
    found = find_personal_data(table(spark, texts)).select("doc_id", span_text(F.col("learnt")).alias("learnt"))
    got = {r.doc_id: r.learnt for r in found.collect()}
    assert (got[6], got[7]) == ("phone:12:24", "phone:5:17")


def test_lines_of_a_table_with_clashing_columns_and_of_an_empty_one(spark):
    line = "a line of more than forty characters, which repeats"
    rows = [(1, line, 7), (2, f"{line}\nand more", 8), (3, None, 9), (4, "", 10)]
    table = spark.createDataFrame(rows, "doc_id long, text string, removed int")
    left = {r.doc_id: (r.text, r.removed, r.n_removed) for r in remove_repeated_lines(table).collect()}
    assert left == {1: (line, 7, 0), 2: ("and more", 8, 1), 3: (None, 9, 0), 4: ("", 10, 0)}
    assert remove_repeated_lines(table.limit(0)).count() == 0
