"""Lookups: the broadcast and the salted shuffle path give the same rows."""

from collections import Counter

from pyspark.sql import functions as F

from plans import plan_text
from strata.operators.joins import lookup_join, not_in


def _frames(spark):
    # One key holds most of the left rows, a few keys repeat on the right, some keys are NULL.
    left = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).when(F.col("id") % 10 == 7, F.lit(None)).otherwise(F.col("id") % 50)
        .cast("bigint").alias("k"),
        F.col("id").alias("v"),
    )
    right = spark.createDataFrame(
        [(1, "one"), (1, "uno"), (2, "two"), (5, "five"), (None, "null")] + [(i, f"n{i}") for i in range(10, 40)],
        "rk bigint, name string",
    )
    return left, right


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_salted_path_matches_broadcast(spark):
    left, right = _frames(spark)
    for how in ("left", "inner", "left_semi", "left_anti"):
        fast = lookup_join(left, right, F.col("k"), F.col("rk"), how)
        salted = lookup_join(left, right, F.col("k"), F.col("rk"), how, broadcast_rows=0, hot_rows=100)
        assert _rows(fast) == _rows(salted), how


def test_left_join_keeps_every_match(spark):
    left, right = _frames(spark)
    joined = lookup_join(left, right, F.col("k"), F.col("rk"), "left", broadcast_rows=0, hot_rows=100)
    per_key_one = joined.where("k = 1").count()
    assert per_key_one == 2 * left.where("k = 1").count()
    assert joined.where("k IS NULL AND name IS NOT NULL").count() == 0


def test_hot_key_is_split_across_tasks(spark):
    left, right = _frames(spark)
    salted = lookup_join(left, right, F.col("k"), F.col("rk"), "left", broadcast_rows=0, hot_rows=100)
    text = plan_text(salted)
    assert "SortMergeJoin" in text or "ShuffledHashJoin" in text
    assert "xxhash64" in text


def _keys(df):
    return sorted((r[0] is None, r[0] or 0) for r in df.collect())


def test_not_in_keeps_sql_null_rules(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "c bigint")
    with_null = spark.createDataFrame([(1,), (None,)], "p bigint")
    without_null = spark.createDataFrame([(1,)], "p bigint")
    empty = spark.createDataFrame([], "p bigint")
    assert not_in(child, F.col("c"), with_null, F.col("p")).count() == 0
    assert [r.c for r in not_in(child, F.col("c"), without_null, F.col("p")).collect()] == [2]
    assert _keys(not_in(child, F.col("c"), empty, F.col("p"))) == _keys(child)


def test_extra_condition_is_applied_inside_the_join(spark):
    left, right = _frames(spark)
    cond = F.col("v") % 3 == F.length("name") % 3
    fast = lookup_join(left, right, F.col("k"), F.col("rk"), "left", condition=cond)
    salted = lookup_join(left, right, F.col("k"), F.col("rk"), "left", condition=cond, broadcast_rows=0, hot_rows=100)
    assert _rows(fast) == _rows(salted)
    assert fast.count() >= left.count()
    unmatched = fast.where("name IS NULL").count()
    assert unmatched > 0


def test_a_key_with_many_right_rows_is_split_on_the_right(spark):
    # Made-up lookup side: key 1 has most of the rows, so each left row of key 1 fans out widely.
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")], "k bigint, v string")
    right = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 9, F.lit(1)).otherwise(F.col("id") % 7).cast("bigint").alias("rk"),
        F.col("id").alias("w"),
    )
    for how in ("left", "inner", "left_semi", "left_anti"):
        fast = lookup_join(left, right, F.col("k"), F.col("rk"), how)
        split = lookup_join(left, right, F.col("k"), F.col("rk"), how, broadcast_rows=0, hot_rows=200)
        assert _rows(fast) == _rows(split), how
    split = lookup_join(left, right, F.col("k"), F.col("rk"), "left", broadcast_rows=0, hot_rows=200)
    assert "__lookup_rcopy" in plan_text(split)


def test_wide_keys_with_a_condition_keep_unmatched_rows_once(spark):
    # Made-up rows: key 1 fans out widely; left row "z" of key 1 passes the condition with no right row.
    left = spark.createDataFrame(
        [(1, "a", 5), (1, "a", 5), (1, "z", -1), (2, "c", 1), (None, "e", 1)], "k bigint, v string, lim bigint"
    )
    right = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 9, F.lit(1)).otherwise(F.col("id") % 7).cast("bigint").alias("rk"),
        (F.col("id") % 13).alias("w"),
    )
    cond = F.col("w") < F.col("lim")
    for how in ("left", "inner"):
        fast = lookup_join(left, right, F.col("k"), F.col("rk"), how, condition=cond)
        split = lookup_join(left, right, F.col("k"), F.col("rk"), how, condition=cond, broadcast_rows=0, hot_rows=200)
        assert _rows(fast) == _rows(split), how
    split = lookup_join(left, right, F.col("k"), F.col("rk"), "left", condition=cond, broadcast_rows=0, hot_rows=200)
    assert split.where("v = 'z'").count() == 1
