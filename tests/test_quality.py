"""Quality operators find planted defects and pass clean input."""

from plans import plan_text
from strata.operators.quality import duplicate_keys, key_range, padded_values, repeated_rows
from strata.plans.checks import unmatched_keys


def test_primary_key_check_keeps_the_null_group(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "prd_id bigint")
    got = {(r.prd_id, r.row_count) for r in duplicate_keys(df, "prd_id", include_null=True).collect()}
    assert got == {(1, 2), (None, 1)}
    assert duplicate_keys(df, "prd_id").count() == 1


def test_padding_on_either_side_is_reported(spark):
    df = spark.createDataFrame([(" a",), ("a ",), ("a",), ("\ta",), (None,)], "c string")
    got = {r.value for r in padded_values([("t", df, "c")]).collect()}
    assert got == {" a", "a "}


def test_orphans_skip_null_children_and_null_parents_hide_nothing(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "c bigint")
    parent = spark.createDataFrame([(1,), (None,)], "p bigint")
    got = [(r.child_key, r.row_count) for r in unmatched_keys("x", child, "c", parent, "p", text=False).collect()]
    assert got == [("2", 1)]


def test_text_orphans_show_the_smallest_spelling(spark):
    child = spark.createDataFrame([("ab ",), ("AB",), ("zz",)], "c string")
    parent = spark.createDataFrame([("zz ",)], "p string")
    got = [(r.child_key, r.row_count) for r in unmatched_keys("x", child, "c", parent, "p").collect()]
    assert got == [("AB", 2)]


def test_key_range(spark):
    good = spark.createDataFrame([(1,), (2,), (3,)], "k bigint")
    gap = spark.createDataFrame([(1,), (3,)], "k bigint")
    empty = spark.createDataFrame([], "k bigint")
    assert key_range(good, "k", "d").first().ok
    assert not key_range(gap, "k", "d").first().ok
    e = key_range(empty, "k", "d").first()
    assert e.ok and e.min_key is None


def test_only_rows_with_a_repeated_hash_are_compared_whole(spark):
    # A NULL leaves a hash as it is, so (1, NULL) and (NULL, 1) share one without being copies.
    rows = [(1, None), (None, 1), (2, 2), (2, 2), (2, 2), (None, None), (None, None), (3, 1)]
    got = repeated_rows(spark.createDataFrame(rows, "a int, b int"))
    assert set(map(tuple, got.collect())) == {(2, 2, 3), (None, None, 2)}
    assert "LeftSemi" in plan_text(got)
