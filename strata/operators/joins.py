"""Joins that stay fast when one side is large or its keys are skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A lookup side with at most this many rows is broadcast to every task...
DEFAULT_BROADCAST_ROWS = 2_000_000
#: ...if its estimated size is also at most this many bytes.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
#: Bytes assumed per value when estimating a broadcast side (strings by average length).
_WIDTH = {
    "string": 32,
    "bigint": 8,
    "int": 4,
    "date": 4,
    "timestamp_ntz": 8,
    "timestamp": 8,
    "double": 8,
    "boolean": 1,
    # Up to 64 entries.
    "map<tinyint,int>": 368,
}
#: A key with at least this many rows on the probe side is split across tasks.
DEFAULT_HOT_ROWS = 1_000_000
#: The most frequent keys, up to this many, are split. Any other key holds less than a
#: thousandth of the rows, which the plain shuffle can take.
DEFAULT_MAX_HOT_KEYS = 1_000
#: Hash groups that rows are counted by before single keys are.
KEY_GROUPS = 65_536
#: Upper bound on the pieces one hot key is cut into.
MAX_SALT = 4_096
#: Pieces for rows whose key is NULL; they match nothing, so they only need spreading.
NULL_KEY_SALT = 256

_LK, _RK = "__lookup_lkey", "__lookup_rkey"
_LH, _RH = "__lookup_lhot", "__lookup_rhot"
_LN, _RN = "__lookup_lpieces", "__lookup_rpieces"
_LS, _RS = "__lookup_lsalt", "__lookup_rsalt"
_WL, _WR = "__lookup_wide_l", "__lookup_wide_r"
_WLN, _WRN = "__lookup_wide_lpieces", "__lookup_wide_rpieces"
_LC, _RC, _LW = "__lookup_lcopy", "__lookup_rcopy", "__lookup_lwide"


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Rough in-memory size of ``rows`` rows of ``df``'s columns."""
    width = sum(_WIDTH.get(f.dataType.simpleString(), 16) + 8 for f in df.schema.fields)
    return rows * width


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_key: Column,
    how: str = "left",
    *,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    hot_rows: int = DEFAULT_HOT_ROWS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    right_rows: int | None = None,
    hot_source: DataFrame | None = None,
    condition: Column | None = None,
    keep_place: bool = False,
) -> DataFrame:
    """Equi-join ``left`` to ``right`` on ``left_key = right_key``.

    ``condition`` adds a further test on the joined columns (such as a date
    falling inside a validity period); a left row meeting no right row under both
    keeps NULL right columns, so the key equality still drives the plan and no
    pair of rows is formed without it.

    ``how`` is any of Spark's ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    Every match is kept, so a repeated right key repeats left rows. The two sides
    must not share column names.

    The right side's row count is checked first (pass ``right_rows`` when known).
    Up to ``broadcast_rows`` rows, and an estimated ``broadcast_bytes``, it is
    broadcast and the left side is never shuffled. Beyond that both sides are
    shuffled, with the left side's hot keys (``hot_rows`` or more rows, at most
    ``max_hot_keys`` of them) cut into pieces by a hash of the whole row and their
    right rows copied once per piece. Left rows with a NULL key are spread the same
    way. For ``left`` and ``inner`` joins, keys with ``hot_rows`` or more right rows
    are cut the other way: their right rows are spread by a row hash and their left
    rows copied once per piece. For semi and anti joins without a ``condition`` the
    right keys are made distinct first. The hashes are
    deterministic, so a task that is re-run after an executor loss sends every row
    to the same place again.

    Hot keys are counted on ``hot_source`` when given: a cheaper frame holding the
    same ``left_key`` (such as the table ``left`` was derived from), so an expensive
    left side is not computed twice. Which keys count as hot only affects balance,
    never the result.

    With ``keep_place`` the next lookup of the result must have the same ``left_key``. Rows
    that were shuffled for this one then stay where they are, unless a key had to be cut.
    """
    placed = _LS in left.columns
    lk = left if placed else left.withColumn(_LK, left_key)
    # A NULL key matches nothing, so such lookup rows are dropped before any shuffle
    # instead of all landing in one task.
    rk = right.withColumn(_RK, right_key).where(F.col(_RK).isNotNull())
    n_right = right_rows if right_rows is not None else rk.count()
    if n_right <= broadcast_rows and estimated_bytes(rk, n_right) <= broadcast_bytes:
        on = lk[_LK] == rk[_RK]
        joined = lk.join(F.broadcast(rk), on if condition is None else on & condition, how)
        return joined.drop(_RK) if placed and keep_place else joined.drop(_LK, _RK, _LS)

    if condition is None and how in ("left_semi", "left_anti"):
        # Only whether a key exists matters, so repeated right keys are folded first.
        rk = rk.select(_RK).distinct()

    hot = None
    if not placed:
        counted = lk if hot_source is None else hot_source.withColumn(_LK, left_key)
        hot = _fixed(_hot_keys(counted, _LK, hot_rows, max_hot_keys), _LH, _LN)
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    null_pieces = F.when(F.col(_LK).isNull(), F.lit(NULL_KEY_SALT)).otherwise(F.lit(1))
    if hot is None:
        if not placed:
            lk = lk.withColumn(_LS, F.pmod(row_hash, null_pieces).cast("int"))
        rk = rk.withColumn(_RS, F.lit(0))
    else:
        hot_right = hot.select(F.col(_LH).alias(_RH), F.col(_LN).alias(_RN))
        lk = (
            lk.join(F.broadcast(hot), lk[_LK] == hot[_LH], "left")
            .withColumn(_LS, F.pmod(row_hash, F.coalesce(F.col(_LN), null_pieces)).cast("int"))
            .drop(_LH, _LN)
        )
        rk = (
            rk.join(F.broadcast(hot_right), rk[_RK] == hot_right[_RH], "left")
            .withColumn(_RS, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_RN), F.lit(1)) - 1)))
            .drop(_RH, _RN)
        )
    # Keys holding many right rows (a wide fan-out) are split on the right side and
    # their left rows copied once per piece, for the joins that return matches.
    split_right = how in ("left", "inner")
    on = (lk[_LK] == rk[_RK]) & (lk[_LS] == rk[_RS])
    if split_right:
        wide = _fixed(_hot_keys(rk.where(F.col(_RS) == 0), _RK, hot_rows, max_hot_keys), _WL, _WLN)
        split_right = wide is not None
    if split_right:
        wide_left = wide
        wide_right = wide.select(F.col(_WL).alias(_WR), F.col(_WLN).alias(_WRN))
        lk = (
            lk.join(F.broadcast(wide_left), lk[_LK] == wide_left[_WL], "left")
            .withColumn(_LC, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_WLN), F.lit(1)) - 1)))
            .withColumn(_LW, F.col(_WL).isNotNull())
            .drop(_WL, _WLN)
        )
        right_columns = list(right.columns)
        rk = (
            rk.join(F.broadcast(wide_right), rk[_RK] == wide_right[_WR], "left")
            .withColumn(
                _RC,
                F.pmod(F.xxhash64(*[F.col(c) for c in right_columns]), F.coalesce(F.col(_WRN), F.lit(1))).cast("int"),
            )
            .drop(_WR, _WRN)
        )
        on = on & (lk[_LC] == rk[_RC])
    joined = lk.join(rk, on if condition is None else on & condition, how)
    if split_right and how == "left":
        # Copies of a widely fanned-out key's left row that met no match in their
        # piece are not real misses; they are dropped.
        kept = joined.where(~(F.col(_LW) & F.col(_RK).isNull()))
        if condition is not None:
            # With a condition a left row may match in no piece at all: such rows
            # come back once each, with NULL right columns.
            kept = kept.unionByName(_unmatched_wide_rows(lk, joined, left.columns))
        joined = kept
    if keep_place and hot is None and not split_right:
        return joined.drop(_RK, _RS)
    extra = [_LC, _RC, _LW] if split_right else []
    return joined.drop(_LK, _RK, _LS, _RS, *extra)


def _unmatched_wide_rows(lk: DataFrame, joined: DataFrame, left_columns: list[str]) -> DataFrame:
    """Left rows of widely fanned-out keys without any match, shaped like ``joined``.

    Rows are compared on all their columns; identical rows behave identically, so
    the anti join keeps every copy of a row that matched nowhere.
    """
    alias = {c: f"__matched_{i}" for i, c in enumerate(left_columns)}
    matched = (
        joined.where(F.col(_LW) & F.col(_RK).isNotNull())
        .select(*[F.col(c).alias(alias[c]) for c in left_columns])
        .distinct()
    )
    wide_rows = lk.where(F.col(_LW) & (F.col(_LC) == 0))
    same = None
    for c in left_columns:
        test = wide_rows[c].eqNullSafe(matched[alias[c]])
        same = test if same is None else same & test
    missing = wide_rows.join(matched, same, "left_anti")
    types = {f.name: f.dataType for f in joined.schema.fields}
    present = set(missing.columns)
    return missing.select(*[
        F.col(c) if c in present else F.lit(None).cast(types[c]).alias(c) for c in joined.columns
    ])


def _fixed(hot: DataFrame, key_name: str, pieces_name: str) -> DataFrame | None:
    """The hot keys as a literal table (at most ``max_hot_keys`` rows), or None.

    Collecting the bounded list fixes it once, so both sides of the join see the
    same keys and no plan is added when nothing is hot.
    """
    rows = hot.collect()
    if not rows:
        return None
    schema = hot.select(F.col(hot.columns[0]).alias(key_name), F.col("pieces").alias(pieces_name)).schema
    return hot.sparkSession.createDataFrame([tuple(r) for r in rows], schema)


def _hot_keys(df: DataFrame, key: str, hot_rows: int, max_hot_keys: int) -> DataFrame:
    """The at most ``max_hot_keys`` keys of ``df`` with ``hot_rows`` or more rows,
    with the number of pieces each is cut into; a bounded, broadcastable frame.

    Rows are first counted by a hash of their key into a fixed number of groups. Only a
    group with ``hot_rows`` rows can hold such a key, so the keys of all others, nearly
    always all of them, are never shuffled.
    """
    keyed = df.where(F.col(key).isNotNull()).select(key)
    group = F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS))
    groups = keyed.groupBy(group.alias("g")).count().where(F.col("count") >= hot_rows).select("g").collect()
    return (
        keyed.where(group.isin([r.g for r in groups]))
        .groupBy(key)
        .count()
        .where(F.col("count") >= hot_rows)
        .orderBy(F.col("count").desc(), F.col(key).asc())
        .limit(max_hot_keys)
        .select(key, F.least(F.ceil(F.col("count") / hot_rows), F.lit(MAX_SALT)).cast("int").alias("pieces"))
    )


def not_in(
    child: DataFrame,
    child_key: Column,
    parent: DataFrame,
    parent_key: Column,
    **join_options,
) -> DataFrame:
    """Child rows for which ``child_key NOT IN (parent keys)`` is true.

    This keeps SQL's three-valued logic: a NULL among the parent keys makes every
    test unknown, so nothing is returned; an empty parent returns every child row,
    NULL keys included; otherwise a NULL child key is unknown and left out. The two
    facts about the parent come from one aggregate, and the anti join itself is a
    ``lookup_join``, so a large parent is shuffled instead of broadcast.
    """
    stats = parent.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(parent_key.isNull(), 1)).alias("nulls"),
    ).first()
    if stats["nulls"]:
        return child.limit(0)
    if stats["n"] == 0:
        return child
    keys = parent.select(parent_key.alias("__parent_key")).where("__parent_key IS NOT NULL").distinct()
    return lookup_join(
        child.where(child_key.isNotNull()),
        keys,
        child_key,
        F.col("__parent_key"),
        "left_anti",
        **join_options,
    )
