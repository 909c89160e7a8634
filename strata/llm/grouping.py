"""Components of similar items from shared keys, without listing all pairs of a key.

Similarity searches produce keys such that any two similar items share at least one.
A key held by many near copies would give a quadratic number of pairs, so the search
runs in two steps. First every item is compared only with the central item of each of
its keys: the one that shares keys with the most others, such as the original among its
edited copies. This joins most copies at a linear cost. Then only keys whose items still
lie in different components are looked at again, and there every pair across two
components is compared. Together all pairs of a key are either compared or already
known to be connected, so the components are those of the complete link graph.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.tables import settled


def components_from_keys(
    keys: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    narrowed: Callable[[DataFrame], DataFrame],
    possible: Callable[[str, str], Column],
    links_any: Column | None = None,
) -> DataFrame:
    """Rows (id, component) for every item linked with another one.

    keys      distinct rows (key, id), and more columns if ``possible`` needs them
    verify    keeps those rows of a pair table (a, b) that are real links
    narrowed  for the rows (key, id, component) of all items that may still be linked across
              components: such rows with what ``possible`` needs. It may choose other keys,
              as long as two linked items still share one
    possible  cheap necessary condition on two aliased rows of ``narrowed``
    links_any aggregate over a key's rows, true if the key can link any two of them
    """
    useful = F.lit(True) if links_any is None else links_any
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members"), useful.alias("useful"))
    shared = settled(keys.join(sizes.filter("members > 1 AND useful").drop("useful"), "key"))
    weights = shared.groupBy("id").agg(F.sum("members").alias("weight"))
    centre = F.max(F.struct("weight", (-F.col("id")).alias("order"))).alias("centre")
    centres = shared.join(weights, "id").groupBy("key").agg(centre)
    star = settled(
        shared.join(centres.select("key", (-F.col("centre.order")).alias("pivot")), "key")
        .filter("id <> pivot")
        .select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"))
        .distinct()
    )
    links = settled(verify(star))
    known = connected_components(links)

    placed = shared.drop("members").join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_keys = (
        placed.groupBy("key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .filter("low < high")
        .select("key")
    )
    opened = settled(placed.join(open_keys, "key"))
    opened = settled(narrowed(opened))
    apart = (F.col("l.key") == F.col("r.key")) & (F.col("l.id") < F.col("r.id"))
    apart &= (F.col("l.component") != F.col("r.component")) & possible("l", "r")
    rest = opened.alias("l").join(opened.alias("r"), apart).select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct()
    more = settled(verify(rest.join(star, ["a", "b"], "left_anti")))
    if more.isEmpty():
        return known
    return connected_components(links.unionByName(more))
