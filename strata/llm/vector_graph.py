"""Near-duplicate embeddings by range search on a robust-pruned neighbour graph.

Vectors are compared only within one label (and one dimension). Spark first cuts each
label's vectors into shards of bounded size: an oversized shard is split around centres
fitted on a bounded sample, and a vector near a border goes to every side within reach,
so that similar vectors meet in some shard. In a shard's task

1. small overlapping clusters each build the neighbour lists of their members, pruned so
   that every list keeps links in all directions, and a vector's lists are united;
2. every vector is looked up by a greedy walk from the clusters' medoids and the walk is
   widened to all graph neighbours within range;
3. similarities of what was found are verified in double precision; and
4. a sample of lookups is compared with an exact scan. If the walk found too few, it is
   repeated with longer lists and a wider range, and at last by the exact scan.

A pair that meets in several shards is counted in the first of them only, so shards
return one row per vector instead of pairs, however large a group of copies is. Equal
vectors are one item from the start. A dense shard that no centre can split is dealt
out in blocks that meet pairwise, so all of it is still compared within bounded tasks.

Vectors that are NULL or zero, or hold NULL, NaN or infinite components, and vectors
with a NULL label are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.tables import settled

#: Least cosine of linked vectors.
SIMILARITY = 0.93
#: Most vectors compared in one task.
SHARD_ROWS = 16_384
#: Vectors of an oversized shard that its centres are fitted on.
SAMPLE_ROWS = 4_096
MAX_CENTRES = 32
#: Vectors of the clusters that build neighbour lists together.
CLUSTER_ROWS = 1_024
NEIGHBOURS = 24
PRUNING = 1.2
#: Share of a lookup sample's neighbours that the graph search must find.
LEAST_RECALL = 0.99
AUDIT_LOOKUPS = 128

_SHARD_COLUMNS = "id long, copies long, vector array<double>, shard string, sides array<long>, block int, cross boolean"


def near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """One row per vector: its id, n_links, component_id and kept.

    n_links counts the other vectors of the same label with a cosine of 0.93 or more,
    component_id is the smallest id reachable over such links, the vector's own
    included, and kept marks the vectors that have their own id there.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
        F.col(label_column).cast("string").alias("label"),
    )
    usable = F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0),
        F.lit(False),
    )
    valid = rows.filter(usable & F.col("label").isNotNull() & F.col("id").isNotNull())
    same = ["label", "vector"]
    items = settled(valid.groupBy(*same).agg(F.min("id").alias("item"), F.count(F.lit(1)).alias("copies")))
    shards = _sharded(
        items.select(
            F.col("item").alias("id"),
            "copies",
            "vector",
            F.concat_ws("/", "label", F.size("vector").cast("string")).alias("shard"),
            F.array().cast("array<long>").alias("sides"),
            F.lit(0).alias("block"),
            F.lit(False).alias("cross"),
        ),
        shard_rows,
    )
    found = settled(shards.groupBy("shard").applyInPandas(search_shard, "id long, n_links long, root long"))
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.filter("root <> id"), "id", "root")
    placed = (
        items.withColumnRenamed("item", "id")
        .join(links, "id", "left")
        .join(groups, "id", "left")
        .select(
            *same,
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    members = valid.join(placed, same).select("id", "n_links", "component")
    component = F.coalesce("component", "id")
    return (
        rows.select("id")
        .join(members, "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            (component == F.col("id")).alias("kept"),
        )
    )


# -- shards of bounded size -------------------------------------------------------------
def _sharded(rows: DataFrame, shard_rows: int) -> DataFrame:
    """``rows`` dealt out to shards of at most about ``shard_rows`` vectors."""
    done = None
    before = None
    while True:
        sizes = settled(rows.groupBy("shard").agg(F.count(F.lit(1)).alias("members")))
        large = sizes.filter(F.col("members") > shard_rows)
        small = rows.join(large, "shard", "left_anti")
        done = small if done is None else done.unionByName(small)
        if large.isEmpty():
            return done
        if before is not None:
            # A shard that the last split hardly made smaller is dense: no centre divides it.
            parent = F.regexp_replace("shard", ":[0-9]+$", "").alias("parent")
            grown = large.select("shard", "members", parent).join(
                before.select(F.col("shard").alias("parent"), F.col("members").alias("was")), "parent", "left"
            )
            dense = grown.filter("members > 0.7 * was").select("shard", "members")
            done = done.unionByName(_in_blocks(rows.join(dense, "shard"), shard_rows))
            large = large.join(dense.select("shard"), "shard", "left_anti")
        oversized = rows.join(large, "shard")
        in_sample = F.pmod(F.xxhash64("id"), F.col("members")) < SAMPLE_ROWS
        centres = oversized.filter(in_sample).groupBy("shard").applyInPandas(
            _centre_fitter(shard_rows), "shard string, centres array<array<double>>"
        )
        rows = settled(oversized.join(centres, "shard").mapInPandas(_assign, _SHARD_COLUMNS))
        before = large


def _in_blocks(rows: DataFrame, shard_rows: int) -> DataFrame:
    """Deal each shard out to blocks, and a copy of each block to every pair with another."""
    blocks = F.ceil(2 * F.col("members") / shard_rows).cast("int")
    block = F.pmod(F.xxhash64("id"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    dealt = rows.withColumn("block", block).select("*", other)
    pair = F.concat_ws("-", F.least("block", "other"), F.greatest("block", "other"))
    return dealt.select(
        "id",
        "copies",
        "vector",
        F.concat_ws("|", "shard", pair).alias("shard"),
        "sides",
        "block",
        (F.col("block") != F.col("other")).alias("cross"),
    ).withColumn("cross", F.split(F.substring_index("shard", "|", -1), "-")[0] != F.split("shard", "-")[F.size(F.split("shard", "-")) - 1])


def _units(column: pd.Series) -> np.ndarray:
    """Vectors as rows of length one; scaling by the largest component avoids overflow."""
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _fit(units: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``count`` clusters by spherical k-means from evenly spread first centres."""
    centres = units[np.linspace(0, len(units) - 1, count).astype(int)]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def _reach(dimension: int) -> float:
    """How much closer one centre than another can be to one of two linked vectors only.

    Linked vectors lie at most sqrt(2 - 2 * 0.93) apart; along the direction between
    two centres that is two standard deviations of this much.
    """
    return 2 * np.sqrt(2 - 2 * SIMILARITY) * np.sqrt(2 / dimension)


def _centre_fitter(shard_rows: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        count = int(np.clip(np.ceil(4 * sample["members"].iloc[0] / shard_rows), 2, MAX_CENTRES))
        units = _units(sample.sort_values("id")["vector"])
        centres = _fit(units, min(count, len(units)))
        return pd.DataFrame({"shard": [sample["shard"].iloc[0]], "centres": [centres.tolist()]})

    return fit


def _assign(batches):
    """Send each vector to every centre that a linked vector's nearest centre may be."""
    for batch in batches:
        for shard, part in batch.groupby("shard"):
            centres = np.array([list(c) for c in part["centres"].iloc[0]])
            scores = _units(part["vector"]) @ centres.T
            near = scores >= scores.max(axis=1, keepdims=True) - _reach(centres.shape[1])
            mask = near @ (1 << np.arange(len(centres), dtype=np.int64))
            row, side = np.nonzero(near)
            out = part.iloc[row][["id", "copies", "vector", "block", "cross"]].copy()
            out["shard"] = [f"{shard}:{k}" for k in side]
            out["sides"] = [
                [*old, int(mask[r]) & ((1 << int(k)) - 1)]
                for old, r, k in zip(part["sides"].iloc[row], row, side, strict=True)
            ]
            yield out[["id", "copies", "vector", "shard", "sides", "block", "cross"]]


# -- search within a shard --------------------------------------------------------------
def _pruned_lists(units: np.ndarray, length: int) -> np.ndarray:
    """Neighbour lists of a cluster: the nearest first, dropping what a kept one leads to."""
    count = len(units)
    width = min(count - 1, 3 * length)
    if width < 1:
        return np.full((count, length), -1)
    similar = units @ units.T
    np.fill_diagonal(similar, -2)
    nearest = np.argpartition(-similar, width - 1, axis=1)[:, :width]
    row = np.arange(count)[:, None]
    nearest = nearest[row, np.argsort(-similar[row, nearest], axis=1, kind="stable")]
    apart = 2 - 2 * similar[row, nearest]
    alive = np.ones(nearest.shape, bool)
    lists = np.full((count, length), -1)
    for k in range(length):
        some = alive.any(axis=1)
        if not some.any():
            break
        place = alive.argmax(axis=1)
        chosen = nearest[np.arange(count), place]
        lists[some, k] = chosen[some]
        between = 2 - 2 * similar[chosen[:, None], nearest]
        alive &= PRUNING**2 * between > apart
        alive[np.arange(count), place] = False
    return lists


def _graph(units: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """United neighbour lists of all clusters (bounds, neighbours) and the clusters' medoids."""
    count = len(units)
    centres = _fit(units[:: max(1, count // SAMPLE_ROWS)], max(1, -(-2 * count // CLUSTER_ROWS)))
    scores = units @ centres.T
    order = np.argsort(-scores, axis=1)[:, :2]
    sources, targets, medoids = [], [], []
    for c in range(len(centres)):
        members = np.flatnonzero((order == c).any(axis=1))
        if not len(members):
            continue
        medoids.append(members[scores[members, c].argmax()])
        for first in range(0, len(members), 4 * CLUSTER_ROWS):
            part = members[first : first + 4 * CLUSTER_ROWS]
            lists = _pruned_lists(units[part], length)
            at, k = np.nonzero(lists >= 0)
            sources.append(part[at])
            targets.append(part[lists[at, k]])
    medoids = np.unique(medoids)
    a, b = np.concatenate([*sources, medoids]), np.concatenate([*targets, np.roll(medoids, 1)])
    edges = np.unique(np.concatenate([a * count + b, b * count + a]))
    return np.searchsorted(edges, np.arange(count + 1) * count), edges % count, medoids


def _neighbours(graph: tuple, lookups: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (lookup, neighbour) pairs of the given (lookup, node) pairs."""
    bounds, targets, _ = graph
    sizes = bounds[nodes + 1] - bounds[nodes]
    starts = np.repeat(bounds[nodes] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
    return np.repeat(lookups, sizes), targets[starts + np.arange(sizes.sum())]


def _range_search(units: np.ndarray, graph: tuple, wanted: np.ndarray, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (position in ``wanted``, node) within range that the graph search finds."""
    count = len(units)
    seen = np.zeros((len(wanted), count), bool)
    medoids = graph[2]
    at = medoids[(units[wanted] @ units[medoids].T).argmax(axis=1)]
    best = np.einsum("ij,ij->i", units[wanted], units[at])
    active = np.arange(len(wanted))
    while len(active):
        # One greedy step of every lookup that still comes closer to its vector.
        lookup, node = _neighbours(graph, active, at[active])
        score = np.einsum("ij,ij->i", units[wanted[lookup]], units[node])
        order = np.lexsort((score, lookup))
        last = order[np.flatnonzero(np.diff(lookup[order], append=-1))]
        better = last[score[last] > best[lookup[last]] + 1e-12]
        active = lookup[better]
        at[active], best[active] = node[better], score[better]
    # The walk ends at the vector itself or beside it; the search widens from both.
    lookup = np.concatenate([np.arange(len(wanted))] * 2)
    node = np.concatenate([at, wanted])
    found_lookup, found_node = [], []
    while len(lookup):
        fresh = np.unique(lookup * count + node)
        lookup, node = fresh // count, fresh % count
        new = ~seen[lookup, node]
        lookup, node = lookup[new], node[new]
        seen[lookup, node] = True
        score = np.einsum("ij,ij->i", units[wanted[lookup]], units[node])
        linked = (score >= SIMILARITY) & (node != wanted[lookup])
        found_lookup.append(lookup[linked])
        found_node.append(node[linked])
        near = score >= slack
        lookup, node = _neighbours(graph, lookup[near], node[near])
    return np.concatenate(found_lookup), np.concatenate(found_node)


def _exact_search(units: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (position in ``wanted``, node) within range by comparing with every vector."""
    linked = units[wanted] @ units.T >= SIMILARITY
    linked[np.arange(len(wanted)), wanted] = False
    return np.nonzero(linked)


def _searcher(units: np.ndarray) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A range search over ``units`` whose recall on a sample of lookups was high enough."""
    sample = np.unique(np.linspace(0, len(units) - 1, AUDIT_LOOKUPS).astype(int))
    truth = len(_exact_search(units, sample)[0])
    # A path to a vector within range may lead through vectors at up to twice the angle.
    slack = np.cos(2 * np.arccos(SIMILARITY))
    for length, least in ((NEIGHBOURS, slack), (2 * NEIGHBOURS, slack - 0.2)):
        graph = _graph(units, length)
        if len(_range_search(units, graph, sample, least)[0]) >= LEAST_RECALL * truth:
            return lambda wanted, graph=graph, least=least: _range_search(units, graph, wanted, least)
    return lambda wanted: _exact_search(units, wanted)


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the groups of linked vectors; ``root`` holds each vector's smallest member."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def search_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """Per vector of a shard: the links this shard counts, and the smallest id it reaches here."""
    shard = shard.sort_values("id", ignore_index=True)
    count = len(shard)
    links, root = np.zeros(count, np.int64), np.arange(count)
    if count > 1:
        units = _units(shard["vector"])
        copies, block = shard["copies"].to_numpy(), shard["block"].to_numpy()
        sides = np.array([list(s) for s in shard["sides"]], np.int64).reshape(count, -1)
        cross = bool(shard["cross"].iloc[0])
        search = _searcher(units)
        for first in range(0, count, 256):
            wanted = np.arange(first, min(first + 256, count))
            lookup, node = search(wanted)
            lookup = wanted[lookup]
            # Counted elsewhere: pairs that also met on an earlier side, or within one block.
            counted = ~(sides[lookup] & sides[node]).any(axis=1)
            if cross:
                counted &= block[lookup] != block[node]
            np.add.at(links, lookup[counted], copies[node[counted]])
            _join_roots(root, lookup, node)
    ids = shard["id"].to_numpy()
    return pd.DataFrame({"id": ids, "n_links": links, "root": ids[root]})
