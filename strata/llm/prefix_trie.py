"""A trie over conversations: what do they share from their first turn on?

Each conversation becomes a path, one fixed-size block per turn that names the turn's role
and text. The trie is built by bursting. All paths start in one container at the root; a
container with too many paths is burst: its head becomes a node of its own and its paths
move into one container for each next turn. What is left are containers of bounded size,
each of which is sorted and swept into nodes in one task, and a small upper trie of heads.

Equal conversations are one path with a count, so copies never fill a container.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import settled
from strata.operators.joins import lookup_join

#: Paths in a container before it is burst.
CONTAINER_PATHS = 1_000
#: Bytes that name a turn in a path: a digest of role and text, then the text's size.
BLOCK = 24
#: Nodes that a task hands over at a time.
NODES_PER_BATCH = 10_000
#: Consecutive ids that are joined to one piece of text before they are hashed.
IDS_PER_PIECE = 1 << 16

_NODE = (
    "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)
_NO_ENDS = hashlib.sha256().hexdigest()


def _block(role: Column, text: Column) -> Column:
    """The block of a turn in hexadecimal digits."""
    named = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.md5(named), F.lpad(F.hex(F.octet_length(text)), 16, "0"))


def _prefix(path: Column, depth: Column | int) -> Column:
    return F.substring(path, F.lit(1), F.lit(BLOCK) * depth)


def _depth(path: Column) -> Column:
    return (F.octet_length(path) / BLOCK).cast("int")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash the pieces of each path, which arrive in order, one after another."""
    path, state, members, first = None, None, 0, None
    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            if path is None or row.path != path:
                if path is not None:
                    done.append((path, members, first, state.hexdigest()))
                path, state, members, first = row.path, hashlib.sha256(), 0, row.first
            else:
                state.update(b",")
            state.update(row.ids.encode())
            members += row.members
        yield pd.DataFrame(done, columns=["path", "members", "first", "ends"])
    if path is not None:
        yield pd.DataFrame([(path, members, first, state.hexdigest())], columns=["path", "members", "first", "ends"])


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Distinct paths with their members, the smallest id and a digest of all ids."""
    blocks = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", _block(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("block")
    )
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("turn", "block"))), lambda turn: turn["block"])
    spoken = blocks.groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))
    members = (
        conversations.filter("conv_id IS NOT NULL").select("conv_id").distinct().join(spoken, "conv_id", "left")
    ).select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))
    # A piece holds a bounded range of ids; only the pieces' text passes through one task.
    pieces = members.groupBy("path", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(
        F.count(F.lit(1)).alias("members"),
        F.min("conv_id").alias("first"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )
    return (
        pieces.repartition("path")
        .sortWithinPartitions("path", "piece")
        .mapInPandas(_digests, "path binary, members long, first long, ends string")
    )


def _common_depth(one: bytes, other: bytes, depth: int) -> int:
    """How many turns two paths share that agree in the first ``depth``."""
    while len(one) > depth * BLOCK and one[depth * BLOCK : (depth + 1) * BLOCK] == other[depth * BLOCK : (depth + 1) * BLOCK]:
        depth += 1
    return depth


def _sweep(top: int, paths: Iterable[tuple]) -> list[tuple]:
    """The nodes of the container that starts at depth ``top``, from its head down.

    Sorted paths visit the trie in depth-first order: the nodes of a path that the one
    before it has too are open already, the rest are new.
    """
    nodes, branch, previous = [], [], b""
    for row in paths:
        depth = len(row.path) // BLOCK
        del branch[_common_depth(previous, row.path, top) + 1 - top :]
        for level in range(top + len(branch), depth + 1):
            size = int.from_bytes(row.path[level * BLOCK - 8 : level * BLOCK], "big") if level else 0
            nodes.append([level, branch[-1] if branch else -1, None, 0, 0, 0, 0, size, _NO_ENDS])
            branch.append(len(nodes) - 1)
        end = nodes[branch[-1]]
        end[2], end[3], end[8] = row.first, row.members, row.ends
        previous = row.path
    # Children follow their parents, so one pass from the end hands all sums upwards.
    for node in reversed(nodes):
        level, parent, first, members, children, leaves, saved, size, _ = node
        node[5] = leaves or 1
        node[6] = saved + (members - 1) * size
        if parent >= 0:
            above = nodes[parent]
            above[2] = first if above[2] is None else min(above[2], first)
            above[3] += members
            above[4] += 1
            above[5] += node[5]
            above[6] += node[6]
    head = previous[: max(0, top - 1) * BLOCK]
    return [
        (node[2], node[0], nodes[node[1]][2] if node[1] >= 0 else None, *node[3:7], node[8], None if node[1] >= 0 else head)
        for node in nodes
    ]


def _sweep_containers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of all containers of a partition, whose paths arrive container by container."""
    names = [*(column.split()[0] for column in _NODE.split(", ")), "head"]
    paths = (row for batch in batches for row in batch.itertuples(index=False))
    nodes = []
    for (top, _), inside in groupby(paths, key=lambda row: (row.top, row.container)):
        nodes += _sweep(top, inside)
        if len(nodes) >= NODES_PER_BATCH:
            yield pd.DataFrame(nodes, columns=names).astype({"parent_conv_id": "Int64"})
            nodes = []
    yield pd.DataFrame(nodes, columns=names).astype({"parent_conv_id": "Int64"})


def _burst(paths: DataFrame, container_paths: int) -> tuple[DataFrame, DataFrame]:
    """Give every path its container; returns (paths with top, paths that end at a head).

    ``top`` is the depth at which a path's container starts.
    """
    level, waiting, placed, ended = 0, paths, [], []
    while True:
        keyed = waiting.withColumn("prefix", _prefix(F.col("path"), level))
        crowded = settled(
            keyed.groupBy("prefix").count().filter(F.col("count") > container_paths).select(F.col("prefix").alias("head"))
        )
        if crowded.isEmpty():
            return _union([*placed, waiting.withColumn("top", F.lit(level))]), _union(ended or [paths.limit(0)])
        calm = lookup_join(keyed, crowded, F.col("prefix"), F.col("head"), "left_anti").drop("prefix")
        placed.append(calm.withColumn("top", F.lit(level)))
        burst = settled(lookup_join(keyed, crowded, F.col("prefix"), F.col("head"), "left_semi").drop("prefix"))
        ended.append(burst.filter(_depth(F.col("path")) == level))
        waiting = burst.filter(_depth(F.col("path")) > level)
        level += 1


def _union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.unionByName(frame)
    return whole


def _heads(tops: DataFrame, ended: DataFrame) -> DataFrame:
    """The burst nodes, summed up from the containers below them and the paths that end there."""
    none = F.lit(0).cast("long")
    below = tops.select(
        F.col("head").alias("path"),
        F.col("conv_id").alias("first"),
        F.col("n_convs").alias("members"),
        F.lit(1).cast("long").alias("children"),
        "n_leaves",
        "saved_tokens",
        F.lit(None).cast("string").alias("ends"),
    )
    here = ended.select(
        "path", "first", "members", none.alias("children"), none.alias("n_leaves"), none.alias("saved_tokens"), "ends"
    )
    direct = below.unionByName(here).groupBy("path").agg(
        F.min("first").alias("first"),
        *[F.sum(c).alias(c) for c in ("members", "children", "n_leaves", "saved_tokens")],
        F.max("ends").alias("ends"),
    )
    above = F.explode(F.sequence(F.lit(0), _depth(F.col("path")))).alias("depth")
    at = F.col("depth") == _depth(F.col("path"))
    heads = (
        direct.select("*", above)
        .groupBy(_prefix(F.col("path"), F.col("depth")).alias("head"), "depth")
        .agg(
            F.min("first").alias("conv_id"),
            F.sum("members").alias("n_convs"),
            F.sum(F.when(at, F.col("children")).otherwise(0)).alias("children"),
            F.sum("n_leaves").alias("n_leaves"),
            F.sum("saved_tokens").alias("below"),
            F.max(F.when(at, F.col("ends"))).alias("ends"),
        )
    )
    heads = settled(heads)
    size = F.conv(F.hex(F.substring("head", -8, 8)), 16, 10).cast("long")
    own = F.when(F.col("depth") > 0, (F.col("n_convs") - 1) * size).otherwise(0)
    upwards = (
        heads.select("head", "depth", own.alias("own"), F.explode(F.sequence(F.lit(0), "depth")).alias("up"))
        .groupBy(_prefix(F.col("head"), F.col("up")).alias("head"))
        .agg(F.sum("own").alias("saved"), F.count_if(F.col("up") == F.col("depth") - 1).alias("inner"))
    )
    return heads.join(upwards, "head").select(
        "conv_id",
        "depth",
        "n_convs",
        (F.col("children") + F.col("inner")).alias("n_children"),
        "n_leaves",
        (F.col("below") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends", F.lit(_NO_ENDS)).alias("ends_sha256"),
        F.col("head").alias("path"),
    )


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, container_paths: int = CONTAINER_PATHS
) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored.
    ``conversations`` lists all conv_ids if some have no turns. Turns are ordered by turn,
    NULL first; equal turn numbers in a fixed order by content. A NULL role or text counts
    as empty, and rows without a conv_id are left out. No conversations give no nodes.

    conv_id         smallest conversation that begins so
    depth           turns in the beginning
    parent_conv_id  conv_id of the beginning that is one turn shorter (NULL at the root)
    n_convs         conversations that begin so
    n_children      distinct next turns
    n_leaves        beginnings below this one that none continues
    saved_tokens    bytes of text that storing shared turns once saves from here on down
    ends_sha256     SHA-256 of the sorted ids of conversations that end here

    The path of one conversation (24 bytes a turn) has to fit into a row.
    """
    paths = settled(conversation_paths(turns, turns if conversations is None else conversations))
    placed, ended = _burst(paths, container_paths)
    swept = settled(
        placed.withColumn("container", _prefix(F.col("path"), F.col("top")))
        .repartition("top", "container")
        .sortWithinPartitions("top", "container", "path")
        .mapInPandas(_sweep_containers, f"{_NODE}, head binary")
    )
    inner = swept.filter("head IS NULL").drop("head")
    tops = swept.filter("head IS NOT NULL").drop("parent_conv_id")
    heads = settled(_heads(tops.filter("depth > 0"), ended))
    parent = F.when(F.col("depth") > 0, _prefix(F.col("path"), F.col("depth") - 1)).alias("above")
    hanging = tops.withColumnRenamed("head", "above").withColumn("above", F.when(F.col("depth") > 0, F.col("above")))
    hanging = hanging.unionByName(heads.select("*", parent).drop("path"))
    parents = heads.select("path", F.col("conv_id").alias("parent_conv_id"))
    joined = lookup_join(hanging, parents, F.col("above"), F.col("path"), "left")
    return inner.unionByName(joined.select(*inner.columns))
