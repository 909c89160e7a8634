"""The conversation trie against a brute-force trie over made-up turns."""

import collections
import hashlib
import random

import pytest

from strata.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def brute_force(paths):
    """All nodes of a trie over {conv_id: turns}."""
    members, children, nodes = collections.defaultdict(list), collections.defaultdict(set), {}
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    for path in sorted(members, key=len, reverse=True):
        ends = ",".join(str(c) for c in sorted(members[path]) if paths[c] == path)
        saved = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        nodes[path] = (
            min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
            len(children[path]), sum(nodes[c][5] for c in children[path]) or 1,
            saved + sum(nodes[c][6] for c in children[path]), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return collections.Counter(nodes.values())


@pytest.mark.parametrize("container_paths", [1, 7, 1_000])
def test_nodes_equal_those_of_a_brute_force_trie(spark, container_paths):
    # Made-up chat turns; many conversations begin alike, and some are copies.
    draw = random.Random(11)
    said = [("user", "hello"), ("bot", "hi é"), ("user", ""), ("", "hello"), ("use", "rhello")]
    paths = {c: tuple(said[min(draw.randrange(9), 4)] for _ in range(draw.randrange(7))) for c in range(160)}
    paths |= {c + 200_000: paths[c] for c in range(60)}
    rows = [(c, t, role or None, text or None, "x") for c, path in paths.items() for t, (role, text) in enumerate(path)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*paths, 5, None]], "conv_id long")
    got = prefix_trie(spark.createDataFrame([*rows, (None, 0, "user", "lost", "x")], SCHEMA), ids, container_paths)
    assert collections.Counter(map(tuple, got.collect())) == brute_force(paths)


def test_turns_without_a_number_come_first_and_no_turns_give_no_nodes(spark):
    # Made-up chat turns.
    turns = spark.createDataFrame([(1, 0, "a", "x", ""), (1, None, "b", "y", ""), (2, 0, "b", "y", "")], SCHEMA)
    got = collections.Counter(map(tuple, prefix_trie(turns).collect()))
    assert got == brute_force({1: (("b", "y"), ("a", "x")), 2: (("b", "y"),)})
    assert prefix_trie(turns.limit(0)).count() == 0
