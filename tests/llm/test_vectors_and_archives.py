"""Embedding groups against all pairs, and an exact round trip of web archives."""

import hashlib

import numpy as np

from strata.llm.vector_graph import near_duplicate_vectors
from strata.llm.web_archive import read_archives, write_archives


def test_vector_links_equal_those_of_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    vectors = [(centres[i % 12] + 0.2 * draw.normal(size=16)).tolist() for i in range(400)]
    vectors += [vectors[0], vectors[0], [0.0] * 16, None, [float("nan")] * 16, [None] + [1.0] * 15]
    rows = [(i, v, None if i == 5 else i % 2) for i, v in enumerate(vectors)]
    usable = [i for i, v, label in rows if label is not None and i < 402]
    units = np.array([vectors[i] for i in usable])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([i % 2 for i in usable])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    lowest = np.array(usable)
    for _ in range(20):
        lowest = np.where(linked, lowest, 10**6).min(axis=1)
    expected = {i: (0, i) for i in range(len(rows))}
    expected |= {i: (int(linked[k].sum()) - 1, int(lowest[k])) for k, i in enumerate(usable)}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for shard_rows in (10_000, 60):
        got = near_duplicate_vectors(table, shard_rows=shard_rows).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_archives_read_back_from_any_byte_ranges(spark, scratch):
    html = "<p>made-up page</p>" * 20
    noise = np.random.default_rng(1).integers(32, 1000, 3_000_000).astype(np.uint32).tobytes().decode("utf-32-le")
    pages = [(4, None, html), (2, "http://x/é", html), (3, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "a" * 17_000_000), (8, "u", noise)]
    path = f"{scratch}/archives"
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), path)
    for range_bytes in (1 << 25, 70_001):
        got = {r.page_id: r for r in read_archives(spark, path, range_bytes).collect()}
        assert len(got) == len(pages)
        for page, _, text in pages:
            data = (text or "").encode()
            r = got[page]
            assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
            assert (r.record_type, r.refers_to) == (("revisit", 2) if page == 4 else ("response", None))
            assert page == 4 or bytes(r.payload) == data
