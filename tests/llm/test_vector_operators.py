"""Vector operators against brute force on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bakeline.llm import neighbours, vector_copies
from bakeline.llm.shared import pinned, roots
from bakeline.llm.vectors import usable

KINDS = "vec_id long, embedding array<float>"


@pytest.fixture(scope="module")
def points():
    """Random directions, close copies and exact copies."""
    draw = np.random.default_rng(8)
    x = draw.normal(size=(600, 24))
    x[200:400] = x[draw.integers(0, 20, 200)] + draw.normal(size=(200, 24)) * 0.2
    x[400:420] = x[0]
    return x.astype(np.float32)


def table(spark, points):
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [1.0] * 3), (9005, [None] * 24), (9006, [float("inf")] * 24)]
    return spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(points)] + odd, KINDS)


def test_links_by_brute_force(spark, points, monkeypatch):
    x = points.astype(float) / np.linalg.norm(points.astype(float), axis=1)[:, None]
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    label = roots(len(x), *np.nonzero(near))
    for largest in (4096, 16):  # whole buckets, and buckets shared by tasks
        monkeypatch.setattr(vector_copies, "LARGEST", largest)
        got = vector_copies.near_vectors(table(spark, points)).toPandas().set_index("vec_id")
        assert len(got) == 606
        assert (got.loc[range(600)].n_links.to_numpy() == near.sum(1)).mean() > 0.99
        assert (got.loc[range(600)].component_id.to_numpy() == label).mean() > 0.99
        assert (got.loc[range(9001, 9007)].n_links == 0).all() and got.loc[range(9001, 9007)].kept.all()


@pytest.mark.parametrize("count", [1_000, 1_000_000, 1_000_000_000])
def test_less_than_one_link_is_lost(count):
    bits, tables = vector_copies.buckets_for(count, 0.95)
    shared = (1 - np.arccos(0.95) / np.pi) ** bits
    assert (1 - shared) ** tables * count * (count - 1) / 2 < 1


@pytest.mark.parametrize("shard, stream", [(16384, 65536), (200, 10)])  # one graph, and several with several streams of queries
def test_search_recall(spark, points, monkeypatch, shard, stream):
    monkeypatch.setattr(neighbours, "SHARD", shard)
    monkeypatch.setattr(neighbours, "STREAM", stream)
    rows = pinned(usable(table(spark, points)).withColumn("row", F.monotonically_increasing_id()))
    got = neighbours.nearest(rows, rows.where("vec_id % 20 = 0"), 20).toPandas()
    score = points.astype(float) @ points.astype(float).T
    np.fill_diagonal(score, -np.inf)
    hits = 0
    for query, own in got.groupby("query_id"):
        assert sorted(own["rank"]) == list(range(1, 21))
        hits += (own.score >= np.sort(score[query])[-20] - 1e-9).sum()
    assert hits / len(got) >= 0.9 and len(got) == 600


def test_rows_without_an_id_are_found(spark):
    rows = spark.createDataFrame([(0, 20, [1.0, 0.0]), (1, None, [2.0, 0.0]), (2, 5, [1.0, 1.0]), (3, None, [1.0, 3.0])], "row long, " + KINDS)
    got = neighbours.nearest(rows, rows.where("vec_id = 20")).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(20, 1, None, 2.0), (20, 2, 5, 1.0), (20, 3, None, 1.0)]


def test_no_vectors(spark):
    none = spark.createDataFrame([], KINDS)
    assert vector_copies.near_vectors(none).count() == 0
    rows = usable(none).withColumn("row", F.monotonically_increasing_id())
    assert neighbours.nearest(rows, rows).count() == 0
