"""Connected components, sketches and models against brute force or held-out data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from paygrid import jobs
from paygrid.functions.money import cents_sum
from paygrid.operators import graph, models
from paygrid.sources.tables import load


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    # Made-up graph: a long chain (deep), a star (hot node), random pairs and repeats.
    edges = [(i, i + 1) for i in range(1, 60)]
    edges += [(1000, 1000 + i) for i in range(1, 80)]
    edges += [(rng.randint(2000, 2300), rng.randint(2000, 2300)) for _ in range(200)]
    edges += edges[:30]
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame([(min(a, b), max(a, b)) for a, b in edges], "a long, b long")
    got = {r["node"]: r["label"] for r in graph.connected_components(df.distinct()).collect()}
    assert got == _union_find(edges)


def test_gift_network_on_tables(spark, sf01):
    rows = jobs.gift_network_components(spark, sf01).collect()
    comp = {r["userid"]: r["component"] for r in rows}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    for r in rows:
        assert r["component"] <= r["userid"]
        assert r["component_size"] == sizes[r["component"]]


def test_approx_payers_within_bounds(spark, sf01):
    approx = {(r["dt"], r["region"]): r["payers_approx"]
              for r in jobs.approx_daily_payers(spark, sf01).collect()}
    exact = {(r["day"], r["locale"]): r["n"] for r in
             jobs.user_day_revenue(spark, sf01).groupBy("day", "locale")
             .agg(F.countDistinct("userid").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        if n < 100:
            assert approx[key] == n
        else:
            assert abs(approx[key] - n) <= 0.05 * n


def test_monthly_sketch_rollup(spark, sf01):
    approx = {(r["month"], r["region"]): r["payers_approx"]
              for r in jobs.payer_sketch_rollup(spark, sf01).collect()}
    exact = {(r["m"], r["locale"]): r["n"] for r in
             jobs.user_day_revenue(spark, sf01)
             .groupBy(F.trunc("day", "month").alias("m"), "locale")
             .agg(F.countDistinct("userid").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(0.05 * n, 0)


def test_spend_quantiles_are_observed_ranks(spark, sf01):
    udr = jobs.user_day_revenue(spark, sf01)
    spend = (udr.groupBy("userid", F.trunc("day", "month").alias("month"),
                         F.col("locale").alias("region"))
             .agg(cents_sum("gross_rev").alias("s")).filter(F.col("s").isNotNull()).collect())
    groups = {}
    for r in spend:
        groups.setdefault((r["month"], r["region"]), []).append(r["s"])
    for r in jobs.user_spend_quantiles(spark, sf01).collect():
        values = sorted(groups[(r["month"], r["region"])])
        assert r["users"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            target = q * len(values)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            slack = max(1, 0.01 * len(values))
            assert any(abs(rank - target) <= slack + 1 for rank in ranks)


def test_return_model_beats_chance(spark, sf01):
    auc, positives = models.return_model_holdout(load(spark, sf01, grids=False), "2024-06-15")
    assert 0.0 < positives < 1.0
    assert auc > 0.6


def test_crown_forecast_holdout(spark, sf01):
    row = models.crown_forecast_holdout(load(spark, sf01, grids=False), "2024-06-15").first()
    assert row["days"] > 0
    assert row["forecast_acc"] >= row["profile_acc"]


@pytest.mark.parametrize("step", [1, -1])
def test_long_chains_settle(spark, step):
    """A chain of 400 users is one component, whichever way its ids run."""
    ids = list(range(1, 401))[::step]
    chain = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    assert {tuple(r) for r in graph.connected_components(chain).collect()} == {(i, 1) for i in ids}
