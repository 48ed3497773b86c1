"""Sketch-based reports against exact computations: distinct counts within 5%, quantiles within
the promised rank error."""

from __future__ import annotations

from pyspark.sql import functions as F

from martkit.plans import order_reports, profile_reports, reach_reports
from martkit.sources.tables import SourceTables


def _within(approx: dict, exact: dict, rel: float = 0.05):
    assert set(approx) == set(exact)
    for key, value in exact.items():
        assert abs(approx[key] - value) <= rel * value, (key, approx[key], value)


def test_distinct_diner_estimates(spark, sf001):
    pairs = reach_reports.delivery_reach(spark, sf001)
    exact = {r[0]: r[1] for r in pairs.groupBy("restaurant_id").agg(F.count_distinct("diner_id")).collect()}
    approx = {r[0]: r[1] for r in reach_reports.reach_distinct_diners_approx(spark, sf001).collect()}
    _within(approx, exact)
    diners = reach_reports.active_diners(spark, sf001)
    exact = {r[0]: r[1] for r in diners.groupBy("cbsa_name").agg(F.count_distinct("diner_id")).collect()}
    approx = {r[0]: r[1] for r in reach_reports.active_diners_approx_by_metro(spark, sf001).collect()}
    _within(approx, exact)


def test_campaign_reach_estimate(spark, sf001):
    flat = profile_reports.campaign_engagement_flat(spark, sf001).where(F.col("api_campaign_id").isNotNull())
    exact = {r[0]: r[1] for r in flat.groupBy("api_campaign_id").agg(F.count_distinct("external_id")).collect()}
    approx = {r[0]: r[1] for r in profile_reports.campaign_reach_approx(spark, sf001).collect()}
    _within(approx, exact)


def test_order_count_quantiles_rank_bound(spark, sf001):
    doa = SourceTables(spark, sf001).diner_order_agg
    values = {}
    for brand, count in doa.select("brand", "order_count").collect():
        values.setdefault(brand, []).append(count)
    for row in order_reports.order_count_quantiles(spark, sf001).collect():
        ordered = sorted(values[row["brand"]])
        n = len(ordered)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(1 for v in ordered if v < row[name])
            hi = sum(1 for v in ordered if v <= row[name])
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (row["brand"], name, row[name])
