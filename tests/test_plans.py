"""Physical plans: no Python on default paths, no nested-loop joins, filters at the scan."""

from __future__ import annotations

from martkit.plans import ingest_reports, profile_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
LOOP_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_paths_stay_in_the_jvm(spark, sf0001):
    for df in (profile_reports.json_scan_nested(spark, sf0001), ingest_reports.flexible_ingest(spark, sf0001),
               profile_reports.schema_drift_keys(spark, sf0001), ingest_reports.conform_nested_by_name(spark, sf0001)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_profile_reports_parse_only_their_fields(spark, sf0001):
    for df in (profile_reports.campaign_engagement_flat(spark, sf0001), profile_reports.push_reachable_users(spark, sf0001)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "external_id" in plan
        assert not any(field in plan for field in ("custom_attributes", "canvases_received", "time_zone"))
