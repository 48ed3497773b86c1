"""Parsing the profile export: reader edge cases, brand rules, line shapes, drift and merges.

Every profile line below is made up for the test.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from martkit.sources import profiles as P


def _lines(spark, texts, path="/landing/user_profiles/xxx_app/dt=2025-01-01/part-0000001.json"):
    rows = [(i, path, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, source_path string, line string")


def test_reader_edge_cases(spark):
    lines = _lines(spark, [
        '{"external_id": 10001, "country": true, "created_at": {"k": 1}, "random_bucket": "12"}',
        '{"external_id": "a", "random_bucket": "bad", "apps": [{"name": "x", "sessions": "many"}, {"sessions": 3}]}',
        '{"external_id": "b", "Email": "X@Y", "unknown": 1}',
        '{"external_id": "c", "email": "t',
        '   ',
        '',
        '[{"external_id": "d1"}, {"external_id": "d2"}]',
    ])
    recs = P.parse_profile_lines(lines, keep=("line_id",))
    rows = {r["line_id"]: r for r in recs.collect() if r["line_id"] != 6}
    assert rows[0]["external_id"] == "10001" and rows[0]["country"] == "true"
    assert json.loads(rows[0]["created_at"]) == {"k": 1}
    assert rows[0]["random_bucket"] is None
    assert rows[1]["random_bucket"] is None
    assert rows[1]["apps"][0]["name"] == "x" and rows[1]["apps"][0]["sessions"] is None
    assert rows[1]["apps"][1]["sessions"] == 3
    assert rows[2]["email"] is None
    assert all(rows[3][f] is None for f in P.PROFILE_FIELDS)
    assert 4 not in rows and 5 not in rows
    assert sorted(r["external_id"] for r in recs.where("line_id = 6").collect()) == ["d1", "d2"]
    assert recs.columns == ["line_id", *P.PROFILE_FIELDS]


def test_line_shapes(spark):
    cases = {'{"a": 1}': "object", '[{"a": 1}, {"b": 2}]': "object_array", "  ": "blank", "": "blank",
             '{"a": 1': "corrupt", "[1, 2]": "corrupt", "5": "corrupt", '"text"': "corrupt",
             "not json": "corrupt"}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r["line"]: r["s"] for r in df.select("line", P.json_shape(F.col("line")).alias("s")).collect()}
    assert got == cases


def test_unknown_keys_and_type_mismatches(spark):
    lines = _lines(spark, [
        '{"external_id": "1", "segment_score": 3, "Email": "x", "custom_attributes": {"tier": "gold", "zip_code": 1}}',
        '[{"random_bucket": "12", "total_revenue": "9.5"}, {"random_bucket": 1.5, "apps": {}}]',
        '{"custom_attributes": "flat", "marketing_opt_in": null}',
        '{"broken": ',
    ])
    objs = P.json_objects(lines, keep=())
    keys = sorted(r[0] for r in P.unknown_keys(objs).collect())
    assert keys == ["Email", "custom_attributes.tier", "marketing_opt_in", "segment_score"]
    mism = sorted(tuple(r) for r in P.type_mismatches(objs).collect())
    assert mism == [("apps", "object"), ("custom_attributes", "string"), ("random_bucket", "number"),
                    ("random_bucket", "string"), ("total_revenue", "string")]


def test_latest_per_key_incremental_equals_all_at_once(spark):
    rows = [("a", "2025-01-01", 1, 0, "old"), ("a", "2025-01-02", 0, 0, "new"), ("b", "2025-01-01", 5, 0, "x"),
            ("b", "2025-01-01", 5, 1, "y"), (None, "2025-01-03", 9, 0, "dropped")]
    df = spark.createDataFrame(rows, "external_id string, dt string, line_id long, record_pos int, email string") \
        .withColumn("dt", F.to_date("dt"))
    once = {r["external_id"]: r["email"] for r in P.latest_per_key(df).collect()}
    assert once == {"a": "new", "b": "y"}
    current = None
    for day in ("2025-01-01", "2025-01-02", "2025-01-03"):
        batch = df.where(F.col("dt") == F.lit(day).cast("date"))
        merged = batch if current is None else current.unionByName(batch)
        current = P.latest_per_key(merged)
    assert {r["external_id"]: r["email"] for r in current.collect()} == once


def test_promoted_timestamps(spark):
    import datetime as dt
    from martkit.functions.timestamps import parse_iso_or_epoch
    cases = {"2018-03-04T05:06:07.000Z": dt.datetime(2018, 3, 4, 5, 6, 7),
             "2018-03-04T05:06:07-05:00": dt.datetime(2018, 3, 4, 10, 6, 7),
             "2018-03-04 05:06:07": dt.datetime(2018, 3, 4, 5, 6, 7),
             "2018-03-04": dt.datetime(2018, 3, 4),
             "2018-03-04T05:06:07.123456+01:00": dt.datetime(2018, 3, 4, 4, 6, 7, 123456),
             "20180304T050607Z": None, "2018-W09-7": None, "yesterday": None, "2018-02-30": None,
             None: dt.datetime(1970, 1, 1)}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_iso_or_epoch(F.col("t")).alias("ts")).collect()}
    assert got == cases


def test_reshaped_events_and_alias_json(spark):
    from martkit.plans.profile_reports import aliases_json, reshaped_events
    lines = _lines(spark, [
        '{"external_id": "1", "custom_events": [{"name": "open", "count": 3, "first": "a", "last": null}, null],'
        ' "user_aliases": [{"alias_label": "crm", "alias_name": "x"}, {"alias_name": "y"}]}',
        '{"external_id": "2", "custom_events": [], "user_aliases": []}',
        '{"external_id": "3"}',
    ])
    recs = P.parse_profile_lines(lines, keep=())
    out = {r["external_id"]: r for r in recs.select(
        "external_id", reshaped_events(F.col("custom_events")).alias("ev"),
        aliases_json(F.col("user_aliases")).alias("al")).collect()}
    assert [None if e is None else e.asDict() for e in out["1"]["ev"]] == [
        {"name": "open", "first": "a", "last": None}, None]
    assert json.loads(out["1"]["al"]) == [{"alias_label": "crm", "alias_name": "x"},
                                          {"alias_label": None, "alias_name": "y"}]
    assert out["2"]["ev"] == [] and out["2"]["al"] is None
    assert out["3"]["ev"] is None and out["3"]["al"] is None


def test_reading_files_equals_reading_the_lines_table(spark, tmp_path):
    texts = ['{"external_id": "1", "apps": [{"sessions": "many"}]}', "", '[{"external_id": "2"}, {"external_id": 3}]',
             '{"external_id": "4", "email": "x']
    folder = tmp_path / "landing" / "xxx_app" / "dt=2025-01-01"
    folder.mkdir(parents=True)
    (folder / "part-1.json").write_text("\n".join(texts) + "\n")
    from_files = P.read_profile_files(spark, str(tmp_path / "landing"))
    path = from_files.select("source_path").first()[0]
    from_table = P.parse_profile_lines(_lines(spark, texts, path=path))
    key = ["source_path", "external_id", "email"]
    assert sorted(map(tuple, from_files.select(key).collect()), key=str) == \
        sorted(map(tuple, from_table.select(key).collect()), key=str)
    assert path.startswith("file:") and path.endswith("dt=2025-01-01/part-1.json")


def test_fraction_form_is_not_an_integer(spark):
    lines = _lines(spark, ['{"random_bucket": 1.0}', '{"random_bucket": 7}', '{"random_bucket": 99999999999999999999}'])
    recs = {r["line_id"]: r["random_bucket"] for r in P.parse_profile_lines(lines, keep=("line_id",)).collect()}
    assert recs == {0: None, 1: 7, 2: None}
    mism = sorted(tuple(r) for r in P.type_mismatches(P.json_objects(lines, keep=())).collect())
    assert mism == [("random_bucket", "number"), ("random_bucket", "number")]


def test_odd_lines_are_judged_alike_by_parsing_and_audit(spark):
    lines = ['{"email":"a","email":"b"}', '\t[{"email":"a"},{"email":"b"}]', '{"email":"a"} junk', '{"email":"a"},{"email":"b"}',
             '{"email":"a"}]', '[1]', '  ']  # made up for the test
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    shapes = [r[0] for r in df.orderBy("i").select(P.json_shape(F.col("line"))).collect()]
    assert shapes == ["object", "object_array", "corrupt", "corrupt", "corrupt", "corrupt", "blank"]
    records = P.parse_profile_lines(df, keep=("i",)).groupBy("i").agg(F.sort_array(F.collect_list("email"))).orderBy("i").collect()
    assert [r[1] for r in records][1:5] == [["a", "b"], [], [], []] and len(records[0][1]) == 1


def test_inferred_records_keep_keys_that_differ_in_case(spark, tmp_path):
    df = spark.createDataFrame([('{"email":"a","Email":"b","x":{"k":"1","K":"2"}}',)], "line string")
    P.parse_inferred(df, keep=()).write.parquet(str(tmp_path / "out"))
    row = spark.read.parquet(str(tmp_path / "out")).first().asDict(recursive=True)
    assert sorted([*row["x"].values()]) == ["1", "2"] and {v for k, v in row.items() if k != "x"} == {"a", "b"}
