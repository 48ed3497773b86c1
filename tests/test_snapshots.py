"""Versioned tables: publishing, history, partitioned runs, reruns and retention."""

from __future__ import annotations

import glob
import os
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martkit.snapshots import publish as S


@pytest.fixture()
def place(spark, tmp_path):
    db = f"t_{uuid.uuid4().hex[:8]}"
    return str(tmp_path / "root"), f"{db}.tbl", f"{db}.tbl_history"


def _df(spark, rows):
    return spark.createDataFrame(rows, "id int, amount string, brand string")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_types_follow_the_table_and_live_name_switches(spark, place):
    root, name, hist = place
    first = spark.createDataFrame([(1, 1.0, "x")], "id long, amount double, brand string")
    S.publish(first, name, root, history=hist, run_id="20240101_0900")
    S.publish(_df(spark, [(2, "2.5", "y"), (3, "bad", "y")]), name, root, history=hist, run_id="20240101_1000")
    live = spark.table(name)
    assert dict(live.dtypes) == {"id": "bigint", "amount": "double", "brand": "string"}
    assert _rows(live) == [(2, 2.5, "y"), (3, None, "y")]
    assert _rows(spark.table(hist).groupBy("run_id").count()) == [("20240101_0900", 1), ("20240101_1000", 2)]
    assert _rows(S.read_run(spark, name, "20240101_0900")) == [(1, 1.0, "x")]
    assert {"run_id=20240101_0900", "run_id=20240101_1000"} <= set(os.listdir(root))


def test_partitioned_runs_replace_the_live_view(spark, place):
    root, name, hist = place
    base = spark.createDataFrame([(1, 1.0, "x"), (2, 2.0, "y")], "id long, amount double, brand string")
    S.publish(base, name, root, history=hist, partition_by=["brand"], run_id="20240101_0900")
    odd = spark.createDataFrame([(3, 3.0, "y"), (4, 4.0, "a/b'c"), (5, 5.0, None), (6, 6.0, "")],
                                "id long, amount double, brand string")
    S.publish(odd, name, root, history=hist, partition_by=["brand"], run_id="20240101_1000")
    assert _rows(spark.table(name).select("id", "brand")) == [(3, "y"), (4, "a/b'c"), (5, None), (6, None)]
    assert spark.table(name).where(F.col("brand") == "x").count() == 0
    assert spark.table(hist).where(F.col("run_id") == "20240101_0900").count() == 2
    plan = spark.table(name).where(F.col("brand") == "y")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "brand" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_empty_input_keeps_schema(spark, place):
    root, name, _ = place
    S.publish(_df(spark, [(1, "1", "x")]), name, root, run_id="20240101_0900")
    S.publish(_df(spark, []), name, root, run_id="20240101_1000")
    assert spark.table(name).count() == 0
    assert spark.table(name).columns == ["id", "amount", "brand"]


def test_repeated_run_id_refused_unless_overwrite(spark, place):
    root, name, _ = place
    S.publish(_df(spark, [(1, "1", "x")]), name, root, run_id="20240101_0900")
    with pytest.raises(S.RunExistsError):
        S.publish(_df(spark, [(9, "9", "z")]), name, root, run_id="20240101_0900")
    assert _rows(spark.table(name)) == [(1, "1", "x")]
    S.publish(_df(spark, [(2, "2", "y")]), name, root, run_id="20240101_0900", overwrite=True)
    assert _rows(spark.table(name)) == [(2, "2", "y")]
    assert S.live_run_id(spark, name) == "20240101_0900"
    assert not [f for f in os.listdir(root) if f.startswith("_staging")]


def test_retention_counts_runs_and_spares_live_and_strangers(spark, place):
    root, name, hist = place
    df = _df(spark, [(1, "1", "x"), (2, "2", "y"), (3, "3", "z")])
    for run in ("20240101_0000", "20240201_0000", "20240301_0000", "20240401_0000"):
        S.publish(df, name, root, history=hist, partition_by=["brand"], run_id=run, keep=None)
    os.makedirs(os.path.join(root, "tmp_backfill"))
    os.makedirs(os.path.join(root, "run_id=20240101_0000_old"))
    removed = S.expire(spark, name, keep=2)
    assert sorted(removed) == ["20240101_0000", "20240201_0000"]
    left = sorted(f for f in os.listdir(root) if not f.startswith(("_", ".")))
    assert left == ["run_id=20240101_0000_old", "run_id=20240301_0000", "run_id=20240401_0000", "tmp_backfill"]
    assert spark.sql(f"SHOW PARTITIONS {hist}").count() == 6
    S.publish(df, name, root, history=hist, partition_by=["brand"], run_id="20231201_0000", keep=1)
    assert sorted(r[0] for r in S.rows_per_run(spark, name).collect()) == ["20231201_0000", "20240401_0000"]
    with pytest.raises(ValueError):
        S.expire(spark, name, keep=0)


def test_bad_run_id(spark, place):
    root, name, _ = place
    with pytest.raises(ValueError):
        S.publish(_df(spark, [(1, "1", "x")]), name, root, run_id="2024-01-01")


def test_backfill_in_one_job_equals_publishing_run_by_run(spark, tmp_path):
    runs = [f"202401{d:02d}_0000" for d in range(1, 10)]
    rows = [(i, str(i), "b" if i % 2 else None, r) for i, r in enumerate(runs) for _ in range(2)]
    df = spark.createDataFrame(rows, "id int, amount string, brand string, run string")
    one_by_one = (str(tmp_path / "a"), f"t_{uuid.uuid4().hex[:8]}.tbl")
    together = (str(tmp_path / "b"), f"t_{uuid.uuid4().hex[:8]}.tbl")
    for r in runs:
        S.publish(df.where(F.col("run") == r).drop("run"), one_by_one[1], one_by_one[0],
                  history=one_by_one[1] + "_h", partition_by=["brand"], run_id=r, keep=7)
    S.publish_runs(df, together[1], together[0], runs, run_column="run", history=together[1] + "_h",
                   partition_by=["brand"], keep=7)
    for table in ("", "_h"):
        assert _rows(spark.table(one_by_one[1] + table)) == _rows(spark.table(together[1] + table))
    assert S.live_run_id(spark, together[1]) == runs[-1]
    for root, _ in (one_by_one, together):  # expired runs leave no files
        assert {d[7:] for _, folders, _ in os.walk(root) for d in folders if d.startswith("run_id=") and "_ids" not in _} == set(runs[2:])


def test_file_count_is_kept_or_left_to_adaptive_sizing(spark, place):
    root, name, _ = place
    df = spark.range(200).selectExpr("cast(id as int) as id", "cast(id as string) as amount", "'x' as brand")
    S.publish(df, name, root, run_id="20240101_0900", files=7)
    parts = glob.glob(f"{root}/run_id=20240101_0900/*/*.parquet")
    assert len(parts) == 7
    S.publish(df, name, root, run_id="20240101_1000", files=None)
    assert spark.table(name).count() == 200


_ops = st.lists(st.one_of(st.tuples(st.just("publish"), st.integers(0, 9)),
                          st.tuples(st.just("expire"), st.integers(1, 3))), min_size=1, max_size=6)


@settings(max_examples=4, deadline=None)
@given(_ops)
def test_live_run_survives_any_sequence(spark, tmp_path_factory, ops):
    root = str(tmp_path_factory.mktemp("seq") / "root")
    name = f"t_{uuid.uuid4().hex[:8]}.tbl"
    published, live = set(), None
    for op, arg in ops:
        if op == "publish":
            run = f"202401{arg + 1:02d}_0000"
            S.publish(_df(spark, [(arg, str(arg), "x")]), name, root, run_id=run, keep=None, overwrite=True)
            published.add(run)
            live = run
        elif live is not None:
            S.expire(spark, name, keep=arg)
            published = set(sorted(published, reverse=True)[:arg]) | {live}
    if live is None:
        return
    assert _rows(spark.table(name)) == [(int(live[6:8]) - 1, str(int(live[6:8]) - 1), "x")]
    kept = sorted(r[0] for r in S.rows_per_run(spark, name).collect())
    assert kept == sorted(published)
    assert sorted(d.split("=", 1)[1] for d in os.listdir(root) if d.startswith("run_id=")) == sorted(published)


def test_history_reads_prune_to_the_run(spark, place):
    root, name, hist = place
    S.publish(_df(spark, [(1, "1", "x")]), name, root, history=hist, run_id="20240101_0900")
    S.publish(_df(spark, [(2, "2", "y")]), name, root, history=hist, run_id="20240101_1000")
    plan = S.read_run(spark, name, "20240101_0900")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "20240101_0900" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_profile_table_keeps_the_layout(spark, sf001, tmp_path):
    from martkit.snapshots import jobs
    from martkit.sources import profiles as P
    name = f"t_{uuid.uuid4().hex[:8]}.user_profile_stg"
    view = jobs.profile_ingest(spark, sf001, root=str(tmp_path / "stg"), name=name)
    table = spark.table(name)
    assert [f.name for f in table.schema.fields] == P.PROFILE_TABLE.fieldNames()
    assert [f.dataType for f in table.schema.fields] == [f.dataType for f in P.PROFILE_TABLE.fields]
    assert view.columns == ["external_id", "email", "created_at", "random_bucket", "total_revenue", "zip_code",
                            "n_campaigns", "n_events", "brand"]
    files = glob.glob(f"{tmp_path}/stg/run_id=20260101_0000/*/*.parquet")
    assert len(files) == 200


def test_jobs_can_run_twice_in_one_session(spark, sf0001):
    from martkit.snapshots import jobs
    first = jobs.snapshot_publish(spark, sf0001)
    second = jobs.snapshot_publish(spark, sf0001)
    assert first.count() == second.count() > 0


def test_a_backfill_keeps_earlier_runs(spark, place):
    root, name, hist = place
    S.publish(_df(spark, [(1, "1", "x")]), name, root, history=hist, run_id="20240101_0000")
    later = spark.createDataFrame([(2, "2", "x", "20240201_0000"), (3, "3", "y", "20240301_0000")], "id int, amount string, brand string, run string")
    S.publish_runs(later, name, root, ["20240201_0000", "20240301_0000"], run_column="run", history=hist, keep=7)
    assert _rows(S.rows_per_run(spark, name)) == [("20240101_0000", 1), ("20240201_0000", 1), ("20240301_0000", 1)]
    assert _rows(spark.table(name)) == [(3, "3", "y")]


def test_a_failed_overwrite_leaves_the_live_table_whole(spark, place, monkeypatch):
    root, name, _ = place
    S.publish(_df(spark, [(1, "1", "x")]), name, root, run_id="20240101_0900")

    def fails(*_):
        raise OSError("storage is full")  # made up for the test

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(S, "_replace", fails)
        S.publish(_df(spark, [(2, "2", "y")]), name, root, run_id="20240101_0900", overwrite=True)
    assert _rows(spark.table(name)) == [(1, "1", "x")]


def test_a_partitioned_overwrite_that_stops_midway_leaves_the_live_table_whole(spark, place, monkeypatch):
    root, name, hist = place
    S.publish(_df(spark, [(1, "1", "x"), (2, "2", "y")]), name, root, history=hist, partition_by=["brand"], run_id="20240101_0900")

    def fails(*_):
        raise OSError("the job was stopped")  # made up for the test

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(S, "_drop", fails)
        S.publish(_df(spark, [(3, "3", "y"), (4, "4", "z")]), name, root, history=hist, partition_by=["brand"], run_id="20240101_0900", overwrite=True)
    assert _rows(spark.table(name)) == [(3, "3", "y"), (4, "4", "z")]


def test_overwriting_replaces_all_partitions_of_the_run(spark, place):
    root, name, hist = place
    S.publish(_df(spark, [(1, "1", "x"), (2, "2", "y")]), name, root, history=hist, partition_by=["brand"], run_id="20240101_0900")
    S.publish(_df(spark, [(3, "3", "y")]), name, root, history=hist, partition_by=["brand"], run_id="20240101_0900", overwrite=True)
    assert _rows(spark.table(name)) == [(3, "3", "y")] and _rows(spark.table(hist)) == [(3, "3", "20240101_0900", "y")]


@pytest.mark.parametrize("partition_by", [[], ["brand"]])
def test_an_expired_run_of_an_earlier_process_comes_back_with_its_new_rows_only(spark, place, partition_by):
    root, name, hist = place
    runs = ["20240101_0000", "20240201_0000", "20240301_0000"]
    for run in runs:
        S.publish(_df(spark, [(1, "1", "x"), (2, "2", "y")]), name, root, history=hist, partition_by=partition_by, run_id=run, keep=None)
    S._made.clear(), S._made_run_folders.clear()  # as in a later process
    for value in ("5", "6"):
        S.expire(spark, name, keep=2)
        S.publish(_df(spark, [(3, value, "x")]), name, root, history=hist, partition_by=partition_by, run_id=runs[0], keep=3)
        assert _rows(S.rows_per_run(spark, name)) == [(runs[0], 1), (runs[1], 2), (runs[2], 2)]
        assert _rows(spark.table(name)) == [(3, value, "x")]
        S.publish(_df(spark, [(9, "9", "x")]), name, root, history=hist, partition_by=partition_by, run_id=runs[2], keep=2, overwrite=True)
        S.publish(_df(spark, [(1, "1", "x"), (2, "2", "y")]), name, root, history=hist, partition_by=partition_by, run_id=runs[2], keep=2, overwrite=True)
    S.expire(spark, name, keep=2)
    later = spark.createDataFrame([(4, "4", "x", runs[0])], "id int, amount string, brand string, run string")
    S.publish_runs(later, name, root, [runs[0]], run_column="run", history=hist, partition_by=partition_by, keep=3)
    assert _rows(S.read_run(spark, name, runs[0])) == [(4, "4", "x")]


@pytest.mark.parametrize("partition_by", [[], ["brand"]])
def test_of_two_publishers_of_a_run_one_wins(spark, place, monkeypatch, partition_by):
    root, name, hist = place
    S.publish(_df(spark, [(0, "0", "x")]), name, root, history=hist, partition_by=partition_by, run_id="20240101_0000")
    both_found_it_unused, look = threading.Barrier(2, timeout=60), S._run_exists

    def looked(*args):
        found = look(*args)
        both_found_it_unused.wait()
        return found

    def one(value):
        try:
            return S.publish(_df(spark, [(value, "1", f"b{value}")]), name, root, history=hist, partition_by=partition_by, run_id="20240201_0000")
        except S.RunExistsError:
            return None

    monkeypatch.setattr(S, "_run_exists", looked)
    with ThreadPoolExecutor(2) as pool:
        results = list(pool.map(one, [1, 2]))
    winner = [value for value, result in zip([1, 2], results) if result]
    assert len(winner) == 1
    assert _rows(spark.table(name)) == [(winner[0], "1", f"b{winner[0]}")] and spark.table(hist).count() == 2


def test_unfinished_folders_are_no_runs_and_map_columns_work(spark, place):
    root, name, _ = place
    df = spark.createDataFrame([(1, {"a": "b"})], "id int, tags map<string,string>")
    for run in ("20240101_0000", "20240201_0000"):
        S.publish(df, name, root, run_id=run)
    os.makedirs(os.path.join(root, "run_id=20240301_0000"))
    assert S.expire(spark, name, keep=2) == []
    assert spark.table(name).count() == 1


def test_upserting_date_by_date_equals_upserting_at_once(spark, tmp_path):
    from martkit.snapshots import jobs
    rows = [("a", "2024-01-01", 1, 0, "x"), ("a", "2024-01-01", 1, 1, "y"), ("b", "2024-01-01", 2, 0, "z"),
            ("a", "2024-01-02", 3, 0, "w"), (None, "2024-01-02", 4, 0, "v"), ("c", "2024-01-02", 5, 0, "u")]
    df = spark.createDataFrame(rows, "external_id string, dt string, line_id long, record_pos int, email string")
    once, twice = (f"t_{uuid.uuid4().hex[:8]}.current" for _ in range(2))
    jobs.upsert_current(df, once, str(tmp_path / "once"), run_id="20240103_0000")
    for day in ("2024-01-01", "2024-01-02"):
        jobs.upsert_current(df.where(F.col("dt") == day), twice, str(tmp_path / "twice"), run_id=day.replace("-", "") + "_0000")
    assert spark.table(once).columns == ["external_id", "dt", "line_id", "email"]
    assert _rows(spark.table(once)) == _rows(spark.table(twice)) == [
        ("a", "2024-01-02", 3, "w"), ("b", "2024-01-01", 2, "z"), ("c", "2024-01-02", 5, "u")]


def test_export_files_publish_like_the_table_of_lines(spark, sf0001, tmp_path):
    from martkit.snapshots import jobs
    from martkit.sources.tables import read_table
    lines = read_table(spark, sf0001, "profile_lines").select("line").limit(200)
    folder = tmp_path / "zzz_partner"
    lines.write.text(str(folder))
    name = f"t_{uuid.uuid4().hex[:8]}.user_profile_stg"
    jobs.publish_profile_files(spark, str(folder), name, str(tmp_path / "root"), run_id="20240101_0000", files=2)
    same = jobs.labelled_profiles(lines.withColumn("source_path", F.lit(str(folder))))
    assert sorted(map(str, jobs.profile_view(spark.table(name)).collect())) == sorted(map(str, jobs.profile_view(same).collect()))
