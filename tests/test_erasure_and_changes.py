"""Erasing persons from all runs, comparing runs, and grouping persons by shared values."""

from __future__ import annotations

import glob
import random
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martkit.plans.identity import persons
from martkit.snapshots import erasure
from martkit.snapshots import publish as S

COLUMNS = "id string, amount int, brand string"
RUNS = {"20240101_0000": [("a", 1, "x"), ("b", 2, "x"), ("b", 2, "x"), (None, 3, "y")],
        "20240201_0000": [("a", 5, None), ("c", 6, "x"), ("c", 7, "z")],
        "20240301_0000": [("b", 8, "x"), ("A", 9, "y"), ("d", 1, "x/y")]}


@pytest.fixture(params=[[], ["brand"]], ids=["whole", "partitioned"])
def table(spark, tmp_path, request):
    name, root = f"t_{uuid.uuid4().hex[:8]}.tbl", str(tmp_path / "root")
    for run_id, rows in RUNS.items():
        S.publish(spark.createDataFrame(rows, COLUMNS), name, root, history=f"{name}_history", partition_by=request.param, run_id=run_id, keep=None)
    return name, root


def _rows(frame):
    return Counter(tuple(r) for r in frame.select("run_id", "id", "amount", "brand").collect())


def _expected(gone):
    return Counter((run, *row) for run, rows in RUNS.items() for row in rows if row[0] not in gone)


def _erase(spark, name, *gone):
    found = erasure.erase(spark.createDataFrame([(g, 1) for g in gone], "id string, amount int"), name, "id")
    return {r.run_id: (r.n_kept, r.n_erased, r.left_behind) for r in found.collect()}


def test_erased_records_are_in_no_run_and_no_file(spark, table):
    name, root = table
    untouched = set(glob.glob(f"{root}/run_id=20240101_0000/**/*.parquet", recursive=True))
    assert _erase(spark, name, "a", "c", None) == {"20240101_0000": (3, 1, []), "20240201_0000": (0, 3, []), "20240301_0000": (3, 0, [])}
    assert _rows(S.history(spark, name)) == _expected({"a", "c"})
    assert S.live_run_id(spark, name) == "20240301_0000" and spark.table(name).count() == 3
    files = glob.glob(f"{root}/**/*.parquet", recursive=True)
    assert not spark.read.parquet(*files).where(F.col("id").isin("a", "c")).count()
    assert _erase(spark, name, "a", "c") == {"20240101_0000": (3, 0, []), "20240201_0000": (0, 0, []), "20240301_0000": (3, 0, [])}
    kept = untouched & set(glob.glob(f"{root}/run_id=20240101_0000/**/*.parquet", recursive=True))
    assert all("brand=y" in f for f in kept)  # the partition that held nobody of them was not rewritten
    assert S.run_ids(spark, S.describe(spark, name)) == sorted(RUNS)


def test_stopping_midway_leaves_whole_runs_and_a_second_attempt_finishes(spark, table, monkeypatch):
    name, root = table
    moved, move = [], S.move_partition

    def stops(*args):
        if len(moved) == 1:
            raise OSError("the job was stopped")  # made up for the test
        moved.append(args[2])
        return move(*args)

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(S, "move_partition", stops)
        _erase(spark, name, "b")
    left = _rows(S.history(spark, name))
    assert _expected({"b"}) <= left <= _expected(set()) and spark.table(name).count() in (2, 3)
    _erase(spark, name, "b")
    assert _rows(S.history(spark, name)) == _expected({"b"})


def test_folders_of_an_earlier_process_are_reported(spark, table):
    name, root = table
    S._made.clear(), S._made_run_folders.clear()  # as in a later process
    left = _erase(spark, name, "d")["20240301_0000"]
    assert left[:2] == (2, 1) and len(left[2]) == 1 and "run_id=20240301_0000" in left[2][0]
    assert glob.glob(left[2][0].replace("file:", "").replace("//", "/") + "/*.parquet")


def test_reach_changes_lead_from_the_earlier_pairs_to_the_later(spark, sf0001, tmp_path):
    from martkit.snapshots import jobs
    name = f"t_{uuid.uuid4().hex[:8]}.pairs"
    found = jobs.reach_pairs_changes(spark, sf0001, earlier="2025-06-01 00:00:00", root=str(tmp_path / "pairs"), name=name).collect()
    runs = [Counter((r.diner_id, r.restaurant_id) for r in S.read_run(spark, name, run).collect()) for run in ("20250601_0000", "20260101_0000")]
    for r in found:
        runs[0][(r.diner_id, r.restaurant_id)] += r.n_rows if r.change == "added" else -r.n_rows
    assert +runs[0] == runs[1] and all(r.n_rows > 0 for r in found)


def test_persons_are_chains_of_any_length(spark):
    r = random.Random(9)
    links = [("s", f"chain{i}", f"v{i + step}") for i in range(60) for step in (0, 1)]  # 60 members in one chain
    links += [("s", f"hub{i}", "shared") for i in range(300)]
    links += [(r.choice("st"), f"r{r.randrange(150)}", f"w{r.randrange(130)}") for _ in range(160)]
    members = sorted({x[:2] for x in links} | {("t", "alone"), ("t", "with:colon"), ("s", "ü")})
    group = {f"{a}:{b}": {f"{a}:{b}"} for a, b in members}
    by_value: dict = {}
    for a, b, v in links:
        other = by_value.setdefault(v, f"{a}:{b}")
        if group[other] is not group[f"{a}:{b}"]:
            joined = group[other] | group[f"{a}:{b}"]
            group.update(dict.fromkeys(joined, joined))
    frame = spark.createDataFrame(members, "source string, id string")
    found = persons(frame, spark.createDataFrame(links, "source string, id string, value string")).collect()
    assert {(x.source, x.id): (x.person_id, x.n_members) for x in found} == \
        {(a, b): (min(group[f"{a}:{b}"]), len(group[f"{a}:{b}"])) for a, b in members}
    assert len(found) == len(members)
