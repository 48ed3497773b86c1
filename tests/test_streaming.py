"""Streaming jobs: results equal the batch computation, and a restart neither loses nor repeats.

The profile lines and order rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martkit.sources import profiles as P
from martkit.streaming import last_order
from martkit.streaming.last_order import read_serving, start_last_order_stream
from martkit.streaming.profile_stream import start_profile_ingest

FILES = {
    "xxx_app/dt=2025-01-01/part-1.json": ['{"external_id": "1", "email": "a@x"}', "",
                                          '[{"external_id": "2"}, {"external_id": "3"}]'],
    "yyy_web/dt=2025-01-02/part-1.json": ['{"external_id": "4", "random_bucket": "bad"}', '{"broken'],
    "misc/dt=2025-01-03/part-1.json": ['{"external_id": "1", "email": "b@x"}'],
    "zzz_partner/dt=2025-01-04/part-2.json": ['{"external_id": "5", "custom_events": [{"name": "open"}]}'],
}


def _write(landing, rel, lines, mtime):
    path = os.path.join(landing, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


def _batch(spark, landing, rels):
    rows = [(f"file:{landing}/{rel}", line) for rel in rels for line in FILES[rel]]
    recs = P.with_brand(P.parse_profile_lines(spark.createDataFrame(rows, "source_path string, line string")))
    return Counter((r["external_id"], r["email"], r["brand"], r["source_path"]) for r in recs.collect())


def _staged(spark, staging):
    return Counter((r["external_id"], r["email"], r["brand"], r["source_path"])
                   for r in spark.read.parquet(staging).collect())


def test_profile_stream_equals_batch_and_resumes(spark, tmp_path):
    landing, staging, ckpt = (str(tmp_path / p) for p in ("landing", "staging", "ckpt"))
    rels = list(FILES)
    for i, rel in enumerate(rels[:3]):
        _write(landing, rel, FILES[rel], 1_700_000_000 + i)
    start_profile_ingest(spark, landing, staging, ckpt, files_per_batch=1).awaitTermination()
    assert _staged(spark, staging) == _batch(spark, landing, rels[:3])
    _write(landing, rels[3], FILES[rels[3]], 1_700_000_010)
    start_profile_ingest(spark, landing, staging, ckpt, files_per_batch=1).awaitTermination()
    assert _staged(spark, staging) == _batch(spark, landing, rels)


def _orders(spark, rows):
    return spark.createDataFrame(rows, "diner_email string, last_order_date_ct timestamp_ntz, "
                                       "order_count long, brand string")


def test_last_order_stream_counts_late_rows_and_resumes(spark, tmp_path):
    src, serving, ckpt = (str(tmp_path / p) for p in ("src", "serving", "ckpt"))
    t = dt.datetime
    batches = [
        [("a@x", t(2025, 5, 1), 1, "type1"), ("b@x", None, 1, None), (None, t(2025, 1, 1), 1, "type2")],
        [("a@x", t(2024, 1, 1), 2, "type1"), ("A@x ", t(2025, 6, 1), 1, "type1"), (None, t(2025, 2, 1), 1, None)],
        [("a@x", t(2025, 7, 1), 1, "type3"), ("b@x", t(1970, 1, 1), 1, "type1")],
        [("a@x", t(2020, 1, 1), 1, "type1"), ("c@x", t(2030, 1, 1), 1, "type2")],
    ]
    schema = _orders(spark, batches[0]).schema
    for i, rows in enumerate(batches[:3]):
        _orders(spark, rows).coalesce(1).write.parquet(f"{src}/part={i}")
    start_last_order_stream(spark, src + "/part=*", schema, serving, ckpt, buckets=4).awaitTermination()
    _orders(spark, batches[3]).coalesce(1).write.parquet(f"{src}/part=3")
    start_last_order_stream(spark, src + "/part=*", schema, serving, ckpt, buckets=4).awaitTermination()
    everything = _orders(spark, [r for b in batches for r in b])
    expected = Counter(tuple(r) for r in everything.groupBy(F.col("diner_email").alias("email"))
                       .agg(F.max("last_order_date_ct")).collect())
    got = Counter(tuple(r) for r in read_serving(spark, serving).collect())
    assert got == expected
    assert sum(got.values()) == 5


@pytest.mark.parametrize("finished", [True, False])
def test_last_order_stream_survives_a_stop_within_a_batch(spark, tmp_path, monkeypatch, finished):
    """The second merge stops before its version counts, or after that but before the batch is committed."""
    src, serving, ckpt = (str(tmp_path / p) for p in ("src", "serving", "ckpt"))
    batches = [[(f"{i}@x", dt.datetime(2025, 1 + (i * k) % 12, 1), 1, "type1") for i in range(0, 200, k)] for k in (1, 3, 7)]
    for i, rows in enumerate(batches):
        _orders(spark, rows).coalesce(1).write.parquet(f"{src}/part={i}")
    schema, merge = _orders(spark, batches[0]).schema, last_order.upsert_serving

    def stopped(changes, serving, buckets):
        version = merge(changes, serving, buckets)
        if version == 2:
            if not finished:
                os.remove(f"{serving}/version=2/_SUCCESS")
            raise RuntimeError("stopped")
        return version

    monkeypatch.setattr(last_order, "upsert_serving", stopped)
    with pytest.raises(Exception, match="stopped"):
        start_last_order_stream(spark, src + "/part=*", schema, serving, ckpt, buckets=4).awaitTermination()
    assert read_serving(spark, serving).count() == 200
    monkeypatch.undo()
    start_last_order_stream(spark, src + "/part=*", schema, serving, ckpt, buckets=4).awaitTermination()
    latest = {}
    for email, time, *_ in (row for rows in batches for row in rows):
        latest[email] = max(time, latest.get(email, time))
    assert sorted(map(tuple, read_serving(spark, serving).collect())) == sorted(latest.items())


def test_a_merge_reads_and_writes_only_touched_buckets(spark, tmp_path):
    serving = str(tmp_path / "serving")
    rows = spark.createDataFrame([(f"{i}@x", dt.datetime(2025, 1, 1)) for i in range(100)], last_order.SERVING_SCHEMA)
    assert last_order.upsert_serving(rows, serving, 8) == 1
    assert last_order.upsert_serving(rows.limit(0), serving, 8) is None
    assert last_order.upsert_serving(rows.where("email = '5@x'"), serving, 8) == 2
    assert len([x for x in os.listdir(f"{serving}/version=2") if x.startswith("bucket=")]) == 1
    assert read_serving(spark, serving).count() == 100
