"""Run-folder reports over a storage listing, against a direct Python reading of the same keys.

The object keys are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

from martkit.plans import storage_reports as R

KEYS = [
    "warehouse/db/t/run_id=20250101_0000/part-0.parquet",
    "warehouse/db/t/run_id=20250101_0000/_SUCCESS",
    "warehouse/db/t/run_id=20250201_0000/part-0.parquet",
    "warehouse/db/t/run_id=20250301_0000/brand=x/part-0.parquet",
    "warehouse/db/t/run_id=20250301_0000/_SUCCESS",
    "warehouse/db/t/run_id=2025-03-01/part-0.parquet",
    "warehouse/db/t/run_id=20250401_0000_old/part-0.parquet",
    "warehouse/db/t/tmp_backfill/part-0.parquet",
    "warehouse/db/t_old/run_id=20240101_0000/part-0.parquet",
] + [f"warehouse/db/u/run_id=202501{d:02d}_0000/part-0.parquet" for d in range(1, 11)]


def _listing(spark):
    rows = [(k, 10 + i, dt.datetime(2025, 1, 1) + dt.timedelta(hours=i)) for i, k in enumerate(KEYS)]
    return spark.createDataFrame(rows, "object_key string, size_bytes long, last_modified timestamp")


def _runs():
    runs = defaultdict(list)
    for k in KEYS:
        if "/run_id=" in k:
            root, rest = k.split("/run_id=", 1)
            runs[(root, rest.split("/", 1)[0])].append(k)
    return runs


def test_summary(spark):
    got = {(r["run_root"], r["run_id"]): r for r in R.summarise_runs(_listing(spark)).collect()}
    assert set(got) == set(_runs())
    for key, keys in _runs().items():
        assert got[key]["n_files"] == sum(1 for k in keys if not k.endswith("/_SUCCESS"))
        assert got[key]["has_success"] == any(k.endswith("/_SUCCESS") for k in keys)
        assert got[key]["valid_id"] == bool(re.fullmatch(r"\d{8}_\d{4}", key[1]))


def test_latest_and_retention(spark):
    latest = {r["run_root"]: tuple(r)[1:] for r in R.latest_runs(_listing(spark)).collect()}
    assert latest == {"warehouse/db/t": ("20250301_0000", 3, True),
                      "warehouse/db/t_old": ("20240101_0000", 1, False),
                      "warehouse/db/u": ("20250110_0000", 10, False)}
    expired = sorted(r["object_key"] for r in R.expired_objects(_listing(spark), keep=7).collect())
    assert expired == [f"warehouse/db/u/run_id=202501{d:02d}_0000/part-0.parquet" for d in (1, 2, 3)]
    assert R.expired_objects(_listing(spark), keep=2).where("run_root = 'warehouse/db/t'").count() == 2
