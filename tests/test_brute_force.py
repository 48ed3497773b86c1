"""Queries without an SQL statement, against direct Python computations of the same result."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import uuid
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from martkit.plans import ingest_reports, profile_reports, reach_reports
from martkit.plans.profile_reports import overflow_document
from martkit.sources import profiles as P


def test_points_by_metro(spark, sf001):
    diners = reach_reports.active_diners(spark, sf001).collect()
    expected = defaultdict(list)
    for d in diners:
        expected[d["cbsa_name"]].append((d["diner_id"], d["lat"], d["lon"]))
    key = lambda p: tuple((v is not None, v) for v in p)
    got = {r["cbsa_name"]: ([tuple(p) for p in r["points"]], r["n_points"])
           for r in reach_reports.points_by_metro(spark, sf001).collect()}
    assert set(got) == set(expected)
    for metro, pts in expected.items():
        assert got[metro] == (sorted(pts, key=key), len(pts))


def test_conform_nested_by_name(spark, sf001):
    src = profile_reports.parsed_profiles(spark, sf001, keep=()).select(
        "external_id", "custom_events", "random_bucket", "total_revenue").collect()

    def fits_int(v):
        return v if v is not None and -2**31 <= v < 2**31 else None

    def money(v):
        if v is None:
            return None
        d = decimal.Decimal(repr(v)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        return d if abs(d) < decimal.Decimal(10) ** 10 else None

    expected = Counter()
    for r in src:
        events = None if r["custom_events"] is None else tuple(
            None if e is None else (e["name"], fits_int(e["count"]), e["last"], e["first"]) for e in r["custom_events"])
        expected[(r["external_id"], events, fits_int(r["random_bucket"]), money(r["total_revenue"]))] += 1
    got = Counter()
    for r in ingest_reports.conform_nested_by_name(spark, sf001).collect():
        events = None if r["custom_events"] is None else tuple(None if e is None else tuple(e) for e in r["custom_events"])
        got[(r["external_id"], events, r["random_bucket"], r["total_revenue"])] += 1
    assert got == expected


def test_overflow_document_follows_the_rule(spark):
    # Made-up profile lines.
    texts = ['{"external_id": "1", "email": "a@x", "country": "US", "custom_attributes": {"zip_code": "1",'
             ' "tier": "gold", "source_first": null}, "custom_events": [{"name": "o", "count": 2, "first": "f"}, null],'
             ' "apps": [{"name": "n", "sessions": 3}], "random_bucket": 4}',
             '{"external_id": "2", "custom_attributes": null, "user_aliases": []}',
             '{"external_id": "3", "total_revenue": 1.5, "devices": null}']
    lines = spark.createDataFrame([(t,) for t in texts], "line string")
    recs = P.parse_profile_lines(lines, keep=())
    got = {r["external_id"]: json.loads(r["d"]) for r in recs.select(
        "external_id", overflow_document(recs, ("external_id", "email"), ("zip_code",)).alias("d")).collect()}
    for text in texts:
        rec = json.loads(text)
        expected = {}
        for key, value in rec.items():
            if key in ("external_id", "email") or value is None:
                continue
            if key == "custom_events":
                value = [None if e is None else {k: e[k] for k in ("name", "first", "last") if e.get(k) is not None}
                         for e in value]
            if key == "custom_attributes":
                continue
            if key == "apps":
                value = [{k: v for k, v in a.items() if v is not None} for a in value]
            expected[key] = value
        # Records are read with the declared layout, so undeclared attributes are not part of them.
        expected["custom_attributes"] = {k: v for k, v in (rec.get("custom_attributes") or {}).items()
                                         if k in P.CUSTOM_ATTRIBUTE_FIELDS and k != "zip_code" and v is not None}
        assert got[rec["external_id"]] == expected


def test_inferred_scan_round_trip(spark, sf001):
    inferred = profile_reports.json_scan_inferred(spark, sf001)
    declared = profile_reports.json_scan_nested(spark, sf001)
    assert inferred.count() == declared.count()
    assert {"external_id", "email", "custom_attributes", "custom_events"} <= set(inferred.columns)
    pairs = Counter(r[0] for r in inferred.select(F.col("external_id").cast("string")).collect())
    assert pairs == Counter(r[0] for r in declared.select("external_id").collect())


def _canonical(value) -> str:
    """JSON text with sorted keys and integral numbers written alike (105 and 105.0 are one number)."""
    def norm(v):
        if isinstance(v, float) and v.is_integer():
            return int(v)
        if isinstance(v, list):
            return [norm(x) for x in v]
        if isinstance(v, dict):
            return {k: norm(x) for k, x in v.items()}
        return v
    return json.dumps(norm(value), sort_keys=True)


def _flexible_expected(lines):
    """The flexible-ingest rules applied to each line with Python's JSON parser."""
    import datetime as dt
    import re

    iso = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?))?(Z|[+-]\d{2}:\d{2})?$")

    def text(v):
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"), sort_keys=True)

    def parse_ts(s):
        m = iso.match(s) if s is not None else None
        if m is None:
            return None
        date, time, zone = m.groups()
        stamp = f"{date}T{time or '00:00:00'}"
        try:
            base = dt.datetime.fromisoformat(stamp[:26] if "." in stamp else stamp)
        except ValueError:
            return None
        if zone and zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
        return base

    records = []
    for line in lines:
        if not line.strip():
            continue
        try:
            value = json.loads(line)
        except ValueError:
            continue
        if isinstance(value, dict):
            records.append(value)
        elif isinstance(value, list) and all(isinstance(e, dict) for e in value):
            records.extend(value)
    known = any("last_order_date" in r["custom_attributes"] for r in records if isinstance(r.get("custom_attributes"), dict))
    targets = ("external_id", "email", "zip_code", "last_order_date", "user_aliases", "data_json")
    out = Counter()
    for r in records:
        ca = r.get("custom_attributes") if isinstance(r.get("custom_attributes"), dict) else {}
        row = []
        for name in ("external_id", "email", "zip_code"):
            row.append(text(r[name]) if name in r else text(ca.get(name)))
        if "last_order_date" in r:
            row.append(parse_ts(text(r["last_order_date"])))
        elif ca.get("last_order_date") is None:
            row.append(dt.datetime(1970, 1, 1) if known else None)
        else:
            row.append(parse_ts(text(ca["last_order_date"])))
        aliases = r.get("user_aliases")
        member = lambda e, keys: None if not isinstance(e, dict) else {k: e.get(k) for k in keys}
        row.append(_canonical([member(a, ("alias_label", "alias_name")) for a in aliases])
                   if isinstance(aliases, list) and aliases else None)
        doc = {k: v for k, v in r.items() if k not in targets + ("custom_attributes", "custom_events") and v is not None}
        doc["custom_attributes"] = {k: v for k, v in ca.items() if k not in targets and v is not None}
        events = r.get("custom_events")
        if events is not None:
            doc["custom_events"] = ([member(e, ("name", "first", "last")) for e in events]
                                    if isinstance(events, list) else events)
        row.append(_canonical(doc))
        out[tuple(row)] += 1
    return out


def test_flexible_ingest_on_the_export(spark, sf001, odd):
    from martkit.sources.tables import SourceTables
    for folder in (sf001, odd):
        lines = [r[0] for r in SourceTables(spark, folder).profile_lines.select("line").collect()]
        expected = _flexible_expected(lines)
        got = Counter()
        for r in ingest_reports.flexible_ingest(spark, folder).collect():
            ext, email, zipc = r["external_id"], r["email"], r["zip_code"]
            aliases = None if r["user_aliases"] is None else _canonical(json.loads(r["user_aliases"]))
            got[(ext, email, zipc, r["last_order_date"], aliases, _canonical(json.loads(r["data_json"])))] += 1
        only_got, only_expected = got - expected, expected - got
        assert not only_got and not only_expected, (list(only_got)[:2], list(only_expected)[:2])


def test_loading_export_days_in_any_order(spark, sf001, tmp_path):
    from martkit.snapshots import jobs
    from martkit.snapshots import publish as S
    from martkit.sources.tables import SourceTables
    lines = SourceTables(spark, sf001).profile_lines
    # two days that know no order dates, made up for the test
    plain = spark.createDataFrame([("/x/dt=2026-02-01/a", '{"external_id":"1"}', 1), ("/x/dt=2026-02-02/a", '{"external_id":2,"Email":[3]}', 2)],
                                  "source_path string, line string, line_id long")
    lines = lines.unionByName(plain)
    expected = Counter()
    by_day = {}
    for path, line in lines.select("source_path", "line").collect():
        by_day.setdefault(path.split("dt=")[1][:10], []).append(line)
    for day, own in by_day.items():
        expected.update({(dt.date.fromisoformat(day), *row): n for row, n in _flexible_expected(own).items()})
    results = []
    for parts in ([lines], [lines.where("source_path LIKE '%dt=2025-1%'"), lines.where("source_path NOT LIKE '%dt=2025-1%'")]):
        name = f"t_{uuid.uuid4().hex[:8]}.flexible"
        for part in parts:
            jobs.load_export_days(part, name, str(tmp_path / name), f"{name}_history")
        got = Counter()
        for r in S.history(spark, name).collect():
            aliases = None if r["user_aliases"] is None else _canonical(json.loads(r["user_aliases"]))
            got[(r["dt"], r["external_id"], r["email"], r["zip_code"], r["last_order_date"], aliases, _canonical(json.loads(r["data_json"])))] += 1
        results.append(got)
    assert results[0] == expected and results[1] == expected


def test_reshape_events_on_the_export(spark, sf001, odd):
    from martkit.sources.tables import SourceTables

    def text(v):
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"))

    for folder in (sf001, odd):
        expected = Counter()
        for (line,) in SourceTables(spark, folder).profile_lines.select("line").collect():
            if not line.strip():
                continue
            try:
                value = json.loads(line)
            except ValueError:
                expected[(None, None)] += 1
                continue
            recs = [value] if isinstance(value, dict) else (
                value if isinstance(value, list) and all(isinstance(e, dict) for e in value) else [{}])
            for r in recs:
                ev = r.get("custom_events")
                events = None if not isinstance(ev, list) else tuple(
                    (text(e.get("name")), text(e.get("first")), text(e.get("last"))) if isinstance(e, dict) else None
                    for e in ev)
                expected[(text(r.get("external_id")), events)] += 1
        got = Counter()
        for r in profile_reports.reshape_events(spark, folder).collect():
            events = None if r["custom_events"] is None else tuple(
                None if e is None else tuple(e) for e in r["custom_events"])
            got[(r["external_id"], events)] += 1
        assert got == expected, (list((got - expected).elements())[:2], list((expected - got).elements())[:2])


def _coerce(value, dtype):
    """A JSON value read with a declared type, as the layout parser reads it."""
    from pyspark.sql import types as T
    if value is None:
        return None
    if isinstance(dtype, T.StringType):
        return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    if isinstance(dtype, T.LongType):
        ok = isinstance(value, int) and not isinstance(value, bool) and -2**63 <= value < 2**63
        return value if ok else None
    if isinstance(dtype, T.DoubleType):
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    if isinstance(dtype, T.BooleanType):
        return value if isinstance(value, bool) else None
    if isinstance(dtype, T.ArrayType):
        return [_coerce(e, dtype.elementType) for e in value] if isinstance(value, list) else None
    if isinstance(dtype, T.StructType):
        return {f.name: _coerce(value.get(f.name), f.dataType) for f in dtype.fields} if isinstance(value, dict) else None
    raise TypeError(dtype)


def _without_nulls(value):
    if isinstance(value, dict):
        return {k: _without_nulls(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [_without_nulls(v) for v in value]
    return value


def test_overflow_json_on_the_export(spark, sf001, odd):
    from martkit.sources.tables import SourceTables
    for folder in (sf001, odd):
        expected = Counter()
        for (line,) in SourceTables(spark, folder).profile_lines.select("line").collect():
            if not line.strip():
                continue
            try:
                value = json.loads(line)
            except ValueError:
                value = {}
            recs = [value] if isinstance(value, dict) else (
                value if isinstance(value, list) and all(isinstance(e, dict) for e in value) else [{}])
            for raw in recs:
                rec = _coerce(raw, P.PROFILE_LAYOUT)
                ca = rec["custom_attributes"] or {}
                doc = {k: v for k, v in rec.items() if k not in ("external_id", "email") and v is not None}
                doc["custom_attributes"] = {k: v for k, v in ca.items() if k != "zip_code"}
                if rec["custom_events"] is not None:
                    doc["custom_events"] = [None if e is None else {k: e[k] for k in ("name", "first", "last")}
                                            for e in rec["custom_events"]]
                expected[(rec["external_id"], rec["email"], ca.get("zip_code"), _canonical(_without_nulls(doc)))] += 1
        got = Counter((r["external_id"], r["email"], r["zip_code"], _canonical(_without_nulls(json.loads(r["data_json"]))))
                      for r in profile_reports.overflow_json(spark, folder).collect())
        assert got == expected, (list((got - expected).elements())[:1], list((expected - got).elements())[:1])
