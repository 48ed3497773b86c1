"""Fitting drifting records onto a fixed table with a JSON overflow column.

The records are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import types as T

from martkit.operators.overflow import fit_to_target
from martkit.sources import profiles as P

TARGET = T.StructType([T.StructField(n, t) for n, t in [
    ("external_id", T.StringType()), ("email", T.StringType()), ("zip_code", T.StringType()),
    ("last_order_date", T.TimestampType()), ("user_aliases", T.StringType()), ("data_json", T.StringType())]])

BATCH = [
    '{"external_id":"1","email":"a@example.com","country":"US","custom_attributes":{"zip_code":"10001",'
    '"last_order_date":"2018-03-04T05:06:07.000Z","tier":"gold"},"custom_events":[{"name":"open",'
    '"first":"2018-01-01","last":null,"count":3}],"user_aliases":[{"alias_label":"crm","alias_name":"a1"}]}',
    '{"external_id":"2","custom_attributes":{"zip_code":"60601"},"custom_events":[],"user_aliases":[]}',
    '{"external_id":"3","custom_attributes":{"last_order_date":"2018-03-04T05:06:07-05:00"},"user_aliases":[]}',
    '{"external_id":"4"}',
]


def _objects(spark, texts):
    lines = spark.createDataFrame([(t,) for t in texts], "line string")
    return P.json_objects(lines, keep=())


def _fit(spark, texts, target=TARGET):
    return {r["external_id"]: r for r in fit_to_target(_objects(spark, texts), target).collect()}


def test_promotion_routing_and_overflow(spark):
    got = _fit(spark, BATCH)
    assert got["1"]["email"] == "a@example.com" and got["1"]["zip_code"] == "10001"
    assert got["1"]["last_order_date"] == dt.datetime(2018, 3, 4, 5, 6, 7)
    assert json.loads(got["1"]["user_aliases"]) == [{"alias_label": "crm", "alias_name": "a1"}]
    assert json.loads(got["1"]["data_json"]) == {
        "country": "US", "custom_attributes": {"tier": "gold"},
        "custom_events": [{"name": "open", "first": "2018-01-01", "last": None}]}
    assert got["2"]["zip_code"] == "60601" and got["2"]["last_order_date"] == dt.datetime(1970, 1, 1)
    assert got["2"]["user_aliases"] is None
    assert json.loads(got["2"]["data_json"]) == {"custom_attributes": {}, "custom_events": []}
    assert got["3"]["last_order_date"] == dt.datetime(2018, 3, 4, 10, 6, 7)
    assert json.loads(got["3"]["data_json"]) == {"custom_attributes": {}}
    assert got["4"]["last_order_date"] == dt.datetime(1970, 1, 1)
    assert json.loads(got["4"]["data_json"]) == {"custom_attributes": {}}


def test_aliases_go_to_overflow_without_a_column(spark):
    target = T.StructType([f for f in TARGET.fields if f.name != "user_aliases"])
    got = _fit(spark, BATCH, target)
    assert json.loads(got["1"]["data_json"])["user_aliases"] == [{"alias_label": "crm", "alias_name": "a1"}]
    assert "user_aliases" not in json.loads(got["2"]["data_json"])


def test_a_missing_date_is_the_epoch_only_if_the_batch_knows_dates(spark):
    got = _fit(spark, ['{"external_id":"9","custom_attributes":{"zip_code":"1"}}'])
    assert got["9"]["last_order_date"] is None
    got = _fit(spark, ['{"external_id":"9","custom_attributes":{"zip_code":"1"}}', '{"external_id":"8","custom_attributes":{"last_order_date":null}}'])
    assert got["9"]["last_order_date"] == got["8"]["last_order_date"] == dt.datetime(1970, 1, 1)


def test_a_repeated_key_keeps_its_last_value(spark):
    got = _fit(spark, ['{"external_id":"1","email":"a","email":"b","x":1,"x":2}', '[{"external_id":"2","email":"c","email":"d"}]'])
    assert got["1"]["email"] == "b" and json.loads(got["1"]["data_json"])["x"] == 2 and got["2"]["email"] == "d"



def test_top_level_wins_even_when_null_and_structs_keep_names(spark):
    got = _fit(spark, ['{"external_id":"5","zip_code":null,"custom_attributes":{"zip_code":"777"},'
                       '"devices":[{"os":"ios"}],"meta":{"a":1,"b":[1,2]},"Email":"X"}'])
    assert got["5"]["zip_code"] is None
    doc = json.loads(got["5"]["data_json"])
    assert doc["meta"] == {"a": 1, "b": [1, 2]} and doc["devices"] == [{"os": "ios"}] and doc["Email"] == "X"
    assert got["5"]["email"] is None


def test_every_value_lands_somewhere(spark):
    got = _fit(spark, BATCH)
    for text in BATCH:
        rec = json.loads(text)
        row = got[rec["external_id"]]
        doc = json.loads(row["data_json"])
        for key, value in rec.items():
            if value is None or key in ("custom_attributes", "user_aliases", "custom_events"):
                continue
            assert key in doc or row[key] is not None
        for key, value in (rec.get("custom_attributes") or {}).items():
            assert key in doc["custom_attributes"] or row[key] is not None


_values = st.one_of(st.none(), st.booleans(), st.integers(-5, 5), st.text("abc", max_size=3),
                    st.lists(st.integers(0, 3), max_size=2), st.dictionaries(st.text("xy", min_size=1, max_size=2),
                                                                            st.integers(0, 3), max_size=2))
_records = st.dictionaries(st.sampled_from(["external_id", "email", "Email", "country", "zip_code", "extra", "tags"]),
                           _values, max_size=5)
_attrs = st.dictionaries(st.sampled_from(["zip_code", "last_order_date", "tier", "Zip_Code"]),
                         st.one_of(st.none(), st.text("12", max_size=3)), max_size=3)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(_records, _attrs), min_size=1, max_size=6))
def test_generated_records_lose_nothing(spark, batch):
    # Made-up records with drifting keys and types.
    texts = []
    for i, (rec, attrs) in enumerate(batch):
        doc = dict(rec)
        doc["external_id"] = f"id{i}"
        doc["custom_attributes"] = attrs
        texts.append(json.dumps(doc))
    got = _fit(spark, texts)
    for i, (rec, attrs) in enumerate(batch):
        row = got[f"id{i}"]
        doc = json.loads(row["data_json"])
        for key, value in rec.items():
            if key in ("external_id",) or value is None:
                continue
            if key in ("email", "zip_code"):
                assert row[key] is not None
            else:
                assert doc[key] == value
        for key, value in attrs.items():
            if value is None:
                continue
            if key in ("zip_code", "last_order_date"):
                if key == "zip_code" and "zip_code" not in rec:
                    assert row["zip_code"] == value
            else:
                assert doc["custom_attributes"][key] == value
