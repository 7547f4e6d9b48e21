"""Format jobs against plain-Python readings, round trips and SQL."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import types as T
from tributary.operators import formats as ops
from tributary.schemas import CUSTOMER

FOLDERS = ["sf0.01", "odd"]


def _rows(tables, name):
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def _distinct_topic(tables, topic):
    return {(r["partition"], r["offset"]): r for r in _rows(tables, "topic_log") if r["topic"] == topic}


def _is_int(x, lo=-(2 ** 31), hi=2 ** 31 - 1):
    return isinstance(x, int) and not isinstance(x, bool) and lo <= x <= hi


def _typed(text, fields, required):
    """Plain-Python reading of one typed JSON object (reason, values)."""
    none = [None] * len(fields)
    if text is None:
        return "not json", none
    try:
        obj = json.loads(text)
    except ValueError:
        return "not json", none
    if not isinstance(obj, dict):
        return "not an object", none
    if required and any(obj.get(n) is None for n, _ in fields):
        return "missing field", none
    for n, kind in fields:
        v = obj.get(n)
        if v is None:
            continue
        ok = isinstance(v, str) if kind == "string" else _is_int(v) if kind == "int" else _is_int(v, -2 ** 63, 2 ** 63 - 1)
        if not ok:
            return "wrong type", none
    return None, [obj.get(n) for n, _ in fields]


def _strict(b):
    if b is None:
        return None
    try:
        return bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        return None


def _envelope(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None, None, "not json"

    def ok(part):
        return isinstance(part, dict) and "data" in part
    if not isinstance(doc, dict) or not ok(doc.get("value")):
        return None, None, "no value"
    if doc["value"].get("type") != "JSON":
        return None, None, "unsupported type"
    key = doc.get("key")
    if key is not None and (not ok(key) or key.get("type") != "JSON"):
        return None, None, "unsupported type"
    k = None if key is None or key["data"] is None else key["data"]
    v = doc["value"]["data"]
    return k, v, None


def test_json_rows_that_cannot_be_read_are_rejected(spark):
    # Made-up values: a good one with odd numbers, then one per kind of fault.
    values = ['{"c_custkey": 1, "c_name": "", "c_acctbal": "NaN"}', '{"c_custkey": "x"}', '{"c_name": "a"}', "[]", "{", None]
    records = spark.createDataFrame([(None if v is None else v.encode(),) for v in values], "value binary")
    found = ops.load_json_rows(records, CUSTOMER, "c_custkey").collect()
    assert [r.error is None for r in found] == [True] + [False] * 5
    assert found[0].c_name == "" and found[0].c_acctbal != found[0].c_acctbal and found[0].c_nationkey is None


def test_envelope_with_a_null_key_is_rejected(spark):
    body = '{"key": null, "value": {"type": "JSON", "data": 1}}'
    requests = spark.createDataFrame([("r", "t", body)], "request_id string, topic string, body string")
    assert ops.parse_envelopes(requests).first().error is not None
