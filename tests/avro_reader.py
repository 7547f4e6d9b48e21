"""A plain one-value-at-a-time Avro reader to check the library's batches against."""

from __future__ import annotations

import datetime as dt
import io
import struct


def _long(body):
    value = shift = 0
    while True:
        byte = body.read(1)[0]
        value |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            return (value >> 1) ^ -(value & 1)


def _value(body, schema):
    if isinstance(schema, list):
        return _value(body, schema[_long(body)])
    kind = schema if isinstance(schema, str) else schema["type"]
    if kind == "record":
        return {f["name"]: _value(body, f["type"]) for f in schema["fields"]}
    if kind == "array":
        items = []
        while count := _long(body):
            items += [_value(body, schema["items"]) for _ in range(count)]
        return items
    if kind == "null":
        return None
    if kind == "string":
        return body.read(_long(body)).decode("utf-8")
    if kind == "double":
        return struct.unpack("<d", body.read(8))[0]
    number = _long(body)
    is_date = isinstance(schema, dict) and schema.get("logicalType") == "date"
    return dt.date(1970, 1, 1) + dt.timedelta(days=number) if is_date else number


def read_avro_value(schema, body: bytes):
    return _value(io.BytesIO(body), schema)
