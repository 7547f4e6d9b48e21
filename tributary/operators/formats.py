"""Record formats: typed JSON, registry-framed Avro, envelopes, JSON export.

Loaders return every input row with an ``error`` column: null for a good
row, else the reason it was rejected, so ``good`` and ``rejects`` are two
filters of one result and together equal the input.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions import json as js
from tributary.functions.avro import avro_decoder, encode_column
from tributary.schemas import ORDER, ORDER_AVRO_SCHEMA

NOT_JSON = "not json"
NOT_OBJECT = "not an object"
MISSING_FIELD = "missing field"
WRONG_TYPE = "wrong type"


def _type_ok(m: Column, kind: str) -> Column:
    if kind == "string":
        return js.is_string(m)
    if kind == "int":
        return js.is_integer(m, js.INT_MIN, js.INT_MAX)
    if kind == "long":
        return js.is_integer(m)
    raise ValueError(kind)


def _typed_value(m: Column, kind: str) -> Column:
    return F.variant_get(m, "$", {"string": "string", "int": "int", "long": "long"}[kind])


def parse_typed_json(df: DataFrame, text: Column, fields: list[tuple[str, str]],
                     required: bool, error_col: str = "error") -> DataFrame:
    """Parse a JSON object per row into typed columns plus a reject reason.

    ``fields`` lists ``(name, kind)`` with kind ``string``, ``int`` or
    ``long``; integers must be JSON integers in range. With ``required``, an
    absent or null member is ``missing field``; otherwise it gives null.
    Reasons are checked in order: not json, not an object, missing field,
    wrong type. Fields are null on rejected rows.
    """
    parsed = df.withColumn("__v", js.parse_json_value(text))
    v = F.col("__v")
    members = {name: js.member(v, name) for name, _ in fields}
    missing = F.lit(False)
    wrong = F.lit(False)
    for name, kind in fields:
        m = members[name]
        absent = js.is_absent_or_null(m)
        missing = missing | absent
        wrong = wrong | (~absent & ~_type_ok(m, kind))
    error = F.when(v.isNull(), F.lit(NOT_JSON)).when(~js.is_object(v), F.lit(NOT_OBJECT))
    if required:
        error = error.when(missing, F.lit(MISSING_FIELD))
    error = error.when(wrong, F.lit(WRONG_TYPE))
    parsed = parsed.withColumn(error_col, error)
    good = F.col(error_col).isNull()
    for name, kind in fields:
        m = members[name]
        parsed = parsed.withColumn(
            name, F.when(good & ~js.is_absent_or_null(m), _typed_value(m, kind)))
    return parsed.drop("__v")


CLUB_FIELDS = [("name", "string"), ("country", "string"), ("city", "string"), ("founded_year", "int")]
PERSON_FIELDS = [("last_name", "string"), ("first_name", "string"), ("age", "string"), ("hobby", "string")]
PLAYER_FIELDS = [("id", "long"), ("name", "string"), ("age", "int")]


def parse_clubs(records: DataFrame, raw: bool = False) -> DataFrame:
    """Club JSON values into typed rows; invalid UTF-8 counts as not JSON.

    With ``raw``, rejects also carry their ``value``.
    """
    out = parse_typed_json(records, js.strict_utf8_text("value"), CLUB_FIELDS, required=True)
    value = [F.when(F.col("error").isNotNull(), F.col("value")).alias("value")] if raw else []
    return out.select("partition", "offset", *[n for n, _ in CLUB_FIELDS], "error", *value)


def parse_people(records: DataFrame) -> DataFrame:
    """Person JSON values; absent members are null, age stays text."""
    out = parse_typed_json(records, js.strict_utf8_text("value"), PERSON_FIELDS, required=False)
    return out.select("partition", "offset", *[n for n, _ in PERSON_FIELDS], "error")


def parse_player_lines(lines: DataFrame) -> DataFrame:
    """JSON lines of players checked against the player schema."""
    out = parse_typed_json(lines, F.col("line"), PLAYER_FIELDS, required=True)
    return out.select("line_id", *[n for n, _ in PLAYER_FIELDS], "error")


# Registry framing: a zero byte, a four-byte big-endian schema id, the body.
NULL_VALUE = "null value"
NOT_FRAMED = "not framed"
UNKNOWN_SCHEMA = "unknown schema"


def resolve_schemas(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach each framed record's writer schema from the schema table.

    Adds ``schema_id`` (null unless framed), ``subject``, ``version``,
    ``writer_schema``, ``body`` and ``error``. The schema table is joined by
    broadcast after its size is counted.
    """
    v = F.col("value")
    framed = (F.length(v) >= 5) & (F.substring(v, 1, 1) == F.unhex(F.lit("00")))
    raw_id = F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("long")
    signed = F.when(raw_id >= 2 ** 31, raw_id - 2 ** 32).otherwise(raw_id).cast("int")
    with_id = records.withColumn("schema_id", F.when(v.isNotNull() & framed, signed))
    schemas = registry.select(
        F.col("schema_id").alias("__sid"), "subject", "version", F.col("schema").alias("writer_schema"))
    joined = with_id.join(schemas, with_id["schema_id"] == schemas["__sid"], "left").drop("__sid")
    error = (F.when(v.isNull(), F.lit(NULL_VALUE))
             .when(F.col("schema_id").isNull(), F.lit(NOT_FRAMED))
             .when(F.col("writer_schema").isNull(), F.lit(UNKNOWN_SCHEMA)))
    return (joined.withColumn("error", error)
            .withColumn("body", F.when(F.col("error").isNull(), F.expr("substring(value, 6)"))))


def decode_framed(records: DataFrame, registry: DataFrame, reader: T.StructType) -> DataFrame:
    """Decode framed Avro values and read them under ``reader``.

    Adds the reader's fields, ``schema_id`` and ``error`` (a framing reason
    or ``bad body``); fields are null on rejected rows.
    """
    resolved = resolve_schemas(records, registry)
    decode = avro_decoder(reader)
    decoded = resolved.withColumn(
        "__d", decode(F.when(F.col("error").isNull(), F.col("writer_schema")), F.col("body")))
    out = decoded.withColumn("error", F.coalesce(F.col("error"), F.col("__d.body_error")))
    for f in reader.fields:
        out = out.withColumn(f.name, F.col(f"__d.{f.name}"))
    return out.drop("__d", "body", "writer_schema")


def encode_framed(df: DataFrame, columns: list[str], schema_text: str, schema_id: int | None) -> Column:
    """The Avro body of ``columns`` under a writer schema, framed when given an id."""
    return encode_column(F.struct(*columns), schema_text, schema_id)


# Envelopes posted to the records endpoint.
NO_VALUE = "no value"
UNSUPPORTED_TYPE = "unsupported type"


def parse_envelopes(requests: DataFrame) -> DataFrame:
    """``{key: {type, data}, value: {type, data}}`` bodies into keyed JSON text.

    ``key`` and ``value`` are the JSON texts of the data members; a JSON
    string keeps its quotes. The key part is optional, but
    must be such an object if it is there.
    """
    # each step is a column of its own, so that a body is parsed once
    parsed = requests.withColumn("__v", js.parse_json_value("body")).withColumns(
        {"__value": js.member(F.col("__v"), "value"), "__key": js.member(F.col("__v"), "key")})
    for part in ("value", "key"):
        own = F.col(f"__{part}")
        data, kind = js.member(own, "data"), js.member(own, "type")
        parsed = parsed.withColumns({f"__{part}_data": data, f"__{part}_json": F.coalesce(
            js.is_string(kind) & (F.variant_get(own, "$.type", "string") == "JSON"), F.lit(False))})
    v, key = F.col("__v"), F.col("__key")
    error = (F.when(v.isNull(), F.lit(NOT_JSON))
             .when(~js.is_object(v) | F.col("__value_data").isNull(), F.lit(NO_VALUE))
             .when(~F.col("__value_json"), F.lit(UNSUPPORTED_TYPE))
             .when(key.isNotNull() & (F.col("__key_data").isNull() | ~F.col("__key_json")), F.lit(UNSUPPORTED_TYPE)))
    good = F.col("error").isNull()
    return parsed.withColumn("error", error).select(
        "request_id", "topic", F.when(good, js.json_text(F.col("__key_data"))).alias("key"),
        F.when(good, js.json_text(F.col("__value_data"))).alias("value"), "error")


ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def json_records(df: DataFrame, key_col: str, value_cols: list[str]) -> DataFrame:
    """Key text and a JSON object per row; nulls are kept as JSON null."""
    value = F.to_json(F.struct(*value_cols), {"ignoreNullFields": "false", "timestampFormat": ISO_MICROS})
    return df.select(F.col(key_col).cast("string").alias("key"), value.alias("value"))


def load_json_rows(records: DataFrame, schema: T.StructType, key: str) -> DataFrame:
    """JSON object values as typed rows: the schema's fields, ``error`` and the raw ``value``.

    Every field must be readable as its type; only the key must be there.
    """
    bad = "_unreadable"
    read = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields] + [T.StructField(bad, T.StringType())])
    parsed = records.select("value", F.from_json(js.strict_utf8_text("value"), read,
                                                 {"columnNameOfCorruptRecord": bad}).alias("r"))
    error = (F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
             .when(F.col("r").isNull() | F.col(f"r.{bad}").isNotNull(), F.lit(WRONG_TYPE))
             .when(F.col(f"r.{key}").isNull(), F.lit(MISSING_FIELD)))
    return parsed.select(*[F.col(f"r.{f.name}").alias(f.name) for f in schema.fields], error.alias("error"), "value")


# Field types of self-describing JSON records (Kafka Connect's JSON converter).
_CONNECT_TYPES = {
    T.ByteType: "int8", T.ShortType: "int16", T.IntegerType: "int32", T.LongType: "int64",
    T.FloatType: "float32", T.DoubleType: "float64", T.BooleanType: "boolean",
    T.StringType: "string", T.BinaryType: "bytes",
}
_CONNECT_LOGICAL = {
    T.TimestampType: ("int64", "org.apache.kafka.connect.data.Timestamp"),
    T.DateType: ("int32", "org.apache.kafka.connect.data.Date"),
}


def connect_schema(schema: T.StructType, name: str) -> dict:
    """The self-describing schema part for a table schema."""
    fields = []
    for f in schema.fields:
        kind = type(f.dataType)
        if kind in _CONNECT_LOGICAL:
            base, logical = _CONNECT_LOGICAL[kind]
            fields.append({"type": base, "optional": f.nullable, "name": logical, "version": 1,
                           "field": f.name})
        elif kind in _CONNECT_TYPES:
            fields.append({"type": _CONNECT_TYPES[kind], "optional": f.nullable, "field": f.name})
        else:
            raise TypeError(f"no self-describing type for {f.dataType}")
    return {"type": "struct", "fields": fields, "optional": False, "name": name}


def schema_envelope(df: DataFrame, name: str, schema: T.StructType | None = None) -> Column:
    """``{"schema": ..., "payload": ...}`` JSON text per row.

    The schema part is the same for every row, so it is rendered once as a
    literal; only the payload is serialized per row. Timestamps travel as
    epoch milliseconds and dates as epoch days.
    """
    schema = schema or df.schema
    schema_json = json.dumps(connect_schema(schema, name), separators=(",", ":"))
    payload = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_millis(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c)
        payload.append(c.alias(f.name))
    body = F.to_json(F.struct(*payload), {"ignoreNullFields": "false"})
    return F.concat(F.lit('{"schema":' + schema_json + ',"payload":'), body, F.lit("}"))


def envelope_rows(records: DataFrame, schema: T.StructType) -> DataFrame:
    """The table rows in self-describing JSON records; times come back in whole milliseconds."""
    def travels_as(kind):
        return {T.TimestampType: T.LongType(), T.DateType: T.IntegerType()}.get(type(kind), kind)

    payload = T.StructType([T.StructField(f.name, travels_as(f.dataType)) for f in schema.fields])
    parsed = records.select("topic", F.from_json(F.col("value").cast("string"), T.StructType(
        [T.StructField("payload", payload)]))["payload"].alias("p"))
    fields = []
    for f in schema.fields:
        c = F.col(f"p.{f.name}")
        if isinstance(f.dataType, T.TimestampType):
            c = F.timestamp_millis(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_from_unix_date(c)
        fields.append(c.alias(f.name))
    return parsed.select("topic", *fields)


def framed_orders(feed: DataFrame, schema_id: int, topic: str = "orders") -> DataFrame:
    """Landed orders as keyed topic records, each order in Avro under the declared order schema.

    The schema requires every field, so an order lacking one has a null value.
    """
    complete = F.forall("products", lambda p: p.isNotNull() & p["product_id"].isNotNull() & p["name"].isNotNull()
                        & p["price"].isNotNull())
    for name in ORDER.fieldNames():
        complete = F.col(name).isNotNull() & complete
    complete = F.coalesce(complete, F.lit(False))

    def as_records(rows, value):
        return rows.select(F.col("rec_key").cast("binary").alias("key"), value.alias("value"), F.lit(topic).alias("topic"),
                           F.col("rec_partition").alias("partition"), F.col("rec_offset").alias("offset"),
                           F.col("rec_ts").alias("timestamp"))

    good = feed.where(complete)
    framed = as_records(good, encode_framed(good, ORDER.fieldNames(), ORDER_AVRO_SCHEMA, schema_id))
    return framed.unionByName(as_records(feed.where(~complete), F.lit(None).cast("binary")))


def order_records(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Framed Avro orders decoded into order records, with ``error`` and, for rejects, the raw ``value``."""
    decoded = decode_framed(records, registry, ORDER)
    return decoded.select(
        *ORDER.fieldNames(), F.col("key").cast("string").alias("rec_key"), F.col("partition").alias("rec_partition"),
        F.col("offset").alias("rec_offset"), F.col("timestamp").alias("rec_ts"), "error",
        F.when(F.col("error").isNotNull(), F.col("value")).alias("value"))
