"""Declared schemas of the records the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

# A nested order as published on the orders topic.
ORDER = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("products", T.ArrayType(PRODUCT)),
    T.StructField("placed_date", T.DateType()),
    T.StructField("delivered_date", T.DateType()),
    T.StructField("total_price", T.DoubleType()),
])

# An order record as landed from the topic: the order plus record metadata.
ORDER_RECORD = T.StructType(ORDER.fields + [
    T.StructField("rec_key", T.StringType()),
    T.StructField("rec_partition", T.IntegerType()),
    T.StructField("rec_offset", T.LongType()),
    T.StructField("rec_ts", T.TimestampType()),
])

ORDER_COLUMNS = [f.name for f in ORDER.fields]
RECORD_ID = ["rec_partition", "rec_offset"]

# A raw topic record, in the column names of Spark's Kafka source.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])
TOPIC_RECORD_ID = ["topic", "partition", "offset"]

TEXT_LINE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

ROSTER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

CUSTOMER = T.StructType([
    T.StructField("c_custkey", T.LongType(), False),
    T.StructField("c_name", T.StringType()),
    T.StructField("c_nationkey", T.IntegerType()),
    T.StructField("c_acctbal", T.DoubleType()),
    T.StructField("c_mktsegment", T.StringType()),
])

PLAYER_CHANGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("schema_version", T.IntegerType()),
    T.StructField("change_seq", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
])

CLUB = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("founded_year", T.IntegerType()),
])

# Latest registered club and player versions, as readers see them.
CLUB_LATEST = T.StructType(CLUB.fields + [T.StructField("stadium", T.StringType())])
PLAYER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
])
PLAYER_LATEST = T.StructType(PLAYER.fields + [T.StructField("nationality", T.StringType())])

PERSON = T.StructType([
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("hobby", T.StringType()),
])

# Avro writer schemas declared by the exporting jobs (every field required).
PLAYER_AVRO_SCHEMA = (
    '{"type":"record","name":"Player","namespace":"demo.sports","fields":['
    '{"name":"id","type":"long"},{"name":"name","type":"string"},{"name":"age","type":"int"}]}'
)
ORDER_AVRO_SCHEMA = (
    '{"type":"record","name":"Order","namespace":"demo.orders","fields":['
    '{"name":"order_id","type":"long"},'
    '{"name":"client_id","type":"long"},'
    '{"name":"products","type":{"type":"array","items":{"type":"record","name":"Product","fields":['
    '{"name":"product_id","type":"long"},{"name":"name","type":"string"},{"name":"price","type":"double"}]}}},'
    '{"name":"placed_date","type":{"type":"int","logicalType":"date"}},'
    '{"name":"delivered_date","type":{"type":"int","logicalType":"date"}},'
    '{"name":"total_price","type":"double"}]}'
)
