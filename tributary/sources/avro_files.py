"""Avro container files through Spark's built-in Avro file format.

The short name ``avro`` needs the external module to be registered; the
format class itself ships with Spark, so it is named directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str, schema_text: str | None = None) -> None:
    """Write Avro files; ``schema_text`` declares the writer schema."""
    writer = df.write.mode("overwrite").format(AVRO_FORMAT)
    if schema_text:
        writer = writer.option("avroSchema", schema_text)
    writer.save(path)


def read_avro(spark: SparkSession, path: str, schema_text: str | None = None) -> DataFrame:
    """Read Avro files, optionally under a reader schema."""
    reader = spark.read.format(AVRO_FORMAT)
    if schema_text:
        reader = reader.option("avroSchema", schema_text)
    return reader.load(path)
