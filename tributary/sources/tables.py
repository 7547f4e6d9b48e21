"""Reading the Parquet tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tributary.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, optionally under a declared schema.

    A declared schema skips footer inference and fixes column types; Parquet
    still prunes columns and pushes filters into the scan.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
