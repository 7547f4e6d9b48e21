"""Jobs that answer questions about clients from the landed order feed, and their results in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import clients as ops
from tributary.operators.orders import valid_records
from tributary.plans.orders import PRODUCTS_ORDERED_TOGETHER_SQL, VALID_RECORDS_SQL, read_order_feed
from tributary.session import scratch_path


def client_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the clients won in each month order again in the months after."""
    return ops.client_retention(valid_records(read_order_feed(spark, tables_dir), distinct=False))


def client_suggestions_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Products to suggest to each client, going by what is ordered together with its own."""
    return ops.client_suggestions(valid_records(read_order_feed(spark, tables_dir), distinct=False), k)


def clients_in_date_range_job(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Store each day's client summary, then estimate the clients of the ``days`` days up to each day with orders."""
    path = scratch_path(spark, "client-summaries")
    ops.store_client_summaries(valid_records(read_order_feed(spark, tables_dir), distinct=False), path)
    summaries = spark.read.parquet(path)
    ranges = summaries.select(F.date_sub("placed_date", days - 1).alias("from_date"), F.col("placed_date").alias("to_date"))
    return ops.clients_in_ranges(summaries, ranges).select("to_date", "est_clients")


CLIENT_RETENTION_SQL = VALID_RECORDS_SQL + """,
won AS (SELECT client_id, date_trunc('month', min(placed_date))::DATE AS cohort_month FROM valid GROUP BY client_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM won GROUP BY cohort_month),
active AS (SELECT cohort_month, date_diff('month', cohort_month, placed_date) AS months_later,
                  count(DISTINCT client_id) AS clients
           FROM valid JOIN won USING (client_id) GROUP BY 1, 2)
SELECT cohort_month, months_later, clients, cohort_size, clients / cohort_size AS share
FROM active JOIN sizes USING (cohort_month)
"""

CLIENT_SUGGESTIONS_SQL = f"""
WITH partners AS ({PRODUCTS_ORDERED_TOGETHER_SQL}),
own AS ({VALID_RECORDS_SQL} SELECT DISTINCT client_id, unnest(products).product_id AS product_id FROM valid),
scores AS (SELECT client_id, partner_id AS product_id, sum(order_count)::BIGINT AS score
           FROM own JOIN partners USING (product_id) GROUP BY client_id, partner_id)
SELECT client_id, row_number() OVER (PARTITION BY client_id ORDER BY score DESC, product_id) AS rank, product_id, score
FROM scores ANTI JOIN own USING (client_id, product_id)
QUALIFY rank <= 5
"""

# The exact numbers that the estimates of ``clients_in_date_range_job`` come close to.
CLIENTS_IN_DATE_RANGE_EXACT_SQL = VALID_RECORDS_SQL + """,
days AS (SELECT DISTINCT placed_date AS to_date FROM valid)
SELECT to_date, count(DISTINCT client_id) AS clients
FROM days JOIN valid ON placed_date BETWEEN to_date - 29 AND to_date
GROUP BY to_date
"""
