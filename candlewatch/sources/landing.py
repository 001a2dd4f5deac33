"""Readers for the landing tables and the stored candle table.

A data folder holds one Parquet dataset per table (``<name>.parquet``). Each
reader applies the declared schema, so column pruning and filter pushdown
reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewatch.sources import schemas

TABLES = {
    "quote_polls": schemas.QUOTE_POLLS,
    "history_pages": schemas.HISTORY_PAGES,
    "daily_candles": schemas.DAILY_CANDLES,
    "watchlists": schemas.WATCHLISTS,
    "settled_pages": schemas.SETTLED_PAGES,
    "poll_commits": schemas.POLL_COMMITS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


#: Responses may repeat a field; the last value counts.
REPEATED_FIELDS = ("spark.sql.variant.allowDuplicateKeys", "true")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    spark.conf.set(*REPEATED_FIELDS)
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def spread_scan(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread a landing scan over the cluster's cores when it gives fewer
    partitions than the cluster can run at once.

    Parsing response bodies is CPU work; a landing table with few large
    files would otherwise parse on a few cores. Rows are dealt round-robin
    (Spark sorts before dealing, so a retried task gets the same rows), which
    also splits a response landed many times, where hashing its id would not.
    Large inputs with many files are left as scanned.
    """
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def quote_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed poll responses: one row per landing, copies share ``seq``."""
    return spread_scan(spark, read_table(spark, data_dir, "quote_polls"))


def history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed history pages: copies share ``(fetch_id, page_no)``."""
    return spread_scan(spark, read_table(spark, data_dir, "history_pages"))


def settled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages fetched after their days ended, numbered like history pages."""
    pages = read_table(spark, data_dir, "settled_pages").withColumn("page_no", F.lit(0))
    return spread_scan(spark, pages)


def poll_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """When monitor runs committed each poll."""
    return read_table(spark, data_dir, "poll_commits")


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily candle table, unique on ``(symbol, trade_date)``."""
    return read_table(spark, data_dir, "daily_candles")


def watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw watchlist settings, one row per alert channel."""
    return read_table(spark, data_dir, "watchlists")


def stream_quote_polls(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                       ) -> DataFrame:
    """Landed poll responses as a stream of Parquet files with the declared schema."""
    spark.conf.set(*REPEATED_FIELDS)
    reader = spark.readStream.schema(schemas.QUOTE_POLLS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
