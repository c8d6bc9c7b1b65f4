"""Catalog tables for the trade table and the mean history, and publishing to Kafka."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def create_tables(spark: SparkSession, database: str, location: str | None = None, reset: bool = False) -> None:
    """Create the trade table (partitioned by symbol) and the mean history in ``database``.

    Existing tables are kept unless ``reset`` is set; then they are dropped
    and created empty.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    if reset:
        spark.sql(f"DROP TABLE IF EXISTS {database}.trades")
        spark.sql(f"DROP TABLE IF EXISTS {database}.run_10_s_avg")
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {database}.trades (
              uuid STRING, trade_conditions ARRAY<STRING>, price DOUBLE, trade_ts TIMESTAMP,
              ingestion_ts TIMESTAMP, volume DOUBLE, type STRING, symbol STRING)
            USING parquet PARTITIONED BY (symbol)"""
    )
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {database}.run_10_s_avg (
              uuid STRING, ingestion_ts TIMESTAMP, avg_price_x_volume DOUBLE, symbol STRING)
            USING parquet PARTITIONED BY (symbol)"""
    )


def publish_messages(messages: DataFrame, bootstrap_servers: str, topic: str = "trades") -> None:
    """Write binary messages (a ``value`` column) to a Kafka topic, one unkeyed record each.

    Needs Spark's Kafka connector on the classpath.
    """
    (
        messages.select("value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
