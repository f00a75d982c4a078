"""Readers for the raw landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

USER_FEED = "user_feed"
CART_FEED = "cart_feed"
API_RESPONSES = "api_responses"
SURVEY_RESPONSES = "survey_responses"


def table_path(data_dir: str, name: str) -> str:
    """Path of landing table ``name`` (one Parquet dataset) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landing table; filters and projections push down to the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, USER_FEED)


def read_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CART_FEED)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, API_RESPONSES)


def read_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SURVEY_RESPONSES)
