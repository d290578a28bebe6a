"""Inputs shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txstream.operators.decode import classify_messages, decode_transactions
from txstream.operators.latest import upsert_transactions
from txstream.session import configure_session
from txstream.sources.tables import read_messages, read_table


def start(spark: SparkSession) -> SparkSession:
    return configure_session(spark)


def accepted(spark: SparkSession, tables_dir: str, keep_message_columns: bool = False) -> DataFrame:
    """Accepted rows of the sales topic."""
    start(spark)
    return decode_transactions(read_messages(spark, tables_dir), keep_message_columns=keep_message_columns)


def classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    start(spark)
    return classify_messages(read_messages(spark, tables_dir))


def merged_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored transactions merged with the latest accepted version of each id."""
    start(spark)
    stored = read_table(spark, tables_dir, "stored_transactions")
    return upsert_transactions(stored, accepted(spark, tables_dir))
