"""Jobs computing the sales totals of the sales topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txstream.operators import history, latest, running, totals
from txstream.plans.common import accepted


def sales_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per calendar day and product category."""
    return totals.sales_per_category(accepted(spark, tables_dir))


def sales_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per calendar day."""
    return totals.sales_per_day(accepted(spark, tables_dir))


def sales_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per calendar year and month."""
    return totals.sales_per_month(accepted(spark, tables_dir))


def category_total_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time sales per category, dated by its first arrival."""
    return totals.category_total_as_coded(accepted(spark, tables_dir))


def month_total_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per month number over all years, under the first arrival's year."""
    return totals.month_total_as_coded(accepted(spark, tables_dir))


def day_total_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals per millisecond instant, each added to its day."""
    return totals.day_total_as_coded(running.running_instant(accepted(spark, tables_dir)))


def running_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total per category after every accepted message."""
    return running.running_category(accepted(spark, tables_dir))


def running_instant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total per millisecond instant after every accepted message."""
    return running.running_instant(accepted(spark, tables_dir))


def running_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total per month number after every accepted message."""
    return running.running_month(accepted(spark, tables_dir))


def latest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last accepted version of each transaction id."""
    return latest.latest_transactions(accepted(spark, tables_dir))


def transaction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each transaction, with the time it was valid."""
    return history.transaction_history(accepted(spark, tables_dir, keep_message_columns=True))


def sales_per_category_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per day and category, each transaction once in its latest version."""
    return totals.sales_per_category(latest.latest_transactions(accepted(spark, tables_dir)))


def day_totals_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored day totals against totals recomputed from the topic."""
    from txstream.operators.quality import day_totals_reconciliation as reconcile
    from txstream.sources.tables import read_table

    recomputed = totals.sales_per_day(accepted(spark, tables_dir))
    return reconcile(read_table(spark, tables_dir, "prior_sales_per_day"), recomputed)


def double_count_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how much repeated ids inflate the totals."""
    from txstream.operators.quality import double_count_by_day as compare

    return compare(accepted(spark, tables_dir))


def late_records_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale day: messages, those that arrived after a later-dated message, and sales."""
    return running.late_records(accepted(spark, tables_dir))
