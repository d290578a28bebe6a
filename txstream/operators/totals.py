"""Sales totals per category, day and month.

Two readings are offered. The *calendar* totals group by what the tables'
primary keys declare: (UTC date, category), UTC date, and (year, month). The
*as coded* totals reproduce what the original streaming job's tables end up
holding: the category total is all-time and dated by the category's first
arrival, the day total adds every running total of a millisecond instant to its
day, and the month total spans all years under the first arrival's year.

Every accepted row counts, repeated ids and deliveries included, and amounts of
different currencies are added as they are. All aggregations are hash
aggregations with partial aggregation, so a hot category or day is combined on
the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txstream.functions.time import arrival_order, utc_date


def sales_per_category(tx: DataFrame) -> DataFrame:
    """Total sales per calendar day and exact category text."""
    return tx.groupBy(
        utc_date(F.col("transaction_date")).alias("transaction_date"),
        F.col("product_category").alias("category"),
    ).agg(F.sum("total_amount").alias("total_sales"))


def sales_per_day(tx: DataFrame) -> DataFrame:
    """Total sales per calendar day."""
    return tx.groupBy(utc_date(F.col("transaction_date")).alias("transaction_date")).agg(
        F.sum("total_amount").alias("total_sales")
    )


def sales_per_month(tx: DataFrame) -> DataFrame:
    """Total sales per calendar year and month."""
    return tx.groupBy(
        F.year("transaction_date").cast("int").alias("year"),
        F.month("transaction_date").cast("int").alias("month"),
    ).agg(F.sum("total_amount").alias("total_sales"))


def category_total_as_coded(tx: DataFrame) -> DataFrame:
    """All-time sales per category, dated by the category's first arrival."""
    return tx.groupBy(F.col("product_category").alias("category")).agg(
        F.min_by(utc_date(F.col("transaction_date")), arrival_order()).alias("transaction_date"),
        F.sum("total_amount").alias("total_sales"),
    ).select("transaction_date", "category", "total_sales")


def month_total_as_coded(tx: DataFrame) -> DataFrame:
    """Sales per month number across all years, under the first arrival's year."""
    return tx.groupBy(F.month("transaction_date").cast("int").alias("month")).agg(
        F.min_by(F.year("transaction_date").cast("int"), arrival_order()).alias("year"),
        F.sum("total_amount").alias("total_sales"),
    ).select("year", "month", "total_sales")


def day_total_as_coded(running_instant: DataFrame) -> DataFrame:
    """Every running total of an instant added to the instant's UTC date.

    Takes the output of :func:`txstream.operators.running.running_instant`.
    """
    return running_instant.groupBy(
        utc_date(F.col("transaction_date")).alias("transaction_date")
    ).agg(F.sum("total_sales").alias("total_sales"))
