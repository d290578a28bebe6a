"""Report jobs over the transactions table: stored rows merged with the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txstream.operators import reports
from txstream.plans.common import merged_transactions


def sales_by_currency_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales split by currency."""
    return reports.sales_by_currency_day(merged_transactions(spark, tables_dir))


def sales_by_payment_method_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales and transactions per payment method."""
    return reports.sales_by_payment_method_month(merged_transactions(spark, tables_dir))


def sales_by_brand_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly units and sales per category and brand."""
    return reports.sales_by_brand_month(merged_transactions(spark, tables_dir))


def daily_category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and category: transactions, units, sales and mean price."""
    return reports.daily_category_stats(merged_transactions(spark, tables_dir))


def top_customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten biggest spenders per currency."""
    return reports.top_customers_by_spend(merged_transactions(spark, tables_dir))


def top_brands_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three best-selling brands per category."""
    return reports.top_brands_per_category(merged_transactions(spark, tables_dir))


def customer_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: transactions, spend, first and last purchase, categories."""
    return reports.customer_spend_summary(merged_transactions(spark, tables_dir))


def new_customers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers making their first purchase on each day."""
    return reports.new_customers_per_day(merged_transactions(spark, tables_dir))


def repeat_customer_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's customers who had bought in an earlier month."""
    return reports.repeat_customer_rate_by_month(merged_transactions(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first purchase, the share of customers who buy again in each later month."""
    return reports.customer_cohort_retention(merged_transactions(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that the same customers buy, with the strength of each link."""
    return reports.products_bought_together(merged_transactions(spark, tables_dir))


def month_over_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales against the previous calendar month."""
    return reports.month_over_month_growth(merged_transactions(spark, tables_dir))


def year_to_date_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales with the year-to-date total."""
    return reports.year_to_date_sales(merged_transactions(spark, tables_dir))


def category_share_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of its day's sales."""
    return reports.category_share_of_day(merged_transactions(spark, tables_dir))


def hourly_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by UTC hour of day."""
    return reports.hourly_sales_profile(merged_transactions(spark, tables_dir))


def weekday_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by weekday."""
    return reports.weekday_sales_profile(merged_transactions(spark, tables_dir))


def quantity_distribution_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per category and quantity."""
    return reports.quantity_distribution_by_category(merged_transactions(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers grouped by recency, frequency and spend with k-means."""
    from txstream.operators.models import customer_segments as segments

    return segments(merged_transactions(spark, tables_dir))


def daily_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's daily sales for the next 14 days, with a 95% band."""
    from txstream.operators.models import daily_sales_forecast as forecast

    return forecast(merged_transactions(spark, tables_dir))


def daily_sales_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category days whose sales depart from the recent normal."""
    from txstream.operators.models import daily_sales_anomalies as anomalies

    return anomalies(merged_transactions(spark, tables_dir))
