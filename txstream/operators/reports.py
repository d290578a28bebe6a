"""Sales reports over the transactions table (each transaction once, latest version).

Dates, hours, weekdays, years and months are of ``transaction_date`` in UTC, and
rows without a date are left out of every calendar report. Sums skip null
amounts and add currencies as they are unless currency is a grouping column.
Each report is one or two hash aggregations; rankings use ``row_number`` with a
rank limit, which Spark evaluates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txstream.functions.time import utc_date


def _dated(tx: DataFrame) -> DataFrame:
    return tx.filter(F.col("transaction_date").isNotNull())


def _year_month(ts="transaction_date"):
    return [F.year(ts).cast("int").alias("year"), F.month(ts).cast("int").alias("month")]


def sales_by_currency_day(tx: DataFrame) -> DataFrame:
    """Transactions and sales per day and currency, without conversion."""
    return _dated(tx).groupBy(utc_date(F.col("transaction_date")).alias("transaction_date"), "currency").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("total_amount").alias("total_sales")
    )


def sales_by_payment_method_month(tx: DataFrame) -> DataFrame:
    """Transactions and sales per month and exact payment method text."""
    return _dated(tx).groupBy(*_year_month(), "payment_method").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("total_amount").alias("total_sales")
    )


def sales_by_brand_month(tx: DataFrame) -> DataFrame:
    """Units and sales per month, category and brand."""
    return _dated(tx).groupBy(*_year_month(), "product_category", "product_brand").agg(
        F.sum("product_quantity").cast("long").alias("units"), F.sum("total_amount").alias("total_sales")
    )


def daily_category_stats(tx: DataFrame) -> DataFrame:
    """Per day and category: transactions, units, sales and mean unit price."""
    return _dated(tx).groupBy(
        utc_date(F.col("transaction_date")).alias("transaction_date"), "product_category"
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("product_quantity").cast("long").alias("units"),
        F.sum("total_amount").alias("total_sales"),
        F.avg("product_price").alias("avg_price"),
    )


def top_customers_by_spend(tx: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` customers by spend in each currency, ties by customer id."""
    spend = (
        tx.filter(F.col("customer_id").isNotNull() & F.col("currency").isNotNull() & F.col("total_amount").isNotNull())
        .groupBy("currency", "customer_id")
        .agg(F.sum("total_amount").alias("total_spend"), F.count(F.lit(1)).alias("purchases"))
    )
    ranking = Window.partitionBy("currency").orderBy(F.col("total_spend").desc(), F.col("customer_id").asc())
    ranked = spend.withColumn("rank", F.row_number().over(ranking)).filter(F.col("rank") <= top)
    return ranked.select("currency", F.col("rank").cast("int").alias("rank"), "customer_id", "total_spend", "purchases")


def top_brands_per_category(tx: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` brands by sales in each category, ties by brand."""
    sales = (
        tx.filter(
            F.col("product_category").isNotNull() & F.col("product_brand").isNotNull() & F.col("total_amount").isNotNull()
        )
        .groupBy("product_category", "product_brand")
        .agg(F.sum("total_amount").alias("total_sales"))
    )
    ranking = Window.partitionBy("product_category").orderBy(F.col("total_sales").desc(), F.col("product_brand").asc())
    ranked = sales.withColumn("rank", F.row_number().over(ranking)).filter(F.col("rank") <= top)
    return ranked.select("product_category", F.col("rank").cast("int").alias("rank"), "product_brand", "total_sales")


def customer_spend_summary(tx: DataFrame) -> DataFrame:
    """Per exact customer id: transactions, spend, first and last purchase, categories."""
    return tx.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_amount").alias("total_spend"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
        F.countDistinct("product_category").alias("categories"),
    )


def new_customers_per_day(tx: DataFrame) -> DataFrame:
    """Customers whose first purchase falls on each day."""
    first = (
        _dated(tx)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("transaction_date").alias("first_purchase"))
    )
    return first.groupBy(utc_date(F.col("first_purchase")).alias("transaction_date")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )


def repeat_customer_rate_by_month(tx: DataFrame) -> DataFrame:
    """Per month: active customers, those who had bought in an earlier month, and the share."""
    active = (
        _dated(tx)
        .filter(F.col("customer_id").isNotNull())
        .select("customer_id", *_year_month())
        .distinct()
    )
    first_month = Window.partitionBy("customer_id")
    flagged = active.withColumn(
        "returning", (F.col("year") * 12 + F.col("month")) > F.min(F.col("year") * 12 + F.col("month")).over(first_month)
    )
    counts = flagged.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count(F.when(F.col("returning"), 1)).alias("returning_customers"),
    )
    return counts.withColumn("returning_share", F.col("returning_customers") / F.col("active_customers"))


def customer_cohort_retention(tx: DataFrame) -> DataFrame:
    """Per month of first purchase, the customers who buy again in each later month.

    A customer is reduced to the set of months with a purchase, so a customer with
    very many rows costs no more than one with a row in each month.
    """
    month = F.trunc(utc_date(F.col("transaction_date")), "month")
    customers = (
        _dated(tx).filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    )
    active = customers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # Everyone is active in the month that makes the cohort.
    whole = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month",
        "months_since",
        whole.alias("cohort_customers"),
        "active_customers",
        (F.col("active_customers") / whole).alias("retention"),
    )


def products_bought_together(tx: DataFrame, min_percent: float = 1) -> DataFrame:
    """Ordered pairs of products with common buyers, at least ``min_percent`` of all customers.

    No pair has more common buyers than either product has buyers. Rarer products
    therefore go first, and at most ``100 / min_percent`` times the products of a
    usual customer are left to pair, however much one customer buys. Pairs are
    counted before the shuffle.
    """
    bought = (
        tx.filter(F.col("customer_id").isNotNull() & F.col("product_name").isNotNull())
        .select("customer_id", "product_name")
        .distinct()
        .checkpoint()
    )
    customers = bought.agg(F.countDistinct("customer_id")).first()[0]

    def enough(count: str):
        return F.col(count) * 100 >= F.lit(customers * min_percent)

    buyers = bought.groupBy("product_name").agg(F.count(F.lit(1)).alias("buyers")).filter(enough("buyers"))
    baskets = (
        bought.join(buyers, "product_name").groupBy("customer_id").agg(F.sort_array(F.collect_list("product_name")).alias("products"))
    )
    first = baskets.select("products", F.posexplode("products").alias("place", "one"))
    pairs = first.select("one", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("two"))
    common = pairs.groupBy("one", "two").agg(F.count(F.lit(1)).alias("common_buyers")).filter(enough("common_buyers"))
    both = common.select(
        F.inline(F.array(F.struct("one", "two"), F.struct(F.col("two").alias("one"), F.col("one").alias("two")))).alias(
            "product_name", "other_product"
        ),
        "common_buyers",
    )
    other = buyers.select(F.col("product_name").alias("other_product"), F.col("buyers").alias("other_buyers"))
    confidence = F.col("common_buyers") / F.col("buyers")
    return (
        both.join(buyers, "product_name")
        .join(other, "other_product")
        .select(
            "product_name",
            "other_product",
            "common_buyers",
            confidence.alias("confidence"),
            (F.col("common_buyers") * F.lit(float(customers)) / (F.col("buyers") * F.col("other_buyers"))).alias("lift"),
        )
    )


def monthly_sales(tx: DataFrame) -> DataFrame:
    return _dated(tx).groupBy(*_year_month()).agg(F.sum("total_amount").alias("total_sales"))


def month_over_month_growth(tx: DataFrame) -> DataFrame:
    """Monthly sales with the previous calendar month's sales and the growth."""
    months = monthly_sales(tx)
    previous = months.select(
        F.when(F.col("month") == 12, F.col("year") + 1).otherwise(F.col("year")).alias("year"),
        F.when(F.col("month") == 12, F.lit(1)).otherwise(F.col("month") + 1).alias("month"),
        F.col("total_sales").alias("prev_sales"),
    )
    joined = months.join(previous, ["year", "month"], "left")
    return joined.withColumn(
        "growth",
        F.when(F.col("prev_sales") != 0, (F.col("total_sales") - F.col("prev_sales")) / F.col("prev_sales")),
    )


def year_to_date_sales(tx: DataFrame) -> DataFrame:
    """Monthly sales with the running total since January of the same year."""
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly_sales(tx).withColumn("ytd_sales", F.sum("total_sales").over(ytd))


def category_share_of_day(tx: DataFrame) -> DataFrame:
    """Each category's share of the day's sales."""
    per = _dated(tx).groupBy(
        utc_date(F.col("transaction_date")).alias("transaction_date"), "product_category"
    ).agg(F.sum("total_amount").alias("total_sales"))
    day_total = F.sum("total_sales").over(Window.partitionBy("transaction_date"))
    return per.withColumn("share", F.when(day_total != 0, F.col("total_sales") / day_total))


def hourly_sales_profile(tx: DataFrame) -> DataFrame:
    """Transactions and sales per UTC hour of the day."""
    return _dated(tx).groupBy(F.hour("transaction_date").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("total_amount").alias("total_sales")
    )


def weekday_sales_profile(tx: DataFrame) -> DataFrame:
    """Transactions and sales per weekday, 1 for Monday to 7 for Sunday."""
    weekday = (F.dayofweek("transaction_date") + 5) % 7 + 1
    return _dated(tx).groupBy(weekday.cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("total_amount").alias("total_sales")
    )


def quantity_distribution_by_category(tx: DataFrame) -> DataFrame:
    """Transactions per category and quantity."""
    return tx.groupBy("product_category", "product_quantity").agg(F.count(F.lit(1)).alias("transactions"))
