"""Approximate answers with bounded error and bounded memory.

* Distinct customers per day: HyperLogLog++ (``approx_count_distinct``).
* Amount quantiles per category: Greenwald-Khanna summaries (``percentile_approx``).
* Heavy-hitter customers: frequent-item sketches (``approx_top_k``), built in every
  task and merged, whatever the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txstream.functions.time import utc_date

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Values that the heavy-hitter sketch tracks: counts err by at most about 0.04 % of all rows.
HEAVY_HITTER_COUNTERS = 10_000


def approx_distinct_customers_per_day(tx: DataFrame) -> DataFrame:
    """Estimated distinct non-null customer ids per UTC day."""
    return tx.groupBy(utc_date(F.col("transaction_date")).alias("transaction_date")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("approx_customers")
    )


def approx_amount_quantiles(tx: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile of amounts per category."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        tx.filter(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(q.alias("_q"))
        .select("product_category", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def heavy_hitters(rows: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Values holding at least ``share`` of the non-null rows, with estimated counts.

    Values are reported from three quarters of the share up. With the sketch's
    error, each value that reaches the share is there, and none below half of it.
    """
    most = int(2 / share)
    sketch = rows.filter(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k({column}, {most}, {HEAVY_HITTER_COUNTERS})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    found = sketch.select("n", F.inline("top").alias(column, "approx_messages"))
    return found.filter(F.col("approx_messages") >= F.col("n") * (0.75 * share)).drop("n")
