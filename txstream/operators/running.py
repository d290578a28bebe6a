"""Running totals in arrival order: one updated total per accepted message.

A keyed streaming ``reduce`` emits the key's new total for every record.
As a batch operator that is a cumulative window per key ordered by arrival
(ascending offset, then partition). A plain window would send every row of a
key to one task, and a few categories or months would then hold all rows. So
the arrival order is cut into *slices* of ``slice_width`` offsets: all rows of a
slice come before all rows of the next slice, because arrival order sorts by
offset first. Each (key, slice) is windowed on its own, and the totals of the
key's earlier slices are added as a carry computed from a small per-(key, slice)
aggregate. A hot key is therefore spread over as many tasks as it has slices,
and the result does not depend on the slice width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txstream.functions.time import arrival_order, utc_date

# Offsets per slice. A topic has some dozen partitions, so a slice holds some ten thousand rows.
DEFAULT_SLICE_WIDTH = 5_000
_ORDER = ["msg_offset", "topic_partition"]


def _slice(width: int) -> Column:
    return F.floor(F.col("msg_offset").cast("long") / F.lit(width))


def running_sum(
    rows: DataFrame,
    keys: list[str],
    value: str,
    out: str,
    firsts: dict[str, Column] | None = None,
    slice_width: int = DEFAULT_SLICE_WIDTH,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to this one.

    ``firsts`` maps a new column name to an expression whose value is taken at
    the key's first row in arrival order. A null key is a key of its own.
    """
    firsts = firsts or {}
    # Key and slice as one value that is never null, even for a null key: windows, the aggregate and
    # the join below can then share one partitioning by plain equality.
    staged = rows.withColumn("_group", F.struct(*keys, _slice(slice_width).alias("_slice")))
    for name, expr in firsts.items():
        staged = staged.withColumn(f"_first_{name}", expr)
    local_window = (
        Window.partitionBy("_group")
        .orderBy(*_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    staged = staged.withColumn("_local", F.sum(value).over(local_window))

    # Each slice's total is the running sum at its last row. Taking it from the
    # windowed rows lets both branches share one shuffle (and one decode).
    per_slice = staged.groupBy("_group").agg(
        F.max_by("_local", arrival_order()).alias("_slice_sum"),
        *[F.min_by(f"_first_{n}", arrival_order()).alias(f"_slice_first_{n}") for n in firsts],
    )
    by_key = Window.partitionBy(*[F.col("_group")[k] for k in keys]).orderBy(F.col("_group")["_slice"])
    carry = per_slice.select(
        "_group",
        F.coalesce(
            F.sum("_slice_sum").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
        ).alias("_carry"),
        *[
            F.first(f"_slice_first_{n}").over(
                by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ).alias(n)
            for n in firsts
        ],
    )
    # Both join sides read the same windowed rows (same columns), so Spark
    # shuffles and decodes the input once and reuses that exchange.
    joined = staged.join(carry, "_group", "left")
    return joined.withColumns(
        {out: F.col("_carry") + F.col("_local"), **{n: F.coalesce(F.col(n), F.col(f"_first_{n}")) for n in firsts}}
    ).drop("_group", "_local", "_carry", *[f"_first_{n}" for n in firsts])


def running_category(accepted: DataFrame, slice_width: int = DEFAULT_SLICE_WIDTH) -> DataFrame:
    """Running total per exact category text, dated by the category's first arrival."""
    out = running_sum(
        accepted.select("topic_partition", "msg_offset", "product_category", "transaction_date", "total_amount"),
        ["product_category"],
        "total_amount",
        "total_sales",
        {"first_date": utc_date(F.col("transaction_date"))},
        slice_width,
    )
    return out.select(
        "topic_partition",
        "msg_offset",
        F.col("first_date").alias("transaction_date"),
        F.col("product_category").alias("category"),
        "total_sales",
    )


def running_instant(accepted: DataFrame, slice_width: int = DEFAULT_SLICE_WIDTH) -> DataFrame:
    """Running total per millisecond instant of the transaction date."""
    out = running_sum(
        accepted.select("topic_partition", "msg_offset", "transaction_date", "total_amount"),
        ["transaction_date"],
        "total_amount",
        "total_sales",
        None,
        slice_width,
    )
    return out.select("topic_partition", "msg_offset", "transaction_date", "total_sales")


def running_month(accepted: DataFrame, slice_width: int = DEFAULT_SLICE_WIDTH) -> DataFrame:
    """Running total per month number (any year), under the month's first year."""
    staged = accepted.select(
        "topic_partition",
        "msg_offset",
        F.month("transaction_date").cast("int").alias("month"),
        F.year("transaction_date").cast("int").alias("_year"),
        "total_amount",
    )
    out = running_sum(staged, ["month"], "total_amount", "total_sales", {"year": F.col("_year")}, slice_width)
    return out.select("topic_partition", "msg_offset", "year", "month", "total_sales")


def prefix_max_before(
    rows: DataFrame, value: str, out: str, slice_width: int = DEFAULT_SLICE_WIDTH
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows strictly before this one in arrival order.

    Arrival order is cut into offset slices; each slice is windowed
    on its own and the maxima of earlier slices are carried in from a small
    per-slice aggregate, so no task holds more than one slice.
    """
    staged = rows.withColumn("_slice", F.struct(_slice(slice_width)))
    local_window = (
        Window.partitionBy("_slice").orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    )
    staged = staged.withColumns(
        {
            "_local": F.max(value).over(local_window),
            "_upto": F.max(value).over(local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        }
    )
    per_slice = staged.groupBy("_slice").agg(F.max("_upto").alias("_slice_max"))
    # One row per slice: a window without partitioning stays small.
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select("_slice", F.max("_slice_max").over(earlier).alias("_carry"))
    joined = staged.join(carry, "_slice", "left")
    return joined.withColumn(out, F.greatest("_carry", "_local")).drop("_slice", "_local", "_upto", "_carry")


def running_totals(accepted: DataFrame, slice_width: int = DEFAULT_SLICE_WIDTH) -> DataFrame:
    """For every row, the running totals of its category, its instant and its month number."""
    rows = accepted.select(
        "topic_partition",
        "msg_offset",
        F.col("product_category").alias("category"),
        F.col("transaction_date").alias("instant"),
        F.month("transaction_date").cast("int").alias("month"),
        "total_amount",
    )
    date = utc_date(F.col("instant"))
    rows = running_sum(rows, ["category"], "total_amount", "category_total", {"category_first_date": date}, slice_width)
    rows = running_sum(rows, ["instant"], "total_amount", "instant_total", None, slice_width)
    year = F.year("instant").cast("int")
    return running_sum(rows, ["month"], "total_amount", "month_total", {"month_first_year": year}, slice_width)


def late_records(accepted: DataFrame, slice_width: int = DEFAULT_SLICE_WIDTH) -> DataFrame:
    """Per sale day: messages, those that arrived after a later-dated message, and sales."""
    flagged = prefix_max_before(accepted, "transaction_date", "_before", slice_width=slice_width)
    return flagged.groupBy(utc_date(F.col("transaction_date")).alias("transaction_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("transaction_date") < F.col("_before"), 1)).alias("late_messages"),
        F.sum("total_amount").alias("total_sales"),
    )
