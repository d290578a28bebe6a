"""Totals that follow corrections equal a recount after every batch."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.messages import body, message_frame
from txstream.operators.decode import accepted_rows, classify_messages
from txstream.operators.latest import latest_transactions
from txstream.plans.streams import AVAILABLE_NOW, run
from txstream.sources.tables import stream_table
from txstream.sources.topic import append_log, read_log_stream
from txstream.streaming.corrected_totals import keep_corrected_totals, read_corrected_totals

def made_up_log(spark):
    draw = random.Random(8)
    values = [
        body(
            transactionId=f"t{draw.randrange(12)}",
            transactionDate=f"2024-01-{draw.choice(['30', '31'])}T10:00:00.000+0000",
            productCategory=draw.choice(["Toys", "Audio"]),
            totalAmount=draw.choice([0.1, 0.2, 19.99 * 3, 1e14, -5.0]),
        )
        for _ in range(40)
    ]
    return message_frame(spark, values + values[-3:])


def totals(rows) -> dict:
    return {tuple(r[:-2]): (r["transactions"], round(r["total_sales"], 3)) for r in rows.collect()}


def test_totals_equal_a_recount_after_every_batch(spark, tmp_path):
    log, root = made_up_log(spark), str(tmp_path)
    stored = spark.sql("select 't1' transaction_id, timestamp'2024-01-30 01:00:00' transaction_date, 'Toys' product_category, 7.0D total_amount "
                       "union all select 'old', timestamp'2023-05-01 01:00:00', 'Toys', null union all select 'none', null, 'Toys', 1.0D")
    stored.write.parquet(f"{root}/stored_transactions.parquet")
    arrived = log.limit(0)
    # The second batch brings versions older than those of the first.
    for low, high in ((15, 30), (0, 15), (30, 43)):
        part = log.where(f"msg_offset >= {low} and msg_offset < {high}").coalesce(1)
        append_log(part, f"{root}/log")
        arrived = arrived.union(part)
        run(lambda: keep_corrected_totals(read_log_stream(spark, f"{root}/log"), stream_table(spark, root, "stored_transactions"), root, f"{root}/checkpoint", AVAILABLE_NOW))
        newest = latest_transactions(accepted_rows(classify_messages(arrived))).select(*stored.columns)
        table = newest.unionByName(stored.join(newest, "transaction_id", "left_anti")).where("transaction_date is not null")
        sales = [F.count("*").alias("transactions"), F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_sales")]
        day = F.to_date("transaction_date")
        assert totals(read_corrected_totals(spark, root, "transaction_date", "category")) == totals(table.groupBy(day, "product_category").agg(*sales))
        month = F.date_trunc("month", "transaction_date").alias("month")
        assert totals(read_corrected_totals(spark, root, month)) == totals(table.groupBy(month).agg(*sales))
