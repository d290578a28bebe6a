"""Jobs that merge the topic into the stored tables.

Each job creates its target table if absent (seeded from the stored table),
computes the merged table from the current version and commits it as a new
version, so the table being read is never overwritten. The returned DataFrame
reads the committed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txstream.operators import latest, merge, totals
from txstream.operators.decode import accepted_rows, classify_messages, rejected_rows
from txstream.operators.history import lost_sales
from txstream.plans.common import accepted, start
from txstream.schema import RETRY_TOPIC, SINK_TABLES
from txstream.session import new_run_dir
from txstream.sources.bucketed_table import BucketedTransactions
from txstream.sources.keyed_table import KeyedTable
from txstream.sources.tables import read_messages, read_table

# Stored table that seeds each sink table when it is first created.
SEED_TABLES = {
    "transactions": "stored_transactions",
    "sales_per_category": "prior_sales_per_category",
    "sales_per_day": "prior_sales_per_day",
    "sales_per_month": "prior_sales_per_month",
}


def open_sink_table(spark: SparkSession, root: str, name: str, tables_dir: str | None = None) -> KeyedTable:
    """Create sink table ``name`` at ``root`` if absent; seed a new one from the stored table."""
    schema, key = SINK_TABLES[name]
    table = KeyedTable(spark, root)
    fresh = table.latest_commit() is None
    table.create_if_absent(schema, key)
    if fresh and tables_dir is not None:
        table.commit(_stored(spark, tables_dir, name), writer="seed", batch_id=SEED_TABLES[name])
    return table


def create_sink_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the four sink tables with their primary keys, once, before any write.

    Returns one row per table: its name, primary key, columns and row count.
    """
    start(spark)
    root = new_run_dir(spark, "sinks")
    rows = []
    for name in SINK_TABLES:
        table = open_sink_table(spark, f"{root}/{name}", name, tables_dir)
        open_sink_table(spark, f"{root}/{name}", name, tables_dir)  # a second create changes nothing
        rows.append(
            table.read().agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"),
                F.array(*[F.lit(k) for k in table.key]).alias("primary_key"),
                F.array(*[F.lit(f.name) for f in table.schema.fields]).alias("columns"),
                "rows",
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table that a sink table starts from, typed as the sink table.

    Stored totals may hold a key twice as identical copies; those are dropped.
    The transactions table has unique ids, and merges reduce by key anyway, so
    it is not shuffled for that.
    """
    schema, key = SINK_TABLES[name]
    seed = read_table(spark, tables_dir, SEED_TABLES[name])
    typed = seed.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return typed if name == "transactions" else typed.dropDuplicates(key)


def _new_table(spark: SparkSession, name: str) -> KeyedTable:
    schema, key = SINK_TABLES[name]
    return KeyedTable(spark, new_run_dir(spark, name)).create_if_absent(schema, key)


def transactions_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the topic's accepted rows into the stored transactions, latest version winning.

    The merged table is written as a new table version; the stored table is
    only read.
    """
    start(spark)
    table = _new_table(spark, "transactions")
    merged = latest.upsert_transactions(_stored(spark, tables_dir, "transactions"), accepted(spark, tables_dir))
    table.commit(merged, "upsert", 0)
    return table.read()


def transactions_table_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same merge on a table in hash buckets, rewriting only the buckets that the topic touches."""
    start(spark)
    table = BucketedTransactions(spark, new_run_dir(spark, "bucketed-transactions"))
    table.write(_stored(spark, tables_dir, "transactions"))
    table.merge(accepted(spark, tables_dir))
    return table.read()


def recover_retry_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales that reached only the retry topic, as added to the transactions table.

    No existing row changes. Rejected retry messages are quarantined with their reason.
    """
    start(spark)
    root = new_run_dir(spark, "retry-sales")
    retried = classify_messages(read_messages(spark, tables_dir), RETRY_TOPIC)
    rejected_rows(retried).write.parquet(f"{root}/quarantine")
    stored = _stored(spark, tables_dir, "transactions")
    lost = lost_sales(accepted_rows(retried), accepted(spark, tables_dir), stored)
    lost.write.parquet(f"{root}/recovered")
    recovered = spark.read.schema(lost.schema).parquet(f"{root}/recovered")
    table = KeyedTable(spark, f"{root}/transactions").create_if_absent(*SINK_TABLES["transactions"])
    table.commit(stored.unionByName(recovered), "retry", 0)
    return recovered


def category_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace stored per-day-and-category totals with freshly computed ones."""
    start(spark)
    table = _new_table(spark, "sales_per_category")
    delta = totals.sales_per_category(accepted(spark, tables_dir))
    table.commit(merge.replace_by_key(_stored(spark, tables_dir, "sales_per_category"), delta, table.key), "upsert", 0)
    return table.read()


def month_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace stored per-month totals with freshly computed ones."""
    start(spark)
    table = _new_table(spark, "sales_per_month")
    delta = totals.sales_per_month(accepted(spark, tables_dir))
    table.commit(merge.replace_by_key(_stored(spark, tables_dir, "sales_per_month"), delta, table.key), "upsert", 0)
    return table.read()


def apply_day_batch(table: KeyedTable, delta_rows: DataFrame, writer: str, batch_id) -> bool:
    """Add one batch's daily totals to the day table, once per batch id."""
    if table.applied(writer, batch_id):
        return False
    delta = totals.sales_per_day(delta_rows)
    return table.commit(merge.add_by_key(table.read(), delta, table.key), writer, batch_id)


def day_additive_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add freshly computed daily totals to the stored ones, once even when replayed."""
    start(spark)
    table = _new_table(spark, "sales_per_day")
    table.commit(_stored(spark, tables_dir, "sales_per_day"), "seed", "prior_sales_per_day")
    rows = accepted(spark, tables_dir)
    apply_day_batch(table, rows, "topic", 0)
    apply_day_batch(table, rows, "topic", 0)  # a replayed batch adds nothing
    return table.read()
