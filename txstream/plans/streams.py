"""Streaming jobs run to completion over the landed message log.

Offline there is no broker, so each job reads the landed ``sale_messages`` table as
a stream with ``availableNow``, with a checkpoint in the cluster's shared checkpoint
folder, and finally returns the target table as a batch DataFrame. Results do not
depend on how the log is cut into batches.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from txstream.operators import running, totals
from txstream.operators.decode import accepted_rows, classify_messages, rejected_rows
from txstream.operators.documents import json_number, reindex_iso_date, reindexed_changes
from txstream.plans.common import start
from txstream.plans.merges import open_sink_table
from txstream.schema import DECODED_COLUMNS, INDEX_SCHEMA, REJECT_COLUMNS, SINK_TABLES
from txstream.sources.batches import read_batches
from txstream.sources.change_log import ChangeLogTable
from txstream.session import new_run_dir
from txstream.sources.keyed_table import KeyedTable
from txstream.sources.tables import read_messages, read_table, stream_table, table_path
from txstream.sources.topic import append_log, read_log_stream
from txstream.streaming import corrected_totals, jobs, running_state

AVAILABLE_NOW = {"availableNow": True}
# Deliveries are sorted as whole rows, so a task gets a quarter of a core's share of a batch at a time.
DEDUP_PARTITIONS_PER_CORE = 4


@contextmanager
def state_partitions(spark: SparkSession, per_core: int = 1):
    """Start queries with ``per_core`` state partitions for each core of the cluster.

    A stateful query fixes its number of state partitions when it first
    starts, from ``spark.sql.shuffle.partitions``; the query keeps its own copy,
    so the caller's setting is restored as soon as the query has started.
    """
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(per_core * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def replay(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, DataFrame]:
    """A fresh run folder, and the landed log as a stream, read in place."""
    start(spark)
    return new_run_dir(spark, name), read_log_stream(spark, table_path(tables_dir, "sale_messages"))


def decoded_log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream the topic into a typed table of accepted rows, and return the table.

    A batch can bring messages that arrived before those of earlier batches, so
    results that depend on the whole arrival order are derived from this table.
    """
    root, messages = replay(spark, tables_dir, name)
    run(lambda: jobs.decode_quarantine(messages, f"{root}/typed", f"{root}/quarantine", f"{root}/checkpoint", AVAILABLE_NOW))
    return read_batches(spark, f"{root}/typed", DECODED_COLUMNS, accepted_rows(classify_messages(messages)).schema)


def run(query, per_core: int = 1) -> None:
    """Wait for an ``availableNow`` query to finish, and surface its failure."""
    if callable(query):
        query = start_query(query, per_core)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def start_query(starter, per_core: int = 1):
    """Start a query (``starter()``) with ``per_core`` state partitions for each core."""
    spark = SparkSession.getActiveSession()
    with state_partitions(spark, per_core):
        return starter()


def stream_transactions_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into the transactions table, latest version of each id winning."""
    root, messages = replay(spark, tables_dir, "stream-transactions")
    table = transactions_table(spark, f"{root}/transactions", tables_dir)
    run(lambda: jobs.transactions_upsert(messages, table, f"{root}/quarantine", f"{root}/checkpoint", AVAILABLE_NOW))
    table.compact()
    return table.read()


def transactions_table(spark: SparkSession, root: str, tables_dir: str) -> ChangeLogTable:
    """The streamed transactions table, created from the stored transactions if absent."""
    schema, key = SINK_TABLES["transactions"]
    seed = read_table(spark, tables_dir, "stored_transactions")
    seed = seed.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).dropDuplicates(key)
    return ChangeLogTable(spark, root).create_if_absent(schema, key, seed)


def document_index_table(spark: SparkSession, root: str, tables_dir: str) -> ChangeLogTable:
    """The streamed document index, created from the stored index if absent."""
    seed = read_table(spark, tables_dir, "index_docs").select("doc_id", "source_json")
    return ChangeLogTable(spark, root).create_if_absent(INDEX_SCHEMA, ["doc_id"], seed)


def stream_sales_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into the per-day-and-category totals, replacing stored totals."""
    root, messages = replay(spark, tables_dir, "stream-category")
    table = open_sink_table(spark, f"{root}/sales_per_category", "sales_per_category", tables_dir)
    run(lambda: jobs.sales_per_category(messages, table, f"{root}/checkpoint", AVAILABLE_NOW))
    return table.read()


def stream_sales_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into the per-month totals, replacing stored totals."""
    root, messages = replay(spark, tables_dir, "stream-month")
    table = open_sink_table(spark, f"{root}/sales_per_month", "sales_per_month", tables_dir)
    run(lambda: jobs.sales_per_month(messages, table, f"{root}/checkpoint", AVAILABLE_NOW))
    return table.read()


def stream_sales_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into the day totals, adding this run's totals exactly once."""
    root, messages = replay(spark, tables_dir, "stream-day")
    table = open_sink_table(spark, f"{root}/sales_per_day", "sales_per_day", tables_dir)
    run(lambda: jobs.sales_per_day(messages, table, f"{root}/checkpoint", AVAILABLE_NOW))
    return table.read()


def _empty_table(spark: SparkSession, root: str, name: str, key: list[str]) -> KeyedTable:
    schema, _ = SINK_TABLES[name]
    return KeyedTable(spark, root).create_if_absent(schema, key)


def stream_category_total_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into all-time category totals dated by first arrival."""
    root, messages = replay(spark, tables_dir, "stream-category-as-coded")
    table = _empty_table(spark, f"{root}/table", "sales_per_category", ["category"])
    run(lambda: jobs.category_total_as_coded(messages, table, f"{root}/checkpoint", AVAILABLE_NOW))
    return table.read()


def stream_month_total_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into month-number totals under the first arrival's year."""
    root, messages = replay(spark, tables_dir, "stream-month-as-coded")
    table = _empty_table(spark, f"{root}/table", "sales_per_month", ["month"])
    run(lambda: jobs.month_total_as_coded(messages, table, f"{root}/checkpoint", AVAILABLE_NOW))
    return table.read()


def stream_day_total_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic, and total the running totals of its instants per day."""
    return totals.day_total_as_coded(running.running_instant(decoded_log(spark, tables_dir, "stream-day-as-coded")))


def restart_from_checkpoint(spark: SparkSession, tables_dir: str, first_share: float = 0.5) -> DataFrame:
    """Stop the day-totals stream part-way, crash once after a write, restart; same table.

    The log is landed in two parts; the first holds the offsets below
    ``first_share`` of the highest. The query runs over it and stops. The second
    part is landed and the query restarts from its checkpoint, failing once right
    after the write of its first new batch and before Spark commits that batch; a
    third start replays that batch, which the table's ledger skips, and finishes
    the stream.
    """
    start(spark)
    root = new_run_dir(spark, "restart")
    messages = read_messages(spark, tables_dir)
    cut = ((messages.agg(F.max("msg_offset")).first()[0] or 0) + 1) * first_share
    table = open_sink_table(spark, f"{root}/sales_per_day", "sales_per_day", tables_dir)
    crashed = []

    def fail_once(batch_id: int) -> bool:
        crashed.append(batch_id)
        return len(crashed) == 1

    def query(**options):
        log = read_log_stream(spark, f"{root}/log", max_files=1)
        return lambda: jobs.sales_per_day(log, table, f"{root}/checkpoint", AVAILABLE_NOW, **options)

    append_log(messages.filter(F.col("msg_offset") < cut), f"{root}/log")
    run(query())
    append_log(messages.filter(F.col("msg_offset") >= cut), f"{root}/log")
    failing = start_query(query(fail_after_write=fail_once))
    try:
        failing.awaitTermination()
    except Exception as error:
        if "stopped after writing batch" not in str(error):
            raise
    run(query())
    return table.read()


def stream_document_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into the document index, the latest version of each id winning."""
    root, messages = replay(spark, tables_dir, "stream-index")
    index = document_index_table(spark, f"{root}/index", tables_dir)
    run(lambda: jobs.document_index(messages, index, f"{root}/checkpoint", AVAILABLE_NOW))
    index.compact()
    return index.read()


def refresh_reindexed_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring a copy of the index with ISO dates up to date after the stream has changed the index.

    Returns the documents that were written; the copy's other documents stay as they are.
    """
    source = stream_document_index(spark, tables_dir)
    root = new_run_dir(spark, "refresh-copy")
    seed, _ = reindex_iso_date(read_table(spark, tables_dir, "index_docs").select("doc_id", "source_json"))
    copy = ChangeLogTable(spark, f"{root}/copy").create_if_absent(INDEX_SCHEMA, ["doc_id"], seed)
    changes = reindexed_changes(copy.read(), source)
    arrival = {"msg_offset": F.lit(0).cast("long"), "topic_partition": F.lit(0)}
    written = copy.write_batch(changes.withColumns(arrival), 0, keep=("change",))
    return spark.read.schema(changes.schema).parquet(written)


RUNNING_COLUMNS = [
    "topic_partition",
    "msg_offset",
    "category",
    "category_first_date",
    "category_total",
    "instant",
    "instant_total",
    "month",
    "month_first_year",
    "month_total",
]


def stream_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every accepted message, running totals per category, instant and month number."""
    root, messages = replay(spark, tables_dir, "stream-running")
    run(lambda: running_state.keep_running_totals(messages, root, f"{root}/checkpoint", AVAILABLE_NOW))
    return running_state.read_running_totals(spark, root).select(*RUNNING_COLUMNS)


def stream_late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals with no lateness limit, counting the late messages each day received."""
    root, messages = replay(spark, tables_dir, "stream-late")
    run(lambda: running_state.keep_late_records(messages, root, f"{root}/checkpoint", AVAILABLE_NOW))
    return running_state.read_late_records(spark, root)


def stream_corrected_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per day and category in which each transaction counts once, in its current version."""
    root, messages = replay(spark, tables_dir, "stream-corrected")
    stored = stream_table(spark, tables_dir, "stored_transactions")
    run(lambda: corrected_totals.keep_corrected_totals(messages, stored, root, f"{root}/checkpoint", AVAILABLE_NOW))
    return corrected_totals.read_corrected_totals(spark, root, "transaction_date", "category")


def stream_dedup_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded stream without repeated deliveries of the same message."""
    root, messages = replay(spark, tables_dir, "stream-dedup")
    run(lambda: jobs.dedup_deliveries(messages, f"{root}/out", f"{root}/checkpoint", AVAILABLE_NOW), DEDUP_PARTITIONS_PER_CORE)
    digests = [StructField("key_digest", StringType()), StructField("value_digest", StringType())]
    schema = StructType([*digests, *accepted_rows(classify_messages(messages)).schema.fields])
    return jobs.first_deliveries(read_batches(spark, f"{root}/out", schema.names, schema)).select(*DECODED_COLUMNS)


def stream_decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the stream: typed table of accepted rows and quarantine of rejects."""
    root, messages = replay(spark, tables_dir, "stream-quarantine")
    run(lambda: jobs.decode_quarantine(messages, f"{root}/typed", f"{root}/quarantine", f"{root}/checkpoint", AVAILABLE_NOW))
    return read_batches(spark, f"{root}/quarantine", REJECT_COLUMNS, rejected_rows(classify_messages(messages)).schema)


def _fan_out(spark: SparkSession, tables_dir: str, preview_rows: int = 0) -> dict[str, KeyedTable | ChangeLogTable]:
    """Create the four tables and the document index, and feed them all from one read of the topic."""
    root, messages = replay(spark, tables_dir, "fanout")
    transactions = transactions_table(spark, f"{root}/transactions", tables_dir)
    category = open_sink_table(spark, f"{root}/sales_per_category", "sales_per_category", tables_dir)
    day = open_sink_table(spark, f"{root}/sales_per_day", "sales_per_day", tables_dir)
    month = open_sink_table(spark, f"{root}/sales_per_month", "sales_per_month", tables_dir)
    index = document_index_table(spark, f"{root}/index", tables_dir)
    streamed = [
        _empty_table(spark, f"{root}/streamed/{name}", name, table.key)
        for name, table in (("sales_per_category", category), ("sales_per_month", month))
    ]
    run(
        lambda: jobs.fanout(
            messages, transactions, index, day, (category, streamed[0]), (month, streamed[1]),
            f"{root}/quarantine", f"{root}/checkpoint", AVAILABLE_NOW, preview_rows,
        )
    )
    return {
        "transactions": transactions,
        "sales_per_category": category,
        "sales_per_day": day,
        "sales_per_month": month,
        "transactions_index": index,
    }


def live_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing report of the live service, with files for the broker, the database and the index.

    One row per target: its final rows, and the sum of its amounts.
    ``txstream.streaming.live`` runs the same service against Kafka, PostgreSQL and a search server.
    """
    out = None
    for name, table in _fan_out(spark, tables_dir).items():
        if name == "transactions_index":
            name, amount = "document_index", json_number(F.col("source_json"), "totalAmount")
        else:
            amount = F.col("total_amount" if name == "transactions" else "total_sales")
        part = table.read().agg(F.count(F.lit(1)).alias("records"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("total"))
        part = part.select(F.lit(name).alias("target"), "records", "total")
        out = part if out is None else out.unionByName(part)
    return out


def sales_fanout_job(spark: SparkSession, tables_dir: str, preview_rows: int = 0) -> DataFrame:
    """The whole job: one read of the topic feeds four tables and the document index.

    The tables are created first. Returns each target's name, committed version
    and row count.
    """
    out = None
    for name, table in _fan_out(spark, tables_dir, preview_rows).items():
        version = (table.base if isinstance(table, ChangeLogTable) else table).latest_commit().version
        part = table.read().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("target"), F.lit(version).cast("long").alias("version"), "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out
