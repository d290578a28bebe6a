"""Streaming jobs: each starts one checkpointed query and returns it.

Sinks are versioned keyed tables (:class:`txstream.sources.keyed_table.KeyedTable`),
change logs, or per-batch folders. A ``foreachBatch`` function may run again for
a batch id after a failure; every sink here makes that harmless: merges record
the batch id in the same commit and skip a batch already recorded, and per-batch
folders get a new attempt of which readers take one.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txstream.functions.time import arrival_order
from txstream.operators import documents, latest, merge, totals
from txstream.operators.decode import accepted_rows, classify_messages, rejected_rows
from txstream.schema import DECODED_COLUMNS, KEYED_TX_COLUMNS
from txstream.sources.batches import write_batch_attempt
from txstream.sources.change_log import ChangeLogTable
from txstream.sources.keyed_table import KeyedTable
from txstream.streaming.running_state import state_on_disk

# A failed sink write is tried again up to five times.
WRITE_ATTEMPTS = 6
RETRY_PAUSE_SECONDS = 0.2


def with_retries(write: Callable[[], object], attempts: int = WRITE_ATTEMPTS):
    """Run ``write``; on failure try again, at most ``attempts`` times in all."""
    for attempt in range(1, attempts + 1):
        try:
            return write()
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(RETRY_PAUSE_SECONDS * attempt)
    return None


def _start(frame: DataFrame, batch_fn, checkpoint: str, trigger: dict, output_mode: str = "append", name=None):
    writer = frame.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.foreachBatch(batch_fn).trigger(**trigger).start()


def latest_versions(rows: DataFrame) -> DataFrame:
    """The latest version of each transaction in a batch, with its arrival."""
    return latest.latest_by_key(rows, "transaction_id", [*KEYED_TX_COLUMNS, "msg_offset", "topic_partition"])


def record_latest_transactions(table: ChangeLogTable, newest: DataFrame, batch_id) -> None:
    """Record the latest version per id of one batch in the change log; a replay rewrites the same rows."""
    with_retries(lambda: table.write_batch(newest, batch_id))


def transactions_upsert(
    messages: DataFrame,
    table: ChangeLogTable,
    quarantine_root: str,
    checkpoint: str,
    trigger: dict,
) -> StreamingQuery:
    """Decode the stream; upsert accepted rows by id; quarantine rejected messages.

    Each batch writes only its own rows (the latest version per id in the
    batch) to the table's change log, so a batch costs the size of the batch,
    not of the table.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            write_batch_attempt(rejected_rows(df), quarantine_root, batch_id)
            record_latest_transactions(table, latest_versions(accepted_rows(df)), batch_id)
        finally:
            df.unpersist()

    return _start(classify_messages(messages), batch, checkpoint, trigger)


def replace_totals(
    messages: DataFrame, table: KeyedTable, totals_fn, checkpoint: str, trigger: dict, writer: str
) -> StreamingQuery:
    """Keep totals in the state store; each batch replaces the changed keys' rows."""
    rows = accepted_rows(classify_messages(messages))
    aggregated = totals_fn(rows)

    def batch(df: DataFrame, batch_id: int) -> None:
        if table.applied(writer, batch_id):
            return
        with_retries(lambda: table.commit(merge.replace_by_key(table.read(), df, table.key), writer, batch_id))

    return _start(aggregated, batch, checkpoint, trigger, output_mode="update")


def sales_per_category(messages, table, checkpoint, trigger, writer="sales_per_category"):
    """Totals per (UTC date, category) replacing the stored totals."""
    return replace_totals(messages, table, totals.sales_per_category, checkpoint, trigger, writer)


def sales_per_month(messages, table, checkpoint, trigger, writer="sales_per_month"):
    """Totals per (year, month) replacing the stored totals."""
    return replace_totals(messages, table, totals.sales_per_month, checkpoint, trigger, writer)


def category_total_as_coded(messages, table, checkpoint, trigger, writer="category_as_coded"):
    """All-time totals per category dated by first arrival, replacing the category's row."""
    return replace_totals(messages, table, totals.category_total_as_coded, checkpoint, trigger, writer)


def month_total_as_coded(messages, table, checkpoint, trigger, writer="month_as_coded"):
    """Totals per month number over all years under the first arrival's year."""
    return replace_totals(messages, table, totals.month_total_as_coded, checkpoint, trigger, writer)


class InjectedFailure(RuntimeError):
    """Raised on purpose to stop a stream between a sink write and the batch commit."""


def sales_per_day(
    messages: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: dict,
    writer: str = "sales_per_day",
    fail_after_write: Callable[[int], bool] | None = None,
) -> StreamingQuery:
    """Add each batch's daily totals to the stored totals, exactly once per batch.

    ``fail_after_write(batch_id)`` may stop the query right after a batch's
    write, before Spark records the batch as done, to exercise recovery.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        if table.applied(writer, batch_id):
            return
        delta = totals.sales_per_day(accepted_rows(df))
        with_retries(lambda: table.commit(merge.add_by_key(table.read(), delta, table.key), writer, batch_id))
        if fail_after_write is not None and fail_after_write(batch_id):
            raise InjectedFailure(f"stopped after writing batch {batch_id}")

    return _start(classify_messages(messages), batch, checkpoint, trigger)


def record_latest_documents(index: ChangeLogTable, newest: DataFrame, batch_id) -> None:
    """Record the document of each id's latest version in one batch; a replay rewrites the same rows."""
    docs = documents.encode_documents(newest, keep=("msg_offset", "topic_partition"))
    with_retries(lambda: index.write_batch(docs.withColumnRenamed("doc", "source_json"), batch_id))


def document_index(messages: DataFrame, index: ChangeLogTable, checkpoint: str, trigger: dict):
    """Index the latest version of each transaction of a batch under its id; flush every batch.

    Each batch writes only its own documents to the index's change log.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        record_latest_documents(index, latest_versions(accepted_rows(df)), batch_id)

    return _start(classify_messages(messages), batch, checkpoint, trigger)


def dedup_deliveries(messages: DataFrame, out_root: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep the first delivery of each message: equal key and body, earliest arrival.

    The state holds the earliest row of each delivery, on disk since it grows with the
    log, and a batch writes those it changed. A later batch can bring an earlier
    delivery, so readers take the earliest of what was written (:func:`first_deliveries`).
    """
    rows = accepted_rows(classify_messages(messages), keep_message_columns=True).select(
        *DECODED_COLUMNS,
        F.sha2(F.col("msg_key"), 256).alias("key_digest"),
        F.sha2(F.col("msg_value"), 256).alias("value_digest"),
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch_attempt(df, out_root, batch_id)

    with state_on_disk(messages.sparkSession):
        return _start(first_deliveries(rows), batch, checkpoint, trigger, output_mode="update")


def first_deliveries(rows: DataFrame) -> DataFrame:
    """The row that arrived first for each ``key_digest`` and ``value_digest``."""
    first = F.min_by(F.struct(*DECODED_COLUMNS), arrival_order())
    return rows.groupBy("key_digest", "value_digest").agg(first.alias("_row")).select("key_digest", "value_digest", "_row.*")


def decode_quarantine(
    messages: DataFrame, typed_root: str, quarantine_root: str, checkpoint: str, trigger: dict
) -> StreamingQuery:
    """Accepted rows to a typed table, rejected messages with their reason to a quarantine."""

    def batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            write_batch_attempt(accepted_rows(df), typed_root, batch_id)
            write_batch_attempt(rejected_rows(df), quarantine_root, batch_id)
        finally:
            df.unpersist()

    return _start(classify_messages(messages), batch, checkpoint, trigger)


def _keep_totals(target: KeyedTable, streamed: KeyedTable, delta: DataFrame, writer: str, batch_id: int) -> None:
    """Add a batch to the totals of the stream, and put these in place of the target's."""
    if not streamed.applied(writer, batch_id):
        with_retries(lambda: streamed.commit(merge.add_by_key(streamed.read(), delta, streamed.key), writer, batch_id))
    if not target.applied(writer, batch_id):
        with_retries(
            lambda: target.commit(merge.replace_by_key(target.read(), streamed.read(), target.key), writer, batch_id)
        )


def fanout(
    messages: DataFrame,
    transactions: ChangeLogTable,
    index: ChangeLogTable,
    day: KeyedTable,
    category: tuple[KeyedTable, KeyedTable],
    month: tuple[KeyedTable, KeyedTable],
    quarantine_root: str,
    checkpoint: str,
    trigger: dict,
    preview_rows: int = 0,
) -> StreamingQuery:
    """One query: each batch is read and decoded once and feeds every target.

    ``category`` and ``month`` are each a target and the table of the stream's own
    totals. ``preview_rows`` prints that many decoded rows of a batch; it is off by
    default and fetches no more rows than it prints.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        # Only the quarantine needs message bodies; without the others there is room to keep the latest versions too.
        body = F.when(F.col("reject_reason").isNotNull(), F.col("msg_value")).alias("msg_value")
        df = df.select(*DECODED_COLUMNS, "skipped", "reject_reason", body).persist()
        newest = latest_versions(accepted_rows(df)).persist()
        try:
            write_batch_attempt(rejected_rows(df), quarantine_root, batch_id)
            rows = accepted_rows(df)
            if preview_rows:
                rows.show(preview_rows, truncate=False)
            record_latest_transactions(transactions, newest, batch_id)
            if not day.applied("sales_per_day", batch_id):
                delta = totals.sales_per_day(rows)
                with_retries(
                    lambda: day.commit(merge.add_by_key(day.read(), delta, day.key), "sales_per_day", batch_id)
                )
            _keep_totals(*category, totals.sales_per_category(rows), "sales_per_category", batch_id)
            _keep_totals(*month, totals.sales_per_month(rows), "sales_per_month", batch_id)
            record_latest_documents(index, newest, batch_id)
        finally:
            newest.unpersist()
            df.unpersist()

    return _start(classify_messages(messages), batch, checkpoint, trigger)
