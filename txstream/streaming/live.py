"""The live service: one stream from the broker keeps the database tables and the search index up to date.

    python -m txstream.streaming.live WORK_DIR

Addresses and credentials come from the environment (:class:`LiveSettings`). WORK_DIR, in the
cluster's shared storage, holds the checkpoint, the quarantine and the stream's own totals. Needs
the Kafka connector and the database's JDBC driver on the classpath.

The producer keys messages by transaction id, so all versions of one id come from one topic
partition and in order; a later batch can therefore replace what an earlier one wrote.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txstream.operators import documents, latest, merge, totals
from txstream.operators.decode import accepted_rows, classify_messages, rejected_rows
from txstream.schema import SALES_TOPIC, SINK_TABLES
from txstream.session import configure_session
from txstream.sources import search_index
from txstream.sources.batches import write_batch_attempt
from txstream.sources.jdbc import JdbcTarget, create_ledger_sql, create_table_sql
from txstream.sources.keyed_table import KeyedTable
from txstream.sources.topic import read_kafka_stream

FLUSH_INTERVAL = {"processingTime": "200 milliseconds"}
REPLACED_TOTALS = {"sales_per_category": totals.sales_per_category, "sales_per_month": totals.sales_per_month}


@dataclass(frozen=True)
class LiveSettings:
    """Where the broker, the database and the search index are."""

    brokers: str
    database_url: str
    database_user: str
    database_password: str
    index_url: str
    index: str = "transactions"
    topic: str = SALES_TOPIC

    @classmethod
    def from_environment(cls, env: Mapping[str, str] = os.environ) -> "LiveSettings":
        return cls(
            env["KAFKA_BROKERS"], env["JDBC_URL"], env["DB_USERNAME"], env["DB_PASSWORD"], env["SEARCH_URL"],
            env.get("SEARCH_INDEX", cls.index), env.get("SALES_TOPIC", cls.topic),
        )

    def table(self, name: str) -> JdbcTarget:
        return JdbcTarget(self.database_url, self.database_user, self.database_password, name)


def create_tables(spark: SparkSession, settings: LiveSettings) -> None:
    """Create the four tables with their primary keys, and the ledger of applied batches, if absent."""
    statements = [create_table_sql(name, schema, key) for name, (schema, key) in SINK_TABLES.items()]
    settings.table("transactions").execute(spark, [*statements, create_ledger_sql()])


def start_live(messages: DataFrame, settings: LiveSettings, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Create the tables, then feed every target from one read of ``messages``.

    Documents that the index refuses go to the table ``dead_letters`` below ``work_dir``.
    A batch that runs again after a failure changes nothing: upserts write the same rows, and the
    day totals and the stream's own totals record the batches they have.
    """
    spark = messages.sparkSession
    create_tables(spark, settings)
    own = {name: KeyedTable(spark, f"{work_dir}/totals/{name}").create_if_absent(*SINK_TABLES[name]) for name in REPLACED_TOTALS}

    def batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            write_batch_attempt(rejected_rows(df), f"{work_dir}/quarantine", batch_id)
            rows = accepted_rows(df)
            newest = latest.latest_transactions(rows)
            settings.table("transactions").merge_batch(spark, newest, batch_id, "live")
            settings.table("sales_per_day").merge_batch(spark, totals.sales_per_day(rows), batch_id, "live", "total_sales")
            for name, total in REPLACED_TOTALS.items():
                table, delta = own[name], total(rows)
                table.commit(merge.add_by_key(table.read(), delta, table.key), "live", batch_id)
                changed = table.read().join(delta.select(*table.key), table.key, "left_semi")
                settings.table(name).merge_batch(spark, changed, batch_id, "live")
            docs = documents.encode_documents(newest).withColumnRenamed("doc", "source_json")
            write_batch_attempt(search_index.post_bulk(docs, settings.index_url, settings.index), f"{work_dir}/dead_letters", batch_id)
        finally:
            df.unpersist()

    writer = classify_messages(messages, settings.topic).writeStream.option("checkpointLocation", f"{work_dir}/checkpoint")
    return writer.foreachBatch(batch).trigger(**(trigger or FLUSH_INTERVAL)).start()


def main(work_dir: str) -> None:
    spark = configure_session(SparkSession.builder.appName("txstream-live").getOrCreate())
    settings = LiveSettings.from_environment()
    start_live(read_kafka_stream(spark, settings.brokers, settings.topic), settings, work_dir).awaitTermination()


if __name__ == "__main__":
    main(sys.argv[1])
