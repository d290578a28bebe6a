"""Relational sink tables over JDBC (PostgreSQL dialect).

Each micro-batch (or batch job) is written to a staging table with Spark's
JDBC writer in batches of 1,000 rows, and then merged into the target with one
``INSERT ... ON CONFLICT`` statement run on the database, so the merge is one
transaction per batch. Replace-merges overwrite the stored value; the day
table's additive merge adds to it and records the batch id in a ledger table in
the same transaction, so a replayed batch adds nothing. Connection settings come
from the caller (for example from ``JDBC_URL``, ``DB_USERNAME`` and
``DB_PASSWORD`` in the job's environment).
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DateType, DoubleType, IntegerType, StringType, StructType, TimestampType

from txstream.schema import MAX_TEXT_LENGTH, SINK_TABLES

# Rows per JDBC batch; a failed write is tried again up to five times.
BATCH_SIZE = 1000
MAX_ATTEMPTS = 6

_SQL_TYPES = {
    StringType: f"VARCHAR({MAX_TEXT_LENGTH})",
    TimestampType: "TIMESTAMP",
    DateType: "DATE",
    DoubleType: "DOUBLE PRECISION",
    IntegerType: "INTEGER",
}

LEDGER_TABLE = "applied_batches"


def sql_type(data_type: DataType) -> str:
    return _SQL_TYPES[type(data_type)]


def create_table_sql(name: str, schema: StructType, key: list[str]) -> str:
    """``CREATE TABLE IF NOT EXISTS`` with the primary key declared."""
    columns = ", ".join(f"{f.name} {sql_type(f.dataType)}" for f in schema.fields)
    return f"CREATE TABLE IF NOT EXISTS {name} ({columns}, PRIMARY KEY ({', '.join(key)}))"


def create_ledger_sql() -> str:
    return (
        f"CREATE TABLE IF NOT EXISTS {LEDGER_TABLE} (writer VARCHAR({MAX_TEXT_LENGTH}), "
        "batch_id BIGINT, PRIMARY KEY (writer, batch_id))"
    )


def upsert_sql(target: str, staging: str, schema: StructType, key: list[str], additive: str | None = None) -> str:
    """Merge the staging table into ``target`` key by key.

    Without ``additive`` every non-key column is replaced, nulls included; with
    ``additive`` naming a column, the staged value is added to the stored one.
    """
    names = [f.name for f in schema.fields]
    values = [n for n in names if n not in key]
    if additive:
        updates = [f"{additive} = {target}.{additive} + EXCLUDED.{additive}"]
    else:
        updates = [f"{n} = EXCLUDED.{n}" for n in values]
    return (
        f"INSERT INTO {target} ({', '.join(names)}) SELECT {', '.join(names)} FROM {staging} "
        f"ON CONFLICT ({', '.join(key)}) DO UPDATE SET {', '.join(updates)}"
    )


def ledgered_sql(statement: str, writer: str, batch_id: int) -> list[str]:
    """Statements that apply ``statement`` only if the batch is new, in one transaction."""
    return [
        "BEGIN",
        f"INSERT INTO {LEDGER_TABLE} (writer, batch_id) VALUES ('{writer}', {int(batch_id)})",
        statement,
        "COMMIT",
    ]


@dataclass
class JdbcTarget:
    """A sink table reached over JDBC."""

    url: str
    user: str
    password: str
    name: str
    driver: str = "org.postgresql.Driver"

    @property
    def schema(self) -> StructType:
        return SINK_TABLES[self.name][0]

    @property
    def key(self) -> list[str]:
        return SINK_TABLES[self.name][1]

    def _properties(self) -> dict:
        return {"user": self.user, "password": self.password, "driver": self.driver, "batchsize": str(BATCH_SIZE)}

    def stage(self, df: DataFrame, staging: str) -> None:
        """Write ``df`` to a staging table, replacing it, in JDBC batches."""
        df.select(*self.schema.names).write.jdbc(self.url, staging, mode="overwrite", properties=self._properties())

    def execute(self, spark, statements: list[str]) -> None:
        """Run statements on one connection from the driver (DDL and merges only)."""
        jvm = spark.sparkContext._jvm
        connection = jvm.java.sql.DriverManager.getConnection(self.url, self.user, self.password)
        try:
            statement = connection.createStatement()
            for sql in statements:
                statement.execute(sql)
        finally:
            connection.close()

    def merge_batch(self, spark, df: DataFrame, batch_id: int, writer: str, additive: str | None = None) -> None:
        """Stage one batch and merge it, retrying the whole batch a bounded number of times."""
        staging = f"{self.name}_staging_{writer}"
        merge = upsert_sql(self.name, staging, self.schema, self.key, additive)
        statements = ledgered_sql(merge, writer, batch_id) if additive else [merge]
        for attempt in range(1, MAX_ATTEMPTS + 1):
            try:
                self.stage(df, staging)
                self.execute(spark, statements)
                return
            except Exception as error:
                if additive and "applied_batches_pkey" in str(error):
                    return  # already applied: the ledger row exists
                if attempt == MAX_ATTEMPTS:
                    raise
                time.sleep(0.2 * attempt)
