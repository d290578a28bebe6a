"""Reading the landed Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; wall-clock timestamps are read as UTC."""
    return _in_utc(spark.read.parquet(table_path(tables_dir, name)))


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir``, a file or folder, as a stream whose first batch takes all its files."""
    path = table_path(tables_dir, name)
    stream = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFileAge", "3650d")
    # A file stream takes a folder or a pattern; this pattern matches just ``path``, which may be one file.
    return _in_utc(stream.parquet(f"{path[:-1]}[{path[-1]}]"))


def _in_utc(df: DataFrame) -> DataFrame:
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    if ntz:
        df = df.withColumns(
            {c: F.to_utc_timestamp(F.col(c).cast(TimestampType()), "UTC") for c in ntz}
        )
    return df


def read_messages(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """The landed message log (``sale_messages``), dealt to ``partitions`` tasks if the caller asks for it.

    A log landed as one large row group is otherwise decoded by one task.
    """
    messages = read_table(spark, tables_dir, "sale_messages")
    return messages.repartition(partitions) if partitions else messages
