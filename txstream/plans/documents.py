"""Jobs over the document index and the export of transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txstream.operators import documents
from txstream.operators.quality import normalized_category
from txstream.plans.common import start
from txstream.schema import INDEX_SCHEMA
from txstream.session import new_run_dir
from txstream.sources.keyed_table import KeyedTable
from txstream.sources.tables import read_table


def _index(spark: SparkSession, tables_dir: str) -> DataFrame:
    start(spark)
    return read_table(spark, tables_dir, "index_docs")


def write_index(spark: SparkSession, root: str, docs: DataFrame) -> KeyedTable:
    """Write ``(doc_id, source_json)`` as a new document index at ``root``."""
    table = KeyedTable(spark, root).create_if_absent(INDEX_SCHEMA, ["doc_id"])
    table.commit(docs.select("doc_id", "source_json"), "reindex", 0)
    return table


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored transactions as search documents keyed by transaction id."""
    start(spark)
    return documents.encode_documents(read_table(spark, tables_dir, "stored_transactions"))


def publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored transactions as keyed wire messages, published to a file-backed topic.

    Returns the published ``(msg_key, msg_value)`` rows as read back.
    """
    from txstream.sources.topic import publish_files

    start(spark)
    messages = documents.encode_messages(read_table(spark, tables_dir, "stored_transactions"))
    path = new_run_dir(spark, "topic")
    publish_files(messages, path)
    return spark.read.parquet(path).select("msg_key", "msg_value")


def _reindex(spark: SparkSession, tables_dir: str, rewrite) -> DataFrame:
    source = _index(spark, tables_dir).select("doc_id", "source_json")
    new_index, unconverted = rewrite(source)
    root = new_run_dir(spark, "reindex")
    table = write_index(spark, f"{root}/index", new_index)
    unconverted.write.mode("errorifexists").parquet(f"{root}/unconverted_dates")
    return table.read()


def reindex_readable_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the index into a new one with readable date text; unconverted ids are reported."""
    return _reindex(spark, tables_dir, documents.reindex_readable_date)


def reindex_iso_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the index into a new one with ISO date text in UTC; unconverted ids are reported."""
    return _reindex(spark, tables_dir, documents.reindex_iso_date)


def tidy_category(field: Column, value: Column) -> Column:
    """A caller rewrite: category text without surrounding spaces, lower-cased."""
    text = F.try_variant_get(value, "$", "string")
    return F.when(
        (field == F.lit("productCategory")) & (F.schema_of_variant(value) == "STRING"),
        normalized_category(text).cast("variant"),
    ).otherwise(value)


def reindex_with_rewrite(spark: SparkSession, tables_dir: str, rewrite=tidy_category) -> DataFrame:
    """Copy the index into a new one applying a caller-supplied field rewrite."""
    source = _index(spark, tables_dir).select("doc_id", "source_json")
    table = write_index(spark, f"{new_run_dir(spark, 'rewrite')}/index", documents.reindex(source, rewrite))
    return table.read()


def split_product_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the index with each sale cut in two, so that products can be searched without customers' data."""
    start(spark)
    return documents.split_documents(_index(spark, tables_dir), documents.product_and_sale_parts)


def search_first_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First page of a match-all search: ten whole documents."""
    return documents.first_page(_index(spark, tables_dir))


def index_date_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per spelling of the transaction date."""
    return documents.date_format_audit(_index(spark, tables_dir))


def repair_document_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The writes and deletions that bring the index in line with the transactions table.

    They are applied to a copy of the index; the index itself is only read.
    """
    docs = _index(spark, tables_dir)
    root = new_run_dir(spark, "repair-index")
    repairs = documents.index_repairs(read_table(spark, tables_dir, "stored_transactions"), docs)
    repairs.write.parquet(f"{root}/repairs")
    repairs = spark.read.schema(repairs.schema).parquet(f"{root}/repairs")
    documents.apply_repairs(docs, repairs).write.parquet(f"{root}/index")
    return repairs


def index_table_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids missing from the table or the index, or differing between them."""
    start(spark)
    return documents.reconcile(read_table(spark, tables_dir, "stored_transactions"), _index(spark, tables_dir))


def index_load_with_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the index into a new one with fixed field types; refused documents go to a table of dead letters.

    Returns the outcome of each document. The source index is only read.
    """
    root = new_run_dir(spark, "typed-index")
    misfits = documents.misfit_fields(F.col("source_json"))
    judged = _index(spark, tables_dir).select("doc_id", "source_json", misfits.alias("misfits"))
    judged = judged.select(
        "doc_id",
        "source_json",
        F.when(F.size("misfits") == 0, "indexed").otherwise("refused").alias("outcome"),
        F.coalesce("misfits", F.array().cast("array<string>")).alias("refused_fields"),
        F.when(F.col("misfits").isNull(), "no JSON object").when(F.size("misfits") > 0, "field types").alias("reason"),
    )
    judged.write.parquet(f"{root}/outcomes")
    judged = spark.read.schema(judged.schema).parquet(f"{root}/outcomes")
    write_index(spark, f"{root}/index", judged.where("outcome = 'indexed'"))
    judged.where("outcome = 'refused'").drop("outcome").write.parquet(f"{root}/dead_letters")
    return judged.select("doc_id", "outcome", "refused_fields")


def search_all_pages(spark: SparkSession, tables_dir: str, page_size: int = documents.PAGE_SIZE) -> DataFrame:
    """Every document of a match-all search with its page and its place on it."""
    path = new_run_dir(spark, "index-in-order")
    ordered = documents.in_order(_index(spark, tables_dir))
    ordered.write.parquet(path)
    return documents.all_pages(spark.read.schema(ordered.schema).parquet(path), page_size)
