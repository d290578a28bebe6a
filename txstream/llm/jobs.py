"""Named jobs over a folder of tables: each reads whole tables and returns its result.

Tables: ``documents`` (``doc_id, text, lang, source, n_chars``), ``labels`` (``doc_id, quality, toxic``),
``benchmark`` (``item_id, text``) and ``pages`` (``page_id, url, html``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txstream.llm.decontamination import contaminated_documents
from txstream.llm.filter_audit import audit_filters, document_stream
from txstream.llm.line_rules import judge_documents
from txstream.llm.main_text import extract_main_text, train_main_text_model
from txstream.llm.minhash import minhash_components
from txstream.llm.mixing import mix_sources
from txstream.llm.near_duplicates import near_duplicate_components
from txstream.llm.passages import repeated_passages
from txstream.llm.pii import find_personal_data, train_pii_model
from txstream.llm.quality import QualityModel, fit_quality, held_out, score_documents
from txstream.llm.resampling import importance_sample
from txstream.llm.warc import archive_pages
from txstream.session import new_run_dir
from txstream.sources.tables import read_table, table_path


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of sources takes from each document."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document."""
    return find_personal_data(read_table(spark, tables_dir, "documents"), train_pii_model())


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share with others."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"), train_main_text_model())


def fitted_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> QualityModel:
    """The quality model, fit on the labels of ``docs`` that are not held out."""
    labels = read_table(spark, tables_dir, "labels")
    return fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, and whether its label was kept out of the fit."""
    docs = read_table(spark, tables_dir, "documents")
    scores = score_documents(docs, fitted_quality(spark, docs, tables_dir))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain test items of the benchmark."""
    return contaminated_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that break a rule, with its counts and the verdict on it."""
    return judge_documents(read_table(spark, tables_dir, "documents"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the web pages below the shared folder, and return what the archives say about each."""
    return archive_pages(read_table(spark, tables_dir, "pages"), new_run_dir(spark, "archives"))


def target_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, score and rank of each document in a sample that resembles the benchmark."""
    return importance_sample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def minhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, by MinHash, and which document of it stays."""
    return minhash_components(read_table(spark, tables_dir, "documents"))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each quality filter removes from each source, in every order of the filters."""
    docs, n_docs = document_stream(spark, table_path(tables_dir, "documents"))
    return audit_filters(docs, read_table(spark, tables_dir, "labels"), n_docs)
