"""From raw documents to a training corpus, in stages that each read what the one before wrote.

``run`` keeps good texts, one of each group of near-duplicates, and nothing that contains benchmark items;
masks personal data; and mixes the sources to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txstream.llm.decontamination import without_contaminated
from txstream.llm.jobs import fitted_quality
from txstream.llm.mixing import mixed_documents
from txstream.llm.near_duplicates import without_near_duplicates
from txstream.llm.pii import mask_personal_data, train_pii_model
from txstream.llm.quality import good_documents
from txstream.llm.storage import stored
from txstream.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, fitted_quality(spark, docs, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without test items of the ``benchmark`` table."""
    return without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mask_private_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data masked and ``n_chars`` counted anew."""
    return mask_personal_data(docs, train_pii_model()).selectExpr("* except (n_chars)", "cast(length(text) as long) as n_chars").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, numbered by ``copy``."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_private_text),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``tables_dir``; each result is written and read back."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
