"""What each quality filter removes, in every order of the filters, kept up to date over a stream of documents.

Five filters judge a document:

* A: it has fewer than 50 words,
* B: fewer than 65 % of its words are distinct,
* C: more than 5 % of its characters are capitals A-Z,
* D: it holds one of the characters ``#$%&*|``,
* E: a document with a smaller id has the same text.

E depends on documents that may arrive later. The stream therefore keeps, for every text, the smallest id seen and
what its document failed. When a smaller id arrives, the earlier document turns into a copy: it is taken out of the
counts of its part and put back with E failed. The counts are thus right after every batch, and don't depend on how
the documents are cut into batches.

The state is keyed by the texts' digests, a bucket of them at a time: one call for each text would cost
milliseconds. Copies within a task are counted before the shuffle, so a text that a third of all documents share
sends its bucket a few rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from txstream.llm.words import Words, characters, text_slices
from txstream.session import new_run_dir

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SIGNS = b"#$%&*|"

COPY, GOOD, TOXIC = 16, 32, 64
TEXTS_PER_BUCKET = 20_000
MIN_BUCKETS = 64
BATCHES = 4

_IS_SIGN = np.isin(np.arange(256), list(SIGNS))
_IS_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_NO_ID, _COPY_ID = 2**63 - 1, -(2**63)
_TEXT = ["digest", "digest2"]


def failed_filters(texts: pa.Array) -> np.ndarray:
    """The filters A to D that each text fails, as bits 1, 2, 4 and 8. Null counts as empty."""
    words = Words(texts)
    n_words = np.diff(words.rows)
    owners = np.repeat(np.arange(len(texts)), n_words)
    order = np.lexsort((words.hashes, owners))
    hashes, owners = words.hashes[order], owners[order]
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    distinct = np.bincount(owners[first], minlength=len(texts))

    def within(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[words.offsets])

    length = np.diff(characters(words)[words.offsets])
    return (
        (n_words < MIN_WORDS) * 1
        + (100 * distinct < MIN_DISTINCT_PERCENT * n_words) * 2
        + (100 * within(_IS_CAPITAL[words.data]) > MAX_CAPITALS_PERCENT * length) * 4
        + (within(_IS_SIGN[words.data]) > 0) * 8
    )


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Id, part, failed filters and digest of each document."""
    for batch in batches:
        for part in text_slices(batch):
            raw = part["text"].cast(pa.large_binary()).to_pylist()
            digests = np.frombuffer(b"".join(blake2b(text or b"", digest_size=16).digest() for text in raw), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["part"], pa.array(failed_filters(part["text"]), pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1])],
                names=["doc_id", "part", "facts", *_TEXT],
            )


def _summed(rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    return rows.groupby(keys, as_index=False, sort=False)["n"].sum()


def _split(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The rows with the smallest id of their text, and the others."""
    least = rows["doc_id"] == rows.groupby(_TEXT, sort=False)["doc_id"].transform("min")
    return rows[least], rows[~least]


def _copies_first(buckets: int) -> Callable:
    """Count the copies within each batch; only rows with the smallest id so far keep their id."""
    schema = pa.schema([("bucket", pa.int64()), *((c, pa.int64()) for c in _TEXT), ("doc_id", pa.int64()), ("part", pa.string()), ("facts", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch.set_column(0, "doc_id", pc.fill_null(batch["doc_id"], _NO_ID)).to_pandas().assign(n=1)
            first, copies = _split(rows)
            first = _summed(first, [*_TEXT, "doc_id", "part", "facts"])
            first["bucket"] = first["digest"] % buckets
            # Copies need no state, only to be counted: any bucket will do.
            copies = _summed(copies.assign(facts=copies["facts"] | COPY), ["part", "facts"])
            copies = copies.assign(doc_id=_COPY_ID, digest=0, digest2=0, bucket=(rows["digest"].iloc[0] + np.arange(len(copies))) % buckets)
            yield pa.RecordBatch.from_pandas(pd.concat([first, copies])[schema.names], schema=schema, preserve_index=False)

    return run


def _packed(rows: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counts by part and failed filters; ``state`` holds the smallest id of each text of the bucket."""
    columns = [*_TEXT, "doc_id", "part", "facts", "n"]
    new = pd.concat(list(frames))[columns]
    copies, new = new[new["doc_id"] == _COPY_ID], new[new["doc_id"] != _COPY_ID]
    old = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else new[:0]
    least, others = _split(pd.concat([old.assign(old=True), new.assign(old=False)]))
    turned = others[others["old"].astype(bool)]
    changes = [copies, least[~least["old"].astype(bool)], others.assign(facts=others["facts"] | COPY), turned.assign(n=-turned["n"])]
    state.update((_packed(_summed(least, columns[:-1])),))
    yield _summed(pd.concat([c[["part", "facts", "n"]] for c in changes]), ["part", "facts"])


def stream_filter_counts(docs: DataFrame, labels: DataFrame, path: str, checkpoint: str, buckets: int = MIN_BUCKETS) -> None:
    """Run the stream ``docs`` (``doc_id``, ``text``, ``source``) to the end of what is available.

    Appends ``part, facts, n`` to the table at ``path``: changes of the number of documents by source and failed
    filters. Their sums are the counts after the last batch. A restart with the same ``checkpoint`` reads only new
    files. ``labels`` (``doc_id``, ``quality``, ``toxic``) marks good and toxic documents.
    """
    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text", "coalesce(cast(source as string), '') as part")
    judged = docs.mapInArrow(_judged, "doc_id long, part string, facts long, digest long, digest2 long")
    flags = F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)) + F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0))
    flagged = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(flags.cast("long").alias("flags")).where("flags > 0")
    facts = (F.col("facts") + F.coalesce("flags", F.lit(0))).alias("facts")
    reduced = judged.join(flagged, "doc_id", "left").select("doc_id", "part", facts, *_TEXT).mapInArrow(
        _copies_first(buckets), "bucket long, digest long, digest2 long, doc_id long, part string, facts long, n long"
    )
    changes = reduced.groupBy("bucket").applyInPandasWithState(
        _changes, "part string, facts long, n long", "texts binary", "append", GroupStateTimeout.NoTimeout
    )
    changes.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path).awaitTermination()


def _steps() -> str:
    """Every step of every order: its filter's bit, and the bits of the filters before it."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            steps.append({"filter_order": "".join(order), "step": step, "bit": bit, "before": before})
            before |= bit
    return json.dumps(steps)


def order_report(counts: DataFrame) -> DataFrame:
    """``part, filter_order, step`` with what the step's filter does, from ``part, facts, n``.

    ``kept`` and ``removed`` hold after and in this step, ``redundant`` counts documents that fail the filter but
    were removed before, ``unique_fails`` those that fail nothing else. ``good_lost`` and ``toxic_lost`` are the
    labelled ones among the removed. ``shapley`` sums what the filter removes over all orders.
    """
    masks = counts.groupBy("part", F.col("facts").bitwiseAND(31).alias("mask")).agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("facts").bitwiseAND(GOOD) > 0, F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("facts").bitwiseAND(TOXIC) > 0, F.col("n")).otherwise(0)).alias("toxic"),
    )
    steps = F.from_json(F.lit(_steps()), "array<struct<filter_order:string,step:int,bit:long,before:long>>")
    each = masks.select("*", F.inline(steps))
    mask, bit, before = F.col("mask"), F.col("bit"), F.col("before")
    fails, earlier = mask.bitwiseAND(bit) > 0, mask.bitwiseAND(before) > 0
    # In so many of the 120 orders the filter comes first among those that the document fails.
    first = F.element_at(F.array(*(F.lit(120 // k) for k in range(1, 6))), F.greatest(F.bit_count(mask), F.lit(1)))

    def total(condition, value="n"):
        return F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(0))

    return each.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~earlier).alias("kept"),
        total(fails & ~earlier).alias("removed"),
        total(fails & earlier).alias("redundant"),
        total(mask == bit).alias("unique_fails"),
        total(fails & ~earlier, "good").alias("good_lost"),
        total(fails & ~earlier, "toxic").alias("toxic_lost"),
        total(fails, F.col("n") * first).alias("shapley"),
    )


def document_stream(spark: SparkSession, path: str, batches: int = BATCHES) -> tuple[DataFrame, int]:
    """The Parquet table at ``path``, a file or folder, as a stream of about so many batches, and its number of rows."""
    table = spark.read.parquet(path)
    files = max(1, len(table.inputFiles()) // batches)
    # A file stream takes a folder or a pattern; this pattern matches just ``path``, which may be one file.
    path = path.rstrip("/")
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files).option("maxFileAge", "3650d")
    return stream.parquet(f"{path[:-1]}[{path[-1]}]"), table.count()


def audit_filters(docs: DataFrame, labels: DataFrame, n_docs: int) -> DataFrame:
    """The report over the stream ``docs``, of about ``n_docs`` documents in the end; see ``order_report``.

    A null text counts as empty, a null source as the empty one. A null id is larger than all others, and rows that
    share both id and text are no copies of each other. Other columns are ignored; no documents give no rows.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "filter-counts")
    stream_filter_counts(docs, labels, path, new_run_dir(spark, "filter-audit"), max(MIN_BUCKETS, n_docs // TEXTS_PER_BUCKET))
    return order_report(spark.read.schema("part string, facts long, n long").parquet(path))
