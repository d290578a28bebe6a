"""Mixing document sources to target weights, on hash-threshold histograms.

Every document has a fixed place in hash order. A source that is to give part of its words gives the
documents below a threshold of that order, so a smaller budget always takes a subset of what a larger one
takes. The threshold comes from sums of words per source and hash bucket: the bucket that holds the
budget's boundary is cut into finer buckets until it holds one document. No document is ever sorted, and
only sums of at most 4,096 buckets per source meet in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txstream.llm.storage import stored

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2

DIGIT_BITS = 12
DIGITS = 10


def word_count(text: Column) -> Column:
    """Words (runs of characters other than ASCII white space) in ``text``; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _digit(place: int) -> Column:
    """One digit of a document's place: five from its content, then five that tell equal rows apart."""
    column, shift = ("content", place) if place < DIGITS // 2 else ("row", place - DIGITS // 2)
    return F.shiftrightunsigned(column, 64 - DIGIT_BITS * (shift + 1)).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))


def source_targets(
    sources: DataFrame, weights: Sequence[float], total_share: float, max_repeats: int
) -> DataFrame:
    """Add ``target`` to ``source, source_size``: the words that each source is to give.

    Sources in order of their names, null last, weigh ``weights``, repeated as often as needed, and share
    ``total_share`` of all words. No target exceeds ``max_repeats`` times its source; what is above is
    shared by the others by weight, again and again. The list of sources is what a person sets weights
    for, so it is handled in one task; documents are not.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    weighed = sources.withColumn(
        "weight", F.element_at(cycle, (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    ).withColumn("cap", F.col("source_size") * float(max_repeats))
    # Sources reach their cap in the order of cap per weight. The first one that stays below it fixes the
    # words per weight that all uncapped sources get.
    in_order = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    shared = (
        F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    levels = weighed.withColumn("level", shared).withColumn("place", F.row_number().over(in_order))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("place", "level"))
    level = F.min(fits).over(everything)["level"]
    return levels.withColumn("target", F.coalesce(F.least("cap", level * F.col("weight")), "cap")).select(
        "source", "source_size", "target"
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns ``doc_id, source, content, size, source_size, target, copies, taken``, a row per document:
    ``size`` in words, ``copies`` from 0 to ``max_repeats``, ``taken = size * copies``, and ``content``, a
    hash of ``doc_id`` and text. A source's taken words miss its target by half of one document at most.
    Null sources form a source of their own; null texts have no words and are never repeated. Equal rows
    are told apart, so a source made of one repeated row is met as well. Other columns are ignored.
    """
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            F.xxhash64("doc_id", "text").alias("content"),
            F.xxhash64(F.monotonically_increasing_id()).alias("row"),
        ),
        "sized-documents",
    )
    # Null and text sources as one key that equals itself.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")
    placed = sized.select("*", key, *(_digit(i).alias(f"d{i}") for i in range(DIGITS)))

    buckets = stored(
        placed.groupBy("key", "source", "d0").agg(F.sum("size").alias("size"), F.count("*").alias("rows")),
        "mix-buckets",
    )
    sources = source_targets(
        buckets.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, max_repeats
    ).select("*", key)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    sources = stored(
        sources.withColumn("passes", passes).withColumn("left", F.col("target") - F.col("passes") * F.col("source_size")),
        "mix-targets",
    )

    # The boundary of each source: digits found so far, words still to take, rows in the boundary bucket.
    cuts = sources.where("left > 0").select("key", "left")
    digits: list[str] = []
    while True:
        place = f"d{len(digits)}"
        inside = buckets if not digits else placed.join(cuts.select("key", *digits), ["key", *digits]).groupBy("key", *digits, place).agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
        so_far = Window.partitionBy("key").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
        upto = inside.select("key", *digits, place, "size", "rows", F.sum("size").over(so_far).alias("upto"))
        found = upto.join(cuts.select("key", "left"), "key").where("upto >= left and upto - size < left")
        digits.append(place)
        cuts = stored(
            found.select("key", *digits, (F.col("left") - F.col("upto") + F.col("size")).alias("left"), "size", "rows"),
            "mix-boundaries",
        )
        if len(digits) == DIGITS or not cuts.where("rows > 1").head(1):
            break

    limits = cuts.select(
        "key",
        F.struct(*digits).alias("limit"),
        (F.col("left") * 2 >= F.col("size")).alias("takes_limit"),
    )
    # One row for each source and bucket, so that the documents of a large source meet it in many tasks.
    table = buckets.select("key", "d0").join(sources.drop("source"), "key").join(limits, "key", "left").hint("shuffle_hash")
    at = F.struct(*digits)
    extra = F.coalesce((at < F.col("limit")) | ((at == F.col("limit")) & F.col("takes_limit")), F.lit(False))
    return (
        placed.join(table, ["key", "d0"])
        .withColumn("copies", F.when(F.col("size") > 0, F.col("passes") + extra.cast("long")).otherwise(extra.cast("long")))
        .select("doc_id", "source", "content", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` as the mix takes them: rows left out, taken once, or repeated (numbered by ``copy`` from 1).

    All columns stay, but a column ``copy`` that ``docs`` has already is replaced.
    """
    key = ["content", "source"]
    mix = mix_sources(docs, **settings).groupBy(*key).agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    mix = mix.where("copies > 0").withColumnRenamed("source", "mix_source")
    # In a column of their own, the documents' columns can't clash with those of the mix.
    keyed = docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("content"), F.col("source"))
    joined = keyed.join(mix, "content").where(F.col("source").eqNullSafe(F.col("mix_source")))
    number = F.row_number().over(Window.partitionBy(*key).orderBy(F.lit(0)))
    share = F.floor(F.col("copies") / F.col("rows")) + (number <= F.col("copies") % F.col("rows")).cast("long")
    columns = [F.col("document")[name].alias(name) for name in docs.columns if name.lower() != "copy"]
    return (
        joined.withColumn("share", share)
        .where("share > 0")
        .select(*columns, F.explode(F.sequence(F.lit(1), F.col("share").cast("int"))).alias("copy"))
    )
