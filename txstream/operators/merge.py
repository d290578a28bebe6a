"""Key-by-key merges of a delta into a stored table, as DataFrames.

Both merges union the two sides and reduce them in one aggregation per key,
so a merge costs a single shuffle and a hot key is combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_by_key(target: DataFrame, delta: DataFrame, key: list[str]) -> DataFrame:
    """The target with every delta key's row replaced by the delta's row.

    Keys only in the target keep their row; new keys are inserted. The delta
    must hold one row per key. Applying the same delta twice changes nothing.
    """
    values = [c for c in target.columns if c not in key]
    stamped = target.select(*key, F.struct(*values).alias("_row"), F.lit(0).alias("_src")).unionByName(
        delta.select(*key, F.struct(*values).alias("_row"), F.lit(1).alias("_src"))
    )
    merged = stamped.groupBy(*key).agg(F.max_by("_row", "_src").alias("_row"))
    return merged.select(*key, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*target.columns)


def add_by_key(target: DataFrame, delta: DataFrame, key: list[str], value: str = "total_sales") -> DataFrame:
    """One row per key in either side; ``value`` is the stored value (0 if absent) plus the delta's."""
    both = target.select(*key, value).unionByName(delta.select(*key, value))
    return both.groupBy(*key).agg(F.sum(value).alias(value)).select(*target.columns)
