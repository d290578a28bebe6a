"""Approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from txstream.operators.sketches import heavy_hitters

FOLDERS = ["sf0.01", "odd"]


def test_heavy_hitters_on_a_skewed_stream(spark):
    # Made-up values: one holds a third of the rows, one just above 1 %, many are rare.
    rows = spark.range(90_000).selectExpr(
        "case when id < 30000 then 'hot' when id < 30900 then 'edge' when id < 31200 then 'below' when id < 50000 then null else concat('v', id % 20000) end as c"
    )
    found = {r["c"]: r["approx_messages"] for r in heavy_hitters(rows.repartition(7), "c").collect()}
    n = 90_000 - 18_800
    assert set(found) == {"hot", "edge"}
    assert abs(found["hot"] - 30_000) <= 0.005 * n
    assert heavy_hitters(rows.limit(0), "c").isEmpty()
