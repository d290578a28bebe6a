"""Merge laws, the keyed table's ledger, and slice-width invariance of running totals."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from tests.messages import body, message_frame
from txstream.operators import merge, running
from txstream.operators.decode import decode_transactions
from txstream.operators.latest import upsert_transactions
from txstream.schema import KEYED_TRANSACTION_SCHEMA, SALES_PER_DAY_SCHEMA
from txstream.session import new_run_dir
from txstream.sources.keyed_table import KeyedTable


def _stream(spark, n=60, seed=3):
    # Made-up versions of a few ids across categories, with a hot category and odd rows.
    rnd = random.Random(seed)
    values = []
    for i in range(n):
        values.append(
            body(
                transactionId=f"t{rnd.randint(0, 12)}",
                transactionDate=f"2024-0{rnd.randint(1, 3)}-0{rnd.randint(1, 3)}T10:00:00.00{rnd.randint(0, 2)}000+0000",
                productCategory=rnd.choice(["Hot", "Hot", "Hot", "Cold", " cold "]),
                productBrand=rnd.choice(["A", None]),
                totalAmount=float(rnd.randint(1, 50)),
            )
        )
    return decode_transactions(message_frame(spark, values))


def _stored(spark):
    rows = [
        ("t1", "c9", datetime.datetime(2023, 1, 1), "p", "n", "Cold", 1.0, 1, "B", "USD", "wallet", 1.0),
        ("s1", None, None, None, None, None, None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, KEYED_TRANSACTION_SCHEMA)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_in_two_parts_equals_once(spark):
    delta = _stream(spark)
    once = upsert_transactions(_stored(spark), delta)
    for cut in (0, 17, 40, 1000):
        first = delta.filter(F.col("msg_offset") < cut)
        second = delta.filter(F.col("msg_offset") >= cut)
        twice = upsert_transactions(upsert_transactions(_stored(spark), first), second)
        assert _sorted(twice) == _sorted(once)


def test_upsert_takes_nulls_from_the_last_version(spark):
    values = [body(transactionId="t1", productBrand="X"), body(transactionId="t1", productBrand=None)]
    merged = upsert_transactions(_stored(spark), decode_transactions(message_frame(spark, values)))
    got = {r["transaction_id"]: r for r in merged.collect()}
    assert got["t1"]["product_brand"] is None
    assert got["s1"]["customer_id"] is None


def test_replace_is_idempotent_and_add_is_not(spark):
    target = spark.createDataFrame(
        [(datetime.date(2024, 1, 1), 5.0), (datetime.date(2024, 1, 2), 7.0)], SALES_PER_DAY_SCHEMA
    )
    delta = spark.createDataFrame([(datetime.date(2024, 1, 2), 1.0), (datetime.date(2024, 1, 3), 2.0)], SALES_PER_DAY_SCHEMA)
    once = merge.replace_by_key(target, delta, ["transaction_date"])
    assert _sorted(merge.replace_by_key(once, delta, ["transaction_date"])) == _sorted(once)
    added = dict((r[0], r[1]) for r in merge.add_by_key(target, delta, ["transaction_date"]).collect())
    assert added == {datetime.date(2024, 1, 1): 5.0, datetime.date(2024, 1, 2): 8.0, datetime.date(2024, 1, 3): 2.0}


def test_keyed_table_skips_a_replayed_batch_and_keeps_old_versions(spark):
    table = KeyedTable(spark, new_run_dir(spark, "test-table")).create_if_absent(SALES_PER_DAY_SCHEMA, ["transaction_date"])
    delta = spark.createDataFrame([(datetime.date(2024, 1, 2), 1.0)], SALES_PER_DAY_SCHEMA)
    assert table.commit(merge.add_by_key(table.read(), delta, table.key), "w", 7)
    assert not table.commit(merge.add_by_key(table.read(), delta, table.key), "w", 7)
    assert table.applied("w", 7) and not table.applied("w", 8)
    assert [r["total_sales"] for r in table.read().collect()] == [1.0]
    assert table.latest_commit().version == 1


def test_day_batches_in_any_order_give_the_same_table(spark):
    rows = _stream(spark, 80, seed=5)
    from txstream.operators.totals import sales_per_day

    results = []
    for order in ([0, 1, 2], [2, 0, 1]):
        table = KeyedTable(spark, new_run_dir(spark, "test-day")).create_if_absent(SALES_PER_DAY_SCHEMA, ["transaction_date"])
        for b in order:
            part = rows.filter(F.col("msg_offset") % 3 == b)
            table.commit(merge.add_by_key(table.read(), sales_per_day(part), table.key), "w", b)
        results.append({r[0]: round(r[1], 9) for r in table.read().collect()})
    assert results[0] == results[1]


def _brute_running(rows, key):
    totals, firsts, out = {}, {}, {}
    for r in sorted(rows, key=lambda r: (r["msg_offset"], r["topic_partition"])):
        k = r[key]
        totals[k] = totals.get(k, 0.0) + r["total_amount"]
        firsts.setdefault(k, r["transaction_date"].date())
        out[(r["topic_partition"], r["msg_offset"])] = (firsts[k], totals[k])
    return out


@pytest.mark.parametrize("width", [1, 4, 9, 1_000_000])
def test_running_totals_do_not_depend_on_slice_width(spark, width):
    rows = _stream(spark, 90, seed=11)
    expected = _brute_running(rows.collect(), "product_category")
    got = {
        (r["topic_partition"], r["msg_offset"]): (r["transaction_date"], r["total_sales"])
        for r in running.running_category(rows, slice_width=width).collect()
    }
    assert got.keys() == expected.keys()
    for k, (first, total) in expected.items():
        assert got[k][0] == first and got[k][1] == pytest.approx(total)


@pytest.mark.parametrize("width", [1, 5, 1_000_000])
def test_prefix_max_matches_a_sequential_scan(spark, width):
    rows = _stream(spark, 70, seed=13)
    flagged = running.prefix_max_before(rows, "transaction_date", "before", slice_width=width).collect()
    ordered = sorted(rows.collect(), key=lambda r: (r["msg_offset"], r["topic_partition"]))
    best, expected = None, {}
    for r in ordered:
        expected[r["msg_offset"]] = best
        best = r["transaction_date"] if best is None else max(best, r["transaction_date"])
    assert {r["msg_offset"]: r["before"] for r in flagged} == expected


def test_change_log_replay_and_compaction_keep_the_table(spark):
    from txstream.operators.latest import latest_by_key
    from txstream.sources.change_log import ChangeLogTable

    rows = _stream(spark, 50, seed=21)
    expected = _sorted(upsert_transactions(_stored(spark), rows))
    table = ChangeLogTable(spark, new_run_dir(spark, "test-changes")).create_if_absent(
        KEYED_TRANSACTION_SCHEMA, ["transaction_id"], _stored(spark)
    )
    columns = [*KEYED_TRANSACTION_SCHEMA.names, "msg_offset", "topic_partition"]
    for b, (lo, hi) in enumerate([(0, 20), (20, 35), (35, 1000)]):
        part = rows.filter((F.col("msg_offset") >= lo) & (F.col("msg_offset") < hi))
        table.write_batch(latest_by_key(part, "transaction_id", columns), b)
        if b == 1:
            table.write_batch(latest_by_key(part, "transaction_id", columns), b)  # a replay
    assert _sorted(table.read()) == expected
    table.compact()
    assert _sorted(table.read()) == expected
    assert table.base.state()["folded_through"] == 2


def test_folded_change_log_is_read_as_it_is(spark):
    from txstream.schema import INDEX_SCHEMA
    from txstream.sources.change_log import ChangeLogTable

    def change(*rows):
        return spark.createDataFrame(list(rows), "doc_id string, source_json string, msg_offset long, topic_partition int")

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    seed = spark.createDataFrame([("a", "old"), ("b", None), (None, "no id")], "doc_id string, source_json string")
    table = ChangeLogTable(spark, new_run_dir(spark, "test-folded")).create_if_absent(INDEX_SCHEMA, ["doc_id"], seed)
    table.write_batch(change(("a", "new", 5, 0), (None, None, 6, 0)), 0)
    table.write_batch(change(("a", "earlier", 4, 1)).limit(0), 1)
    merged = {("a", "new"), ("b", None), (None, None)}
    assert "Aggregate" in plan(table.read())
    assert {tuple(r) for r in table.read().collect()} == merged
    table.compact()
    assert "Aggregate" not in plan(table.read())
    assert table.read().count() == 3 and {tuple(r) for r in table.read().collect()} == merged
    version = table.base.latest_commit().version
    table.compact()
    assert table.base.latest_commit().version == version
    # A message that arrived before the folded one changes nothing; a later one does.
    table.write_batch(change(("a", "earlier", 4, 1), ("b", "later", 7, 0)), 2)
    assert {tuple(r) for r in table.read().collect()} == {("a", "new"), ("b", "later"), (None, None)}


def test_ledger_keeps_contiguous_batches_as_one_range():
    from txstream.sources.keyed_table import _ledger_add, _ledger_has

    entry = {}
    for b in [0, 1, 2, 5, 3, 4, "seed"]:
        entry = _ledger_add(entry, b)
    assert entry["ranges"] == [[0, 5]] and entry["names"] == ["seed"]
    assert _ledger_has(entry, 3) and _ledger_has(entry, "seed") and not _ledger_has(entry, 6)
