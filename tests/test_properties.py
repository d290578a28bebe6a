"""Properties on generated message streams: totals equal a sequential fold in arrival order."""

from __future__ import annotations

import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.messages import body, message_frame
from txstream.operators import running, totals
from txstream.operators.decode import decode_transactions

# Generated records: (category, amount in cents, day offset, millisecond); few values, so keys repeat.
records = st.lists(
    st.tuples(
        st.sampled_from(["Audio", "audio", " Audio ", "Toys"]),
        st.integers(min_value=-500, max_value=50_000),
        st.integers(min_value=0, max_value=400),
        st.integers(min_value=0, max_value=2),
    ),
    min_size=1,
    max_size=25,
)

BASE = datetime.datetime(2023, 11, 20, 23, 59, 59, tzinfo=datetime.timezone.utc)


def _frame(spark, recs, partitions):
    values = []
    for i, (category, cents, day, ms) in enumerate(recs):
        when = BASE + datetime.timedelta(days=day, milliseconds=ms)
        values.append(
            body(
                transactionId=f"t{i % 5}",
                transactionDate=when.strftime("%Y-%m-%dT%H:%M:%S.%f+0000"),
                productCategory=category,
                totalAmount=cents / 100,
            )
        )
    return decode_transactions(message_frame(spark, values)).repartition(partitions)


def _fold(recs):
    """Sequential reference: what a keyed reduce over arrival order leaves behind."""
    by_category, by_instant, by_month, instants_per_day = {}, {}, {}, {}
    running_category = []
    for category, cents, day, ms in recs:
        when = BASE + datetime.timedelta(days=day, milliseconds=ms)
        amount = cents / 100
        first_date, total = by_category.get(category, (when.date(), 0.0))
        by_category[category] = (first_date, total + amount)
        running_category.append(total + amount)
        instant_total = by_instant.get(when, 0.0) + amount
        by_instant[when] = instant_total
        instants_per_day[when.date()] = instants_per_day.get(when.date(), 0.0) + instant_total
        first_year, month_total = by_month.get(when.month, (when.year, 0.0))
        by_month[when.month] = (first_year, month_total + amount)
    return by_category, instants_per_day, by_month, running_category


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(recs=records, partitions=st.integers(min_value=1, max_value=5))
def test_as_coded_totals_equal_a_sequential_fold(spark, recs, partitions):
    tx = _frame(spark, recs, partitions)
    by_category, per_day, by_month, running_category = _fold(recs)

    got = {r["category"]: (r["transaction_date"], r["total_sales"]) for r in totals.category_total_as_coded(tx).collect()}
    assert got.keys() == by_category.keys()
    for k, (first, total) in by_category.items():
        assert got[k][0] == first and got[k][1] == pytest.approx(total, abs=1e-6)

    days = {r["transaction_date"]: r["total_sales"] for r in totals.day_total_as_coded(running.running_instant(tx)).collect()}
    assert days.keys() == per_day.keys()
    for d, total in per_day.items():
        assert days[d] == pytest.approx(total, abs=1e-6)

    months = {r["month"]: (r["year"], r["total_sales"]) for r in totals.month_total_as_coded(tx).collect()}
    assert months.keys() == by_month.keys()
    for m, (year, total) in by_month.items():
        assert months[m][0] == year and months[m][1] == pytest.approx(total, abs=1e-6)

    ordered = [r["total_sales"] for r in running.running_category(tx, slice_width=3).orderBy("msg_offset").collect()]
    assert ordered == pytest.approx(running_category, abs=1e-6)
