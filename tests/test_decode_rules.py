"""Decoding rules on hand-built messages, and the golden stream's totals."""

from __future__ import annotations

import datetime

import pytest

from tests.messages import BASE, body, golden_stream, message_frame
from txstream.operators import running, totals
from txstream.operators.decode import classify_messages, decode_transactions
from txstream.operators.latest import latest_transactions


def classify_one(spark, value):
    rows = classify_messages(message_frame(spark, [value])).collect()
    assert len(rows) == 1
    return rows[0]


@pytest.mark.parametrize(
    "value, reason",
    [
        (b'{"customerId": "c1", "transactionId": ', "malformed"),
        (b"[1]", "malformed"),
        (None, "malformed"),
        (b"", "malformed"),
        (b'{"customerId": "\xff\xfe"}', "malformed"),
        (body(coupon="X1"), "unknown_field"),
        (body(transactionId=...), "missing_required"),
        (body(transactionDate=None), "missing_required"),
        (body(productCategory=...), "missing_required"),
        (body(productPrice="junk"), "bad_value"),
        (body(transactionDate="junk"), "bad_value"),
        (body(transactionDate="2024-06-08T20:17:14"), "bad_value"),
        (body(transactionDate="20:17:14"), "bad_value"),
        (body(transactionDate="2024-06"), "bad_value"),
        (body(transactionDate="2024-06-08T20:17:14 America/New_York"), "bad_value"),
        (b"{'transactionId': 't', 'transactionDate': '2024-06-08', 'productCategory': 'Audio'}", "malformed"),
        (body(totalAmount="NaN"), "bad_value"),
        (body(totalAmount=1e14), "bad_value"),
        (body(totalAmount=-1e14), "bad_value"),
        (body(productQuantity="n/a"), "bad_value"),
        (body(productName="x" * 256), "too_long"),
        (body(coupon="X", transactionId=None), "unknown_field"),
        (body(transactionId=None, productPrice="junk"), "missing_required"),
        (body(productPrice="junk", productName="x" * 300), "bad_value"),
    ],
)
def test_reject_reasons(spark, value, reason):
    assert classify_one(spark, value)["reject_reason"] == reason


def test_epoch_milliseconds_may_have_a_fraction(spark):
    row = classify_one(spark, body(transactionDate=1704067199999.0))
    assert row["reject_reason"] is None
    assert row["transaction_date"] == classify_one(spark, body(transactionDate=1704067199999))["transaction_date"]


def test_literal_null_is_skipped(spark):
    row = classify_one(spark, b"null")
    assert row["skipped"] and row["reject_reason"] is None
    assert decode_transactions(message_frame(spark, [b"null"])).count() == 0


@pytest.mark.parametrize(
    "changes, column, expected",
    [
        ({"totalAmount": ...}, "total_amount", 0.0),
        ({"totalAmount": None}, "total_amount", 0.0),
        ({"totalAmount": -5.0}, "total_amount", -5.0),
        ({"totalAmount": 99.0}, "total_amount", 99.0),
        ({"productBrand": ...}, "product_brand", None),
        ({"productQuantity": "5"}, "product_quantity", 5),
        ({"productQuantity": 2.9}, "product_quantity", 2),
        ({"productQuantity": -2.9}, "product_quantity", -2),
        ({"productPrice": "12.5"}, "product_price", 12.5),
        ({"productName": "x" * 255}, "product_name", "x" * 255),
        ({"productCategory": " Kitchen "}, "product_category", " Kitchen "),
        ({"promoCode": ...}, "customer_id", "c1"),
    ],
)
def test_accepted_values(spark, changes, column, expected):
    (row,) = decode_transactions(message_frame(spark, [body(**changes)])).collect()
    assert row[column] == expected


@pytest.mark.parametrize(
    "date, expected",
    [
        ("2023-12-31T23:59:59.999900+0000", datetime.datetime(2023, 12, 31, 23, 59, 59, 999000)),
        ("2024-01-02T01:00:00.000000+0530", datetime.datetime(2024, 1, 1, 19, 30)),
        ("2024-06-08T20:17:14.158994Z", datetime.datetime(2024, 6, 8, 20, 17, 14, 158000)),
        ("2024-06-08T20:17:14.158994-0700", datetime.datetime(2024, 6, 9, 3, 17, 14, 158000)),
        ("2024-06-08", datetime.datetime(2024, 6, 8)),
        (1704067199999, datetime.datetime(2023, 12, 31, 23, 59, 59, 999000)),
        ("1704067199999", datetime.datetime(2023, 12, 31, 23, 59, 59, 999000)),
    ],
)
def test_dates(spark, date, expected):
    (row,) = decode_transactions(message_frame(spark, [body(transactionDate=date)])).collect()
    got = row["transaction_date"]
    assert got.replace(tzinfo=None) == expected


def test_pretty_printed_and_reordered_bodies_are_accepted(spark):
    import json

    pretty = json.dumps(dict(reversed(list(BASE.items()))), indent=2).encode()
    assert decode_transactions(message_frame(spark, [pretty])).count() == 1


def test_other_topics_are_ignored(spark):
    assert decode_transactions(message_frame(spark, [body()], topic="storefront.sales.retry")).count() == 0


def test_fail_mode_raises_on_a_reject(spark):
    frame = message_frame(spark, [body(), b"[1]"])
    with pytest.raises(Exception):
        decode_transactions(frame, on_error="fail").collect()


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def d(text):
    return datetime.date.fromisoformat(text)


def test_golden_calendar_totals(spark):
    tx = decode_transactions(golden_stream(spark))
    assert _rows(totals.sales_per_category(tx), "transaction_date", "category", "total_sales") == [
        (d("2023-06-15"), "Fashion", 640.0),
        (d("2023-12-31"), "Electronics", 10.0),
        (d("2024-01-01"), "Electronics", 20.0),
        (d("2024-01-01"), "Fashion", 120.0),
        (d("2024-01-02"), "Toys", 320.0),
        (d("2024-12-05"), "Electronics", 160.0),
    ]
    assert _rows(totals.sales_per_day(tx), "transaction_date", "total_sales") == [
        (d("2023-06-15"), 640.0),
        (d("2023-12-31"), 10.0),
        (d("2024-01-01"), 140.0),
        (d("2024-01-02"), 320.0),
        (d("2024-12-05"), 160.0),
    ]
    assert _rows(totals.sales_per_month(tx), "year", "month", "total_sales") == [
        (2023, 6, 640.0),
        (2023, 12, 10.0),
        (2024, 1, 460.0),
        (2024, 12, 160.0),
    ]


def test_golden_as_coded_totals(spark):
    tx = decode_transactions(golden_stream(spark))
    assert _rows(totals.category_total_as_coded(tx), "transaction_date", "category", "total_sales") == [
        (d("2023-12-31"), "Electronics", 190.0),
        (d("2024-01-01"), "Fashion", 760.0),
        (d("2024-01-02"), "Toys", 320.0),
    ]
    assert _rows(totals.day_total_as_coded(running.running_instant(tx)), "transaction_date", "total_sales") == [
        (d("2023-06-15"), 640.0),
        (d("2023-12-31"), 10.0),
        (d("2024-01-01"), 160.0),
        (d("2024-01-02"), 320.0),
        (d("2024-12-05"), 160.0),
    ]
    assert _rows(totals.month_total_as_coded(tx), "year", "month", "total_sales") == [
        (2023, 6, 640.0),
        (2023, 12, 170.0),
        (2024, 1, 460.0),
    ]


def test_golden_running_totals_in_arrival_order(spark):
    tx = decode_transactions(golden_stream(spark))
    def by_offset(df):
        return [r["total_sales"] for r in df.orderBy("msg_offset").collect()]

    assert by_offset(running.running_category(tx)) == [10, 30, 40, 120, 190, 320, 760]
    assert by_offset(running.running_month(tx)) == [10, 20, 60, 140, 170, 460, 640]
    assert by_offset(running.running_instant(tx)) == [10, 20, 60, 80, 160, 320, 640]


def test_same_millisecond_adds_running_sums(spark):
    # Two made-up messages in the same millisecond: 5 then 7 give 5 + 12 on that day.
    values = [
        body(transactionId="a", transactionDate="2024-03-01T10:00:00.000100+0000", totalAmount=5.0),
        body(transactionId="b", transactionDate="2024-03-01T10:00:00.000900+0000", totalAmount=7.0),
    ]
    tx = decode_transactions(message_frame(spark, values))
    (row,) = totals.day_total_as_coded(running.running_instant(tx)).collect()
    assert row["total_sales"] == 17.0


def test_golden_latest_versions(spark):
    tx = decode_transactions(golden_stream(spark))
    assert _rows(latest_transactions(tx), "transaction_id", "total_amount") == [
        ("t1", 10.0),
        ("t2", 320.0),
        ("t3", 40.0),
        ("t4", 80.0),
        ("t5", 160.0),
        ("t6", 640.0),
    ]
