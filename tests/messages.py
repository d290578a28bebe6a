"""Small message frames built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime
import json

from txstream.schema import MESSAGE_SCHEMA

BASE = {
    "customerId": "c1",
    "transactionId": "t1",
    "transactionDate": "2023-12-31T23:59:59.999900+0000",
    "productId": "product1",
    "productName": "Item",
    "productCategory": "Electronics",
    "productPrice": 10.0,
    "productQuantity": 1,
    "productBrand": "Brand",
    "currency": "USD",
    "paymentMethod": "credit_card",
    "totalAmount": 10.0,
}

T0 = datetime.datetime(2024, 6, 1, tzinfo=datetime.timezone.utc)


def body(**changes) -> bytes:
    record = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            record.pop(k, None)
        else:
            record[k] = v
    return json.dumps(record).encode("utf-8")


def message_frame(spark, values, topic="storefront.sales", partition=0, keys=None):
    """One message per value, at offsets 0, 1, 2, ... of one partition."""
    rows = []
    for i, value in enumerate(values):
        key = keys[i] if keys is not None else b"k%d" % i
        rows.append((topic, partition, i, T0 + datetime.timedelta(seconds=i), key, value))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def golden_stream(spark):
    """Seven records whose totals separate the calendar and as-coded readings."""
    records = [
        ("t1", "2023-12-31T23:59:59.999900+0000", "Electronics", 10.0, "USD"),
        ("t2", "2024-01-01T10:00:00.123100+0000", "Electronics", 20.0, "USD"),
        ("t3", "2024-01-01T10:00:00.123900+0000", "Fashion", 40.0, "INR"),
        ("t4", "2024-01-02T01:00:00.000000+0530", "Fashion", 80.0, "INR"),
        ("t5", "2024-12-05T08:00:00.000000+0000", "Electronics", 160.0, "USD"),
        ("t2", "2024-01-02T09:00:00.000000+0000", "Toys", 320.0, "USD"),
        ("t6", "2023-06-15T12:00:00.000000+0000", "Fashion", 640.0, "USD"),
    ]
    values = [
        body(transactionId=i, transactionDate=d, productCategory=c, productPrice=a, totalAmount=a, currency=cur)
        for i, d, c, a, cur in records
    ]
    return message_frame(spark, values)
