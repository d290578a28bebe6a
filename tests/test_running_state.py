"""Running totals and late records in stream state, after every batch and over restarts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tests.messages import body, message_frame
from txstream.operators.decode import accepted_rows, classify_messages
from txstream.operators.running import late_records, running_totals
from txstream.plans.streams import AVAILABLE_NOW, run
from txstream.sources.batches import read_batches
from txstream.sources.topic import append_log, read_log_stream
from txstream.streaming import running_state as state


def made_up_log(spark, count=90):
    draw = random.Random(6)
    values = []
    for i in range(count):
        date = datetime(2023, 11, 1) + timedelta(hours=12 * i + draw.choice([0, 0, 0, -400, 900]))
        category = draw.choice(["Toys", "Toys", "toys", None])
        values.append(body(transactionId=f"t{i}", transactionDate=date.strftime("%Y-%m-%dT%H:%M:%S.000+0000"), productCategory=category, totalAmount=float(draw.randint(-5, 90))))
    return message_frame(spark, values)


def rows_of(frame) -> list:
    return sorted((tuple(r) for r in frame.collect()), key=str)


JOBS = {
    "running totals": (state.keep_running_totals, state.read_running_totals, running_totals),
    "late records": (state.keep_late_records, state.read_late_records, late_records),
}


@pytest.mark.parametrize("name", JOBS)
def test_right_after_every_batch_in_any_order(spark, tmp_path, name):
    keep, read, whole = JOBS[name]
    log, root = made_up_log(spark), str(tmp_path)
    arrived = log.limit(0)
    # The second batch holds the earliest messages, the third starts a new process from the checkpoint.
    for low, high in ((40, 70), (0, 20), (20, 40), (70, 90)):
        part = log.where(f"msg_offset >= {low} and msg_offset < {high}").coalesce(1)
        append_log(part, f"{root}/log")
        arrived = arrived.union(part)
        run(lambda: keep(read_log_stream(spark, f"{root}/log"), f"{root}/out", f"{root}/checkpoint", AVAILABLE_NOW, slice_width=16))
        found = read(spark, f"{root}/out")
        expected = whole(accepted_rows(classify_messages(arrived))).select(*found.columns)
        assert rows_of(found) == rows_of(expected)


def test_an_earlier_message_rewrites_only_its_slice(spark, tmp_path):
    log, root = made_up_log(spark), str(tmp_path)
    late = accepted_rows(classify_messages(log)).where("msg_offset >= 16 and msg_offset < 32").agg({"msg_offset": "min"}).first()[0]
    for condition in (f"msg_offset != {late}", f"msg_offset = {late}"):
        append_log(log.where(condition).coalesce(1), f"{root}/log")
        run(lambda: state.keep_running_totals(read_log_stream(spark, f"{root}/log"), root, f"{root}/checkpoint", AVAILABLE_NOW, slice_width=16))
    rows = read_batches(spark, f"{root}/rows", ["batch", "slice"], state._schema(spark, state._ROWS))
    assert {r.slice for r in rows.where("batch > 0").collect()} == {1}
