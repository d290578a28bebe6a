"""Writing documents to a search index over its bulk HTTP interface.

Tasks send newline-delimited ``_bulk`` requests: for each document an ``index`` action naming the index and the
id, then the document. The reply tells the fate of each document. Those that the index refuses for good are
returned with its reason and hold up no others; those that it could not take just now are sent again, alone.
Indexing under the document id makes a repeated id replace the stored document, so resending is harmless.
"""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_PER_REQUEST = 1000
# One attempt and five retries.
MAX_ATTEMPTS = 6
PAUSE_SECONDS = 0.2
# Too many requests, and faults of the server: the same document can succeed later.
TEMPORARY = {408, 429, *range(500, 600)}

DEAD_LETTERS = "doc_id string, source_json string, reason string"


def bulk_lines(docs: DataFrame, index: str) -> DataFrame:
    """The two request lines of each document: the action and the source, which must not hold line breaks."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    return docs.select("doc_id", action.alias("action"), F.translate("source_json", "\r\n", "  ").alias("source"))


def _http(url: str, body: bytes) -> dict:
    request = urllib.request.Request(
        f"{url.rstrip('/')}/_bulk", data=body, headers={"Content-Type": "application/x-ndjson"}, method="POST"
    )
    with urllib.request.urlopen(request, timeout=60) as response:
        return json.loads(response.read().decode("utf-8"))


def _refused(lines: pd.DataFrame, send: Callable[[bytes], dict], pause: float) -> pd.DataFrame:
    """Send ``lines`` until each document is indexed or refused for good; returns the refused ones."""
    refused = []
    for attempt in range(1, MAX_ATTEMPTS + 1):
        body = "".join(f"{action}\n{source}\n" for action, source in zip(lines["action"], lines["source"], strict=True))
        try:
            results = [item["index"] for item in send(body.encode("utf-8"))["items"]]
        except OSError:
            # No reply: nothing is known about any document of the request.
            if attempt == MAX_ATTEMPTS:
                raise
        else:
            status = pd.Series([r["status"] for r in results], index=lines.index)
            again = status.isin(TEMPORARY)
            reasons = pd.Series([json.dumps(r.get("error")) for r in results], index=lines.index)
            refused.append(lines.assign(reason=reasons)[(status >= 300) & ~again])
            lines = lines[again]
            if lines.empty:
                break
            if attempt == MAX_ATTEMPTS:
                raise RuntimeError(f"the index took none of {len(lines)} documents in {attempt} attempts: {reasons[again].iloc[0]}")
        time.sleep(pause * attempt)
    return pd.concat(refused)


def index_documents(
    docs: DataFrame, send: Callable[[bytes], dict], index: str, docs_per_request: int = DOCS_PER_REQUEST, pause: float = PAUSE_SECONDS
) -> DataFrame:
    """Index ``docs`` (``doc_id, source_json``) when the result is written, and return those that were refused.

    ``send`` posts the body of one request and returns the parsed reply. It raises ``OSError`` when there is none.
    A document without source is not sent, but refused.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), docs_per_request):
                found = _refused(frame.iloc[start : start + docs_per_request], send, pause)
                yield found.rename(columns={"source": "source_json"})[["doc_id", "source_json", "reason"]]

    lines = bulk_lines(docs, index)
    empty = lines.where("source is null").select("doc_id", F.col("source").alias("source_json"), F.lit("no document").alias("reason"))
    return lines.where("source is not null").mapInPandas(run, DEAD_LETTERS).unionByName(empty)


def post_bulk(docs: DataFrame, url: str, index: str, docs_per_request: int = DOCS_PER_REQUEST) -> DataFrame:
    """Index ``docs`` at the server ``url``; see ``index_documents``."""
    return index_documents(docs, partial(_http, url), index, docs_per_request)
