"""Reference SQL for DuckDB, stating what a named job returns.

Each ``sql/<job>.sql`` holds one query over the landed tables, registered as
views under their own names. Queries that read decoded messages use the views
``classified`` and ``accepted`` of ``sql/decoded_messages.sql``, an independent
statement of the decoding rules, which is prefixed as common table expressions.
They serve as test oracles for the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"

# Jobs whose result equals another job's result.
SAME_AS = {
    "transactions_table_compaction": "transactions_upsert",
    "stream_transactions_upsert": "transactions_upsert",
    "stream_sales_per_category": "category_upsert",
    "stream_sales_per_month": "month_upsert",
    "stream_sales_per_day": "day_additive_upsert",
    "restart_from_checkpoint": "day_additive_upsert",
    "late_records_by_day": "stream_late_records",
    "stream_category_total_as_coded": "category_total_as_coded",
    "stream_month_total_as_coded": "month_total_as_coded",
    "stream_day_total_as_coded": "day_total_as_coded",
}
_USES_DECODED = re.compile(r"\b(accepted|classified|latest|merged_transactions)\b")


def available() -> list[str]:
    own = {p.stem for p in _SQL_DIR.glob("*.sql") if p.stem != "decoded_messages"}
    return sorted(own | set(SAME_AS))


def reference_sql(name: str) -> str:
    """The DuckDB query stating the result of job ``name``."""
    body = (_SQL_DIR / f"{SAME_AS.get(name, name)}.sql").read_text()
    if _USES_DECODED.search(body):
        prefix = (_SQL_DIR / "decoded_messages.sql").read_text()
        lines = "\n".join(ln for ln in prefix.splitlines() if not ln.startswith("--"))
        stripped = body.lstrip()
        if stripped[:5].upper() == "WITH ":
            return "WITH " + lines + ",\n" + stripped[5:]
        return "WITH " + lines + "\n" + body
    return body
