"""The SQL the JDBC sink sends (no database is started by the tests)."""

from txstream.schema import SINK_TABLES
from txstream.sources import jdbc


def test_create_statements_declare_primary_keys():
    schema, key = SINK_TABLES["sales_per_category"]
    sql = jdbc.create_table_sql("sales_per_category", schema, key)
    assert sql == (
        "CREATE TABLE IF NOT EXISTS sales_per_category (transaction_date DATE, category VARCHAR(255), "
        "total_sales DOUBLE PRECISION, PRIMARY KEY (transaction_date, category))"
    )
    schema, key = SINK_TABLES["transactions"]
    assert "PRIMARY KEY (transaction_id)" in jdbc.create_table_sql("transactions", schema, key)


def test_replace_and_additive_merges():
    schema, key = SINK_TABLES["sales_per_day"]
    replace = jdbc.upsert_sql("sales_per_day", "stage", schema, key)
    assert replace.endswith("ON CONFLICT (transaction_date) DO UPDATE SET total_sales = EXCLUDED.total_sales")
    add = jdbc.upsert_sql("sales_per_day", "stage", schema, key, additive="total_sales")
    assert add.endswith("DO UPDATE SET total_sales = sales_per_day.total_sales + EXCLUDED.total_sales")
    statements = jdbc.ledgered_sql(add, "day", 7)
    assert statements[0] == "BEGIN" and statements[-1] == "COMMIT"
    assert "VALUES ('day', 7)" in statements[1]


def test_transactions_merge_replaces_all_columns():
    schema, key = SINK_TABLES["transactions"]
    sql = jdbc.upsert_sql("transactions", "stage", schema, key)
    assert sql.count("= EXCLUDED.") == 11
