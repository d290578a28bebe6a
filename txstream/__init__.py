"""txstream: e-commerce sales transactions on Spark, in batch and as a stream.

Messages from the sales topic are decoded into typed transaction rows, the latest
version of each transaction is kept, sales totals are maintained per day and
category, per day and per month, and transactions are exported as search
documents that can be reindexed with other date formats.

Layout:

* ``functions``  - column expressions (date parsing and formatting, JSON helpers)
* ``sources``    - readers and writers: landed tables, the topic (Kafka or a file
  log), versioned keyed tables, JDBC, the document index, the console
* ``operators``  - DataFrame -> DataFrame transforms (decode, latest, merge,
  totals, running totals, documents, audits, reports, sketches, models)
* ``streaming``  - Structured Streaming jobs built from the operators
* ``plans``      - named jobs: ``(spark, tables_dir) -> DataFrame``
"""

from txstream.session import configure_session

__all__ = ["configure_session"]
