"""Structured Streaming jobs over the sales topic.

Every job reads a stream of messages (Kafka, or a replay log offline), decodes
it with the batch decoder, and writes through ``foreachBatch`` into versioned
keyed tables whose commits carry a ledger of applied batch ids, so a replayed
micro-batch changes nothing. Per-key totals are kept in Spark's checkpointed
state store and emitted in ``update`` mode; per-record running totals and
delivery de-duplication use ``applyInPandasWithState``.
"""
