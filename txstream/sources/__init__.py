"""Readers and writers: landed tables, the topic, keyed tables, JDBC, index, console."""
