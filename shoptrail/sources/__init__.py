"""Readers and writers: Parquet folders, catalog tables, relational databases and topics."""
