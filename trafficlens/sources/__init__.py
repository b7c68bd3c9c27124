"""Readers and writers: parquet tables, text and CSV files, and topics."""
