"""Readers and writers: Parquet tables, rule tables, workbooks, CSV reports."""
