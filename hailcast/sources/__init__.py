"""Readers and writers: Parquet tables, landed CSV exports, CSV folders, JDBC, stored tables."""
