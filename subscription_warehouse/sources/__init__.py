"""Readers and writers: raw tables, built tables, JDBC replication."""

from subscription_warehouse.sources.raw import raw_path, read_raw, read_raw_tables

__all__ = ["raw_path", "read_raw", "read_raw_tables"]
