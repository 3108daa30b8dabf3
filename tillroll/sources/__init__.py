"""Readers for the raw order-system export and for tables the jobs write."""

from tillroll.sources.tables import RawTables, read_raw

__all__ = ["RawTables", "read_raw"]
