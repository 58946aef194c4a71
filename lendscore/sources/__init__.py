"""Readers and writers."""

from lendscore.sources.tables import read_table, write_run_table

__all__ = ["read_table", "write_run_table"]
