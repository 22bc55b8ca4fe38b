"""Declared table specs and readers."""

from ledgerflow.sources.tables import DESK, TRAVEL, TableSpec, read_declared, read_table, read_tables

__all__ = ["DESK", "TRAVEL", "TableSpec", "read_declared", "read_table", "read_tables"]
