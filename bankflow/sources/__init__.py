"""Readers, schemas and writers for the bank tables."""

from bankflow.sources.tables import (SCHEMAS, BankTables, code, current_transactions,
                                     first_versions, read_table, table_path)

__all__ = ["SCHEMAS", "BankTables", "code", "current_transactions", "first_versions",
           "read_table", "table_path"]
