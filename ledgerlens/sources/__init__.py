"""Reading the raw tables with declared schemas, cleaning them, and writing results."""

from ledgerlens.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
