"""Readers for landed tables and sinks for derived ones."""

from belay.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
