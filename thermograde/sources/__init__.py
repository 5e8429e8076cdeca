"""Readers of the inspection tables."""

from thermograde.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
