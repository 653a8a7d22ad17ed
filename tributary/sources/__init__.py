"""Readers for stored input tables and raw JSON / CSV file trees."""

from tributary.sources.tables import read_table

__all__ = ["read_table"]
