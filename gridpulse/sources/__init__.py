"""Readers, schemas and sinks for the four inputs and the job outputs."""

from gridpulse.sources.schemas import ACTIVITY, GRID, LEGEND, READINGS, SCHEMAS
from gridpulse.sources.tables import load_tables, read_table

__all__ = ["ACTIVITY", "READINGS", "LEGEND", "GRID", "SCHEMAS", "read_table", "load_tables"]
