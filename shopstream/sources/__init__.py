"""Readers: parquet tables, JSON log lines (batch and stream)."""

from shopstream.sources.tables import read_table, stream_table

__all__ = [
    "read_table", "stream_table",
    
]
