"""Readers and writers: raw inputs, stored monitoring tables, CSV exports and the incremental latest-row store."""

from runwatch.sources.tables import (
    overwrite_table,
    read_input,
    read_stored_table,
    work_folder,
)

__all__ = [
    "overwrite_table",
    "read_input",
    "read_stored_table",
    "work_folder",
]
