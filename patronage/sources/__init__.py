"""Reading and writing invoice-line tables, CSV extracts and their manifest."""

from patronage.sources.tables import read_lines, read_table, segment_scheme

__all__ = [
    "read_lines",
    "read_table",
    "segment_scheme",
]
