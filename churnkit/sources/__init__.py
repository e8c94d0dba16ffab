"""Table readers and writers."""

from churnkit.sources.tables import (
    APP_MEASURES, CONTACT_MEASURES, ID, LABEL, SPLIT, SplitTables, load_split,
    nan_to_null, read_table,
)

__all__ = [
    "APP_MEASURES", "CONTACT_MEASURES", "ID", "LABEL", "SPLIT", "SplitTables",
    "load_split", "nan_to_null", "read_table",
]
