"""Writers: the lake, Parquet and CSV datasets, catalog tables and views."""
from wxlake.sinks.versions import load_once, replace_table, switch_partition

__all__ = [
    "load_once",
    "replace_table",
    "switch_partition",
]
