"""Table loading, CSV and JSON readers and writers, and ingest."""

from hoistline.sources.files import (
    NULL_TOKENS,
    infer_types,
    ingest,
    normalize_columns,
    normalize_name,
    read_csv,
    read_json,
    read_table,
    write_csv,
)
from hoistline.sources.tables import (
    DEVICE_TABLES,
    LOOKUP_TABLES,
    load_table,
    load_tables,
    table_path,
)

__all__ = [
    "DEVICE_TABLES", "LOOKUP_TABLES", "NULL_TOKENS", "infer_types", "ingest",
    "load_table", "load_tables", "normalize_columns", "normalize_name",
    "read_csv", "read_json", "read_table", "table_path", "write_csv",
]
