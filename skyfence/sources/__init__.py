"""Readers of stored tables and landed feed pages, and table/JSON writers."""

from skyfence.sources.tables import (
    SCHEMAS,
    Tables,
    export_json,
    export_text,
    scan_table,
    table_path,
    write_table,
)

__all__ = ["SCHEMAS", "Tables", "export_json", "export_text", "scan_table", "table_path", "write_table"]
