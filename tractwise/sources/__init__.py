"""Sources and sinks: raw tables, catalog namespaces, views, marts, exports."""

from .catalog import (
    MissingColumnsError,
    column_inventory,
    current_table,
    delivery_mark,
    ensure_namespaces,
    materialize_table,
    publish_view,
    read_partitions,
    replace_partition,
    required_column_check,
    series_prefixes,
    snapshot_tables,
    table_exists,
    table_inventory,
    vintage_schema_diff,
)
from .export import export_table, read_csv_export
from .tables import SourceTables

__all__ = [
    "MissingColumnsError",
    "SourceTables",
    "column_inventory",
    "current_table",
    "delivery_mark",
    "ensure_namespaces",
    "export_table",
    "materialize_table",
    "publish_view",
    "read_csv_export",
    "read_partitions",
    "replace_partition",
    "required_column_check",
    "series_prefixes",
    "snapshot_tables",
    "table_exists",
    "table_inventory",
    "vintage_schema_diff",
]
