"""Schemas, readers and writers of the raw extracts and the warehouse layers."""

from strata.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from strata.sources.tables import (
    conform_to_schema,
    create_view,
    read_csv,
    read_layer,
    read_raw,
    read_raw_tables,
    table_scan,
    write_layer,
)

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "conform_to_schema",
    "create_view",
    "read_csv",
    "read_layer",
    "read_raw",
    "read_raw_tables",
    "table_scan",
    "write_layer",
]
