"""Reading and writing tables: Parquet folders, catalog tables, CSV exports."""

from saaslens.sources.contracts import RAW_TABLES, TableContract, check_contracts
from saaslens.sources.tables import (
    Namespace,
    TablesUnavailable,
    WritesFailed,
    load_tables,
    scan_table,
    write_table,
    write_tables,
)

__all__ = [
    "RAW_TABLES",
    "TableContract",
    "check_contracts",
    "Namespace",
    "TablesUnavailable",
    "WritesFailed",
    "load_tables",
    "scan_table",
    "write_table",
    "write_tables",
]
