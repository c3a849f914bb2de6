"""Sources and sinks: input tables, files, catalog tables and exports."""

from tierline.sources.files import (
    csv_path_query,
    describe,
    header_check,
    read_checked_csv_folder,
    read_csv,
    read_json,
    read_parquet,
    read_table,
    register_csv_view,
)
from tierline.sources.sinks import (
    read_csv_as_text,
    save_query,
    save_table,
    write_by_month,
    write_csv,
    write_parquet,
)
from tierline.sources.tables import read_input, read_inputs, table_path, written

__all__ = [
    "csv_path_query",
    "describe",
    "header_check",
    "read_checked_csv_folder",
    "read_csv",
    "read_csv_as_text",
    "read_input",
    "read_inputs",
    "read_json",
    "read_parquet",
    "read_table",
    "register_csv_view",
    "save_query",
    "save_table",
    "table_path",
    "write_by_month",
    "write_csv",
    "write_parquet",
    "written",
]
