"""Reading the input tables and writing results: Parquet, CSV, catalog tables and views."""

from panel_analytics.sources.csv import ingest_csv, read_csv
from panel_analytics.sources.sinks import (
    append,
    conform,
    create_table,
    drop_table,
    materialize,
    publish_files,
    publish_view,
    write_table,
)
from panel_analytics.sources.tables import (
    case_reports,
    invoice_lines,
    read_table,
    scan,
    table_path,
    vaccination_reports,
)

__all__ = [
    "append",
    "case_reports",
    "conform",
    "create_table",
    "drop_table",
    "ingest_csv",
    "invoice_lines",
    "materialize",
    "publish_files",
    "publish_view",
    "read_csv",
    "read_table",
    "scan",
    "table_path",
    "vaccination_reports",
    "write_table",
]
