"""Readers for the chain's tables: fixed schemas, Parquet or CSV, and the raw delivery feed."""

from shelfcast.sources.csv_import import import_csv_tables, scan_csv
from shelfcast.sources.schemas import TABLE_SCHEMAS
from shelfcast.sources.tables import Tables, load_tables

__all__ = ["TABLE_SCHEMAS", "Tables", "import_csv_tables", "load_tables", "scan_csv"]
