"""Table schemas, readers and workbook landing."""

from rallyscope.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
