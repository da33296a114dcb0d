"""Reading the shop tables and the legacy archive; writing results."""

from retail_spark.sources.tables import ShopTables, scan_table
from retail_spark.sources.sinks import export_json, write_table

__all__ = ["ShopTables", "scan_table", "export_json", "write_table"]
