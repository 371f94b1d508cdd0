"""Table sources and sinks: declared schemas, readers and result writers."""

from casebook.sources.schemas import SCHEMAS
from casebook.sources.tables import read_table, table_path
from casebook.sources.store import write_table

__all__ = ["SCHEMAS", "read_table", "table_path", "write_table"]
