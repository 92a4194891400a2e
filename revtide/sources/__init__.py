"""Reading the gateway's tables and writing what the jobs produce."""

from revtide.sources.tables import read_table
from revtide.sources.store import TableStore

__all__ = ["TableStore", "read_table"]
