"""Table schemas, readers and restart-safe storage."""

from kitchenledger.sources.schemas import SCHEMAS
from kitchenledger.sources.store import TableStore, job_store, shared_root
from kitchenledger.sources.tables import read_table, read_tables

__all__ = ["SCHEMAS", "TableStore", "job_store", "read_table", "read_tables", "shared_root"]
