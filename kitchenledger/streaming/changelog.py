"""Output of a stream, stored as one folder of plain Parquet per micro-batch.

Running totals live in Structured Streaming's own state; a stream appends the rows that
each micro-batch changed under the number of that batch.  A batch replayed after a restart
is skipped, and readers take the newest rows of each key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kitchenledger.sources.store import TableStore

BATCH_COLUMN = "_batch_id"


class BatchLog:
    def __init__(self, store: TableStore, name: str, schema: StructType):
        self.store = store
        self.name = name
        self.schema = schema

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Store one micro-batch; a batch that is already stored is skipped."""
        numbered = rows.select(*self.schema.fieldNames()).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        self.store.append_batch(self.name, f"{batch_id:012d}", numbered)

    def rows(self) -> DataFrame:
        """All stored rows with the number of their batch."""
        return self.store.read_batches(self.name, StructType([*self.schema.fields, StructField(BATCH_COLUMN, LongType(), False)]))

    def batch(self, batch_id: int) -> DataFrame:
        """The rows of one micro-batch, none if it is not stored."""
        return self.store.read_batches(self.name, self.schema, {f"{batch_id:012d}"})

    def newest(self, *keys: str, where: Column | None = None) -> DataFrame:
        """For each key, the rows of the last batch that wrote it.

        ``where`` may only test ``keys``, or whatever else is equal in all rows of a key; it
        reaches the Parquet scan.
        """
        rows = self.rows() if where is None else self.rows().where(where)
        last = F.max(BATCH_COLUMN).over(Window.partitionBy(*keys))
        return rows.withColumn("_last", last).where(F.col(BATCH_COLUMN) == F.col("_last")).select(*self.schema.fieldNames())
