"""Parquet tables that are updated incrementally with exactly-once semantics.

Each commit is an ordinary Spark write to a new folder, followed by one journal entry listing the
table's folders and committed batches. A failure between the two leaves an orphaned folder that
readers ignore, so the batch can safely be retried. Nothing is overwritten or deleted.

    <path>/data/write=<number>/[<partition column>=<value>/]part-*.parquet
    <path>/receipts/<number>/part-*.parquet
    <path>/journal/<version>.json
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from tallyfit.errors import StoredStateError
from tallyfit.sources.files import Location
from tallyfit.sources.journal import Journal

# Number of salt buckets that initially spread each partition's rows across tasks.
WRITE_SALTS = 8

Batch = int | Collection[str]
"""A commit's idempotency key: a streaming batch ID or a small collection of input names."""


class _JournaledTable:
    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self._spark = spark
        self.path = path
        self._partition_by = partition_by
        self._journal = Journal(spark, f"{path}/journal")

    @property
    def _writes(self) -> list[int]:
        return self._journal.state.get("writes", [])

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._writes)

    def receipts(self, schema: str) -> DataFrame:
        """Read all committed receipts, which track inputs too numerous to list in the journal."""
        write_ids = self._journal.state.get("receipts", [])
        return self._spark.read.schema(schema).parquet(
            *map(self._receipt_folder, write_ids)
        )

    def holds(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` has already been committed. Always false for ``None``."""
        if batch is None:
            return False
        if isinstance(batch, int):
            return batch <= self._journal.state.get("stream_batch", -1)
        return self.exists() and set(batch) <= set(
            self._journal.state.get("inputs", [])
        )

    def unused_folders(self) -> list[str]:
        """List folders of superseded or uncommitted writes for an external retention job to delete.

        Do not call during a write, as its uncommitted folder would be listed too.
        """
        folder_names = Location(self._spark, f"{self.path}/data").names()
        write_ids = {int(name.removeprefix("write=")) for name in folder_names}
        return [
            self._folder(write_id)
            for write_id in sorted(write_ids.difference(self._writes))
        ]

    def _folder(self, write_id: int) -> str:
        return f"{self.path}/data/write={write_id}"

    def _receipt_folder(self, write_id: int) -> str:
        return f"{self.path}/receipts/{write_id}"

    def _scan(self, write_ids: list[int]) -> DataFrame:
        if not self.exists():
            raise StoredStateError(f"no table has been written to {self.path}")
        schema = StructType.fromJson(self._journal.state["schema"])
        reader = self._spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*map(self._folder, write_ids)).select(schema.names)

    def _commit(
        self,
        df: DataFrame,
        batch: Batch | None,
        retained_write_ids: list[int],
        receipts: DataFrame | None = None,
    ) -> None:
        write_id = max(self._writes, default=0) + 1
        while Location(self._spark, self._folder(write_id)).exists():
            write_id += 1
        if self._partition_by:
            # Rebalance to limit the number of files per partition. Salting spreads out hot keys,
            # and Spark further splits any partition that is still too large for one task.
            salted_df = df.withColumn(
                "_salt", pmod(F.hash(*df.columns), lit(WRITE_SALTS))
            )
            df = salted_df.hint("rebalance", self._partition_by, "_salt").drop("_salt")
        df.write.parquet(self._folder(write_id), partitionBy=self._partition_by)

        state = self._journal.state | {
            "writes": [*retained_write_ids, write_id],
            "schema": df.schema.jsonValue(),
        }
        if receipts is not None:
            receipts.write.parquet(self._receipt_folder(write_id))
            state["receipts"] = [*state.get("receipts", []), write_id]
        if isinstance(batch, int):
            state["stream_batch"] = batch
        elif batch:
            state["inputs"] = sorted({*state.get("inputs", []), *batch})
        self._journal.record(state)


class StoredTable(_JournaledTable):
    """A table that supports append and replace, optionally partitioned by one column."""

    def read(self) -> DataFrame:
        return self._scan(self._writes)

    def current_folders(self) -> list[str]:
        """List the active data folders for external Parquet readers. A replace leaves only one."""
        return [self._folder(write_id) for write_id in self._writes]

    def last_appended(self) -> DataFrame:
        """Return the rows written by the latest commit."""
        return self._scan(self._writes[-1:])

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        receipts: DataFrame | None = None,
    ) -> None:
        """Append ``df`` and its ``receipts``, unless ``batch`` is already committed."""
        if not self.holds(batch):
            self._commit(df, batch, self._writes, receipts)

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Atomically replace the table's rows with ``df``, unless ``batch`` is already committed.

        ``replace(read())`` compacts small files while preserving the record of committed batches.
        """
        if not self.holds(batch):
            self._commit(df, batch, [])


class AggregateTable(_JournaledTable):
    """A merge-on-read table of aggregates, such as totals per key, updated by each batch.

    ``fold`` combines partial aggregates into one row per key and must accept its own output.
    A merge only appends the batch's aggregates, so its cost is independent of the table's history.
    ``fold`` is applied on read. The latest writes are compacted once ``fan_in`` of them are of
    comparable size, so a row is rewritten only when compaction combines it with at least 50% more data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fold: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
    ):
        super().__init__(spark, path)
        self._fold = fold
        self._fan_in = fan_in

    def read(self) -> DataFrame:
        df = self._scan(self._writes)
        return self._fold(df) if len(self._writes) > 1 else df

    def merge(
        self,
        updates_df: DataFrame,
        batch: Batch | None = None,
        receipts: DataFrame | None = None,
    ) -> None:
        """Merge ``updates_df`` (one row per key), unless ``batch`` is already committed."""
        if self.holds(batch):
            return
        self._commit(updates_df, batch, self._writes, receipts)
        if (
            len(self._writes) >= self._fan_in
            and (n := self._n_comparable()) >= self._fan_in
        ):
            self._commit(
                self._fold(self._scan(self._writes[-n:])), None, self._writes[:-n]
            )

    def _n_comparable(self) -> int:
        """Return the largest n where none of the last n writes exceeds 2/3 of their total size."""
        sizes = [
            Location(self._spark, self._folder(write_id)).n_bytes()
            for write_id in self._writes
        ]
        suffixes = (sizes[start:] for start in range(len(sizes)))
        return next(
            (len(suffix) for suffix in suffixes if 3 * max(suffix) <= 2 * sum(suffix)),
            0,
        )
