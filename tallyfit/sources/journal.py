"""Storage for small state that must survive a restart, such as model weights or table manifests."""

import json

from pyspark.sql import DataFrame, SparkSession

from tallyfit.errors import StoredStateError
from tallyfit.sources.files import Location


class Journal:
    """An append-only log of versioned JSON files, where the latest holds the current state.

    Entries are immutable and written atomically. Only a single writer is supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        file_names = Location(spark, path).names()
        self.version = int(file_names[-1].removesuffix(".json")) if file_names else 0
        self.state: dict = self.state_at(self.version) if file_names else {}

    def _entry(self, version: int) -> Location:
        return Location(self._spark, f"{self.path}/{version:010d}.json")

    def state_at(self, version: int) -> dict:
        """Return the state at ``version``. Versions start at 1."""
        return json.loads(self._entry(version).read_text())

    def record(self, state: dict) -> None:
        """Commit ``state`` as the next version."""
        try:
            self._entry(self.version + 1).create_text(json.dumps(state))
        except FileExistsError as error:
            raise StoredStateError(f"another writer has changed {self.path}") from error
        self.version += 1
        self.state = state

    def history(self, schema: str) -> DataFrame:
        """Return one row per journal entry, with the fields in ``schema``."""
        if not self.version:
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).json(self.path)
