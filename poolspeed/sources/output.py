"""The output location of a job: a directory of named stored tables."""

import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from poolspeed.sources.shared_folder import Folder
from poolspeed.sources.stored import StoredTable


class Output:
    """The tables under ``location``, which must be on storage shared by all executors."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def table(
        self, name: str, partition_by: Sequence[str] = (), schema: str | None = None
    ) -> StoredTable:
        """Return the ``StoredTable`` with the given name."""
        return StoredTable(self.spark, f"{self.location}/{name}", partition_by, schema)

    def pin_settings(self, store_name: str, **settings: object) -> None:
        """Save the settings a store's data depends on, and raise if a later run changes them."""
        folder = Folder(self.spark, self.location)
        file_name = f"_{store_name}-settings.txt"
        requested = re.sub(r" at 0x\w+", "", repr(settings))
        if not folder.has(file_name):
            folder.publish_text(file_name, requested)
        elif (pinned := folder.read_text(file_name)) != requested:
            raise ValueError(
                f"{self.location} was started with {pinned}, not {requested}"
            )

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(name).read()

    def store(self, name: str, df: DataFrame, **small_tables: DataFrame) -> DataFrame:
        """Overwrite a table and any related ``small_tables``, then read the main table back."""
        table = self.table(name)
        self.side_by_side(
            partial(table.replace, df), *self.small_writes(**small_tables)
        )
        return table.read()

    def small_writes(self, **tables: DataFrame) -> list[Callable[[], None]]:
        """Return callables that overwrite small tables.

        Each table is rebalanced on its leading ID column to keep the file count low.
        """
        return [
            partial(self.table(name).replace, df.hint("rebalance", df.columns[0]))
            for name, df in tables.items()
        ]

    def side_by_side(self, *writes: Callable[[], object]) -> list:
        """Run independent writes concurrently, so a small one does not leave the cluster idle."""
        with ThreadPoolExecutor(len(writes)) as executor:
            futures = [
                executor.submit(inheritable_thread_target(self.spark)(write))
                for write in writes
            ]
            return [future.result() for future in futures]
