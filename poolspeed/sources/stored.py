"""Versioned Parquet result tables with atomic commits and time travel.

Spark's overwrite mode deletes the old files first, so an interrupted job leaves nothing to read
and past results cannot be audited. Here each write goes to a new directory, and a small numbered
commit file then lists the directories that make up the table::

    <table>/write=<id>/[<partition>=<value>/]*.parquet
    <table>/_commits/<version>.json

Files are never deleted. Each table supports only one writer at a time.
"""

import json
import operator
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from poolspeed.session import default_setting
from poolspeed.sources.packing import unpack_amounts
from poolspeed.sources.shared_folder import Folder
from poolspeed.sources.tables import create_local_df

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}

# Concurrent writers let a task keep one file open per output partition instead of sorting and
# spilling all its rows. Each open file buffers a row group and its dictionaries, so keep both small.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 96
_PARQUET_BUFFER_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.dictionary.page.size": 32 << 10,
}


class _Commit(NamedTuple):
    version: int = 0
    schema: dict | None = None
    folders: Sequence[str] = ()
    last_batch: int = -1


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter ``df`` with a null-safe semi join on ``keys_df``, or exclude with ``left_anti``."""
    aliased_keys_df = keys_df.toDF(*(f"wanted_{name}" for name in keys_df.columns))
    join_conditions = (
        F.col(name).eqNullSafe(F.col(f"wanted_{name}")) for name in keys_df.columns
    )
    return df.join(aliased_keys_df, reduce(operator.and_, join_conditions), how)


class StoredTable:
    """A versioned table at ``location``, optionally partitioned by integers, dates or plain strings.

    If ``schema`` is given, only its columns are stored, and the table reads as empty before the
    first write. Writes with a ``batch_id`` are idempotent, so a stream can safely replay a batch.
    A write that would mix different schemas or partition depths in one version is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: Sequence[str] = (),
        schema: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, location)
        self.partition_by = tuple(partition_by)
        self._schema = schema and StructType.fromDDL(schema)
        self._seen: _Commit | None = None

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits."""
        return self._latest().version

    @property
    def writes(self) -> list[str]:
        """The write directories referenced by the current version, oldest first."""
        return list(
            dict.fromkeys(_parse_write_dir(folder) for folder in self._latest().folders)
        )

    @property
    def partitions(self) -> DataFrame:
        """The values of non-empty partitions, taken from commit metadata without scanning data."""
        commit = self._latest()
        paths = sorted({_parse_partition_path(folder) for folder in commit.folders})
        values = [
            [segment.partition("=")[2] for segment in path.split("/")] for path in paths
        ]
        partitions_df = create_local_df(
            self._spark, values, ", ".join(f"{c} string" for c in self.partition_by)
        )
        dtypes = dict(self._scan(commit, []).dtypes)
        null_marker = F.lit(_NULL_PARTITION)
        return partitions_df.withColumns(
            {c: F.nullif(c, null_marker).cast(dtypes[c]) for c in self.partition_by}
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at ``version``, which defaults to the latest."""
        commit = self._latest() if version is None else self._commit(version)
        return self._scan(commit, commit.folders)

    def read_writes(self, writes: Sequence[str]) -> DataFrame:
        """Read only the current rows that came from the given writes."""
        commit = self._latest()
        return self._scan(
            commit,
            [folder for folder in commit.folders if _parse_write_dir(folder) in writes],
        )

    def read_partitions(self, keys_df: DataFrame) -> DataFrame:
        """Read only the partitions whose values appear in ``keys_df``."""
        commit = self._latest()
        partitions = self._partitions_in(keys_df) if commit.folders else set()
        return self._scan(
            commit,
            [f for f in commit.folders if _parse_partition_path(f) in partitions],
        )

    def rewrite_fragmented(
        self, max_writes: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the latest writes of each partition over ``max_writes``, applying ``transform``.

        Compaction is size-tiered: once the partition is within the limit, an older write is included
        only if it is at most twice the combined size of the newer ones. Each row is thus rewritten
        a logarithmic number of times, and small batches do not trigger a rewrite of the base data.
        """
        base_commit = self._latest()
        folders_by_partition = defaultdict(list)
        folders_to_compact = set()
        for folder in base_commit.folders:
            folders_by_partition[_parse_partition_path(folder)].append(folder)
        for candidates in (
            folders
            for folders in folders_by_partition.values()
            if len(folders) > max_writes
        ):
            total_bytes = 0
            while candidates and (
                len(candidates) >= max_writes
                or self._folder.size(candidates[-1]) <= 2 * total_bytes
            ):
                total_bytes += self._folder.size(candidates[-1])
                folders_to_compact.add(candidates.pop())
        if folders_to_compact:
            compacted_df = transform(
                self._scan(base_commit, sorted(folders_to_compact))
            )
            retained_folders = [
                folder
                for folder in base_commit.folders
                if folder not in folders_to_compact
            ]
            self._publish(
                base_commit,
                compacted_df,
                [*retained_folders, *self._write(compacted_df)],
            )

    def has_batch(self, batch_id: int | None) -> bool:
        """Check whether a micro-batch is already committed. Spark only replays the latest one."""
        last_batch = self._latest().last_batch
        if batch_id is not None and batch_id < last_batch:
            raise ValueError(f"{self._folder.uri} is ahead of the stream's checkpoint")
        return batch_id == last_batch

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` to the table."""
        if not self.has_batch(batch_id):
            base_commit = self._latest()
            self._publish(
                base_commit, df, [*base_commit.folders, *self._write(df)], batch_id
            )

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        if not self.has_batch(batch_id):
            self._publish(self._latest(), df, self._write(df), batch_id)

    def replace_partitions(
        self, df: DataFrame, cleared: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite the partitions present in ``df`` and read back the written rows.

        Partitions listed in ``cleared`` are also overwritten, even if ``df`` has no rows for them.
        """
        base_commit = self._latest()
        new_folders = self._write(df)
        replaced_partitions = {_parse_partition_path(folder) for folder in new_folders}
        if cleared is not None and base_commit.folders:
            replaced_partitions |= self._partitions_in(cleared)
        retained_folders = [
            folder
            for folder in base_commit.folders
            if _parse_partition_path(folder) not in replaced_partitions
        ]
        return self._scan(
            self._publish(base_commit, df, [*retained_folders, *new_folders]),
            new_folders,
        )

    def upsert(
        self, df: DataFrame, replacing: DataFrame, batch_id: int | None = None
    ) -> None:
        """Delete the rows whose key is in ``replacing`` and insert ``df``.

        This rewrites the whole table, so it suits summaries; use ``MergeOnReadTable`` for large
        tables.
        """
        if self.version:
            df = filter_by_keys(self.read(), replacing, "left_anti").unionByName(df)
        self.replace(df, batch_id)

    def unused_folders(self) -> list[str]:
        """List directories the current version does not reference. Call only with no active writer."""
        active_writes = set(self.writes)
        return [
            f"{self._folder.uri}/{name}"
            for name in self._folder.names("")
            if name not in active_writes
        ]

    def _latest(self) -> _Commit:
        if self._seen is None:
            commit_files = self._folder.names("_commits")
            self._seen = (
                self._commit(int(commit_files[-1].removesuffix(".json")))
                if commit_files
                else _Commit()
            )
        while self._folder.has(_commit_file_path(self._seen.version + 1)):
            self._seen = self._commit(self._seen.version + 1)
        return self._seen

    def _commit(self, version: int) -> _Commit:
        return _Commit(**json.loads(self._folder.read_text(_commit_file_path(version))))

    def _publish(
        self,
        base_commit: _Commit,
        df: DataFrame,
        folders: list[str],
        batch_id: int | None = None,
    ) -> _Commit:
        last_batch = base_commit.last_batch if batch_id is None else batch_id
        schema = (self._schema or df.schema).jsonValue()
        commit = _Commit(base_commit.version + 1, schema, folders, last_batch)
        if not set(base_commit.folders).isdisjoint(folders) and _get_table_layout(
            base_commit
        ) != _get_table_layout(commit):
            raise ValueError(
                f"{self._folder.uri} keeps earlier rows with other columns or partitions; "
                "write to another output"
            )
        self._folder.publish_text(
            _commit_file_path(commit.version), json.dumps(commit._asdict())
        )
        self._seen = commit
        return commit

    def _write(self, df: DataFrame) -> list[str]:
        if self._schema:
            df = df.select(*self._schema.names).to(self._schema)
        folders = [f"write=w{uuid.uuid4().hex}"]
        writer = df.write.options(**_COMPRESSION_OPTIONS)
        location = f"{self._folder.uri}/{folders[0]}"
        if not self.partition_by:
            writer.parquet(location)
            return folders
        with default_setting(df.sparkSession, _OPEN_FILES_SETTING, str(_OPEN_FILES)):
            writer.options(**_PARQUET_BUFFER_OPTIONS).partitionBy(
                *self.partition_by
            ).parquet(location)
        for _ in self.partition_by:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in self._folder.names(parent)
            ]
        return folders

    def _scan(self, commit: _Commit, folders: Sequence[str]) -> DataFrame:
        if commit.schema is None and self._schema is None:
            raise FileNotFoundError(f"no table has been stored at {self._folder.uri}")
        schema = StructType.fromJson(commit.schema) if commit.schema else self._schema
        if not folders:
            return unpack_amounts(create_local_df(self._spark, [], schema))
        reader = self._spark.read.schema(schema).option("basePath", self._folder.uri)
        paths = (f"{self._folder.uri}/{folder}" for folder in folders)
        return unpack_amounts(reader.parquet(*paths).select(*schema.names))

    def _partitions_in(self, df: DataFrame) -> set[str]:
        path_segments = (
            F.concat(
                F.lit(f"{name}="),
                F.nvl(F.col(name).cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name in self.partition_by
        )
        return {
            row[0]
            for row in df.select(F.concat_ws("/", *path_segments)).distinct().collect()
        }


def _get_table_layout(commit: _Commit) -> tuple[dict[str, str], set[int]]:
    """Return a commit's column types and partition depths."""
    schema = StructType.fromJson(commit.schema)
    dtypes = {field.name: field.dataType.simpleString() for field in schema}
    return dtypes, {folder.count("/") for folder in commit.folders}


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _parse_write_dir(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_path(folder: str) -> str:
    return folder.partition("/")[2]
