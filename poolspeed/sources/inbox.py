"""The inbox: a landing directory for tape files named ``<file_id>.csv`` or ``<file_id>.json``."""

import re
import uuid
from collections.abc import Iterable

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from poolspeed.sources.shared_folder import Folder
from poolspeed.sources.tables import create_file_stream_reader


def land_files(tape_files_df: DataFrame, inbox_dir: str) -> None:
    """Write each archived tape to the inbox from the executors, skipping existing files.

    Writes are atomic, so a retried task or a stream reading the inbox never sees a partial file.
    """
    folder = Folder(tape_files_df.sparkSession, inbox_dir)
    folder.create()
    uri = re.sub("^s3[an]:", "s3:", folder.uri).removeprefix("file:")

    def write_partition(rows: Iterable[Row]) -> None:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for file_name, text in rows:
            if (
                filesystem.get_file_info(f"{root}/{file_name}").type
                == fs.FileType.NotFound
            ):
                temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    # Spark skips zero-byte files, so write a newline to get empty tapes processed.
                    stream.write((text or "\n").encode())
                filesystem.move(temp_path, f"{root}/{file_name}")

    file_name = F.concat_ws(".", "file_id", "file_format")
    tape_files_df.select(file_name, "file_text").foreachPartition(write_partition)


def stream_lines(spark: SparkSession, inbox_dir: str, extension: str) -> DataFrame:
    """Stream incoming files as LF-delimited lines. Large files are split across tasks."""
    lines_df = create_file_stream_reader(spark).text(
        inbox_dir, lineSep="\n", pathGlobFilter=f"*.{extension}"
    )
    return _with_file_id(lines_df, "_metadata.file_size", "_metadata.file_block_start")


def stream_whole_files(
    spark: SparkSession, inbox_dir: str, extension: str
) -> DataFrame:
    """Stream incoming files as one row per file, with the contents in ``file_text``."""
    files_df = create_file_stream_reader(spark).text(
        inbox_dir, wholetext=True, pathGlobFilter=f"*.{extension}"
    )
    return _with_file_id(files_df).withColumnRenamed("value", "file_text")


def _with_file_id(df: DataFrame, *extra_cols: str) -> DataFrame:
    file_id = F.substring_index("_metadata.file_name", ".", 1).try_cast("bigint")
    return df.select(
        file_id.alias("file_id"), "_metadata.file_name", *extra_cols, "value"
    )
