"""Task-side file I/O for formats that have no Spark data source."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from poolspeed.sources.shared_folder import Folder


def resolve_vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def create_empty_folder(spark: SparkSession, location: str) -> str:
    """Create an output folder for tasks and return its URI. Raise if it already contains files."""
    folder = Folder(spark, location)
    if folder.names(""):
        raise FileExistsError(f"{folder.uri} is not empty")
    folder.create()
    return folder.uri


@contextmanager
def publish(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file. A retried task overwrites its own output."""
    filesystem, path = _locate(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential reading, decompressing it if its name ends in ``.gz``."""
    filesystem, path = _locate(uri)
    return filesystem.open_input_stream(path)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))
