"""Shared cluster storage: the checkpoint directory and helpers for small files."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {_CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="poolspeed-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder, for runs that specify no output location."""
    return f"{get_shared_folder(spark)}/poolspeed/{name}-{uuid.uuid4().hex}"


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class Folder:
    """A directory on any file system supported by the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_type(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._files.makeQualified(path).toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path(""))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted non-hidden entries of a subdirectory, or ``[]`` if it is missing."""
        path = self._path(subdir)
        if not self._files.exists(path):
            return []
        names = (entry.getPath().getName() for entry in self._files.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Check whether a file or subdirectory exists."""
        return self._files.exists(self._path(name))

    def size(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
        target_path = self._path(name)
        temp_path = self._path_type(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.uri}/{name} was written by another run")

    def _path(self, name: str):
        return self._path_type(f"{self.uri}/{name}")
