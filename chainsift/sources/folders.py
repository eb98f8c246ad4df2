"""Folder utilities for any file system Spark can access, and scratch space on shared storage."""

import re
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chainsift.errors import SetupError
from chainsift.sources.formats import PARQUET, FileFormat

_COMMIT_MARKER_DIR = "_committed"


class Folder:
    """A path to a folder or file on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> "Folder":
        self._files.mkdirs(self._location)
        return self

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        entries = self._files.listStatus(self._location) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        matches = (
            re.fullmatch(rf"{re.escape(prefix)}(\d+)", name) for name in self.names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, which must not already exist."""
        with closing(self._files.create(self._location, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._files.open(self._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def committed(self) -> dict[str, "Folder"]:
        """Return the committed subfolders, keyed by name."""
        return {
            attempt.partition("~")[0]: self / attempt
            for attempt in (self / _COMMIT_MARKER_DIR).names()
        }

    def has_commits(self) -> bool:
        markers = self / _COMMIT_MARKER_DIR
        return (
            markers.exists() and len(markers._files.listStatus(markers._location)) > 0
        )

    @contextmanager
    def committing(self, name: str) -> Iterator["Folder"]:
        """Yield a new folder to write to, and commit it as child ``name`` if the block succeeds.

        Committing creates an empty marker file, which is atomic on any storage. Output from a
        failed attempt is left in place uncommitted, and a retry writes to a different folder.
        """
        attempt = f"{name}~{uuid.uuid4().hex}" if (self / name).exists() else name
        yield self / attempt
        if name in self.committed():
            raise FileExistsError(f"another writer has committed {self.path}/{name}")
        (self / _COMMIT_MARKER_DIR / attempt).write_text("")


def find_last_sequence_number(exists: Callable[[int], bool]) -> int:
    """Return the last existing number in the sequence 1, 2, ..., or 0, using O(log n) probes."""
    upper_bound = 1
    while exists(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound), True, upper_bound // 2 + 1, key=lambda n: not exists(n)
        )
        - 1
    )


def _get_shared_root(spark: SparkSession) -> str:
    """Return a folder accessible to all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise SetupError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chainsift-"))
    return sc.getCheckpointDir()


_scoped_scratch: ContextVar[list[Folder] | None] = ContextVar(
    "scoped_scratch", default=None
)


def create_scratch_folder(spark: SparkSession) -> Folder:
    """A new, empty folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing ``scratch_scope`` ends, or else the application.
    """
    folder = Folder(
        spark, f"{_get_shared_root(spark)}/chainsift-{uuid.uuid4().hex}"
    ).create()
    scoped_folders = _scoped_scratch.get()
    if scoped_folders is None:
        folder._files.deleteOnExit(folder._location)
    else:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block when it exits. Intended for long-running jobs."""
    scoped_folders: list[Folder] = []
    token = _scoped_scratch.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for folder in scoped_folders:
            folder._files.delete(folder._location, True)


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder at ``path``, or a new scratch folder if no path is given."""
    return Folder(spark, path) if path else create_scratch_folder(spark)


def _write_and_reload(
    df: DataFrame, folder: Folder, file_format: FileFormat = PARQUET
) -> DataFrame:
    df.write.options(**file_format.write_options).parquet(path := f"{folder.path}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, file_format: FileFormat = PARQUET) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet in scratch space and reading it back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also
    gives the optimizer accurate size statistics and enables column pruning downstream.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession), file_format)


class IterationCheckpointer:
    """Checkpoints each iteration's result to scratch space, retaining only the latest."""

    def __init__(self):
        self._latest: Folder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete the previous checkpoint."""
        folder = create_scratch_folder(df.sparkSession)
        materialized = _write_and_reload(df, folder)
        if self._latest:
            self._latest._files.delete(self._latest._location, True)
        self._latest = folder
        return materialized
