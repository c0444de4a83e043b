"""Path utilities and scratch space management for the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from urllib.parse import quote

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

# The folders created by `materialize` for each active `scratch_scope`, outermost scope first.
_scopes: ContextVar[tuple[list["SharedPath"], ...]] = ContextVar(
    "scratch_scopes", default=()
)


class SharedPath:
    """A path on HDFS, an object store or the local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def absolute(self) -> str:
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def modified_at(self) -> int:
        fs, path = self._resolve()
        return fs.getFileStatus(path).getModificationTime()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries in this folder that match a glob pattern."""
        fs, path = (self / pattern)._resolve()
        return [status.getPath().getName() for status in fs.globStatus(path) or []]

    def matches_any(self) -> bool:
        """Return whether this glob pattern matches any path."""
        fs, path = self._resolve()
        return bool(fs.globStatus(path))

    def set_modified_at(self, millis: int) -> None:
        fs, path = self._resolve()
        fs.setTimes(path, millis, -1)

    def empty_files(self) -> dict[str, int]:
        """Return the modification time of each non-hidden, zero-byte file matching this glob, keyed by full path."""
        fs, path = self._resolve()
        empty = [
            status
            for status in fs.globStatus(path) or []
            if not status.getLen() and status.isFile()
        ]
        visible = [
            status for status in empty if status.getPath().getName()[0] not in "._"
        ]
        return {
            status.getPath().toString(): status.getModificationTime()
            for status in visible
        }

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = SharedPath(self.spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        fs, path = temp_path._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file or folder to `target`, which must not already exist."""
        fs, path = self._resolve()
        _, destination = target._resolve()
        if fs.exists(destination) or not fs.rename(path, destination):
            raise FileExistsError(
                f"cannot create {target}: is another job writing there?"
            )

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def _resolve(self):
        return _resolve(self.spark.sparkContext, self._text)


def as_uri(absolute_path: str) -> str:
    """Percent-encode a fully qualified path as a URI that PyArrow can open on executors."""
    return quote(absolute_path, safe="/:@")


def allocate_scratch_folder(spark: SparkSession, purpose: str) -> SharedPath:
    """An unused folder under the cluster's `spark.checkpoint.dir`, which lasts as long as the application.

    Only a local session may leave that unset, since all its tasks share this machine's temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    app_folder = _create_application_folder(
        context, root or f"file:{tempfile.gettempdir()}"
    )
    return SharedPath(spark, app_folder) / f"{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, purpose: str, outlives_scope: bool = False
) -> DataFrame:
    """Write `rows` to shared scratch space and read them back.

    This truncates the lineage in a way that survives executor loss and gives the optimizer accurate size
    statistics. The data is deleted when the innermost `scratch_scope` exits, or its parent scope if
    `outlives_scope` is set. If there is no such scope, it is deleted when the application exits.
    """
    spark = rows.sparkSession
    folder = allocate_scratch_folder(spark, purpose)
    if scopes := _scopes.get()[:-1] if outlives_scope else _scopes.get():
        scopes[-1].append(folder)
    rows.write.parquet(str(folder))
    return spark.read.schema(rows.schema).parquet(str(folder))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables created by `materialize` inside the block when it exits, even on error.

    DataFrames evaluated after the block must not depend on them. The scope covers the calling thread and the actions
    it starts with `run_concurrently`, so other jobs in the session are unaffected.
    """
    scratch_folders: list[SharedPath] = []
    token = _scopes.set((*_scopes.get(), scratch_folders))
    try:
        yield
    finally:
        _scopes.reset(token)
        for folder in scratch_folders:
            fs, path = folder._resolve()
            fs.delete(path, True)


@cache
def _create_application_folder(context: SparkContext, root: str) -> str:
    """Create the library's scratch root, deleted on application exit. Nothing outside it is ever deleted."""
    folder = f"{root.rstrip('/')}/roadlag-{uuid.uuid4().hex}"
    fs, path = _resolve(context, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def _resolve(context: SparkContext, path_str: str):
    """Return the Hadoop FileSystem and Path objects for a path string."""
    path_class, hadoop_conf = _get_hadoop_handles(context)
    path = path_class(path_str)
    return path.getFileSystem(hadoop_conf), path


@cache
def _get_hadoop_handles(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()
