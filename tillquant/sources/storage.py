"""Hadoop file system paths and the shared directory for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillquant.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SCRATCH_SCOPE_PROPERTY = "tillquant.scratch"


class StoragePath:
    """A path on any file system in the session's Hadoop configuration, for directory listings and small-file I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._api = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._api.Path(self._text)
        self._system = self._path.getFileSystem(self._settings)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._text}/{name}")

    @property
    def parent(self) -> StoragePath:
        return StoragePath(
            self._spark, self._system.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_to(self, target: StoragePath, replace: bool = False) -> None:
        """Atomically rename this path. Fails if the target exists, unless it is a file and ``replace`` is set."""
        rename_enum = self._api.Options.Rename
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        # Use RawLocalFs, or Hadoop moves the hidden .crc file too and reads fail the checksum after an external edit.
        self._settings.set(
            "fs.AbstractFileSystem.file.impl", "org.apache.hadoop.fs.local.RawLocalFs"
        )
        file_context = self._api.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        file_context.rename(self._path, target._path, options)

    def make(self) -> None:
        """Create this directory and any missing parents."""
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete this directory. Only use on directories the caller created in the current run."""
        self._system.delete(self._path, True)

    @contextmanager
    def temporary_folder(self) -> Iterator[StoragePath]:
        """Create a uniquely named subdirectory and delete it on exit."""
        temp_dir = self / f"tmp-{uuid.uuid4().hex}"
        temp_dir.make()
        try:
            yield temp_dir
        finally:
            temp_dir.remove()

    @contextmanager
    def published(self, replace: bool = False) -> Iterator[StoragePath]:
        """Yield a unique staging path that Spark readers ignore, and rename it to this path on success."""
        with (self.parent / "_drafts").temporary_folder() as staging_dir:
            yield staging_dir / "draft"
            (staging_dir / "draft").move_to(self, replace)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's part of the folder that ``spark.checkpoint.dir`` names.

    A local session without the setting gets a temporary folder that lasts as long as the process. On a cluster such a
    folder would be invisible to the executors, so there the setting is required.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir:
            if not is_local(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tillquant-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. It is deleted when the innermost ``scratch_scope``, if any, exits."""
    return f"{_get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place scratch paths created inside the block in a new directory that is deleted on exit."""
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_SCRATCH_SCOPE_PROPERTY)
    with StoragePath(spark, _get_scratch_dir(spark)).temporary_folder() as scratch_dir:
        sc.setLocalProperty(_SCRATCH_SCOPE_PROPERTY, str(scratch_dir))
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_SCOPE_PROPERTY, previous_dir)


def _get_scratch_dir(spark: SparkSession) -> str:
    return spark.sparkContext.getLocalProperty(
        _SCRATCH_SCOPE_PROPERTY
    ) or get_shared_dir(spark)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
