"""Working directories and lineage truncation on storage shared by all executors.

Everything is written under `spark.checkpoint.dir`, so the data survives executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dwellmart.operators.sizing import fits_broadcast

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> Folder:
        """Return the subdirectory `name`, which need not exist."""
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def write_note(self, name: str, text: str) -> None:
        """Create a small text file in this directory. Raises if the file already exists."""
        with closing(
            self._file_system.create(self.child(name)._hadoop_path, False)
        ) as stream:
            stream.write(text.encode())

    def read_note(self, name: str) -> str:
        """Read a small text file from this directory."""
        with closing(self._file_system.open(self.child(name)._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )

    def move_to(self, destination: Folder) -> None:
        """Atomically rename this directory. Raises if the destination already exists."""
        if destination.exists():
            raise FileExistsError(f"{destination.path} exists already")
        self._file_system.mkdirs(destination._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, destination._hadoop_path):
            raise OSError(f"could not rename {self.path} to {destination.path}")

    def scratch(self, scope: ExitStack | None = None) -> Folder:
        """Create a scratch subdirectory that readers ignore. It is deleted when `scope` or the application exits."""
        scratch_dir = self.child(f"_scratch-{uuid.uuid4().hex}")
        self._file_system.mkdirs(scratch_dir._hadoop_path)
        self._file_system.deleteOnExit(scratch_dir._hadoop_path)
        if scope:
            scope.callback(
                self._file_system.cancelDeleteOnExit, scratch_dir._hadoop_path
            )
            scope.callback(self._file_system.delete, scratch_dir._hadoop_path, True)
        return scratch_dir


def shared_root(spark: SparkSession) -> str:
    """Return the session's shared directory. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="dwellmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for one job's output tables. It is never cleaned up."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame of narrow rows to truncate its lineage.

    The result inherits the optimizer's size estimate, which every join multiplies. In a loop the estimate
    would grow until planning fails, so use `materialize` there instead.
    """
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a scratch Parquet table, which has a known size and supports column pruning."""
    return _materialize_in_scope(_scratch_scope.get(), rows)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete tables materialized in this scope. Yields a `materialize` for results that must outlive it."""
    materialize_in_parent = partial(_materialize_in_scope, _scratch_scope.get())
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield materialize_in_parent


def materialize_for_broadcast(rows: DataFrame) -> DataFrame:
    """Materialize an aggregate if its estimated size is too large to broadcast.

    Spark overestimates the size because it assumes that aggregations do not shrink their input.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. The optimizer knows its size, and it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def _materialize_in_scope(scope: ExitStack | None, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    path = Folder(spark, shared_root(spark)).scratch(scope).child("rows").path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
