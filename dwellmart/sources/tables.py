"""Output tables stored as Parquet directories and updated through atomic batch commits.

A batch is written to a hidden directory and then renamed to `batch=N`, so readers never see a partial
batch and nothing is ever overwritten. This requires a file system with atomic directory renames and a single
writer per table at a time.

A *rewrite* is a batch that includes a schema file. It supersedes all earlier batches or, in a partitioned
table, only the partitions it contains. Superseded files are never read again and may be deleted.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from dwellmart.operators.joins import prefilter_by_keys
from dwellmart.operators.ranking import last_per_key
from dwellmart.sources.workspace import Folder

BATCH = "batch"
SCHEMA_FILE = "_schema.json"


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


class MissingColumnsError(ValueError):
    """Raised when a batch is missing columns of the target table."""


def require_columns(columns: Sequence[str], schema: StructType) -> None:
    """Raise `MissingColumnsError` unless `columns` includes every column in the target `schema`."""
    missing = [name for name in schema.names if name not in columns]
    if missing:
        raise MissingColumnsError(
            f"the batch lacks columns of the target: {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast the columns of `df` to `schema`, matching by name and dropping extra columns."""
    require_columns(df.columns, schema)
    return df.select(*schema.names).to(schema.toNullable())


class BatchTable:
    """An append-only table. The first batch creates the table and defines its schema until the next rewrite."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._partitions = [partition_by] if partition_by else []
        self._schema: StructType | None = None

    def batches(self) -> list[int]:
        """Return the committed batch IDs, oldest first."""
        prefix = f"{BATCH}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.folder.names()
            if name.startswith(prefix)
        )

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self.batches())

    @property
    def schema(self) -> StructType:
        """The schema of the stored data."""
        if self._schema is None:
            if not self.exists():
                raise MissingTableError(f"there is no table at {self.folder.path}")
            if rewrites := self._rewrites():
                self._schema = StructType.fromJson(
                    json.loads(self._batch(rewrites[-1]).read_note(SCHEMA_FILE))
                )
            elif self._partitions:
                raise ValueError(
                    f"the table at {self.folder.path} has no partitions; create a new one as a copy of it"
                )
            else:
                self._schema = self.spark.read.parquet(
                    self._batch(self.batches()[-1]).path
                ).schema
        return self._schema

    def current_paths(self) -> list[str]:
        """Return the batch and partition paths that have not been superseded by a rewrite."""
        rewrites, paths, rewritten_partitions = self._rewrites(), [], set()
        latest_rewrite = max(rewrites, default=0)
        for batch_id in reversed(self.batches()):
            if batch_id >= latest_rewrite:
                paths.append(self._batch(batch_id).path)
            else:
                paths += [
                    self._batch(batch_id).child(name).path
                    for name in self.partitions(batch_id) - rewritten_partitions
                ]
            if batch_id in rewrites and batch_id > 0:
                rewritten_partitions |= self.partitions(batch_id)
        return sorted(paths)

    def partitions(self, batch_id: int) -> set[str]:
        """Return the names of a batch's partition directories."""
        return (
            {name for name in self._batch(batch_id).names() if "=" in name}
            if self._partitions
            else set()
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all current rows by default."""
        return self.read_numbered(batch_ids).drop(BATCH)

    def read_numbered(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Like `read`, but include each row's batch ID as the last column."""
        schema = StructType(list(self.schema)).add(BATCH, "integer")
        paths = (
            self.current_paths()
            if batch_ids is None
            else [self._batch(batch_id).path for batch_id in batch_ids]
        )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        return df.select(*schema.names) if self._partitions else df

    def append(self, df: DataFrame) -> DataFrame:
        """Commit `df` as one batch, creating the table if needed, and read the batch back."""
        return self.read(self.commit([self.stage(df)]))

    def rewrite(self, df: DataFrame) -> None:
        """Commit `df` with its own schema, replacing the table or, if partitioned, only the partitions in `df`."""
        staged = self._write(df)
        staged.write_note(SCHEMA_FILE, df.schema.toNullable().json())
        self.commit([staged])
        self._schema = df.schema.toNullable()

    def stage(self, df: DataFrame) -> Folder:
        """Write `df` as a staged batch that is invisible to readers until committed."""
        return self._write(self._conform(df))

    def stage_by(self, df: DataFrame, batch_key: Column) -> list[Folder]:
        """Stage one batch per `batch_key` value in a single Spark job; return them in lexicographic key order."""
        staged = self._write(self._conform(df).withColumn("part", batch_key), "part")
        return [
            staged.child(name) for name in staged.names() if name.startswith("part=")
        ]

    def commit(self, staged: Sequence[Folder]) -> list[int]:
        """Commit the staged batches one at a time and return their IDs."""
        first_id = max(self.batches(), default=-1) + 1
        for batch_id, folder in enumerate(staged, start=first_id):
            folder.move_to(self._batch(batch_id))
        return list(range(first_id, first_id + len(staged)))

    def _conform(self, df: DataFrame) -> DataFrame:
        if not self.exists():
            self._schema = df.schema.toNullable()
            return df
        return conform_to_schema(df, self.schema)

    def _write(self, df: DataFrame, *outer_partitions: str) -> Folder:
        staged = self.folder.scratch().child("rows")
        df.write.partitionBy(*outer_partitions, *self._partitions).parquet(staged.path)
        return staged

    def _rewrites(self) -> list[int]:
        return [
            batch_id
            for batch_id in self.batches()
            if self._batch(batch_id).child(SCHEMA_FILE).exists()
        ]

    def _batch(self, batch_id: int) -> Folder:
        return self.folder.child(f"{BATCH}={batch_id}")


class KeyedTable:
    """A merge-on-read table that stores batches of changed rows and returns the latest row per key.

    The cost of an upsert depends on the number of changed rows, not on the size of the table.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.keys = list(keys)
        self.changes = BatchTable(spark, path)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self.changes.exists()

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert `df`, which must have at most one row per key, and read the written rows back."""
        return self.changes.append(df)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key. Pass a join's other side as `keys_df` to allow pruning unmatched keys."""
        changes = self.changes.read_numbered()
        if keys_df is not None:
            changes = prefilter_by_keys(changes, keys_df, self.keys)
        if len(self.changes.current_paths()) > 1:
            changes = last_per_key(changes, self.keys, [BATCH])
        return changes.select(*self.changes.schema.names)

    def compact(self) -> list[int]:
        """Rewrite all current rows as one batch; return the IDs of superseded batches, which may now be deleted."""
        superseded = self.changes.batches()
        self.changes.rewrite(self.read())
        return superseded
