"""The history table that a load appends to: a Parquet directory, a catalog table or a warehouse table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_replace
from pyspark.sql.types import StructType

from dwellmart.operators.sizing import fits_broadcast
from dwellmart.sources.tables import (
    BATCH,
    BatchTable,
    MissingTableError,
    conform_to_schema,
)
from dwellmart.sources.workspace import materialize

RUN_COLUMN = "process_dttm"
DAY_COLUMN = "process_dt"


class HistoryTarget(ABC):
    """An existing history table. Its schema, resolved at runtime, determines which columns a load writes."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows. Raises if the table does not exist."""

    @abstractmethod
    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` and read the appended rows back. Its ids must not already be in the table."""

    @property
    def schema(self) -> StructType:
        """The table schema, in table column order. Raises if the table does not exist."""
        return self.read().schema

    def read_with_origin(self) -> DataFrame:
        """Read all rows with `appended_by`: the run that appended the row, or null for initial rows."""
        return self.read().withColumn("appended_by", col(RUN_COLUMN))

    def last_day_before(self, day: date) -> date | None:
        """Return the latest load date before `day`, or None if there is none."""
        return (
            self.read().filter(col(DAY_COLUMN) < day).agg(F.max(DAY_COLUMN)).first()[0]
        )


class FolderTarget(HistoryTarget):
    """A Parquet directory partitioned by load date. Each run is committed atomically as one batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, partition_by=DAY_COLUMN)

    def create(self, history: DataFrame) -> FolderTarget:
        """Create the table as a copy of `history`, which may be empty."""
        if self.table.exists():
            raise FileExistsError(
                f"there is already a table at {self.table.folder.path}"
            )
        self.rewrite(history)
        return self

    def rewrite(self, df: DataFrame) -> None:
        """Atomically overwrite the date partitions in `df`. Small partitions get one file; large ones are split."""
        # For a small table, rebalancing would leave only a few tasks to write many small files.
        repartitioned_df = df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, DAY_COLUMN
        )
        self.table.rewrite(
            repartitioned_df if fits_broadcast(df) else df.hint("rebalance", DAY_COLUMN)
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def append(self, df: DataFrame) -> DataFrame:
        """Commit one batch per run, oldest first, so an interruption leaves only the older runs committed."""
        batch_key = regexp_replace(col(RUN_COLUMN).cast("string"), "[^0-9]", "")
        # Rebalancing coalesces a small run into one file and splits a large one across many tasks.
        staged = self.table.stage_by(df.hint("rebalance", RUN_COLUMN), batch_key)
        return self.table.read(self.table.commit(staged))

    def read_with_origin(self) -> DataFrame:
        appended_by = expr(f"if({BATCH} > 0, {RUN_COLUMN}, NULL)")
        return (
            self.table.read_numbered()
            .withColumn("appended_by", appended_by)
            .drop(BATCH)
        )

    def last_day_before(self, day: date) -> date | None:
        """Find the latest load date before `day` from partition names, without reading data files."""
        partitions = {
            name
            for batch in self.table.batches()
            for name in self.table.partitions(batch)
        }
        earlier = [name for name in partitions if name < f"{DAY_COLUMN}={day}"]
        return date.fromisoformat(max(earlier).partition("=")[2]) if earlier else None

    def files(self) -> DataFrame:
        """Return the load date and `length` of each of the table's current data files."""
        reader = self.table.spark.read.format("binaryFile").option(
            "basePath", self.table.folder.path
        )
        return reader.load(self.table.current_paths()).to(
            StructType.fromDDL(f"{DAY_COLUMN} date, length bigint")
        )


class _InsertTarget(HistoryTarget):
    """Base class for targets whose inserts are committed by the underlying storage system."""

    @abstractmethod
    def _insert(self, df: DataFrame) -> None:
        """Insert rows that already conform to the table schema."""

    def append(self, df: DataFrame) -> DataFrame:
        # The input's lineage reads this table, so materialize it before modifying the table.
        df = materialize(conform_to_schema(df, self.schema))
        self._insert(df)
        target_df = self.read()
        if DAY_COLUMN in df.columns:
            target_df = target_df.filter(
                col(DAY_COLUMN).between(
                    *df.agg(F.min(DAY_COLUMN), F.max(DAY_COLUMN)).first()
                )
            )
        return target_df.join(
            df.select("listing_id").distinct(), "listing_id", "left_semi"
        ).to(df.schema)


@dataclass
class CatalogTarget(_InsertTarget):
    """A table in the session catalog. Suitable for object stores when using a transactional table format."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.name):
            raise MissingTableError(f"there is no table {self.name}")
        return self.spark.table(self.name)

    def _insert(self, df: DataFrame) -> None:
        df.write.insertInto(self.name)


@dataclass
class WarehouseTarget(_InsertTarget):
    """A SQL warehouse table accessed over JDBC. Connection details are excluded from its `repr`.

    Each connection commits independently. Rows with the same id use the same connection, so after a failure
    the next load inserts exactly the missing rows. `options` accepts additional JDBC options, such as
    `partitionColumn` and its bounds for parallel reads.
    """

    spark: SparkSession
    name: str
    url: str = field(repr=False)
    user: str = field(repr=False)
    password: str = field(repr=False)
    connections: int = 8
    rows_per_insert: int = 1000
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.name, properties=self._properties())

    def _insert(self, df: DataFrame) -> None:
        repartitioned_df = df.repartition(self.connections, "listing_id")
        repartitioned_df.write.jdbc(
            self.url, self.name, mode="append", properties=self._properties()
        )

    def _properties(self) -> dict[str, str]:
        return {
            "user": self.user,
            "password": self.password,
            "batchsize": str(self.rows_per_insert),
            "preferTimestampNTZ": "true",
            **self.options,
        }
