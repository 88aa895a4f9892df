"""Plain Parquet tables in the session catalog, including those written by other jobs."""

import uuid
from collections.abc import Callable
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yearline.operators.cleaning import cast_to_schema
from yearline.schemas import to_ntz_schema
from yearline.session import new_work_dir
from yearline.sources.folders import Folder
from yearline.sources.tables import get_added_columns

_APPENDS_DIR = "_appends"
# While an overwrite is pending, this table property holds the path of its staged rows.
_PENDING_ROWS_PROPERTY = "yearline.pendingRows"


class CatalogTable:
    """A table addressed as `schema.table`, usable by jobs that take path-based tables.

    New rows and columns are visible in the catalog after each write. There is no partition layout,
    so a merge rewrites all files; `Warehouse.adopt` creates a copy that merges by partition.
    """

    def __init__(self, spark: SparkSession, name: str, schema: StructType):
        self.spark = spark
        self.name = name
        self.declared_schema = schema.toNullable()

    def _sql(self, statement: str, clause: str = "") -> DataFrame:
        return self.spark.sql(f"{statement} IDENTIFIER(?) {clause}", [self.name])

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def ensure(self) -> Self:
        """Create the namespace and an empty table if they do not exist."""
        if not self.exists():
            namespace = (
                self.name.rpartition(".")[0] or self.spark.catalog.currentDatabase()
            )
            self.spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?)", [namespace])
            self.spark.catalog.createTable(
                self.name, source="parquet", schema=self.declared_schema
            )
        return self

    def _stored_schema(self) -> StructType:
        return (
            self.spark.table(self.name).schema
            if self.exists()
            else self.declared_schema
        )

    def schema(self) -> StructType:
        """Return the schema that jobs use, with zoned timestamps exposed as UTC `TIMESTAMP_NTZ`."""
        return to_ntz_schema(self._stored_schema())

    def widen(self, schema: StructType) -> None:
        """Add missing columns, creating the table if needed. Columns are never dropped."""
        if new_fields := get_added_columns(self.ensure().schema(), schema, self.name):
            self._sql("ALTER TABLE", f"ADD COLUMNS ({StructType(new_fields).toDDL()})")

    def _pending(self) -> str | None:
        return dict(self._sql("SHOW TBLPROPERTIES").collect()).get(
            _PENDING_ROWS_PROPERTY
        )

    def read(self) -> DataFrame:
        """Read the table, raising instead of returning partial data after an interrupted write."""
        if self._pending():
            raise OSError(f"A write to {self.name} was cut off. Run the job again.")
        self.spark.catalog.refreshTable(self.name)
        return cast_to_schema(self.spark.table(self.name), self.schema())

    def stream(self) -> DataFrame:
        """Read the table as a stream, processing each file once per checkpoint."""
        return cast_to_schema(self.spark.readStream.table(self.name), self.schema())

    def _folder(self) -> Folder:
        details = {
            key: value
            for key, value, _ in self._sql("DESCRIBE TABLE EXTENDED").collect()
        }
        is_partitioned_or_bucketed = (
            "# Partition Information" in details or "Num Buckets" in details
        )
        if (
            is_partitioned_or_bucketed
            or details.get("Provider", "").lower() != "parquet"
        ):
            raise ValueError(
                f"Rows are appended to plain Parquet tables only, not to {self.name}"
            )
        return Folder(self.spark, unquote(details["Location"]))

    def append(self, df: DataFrame, name: str | None = None) -> None:
        """Append rows, evolving the schema as needed.

        Files are written to a hidden directory called `name`, then moved to the table root. A retry
        moves the remaining files instead of rewriting them, so each row is appended exactly once.
        """
        self.widen(df.schema)
        folder = self._folder()
        append_dir = f"{_APPENDS_DIR}/{name or uuid.uuid4().hex}"
        if not folder.has(append_dir):
            staging_dir = folder.staging_name()
            input_fields = [
                field for field in self._stored_schema() if field.name in df.columns
            ]
            cast_to_schema(df, StructType(input_fields)).write.parquet(
                f"{folder.path}/{staging_dir}"
            )
            folder.publish(staging_dir, append_dir)
        for file in folder.names(append_dir):
            folder.publish(f"{append_dir}/{file}", file)
        self.spark.catalog.refreshTable(self.name)

    def overwrite(self, df: DataFrame) -> Self:
        """Replace all rows, creating the table if needed.

        Spark truncates a plain table before writing, so the rows are first staged in the shared
        work directory, from which `recover` can complete the overwrite.
        """
        staging_dir = new_work_dir(self.spark)
        cast_to_schema(df, self._stored_schema(), strict=True).write.parquet(
            staging_dir
        )
        self.ensure()._sql(
            "ALTER TABLE",
            f"SET TBLPROPERTIES ('{_PENDING_ROWS_PROPERTY}' = {staging_dir!r})",
        )
        return self.recover()

    def recover(self) -> Self:
        """Complete any pending overwrite from its staged rows."""
        if self.exists() and (staging_dir := self._pending()):
            staged_df = self.spark.read.schema(self._stored_schema()).parquet(
                staging_dir
            )
            staged_df.write.insertInto(self.name, overwrite=True)
            self._sql(
                "ALTER TABLE", f"UNSET TBLPROPERTIES ('{_PENDING_ROWS_PROPERTY}')"
            )
        return self

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read the full table, since there is no partition layout to prune by `keys`."""
        return self.read()

    def rewrite(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the table with `merge_fn(existing_df, changes_df)` if there are changes."""
        self.ensure().recover()
        if not changes_df.isEmpty():
            self.overwrite(merge_fn(self.read(), changes_df))
