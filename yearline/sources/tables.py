"""Path-based Parquet tables that support a single writer at a time.

Writes are staged alongside the live files and committed by rename once the job succeeds. A lost
executor or failed job therefore leaves the table unchanged, and a job can overwrite the table it
reads from.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from yearline.operators.cleaning import cast_to_schema
from yearline.operators.skew import cap_shuffle_partitions
from yearline.session import folder_writer, create_local_df
from yearline.sources.folders import Folder, is_hidden
from yearline.sources.layouts import HashBucketLayout, Layout

BUCKET_BYTES_SETTING = "spark.yearline.bucketBytes"
DEFAULT_BUCKET_BYTES = 64 * 2**20

# Marker file that exists while rows are being moved out of an append table.
MOVE_MARKER = "_moving"

_SCHEMA_DIR = "_schema"
_SPARK_STAGING_PREFIX = ".spark-staging-"
_RECOVERED = "_recovered"
_BUCKETS_PER_TASK = 8


def get_added_columns(
    current_schema: StructType, new_schema: StructType, table: str
) -> list[StructField]:
    """Return the fields that `new_schema` adds, raising if an existing column would change type."""
    current_types = {field.name: field.dataType for field in current_schema}
    for field in new_schema:
        if current_types.get(field.name, field.dataType) != field.dataType:
            raise ValueError(f"Column {field.name} of {table} cannot change its type")
    return [
        field for field in new_schema.toNullable() if field.name not in current_types
    ]


class Table:
    """A directory of Parquet files with a persisted schema, so it can be read while empty."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.declared_schema = schema.toNullable()
        self._catalog_name: str | None = None

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(self.folder.names(_SCHEMA_DIR))

    def ensure(self) -> Self:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self._remember(self.declared_schema)
        return self

    def schema(self) -> StructType:
        """Return the stored schema, or the declared schema if the table does not exist yet."""
        versions = self.folder.names(_SCHEMA_DIR)
        if not versions:
            return self.declared_schema
        return StructType.fromJson(
            json.loads(self.folder.read_text(f"{_SCHEMA_DIR}/{versions[-1]}"))
        )

    def _remember(self, schema: StructType) -> None:
        # Columns are only ever added, so the column count serves as the schema version.
        self.folder.write_text(f"{_SCHEMA_DIR}/{len(schema):06d}.json", schema.json())

    def widen(self, schema: StructType) -> None:
        """Add missing columns, creating the table if needed. Columns are never dropped."""
        current_schema = self.ensure().schema()
        if new_fields := get_added_columns(current_schema, schema, self.path):
            self._remember(StructType([*current_schema, *new_fields]))
            self._refresh_name()

    def read_folders(self, subdirs: Sequence[str]) -> DataFrame:
        """Read the given subdirectories. Columns missing from older files are read as null."""
        if not subdirs:
            return create_local_df(self.spark, [], self.schema())
        paths = (f"{self.path}/{subdir}" for subdir in subdirs)
        return self.spark.read.schema(self.schema()).parquet(
            *paths, recursiveFileLookup=True
        )

    def register(self, name: str) -> None:
        """Register the table as `namespace.table`. Writes through this object refresh the entry."""
        self.spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?)", [name.rpartition(".")[0]]
        )
        if not self.spark.catalog.tableExists(name):
            self.spark.catalog.createTable(
                name, self.path, "parquet", self.schema(), recursiveFileLookup="true"
            )
        self._catalog_name = name
        self._refresh_name()

    def _refresh_name(self) -> None:
        if (name := self._catalog_name) is None:
            return
        if new_fields := self.schema()[len(self.spark.table(name).columns) :]:
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(?) ADD COLUMNS ({new_fields.toDDL()})", [name]
            )
        self.spark.catalog.refreshTable(name)


class AppendTable(Table):
    """A table that writes one subdirectory per append and supports additive schema evolution."""

    def _require_whole(self) -> None:
        if self.folder.has(MOVE_MARKER):
            raise OSError(
                f"Archiving rows of {self.path} was cut off. Run that job again first."
            )

    def read(self) -> DataFrame:
        """Read all rows currently in the table."""
        self._require_whole()
        return self.read_folders([""])

    def stream(self) -> DataFrame:
        """Read the table as a stream, processing each file once per checkpoint."""
        self._require_whole()
        reader = self.spark.readStream.schema(self.schema())
        return reader.parquet(self.path, recursiveFileLookup=True)

    def read_appends(self, append_ids: Iterable[str]) -> DataFrame:
        """Read the rows written by the given appends, without listing other directories."""
        subdirs = (f"append-{append_id}" for append_id in append_ids)
        return self.read_folders(
            [subdir for subdir in subdirs if self.folder.has(subdir)]
        )

    def append(self, df: DataFrame, name: str | None = None) -> None:
        """Append rows, evolving the schema as needed.

        An append whose `name` has already been used is skipped, which makes retries idempotent.
        """
        self._require_whole()
        name = f"append-{name or uuid.uuid4().hex}"
        if self.folder.has(name):
            return
        self.widen(df.schema)
        staging_dir = self.folder.staging_name()
        df.write.parquet(f"{self.path}/{staging_dir}")
        self.folder.publish(staging_dir, name)
        self._refresh_name()


class PartitionedTable(Table):
    """A table that is updated by rewriting only the affected partitions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, layout: Layout
    ):
        super().__init__(spark, path, schema)
        self.layout = layout

    def _folder_names(self, partitions: Iterable[int]) -> list[str]:
        return [f"{self.layout.column}={partition}" for partition in partitions]

    def _unfinished_swaps(
        self, entries: list[str]
    ) -> Iterator[tuple[str, list[str], bool]]:
        """Yield (staging directory, pending partitions, job succeeded) per incomplete commit."""
        for staging_dir in (
            name for name in entries if name.startswith(_SPARK_STAGING_PREFIX)
        ):
            staged_entries = self.folder.entries(staging_dir)
            pending_dirs = [name for name in staged_entries if not is_hidden(name)]
            if pending_dirs and _RECOVERED not in staged_entries:
                yield staging_dir, pending_dirs, "_SUCCESS" in staged_entries

    def _stored(self) -> tuple[Layout, list[int]]:
        """Return the stored layout and its partitions, raising if the table is inconsistent."""
        prefix = f"{self.layout.column}="
        entries = self.folder.entries()
        partition_dirs = [name for name in entries if not is_hidden(name)]
        if not all(name.startswith(prefix) for name in partition_dirs):
            raise ValueError(
                f"{self.path} holds files that are not partitions of this table"
            )
        for staging_dir, pending_dirs, succeeded in self._unfinished_swaps(entries):
            if succeeded or set(pending_dirs) - set(partition_dirs):
                recovery_hint = (
                    "Run the job again" if succeeded else "Move them up into the table"
                )
                raise OSError(
                    f"A write was cut off and left {pending_dirs} in {self.path}/{staging_dir}. {recovery_hint}."
                )
        return self.layout.as_stored(
            [int(name.removeprefix(prefix)) for name in partition_dirs]
        )

    def recover(self) -> Self:
        """Complete any write whose job succeeded but whose partition commit was interrupted."""
        schema = StructType(list(self.schema())).add(self.layout.column, "long")
        for staging_dir, _, succeeded in self._unfinished_swaps(self.folder.entries()):
            if succeeded:
                self._swap_in(
                    self.spark.read.schema(schema).parquet(f"{self.path}/{staging_dir}")
                )
                self.folder.write_text(f"{staging_dir}/{_RECOVERED}", "")
        return self

    def read(self) -> DataFrame:
        """Read the table, raising instead of returning partial data after an interrupted write."""
        _, partitions = self._stored()
        return self.read_folders(self._folder_names(partitions))

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read a superset of the rows matching `keys`, pruning partitions where possible."""
        layout, partitions = self._stored()
        if len(partitions) > 1 and set(layout.keys) <= set(keys.columns):
            partitions = sorted(
                _collect_partition_values(keys, layout).intersection(partitions)
            )
        return self.read_folders(self._folder_names(partitions))

    def overwrite(self, df: DataFrame) -> Self:
        """Replace all rows, creating the table if needed."""
        self._replace(df, *self.recover()._stored())
        return self

    def rewrite(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with `merge_fn(existing_df, changes_df)`.

        `changes_df` must be deterministic, because a separate first pass over its key columns
        identifies the affected partitions.
        """
        layout, partitions = self.ensure().recover()._stored()
        if partitions:
            if not (
                affected_partitions := _collect_partition_values(changes_df, layout)
            ):
                return
            partitions = sorted(affected_partitions.intersection(partitions))
        existing_df = self.read_folders(self._folder_names(partitions))
        self._replace(merge_fn(existing_df, changes_df), layout, partitions)

    def _swap_in(self, df: DataFrame) -> None:
        with folder_writer(df, self.layout.column) as writer:
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, mode="overwrite"
            )

    def _replace(
        self, df: DataFrame, layout: Layout, partitions: Sequence[int]
    ) -> None:
        df = cast_to_schema(df, self.schema(), strict=True)
        old_files = {
            name: self.folder.any_entry(name) for name in self._folder_names(partitions)
        }
        output_df = df.withColumn(layout.column, F.expr(layout.expression))
        self._swap_in(
            _rebalance_by_partition(output_df, layout) if layout.gather else output_df
        )
        # Dynamic partition overwrite skips partitions with no output rows, so truncate them here.
        for name, old_file in old_files.items():
            if old_file and self.folder.has(old_file):
                self.read_folders([]).write.parquet(
                    f"{self.path}/{name}", mode="overwrite"
                )
        self.ensure()._refresh_name()
        if isinstance(layout, HashBucketLayout):
            self._keep_buckets_small(layout)

    def _keep_buckets_small(self, layout: HashBucketLayout) -> None:
        """Rehash all rows into more buckets once the average bucket is twice the target size."""
        target_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        required_buckets = self.folder.size() // target_bytes
        if required_buckets >= 2 * layout.count:
            self._replace(
                self.read(), layout.at_least(required_buckets), self._stored()[1]
            )


def _rebalance_by_partition(df: DataFrame, layout: Layout) -> DataFrame:
    """Rebalance by partition column. Few shuffle partitions suffice, as AQE splits large ones."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = (
        layout.count // _BUCKETS_PER_TASK if isinstance(layout, HashBucketLayout) else 1
    )
    return df.hint(
        "rebalance",
        cap_shuffle_partitions(spark, shuffle_partitions, min_partitions),
        layout.column,
    )


def _collect_partition_values(df: DataFrame, layout: Layout) -> set[int]:
    return {
        value for (value,) in df.select(F.expr(layout.expression)).distinct().collect()
    }
