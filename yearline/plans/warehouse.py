"""The bronze, silver and gold layers, stored under one directory or as catalog tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yearline import schemas
from yearline.plans import bronze, gold, silver
from yearline.plans.archive import archive_superseded, finish_archiving
from yearline.sources.layouts import BY_SERIES, Layout
from yearline.sources.named_tables import CatalogTable
from yearline.sources.tables import AppendTable, PartitionedTable, Table
from yearline.streaming.runs import process_available_batches


class Warehouse:
    """The landing directory, tables and checkpoints under `root`, and the jobs that populate them.

    All state is kept in storage, so a new instance with the same root resumes where the previous
    one stopped. An upsert rewrites every silver partition it touches, so choose a `layout` in
    which each load touches few partitions.

    `names` replaces some or all of the path-based tables with catalog tables, which need not
    exist yet, e.g. `{"silver.observations": "finance.gdp"}`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: Layout = BY_SERIES,
        names: Mapping[str, str] | None = None,
        landing_dir: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landing_dir = landing_dir or f"{self.root}/landing"
        self._names = dict(names or {})
        self._tables: dict[str, Table | CatalogTable] = {}
        self.bronze = self._table("bronze.records", schemas.BRONZE_SCHEMA)
        self.bronze_archive = self._table("bronze.archive", schemas.BRONZE_SCHEMA)
        self.silver = self._table("silver.observations", schemas.SILVER_SCHEMA, layout)
        self.quarantine = self._table("silver.quarantine", schemas.QUARANTINE_SCHEMA)
        self.refusals = self._table("silver.refusals", schemas.REJECTED_FETCHES_SCHEMA)
        self.marts = {
            mart: self._table(mart.name, mart.schema, mart.layout)
            for mart in gold.MARTS
        }
        self.refresh_log = self._table("gold.refresh_log", schemas.REFRESH_LOG_SCHEMA)
        if unknown_names := self._names.keys() - self._tables.keys():
            raise ValueError(
                f"{sorted(unknown_names)} are not among the tables {list(self._tables)}"
            )

    def _table(
        self, logical_name: str, schema: StructType, layout: Layout | None = None
    ):
        path = f"{self.root}/{logical_name.replace('.', '/')}"
        if logical_name in self._names:
            self._tables[logical_name] = CatalogTable(
                self.spark, self._names[logical_name], schema
            )
        elif layout is None:
            self._tables[logical_name] = AppendTable(self.spark, path, schema)
        else:
            self._tables[logical_name] = PartitionedTable(
                self.spark, path, schema, layout
            )
        return self._tables[logical_name]

    def tables(self) -> dict[str, Table | CatalogTable]:
        """Return all tables, keyed by `layer.name`."""
        return dict(self._tables)

    def progress(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/progress/{job_name}"

    def adopt(self, observations_df: DataFrame) -> None:
        """Seed silver with all rows and columns of an existing table, leaving the source as is."""
        if self.silver.exists() and not self.silver.read().isEmpty():
            raise ValueError("Silver holds rows already")
        self.silver.widen(
            schemas.to_ntz_schema(
                observations_df.drop(*schemas.SILVER_SCHEMA.names).schema
            )
        )
        self.silver.overwrite(observations_df)

    def ingest(self, responses_df: DataFrame) -> bronze.IngestReport:
        """Write fetched pages to the landing directory and load them into bronze."""
        return bronze.ingest(
            responses_df, self.landing_dir, self.bronze, self.progress("bronze")
        )

    def load(self) -> None:
        """Load new files from the landing directory into bronze."""
        bronze.load_landing(self.landing_dir, self.bronze, self.progress("bronze"))

    def refine(self, strict: bool = False) -> None:
        """Upsert new bronze rows into silver, quarantining those with an incomplete key.

        If `strict`, a fetch with an unparseable date or value is rejected and logged in `refusals`.
        """
        bronze_stream = self.bronze.ensure().stream()
        rejected_table = self.refusals.ensure() if strict else None
        silver.refine(
            bronze_stream,
            self.silver,
            self.quarantine,
            self.progress("silver"),
            rejected_table,
        )

    def publish(self, force: bool = False) -> list[gold.Freshness]:
        """Rebuild stale marts, or all marts if `force` is set."""
        silver_df = self.silver.ensure().read()
        return gold.refresh_if_stale(silver_df, self.marts, self.refresh_log, force)

    def publish_changes(self) -> None:
        """Refresh the marts incrementally, rebuilding only the years and series with new rows."""
        silver_df = self.silver.ensure().read()
        for mart, table in self.marts.items():
            gold.refresh_incrementally(
                silver_df, mart, table, self.refresh_log, self.silver.read_around
            )

    def run(
        self,
        responses_df: DataFrame | None = None,
        incremental: bool = False,
        strict: bool = False,
    ) -> None:
        """Process all pending data through bronze, silver and gold in sequence."""
        if responses_df is not None:
            bronze.land_fetches(responses_df, self.landing_dir)
        self.load()
        self.refine(strict)
        if incremental:
            self.publish_changes()
        else:
            self.publish()

    def replay(self) -> None:
        """Replay all of bronze to restore each key's latest fetch after out-of-order loads."""
        self.refine()
        rejected_fetches_df = self.refusals.read() if self.refusals.exists() else None
        silver.replay_keyed_records(
            self.bronze.stream(), self.silver, rejected_fetches_df
        )
        self.publish(force=True)

    def compact(self) -> None:
        """Rewrite silver with one cleaned row per key, and rebuild the marts."""
        silver.compact(self.silver.ensure())
        self.publish(force=True)

    def reclean(self) -> None:
        """Trim and deduplicate silver's rows, merge them back in, and rebuild the marts."""
        silver.reclean_table(self.silver.ensure())
        self.publish(force=True)

    def release(self) -> DataFrame:
        """Upsert quarantined rows with a recoverable country into silver, and rebuild the marts.

        Returns the keys of the released rows.
        """
        released_keys_df = silver.release_quarantined(self.quarantine, self.silver)
        self.publish(force=True)
        return released_keys_df

    def backfill(self, *field_mappings: silver.FeedField) -> None:
        """Add bronze-only fields to the silver schema and backfill them from the bronze history."""
        silver.backfill_columns(
            self.bronze.ensure().read(), self.silver, field_mappings
        )

    def archive(self, cutoff: datetime) -> None:
        """Archive superseded bronze rows loaded before `cutoff`. No silver rows are archived."""
        if not isinstance(self.bronze, AppendTable):
            raise ValueError("Only the warehouse's own bronze table can be archived")

        def skip_rewritten_files() -> None:
            reader = self.spark.readStream.schema(self.bronze.schema())
            rewritten_stream = reader.parquet(
                self.bronze.path, recursiveFileLookup=True
            )
            process_available_batches(
                rewritten_stream,
                self.progress("silver"),
                lambda batch_df, batch_name: None,
            )

        finish_archiving(self.bronze, self.bronze_archive, skip_rewritten_files)
        self.refine(strict=self.refusals.exists())
        archive_superseded(
            self.bronze, self.bronze_archive, cutoff, skip_rewritten_files
        )

    def register(self) -> None:
        """Register the existing path-based tables in the session catalog for use from SQL."""
        for name, table in self._tables.items():
            if isinstance(table, Table) and table.exists():
                table.register(name)
