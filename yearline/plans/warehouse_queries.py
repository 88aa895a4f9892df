"""End-to-end jobs, each run in a new warehouse against a directory of exported tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearline.operators.summaries import diff_rows, row_count
from yearline.plans import backfill, gold
from yearline.plans.warehouse import Warehouse
from yearline.schemas import GROWTH_COLUMNS, INT, KEY_COLUMNS, LONG, VALUE, build_schema
from yearline.session import checkpoint_rows, new_work_dir, create_local_df
from yearline.sources.exports import (
    BRONZE_RECORDS,
    FEED_PAGES,
    LANDING_LINES,
    REFRESH_LOG,
    SILVER_OBSERVATIONS,
)

_EXPORTED_TABLES = {
    "bronze.records": BRONZE_RECORDS,
    "silver.observations": SILVER_OBSERVATIONS,
    "gold.refresh_log": REFRESH_LOG,
}

# Maps each report column to the table whose rows it counts.
_COUNTED_TABLES = {
    "bronze_rows": "bronze.records",
    "quarantine_rows": "silver.quarantine",
    "silver_rows": "silver.observations",
    "growth_rows": gold.GROWTH.name,
    "log_rows": "gold.refresh_log",
}


def feed_to_marts_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the fetched pages through all layers in one run, and return the growth mart."""
    warehouse = Warehouse(spark, new_work_dir(spark))
    warehouse.run(FEED_PAGES.read(spark, data_dir))
    return warehouse.marts[gold.GROWTH].ensure().read().select(*GROWTH_COLUMNS)


def _run_and_count(spark: SparkSession, root: str) -> list[int]:
    """Run the pipeline once using only persisted state, and return the table row counts."""
    warehouse = Warehouse(spark, root)
    warehouse.run()
    tables = warehouse.tables()
    labelled_dfs = [
        tables[name].read().select(F.lit(name).alias("table_name"))
        for name in _COUNTED_TABLES.values()
        if tables[name].exists()
    ]
    combined_df = reduce(lambda acc, df: acc.union(df), labelled_dfs)
    row_counts = dict(row_count(combined_df, ["table_name"]).collect())
    return [row_counts.get(name, 0) for name in _COUNTED_TABLES.values()]


def scheduled_runs_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts after one run per month of landed files and a final run with no input."""
    root = new_work_dir(spark)
    lines_df = LANDING_LINES.read(spark, data_dir)
    months = backfill.land_by_month(lines_df, Warehouse(spark, root).landing_dir)
    counts_per_run = [_run_and_count(spark, root) for _ in months]
    counts_per_run.append(_run_and_count(spark, root))
    report_rows = [(run, *counts) for run, counts in enumerate(counts_per_run, start=1)]
    return create_local_df(
        spark,
        report_rows,
        build_schema(run=INT, **dict.fromkeys(_COUNTED_TABLES, LONG)),
    )


def run_on_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the landed files using plain catalog tables, and read the growth mart by name.

    The exports are read-only, so the job runs on copies in a new catalog schema.
    """
    root = new_work_dir(spark)
    namespace = root.rpartition("/")[2].replace("-", "_")
    spark.sql(f"CREATE SCHEMA {namespace} LOCATION {root + '/tables'!r}")
    tables = Warehouse(spark, root).tables()
    catalog_names = {name: f"{namespace}.{name.replace('.', '_')}" for name in tables}
    for name, export in _EXPORTED_TABLES.items():
        export.read(spark, data_dir).write.saveAsTable(catalog_names[name], "parquet")

    warehouse = Warehouse(spark, root, names=catalog_names)
    LANDING_LINES.read(spark, data_dir).select("line").write.text(warehouse.landing_dir)
    warehouse.load()
    warehouse.refine()
    warehouse.publish(force=True)
    return spark.table(catalog_names[gold.GROWTH.name]).select(*GROWTH_COLUMNS)


def reclean_and_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-clean silver, rebuild the marts, and return the growth mart rows that changed."""
    warehouse = Warehouse(spark, new_work_dir(spark))
    warehouse.adopt(SILVER_OBSERVATIONS.read(spark, data_dir))
    warehouse.publish(force=True)
    growth_table = warehouse.marts[gold.GROWTH]
    compare_cols = [*KEY_COLUMNS, VALUE, "prev_year_gdp"]
    before_df = checkpoint_rows(growth_table.read().select(compare_cols))
    warehouse.reclean()
    return diff_rows(before_df, growth_table.read().select(compare_cols))
