"""Archival of bronze rows that can no longer affect silver, to reduce the size of replays.

Rows from the affected loads are first staged in the shared folder, each flagged to be archived or
retained. A marker file in bronze points to the staged data until both tables have been written from
it. A run that finds the marker repeats those writes, so an interruption at any point neither loses
nor duplicates rows.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearline.functions.times import utc_literal
from yearline.operators.cleaning import all_not_null
from yearline.operators.conform import select_record_keys
from yearline.operators.joins import broadcast_if_small, lookup_join
from yearline.operators.ordered import apply_window_functions, running_max
from yearline.schemas import FETCHED_AT, KEY_COLUMNS, LOADED_AT
from yearline.session import checkpoint_rows, folder_writer, new_work_dir
from yearline.sources.tables import MOVE_MARKER, AppendTable


def _flag_superseded(bronze_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each record as a `row` struct, with its `load` folder and a `moves` archival flag."""
    version = F.struct(F.trim(FETCHED_AT).alias("fetched"), LOADED_AT).alias("version")
    load_name = F.regexp_extract("_metadata.file_path", "/([^/]+)/[^/]+$", 1).alias(
        "load"
    )
    keyed_df = select_record_keys(
        bronze_df, version, load_name, F.struct("*").alias("row")
    )
    windowed_df = apply_window_functions(
        keyed_df, KEY_COLUMNS, [F.desc("version")], {"newest": running_max("version")}
    )
    is_before_cutoff = F.col("version")[LOADED_AT] < utc_literal(cutoff)
    is_superseded = all_not_null(KEY_COLUMNS) & (F.col("version") < F.col("newest"))
    return windowed_df.select(
        "row",
        "load",
        F.coalesce(is_before_cutoff & is_superseded, F.lit(False)).alias("moves"),
    )


def finish_archiving(
    bronze: AppendTable,
    archive: AppendTable,
    on_archived: Callable[[], None] | None = None,
) -> None:
    """Complete the pending archival referenced by bronze's marker file, if there is one."""
    if not bronze.folder.has(MOVE_MARKER):
        return
    plan_dir = bronze.folder.read_text(MOVE_MARKER)
    plan_name = plan_dir.rpartition("/")[2]
    plan_df = bronze.spark.read.parquet(plan_dir)
    archive.append(plan_df.filter("moves").select("row.*"), plan_name)
    for (load_name,) in plan_df.select("load").distinct().collect():
        retained_df = plan_df.filter(
            (F.col("load") == load_name) & ~F.col("moves")
        ).select("row.*")
        retained_df.write.parquet(f"{bronze.path}/{load_name}", mode="overwrite")
    if on_archived:
        on_archived()
    bronze.folder.publish(MOVE_MARKER, f"_moves/{plan_name}")


def archive_superseded(
    bronze: AppendTable,
    archive: AppendTable,
    cutoff: datetime,
    on_archived: Callable[[], None] | None = None,
) -> None:
    """Archive rows loaded before `cutoff` whose key has a later fetch or a reload of the same one.

    Rows with an incomplete key are retained, as are all rows tied for the latest version. A stream
    reading bronze sees the retained rows of a rewritten load as new files. `on_archived` is called
    before bronze becomes usable again, and can advance such a stream past those files.
    """
    finish_archiving(bronze.ensure(), archive.ensure(), on_archived)
    flagged_df = checkpoint_rows(_flag_superseded(bronze.read(), cutoff))
    affected_loads_df = broadcast_if_small(
        flagged_df.filter("moves").select("load").distinct()
    )
    if not affected_loads_df.isEmpty():
        plan_dir = new_work_dir(bronze.spark)
        with folder_writer(
            lookup_join(flagged_df, affected_loads_df, ["load"], "left_semi"), "load"
        ) as writer:
            writer.parquet(plan_dir)
        bronze.folder.write_text(MOVE_MARKER, plan_dir)
        finish_archiving(bronze, archive, on_archived)
