"""Read and write the landing zone, which holds raw JSON Lines files with no fixed schema.

Each run adds one directory, with a subdirectory per fetch. A ledger table alongside them records
the run in which each fetch landed.
"""

import uuid
from collections.abc import Collection
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from yearline.functions.json_text import (
    json_keys,
    parse_document,
    protect_numbers,
    restore_numbers_in_all_columns,
)
from yearline.functions.text import is_blank
from yearline.operators.joins import lookup_join
from yearline.schemas import STRING, build_schema
from yearline.session import folder_writer
from yearline.sources.folders import Folder
from yearline.sources.tables import AppendTable

# A large backlog is loaded in batches of this size to limit the work lost on failure.
BATCH_BYTES = 2**40

# Original field names go in column comments, the only metadata that every catalog preserves.
_ORIGINAL_NAME_PREFIX = "Landed as: "
_FETCH_FOLDER = "fetch"


def _fetch_folder_name(id_col: str) -> Column:
    """Return the batch ID as a directory name, hashing it unless it is safe on any file system."""
    is_safe = F.col(id_col).rlike(r"^[0-9a-z-]{1,64}\z")
    return F.when(is_safe, F.col(id_col)).otherwise(
        F.concat(F.lit("md5_"), F.md5(id_col))
    )


def _get_ledger_table(spark: SparkSession, landing_dir: str) -> AppendTable:
    return AppendTable(
        spark,
        f"{landing_dir}/_ledger/fetches",
        build_schema(batch_id=STRING, run=STRING),
    )


def filter_unlanded_rows(df: DataFrame, landing_dir: str) -> DataFrame:
    """Return rows whose `batch_id` has not landed yet, without listing or opening landed files."""
    ledger = _get_ledger_table(df.sparkSession, landing_dir)
    folder = Folder(df.sparkSession, landing_dir)
    if not ledger.exists():
        return df
    ledger_df = ledger.read().join(
        df.select("batch_id").distinct(), "batch_id", "left_semi"
    )
    # Runs are recorded before they are published, so ignore any that failed in between.
    unpublished_runs = [
        run
        for (run,) in ledger_df.select("run").distinct().collect()
        if not folder.has(run)
    ]
    landed_df = (
        ledger_df.filter(~F.col("run").isin(unpublished_runs))
        .select("batch_id")
        .distinct()
    )
    return lookup_join(df, landed_df, ["batch_id"], "left_anti")


def land_json_lines(
    lines_df: DataFrame, batches_df: DataFrame, landing_dir: str
) -> None:
    """Write `line` values partitioned by `batch_id`, and record `batches_df` in the ledger.

    A single rename publishes the whole run, regardless of the number of fetches.
    """
    folder = Folder(lines_df.sparkSession, landing_dir)
    staging_dir = folder.staging_name()
    run = f"run-{uuid.uuid4().hex}"
    output_df = lines_df.select(
        "line", _fetch_folder_name("batch_id").alias(_FETCH_FOLDER)
    )
    with folder_writer(output_df, _FETCH_FOLDER) as writer:
        # The staging directory has no readers, so tasks can safely commit their files directly.
        writer.option("mapreduce.fileoutputcommitter.algorithm.version", 2)
        writer.text(f"{folder.path}/{staging_dir}")
    ledger_df = batches_df.select("batch_id", F.lit(run).alias("run")).distinct()
    _get_ledger_table(lines_df.sparkSession, landing_dir).append(ledger_df, run)
    folder.publish(staging_dir, run)


def read_json_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all non-blank lines in the landing zone into a `line` column."""
    lines_df = spark.read.text(landing_dir, lineSep="\n", recursiveFileLookup=True)
    return lines_df.toDF("line").filter(~is_blank("line"))


def stream_json_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the same rows as `read_json_lines`, processing each file once per checkpoint."""
    # By default, Spark skips files over a week older than the newest, which can drop late arrivals.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=BATCH_BYTES
    )
    lines_df = reader.text(landing_dir, lineSep="\n", recursiveFileLookup=True)
    return lines_df.toDF("line").filter(~is_blank("line"))


def landed_name(column: StructField) -> str:
    """Return the column's original field name in the landed files."""
    comment = column.metadata.get("comment", "")
    return (
        comment.removeprefix(_ORIGINAL_NAME_PREFIX)
        if comment.startswith(_ORIGINAL_NAME_PREFIX)
        else column.name
    )


def add_string_fields(
    schema: StructType, names_df: DataFrame, reserved_names: Collection[str] = ()
) -> StructType:
    """Return `schema` with a string column added for each new field name in `names_df`.

    A name that collides case-insensitively with another column or with `reserved_names` gets a
    numeric suffix, such as `Unit_2`. Its original name is stored in the column comment.
    """
    field_names = {name for (name,) in names_df.collect()}
    fields = list(schema)
    used_names = {"", *(name.lower() for name in (*schema.names, *reserved_names))}
    for name in sorted(field_names - {landed_name(field) for field in schema}):
        candidates = (
            name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1)
        )
        column_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(column_name.lower())
        metadata = (
            {} if column_name == name else {"comment": _ORIGINAL_NAME_PREFIX + name}
        )
        fields.append(StructField(column_name, StringType(), metadata=metadata))
    return StructType(fields)


def evolve_schema(
    lines_df: DataFrame, schema: StructType, reserved_names: Collection[str] = ()
) -> StructType:
    """Return `schema` extended with any new top-level fields found in valid JSON lines."""
    line = F.col("line")
    # `json_object_keys` is fast but lenient, so use it only to prefilter lines for strict parsing.
    known_names = F.lit([landed_name(field) for field in schema]).cast("array<string>")
    candidates_df = lines_df.filter(
        F.size(F.array_except(F.json_object_keys(line), known_names)) > 0
    )
    names_df = candidates_df.select(F.explode(json_keys(line))).distinct()
    return add_string_fields(schema, names_df, reserved_names)


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into string columns, all null unless it is a single valid JSON object.

    Numbers keep their original text representation, including inside objects and arrays.
    """
    source_schema = StructType(
        [StructField(landed_name(field), StringType()) for field in schema]
    )
    record = parse_document(protect_numbers(F.col("line")), source_schema).cast(schema)
    return restore_numbers_in_all_columns(
        lines_df.select(F.inline(F.array(record)))
    ).to(schema)
