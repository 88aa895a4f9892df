"""Audits of archived landing file lines, each with its `file_name`, `line_no` and `landed_at`."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearline.functions.json_text import is_json_object, member_kinds, json_keys
from yearline.functions.text import is_blank
from yearline.operators import ordered
from yearline.operators.joins import lookup_join
from yearline.session import checkpoint_rows

_FINGERPRINT_WORDS = 3


def profile_json_fields(
    lines_df: DataFrame, known_fields: Collection[str]
) -> DataFrame:
    """Profile each top-level field of the valid JSON lines: frequency, first arrival and types.

    A key duplicated within a line is counted once, using its last value.
    """
    line = F.col("line")
    # There are few distinct schemas, so aggregate lines by schema before exploding into fields.
    schema_columns = [json_keys(line).alias("names"), member_kinds(line).alias("kinds")]
    schemas_df = lines_df.groupBy(schema_columns).agg(
        F.count("*").alias("lines"), F.min("landed_at").alias("landed_at")
    )
    index, field = F.col("index"), F.col("field")
    has_later_duplicate = F.array_contains(
        F.slice("names", index + 2, F.size("names")), field
    )
    json_type = F.get("kinds", index)
    return (
        schemas_df.select("*", F.posexplode("names").alias("index", "field"))
        .filter(~has_later_duplicate)
        .groupBy("field")
        .agg(
            F.sum("lines").alias("lines_present"),
            F.sum(F.when(json_type.isNotNull(), F.col("lines")).otherwise(0)).alias(
                "lines_filled"
            ),
            F.min("landed_at").alias("first_landed_at"),
            F.array_join(F.sort_array(F.collect_set(json_type)), ",").alias(
                "json_types"
            ),
        )
        .withColumn("is_new", ~field.isin(*known_fields))
    )


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Count each file's blank, malformed and duplicate lines, and link copies to their original.

    Lines are reduced to their SHA-256 digest before any shuffle. A file's fingerprint XORs the
    hashes of its (position, digest) pairs. XOR is order-independent, so no file has to be collected
    in a single task.
    """
    line = F.col("line")
    hashed_df = lines_df.select(
        "file_name",
        "line_no",
        "landed_at",
        F.unhex(F.sha2(line, 256)).alias("digest"),
        is_blank(line).alias("blank"),
        is_json_object(line).alias("sound"),
    )
    window_functions = {"place": ordered.position()}
    numbered_df = ordered.apply_window_functions(
        hashed_df, ["file_name"], ["line_no"], window_functions
    )
    hash_columns = [f"word_{seed}" for seed in range(_FINGERPRINT_WORDS)]
    distinct_lines_df = numbered_df.groupBy(
        "file_name", "digest", "blank", "sound"
    ).agg(
        F.count("*").alias("copies"),
        F.min("landed_at").alias("landed_at"),
        *(
            F.bit_xor(F.xxhash64(F.lit(name), "place", "digest")).alias(name)
            for name in hash_columns
        ),
    )
    is_blank_line = F.col("blank")
    occurrences = F.col("copies")
    files_df = checkpoint_rows(
        distinct_lines_df.groupBy("file_name").agg(
            F.min("landed_at").alias("landed_at"),
            F.sum(occurrences).alias("line_count"),
            F.sum(F.when(is_blank_line, occurrences).otherwise(0)).alias("blank_lines"),
            F.sum(
                F.when(is_blank_line | F.col("sound"), 0).otherwise(occurrences)
            ).alias("malformed_lines"),
            F.sum(F.when(is_blank_line, 0).otherwise(occurrences - 1)).alias(
                "repeated_lines"
            ),
            F.array(*(F.bit_xor(name) for name in hash_columns)).alias("fingerprint"),
        )
    )
    originals_df = files_df.groupBy("fingerprint").agg(
        F.min_by("file_name", F.struct("landed_at", "file_name")).alias("copy_of")
    )
    matched_df = lookup_join(files_df, originals_df, ["fingerprint"]).drop(
        "fingerprint"
    )
    return matched_df.withColumn("copy_of", F.nullif("copy_of", "file_name"))
