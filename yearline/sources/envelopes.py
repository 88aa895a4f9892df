"""Validate and unpack feed responses, whose body is `[metadata, [record, ...]]`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from yearline.functions.json_text import (
    json_field,
    parse_document,
    protect_numbers,
    restore_numbers,
)
from yearline.functions.numbers import parse_number
from yearline.operators.ranges import explode_range
from yearline.operators.summaries import row_count

OK = "ok"
FIRST_ERROR_STATUS = 400

_STRING_ARRAY = ArrayType(StringType())


def _parse_metadata_count(metadata: Column, field_name: str) -> Column:
    return parse_number(json_field(metadata, field_name), "bigint")


def _parse_envelopes(responses_df: DataFrame) -> DataFrame:
    """Replace `body` with `total`, `pages` and `records` (a JSON string); all null if malformed."""
    body, parts = F.col("body"), F.col("_parts")
    # Elements are parsed as strings, so check the brackets to tell objects and arrays from strings.
    has_brackets = body.rlike(r"^\s*\[\s*\{") & body.rlike(r"\]\s*\]\s*\z")
    is_valid = (F.size(parts) == 2) & has_brackets
    parsed_df = responses_df.withColumn(
        "_parts", parse_document(body, _STRING_ARRAY)
    ).withColumn("_parts", F.when(is_valid, parts))
    metadata = F.get(parts, 0)
    return parsed_df.withColumns(
        {
            "total": _parse_metadata_count(metadata, "total"),
            "pages": _parse_metadata_count(metadata, "pages"),
            "records": F.get(parts, 1),
        }
    ).drop("body", "_parts")


def classify_responses(responses_df: DataFrame) -> DataFrame:
    """Replace each body with an `outcome`: 'timeout', 'http_error', 'bad_body' or 'ok'.

    Successful responses also get `total` and `pages` from their metadata, and a `record_count`.
    """
    status = F.col("http_status")
    masked_df = responses_df.withColumn(
        "body", F.when(status < FIRST_ERROR_STATUS, F.col("body"))
    )
    outcome = (
        F.when(status.isNull(), "timeout")
        .when(status >= FIRST_ERROR_STATUS, "http_error")
        .when(F.col("records").isNull(), "bad_body")
        .otherwise(OK)
    )
    result_cols = {
        "outcome": outcome,
        "record_count": F.json_array_length("records").cast("long"),
    }
    return _parse_envelopes(masked_df).withColumns(result_cols).drop("records")


def get_final_page_responses(responses_df: DataFrame) -> DataFrame:
    """Return the final response and the number of `attempts` for each page of each fetch.

    The final response is the latest successful one, or the latest overall if none succeeded. Bodies
    are classified before aggregation, so they are never shuffled. Supports batch and streaming.
    """
    detail_cols = ["response_id", "outcome", "total", "pages", "record_count"]
    sort_key = F.struct((F.col("outcome") == OK).alias("good"), *detail_cols)
    return (
        classify_responses(responses_df)
        .groupBy("batch_id", "page")
        .agg(F.count("*").alias("attempts"), F.max(sort_key).alias("answer"))
        .select(
            "batch_id", "page", "attempts", *(f"answer.{name}" for name in detail_cols)
        )
    )


def failed_fetches(final_responses_df: DataFrame) -> DataFrame:
    """Return fetches where a requested page never succeeded, with the first failed page of each."""
    return (
        final_responses_df.filter(F.col("outcome") != OK)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("failed_pages"),
            F.min("page").alias("first_failed_page"),
            F.min_by("outcome", "page").alias("first_failure"),
        )
    )


def _find_missing_pages(
    final_responses_df: DataFrame, expected_counts_df: DataFrame
) -> DataFrame:
    expected_pages_df = explode_range(
        expected_counts_df, F.lit(1), F.col("announced_pages"), "page"
    )
    pages_df = final_responses_df.select(
        "batch_id", "page", (F.col("outcome") == OK).alias("good")
    ).union(expected_pages_df.select("batch_id", "page", F.lit(False)))
    page_list = F.array_join(
        F.sort_array(F.collect_list("page")).cast("array<string>"), ","
    )
    return (
        pages_df.groupBy("batch_id", "page")
        .agg(F.max("good").alias("good"))
        .filter("NOT good")
        .groupBy("batch_id")
        .agg(page_list.alias("missing_pages"))
    )


def reconcile_totals(final_responses_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Report each fetch's expected page and record counts, `bronze_rows` and `missing_pages`.

    The `outcome` is the first match among 'failed', 'unannounced' (an expected count is null),
    'short' (missing pages or records), 'surplus' (more rows than expected) and 'whole' (complete).
    """
    expected_counts_df = final_responses_df.groupBy("batch_id").agg(
        F.max("pages").alias("announced_pages"),
        F.max("total").alias("announced_records"),
        F.max(F.col("outcome") != OK).alias("failed"),
    )
    actual_counts_df = row_count(
        bronze_df.select(F.col("_batch_id").alias("batch_id")), ["batch_id"]
    )
    actual_count = F.coalesce("row_count", F.lit(0))
    expected_count = F.col("announced_records")
    outcome = (
        F.when(F.col("failed"), "failed")
        .when(
            F.col("announced_pages").isNull() | expected_count.isNull(), "unannounced"
        )
        .when(
            F.col("missing_pages").isNotNull() | (actual_count < expected_count),
            "short",
        )
        .when(actual_count > expected_count, "surplus")
        .otherwise("whole")
    )
    return (
        expected_counts_df.join(actual_counts_df, "batch_id", "left")
        .join(
            _find_missing_pages(final_responses_df, expected_counts_df),
            "batch_id",
            "left",
        )
        .select(
            "batch_id",
            "announced_pages",
            expected_count,
            actual_count.alias("bronze_rows"),
            F.coalesce("missing_pages", F.lit("")).alias("missing_pages"),
            outcome.alias("outcome"),
        )
    )


def extract_protected_records(responses_df: DataFrame) -> DataFrame:
    """Explode records like `unpack_envelope`, but leave numbers protected for further parsing."""
    malformed_error = F.raise_error(
        F.lit("A response body is not of the form [metadata, [records]]")
    )
    records = F.coalesce(F.from_json("records", _STRING_ARRAY), malformed_error)
    parsed_df = _parse_envelopes(
        responses_df.withColumn("body", protect_numbers(F.col("body")))
    )
    return parsed_df.withColumn("record", F.explode(records)).drop("records")


def unpack_envelope(responses_df: DataFrame) -> DataFrame:
    """Explode responses into one row per JSON `record`, with its envelope's `total` and `pages`.

    Numbers keep their original formatting. A body without a record array fails the job instead of
    being treated as an empty page.
    """
    return extract_protected_records(responses_df).withColumn(
        "record", restore_numbers("record")
    )
