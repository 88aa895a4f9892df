"""Silver jobs that maintain one typed, current row per country, indicator and year."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearline.functions.numbers import parse_number
from yearline.functions.text import named
from yearline.history.countries import find_recoverable_rows
from yearline.operators.cleaning import (
    all_not_null,
    cast_to_schema,
    with_pushdown_barrier,
    split_by_quality,
    stringify_nullable,
    trim_strings,
)
from yearline.operators.conform import (
    conform_records,
    get_keyed_records,
    select_raw_fields,
    select_record_keys,
    find_rejected_fetches,
    get_missing_key_rows,
)
from yearline.operators.joins import broadcast_if_small, lookup_join, salted_lookup_join
from yearline.operators.latest import keep_latest, keep_latest_with_count
from yearline.operators.merge import upsert
from yearline.operators.skew import reduce_by_group
from yearline.schemas import (
    FETCHED_AT,
    KEY_COLUMNS,
    LOADED_AT,
    DEDUP_ORDER,
    SILVER_DEDUP_ORDER,
)
from yearline.session import cached, checkpoint_rows
from yearline.sources.tables import AppendTable, PartitionedTable
from yearline.streaming.runs import process_available_batches
from yearline.streaming.upserts import replay, upsert_table


def refine(
    bronze_df: DataFrame,
    silver: PartitionedTable,
    quarantine: AppendTable,
    checkpoint_dir: str,
    rejected_fetches: AppendTable | None = None,
) -> None:
    """Upsert unprocessed rows from a bronze stream into silver. Later batches take precedence.

    Rows with an incomplete key are quarantined, because every merge would insert them again. This
    also makes batch retries idempotent.

    Passing a `rejected_fetches` table enables strict type validation: a fetch with an unparseable
    date or value is recorded there, and none of its rows are merged or quarantined.
    """

    def merge_batch(batch_df: DataFrame, batch_name: str) -> None:
        if rejected_fetches is not None:
            rejected_df = broadcast_if_small(find_rejected_fetches(batch_df))
            rejected_fetches.append(rejected_df, batch_name)
            batch_df = lookup_join(batch_df, rejected_df, ["_batch_id"], "left_anti")
        with cached(conform_records(batch_df)) as conformed_df:
            quarantine.append(get_missing_key_rows(conformed_df), batch_name)
            upsert_table(
                conformed_df.filter(all_not_null(KEY_COLUMNS)),
                silver,
                KEY_COLUMNS,
                SILVER_DEDUP_ORDER,
            )

    silver.ensure().recover()
    quarantine.ensure()
    process_available_batches(select_raw_fields(bronze_df), checkpoint_dir, merge_batch)


def replay_keyed_records(
    bronze_df: DataFrame, silver: PartitionedTable, rejected_df: DataFrame | None = None
) -> None:
    """Upsert all bronze rows with a complete key as one batch. The rest are already quarantined.

    Fetches in `rejected_df`, which failed strict type validation, are excluded.
    """

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        if rejected_df is not None:
            rejected_ids_df = rejected_df.select("_batch_id").distinct()
            batch_df = lookup_join(
                batch_df, rejected_ids_df, ["_batch_id"], "left_anti"
            )
        return get_keyed_records(batch_df)

    replay(
        select_raw_fields(bronze_df),
        prepare_batch,
        silver,
        KEY_COLUMNS,
        SILVER_DEDUP_ORDER,
    )


def _read_cleaned(table: PartitionedTable) -> DataFrame:
    return cast_to_schema(trim_strings(table.recover().read()), table.schema())


def reclean_table(
    table: PartitionedTable,
    keys: Sequence[str] = KEY_COLUMNS,
    order: Sequence[str] = SILVER_DEDUP_ORDER,
) -> None:
    """Trim, cast and deduplicate a table's rows, then upsert them back into it.

    An upsert never deletes rows: duplicates of a key are all updated to the latest values, and a
    whitespace-padded key remains alongside its trimmed version. Use `compact` to remove them.
    """
    latest_df = reduce_by_group(
        _read_cleaned(table), keys, lambda df: keep_latest(df, keys, order)
    )
    table.overwrite(upsert(table.read(), latest_df, keys))


def refine_in_full(
    bronze_df: DataFrame, silver: PartitionedTable, quarantine: AppendTable
) -> None:
    """Re-clean silver, then upsert a bronze stream's full history into it as one batch.

    Unlike `refine`, this quarantines nothing: rows with an incomplete key are inserted into silver.
    """
    silver.ensure()
    quarantine.ensure()
    reclean_table(silver)
    replay(
        select_raw_fields(bronze_df),
        conform_records,
        silver,
        KEY_COLUMNS,
        SILVER_DEDUP_ORDER,
    )


def compact(silver: PartitionedTable) -> DataFrame:
    """Rewrite silver with one clean row per key, and return the rows with a `source_rows` count."""
    latest_df = checkpoint_rows(
        keep_latest_with_count(
            _read_cleaned(silver), KEY_COLUMNS, SILVER_DEDUP_ORDER, "source_rows"
        )
    )
    silver.overwrite(latest_df)
    return latest_df


def route_delivery(
    flagged_df: DataFrame,
    accepted: AppendTable,
    quarantine: AppendTable,
    delivery_name: str,
) -> None:
    """Append each quality-flagged row to `accepted` or `quarantine`. Idempotent per delivery."""
    valid_df, rejected_df = split_by_quality(flagged_df)
    accepted.append(valid_df, delivery_name)
    quarantine.append(rejected_df, delivery_name)


def merge_delivery(flagged_df: DataFrame, silver: PartitionedTable) -> None:
    """Upsert the valid rows of a quality-flagged delivery into silver, without further cleaning."""
    valid_df, _ = split_by_quality(flagged_df)
    upsert_table(valid_df, silver, KEY_COLUMNS, SILVER_DEDUP_ORDER)


def release_quarantined(quarantine: AppendTable, silver: PartitionedTable) -> DataFrame:
    """Upsert the quarantined rows whose country can be recovered, and return their keys.

    These are late-arriving rows, so they replace an existing row only if they are newer. They stay
    in quarantine as an audit trail, and releasing them again is a no-op.
    """
    recovered_df = find_recoverable_rows(
        quarantine.ensure().read(), silver.ensure().read()
    )
    return upsert_table(
        recovered_df, silver, KEY_COLUMNS, SILVER_DEDUP_ORDER, if_greater=DEDUP_ORDER
    ).select(*KEY_COLUMNS)


@dataclass(frozen=True)
class FeedField:
    """Maps a bronze column to a silver column of type 'string', 'int', 'bigint' or 'double'."""

    name: str
    bronze_column: str
    kind: str = "string"

    def typed(self) -> Column:
        """Return the bronze value unchanged for strings, or parsed as a number where possible."""
        raw_value = named(self.bronze_column)
        return (
            raw_value if self.kind == "string" else parse_number(raw_value, self.kind)
        )


def backfill_columns(
    bronze_df: DataFrame, silver: PartitionedTable, mappings: Sequence[FeedField]
) -> None:
    """Add columns to silver and backfill each with the latest non-null bronze value per key.

    This is idempotent and neither adds nor removes rows. Later merges do not update these columns,
    so rerun the backfill to bring them up to date.
    """
    column_names = [mapping.name for mapping in mappings]
    if conflicting_cols := set(column_names) & set(silver.declared_schema.names):
        raise ValueError(f"The merges own the columns {sorted(conflicting_cols)}")

    def get_latest_non_null(name: str) -> Column:
        versioned_value = F.struct(FETCHED_AT, LOADED_AT, named(name).alias("value"))
        return F.max(F.when(named(name).isNotNull(), versioned_value))["value"].alias(
            name
        )

    raw_df = stringify_nullable(
        bronze_df, [mapping.bronze_column for mapping in mappings]
    )
    typed_cols = (mapping.typed().alias(mapping.name) for mapping in mappings)
    keyed_df = with_pushdown_barrier(
        select_record_keys(raw_df, FETCHED_AT, LOADED_AT, *typed_cols)
    ).filter(all_not_null(KEY_COLUMNS))
    latest_df = keyed_df.groupBy(*KEY_COLUMNS).agg(
        *map(get_latest_non_null, column_names)
    )
    backfilled_df = salted_lookup_join(
        silver.ensure().recover().read().drop(*column_names),
        latest_df,
        KEY_COLUMNS,
        "left",
    )
    silver.widen(backfilled_df.schema)
    silver.overwrite(backfilled_df)
