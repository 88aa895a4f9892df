"""Read a paginated JSON feed: fetch page 1 to get the page count, then the remaining pages."""

import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearline import schemas
from yearline.operators.lineage import current_fetch_time
from yearline.operators.ranges import explode_range
from yearline.session import checkpoint_rows, register_pickle_by_value
from yearline.sources.envelopes import classify_responses, get_final_page_responses

register_pickle_by_value(__name__)

_MAX_PAGE_NUMBER = 2**31 - 1


def http_get(url: str, timeout: float) -> str:
    """Return the response body for a URL. Raises on an HTTP error status or a timeout."""
    with urllib.request.urlopen(url, timeout=timeout) as response:
        return response.read().decode("utf-8-sig")


@dataclass(frozen=True)
class Feed:
    """A remote feed's endpoint and request settings.

    `url_template` may use `{indicator}`, `{page}` and `{per_page}`. `connections` limits the number
    of concurrent requests. `get` can be overridden, for example to add authentication.
    """

    url_template: str
    per_page: int = 1000
    timeout: float = 30
    connections: int = 8
    get: Callable[[str, float], str] = http_get

    def page(self, indicator: str, page: int) -> str:
        """Request one page of one indicator."""
        url = self.url_template.format(
            indicator=urllib.parse.quote(indicator, safe=""),
            page=page,
            per_page=self.per_page,
        )
        return self.get(url, self.timeout)


def _explode_remaining_pages(first_pages_df: DataFrame) -> DataFrame:
    """Explode the `pages` count into one row for each `page` after the first."""
    last_page = F.least("pages", F.lit(_MAX_PAGE_NUMBER))
    remaining_pages_df = explode_range(
        first_pages_df.where(F.col("pages") > 1), F.lit(2), last_page, "page"
    )
    return remaining_pages_df.withColumn("page", F.col("page").cast("int")).drop(
        "pages"
    )


def _fetch_pages(requests_df: DataFrame, feed: Feed) -> DataFrame:
    """Fetch pages on the executors and checkpoint the responses to avoid refetching downstream."""

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for indicator, page in batch.itertuples(index=False):
                yield pd.DataFrame([(indicator, page, feed.page(indicator, page))])

    repartitioned_df = requests_df.select("indicator_code", "page").repartition(
        feed.connections, "indicator_code", "page"
    )
    responses_df = repartitioned_df.mapInPandas(
        fetch_partition, "indicator_code string, page int, body string"
    )
    return checkpoint_rows(responses_df).withColumn("http_status", F.lit(200))


def read_pages(indicators_df: DataFrame, feed: Feed) -> DataFrame:
    """Fetch all pages of every `indicator_code`, returning one row per response.

    Each indicator is a separate fetch with a new `batch_id`. An HTTP error or a timeout fails the
    task, and fails the job once Spark's task retries are exhausted.
    """
    run_id = str(uuid.uuid4())
    fetched_at = current_fetch_time()
    indicator_codes_df = indicators_df.select("indicator_code").dropna().distinct()
    first_pages_df = _fetch_pages(indicator_codes_df.withColumn("page", F.lit(1)), feed)
    page_counts_df = classify_responses(first_pages_df).select(
        "indicator_code", "pages"
    )
    remaining_pages_df = _fetch_pages(_explode_remaining_pages(page_counts_df), feed)
    metadata_cols = {
        "response_id": F.col("page").cast("long"),
        "batch_id": F.md5(F.concat(F.lit(run_id), "indicator_code")),
        "fetched_at": F.lit(fetched_at),
    }
    return (
        first_pages_df.unionByName(remaining_pages_df)
        .withColumns(metadata_cols)
        .select(schemas.RESPONSES_SCHEMA.names)
    )


def read_recorded_pages(responses_df: DataFrame) -> DataFrame:
    """Apply the pagination logic of `read_pages` to recorded responses.

    Returns the outcome of each page that would be requested, or 'missing' if none was recorded.
    """
    final_responses_df = checkpoint_rows(get_final_page_responses(responses_df))
    first_pages_df = (
        final_responses_df.select("batch_id").distinct().withColumn("page", F.lit(1))
    )
    page_counts_df = final_responses_df.where(F.col("page") == 1).select(
        "batch_id", "pages"
    )
    return (
        first_pages_df.unionByName(_explode_remaining_pages(page_counts_df))
        .join(final_responses_df, ["batch_id", "page"], "left")
        .fillna({"outcome": "missing", "attempts": 0})
        .select(
            "batch_id", "page", "outcome", "attempts", "total", "pages", "record_count"
        )
    )
