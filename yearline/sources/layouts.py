"""Partition layouts that map table rows to directories.

A layout is defined by a non-null integer SQL expression. It depends only on key columns, so an
update never moves a row between partitions. Each layout has a unique `column` name, so accessing a
table with a different layout than it was written with fails.

Every task writes a file to each partition it has rows for. With many partitions, `gather` adds a
shuffle to avoid small files.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import Self

_SMALL_PARTITION_COUNT = 8
_INDICATOR_SLOTS = 64


@dataclass(frozen=True)
class RangeLayout:
    """Range partitioning with a fixed set of partitions, regardless of table size."""

    column: str
    keys: tuple[str, ...]
    expression: str
    gather: bool = False

    def as_stored(self, partitions: Collection[int]) -> tuple[Self, list[int]]:
        """Return this layout and the sorted stored partitions, all of which are active."""
        return self, sorted(partitions)


@dataclass(frozen=True)
class HashBucketLayout:
    """Hash partitioning that doubles the bucket count as the table grows to keep buckets small.

    A new table starts with `count` buckets, which must be a power of two. Bucket IDs start at
    `count`, so a stored table's bucket count can be inferred from its directory names.
    """

    column: str
    keys: tuple[str, ...]
    hash: str
    count: int = 1

    def __post_init__(self):
        if self.count < 1 or self.count.bit_count() != 1:
            raise ValueError(
                f"The number of buckets must be a power of two, not {self.count}"
            )

    @property
    def expression(self) -> str:
        """The SQL expression for a row's bucket ID."""
        return f"{self.count} + pmod({self.hash}, {self.count})"

    @property
    def gather(self) -> bool:
        """Whether to rebalance before writing to avoid small files across many buckets."""
        return self.count > _SMALL_PARTITION_COUNT

    def as_stored(self, partitions: Collection[int]) -> tuple[Self, list[int]]:
        """Infer the layout from the stored partitions and return it with its active bucket IDs."""
        num_buckets = 1 << (max(partitions, default=self.count).bit_length() - 1)
        return replace(self, count=num_buckets), sorted(
            bucket for bucket in partitions if bucket >= num_buckets
        )

    def at_least(self, min_buckets: int) -> Self:
        """Return a copy with the bucket count doubled until it is at least `min_buckets`."""
        return replace(self, count=1 << (max(min_buckets, self.count) - 1).bit_length())


Layout = RangeLayout | HashBucketLayout

# Null and out-of-range years go to the boundary partitions, which limits the partition count.
BY_YEAR = RangeLayout(
    "in_year", ("year",), "least(greatest(year, 1790), 2100)", gather=True
)
BY_DECADE = RangeLayout("decade", ("year",), f"{BY_YEAR.expression} div 10 * 10")

# A fetch covers one indicator for some countries over many years, so buckets split by indicator
# first and by country as the count grows. With 1,024 buckets, each indicator spans 16.
BY_SERIES = HashBucketLayout(
    "series_bucket",
    ("country_code", "indicator_code"),
    f"pmod(xxhash64(indicator_code), {_INDICATOR_SLOTS})"
    f" + {_INDICATOR_SLOTS} * pmod(xxhash64(country_code), {2**32})",
)


def build_hash_layout(*keys: str) -> HashBucketLayout:
    """Build a layout that hash-partitions on `keys`, so rows with equal keys share a bucket."""
    return HashBucketLayout(
        "_".join([*keys, "bucket"]), keys, f"xxhash64({', '.join(keys)})"
    )
