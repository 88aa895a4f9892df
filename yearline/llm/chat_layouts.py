"""Normalize chat records in various layouts to a common list of turns, by schema fingerprint.

A record's fingerprint is a hash of its nested field paths, such as `messages[].role`. It selects a
declarative layout that maps fields to turns. A fingerprint can be pinned to a layout; otherwise the
layout is detected on first use and cached. Supporting a new dataset format only takes a new layout
entry. `profile_layouts` reports unmatched fingerprints and unmapped fields.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import cycle

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearline.functions.numbers import floor_divide
from yearline.llm.corpus import batched_arrow_udf, expand_struct

TURNS_PER_SEGMENT = 256

TURNS_SCHEMA = "array<struct<role: string, text: string>>"
TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))

_CONVERTED_SCHEMA = f"fingerprint string, layout string, turns {TURNS_SCHEMA}"
_CONVERTED_TYPE = pa.struct(
    {"fingerprint": pa.string(), "layout": pa.string(), "turns": TURNS_TYPE}
)


def field_paths(node: object, prefix: str = "") -> set[str]:
    """Return the paths of all non-null leaf values. Lists append `[]` regardless of length."""
    if isinstance(node, dict):
        children = (
            (f"{prefix}.{key}" if prefix else key, value) for key, value in node.items()
        )
    elif isinstance(node, list):
        children = ((f"{prefix}[]", item) for item in node)
    else:
        return set() if node is None else {prefix}
    return set().union(*(field_paths(child, path) for path, child in children))


def schema_fingerprint(paths: set[str]) -> str:
    """Hash a record's field paths, independent of field order."""
    return xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())


def _values_at_path(node: object, path: str) -> list:
    """Return all non-null values at a path, in order."""
    nodes = [node]
    for key in path.replace("[]", ".[]").split("."):
        if key == "[]":
            nodes = [
                item for parent in nodes if isinstance(parent, list) for item in parent
            ]
        else:
            nodes = [parent.get(key) for parent in nodes if isinstance(parent, dict)]
    return [value for value in nodes if value is not None]


def _join_scalars(values: Iterable[object], separator: str = "") -> str:
    """Join non-empty scalar values into a string, replacing unpaired surrogates with `?`."""
    parts = (
        value
        for value in values
        if isinstance(value, str | bool | float) and value != ""
    )
    joined = separator.join(
        part if isinstance(part, str) else json.dumps(part) for part in parts
    )
    return joined.encode(errors="replace").decode()


def _extract_text(node: object, paths: Sequence[str], separator: str = "") -> str:
    return _join_scalars(
        (value for path in paths for value in _values_at_path(node, path)), separator
    )


@dataclass(frozen=True)
class Turn:
    """Maps fields to a single turn, joining their values with a blank line."""

    role: str
    paths: tuple[str, ...]

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        """Yield the turn if any of its fields are present in the record."""
        if any(_values_at_path(record, path) for path in self.paths):
            yield self.role, _extract_text(record, self.paths, "\n\n")


@dataclass(frozen=True)
class Messages:
    """Maps each object in a list to a turn, renaming any roles listed in `aliases`."""

    path: str
    role: str
    text: tuple[str, ...]
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        """The field paths that are read."""
        return tuple(f"{self.path}.{subpath}" for subpath in (self.role, *self.text))

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        """Yield turns in order, using an empty string for a missing role or text."""
        for message in _values_at_path(record, self.path):
            role = _extract_text(message, [self.role])
            yield self.aliases.get(role, role), _extract_text(message, self.text)


@dataclass(frozen=True)
class Exchanges:
    """Maps lists of plain strings to turns, cycling through `roles` within each list."""

    path: str
    roles: tuple[str, ...] = ("user", "assistant")

    @property
    def paths(self) -> tuple[str, ...]:
        """The field paths that are read."""
        return (f"{self.path}[]",)

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        """Yield turns in order. Null texts become empty strings to keep later roles aligned."""
        for exchange in _values_at_path(record, self.path):
            if isinstance(exchange, list):
                yield from zip(
                    cycle(self.roles), (_join_scalars([text]) for text in exchange)
                )


@dataclass(frozen=True)
class Layout:
    """A field-to-turn mapping for records that contain any of the field paths in `signs`."""

    name: str
    signs: tuple[str, ...]
    parts: tuple[Turn | Messages | Exchanges, ...]


_SYSTEM_TURN = Turn("system", ("system", "system[].text"))
_HISTORY = Exchanges("history[]")
_CONTENT_PATHS = ("content", "content[].text")

# Common layouts in priority order. The first match is used.
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role", "messages[].content", "messages[].content[].text"),
        (_SYSTEM_TURN, Messages("messages[]", "role", _CONTENT_PATHS)),
    ),
    Layout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (
            _SYSTEM_TURN,
            Messages(
                "conversations[]",
                "from",
                ("value",),
                {"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    Layout(
        "parts",
        ("contents[].role", "contents[].parts[].text"),
        (
            Turn("system", ("system_instruction.parts[].text",)),
            Messages("contents[]", "role", ("parts[].text",), {"model": "assistant"}),
        ),
    ),
    Layout(
        "instruction",
        ("instruction",),
        (
            _SYSTEM_TURN,
            _HISTORY,
            Turn("user", ("instruction", "input", "context")),
            Turn("assistant", ("output", "response")),
        ),
    ),
    Layout(
        "prompt",
        ("prompt",),
        (
            _SYSTEM_TURN,
            _HISTORY,
            Turn("user", ("prompt",)),
            Turn("assistant", ("completion", "response")),
        ),
    ),
    Layout(
        "prompt messages",
        ("prompt[].role",),
        (
            _SYSTEM_TURN,
            Messages("prompt[]", "role", _CONTENT_PATHS),
            Messages("completion[]", "role", _CONTENT_PATHS),
        ),
    ),
)


def _convert_records(
    layouts: Sequence[Layout], pinned: dict[str, Layout], records: pa.Array
) -> pa.Array:
    layout_cache: dict[str, Layout | None] = dict(pinned)

    def convert_record(text: str | None) -> dict:
        try:
            # Parse numbers as strings to preserve their original formatting.
            record = json.loads(text or "", parse_int=str, parse_float=str)
            paths = field_paths(record)
        except (ValueError, RecursionError):
            return {}
        fingerprint = schema_fingerprint(paths)
        if fingerprint not in layout_cache:
            matches = (
                layout for layout in layouts if not paths.isdisjoint(layout.signs)
            )
            layout_cache[fingerprint] = next(matches, None)
        if (layout := layout_cache[fingerprint]) is None:
            return {"fingerprint": fingerprint}
        turns = [turn for part in layout.parts for turn in part.read(record)]
        return {"fingerprint": fingerprint, "layout": layout.name, "turns": turns}

    return pa.array(map(convert_record, records.to_pylist()), _CONVERTED_TYPE)


def normalize_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    pinned: Mapping[str, Layout] | None = None,
) -> DataFrame:
    """Parse the JSON in `record` and add `fingerprint`, `layout` and `turns` columns.

    A record with no matching layout gets a fingerprint and null turns; a null or malformed record
    gets nulls in all three columns. Rows are never dropped or truncated, and duplicate rows give
    identical results. Other columns are preserved unless they share a name with a new column.
    """
    convert_udf = batched_arrow_udf(
        partial(_convert_records, layouts, dict(pinned or {})), _CONVERTED_SCHEMA
    )
    return expand_struct(records, convert_udf(F.col("record").cast("string")))


def segment_index(turns_per_segment: int = TURNS_PER_SEGMENT) -> Column:
    """Return a row's segment index within its conversation. A null `turn` sorts first."""
    return floor_divide(F.col("turn"), turns_per_segment).alias("segment")


def turns_from_rows(
    df: DataFrame, turns_per_segment: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into a `turns` array per `segment`.

    A segment is a range of turn numbers, which spreads very long conversations across tasks.
    Concatenating the formatted segments gives the formatted conversation. Null roles and texts
    become empty strings. Rows with duplicate turn numbers are all kept, ordered by role and text.
    Other columns are ignored.
    """
    filled_cols = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", F.struct(*filled_cols).alias("said")))
    )
    segments = df.groupBy("conv_id", segment_index(turns_per_segment))
    return segments.agg(sorted_turns["said"].alias("turns"))


def _find_unread_paths(
    layouts: Sequence[Layout], records: pa.Array, names: pa.Array
) -> pa.Array:
    mapped_paths = {
        layout.name: {path for part in layout.parts for path in part.paths}
        for layout in layouts
    }

    def find_unread(record: str | None, name: str | None) -> list[str] | None:
        if name not in mapped_paths:
            return None
        return sorted(
            field_paths(json.loads(record, parse_int=str)) - mapped_paths[name]
        )

    unread_paths = map(find_unread, records.to_pylist(), names.to_pylist())
    sanitized_paths = (
        paths and [_join_scalars([path]) for path in paths] for paths in unread_paths
    )
    return pa.array(sanitized_paths, pa.list_(pa.string()))


def profile_layouts(
    normalized_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Summarize `normalize_turns` output with a layout, row count and example per fingerprint.

    `unread_paths` lists the fields that the layout does not map to turns, such as IDs or tool
    calls. It is null unless the fingerprint's layout is in `layouts`.
    """
    shortest_record = F.min(F.struct(F.length("record"), "record"))["record"]
    profile_df = normalized_df.groupBy("fingerprint", "layout").agg(
        F.count("*").alias("records"), shortest_record.cast("string").alias("example")
    )
    unread_paths_udf = batched_arrow_udf(
        partial(_find_unread_paths, layouts), "array<string>"
    )
    return profile_df.withColumn("unread_paths", unread_paths_udf("example", "layout"))
