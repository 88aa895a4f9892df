"""Pack tokenized documents into training sequences with an island-model genetic algorithm.

Pieces are hash-partitioned into islands of bounded size. Each epoch is one shuffle, in which every
island evolves its own population and migrates the well-filled bins of its best packing to the next
island in a ring. Pieces in underfilled sequences are then pooled and repacked. Only piece metadata
is shuffled, never the tokens.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearline.llm.arrays import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from yearline.llm.bpe import ENCODE_BYTES, encode_texts
from yearline.llm.corpus import deduplicate_by_id, rebatch_by_text_size
from yearline.llm.genetic import TARGET_FILL_RATIO, Island
from yearline.llm.vocabulary import Vocabulary
from yearline.session import checkpoint_rows

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
# `bins` holds a piece's bin in each of its island's packings, best first (best only for migrants).
_ISLAND_SCHEMA = (
    f"{_PIECE_SCHEMA}, island long, is_migrant boolean, bins array<int>, offset long"
)


@dataclass(frozen=True)
class SequenceConfig:
    """Tokenization settings. Documents end in `separator` and are split only if over `capacity`."""

    vocabulary: Vocabulary
    capacity: int = 2048
    separator: int = 0


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. `island_pieces` bounds the pieces a task holds at once."""

    island_pieces: int = 8192
    population: int = 4
    epochs: int = 3
    generations_per_epoch: int = 10
    seed: int = 0


def _split_batch(
    docs: pa.RecordBatch, sequence_config: SequenceConfig
) -> pa.RecordBatch:
    token_ids, offsets = flatten_lists(
        encode_texts(sequence_config.vocabulary, docs["text"])
    )
    token_ids = np.insert(token_ids, offsets[1:], sequence_config.separator).astype(
        "<i4", copy=False
    )
    doc_lengths = np.diff(offsets) + 1
    pieces_per_doc = -(-doc_lengths // sequence_config.capacity)
    doc_indices = parent_indices(lengths_to_offsets(pieces_per_doc))
    piece_indices = concat_ranges(0, pieces_per_doc)
    starts = piece_indices * sequence_config.capacity
    lengths = np.minimum(doc_lengths[doc_indices] - starts, sequence_config.capacity)
    piece_offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": lengths,
            "ids_crc32": np.fromiter(
                map(zlib.crc32, np.split(token_ids, piece_offsets[1:])[:-1]), np.int64
            ),
            "token_ids": list_array(token_ids, piece_offsets),
        }
    )


def split_into_pieces(
    docs: DataFrame, sequence_config: SequenceConfig, with_tokens: bool = True
) -> DataFrame:
    """Tokenize documents and split them into pieces that each fit in a sequence.

    Returns one row per piece with `doc_id`, `piece`, `start` (its offset in the document), `length`
    and `ids_crc32`, plus `token_ids` if `with_tokens` is set. The checksum is computed over the
    token ids as little-endian 32-bit integers.
    """
    columns = _PIECE_COLUMNS + ["token_ids"] * with_tokens

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, ENCODE_BYTES):
            yield _split_batch(batch, sequence_config).select(columns)

    texts = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    return texts.mapInArrow(
        split_batches, _PIECE_SCHEMA + ", token_ids array<int>" * with_tokens
    )


def _offsets_in_bins(
    packing: np.ndarray, lengths: np.ndarray, bin_loads: np.ndarray
) -> np.ndarray:
    order = np.argsort(packing, kind="stable")
    offsets = np.empty_like(lengths)
    offsets[order] = (
        lengths_to_offsets(lengths[order])[:-1]
        - lengths_to_offsets(bin_loads)[packing[order]]
    )
    return offsets


def _migrant_bin_patterns(migrants: pa.Table) -> list[list[int]]:
    """Return the piece lengths in each bin received from another island."""
    bins, _ = flatten_lists(migrants["bins"].combine_chunks())
    piece_lengths = pa.table({"bin": bins, "length": migrants["length"]})
    lengths_by_bin = piece_lengths.group_by("bin", use_threads=False).aggregate(
        [("length", "list")]
    )
    return lengths_by_bin.sort_by("bin")["length_list"].to_pylist()


def _build_island_table(
    pieces: pa.Table,
    island_id: int,
    is_migrant: bool,
    bins: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    island_columns = {
        "island": np.full(len(pieces), island_id),
        "is_migrant": np.full(len(pieces), is_migrant),
        "bins": list_array(
            bins.astype(np.int32).ravel(), np.arange(len(bins) + 1) * bins.shape[1]
        ),
        "offset": offsets,
    }
    return pa.table({name: pieces[name] for name in _PIECE_COLUMNS} | island_columns)


def _run_epoch(
    state: DataFrame,
    epoch: int,
    num_islands: int,
    capacity: int,
    evolution_config: EvolutionConfig,
) -> DataFrame:
    def evolve_island(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        is_migrant = group["is_migrant"].to_numpy()
        local_pieces = group.filter(~is_migrant)
        island_id = group["island"][0].as_py()
        if len(local_pieces) == 0:
            return local_pieces
        lengths = local_pieces["length"].to_numpy()
        island = Island(lengths, capacity, (evolution_config.seed, island_id, epoch))
        if epoch == 0:
            population = island.founders(evolution_config.population)
        else:
            bins, _ = flatten_lists(local_pieces["bins"].combine_chunks())
            population = list(bins.reshape(len(local_pieces), -1).T)
            population.append(
                island.welcome(
                    population[0], _migrant_bin_patterns(group.filter(is_migrant))
                )
            )
        population = island.evolve(
            population,
            evolution_config.generations_per_epoch,
            evolution_config.population,
        )

        elite = population[0]
        offsets = _offsets_in_bins(elite, lengths, island.fills(elite))
        local_rows = _build_island_table(
            local_pieces, island_id, False, np.stack(population, axis=1), offsets
        )
        should_migrate = island.well_filled(elite)[elite] & (
            epoch < evolution_config.epochs - 1
        )
        next_island_id = (island_id + 1) % num_islands
        migrant_rows = _build_island_table(
            local_pieces.filter(should_migrate),
            next_island_id,
            True,
            elite[should_migrate, None],
            offsets[should_migrate],
        )
        return pa.concat_tables([local_rows, migrant_rows])

    return state.groupBy("island").applyInArrow(evolve_island, _ISLAND_SCHEMA)


def _evolve_islands(
    pieces: DataFrame, capacity: int, evolution_config: EvolutionConfig
) -> tuple[DataFrame, int]:
    """Return the placements from each island's best packing, and the number of islands."""
    pieces = checkpoint_rows(pieces.select(*_PIECE_COLUMNS))
    num_islands = max(1, -(-pieces.count() // evolution_config.island_pieces))
    state = pieces.withColumns(
        {
            "island": F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_islands)),
            "is_migrant": F.lit(False),
            "bins": F.lit(None).cast("array<int>"),
            "offset": F.lit(None).cast("long"),
        }
    )
    for epoch in range(evolution_config.epochs):
        state = _run_epoch(state, epoch, num_islands, capacity, evolution_config)
    sequence_id = F.col("bins")[0].cast("long") * num_islands + F.col("island")
    return (
        state.select(*_PIECE_COLUMNS, sequence_id.alias("sequence_id"), "offset"),
        num_islands,
    )


def _count_sequences(placements: DataFrame) -> int:
    return placements.filter(F.col("offset") == 0).count()


def _pack_iteratively(
    pieces: DataFrame,
    capacity: int,
    evolution_config: EvolutionConfig,
    prev_num_islands: float,
) -> DataFrame:
    """Pack pieces, then repack underfilled sequences while the island count keeps halving."""
    placements, num_islands = _evolve_islands(pieces, capacity, evolution_config)
    if num_islands == 1 or num_islands > prev_num_islands / 2:
        return placements
    sequence_length = F.sum("length").over(Window.partitionBy("sequence_id"))
    placements = checkpoint_rows(
        placements.withColumn(
            "settled", sequence_length >= TARGET_FILL_RATIO * capacity
        )
    )
    underfilled = placements.filter("NOT settled")
    repacked = checkpoint_rows(
        _pack_iteratively(underfilled, capacity, evolution_config, num_islands)
    )
    if _count_sequences(repacked) >= _count_sequences(underfilled):
        return placements.drop("settled")
    even_id = 2 * F.col("sequence_id")
    well_filled = (
        placements.filter("settled").drop("settled").withColumn("sequence_id", even_id)
    )
    return well_filled.union(repacked.withColumn("sequence_id", even_id + 1))


def place_pieces(
    pieces: DataFrame,
    capacity: int,
    evolution_config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each row from `split_into_pieces` a `sequence_id` and an `offset` in that sequence.

    Even an optimally packed island wastes half a sequence on average, so pieces from underfilled
    sequences are pooled and repacked. The repacking is used only if it needs fewer sequences.
    """
    return _pack_iteratively(pieces, capacity, evolution_config, math.inf)


def pack_documents(
    docs: DataFrame,
    sequence_config: SequenceConfig,
    evolution_config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Return a placement for every document piece, aiming to minimize the number of sequences.

    Pieces in a sequence are contiguous from offset 0. A null or empty text yields one piece
    containing only the separator, and texts are never truncated. Null and duplicate ids are handled
    by `deduplicate_by_id`; other columns are ignored. Ties are broken by id and by the seed, so the
    result does not depend on input partitioning.
    """
    pieces = split_into_pieces(docs, sequence_config, with_tokens=False)
    return place_pieces(pieces, sequence_config.capacity, evolution_config)


def assemble_sequences(
    docs: DataFrame, sequence_config: SequenceConfig, placements: DataFrame
) -> DataFrame:
    """Return each `sequence_id` with its `token_ids` and its pieces' `doc_ids` and `offsets`."""
    piece_positions = placements.select("doc_id", "piece", "sequence_id", "offset")
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        split_into_pieces(docs, sequence_config)
        .join(piece_positions, ["doc_id", "piece"])
        .groupBy("sequence_id")
        .agg(
            F.flatten(sorted_pieces["token_ids"]).alias("token_ids"),
            sorted_pieces["doc_id"].alias("doc_ids"),
            sorted_pieces["offset"].alias("offsets"),
        )
    )
