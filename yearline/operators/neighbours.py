"""k-nearest-neighbour search using a Voronoi-partitioned join.

Pivots sampled from the data partition the space into cells with similar point counts. Each query
searches its own cell first to bound the distance to its neighbours, then probes the cells within
that radius. See Lu et al., "Efficient Processing of k Nearest Neighbor Joins using
MapReduce" (2012).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearline.functions.numbers import snap_to_zero
from yearline.operators.joins import salted_lookup_join
from yearline.session import checkpoint_rows, register_pickle_by_value

register_pickle_by_value(__name__)

CELL_SIZE = 1_000
SAME_POINT_TOLERANCE = 1e-6

_SITE_DIGITS = 9
_ROUNDING_TOLERANCE = 1e-12
_UNBOUNDED = 1e100
_DISTANCES_PER_BLOCK = 100_000


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _squared_distances(
    sites: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield blocks of the squared distance matrix, each with the slice of `sites` it covers."""
    left = np.column_stack([-2 * sites, (sites**2).sum(axis=1), np.ones(len(sites))])
    right = np.vstack([targets.T, np.ones(len(targets)), (targets**2).sum(axis=1)])
    block_size = max(1, _DISTANCES_PER_BLOCK // len(targets))
    for start in range(0, len(sites), block_size):
        block = slice(start, start + block_size)
        yield block, left[block] @ right


def _nth_smallest(sq_dists: np.ndarray, n: int) -> np.ndarray:
    if sq_dists.shape[1] < n:
        return np.full(len(sq_dists), _UNBOUNDED)
    return np.partition(sq_dists, n - 1, axis=1)[:, n - 1].clip(0) + _ROUNDING_TOLERANCE


def _sample_pivots(sites: DataFrame, cell_size: int) -> Broadcast:
    """Sample up to 3 * sqrt(n) pivots, so cell assignment costs no more than searching cells."""
    num_sites = sites.count()
    target_cells = max(num_sites / cell_size, math.sqrt(num_sites) / 8)
    num_cells = math.ceil(min(target_cells, 3 * math.sqrt(num_sites)))
    pivots = [site for (site,) in sites.orderBy(F.xxhash64("site")).take(num_cells)]
    return sites.sparkSession.sparkContext.broadcast(np.array(pivots))


def _assign_cells(members: DataFrame, pivots: Broadcast) -> DataFrame:
    @F.arrow_udf("long")
    def nearest_pivot(sites: pa.Array) -> pa.Array:
        blocks = _squared_distances(_to_matrix(sites), pivots.value)
        return pa.array(
            np.concatenate([sq_dists.argmin(axis=1) for _, sq_dists in blocks])
        )

    return members.withColumn("cell", nearest_pivot("site"))


def _plan_probes(
    members: DataFrame, pivots: Broadcast, k: int, effort: float
) -> DataFrame:
    """Return the cells to probe for each site, with its squared search radius in `reach`."""

    def plan_cell_probes(cell: pa.Table) -> pa.Table:
        cell_id = cell["cell"][0].as_py()
        queries = cell.filter(pc.equal(cell["place"], 1))
        sites = _to_matrix(queries["site"])
        local_blocks = _squared_distances(sites, _to_matrix(cell["site"]))
        sq_radii = np.concatenate(
            [_nth_smallest(sq_dists, k) for _, sq_dists in local_blocks]
        )
        pivot_dists = np.linalg.norm(pivots.value - pivots.value[cell_id], axis=1)
        probes = []
        for block, sq_dists in _squared_distances(sites, pivots.value):
            # Any other cell lies entirely beyond the hyperplane bisecting the two pivots.
            radius = effort * np.sqrt(sq_radii[block, None])
            in_radius = (
                sq_dists - sq_dists[:, [cell_id]]
                <= 2 * radius * pivot_dists + _ROUNDING_TOLERANCE
            )
            probes.append(np.argwhere(in_radius) + [block.start, 0])
        query_idx, probe_cells = np.concatenate(probes).T
        query_columns = queries.select(["id", "site"]).take(query_idx).columns
        return pa.table(
            [*query_columns, sq_radii[query_idx], probe_cells],
            ["seeker", "site", "reach", "visited"],
        )

    schema = "seeker string, site array<double>, reach double, visited long"
    return members.groupBy("cell").applyInArrow(plan_cell_probes, schema)


def _search_cells(probes: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Return the candidate nearest neighbours of each query site from the cells it probes."""

    def search_cell(queries: pa.Table, cell: pa.Table) -> pa.Table:
        if not len(queries) or not len(cell):
            return pa.table({})
        sites = _to_matrix(queries["site"])
        vectors = _to_matrix(cell["site"])
        sq_radii, pairs = queries["reach"].to_numpy(), []
        for block, sq_dists in _squared_distances(sites, vectors):
            (matched_idx,) = np.nonzero(sq_dists.min(axis=1) <= sq_radii[block])
            threshold = np.minimum(
                sq_radii[block][matched_idx], _nth_smallest(sq_dists[matched_idx], k)
            )
            row_idx, member_idx = np.nonzero(
                sq_dists[matched_idx] <= threshold[:, None]
            )
            pairs.append([block.start + matched_idx[row_idx], member_idx])
        query_idx, member_idx = np.concatenate(pairs, axis=1)
        query_columns = queries.select(["seeker", "site"]).take(query_idx).columns
        candidate_columns = cell.select(["id", "vector"]).take(member_idx).columns
        distance = np.linalg.norm(sites[query_idx] - vectors[member_idx], axis=1)
        return pa.table(
            [*query_columns, *candidate_columns, distance],
            ["seeker", "site", "id", "vector", "apart"],
        )

    schema = "seeker string, site array<double>, id string, vector array<double>, apart double"
    return (
        probes.groupBy("visited")
        .cogroup(members.groupBy("cell"))
        .applyInArrow(search_cell, schema)
    )


def _euclidean_distance(left: Column | str, right: Column | str) -> Column:
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _first_n_per_group(
    df: DataFrame, group_key: str, order: list[str], n: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(group_key).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def nearest_neighbours(
    points: DataFrame, k: int, effort: float = 1, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find the `k` nearest neighbours of each point, given as a string `id` and a `vector`.

    Returns `id`, `rank`, `neighbour` and `distance`. An `effort` of 1 gives exact results; lower
    values probe only the cells within that fraction of the search radius. In ten dimensions, 0.5
    achieves 99% recall at a fraction of the cost.

    Duplicate points share one *site*. Each site is queried once and contributes at most `k + 1`
    candidates, so the search cost does not grow with the number of duplicates.
    """
    k_with_self = k + 1
    site = F.transform("vector", lambda x: F.round(x, _SITE_DIGITS) + 0.0)
    typed_points = points.select("id", F.col("vector").cast("array<double>"))
    points_with_site = checkpoint_rows(typed_points.withColumn("site", site))
    pivots = _sample_pivots(points_with_site.select("site").distinct(), cell_size)

    members = checkpoint_rows(
        _assign_cells(
            _first_n_per_group(points_with_site, "site", ["id"], k_with_self), pivots
        )
    )
    candidates = _search_cells(
        _plan_probes(members, pivots, k_with_self, effort), members, k_with_self
    )
    nearest_by_site = (
        _first_n_per_group(candidates, "seeker", ["apart", "id"], k_with_self)
        .groupBy("seeker")
        .agg(
            F.min("site").alias("site"),
            F.collect_list(F.struct("id", "vector")).alias("nearest"),
        )
    )

    def score_candidate(candidate: Column) -> Column:
        distance = snap_to_zero(
            _euclidean_distance("vector", candidate["vector"]), SAME_POINT_TOLERANCE
        )
        return F.struct(distance.alias("distance"), candidate["id"].alias("neighbour"))

    neighbours = F.transform(
        F.filter("nearest", lambda candidate: candidate["id"] != F.col("id")),
        score_candidate,
    )
    return (
        salted_lookup_join(points_with_site, nearest_by_site, ["site"])
        .select("id", F.posexplode(F.slice(F.sort_array(neighbours), 1, k)))
        .select("id", (F.col("pos") + 1).alias("rank"), "col.neighbour", "col.distance")
    )
