"""Audit WARC file replicas using Merkle trees over byte ranges.

Each leaf hashes, in order, the records that start in one byte range of a file, and each parent
hashes its children. Nodes cover byte ranges rather than record counts, so the replicas' trees stay
aligned when a record is missing. The audit compares the roots and descends only into mismatched
branches, down to the records.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearline.operators.joins import broadcast_if_small
from yearline.session import checkpoint_rows

LEAF_BYTES = 2**16
FANOUT = 32


@dataclass(frozen=True)
class MerkleForest:
    """One Merkle tree per file per replica.

    `records` holds the replicas' entries with their leaf's `node` number. `levels` is ordered from
    leaves to roots, each with columns `replica`, `archive`, `node`, `parent` and `digest`.
    """

    replicas: tuple[str, ...]
    records: DataFrame
    levels: tuple[DataFrame, ...]


def _node_digest(node_type: str, order_col: str) -> Column:
    """Hash a node's children in order. The `node_type` prefix prevents leaf/branch collisions."""
    children = F.sort_array(F.collect_list(F.struct(order_col, "digest")))
    return F.sha2(F.concat(F.lit(node_type), F.to_json(children)), 256).alias("digest")


def build_forest(
    replicas: Mapping[str, DataFrame],
    leaf_bytes: int = LEAF_BYTES,
    fanout: int = FANOUT,
) -> MerkleForest:
    """Build Merkle trees for named replicas, each given as `read_warc` output or a manifest.

    All trees have the height required by the largest file. Entries are deduplicated, and those with
    a null file name or offset are dropped.
    """
    columns = ["archive", "offset", "length", "digest", "readable", "record_id", "url"]
    replica_dfs = (
        df.select(F.lit(name).alias("replica"), *columns)
        for name, df in replicas.items()
    )
    records_df = checkpoint_rows(
        reduce(DataFrame.union, replica_dfs)
        .dropna(subset=["archive", "offset"])
        .withColumn("node", F.expr(f"offset div {leaf_bytes}"))
        .repartition("archive", "node")
        .distinct()
    )

    def build_level(children_df: DataFrame, node_col: str, digest: Column) -> DataFrame:
        nodes_df = children_df.groupBy(
            "replica", "archive", F.col(node_col).alias("number")
        ).agg(digest)
        nodes_df = nodes_df.withColumnRenamed("number", "node")
        return checkpoint_rows(
            nodes_df.withColumn("parent", F.expr(f"node div {fanout}"))
        )

    levels = [build_level(records_df, "node", _node_digest("leaf", "offset"))]
    max_node = levels[0].agg(F.max("node")).first()[0]
    while max_node:
        levels.append(build_level(levels[-1], "parent", _node_digest("branch", "node")))
        max_node //= fanout
    return MerkleForest(tuple(replicas), records_df, tuple(levels))


def mismatching_nodes(forest: MerkleForest) -> list[DataFrame]:
    """Return the (`archive`, `node`) pairs that differ across replicas at each level, roots first.

    Only children of mismatched nodes are compared. A missing node counts as a mismatch.
    """
    mismatches = []
    for nodes_df in reversed(forest.levels):
        if mismatches:
            nodes_df = nodes_df.join(
                mismatches[-1].toDF("archive", "parent"), ["archive", "parent"], "semi"
            )
        all_match = (F.min("digest") == F.max("digest")) & (
            F.count("*") == len(forest.replicas)
        )
        compared_df = nodes_df.groupBy("archive", "node").agg(all_match.alias("agreed"))
        mismatches.append(
            broadcast_if_small(
                compared_df.filter("NOT agreed").select("archive", "node")
            )
        )
    return mismatches


def locate_corruption(forest: MerkleForest) -> DataFrame:
    """Return one row for each file offset at which a replica differs from the others.

    Columns: `replica`, `archive`, `offset`, `length`, `record_id`, `url`, `finding`, and
    `repair_from`, a replica with the consensus version. The consensus is the most common readable
    version, unless more than half of the replicas have no record at that offset. Findings are:

    - `missing`, `unreadable` or `altered`: the replica's record is absent, corrupt, or readable but
      different from the consensus;
    - `unexpected`: the replica has a record where the majority have none;
    - `disputed`: readable versions are tied, so there is no consensus.

    Identical or empty replicas produce no rows, even if they share the same corruption.
    """
    candidates_df = forest.records.join(
        mismatching_nodes(forest)[-1], ["archive", "node"], "semi"
    )
    version = F.struct("replica", "digest", "readable", "length", "record_id", "url")
    versions_df = candidates_df.groupBy("archive", "offset").agg(
        F.sort_array(F.collect_list(version)).alias("held")
    )

    def count_votes(candidate: Column) -> Column:
        return F.size(
            F.filter("held", lambda other: other["digest"] == candidate["digest"])
        )

    readable = F.filter("held", lambda v: v["readable"])
    most_common = F.filter(
        readable,
        lambda v: count_votes(v) == F.array_max(F.transform(readable, count_votes)),
    )
    is_tied = F.size(F.array_distinct(most_common["digest"])) > 1
    majority_missing = 2 * F.size("held") < len(forest.replicas)
    consensus_df = versions_df.select(
        "*",
        F.when(~is_tied & ~majority_missing, F.get(most_common, 0)).alias("right"),
        (is_tied & ~majority_missing).alias("tied"),
        F.explode(F.lit(list(forest.replicas))).alias("replica"),
    ).withColumn(
        "own", F.get(F.filter("held", lambda v: v["replica"] == F.col("replica")), 0)
    )

    actual, expected = F.col("own"), F.col("right")
    finding = (
        F.when(actual.isNull(), F.when(expected.isNotNull() | F.col("tied"), "missing"))
        .when(~actual["readable"], "unreadable")
        .when(F.col("tied"), "disputed")
        .when(expected.isNull(), "unexpected")
        .when(~actual["digest"].eqNullSafe(expected["digest"]), "altered")
    )
    return consensus_df.select(
        "replica",
        "archive",
        "offset",
        *(
            F.coalesce(expected, actual)[name].alias(name)
            for name in ("length", "record_id", "url")
        ),
        finding.alias("finding"),
        expected["replica"].alias("repair_from"),
    ).filter("finding IS NOT NULL")
