"""Nearest-neighbour search and clustering of countries by growth."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearline.operators.neighbours import nearest_neighbours
from yearline.operators.observations import log_growths, get_observations
from yearline.schemas import SERIES_KEY
from yearline.session import checkpoint_rows


def find_growth_peers(
    silver: DataFrame,
    indicator: str,
    last_year: int,
    lookback: int = 10,
    num_peers: int = 5,
) -> DataFrame:
    """Find nearest neighbours by log growth among countries with a complete `lookback` window.

    The search is approximate regardless of input size, with a recall of about 99%.
    """
    recent = silver.filter(F.col("year").between(last_year - lookback, last_year))
    growth_vector = F.sort_array(F.collect_list(F.struct("year", "log_growth")))[
        "log_growth"
    ]
    profiles = (
        log_growths(get_observations(recent, indicator))
        .groupBy(*SERIES_KEY)
        .agg(growth_vector.alias("vector"))
        .filter(F.size("vector") == lookback)
        .withColumnRenamed("country_code", "id")
    )
    neighbours = nearest_neighbours(profiles, num_peers, effort=0.5)
    return neighbours.toDF("country_code", "peer_rank", "peer_code", "distance")


def compute_growth_and_volatility(
    silver: DataFrame, indicator: str, min_years: int = 5
) -> DataFrame:
    """Return each country's median log growth and median absolute deviation, excluding outliers."""
    growth = F.col("log_growth")
    return (
        log_growths(get_observations(silver, indicator))
        .filter(growth.between(-1, 1))
        .withColumn("pace", F.median(growth).over(Window.partitionBy(*SERIES_KEY)))
        .groupBy(*SERIES_KEY, "pace")
        .agg(
            F.median(F.abs(growth - F.col("pace"))).alias("swing"),
            F.count("*").alias("years"),
        )
        .filter(F.col("years") >= min_years)
        .select("country_code", "pace", "swing")
    )


def cluster_growth_regimes(
    silver: DataFrame, indicator: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster countries by growth (`pace`) and volatility (`swing`) with distributed k-means."""
    features = array_to_vector(F.array("pace", "swing"))
    points = checkpoint_rows(
        compute_growth_and_volatility(silver, indicator)
    ).withColumn("features", features)
    if points.isEmpty():
        return points.withColumn("cluster", F.lit(0)).drop("features")
    kmeans = KMeans(
        k=num_clusters, predictionCol="cluster", seed=0, tol=1e-5, maxIter=100
    )
    return kmeans.fit(points).transform(points).drop("features")
