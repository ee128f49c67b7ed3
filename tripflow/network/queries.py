"""Entry points that run this package's graph analyses on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.network.allocation import allocate_unknown
from tripflow.network.catchments import catchments
from tripflow.network.communities import communities
from tripflow.network.pagerank import pagerank
from tripflow.network.paths import travel_times
from tripflow.network.tours import chain_tours
from tripflow.schema import DROPOFF, ROUTE, TRIP_KEY
from tripflow.sources.dataset import Dataset


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each zone in the trip flow graph."""
    return pagerank(Dataset(spark, data_dir).clean_trips(*ROUTE))


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the travel-time matrix using shortest paths over routes with at least three trips."""
    return travel_times(Dataset(spark, data_dir).clean_trips(*ROUTE, "trip_duration"))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones by their most frequent destinations."""
    return catchments(Dataset(spark, data_dir).clean_trips(*ROUTE))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into service areas using community detection."""
    dataset = Dataset(spark, data_dir)
    return communities(dataset.clean_trips(*ROUTE), dataset.zones)


def allocate_unknown_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route volumes, including trips with only one known endpoint."""
    dataset = Dataset(spark, data_dir)
    return allocate_unknown(dataset.clean_trips(*ROUTE), dataset.zones)


def chain_vehicle_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean trip to a tour that a single vehicle could have driven."""
    return chain_tours(Dataset(spark, data_dir).stored_clean_trips(*TRIP_KEY, DROPOFF))
