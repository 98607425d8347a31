"""Ridership reports over the stored trips."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.ml.clusters import cluster_stations
from dockcast.operators import network, ridership
from dockcast.operators.weather import demand_by_weather
from dockcast.sources.tables import load_table


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and peak departures by station, day of week and hour."""
    return ridership.compute_weekly_profile(_load_trips(spark, data_dir))


def weather_demand_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare system-wide demand with its baseline by temperature and precipitation band."""
    return demand_by_weather(
        _load_trips(spark, data_dir), load_table(spark, data_dir, "weather_data")
    )


def member_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each station's daily ride counts by member type."""
    return ridership.rides_by_member_type(_load_trips(spark, data_dir))


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly arrivals minus departures per station to show bike surpluses and shortages."""
    return ridership.net_flow(_load_trips(spark, data_dir))


def busiest_stations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten busiest stations with their share of demand and peak hour."""
    return ridership.rank_busiest_stations(_load_trips(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's most frequent destinations with their median ride duration."""
    return ridership.top_routes(_load_trips(spark, data_dir))


def rides_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly fleet utilization: peak concurrent rides and total ride minutes."""
    return ridership.compute_fleet_utilization(_load_trips(spark, data_dir))


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by demand profile, such as morning, evening or weekend peaks."""
    return cluster_stations(_load_trips(spark, data_dir))


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by PageRank on the trip graph to show where bikes tend to accumulate."""
    return network.compute_pagerank(_load_trips(spark, data_dir))


def rebalancing_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations connected by high two-way traffic into zones that can be rebalanced together."""
    return network.find_rebalancing_zones(_load_trips(spark, data_dir))


def _load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "trips_raw")
