"""Network analysis of for-hire trips: routes, zone flows and base affiliations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from kerbstone.functions.bases import canonical_base
from kerbstone.operators.graphs import connected_components, pagerank
from kerbstone.plans.trips.zones import ROUTE_COLUMNS, is_known_zone, with_known_zones
from kerbstone.workspace import checkpoint_dataframe

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14


def has_route() -> Column:
    """Return whether a trip has both a pickup and a drop-off location."""
    return col("pu_location_id").isNotNull() & col("do_location_id").isNotNull()


def estimate_distinct_counts(trips: DataFrame) -> DataFrame:
    """Estimate distinct affiliated bases and routes per source file and overall.

    The overall row has a null ``source_file``. It merges the per-file sketches, so the trips are
    scanned only once.
    """
    base = col("affiliated_base_number")

    def build_sketch(is_present: Column, *columns: Column | str) -> Column:
        # Hash the values first, since the sketch would otherwise ignore empty strings.
        return hll_sketch_agg(when(is_present, xxhash64(*columns)), HLL_LG_CONFIG_K)

    per_file = trips.groupBy("source_file").agg(
        count("*").alias("trips"),
        build_sketch(base.isNotNull(), base).alias("bases"),
        build_sketch(has_route(), *ROUTE_COLUMNS).alias("routes"),
    )
    overall = per_file.agg(
        lit(None),
        zeroifnull(F.sum("trips")),
        hll_union_agg("bases"),
        hll_union_agg("routes"),
    )
    return per_file.union(overall).select(
        "source_file",
        "trips",
        hll_sketch_estimate("bases").alias("bases_estimate"),
        hll_sketch_estimate("routes").alias("routes_estimate"),
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return routes that account for at least ``min_share`` of the trips with a route.

    Routes have low cardinality and are partially aggregated before the shuffle. Counting them costs
    no more than a sketch would, so ``trips_estimate`` happens to be exact.
    """
    route_counts = checkpoint_dataframe(
        trips.filter(has_route()).groupBy(*ROUTE_COLUMNS).count()
    )
    total = route_counts.agg(F.sum("count")).scalar()
    route_stats = route_counts.withColumnRenamed("count", "trips_estimate").withColumn(
        "total_trips", total
    )
    return route_stats.filter(col("trips_estimate") / col("total_trips") >= min_share)


def group_bases_into_fleets(trips: DataFrame) -> DataFrame:
    """Assign each base to a fleet: a connected component of dispatching and affiliated bases.

    Each fleet is identified by its lowest base number.
    """
    raw_pair_counts = trips.groupBy(
        "dispatching_base_num", "affiliated_base_number"
    ).count()
    edges = checkpoint_dataframe(
        raw_pair_counts.select(
            canonical_base(col("dispatching_base_num")).alias("source"),
            canonical_base(col("affiliated_base_number")).alias("target"),
            "count",
        )
    )
    bases = (
        edges.select(col("source").alias("base"), "count")
        .union(edges.select("target", lit(0)))
        .dropna()
        .groupBy("base")
        .agg(F.sum("count").alias("dispatched_trips"))
    )
    components = connected_components(edges).toDF("base", "fleet")
    fleet_sizes = components.groupBy("fleet").agg(count("*").alias("fleet_size"))
    return bases.join(components.join(fleet_sizes, "fleet"), "base", "left").select(
        "base",
        coalesce("fleet", "base").alias("fleet"),
        coalesce("fleet_size", lit(1)).alias("fleet_size"),
        "dispatched_trips",
    )


def compute_zone_pagerank(
    trips: DataFrame, zones: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute departures, arrivals and trip-weighted PageRank for each known zone.

    The trips are scanned once to count them by route. PageRank iterates over those counts only.
    """
    routes = with_known_zones(trips.groupBy(*ROUTE_COLUMNS).count(), zones)
    edges = checkpoint_dataframe(
        routes.select(*ROUTE_COLUMNS, "count").toDF("source", "target", "weight")
    )
    nodes = zones.filter(is_known_zone()).select(
        col("location_id").alias("node"), "zone_name"
    )

    def sum_edge_weights(node_column: str, output_column: str) -> DataFrame:
        return edges.groupBy(col(node_column).alias("node")).agg(
            F.sum("weight").alias(output_column)
        )

    return (
        nodes.join(sum_edge_weights("source", "departures"), "node", "left")
        .join(sum_edge_weights("target", "arrivals"), "node", "left")
        .fillna(0, ["departures", "arrivals"])
        .join(pagerank(nodes, edges, damping), "node")
        .withColumnRenamed("node", "location_id")
    )
