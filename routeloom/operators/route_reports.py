"""Reports on prepared tickets: route trends, state pairs, fare distributions and approximate aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.logic import first_match, all_not_null
from routeloom.functions.tickets import cabin_name, stop_classes
from routeloom.operators.quantiles import quantile_summary
from routeloom.operators.routes import FEATURE_COLUMNS, route_features
from routeloom.schemas import REPORTED_PERIOD_COLUMNS

QUARTILES = {"fare_q1": 0.25, "fare_median": 0.5, "fare_q3": 0.75}


def distinct_routes(itineraries: DataFrame) -> DataFrame:
    """Return each route's first and last quarter and its distinct quarter and direction counts."""
    period = F.col("survey_year").cast("bigint") * 10 + F.col("survey_quarter")
    return (
        itineraries.filter(F.isnotnull("od_ndir"))
        .select("od_ndir", period.alias("period"), "origin", "dest")
        .distinct()
        .groupBy("od_ndir")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.count_distinct("period").alias("n_periods"),
            F.count_distinct("origin", "dest").alias("n_directions"),
        )
    )


def state_pair_features(itineraries: DataFrame) -> DataFrame:
    """Compute route features and the distinct route count for each state pair."""
    route_counts = itineraries.groupBy("state_ndir").agg(
        F.count_distinct("od_ndir").alias("n_routes")
    )
    features = route_features(itineraries, ["state_ndir"])
    return features.join(route_counts, "state_ndir").select(
        "state_ndir", "n_routes", *FEATURE_COLUMNS
    )


def quarter_trends(itineraries: DataFrame) -> DataFrame:
    """Compare each route's quarterly traffic, median fare and top carrier year over year."""
    prior_year_window = Window.partitionBy("od_ndir", "survey_quarter").orderBy(
        F.col("survey_year").cast("bigint")
    )
    prior_year_window = prior_year_window.rangeBetween(-1, -1)
    prior_columns = {
        "prior_tickets": "n_tickets",
        "prior_fare_per_mile": "fare_per_mile",
        "prior_top_carrier": "top_carrier",
    }
    return (
        route_features(itineraries, ["od_ndir", *REPORTED_PERIOD_COLUMNS])
        .select("od_ndir", *REPORTED_PERIOD_COLUMNS, *prior_columns.values())
        .withColumns(
            {
                name: F.first(source).over(prior_year_window)
                for name, source in prior_columns.items()
            }
        )
        .withColumn(
            "leader_changed", F.col("top_carrier") != F.col("prior_top_carrier")
        )
    )


def fares_by_stops_and_cabin(itineraries: DataFrame) -> DataFrame:
    """Compute exact quartiles of the fare per mile for each carrier, stop class and cabin."""
    keys = ["rp_carrier", "stop_class", "cabin"]
    classified = itineraries.withColumns(
        {"stop_class": first_match(stop_classes(), "none"), "cabin": cabin_name()}
    )
    summary = quantile_summary(classified, keys, "fare_per_mile", QUARTILES)
    return summary.select(*keys, F.col("n_rows").alias("n_tickets"), *QUARTILES)


def approx_median_fares(itineraries: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each route's median fare per mile in one pass, with a relative rank error of at most ``rank_error``."""
    median = F.percentile_approx("fare_per_mile", 0.5, round(1 / rank_error))
    return (
        itineraries.filter(all_not_null("od_ndir", "fare_per_mile"))
        .groupBy("od_ndir")
        .agg(F.count("*").alias("n_fares"), median.alias("median_fare_per_mile"))
    )


def approx_distinct_counts(itineraries: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate each carrier's distinct route and itinerary counts per quarter and overall (period ``all``).

    Overall counts merge the quarterly HyperLogLog sketches, so tickets are scanned once. The
    standard error is about ``2 ** (-precision / 2)``, which is 0.8% by default.
    """
    # Hash the route key because the sketch ignores empty strings.
    route_hash = F.when(F.isnotnull("od_ndir"), F.xxhash64("od_ndir"))
    periods = F.array(F.concat_ws("Q", *REPORTED_PERIOD_COLUMNS), F.lit("all"))
    return (
        itineraries.filter(F.isnotnull("rp_carrier"))
        .groupBy("rp_carrier", *REPORTED_PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("n_tickets"),
            F.hll_sketch_agg(route_hash, precision).alias("routes"),
            F.hll_sketch_agg("itin_id", precision).alias("itineraries"),
        )
        .withColumn("survey_period", F.explode(periods))
        .groupBy("rp_carrier", "survey_period")
        .agg(
            F.sum("n_tickets").alias("n_tickets"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("approx_routes"),
            F.hll_sketch_estimate(F.hll_union_agg("itineraries")).alias(
                "approx_itineraries"
            ),
        )
    )
