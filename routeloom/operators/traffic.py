"""Join route cluster labels back to tickets and summarize traffic by cluster."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeloom.execution import broadcast_if_small
from routeloom.functions.logic import all_not_null

NO_CLUSTER = -1
MAX_BROADCAST_ROUTES = 2_000_000


def label_tickets(itineraries: DataFrame, labelled_routes: DataFrame) -> DataFrame:
    """Label each ticket with its route's ``cluster_no``, or ``NO_CLUSTER`` if the route is null or unlabelled.

    ``labelled_routes`` must be unique on ``od_ndir`` and is read twice. If small, it is broadcast to avoid a shuffle.
    """
    labels = labelled_routes.filter(all_not_null("od_ndir", "cluster_no")).select(
        "od_ndir", "cluster_no"
    )
    tickets = itineraries.drop("cluster_no")
    joined = tickets.join(
        broadcast_if_small(labels, MAX_BROADCAST_ROUTES), "od_ndir", "left"
    )
    return joined.select(
        *tickets.columns,
        F.coalesce("cluster_no", F.lit(NO_CLUSTER)).alias("cluster_no"),
    )


def summarize_carrier_traffic(labelled_tickets: DataFrame) -> DataFrame:
    """Aggregate tickets, routes and fares by cluster and carrier, with shares of the cluster's and carrier's tickets.

    Null carriers form their own group. Shares are computed after aggregation, so no task gets all of a cluster's tickets.
    """
    totals = labelled_tickets.groupBy("cluster_no", "rp_carrier").agg(
        F.count("*").alias("n_tickets"),
        F.count_distinct("od_ndir").alias("n_routes"),
        F.sum("itin_fare").alias("total_fare"),
    )
    partition_keys = {
        "share_of_cluster": "cluster_no",
        "share_of_carrier": "rp_carrier",
    }
    return totals.withColumns(
        {
            name: F.col("n_tickets") / F.sum("n_tickets").over(Window.partitionBy(key))
            for name, key in partition_keys.items()
        }
    )
