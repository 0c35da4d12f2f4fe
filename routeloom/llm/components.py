"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Every step is a fixed-size aggregation or a join that Spark can split on skew, so neither a huge component nor a
high-degree node ends up in a single task. The edge count never grows, and each iteration is written to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.execution import enable_skew_split
from routeloom.sources.stages import staged


def find_roots(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node reachable over undirected (``node``, ``other``) edges.

    Roots themselves are omitted. Duplicate edges are allowed; self-loops and edges with a null endpoint are ignored.
    """
    edges = raw_edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("root"),
    )
    edges = staged(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = staged(_small_star(_large_star(edges)))
    return edges


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id`` (the component's minimum ``first_id``) to distinct nodes."""
    with_roots = nodes.join(find_roots(edges), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    labels = with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return with_roots.join(enable_skew_split(labels), "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it is smaller still."""
    parents = _min_neighbours(edges).withColumnRenamed("node", "root")
    return (
        edges.join(parents, "root", "left")
        .select("node", F.coalesce("lowest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return enable_skew_split(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_upper") == 1) & (F.col("degree") > 1)).count() == 0
