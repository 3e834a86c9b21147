"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count. Each is an aggregation and a join, so no task has to collect
the neighbours of a high-degree node.
"""

from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from meterline.errors import ConvergenceError
from meterline.llm.stages import materialize_lookup, stored

# The number of iterations needed grows logarithmically with component size.
_MAX_ITERATIONS = 200


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges `(one, other)`, label each `node` with its smallest reachable id as `component`.

    The smallest node in each component is omitted from the output.
    """
    edges = pairs.filter("one != other").selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    for step in islice(cycle([_small_star, _large_star]), _MAX_ITERATIONS):
        edges = stored(edges.distinct(), "component-edges")
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        parents = edges.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("parent")
        )
        edges = step(edges, materialize_lookup(parents, "component-parents"))
    raise ConvergenceError("the components did not settle")


def _large_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(parents, col("low") == col("node"), "left")
    return joined.select("high", coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(parents, col("high") == col("node"))
    return joined.selectExpr("if(low = parent, high, low) AS high", "parent AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has no other neighbours."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("max(is_high) AND count(*) > 1").alias("unsettled")
    )
    return not nodes.filter("unsettled").count()
