"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is checkpointed to the shared scratch folder, so losing an executor loses only its
running tasks. Only the final result is retained there.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from cropledger.operators.joins import flag_key_exists, lookup_join
from cropledger.sources.scratch import materialize, passing_tables


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow each ``source`` through its ``target`` edges to ``end``, a node with no outgoing edge.

    ``edges`` has one row per source, with a numeric ``factor``. The result gives the number of
    ``hops`` and the product of the factors. All three are null for a path that reaches a cycle.

    Uses pointer jumping: each iteration extends every unresolved path with the path from its last
    node, doubling its length.
    """
    has_next = col("goes_on")
    first_hops = edges.select(
        "source", "target", "factor", lit(1).cast("bigint").alias("hops")
    )
    output_mapping = {"end": "target", "hops": "hops", "factor": "factor"}
    output_cols = [
        when(~has_next, col(column)).alias(name)
        for name, column in output_mapping.items()
    ]

    with passing_tables(edges.sparkSession) as checkpoint:
        paths = checkpoint(
            flag_key_exists(first_hops, "target", edges.select("source"), "goes_on")
        )
        # A long finite path contains shorter ones of every length, so each iteration resolves at
        # least one path until only those that reach a cycle remain.
        prev_unresolved = None
        while (n_unresolved := paths.filter(has_next).count()) not in (
            0,
            prev_unresolved,
        ):
            prev_unresolved = n_unresolved
            paths = checkpoint(
                paths.filter(~has_next).unionByName(
                    _extend_paths(paths.filter(has_next), paths)
                )
            )
        return materialize(paths.select("source", *output_cols))


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edge_list`` has two columns and no nulls. Roots themselves get no row. This is the alternating
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neighbourhood
    minimums are found by aggregation, so no task receives all the edges of a high-degree node.
    """
    with passing_tables(edge_list.sparkSession) as checkpoint:
        edges = checkpoint(_orient_edges(edge_list.toDF("node", "root")))
        while not _is_star_forest(edges):
            edges = checkpoint(_small_star(_large_star(edges)))
        return materialize(edges)


def _extend_paths(unresolved: DataFrame, paths: DataFrame) -> DataFrame:
    next_paths = paths.select(
        col("source").alias("target"),
        struct("target", "factor", "hops", "goes_on").alias("on"),
    )
    return lookup_join(unresolved, next_paths, ["target"], "inner").select(
        "source",
        "on.target",
        (col("factor") * col("on.factor")).alias("factor"),
        (col("hops") + col("on.hops")).alias("hops"),
        "on.goes_on",
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from its larger to its smaller node, dropping self-loops and duplicates."""
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    return edges.filter(col("node") != col("root")).select(*endpoints).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, ["root"])
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, _min_neighbours(edges), ["node"], "inner")
    return joined.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller one has no other edge."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("points_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points_down").alias("down"), count("*").alias("all")
    )
    return degrees.filter((col("down") == 1) & (col("all") > 1)).isEmpty()
