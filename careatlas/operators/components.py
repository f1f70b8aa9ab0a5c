"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.operators.joins import skew_aware_join
from careatlas.sources.sizing import fits_broadcast
from careatlas.sources.workspace import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` of the (``left``, ``right``) edges with a representative vertex of its ``component``.

    Self-loops are ignored. Each iteration relabels every vertex with the lowest-hash vertex among itself and its
    neighbours, until no edges remain. This shrinks the graph by a constant factor regardless of topology, so a path of
    n vertices takes about log n iterations. Each hash seed is used for two consecutive iterations, which fully
    contracts a star of any size.
    """
    mappings = []
    edges, n_edges = _deduplicate_edges(edges)
    while n_edges:
        mapping = _find_min_neighbour(edges, seed=len(mappings) // 2)
        mappings.append(mapping)
        edges, n_edges = _deduplicate_edges(
            _relabel_vertices(
                _relabel_vertices(edges, "left", mapping, "right"),
                "right",
                mapping,
                "left",
            )
        )
    if not mappings:
        return edges.toDF("vertex", "component")

    # Compose the mappings in reverse. Broadcastable ones are deferred, then applied to a larger one in a single pass.
    pending = []
    while mappings:
        pending.insert(0, mappings.pop())
        if len(pending) > 1 and not (mappings and fits_broadcast(pending[0])):
            pending = [
                materialize(
                    reduce(
                        lambda acc, next_mapping: _relabel_vertices(
                            acc, "component", next_mapping, "vertex"
                        ),
                        pending,
                    )
                )
            ]
    return pending[0]


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicate edges, returning the remaining edges and their count."""
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return materialize_with_metrics(
        edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct(),
        F.count("*"),
    )


def _find_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    left_hash, right_hash = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in ("left", "right")
    )
    min_endpoint = F.when(left_hash <= right_hash, F.col("left")).otherwise(
        F.col("right")
    )
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("vertex"),
        min_endpoint.alias("neighbour"),
        F.least(left_hash, right_hash).alias("weight"),
    )
    return materialize(
        candidates.groupBy("vertex").agg(
            F.min_by("neighbour", "weight").alias("component")
        )
    )


def _relabel_vertices(
    df: DataFrame, column: str, mapping: DataFrame, spread_by: str
) -> DataFrame:
    labels = mapping.select(
        F.col("vertex").alias(column), F.col("component").alias("_new_name")
    )
    joined = skew_aware_join(df, labels, [column], spread_by=spread_by)
    return joined.withColumn(column, F.coalesce("_new_name", column)).select(
        *df.columns
    )
