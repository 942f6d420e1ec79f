"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, xxhash64

from tillwash.functions.rows import explode_rows
from tillwash.operators.lookup import LookupTable, lookup
from tillwash.session import checkpoint_iteration

_ORDERED_STEPS = 3


def build_edges_by_shared_key(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build edges (``a``, ``b``) that connect all ``node`` values sharing a key.

    Each node links only to the key's smallest node, giving n - 1 edges instead of all pairs.
    """
    node_ranges = nodes.groupBy(*keys).agg(
        F.min("node").alias("b"), F.max("node").alias("last")
    )
    shared_keys = node_ranges.filter(col("b") != col("last")).drop("last")
    joined = lookup(nodes, shared_keys, keys)
    return joined.filter(col("node") != col("b")).select(col("node").alias("a"), "b")


def _select_representatives(edges: DataFrame, iteration: int) -> LookupTable:
    """Map each node to the minimum of itself and its neighbours under this iteration's ordering.

    Early iterations use natural node order, which immediately contracts the star graphs from
    ``build_edges_by_shared_key``. Later ones use hash order, so long chains shrink by a constant
    factor per iteration.
    """

    def build_sort_key(name: str) -> Column:
        priority = (
            xxhash64(lit(iteration), name) if iteration >= _ORDERED_STEPS else lit(0)
        )
        return struct(priority.alias("priority"), col(name).alias("node"))

    min_key = least(build_sort_key("a"), build_sort_key("b"))
    endpoints = edges.select(
        explode_rows({"node": col(end), "first": min_key} for end in ("a", "b"))
    )
    return LookupTable(
        endpoints.groupBy("node").agg(F.min("first")["node"].alias("leader")), ["node"]
    )


def _map_to_representatives(
    df: DataFrame, column: str, mapping: LookupTable
) -> DataFrame:
    """Replace each value in ``column`` with its representative, if it has one."""
    joined = mapping.attach_to(df, on=[column])
    return joined.withColumn(column, coalesce("leader", column)).drop("leader")


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` label that two nodes share if and only if they are connected.

    Each iteration merges nodes with the same representative, removing at least a quarter of them
    on average, so even long chains converge in a logarithmic number of iterations. The mappings
    are then composed in reverse, from the last and smallest back to the first.
    """
    mappings: list[LookupTable] = []
    while True:
        remaining = edges.filter(col("a") != col("b")).distinct()
        edges, metrics = checkpoint_iteration(
            remaining, len(mappings), count=count("*")
        )
        if not metrics["count"]:
            break
        mappings.append(_select_representatives(edges, len(mappings)))
        edges = _map_to_representatives(
            _map_to_representatives(edges, "a", mappings[-1]), "b", mappings[-1]
        )

    labelled = nodes.withColumn("component", col("node"))
    if not mappings:
        return labelled
    final_mapping = mappings.pop()
    for mapping in reversed(mappings):
        composed = _map_to_representatives(
            mapping.rows.withColumnRenamed("leader", "final"), "final", final_mapping
        )
        final_mapping = LookupTable(
            composed.withColumnRenamed("final", "leader"), ["node"]
        )
    return _map_to_representatives(labelled, "component", final_mapping)
