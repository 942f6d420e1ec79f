"""Learn a tree of path templates per host, with a smoothed bad-page rate (purity) at each node.

The tree is built one path segment at a time, after replacing numbers and ids with placeholders. A
branch keeps its literal segment only if its labels differ significantly from its siblings'. Other
branches and their subtrees are merged into a wildcard, which pools sparse labels. Each node's purity
is smoothed towards its parent's, so a template with few labels scores close to its parent.

All steps are aggregations and joins over distinct path shapes. No host's rows are ever collected.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    lit,
    regexp_replace,
    size,
    split,
    substr,
    try_divide,
    when,
)

from tillwash.operators.lookup import lookup
from tillwash.session import checkpoint, checkpoint_iteration

# A UUID, or a run of hex digits too long to be a word.
_OPAQUE_ID_PATTERN = r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}"


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds and priors for splitting branches and rejecting templates."""

    # Templates with at least this purity are rejected.
    reject_from: float = 0.6
    # Prior purity for a host without labels, and the parent's smoothing weight as a pseudo-count.
    prior: float = 0.1
    prior_labels: float = 3.0
    # Minimum label count and chi-square (p = 0.01) for a branch to keep its literal segment.
    min_labels: int = 3
    min_chi_square: float = 6.63
    # Maximum tree depth. The last level treats the remainder of a deeper path as one segment.
    levels: int = 8


def normalize_path(path: Column) -> Column:
    """Strip the leading slash and replace opaque ids with ``{id}`` and numbers with ``{n}``."""
    without_ids = regexp_replace(substr(path, lit(2)), _OPAQUE_ID_PATTERN, "{id}")
    return regexp_replace(without_ids, "[0-9]+", "{n}")


def _with_node_stats(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add label counts per ``template`` and smooth its purity towards the parent's.

    A node with all of its parent's labels inherits the parent's purity to avoid double counting.
    """
    node_counts = shapes.groupBy("host", "template").agg(
        F.sum("labelled").alias("node_labelled"), F.sum("bad").alias("node_bad")
    )
    with_parent_stats = shapes.withColumnRenamed(
        "node_labelled", "parent_labelled"
    ).drop("node_bad")
    weight = settings.prior_labels
    labelled = col("node_labelled")
    smoothed = (col("node_bad") + weight * col("purity")) / (labelled + weight)
    purity = when(labelled == col("parent_labelled"), col("purity")).otherwise(smoothed)
    with_counts = lookup(with_parent_stats, node_counts, ["host", "template"])
    return with_counts.withColumn("purity", purity).drop("parent_labelled")


def _differs_from_siblings(settings: TreeSettings) -> Column:
    """Return whether a branch's labels differ from its siblings' according to a chi-square test."""
    branch_total, branch_bad, node_total, node_bad = (
        col(name).cast("double")
        for name in ("labelled", "bad", "node_labelled", "node_bad")
    )
    margins = (
        branch_total * (node_total - branch_total) * node_bad * (node_total - node_bad)
    )
    chi_square = try_divide(
        node_total * F.pow(branch_bad * node_total - branch_total * node_bad, 2),
        margins,
    )
    return (branch_total >= settings.min_labels) & (
        chi_square >= settings.min_chi_square
    )


def _extend_templates(
    shapes: DataFrame, depth: int, settings: TreeSettings
) -> DataFrame:
    """Append the segment at ``depth``, or a wildcard, to each ``template``."""
    branch_keys = ["host", "template", "segment"]
    shapes = shapes.withColumn("segment", element_at("segments", depth))
    significant_branches = (
        shapes.groupBy(*branch_keys, "node_labelled", "node_bad")
        .agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
        .filter(_differs_from_siblings(settings))
        .select(*branch_keys, col("segment").alias("own_name"))
    )
    wildcard = when(size("segments") > depth, "*/").otherwise("*")
    extended_template = concat("template", coalesce("own_name", wildcard))
    joined = lookup(shapes, significant_branches, branch_keys)
    return joined.withColumn("template", extended_template).drop("segment", "own_name")


def learn_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn the leaf template for each ``host`` and ``shape`` from ``is_bad`` (null if unlabelled).

    Each result row has the ``template``, its ``labels`` count, ``purity`` and ``rejected`` flag.
    """
    counts = urls.groupBy("host", "shape").agg(
        count("is_bad").alias("labelled"), count_if("is_bad").alias("bad")
    )
    root_columns = {
        "segments": split("shape", "(?<=/)", settings.levels),
        "template": lit("/"),
        "purity": lit(settings.prior),
        "node_labelled": lit(0),
    }
    shapes = _with_node_stats(checkpoint(counts.withColumns(root_columns)), settings)
    leaf_dfs = []
    for depth in range(1, settings.levels + 1):
        has_more_segments = size("segments") > depth
        shapes, metrics = checkpoint_iteration(
            _extend_templates(shapes, depth, settings),
            depth,
            deeper=count_if(has_more_segments),
        )
        shapes = _with_node_stats(shapes, settings)
        leaf_dfs.append(shapes.filter(~has_more_segments))
        shapes = shapes.filter(has_more_segments)
        if not metrics["deeper"]:
            break
    rejected = (col("purity") >= settings.reject_from).alias("rejected")
    labels = col("node_labelled").alias("labels")
    leaves = reduce(DataFrame.unionByName, leaf_dfs)
    return leaves.select("host", "shape", "template", labels, "purity", rejected)
