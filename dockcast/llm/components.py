"""Connected components of an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.frames import stored
from dockcast.operators.planning import lookup


def components(links_df: DataFrame) -> DataFrame:
    """Given edges between ``node`` and ``other``, map each ``node`` to its component's smallest node as ``root``.

    Roots and nodes with only self-loops are omitted. The algorithm alternates large-star and small-star steps
    (Kiveris et al., 2014), so even long chains converge in few iterations. Both steps use only min aggregations
    and joins whose skewed keys can be split, so no task has to collect all neighbors of a node.
    """
    node = F.col("node")
    other = F.col("other")
    root = F.col("root")
    edges_df = links_df.filter(node != other).select(
        F.greatest(node, other).alias("node"), F.least(node, other).alias("other")
    )
    while True:
        edges_df = stored(edges_df.distinct(), "links")
        symmetric_df = edges_df.unionByName(
            edges_df.select(other.alias("node"), node.alias("other"))
        )
        node_stats_df = symmetric_df.groupBy("node").agg(
            F.least(node, F.min(other)).alias("root"), F.count("*").alias("degree")
        )
        if not node_stats_df.filter((root < node) & (F.col("degree") > 1)).count():
            return edges_df.withColumnRenamed("other", "root")

        large_star_df = lookup(
            edges_df, node_stats_df.select(node.alias("other"), root), ["other"]
        ).select(node, root.alias("other"))
        min_neighbor_df = lookup(
            large_star_df,
            large_star_df.groupBy("node").agg(F.min(other).alias("root")),
            ["node"],
        )
        edges_df = min_neighbor_df.select(
            F.when(other == root, node).otherwise(other).alias("node"),
            root.alias("other"),
        )


def with_duplicate_classes(
    df: DataFrame,
    nodes_df: DataFrame,
    roots_df: DataFrame,
    summaries_df: DataFrame,
    id_field: str,
) -> DataFrame:
    """Add ``class_id``, ``n_links`` and ``kept`` to rows that have a ``row_id``.

    Rows with the same ``digest`` are the ``copies`` of one node in ``nodes_df``; a row with a null digest is a
    singleton. ``roots_df`` is the output of ``components``, and a node's ``links`` in ``summaries_df`` sum to its
    neighbor count. In each class, the row with the smallest ``id_field`` is kept and provides the ``class_id``.
    """
    record_id = F.col("row")[id_field]
    sort_key = F.struct(
        record_id.isNull().alias("last"), record_id.alias("id"), "row_id"
    )
    first_rows_df = (
        df.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min(sort_key).alias("first"))
    )
    node_roots_df = (
        nodes_df.join(first_rows_df, "digest")
        .join(
            summaries_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(roots_df, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    representatives_df = node_roots_df.groupBy("root").agg(
        F.min("first").alias("leader")
    )
    assignments_df = lookup(node_roots_df, representatives_df, ["root"]).select(
        "digest", "leader", "copies", "links"
    )
    representative = F.coalesce("leader", sort_key)
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    return lookup(df, assignments_df, ["digest"]).withColumns(
        {
            "class_id": representative["id"],
            "n_links": n_links,
            "kept": representative["row_id"] == F.col("row_id"),
        }
    )
