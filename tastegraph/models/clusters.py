"""Cluster movies by shared raters using Louvain modularity optimization (based on Blondel et al., 2008)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tastegraph.functions.numbers import unit_hash
from tastegraph.operators.cooccurrence import PAIR_KEY, cooccurrence
from tastegraph.operators.graph import Graph, count_links
from tastegraph.operators.joins import lookup_join
from tastegraph.operators.propagation import Propagation, propagation
from tastegraph.sources.scratch import Stored, materialize

# Stop when an iteration or a level improves modularity by less than this.
MIN_MODULARITY_GAIN = 0.002


def cluster_movies(ratings: DataFrame | Stored) -> DataFrame:
    """Return ``(movie_id, cluster_id, cluster_size)``, weighting each edge by the number of common raters."""
    is_distinct_pair = col("movie_a") != col("movie_b")
    edges = cooccurrence(ratings).select(
        *PAIR_KEY, when(is_distinct_pair, col("pair_count")).otherwise(0)
    )
    graph = Graph.of(materialize(edges.toDF("src", "dst", "link_count")).frame)
    clusters = graph.name_groups(cluster_by_modularity(graph), "cluster")
    return clusters.select(col("page").alias("movie_id"), "cluster_id", "cluster_size")


def cluster_by_modularity(graph: Graph) -> DataFrame:
    """Return ``(id, label)`` cluster assignments for a graph with symmetric edges.

    Each level reassigns nodes while modularity improves, then contracts each cluster into one node for the next level.
    """
    assignments = graph.pages.frame.select("id", col("id").alias("label"))
    edges = graph.links.frame
    while (level_labels := _optimize_modularity(edges)) is not None:
        joined = lookup_join(
            assignments, level_labels.renamed("label", "merged"), ["label"], "left"
        )
        assignments = joined.select("id", coalesce("merged", "label").alias("label"))
        for endpoint in ("src", "dst"):
            labeled_edges = lookup_join(
                edges, level_labels.renamed(endpoint, "merged"), [endpoint]
            )
            edges = labeled_edges.drop(endpoint).withColumnRenamed("merged", endpoint)
        edges = materialize(count_links(edges)).frame
    return assignments


def _optimize_modularity(edges: DataFrame) -> Stored | None:
    """Return the best ``(id, label)`` assignment found from singleton clusters, or ``None`` if the gain is negligible."""
    degrees = edges.groupBy(col("src").alias("id")).agg(
        F.sum("link_count").cast("double").alias("degree")
    )
    nodes = materialize(degrees.withColumn("label", col("id")), total=F.sum("degree"))
    if not nodes.rows:
        return None
    total_degree = nodes.totals["total"]
    # Zero-weight self-loops make each node's current cluster a candidate too.
    non_loop_edges = edges.filter(col("src") != col("dst")).select(
        "src", "dst", "link_count"
    )
    history: list[tuple[float, Stored]] = []
    with propagation(
        non_loop_edges.union(nodes.frame.select("id", "id", lit(0)))
    ) as propagator:
        for iteration in itertools.count():
            reassigned = _reassign_nodes(propagator, nodes, total_degree, iteration)
            next_nodes = propagator.materialize(
                reassigned, quality=F.sum("worth") / total_degree, eager=F.max("eager")
            )
            history.append((next_nodes.totals["quality"], nodes))
            modularities = [modularity for modularity, _ in history]
            # Simultaneous moves can cancel out, so tolerate one iteration with too little gain.
            if not next_nodes.totals["eager"] or (
                iteration >= 2
                and max(modularities[-2:])
                < max(modularities[:-2]) + MIN_MODULARITY_GAIN
            ):
                break
            nodes = next_nodes
    best_modularity, best_nodes = max(history, key=lambda entry: entry[0])
    return (
        best_nodes.select("id", "label")
        if best_modularity >= modularities[0] + MIN_MODULARITY_GAIN
        else None
    )


def _reassign_nodes(
    propagator: Propagation, nodes: Stored, total_degree: float, iteration: int
) -> DataFrame:
    """Update the cluster assignments of all nodes synchronously.

    ``worth`` is a node's modularity contribution before the update, and ``eager`` is whether it found a better cluster.
    """
    cluster_degrees = nodes.derive(
        nodes.frame.groupBy("label").agg(F.sum("degree").alias("mass"))
    )
    node_state = nodes.derive(
        lookup_join(nodes.frame, cluster_degrees, ["label"]).select(
            "id", "degree", "label", "mass"
        )
    )
    messages = propagator.send(
        node_state.frame.select("id", "label", "mass").toDF(
            "id", "target", "target_mass"
        )
    )
    weights_to_cluster = messages.groupBy(
        col("dst").alias("id"), "target", "target_mass"
    ).agg(F.sum("link_count").alias("tie"))

    is_current_cluster = col("target") == col("label")
    other_members_degree = col("target_mass") - when(
        is_current_cluster, col("degree")
    ).otherwise(0.0)
    gain = col("tie") - col("degree") * other_members_degree / total_degree
    candidates = lookup_join(weights_to_cluster, node_state, ["id"]).groupBy(
        "id", "degree", "label", "mass"
    )
    best_candidates = candidates.agg(
        F.max(when(is_current_cluster, gain)).alias("worth"),
        F.max(struct(gain, is_current_cluster, "target_mass", "target")).alias("best"),
    )
    # To prevent oscillation, always move to a cluster of higher total degree, but accept other moves only half the time.
    target_key = struct(
        col("best.target_mass").alias("mass"), col("best.target").alias("label")
    )
    should_move = (target_key > struct("mass", "label")) | (
        unit_hash("id", lit(str(iteration))) < (0.5 if iteration else 0.0)
    )
    label = when(should_move, col("best.target")).otherwise(col("label")).alias("label")
    return best_candidates.select(
        "id",
        "degree",
        label,
        "worth",
        (col("best.target") != col("label")).alias("eager"),
    )
