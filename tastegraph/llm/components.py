"""Connected components of the near-duplicate graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tastegraph.functions.numbers import hash_bucket
from tastegraph.llm.frames import GROUPS_PER_TASK, apply_to_groups
from tastegraph.session import task_count
from tastegraph.sources.scratch import materialize

STAR_EDGES_SCHEMA = "id bigint, parent bigint"


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract edges into stars, with one edge from each non-root id to the minimum id in its component."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(ids))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    is_child = parent != np.arange(len(ids))
    return ids[is_child], ids[parent[is_child]]


def _contract_links(links: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        list(to_star_edges(links["id"].to_numpy(), links["parent"].to_numpy())),
        ["id", "parent"],
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(id, component_id)`` for every non-root id in the two-column edge list ``links``.

    ``component_id`` is the component's root, its minimum id. Two steps alternate until every id points directly to
    its root (Kiveris et al., 2014): each task contracts its edges into stars, then pointer jumping replaces each
    parent with the grandparent. Edges are partitioned by their higher id, so the centre of a large star does not
    become a hot key. The number of edges never grows.
    """
    stars = materialize(
        links.toDF("id", "parent").mapInArrow(
            lambda batches: map(_contract_links, batches), STAR_EDGES_SCHEMA
        )
    )
    while stars.rows:
        num_groups = task_count(links.sparkSession, GROUPS_PER_TASK * stars.rows)
        bucketed = stars.frame.select(
            "id", "parent", hash_bucket(num_groups, "id").alias("group")
        )
        merged = materialize(
            apply_to_groups(
                bucketed,
                "group",
                num_groups,
                lambda group: pa.table(_contract_links(group)),
                STAR_EDGES_SCHEMA,
            )
        )
        parents = materialize(
            merged.frame.groupBy("id").agg(F.min("parent")).toDF("parent", "above")
        )
        compressed = merged.frame.join(parents.frame, "parent", "left").withColumn(
            "parent", coalesce("above", "parent")
        )
        stars = materialize(compressed, jumps=count("above"))
        if parents.rows == merged.rows and not stars.totals["jumps"]:
            break
    return stars.frame.select("id", col("parent").alias("component_id"))
