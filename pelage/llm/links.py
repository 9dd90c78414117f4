"""Cluster near duplicates from links between rows, without materializing all pairs in a cluster.

Exact duplicates are first reduced to one canonical row per group. Tasks then link canonical rows and emit
only a link count and one spanning forest edge for each. Spark merges the forests into connected components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pelage.runtime import materialize

LINK_SUMMARY_SCHEMA = "id long, root long, links long"

# Number of salt buckets per duplicate group, regardless of group size.
_NUM_SALTS = 512


def group_exact_duplicates(df: DataFrame) -> DataFrame:
    """Group rows with an ``id`` by their ``fingerprint``, which must not be null.

    Adds ``original`` (the group's minimum id), ``copies`` (the group size) and ``delegate`` (the minimum
    id in the row's salt bucket, used as a join key to propagate results back to the row).
    """
    salted = df.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(_NUM_SALTS)))
    fingerprint_window = Window.partitionBy("fingerprint")
    salt_buckets = (
        salted.groupBy("fingerprint", "salt")
        .agg(F.min("id").alias("delegate"), F.count("*").alias("copies"))
        .withColumns(
            {
                "original": F.min("delegate").over(fingerprint_window),
                "copies": F.sum("copies").over(fingerprint_window),
            }
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("fingerprint", "salt").orderBy("id")
    )
    grouped = salted.join(salt_buckets, ["fingerprint", "salt"])
    is_original = (F.col("id") == F.col("original")) & (row_number == 1)
    return materialize(grouped.withColumn("is_original", is_original).drop("salt"))


class LinkAccumulator:
    """Accumulates links between one tile's ``members`` and ``visitors`` as counts and a spanning forest."""

    def __init__(self, members: pa.RecordBatch, visitors: pa.RecordBatch):
        ids, copies = (
            np.concatenate([members[name], visitors[name]]) for name in ("id", "copies")
        )
        self.ids, first_idx, nodes = np.unique(
            ids, return_index=True, return_inverse=True
        )
        self.member_nodes, self.visitor_nodes = np.split(nodes, [members.num_rows])
        self.copies = copies[first_idx]
        self.links = np.zeros(len(self.ids), np.int64)
        self.roots = np.arange(len(self.ids))

    def add(self, member_rows: np.ndarray, visitor_rows: np.ndarray) -> None:
        left = self.member_nodes[member_rows]
        right = self.visitor_nodes[visitor_rows]
        np.add.at(self.links, left, self.copies[right])
        np.add.at(self.links, right, self.copies[left])
        while (needs_merge := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[needs_merge]]
            right = self.roots[right[needs_merge]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def to_batch(self) -> pa.RecordBatch:
        """Return one row per linked id, matching ``LINK_SUMMARY_SCHEMA``."""
        columns = {"id": self.ids, "root": self.ids[self.roots], "links": self.links}
        return pa.record_batch(columns).filter(self.links > 0)


def assign_clusters(grouped: DataFrame, link_summaries: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``group_exact_duplicates`` output. Exact duplicates count as linked."""
    link_summaries = materialize(link_summaries)
    components = connected_components(
        link_summaries.select("id", F.col("root").alias("other"))
    )
    canonical_links = (
        link_summaries.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(components, "id", "left")
    )
    bucket_links = (
        grouped.select("original", "delegate")
        .distinct()
        .join(canonical_links.withColumnRenamed("id", "original"), "original")
    )
    return grouped.join(bucket_links, ["original", "delegate"], "left").withColumns(
        {
            "n_links": F.coalesce("links", F.lit(0)) + F.col("copies") - 1,
            "component_id": F.coalesce("component_id", "original"),
        }
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-root node of the edges (``id``, ``other``) with its minimum reachable id, ``component_id``.

    In each iteration, a node takes its smallest neighbour as parent and then shortcuts to its grandparent, while
    all other edges are rewired to their endpoints' parents (Liu and Tarjan, 2019). Path lengths halve, the edge count
    never grows, and high-degree nodes appear only in partial aggregates and in joins that Spark splits when skewed.
    """
    low, high = F.col("low"), F.col("high")
    edges = edges.select(
        F.greatest("id", "other").alias("high"), F.least("id", "other").alias("low")
    )
    edges = edges.where(high != low)
    while True:
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        is_parent_edge = low == F.col("parent")
        endpoints = F.when(is_parent_edge, high).otherwise(F.col("parent")), F.coalesce(
            "low_parent", "low"
        )
        edges = materialize(
            edges.join(parents, "high")
            .join(parents.toDF("low", "low_parent"), "low", "left")
            .select(
                F.greatest(*endpoints).alias("high"),
                F.least(*endpoints).alias("low"),
                (~is_parent_edge | F.col("low_parent").isNotNull()).alias("moved"),
            )
            .where(high != low)
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        if not edges.where("moved").count():
            return edges.select(high.alias("id"), low.alias("component_id"))
