"""Partition a graph into regions: size-bounded subgraphs solved locally between shuffles.

A regular superstep advances one hop, so a high-diameter graph needs one job per layer. With
regions, a superstep crosses a whole region (block-centric processing; Yan et al., 2014). Regions
are the largest contraction clusters that fit in a task, so they do not depend on id assignment.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tallymark.operators.graph.contraction import contract
from tallymark.operators.graph.model import (
    join_endpoint_values,
    add_reverse_edges,
    to_undirected,
)
from tallymark.operators.skew import lookup_join
from tallymark.operators.stats import union_by_name
from tallymark.settings import REGION_LINKS
from tallymark.sources.scratch import Snapshot, snapshot

# Takes a region's users and its links, sorted by ``src``, with endpoints as user row indices.
RegionSolver = Callable[[pa.Table, pa.Table], pa.Table]


def fits_one_region(spark: SparkSession, link_count: int) -> bool:
    """Return whether ``link_count`` links fit in one region, as :func:`settle_rest` requires."""
    return link_count < REGION_LINKS.get(spark)


def settle_rest(
    users: DataFrame, links: DataFrame, link_count: int, solver: RegionSolver
) -> DataFrame:
    """Run ``solver`` on the remaining ``links``, which must fit in one region, in a single job.

    Isolated users bypass the solver task because their number is unbounded.
    """
    if not fits_one_region(links.sparkSession, link_count):
        raise ValueError(f"{link_count} links are too many for one region")
    endpoints_df = (
        add_reverse_edges(links).select(col("src").alias("user_id")).distinct()
    )
    linked_df, isolated_df = (
        lookup_join(users, endpoints_df, "user_id", 2 * link_count, how)
        for how in ("semi", "anti")
    )
    inputs = (df.withColumn("region", lit(0)) for df in (linked_df, links))
    return union_by_name(_apply_per_region(*inputs, solver), isolated_df)


@dataclass(frozen=True)
class Regions:
    """Region assignments (``members``), intra-region links (``inner``) and the rest (``outer``)."""

    members: Snapshot
    inner: DataFrame
    outer: DataFrame

    @classmethod
    def of(cls, links: DataFrame) -> Self:
        """Partition ``links`` (``src``, ``dst``). Users above the degree limit get no region."""
        max_weight = 2 * REGION_LINKS.get(links.sparkSession)
        degrees_df = (
            add_reverse_edges(links).groupBy("src").count().toDF("user_id", "weight")
        )
        users = snapshot(degrees_df, total=zeroifnull(F.sum("weight")))
        region_count = users.metrics["total"] // max_weight + 1
        clusters_df = users.df.withColumn("cluster", lit(0))
        if region_count > 1:
            clusters_df = _find_bounded_clusters(users, links, max_weight)
        # Small clusters share a region, which keeps link counts roughly balanced across regions.
        user_region = pmod("cluster", lit(region_count)).alias("region")
        members = snapshot(clusters_df.select("user_id", user_region))

        joined_df = join_endpoint_values(links, members.df, members.count)
        link_region = when(col("src_region") == col("dst_region"), col("src_region"))
        assigned_df = snapshot(
            joined_df.select(*links.columns, link_region.alias("region"))
        ).df
        is_inner = isnotnull("region")
        return cls(
            members,
            assigned_df.where(is_inner),
            assigned_df.where(~is_inner).drop("region"),
        )

    def settle(
        self, users: DataFrame, is_active: Column, solver: RegionSolver
    ) -> DataFrame:
        """Apply ``solver`` to each region with at least one user matching ``is_active``."""
        assigned_df = lookup_join(
            users, self.members.df, "user_id", self.members.count, "left"
        )
        active_df = assigned_df.where(is_active).select("region").distinct()
        inputs = (
            df.join(active_df, "region", "semi") for df in (assigned_df, self.inner)
        )
        return union_by_name(
            _apply_per_region(*inputs, solver),
            assigned_df.join(active_df, "region", "anti").drop("region"),
        )


def link_offsets(links: pa.Table, user_count: int) -> list[int]:
    """Return each user's CSR offset into the sorted links passed to a :data:`RegionSolver`."""
    return np.searchsorted(links["src"].to_numpy(), np.arange(user_count + 1)).tolist()


def _apply_per_region(
    users: DataFrame, links: DataFrame, solver: RegionSolver
) -> DataFrame:
    """Cogroup users and links by ``region`` and apply ``solver`` to each group."""
    schema = users.drop("region").schema
    columns = schema.names

    def solve_region(region_users: pa.Table, region_links: pa.Table) -> pa.Table:
        get_row_indices = pd.Index(region_users["user_id"].to_numpy()).get_indexer
        src, dst = (
            get_row_indices(region_links[endpoint].to_numpy())
            for endpoint in ("src", "dst")
        )
        local_links = region_links.drop_columns(["src", "dst"]).append_column(
            "src", [src]
        )
        local_links = local_links.append_column("dst", [dst]).filter(
            np.minimum(src, dst) >= 0
        )
        return solver(region_users.select(columns), local_links.sort_by("src"))

    return (
        users.groupBy("region")
        .cogroup(links.groupBy("region"))
        .applyInArrow(solve_region, schema)
    )


def _find_bounded_clusters(
    users: Snapshot, links: DataFrame, max_weight: int
) -> DataFrame:
    """Find each user's largest ``cluster`` with a total ``weight`` up to ``max_weight``, if any."""
    edges = snapshot(to_undirected(links))
    is_within_limit = col("weight") <= max_weight
    nodes, levels = users, []
    for level in contract(edges.df, edges.count):
        labelled_df = lookup_join(nodes.df, level.df, "user_id", level.count, "left")
        levels.append((labelled_df, nodes.count))
        merged_df = labelled_df.dropna().groupBy("label").sum("weight")
        nodes = snapshot(merged_df.toDF("user_id", "weight"))

    # Top-down: a node inherits its parent's cluster, or else starts one if it is within the limit.
    clusters_df = nodes.df.select(
        "user_id", when(is_within_limit, xxhash64("user_id")).alias("cluster")
    )
    for labelled_df, node_count in reversed(levels):
        inherited_df = lookup_join(
            labelled_df,
            clusters_df.toDF("label", "cluster"),
            "label",
            node_count,
            "left",
        )
        cluster = coalesce("cluster", when(is_within_limit, xxhash64("user_id"))).alias(
            "cluster"
        )
        clusters_df = snapshot(inherited_df.select("user_id", cluster)).df
    return clusters_df
