"""Iterative join-based graph algorithms that truncate lineage by materializing to the shared folder."""

import math
from contextlib import ExitStack

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstrata.functions.counters import row_count, sum_counters
from adstrata.operators.joins import join_summary, union_by_name
from adstrata.session import cached, materialize, with_settings

EDGES_PER_LANE = 100_000
STEPS_PER_SWEEP = 12
MAX_SWEEPS = 100
MIN_LINKS_PER_TASK = 25_000
MAX_LINKS_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, label each non-isolated `node` with the minimum node ID in its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), so a chain of n nodes takes about log n iterations instead of n.
    """
    node, neighbour = F.col("node"), F.col("other")
    oriented_edges = materialize(
        _orient_edges_descending(edges, node, neighbour).distinct()
    )
    while not _is_star_forest(oriented_edges):
        symmetric_edges = _with_smallest_neighbour(
            oriented_edges.select(_explode_edges((node, neighbour), (neighbour, node)))
        )
        large_star = _orient_edges_descending(
            symmetric_edges.filter(neighbour > node),
            neighbour,
            F.least(node, "smallest"),
        )
        with_min_neighbour = _with_smallest_neighbour(large_star.distinct())
        small_star = with_min_neighbour.select(
            _explode_edges((node, F.col("smallest")), (neighbour, F.col("smallest")))
        )
        oriented_edges = materialize(
            _orient_edges_descending(small_star, node, neighbour).distinct()
        )
    components = oriented_edges.select(
        _explode_edges((node, neighbour), (neighbour, neighbour))
    ).distinct()
    return components.withColumnRenamed("other", "component")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute the weighted PageRank (`rank`) of each `node` from (`source`, `target`, `weight`) edges.

    Ranks are proportional to the solution of visits = 1 + damping * (visits propagated along the edges),
    which also accounts for teleportation from dangling nodes. `residual` is the mass not yet propagated.
    Once it is below `tolerance` for all nodes, so is the relative error of every node's visits.
    """
    spark = nodes.sparkSession
    links = materialize(_build_salted_links(edges, damping))
    num_links = links.count()
    num_cores = spark.sparkContext.defaultParallelism
    # Every task in every step reports metrics to the driver, so only exceed the core count to cap partition size.
    num_partitions = max(
        1,
        min(num_cores, num_links // MIN_LINKS_PER_TASK),
        math.ceil(num_links / MAX_LINKS_PER_TASK),
    )
    # Each step's output is co-partitioned with the cached links, so a step needs one shuffle and the links are
    # never reshuffled. Disable AQE, which would coalesce partitions and break the co-partitioning.
    partitioning_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    nodes, links = with_settings(partitioning_conf, nodes, links)
    with cached(links.repartition("node", "lane")) as partitioned_links:
        state = nodes.selectExpr("node", "0 AS lane", "0D AS visits", "1D AS residual")
        for _ in range(MAX_SWEEPS):
            state = _extrapolate(_walk(state, partitioned_links))
            visits = F.when(F.col("lane") == 0, F.col("visits") + F.col("residual"))
            total_visits, max_residual = state.agg(
                F.sum(visits), F.max(F.abs("residual"))
            ).first()
            if total_visits is None or max_residual < tolerance:
                return state.filter("lane = 0").select(
                    "node", (visits / total_visits).alias("rank")
                )
    raise RuntimeError(
        f"the ranks did not settle within {MAX_SWEEPS * STEPS_PER_SWEEP} steps"
    )


def _explode_edges(*pairs: tuple[Column, Column]) -> Column:
    """Explode column pairs into one (`node`, `other`) row per pair."""
    return F.inline(
        F.array(
            *[F.struct(src.alias("node"), dst.alias("other")) for src, dst in pairs]
        )
    )


def _orient_edges_descending(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient each edge from its larger endpoint to its smaller one and drop self-loops."""
    endpoints = [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")]
    return edges.filter(src != dst).select(*endpoints)


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return join_summary(
        edges, edges.groupBy("node").agg(F.min("other").alias("smallest")), ["node"]
    )


def _is_star_forest(oriented_edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node, neighbour = F.col("node"), F.col("other")
    symmetric_edges = oriented_edges.select(
        _explode_edges((node, neighbour), (neighbour, node))
    )
    degrees = symmetric_edges.groupBy("node").agg(
        row_count("degree"), F.some(neighbour < node).alias("is_leaf")
    )
    return degrees.filter(F.col("is_leaf") & (F.col("degree") > 1)).isEmpty()


def _build_salted_links(edges: DataFrame, damping: float) -> DataFrame:
    """Compute the `share` of mass propagated from each (`node`, `lane`) to each (`target`, `target_lane`).

    `lane` is a salt that prevents join skew, with salt 0 representing the node itself. A high-degree node
    first forwards its visits to its salted copies, each of which holds a subset of its outgoing edges.
    """
    num_salts = F.when(
        F.count("*") > EDGES_PER_LANE, F.ceil(F.count("*") / EDGES_PER_LANE).cast("int")
    )
    source_stats = edges.groupBy("source").agg(
        F.sum("weight").alias("outgoing"), num_salts.alias("lanes")
    )
    transitions = join_summary(edges, source_stats, ["source"]).select(
        F.col("source").alias("node"),
        F.coalesce(F.pmod(F.hash("target"), "lanes") + 1, F.lit(0)).alias("lane"),
        "target",
        F.lit(0).alias("target_lane"),
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    salted_nodes = source_stats.selectExpr(
        "source AS node", "explode(sequence(1, lanes)) AS lane"
    )
    fanout_links = salted_nodes.selectExpr(
        "node", "0 AS lane", "node AS target", "lane AS target_lane", "1D AS share"
    )
    return transitions.unionByName(fanout_links)


def _walk(state: DataFrame, links: DataFrame) -> DataFrame:
    """Propagate residuals for one sweep and materialize the visits with one residual column per step.

    Intermediate steps are only cached, so losing an executor recomputes at most one sweep.
    """
    target_keys = [F.col("target").alias("node"), F.col("target_lane").alias("lane")]
    propagated_residual = F.sum(F.col("share") * F.col("residual")).alias("residual")
    # Co-partition all steps so that one task reads the same partition of each. Otherwise every step would need
    # its own tasks, each reporting metrics for the whole sweep to the driver.
    steps = [state.repartition("node", "lane")]
    with ExitStack() as stack:
        for _ in range(STEPS_PER_SWEEP):
            contributions = links.join(steps[-1].hint("shuffle_hash"), ["node", "lane"])
            steps.append(
                stack.enter_context(
                    cached(contributions.groupBy(*target_keys).agg(propagated_residual))
                )
            )
        residuals = union_by_name(
            *[
                df.withColumnRenamed("residual", f"step_{step}")
                for step, df in enumerate(steps)
            ]
        )
        return materialize(
            residuals.groupBy("node", "lane").agg(*sum_counters(residuals.columns[2:]))
        )


def _extrapolate(sweep_df: DataFrame) -> DataFrame:
    """Combine the steps of a sweep to minimize the residual (reduced rank extrapolation).

    This removes the slowly decaying error components and cuts the number of steps by about two thirds.
    """
    step_cols = [f"step_{step}" for step in range(STEPS_PER_SWEEP + 1)]
    scaled = sweep_df.selectExpr(
        *step_cols, f"greatest(visits + {' + '.join(step_cols)}, 1) AS scale"
    )
    grouped_by_step = scaled.select(
        "*", F.posexplode(F.array(*step_cols)).alias("line", "factor")
    ).groupBy("line")
    inner_products = grouped_by_step.agg(
        F.array(*[F.expr(f"sum(factor * {step} / scale)") for step in step_cols])
    ).collect()
    gram = np.zeros((len(step_cols), len(step_cols)))
    for row_idx, values in inner_products:
        gram[row_idx] = values

    coefficients = np.eye(len(step_cols))[-1]
    if gram.diagonal().all():
        norms = np.sqrt(gram.diagonal())
        regularized_gram = gram / np.outer(norms, norms) + 1e-13 * np.eye(
            len(step_cols)
        )
        coefficients = np.linalg.solve(regularized_gram, 1 / norms) / norms
        coefficients /= coefficients.sum()

    def weighted_sum(weights: np.ndarray) -> Column:
        return sum(
            F.col(step) * float(weight)
            for step, weight in zip(step_cols, weights, strict=True)
        )

    visits = F.col("visits") + weighted_sum(1 - coefficients.cumsum())
    return sweep_df.select(
        "node",
        "lane",
        visits.alias("visits"),
        weighted_sum(coefficients).alias("residual"),
    )
