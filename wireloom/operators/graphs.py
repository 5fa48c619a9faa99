"""Graph algorithms on an edge DataFrame with columns ``src`` and ``dst``.

Every iteration is a join and an aggregation, checkpointed to shared storage. Skew from high-degree
vertices is handled by salting outgoing edges and partially aggregating over incoming edges.
"""

import functools
import itertools
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from wireloom.functions.columns import sum_columns
from wireloom.operators.skew import Salting, fits_broadcast, find_hot_keys, lookup_join
from wireloom.operators.unions import union_all
from wireloom.workspace import CheckpointResult, checkpoint, measure, estimate_row_bytes

# Most graphs converge in fewer iterations than this and need no shortcut edges.
ITERATIONS_BEFORE_SHORTCUTS = 16


class OutgoingEdges(ExitStack):
    """Context manager for repeatedly joining checkpointed edges to vertex values on ``src``.

    Values too large to broadcast use a shuffle join. The edges are salted, partitioned and
    sorted only once, and stay cached until the ``with`` block exits.
    """

    _KEY = (*Salting.COLUMNS, "src")

    def __init__(self, links: DataFrame):
        super().__init__()
        self._links = links

    def join(self, vertex_values: DataFrame, size: int) -> DataFrame:
        """Join the edges to ``vertex_values``, whose measured size is at most ``size`` bytes."""
        if fits_broadcast(vertex_values.sparkSession, size):
            return self._links.join(broadcast(vertex_values), "src")
        return self._arranged.join(self._salting.right(vertex_values), list(self._KEY))

    @functools.cached_property
    def _salting(self) -> Salting:
        return Salting(["src"], find_hot_keys(self._links, ["src"]))

    @functools.cached_property
    def _arranged(self) -> DataFrame:
        salted_edges = (
            self._salting.left(self._links).sortWithinPartitions(*self._KEY).persist()
        )
        self.callback(salted_edges.unpersist)
        salted_edges.count()
        return salted_edges


def symmetrise_edges(links: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    attribute_cols = [name for name in links.columns if name not in ("src", "dst")]
    return links.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *attribute_cols
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``vertex`` of an undirected graph to ``leader``, its component's representative.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each vertex merges into the
    vertex with the lowest hash among itself and its neighbours, with a new seed per iteration.
    The graph shrinks by a constant factor per iteration, regardless of its diameter.
    """
    remaining_edges = measure(links.select("src", "dst"))
    mappings = []
    for seed in itertools.count():
        mappings.append(measure(_choose_representatives(remaining_edges.rows, seed)))
        contracted = _follow(
            _follow(remaining_edges.rows, "src", mappings[-1]), "dst", mappings[-1]
        )
        canonical_edges = contracted.where("src != dst").selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        remaining_edges = measure(canonical_edges.distinct())
        if not remaining_edges.count:
            break
    representatives = mappings.pop()
    while mappings:
        representatives = measure(
            _follow(mappings.pop().rows, "leader", representatives)
        )
    return representatives.rows


def _choose_representatives(links: DataFrame, seed: int) -> DataFrame:
    def sort_key(vertex_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), vertex_col).alias("rank"), col(vertex_col).alias("name")
        )

    representative = F.min(least(sort_key("src"), sort_key("dst")))["name"]
    return (
        symmetrise_edges(links)
        .groupBy(col("src").alias("vertex"))
        .agg(representative.alias("leader"))
    )


def _follow(
    rows: DataFrame, column: str, representatives: CheckpointResult
) -> DataFrame:
    """Replace each vertex in ``column`` with its representative, if it has one."""
    lookup = representatives.rows.selectExpr(f"vertex AS {column}", "leader AS _leader")
    joined = lookup_join(rows, replace(representatives, rows=lookup), [column], "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def propagate_min_labels(
    seeds: DataFrame, links: DataFrame, offer: str, chained: str
) -> DataFrame:
    """Propagate labels from ``seeds`` and return the minimum ``label`` reaching each ``vertex``.

    The ``way`` column holds the edge attribute, which two SQL expressions interpret. ``offer``
    computes the candidate label sent to an edge's destination from ``way`` and the source's
    ``label``. ``chained`` combines the attributes of two consecutive edges, ``earlier`` and
    ``way``. Either may evaluate to null, meaning no candidate or no valid path.

    Only vertices whose label just decreased send messages, and iteration stops when there are
    none. If convergence is slow, shortcut edges let labels traverse a chain in logarithmic time.
    """
    links = checkpoint(links.select("src", "dst", "way"))
    labels = _measure_labels(seeds.select("vertex", "label", lit(True).alias("fell")))
    labels = _propagate_labels(labels, links, offer, range(ITERATIONS_BEFORE_SHORTCUTS))
    if labels.metrics["frontier_size"]:
        links = union_all([links, *_iter_shortcut_edges(links, chained)])
        labels = _propagate_labels(labels, links, offer, itertools.count())
    return labels.rows.drop("fell")


def _measure_labels(labels: DataFrame) -> CheckpointResult:
    return measure(
        labels, frontier_size=F.sum(when(col("fell"), estimate_row_bytes(labels)))
    )


def _propagate_labels(
    labels: CheckpointResult, links: DataFrame, offer: str, iterations: Iterable[int]
) -> CheckpointResult:
    with OutgoingEdges(links) as outgoing:
        for _ in iterations:
            if not labels.metrics["frontier_size"]:
                break
            frontier = labels.rows.where("fell").selectExpr("vertex AS src", "label")
            candidate_labels = (
                outgoing.join(frontier, labels.metrics["frontier_size"])
                .selectExpr("dst AS vertex", f"{offer} AS label", "NULL AS held")
                .where("label IS NOT NULL")
            )
            labels = _measure_labels(
                labels.rows.selectExpr("vertex", "label", "label AS held")
                .union(candidate_labels)
                .groupBy("vertex")
                .agg(
                    expr("min(label) AS label"),
                    expr("NOT min(label) <=> min(held) AS fell"),
                )
            )
    return labels


def _iter_shortcut_edges(links: DataFrame, chained: str) -> Iterator[DataFrame]:
    """Yield shortcut edges for paths of length 2, 4, 8 and so on, using pointer jumping.

    Only one incoming edge is followed per vertex, so each path length adds at most one edge per
    vertex. A full self-join would produce every pair of neighbours of a high-degree vertex.
    """
    parent_edges = links.groupBy("dst").agg(expr("min(struct(src, way)) AS link"))
    paths = measure(parent_edges.select("link.src", "dst", "link.way"))
    for _ in range(paths.count.bit_length()):
        prefixes = paths.rows.selectExpr(
            "src AS origin", "dst AS src", "way AS earlier"
        )
        doubled_paths = lookup_join(
            paths.rows, replace(paths, rows=prefixes), ["src"]
        ).selectExpr("origin AS src", "dst", f"{chained} AS way")
        paths = measure(doubled_paths.where("src != dst AND way IS NOT NULL"))
        if not paths.count:
            return
        yield paths.rows


def page_rank(links: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run PageRank and return ``vertex``, ``in_links``, ``out_links`` and ``score``.

    ``links`` must hold distinct directed edges. The score of dangling vertices (those with no
    outgoing edges) is redistributed evenly, so scores sum to 1. Their total is therefore 1 minus
    the other scores, and all but the last iteration can skip them and their incoming edges. In a
    client-server network, that skips most edges.
    """
    links = checkpoint(links.select("src", "dst"))
    endpoints = links.selectExpr(
        "stack(2, src, 0, 1, dst, 1, 0) AS (vertex, in_links, out_links)"
    )
    degree_aggs = sum_columns("in_links", "out_links")
    vertices = measure(endpoints.groupBy("vertex").agg(*degree_aggs))
    uniform_score = 1 / max(vertices.count, 1)

    def update_scores(
        ranks: CheckpointResult, outgoing: OutgoingEdges, targets: DataFrame
    ) -> CheckpointResult:
        contributions = ranks.rows.selectExpr(
            "vertex AS src", "score / out_links AS share"
        )
        incoming = outgoing.join(contributions, ranks.size).selectExpr(
            "dst", "0L", "0L", "share"
        )
        base_score = (1 - damping * (ranks.metrics["total"] or 0)) * uniform_score
        scores = (
            targets.selectExpr("*", "0D AS share")
            .union(incoming)
            .groupBy("vertex")
            .agg(*degree_aggs, (base_score + damping * F.sum("share")).alias("score"))
        )
        return measure(scores, total=F.sum("score"))

    non_dangling = vertices.rows.where("out_links > 0")
    ranks = measure(
        non_dangling.withColumn("score", lit(uniform_score)), total=F.sum("score")
    )
    non_dangling_ids = replace(ranks, rows=non_dangling.selectExpr("vertex AS dst"))
    with OutgoingEdges(
        checkpoint(lookup_join(links, non_dangling_ids, ["dst"], "semi"))
    ) as pruned_edges:
        for _ in range(iterations - 1):
            ranks = update_scores(ranks, pruned_edges, ranks.rows.drop("score"))
    with OutgoingEdges(links) as all_edges:
        return update_scores(ranks, all_edges, vertices.rows).rows
