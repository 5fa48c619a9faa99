"""Cluster near-duplicate documents with MinHash LSH and sequential Bayesian verification.

Candidate pairs are never materialized as a table:

1. Texts are sketched, and identical shingle sets are deduplicated.
2. Overlapping LSH buckets are grouped into *neighbourhoods*. Each bucket is fully contained in one
   of them, so a text is shuffled to few tasks regardless of how many candidates it has.
3. Each neighbourhood is split into blocks of bounded size, and each block is compared with itself
   and with the first block. This connects a large cluster of near-duplicates in linear time.
4. Unmatched documents (``stray``), which did not join their neighbourhood's main cluster, are
   compared with all remaining blocks. This is the only superlinear step, and it is required for
   a complete result.
"""

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from wireloom.llm.arrays import CHUNK_BYTES
from wireloom.llm.frames import (
    deduplicate_documents,
    join_lookup,
    make_text_udf,
    with_group_min,
    without_ids,
)
from wireloom.llm.minhash import (
    SKETCH_SCHEMA,
    NearDuplicateLinker,
    SimilarityConfig,
    sketch,
)
from wireloom.llm.workers import release_memory
from wireloom.operators.graphs import connected_components
from wireloom.workspace import checkpoint, measure

BLOCK_BYTES = 6 * 2**20
# Per-row overhead added to each text's size. Also bounds the number of short texts in a block.
_ROW_BYTES = 2048
_SET_HASH_COLUMNS = ["set_high", "set_low"]
_LINKED_SCHEMA = "neighbourhood long, doc_id long, label long, stray boolean"


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the minimum ``doc_id`` in a connected component of near-duplicates, and only
    that document is marked ``kept``. Every link is verified on the full shingle sets. A task holds
    two blocks of about ``block_bytes`` at a time; the result does not depend on that size.

    Texts that are null or have no words have no shingles and are never linked. Long texts are not
    truncated. Rows that share an id count as one document (see :func:`deduplicate_documents`).
    Other columns are ignored, and empty input yields empty output.
    """
    documents = deduplicate_documents(docs.select(col("doc_id").cast("long"), "text"))
    sketch_udf = make_text_udf(
        functools.partial(sketch, similarity=similarity), SKETCH_SCHEMA
    )
    sketches = checkpoint(
        documents.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    members = checkpoint(
        _assign_neighbourhoods(sketches)
        .join(sketches.select("doc_id", "bands", "signature"), "doc_id")
        .join(documents.withColumn("text", make_valid_utf8("text")), "doc_id")
        .withColumn("weight", octet_length("text").cast("long") + _ROW_BYTES)
    )
    exploded_members = members.withColumn("neighbourhood", explode("neighbourhoods"))
    components = _merge_labels(
        _link_neighbourhoods(exploded_members, similarity, block_bytes)
    )

    labelled = (
        sketches.select("doc_id", "n_shingles", *_SET_HASH_COLUMNS)
        .join(components, "doc_id", "left")
        .withColumn("label", coalesce("label", "doc_id"))
    )
    return (
        with_group_min(labelled, _SET_HASH_COLUMNS, "label", "left")
        .select(
            "doc_id", "n_shingles", coalesce("least", "label").alias("component_id")
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def without_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that :func:`near_duplicate_groups` keeps, with all their columns."""
    documents = deduplicate_documents(docs)
    return without_ids(
        documents, near_duplicate_groups(documents, similarity).where("NOT kept")
    )


def _assign_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``neighbourhoods`` (at most one per band) for sets sharing a bucket.

    A bucket's neighbourhood id is the minimum ``doc_id`` within two hops. The hop limit prevents
    loosely chained buckets from merging into one large neighbourhood.
    """
    buckets = (
        sketches.where("n_shingles > 0")
        .groupBy(*_SET_HASH_COLUMNS)
        .agg(F.min("doc_id").alias("doc_id"), any_value("bands").alias("bands"))
        .select("doc_id", explode("bands").alias("bucket"))
    )
    first_hop = checkpoint(
        with_group_min(buckets, ["bucket"], "doc_id")
        .groupBy("doc_id")
        .agg(collect_set("least").alias("leaders"))
        .selectExpr(
            "doc_id", "array_min(leaders) AS home", "explode(leaders) AS leader"
        )
    )
    second_hop = with_group_min(first_hop, ["leader"], "home")
    return second_hop.groupBy("doc_id").agg(
        collect_set("least").alias("neighbourhoods")
    )


def _link_neighbourhoods(
    members: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return ``doc_id`` and ``label`` (the minimum connected id found) per document and tile.

    A tile is the unit of work for one task: one or two blocks of a neighbourhood.
    """
    linker_factory = functools.partial(
        NearDuplicateLinker,
        similarity=similarity,
        least_matches=similarity.least_matches(),
    )
    first_block_tiles = _build_first_block_tiles(members, block_bytes)
    first_pass = checkpoint(
        _link_tiles(first_block_tiles, _link_to_first_block, linker_factory)
    )
    if first_pass.where("stray").isEmpty():
        return first_pass.select("doc_id", "label")
    pending = members.join(
        first_pass.where("stray IS NOT NULL"), ["neighbourhood", "doc_id"]
    )
    second_pass = _link_tiles(
        _build_unmatched_tiles(pending, block_bytes), _link_unmatched, linker_factory
    )
    return checkpoint(first_pass.union(second_pass).select("doc_id", "label"))


def _blocks(row_bytes: Column, block_bytes: int) -> Column:
    return ceil(coalesce(F.sum(row_bytes), lit(0)) / block_bytes)


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("doc_id", block_count_col), col(block_count_col))


def _build_first_block_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles pairing a neighbourhood's first block with each of its other blocks.

    A neighbourhood with a single block gets a single tile.
    """
    block_counts = members.groupBy("neighbourhood").agg(
        _blocks(col("weight"), block_bytes).alias("blocks")
    )
    tiles_expr = "if(leading, sequence(1, greatest(blocks - 1, 1)), array(block))"
    return (
        join_lookup(
            members, block_counts.where("blocks > 1"), ["neighbourhood"], "left"
        )
        .fillna({"blocks": 1})
        .withColumn("block", _assign_block("blocks"))
        .withColumn("leading", col("block") == 0)
        .withColumn("pending", expr("NOT leading AND blocks > 2"))
        .withColumn("label", col("doc_id"))
        .withColumn("tile", explode(expr(tiles_expr)))
    )


def _build_unmatched_tiles(pending: DataFrame, block_bytes: int) -> DataFrame:
    """Pair each unmatched block with itself, other unmatched blocks and the main cluster blocks."""
    is_unmatched = col("stray")
    row_bytes = col("weight")
    block_counts = pending.groupBy("neighbourhood").agg(
        _blocks(when(is_unmatched, row_bytes), block_bytes).alias("stray_blocks"),
        _blocks(when(~is_unmatched, row_bytes), block_bytes).alias("main_blocks"),
    )
    main_block = col("stray_blocks") + _assign_block("main_blocks")
    partners_expr = "sequence(0, stray_blocks + if(stray, main_blocks, 0) - 1)"
    return (
        join_lookup(pending, block_counts.where("stray_blocks > 0"), ["neighbourhood"])
        .withColumn(
            "block",
            when(is_unmatched, _assign_block("stray_blocks")).otherwise(main_block),
        )
        .withColumn("partner", explode(expr(partners_expr)))
        .withColumn("leading", col("block") <= col("partner"))
        .withColumn("pending", lit(False))
        .withColumn("tile", sort_array(array("block", "partner")))
    )


def _link_tiles(
    tiles: DataFrame,
    link_fn: Callable[[NearDuplicateLinker, range, range], np.ndarray],
    linker_factory: Callable[[pa.Table], NearDuplicateLinker],
) -> DataFrame:
    """Apply ``link_fn`` to the ``leading`` rows and the remaining rows of each tile.

    ``link_fn`` returns a mask of unmatched rows, which is output as ``stray`` for ``pending`` rows.
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        rows = tile.sort_by([("leading", "descending"), ("doc_id", "ascending")])
        n_leading = np.count_nonzero(rows["leading"].to_numpy())
        linker = linker_factory(rows)
        is_unmatched = link_fn(linker, range(n_leading), range(n_leading, len(rows)))
        return pa.table(
            {
                "neighbourhood": rows["neighbourhood"],
                "doc_id": rows["doc_id"],
                "label": linker.labels,
                "stray": pa.array(is_unmatched, mask=~rows["pending"].to_numpy()),
            }
        )

    def link_and_release_memory(tile: pa.Table) -> pa.Table:
        linked = link_tile(tile)
        if tile.nbytes > CHUNK_BYTES:
            release_memory()
        return linked

    group_keys = ["neighbourhood", "tile"]
    columns = ["doc_id", "label", "leading", "pending", "bands", "signature", "text"]
    projected = tiles.select(*group_keys, *columns)
    return projected.groupBy(*group_keys).applyInArrow(
        link_and_release_memory, _LINKED_SCHEMA
    )


def _link_to_first_block(
    linker: NearDuplicateLinker, first: range, others: range
) -> np.ndarray:
    """Link a tile's rows and return a mask of those outside the main cluster.

    The main cluster is the largest within the first block alone, so all tiles agree on it.
    """
    linker.link(first, first)
    _, representatives, sizes = np.unique(
        linker.labels[first], return_index=True, return_counts=True
    )
    linker.link(range(others.stop), others)
    if not first:
        return np.ones(len(others), bool)
    return linker.labels != linker.labels[representatives[sizes.argmax()]]


def _link_unmatched(
    linker: NearDuplicateLinker, strays: range, others: range
) -> np.ndarray:
    linker.link(strays, others or strays)
    return np.zeros(others.stop, bool)


def _merge_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, transitively merging labels that share a document."""
    doc_labels = labels.distinct().withColumn(
        "first", F.min("label").over(Window.partitionBy("doc_id"))
    )
    min_labels = labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    label_edges = measure(
        doc_labels.where("label != first")
        .selectExpr("label AS src", "first AS dst")
        .distinct()
    )
    if not label_edges.count:
        return min_labels
    components = with_group_min(
        connected_components(label_edges.rows), ["leader"], "vertex"
    )
    relabelled = join_lookup(
        min_labels, components.selectExpr("vertex AS label", "least"), ["label"], "left"
    )
    return relabelled.select("doc_id", coalesce("least", "label").alias("label"))
