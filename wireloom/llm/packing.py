"""Pack tokenized documents into fixed-length training sequences.

Documents are tokenized once and stored as pieces: full context windows plus one shorter tail per
document. Only the histogram of piece lengths is collected to the driver. The packing plan built
from it maps each length and rank to a position, so placement is computed arithmetically.
"""

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    inline,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from wireloom.llm.arrays import (
    sizes_to_offsets,
    expand_group_indices,
    iter_chunk_slices,
)
from wireloom.llm.frames import join_lookup, stored, sanitize_text
from wireloom.llm.packing_plan import plan_runs
from wireloom.llm.tokenizing import BatchTokenizer
from wireloom.llm.workers import with_memory_release, configure_arrow_batch_size
from wireloom.sources.tables import literal_dataframe
from wireloom.workspace import checkpoint

_ID_BYTES = 4
# Each distinct word is encoded once per group of this size. Memory use is about 5x the group size.
_GROUP_BYTES = 32 * 2**20
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, shard long, rank long, ids binary"
_RUN_SCHEMA = "length long, first_rank long, count long, position long, stride long"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    window: int = 1024,
    separator: int = 0,
    max_padding: int = 8,
) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a sequence.

    Each document is encoded as its token IDs followed by ``separator``; ``doc_tokens`` is the
    total count. A piece holds ``length`` tokens from ``start``, stored in ``ids`` as little-endian
    uint32 values, and is placed in ``sequence_id`` at ``offset``. Sequences are numbered from 0
    and filled without gaps.

    Documents are split into full windows and a tail. A tail is split again only if it cannot be
    packed into a sequence with at most ``max_padding`` padding tokens, so only the last sequence
    may exceed that limit. With ``max_padding=window``, tails are never split.

    Null or empty text yields only the separator, and long texts are not truncated. Every row is
    packed, including those with null or duplicate IDs. Pieces of equal length are placed in input
    order. Other columns are ignored, and empty input produces empty output.
    """
    if window < 1 or max_padding < 0:
        raise ValueError("window must be positive, and max_padding not negative")
    pieces = stored(
        _tokenize_and_split(docs, Path(tokenizer_file), window, separator), "pieces"
    )
    counts = checkpoint(pieces.groupBy("length", "shard").count())
    histogram = np.zeros(window + 1, np.int64)
    for length, count in counts.groupBy("length").sum("count").collect():
        histogram[length] = count

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    rank_offsets = counts.select(
        "length", "shard", (running_count - col("count")).alias("before")
    )
    # Full windows hold most tokens. Joined separately, they need only one lookup row per shard
    # and no shuffle.
    full_windows, tails = (
        join_lookup(
            pieces.where(predicate), rank_offsets.where(predicate), ["length", "shard"]
        )
        for predicate in (col("length") == window, col("length") < window)
    )
    runs = literal_dataframe(
        docs.sparkSession, plan_runs(histogram, max_padding), _RUN_SCHEMA
    )
    placements = (
        join_lookup(full_windows.unionByName(tails), runs, ["length"])
        .withColumn("step", expr("before + rank - first_rank"))
        .where("step >= 0 AND step < count")
        .withColumn("position", expr("position + step * stride"))
    )
    return _split_at_sequence_boundaries(placements, window)


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, ``n_padding``, ``ids`` and ``segments`` per sequence.

    A sequence is padded to ``window`` unless its length is a power of two, in which case it can be
    batched separately. ``segments`` records the piece boundaries for building attention masks.
    """
    segment = struct("offset", "length", "doc_id", "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(segment)).alias("segments"),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    token_ids = aggregate("segments.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    pad_bytes = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        (padded_length - col("n_tokens")).alias("n_padding"),
        rpad(token_ids, (padded_length * _ID_BYTES).cast("int"), pad_bytes).alias(
            "ids"
        ),
        transform("segments", lambda piece: piece.dropFields("ids")).alias("segments"),
    )


def _tokenize_and_split(
    docs: DataFrame, tokenizer_file: Path, window: int, separator: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``window`` tokens.

    ``shard`` is the partition ID, and ``rank`` numbers the equal-length pieces in that partition.
    """
    compressed_tokenizer = zlib.compress(tokenizer_file.read_bytes(), 1)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        length_counts = np.zeros(window + 1, np.int64)
        for group in _group_chunks(batches):
            tokenizer = tokenizer or BatchTokenizer(
                zlib.decompress(compressed_tokenizer).decode()
            )
            encoded = tokenizer.encode([batch["text"] for batch in group])
            for batch, (ids, sizes) in zip(group, encoded, strict=True):
                delimited_ids = np.insert(
                    ids, sizes_to_offsets(sizes)[1:], separator
                ).astype("<u4")
                yield _pieces(batch["doc_id"], delimited_ids, sizes + 1, length_counts)

    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    return texts.mapInArrow(with_memory_release(tokenize_partition), _PIECE_SCHEMA)


def _group_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    group, group_bytes = [], 0
    for batch in batches:
        group += [batch[row_slice] for row_slice in iter_chunk_slices(batch["text"])]
        group_bytes += batch.nbytes
        if group_bytes >= _GROUP_BYTES:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def _pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_tokens: np.ndarray,
    length_counts: np.ndarray,
) -> pa.RecordBatch:
    window = len(length_counts) - 1
    doc_indices, piece_indices = expand_group_indices(
        (doc_tokens + window - 1) // window
    )
    lengths = np.minimum(doc_tokens[doc_indices] - piece_indices * window, window)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": piece_indices * window,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "shard": np.full(len(doc_indices), TaskContext.get().partitionId()),
            "rank": _assign_ranks(lengths, length_counts),
            "ids": [
                piece.tobytes()
                for piece in np.split(ids, sizes_to_offsets(lengths)[1:-1])
            ],
        }
    )


def _assign_ranks(lengths: np.ndarray, length_counts: np.ndarray) -> np.ndarray:
    """Rank pieces per length, continuing from ``length_counts``, which is updated in place."""
    batch_counts = np.bincount(lengths, minlength=len(length_counts))
    ranks = length_counts[lengths]
    ranks[np.argsort(lengths, kind="stable")] += expand_group_indices(batch_counts)[1]
    length_counts += batch_counts
    return ranks


def _split_at_sequence_boundaries(placements: DataFrame, window: int) -> DataFrame:
    length = col("length")
    capacity = window - col("position") % window
    head = struct(
        lit(0).cast("long").alias("skip"), least(length, capacity).alias("take")
    )
    overflow = struct(capacity.alias("skip"), (length - capacity).alias("take"))
    parts = placements.select("*", inline(array(head, overflow))).where("take > 0")
    return parts.selectExpr(
        "doc_id",
        "start + skip AS start",
        "take AS length",
        "doc_tokens",
        f"(position + skip) div {window} AS sequence_id",
        f"(position + skip) % {window} AS offset",
        f"substring(ids, int({_ID_BYTES} * skip + 1), int({_ID_BYTES} * take)) AS ids",
    )
