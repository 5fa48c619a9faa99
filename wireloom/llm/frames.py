"""DataFrame utilities shared by the corpus operators."""

import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    make_valid_utf8,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wireloom.llm.arrays import iter_chunk_slices
from wireloom.llm.workers import release_memory, configure_arrow_batch_size
from wireloom.operators.skew import lookup_join
from wireloom.workspace import CheckpointResult, measure, new_scratch_path

# Tables up to this measured size are broadcast; larger ones use a shuffle join.
BROADCAST_BYTES = 32 * 2**20
# The salts used by each key are tracked as a bitmask in a single long.
_NUM_SALTS = 64


def sanitize_text(column: str | Column) -> Column:
    """Coerce the column to valid UTF-8 and replace nulls with empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only the letters A-Z, using ``lower`` as a fast path for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def make_text_udf(
    compute: Callable[[pa.Array], Mapping[str, Any]], schema: str
) -> Callable[[str | Column], Column]:
    """Create an Arrow UDF that maps each text to a struct of ``schema``, without a shuffle.

    ``compute`` receives about a megabyte of complete, non-null texts at a time and returns one
    array of values per field.
    """
    configure_arrow_batch_size(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def compute_struct(texts: pa.Array) -> pa.Array:
        results = compute(texts)
        columns = [pa.array(results[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(columns, fields=fields)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [compute_struct(texts[rows]) for rows in iter_chunk_slices(texts)]
            )
        release_memory()

    # Mark as nondeterministic so the optimizer does not repeat the UDF in each downstream filter.
    text_udf = arrow_udf(compute_batches, return_type).asNondeterministic()
    return lambda column: text_udf(sanitize_text(column))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row with the maximum text and dropping null ids.

    Texts are shuffled only if an initial scan of the ids finds duplicates.
    """
    valid_docs = docs.where(col("doc_id").isNotNull())
    if not valid_docs.groupBy("doc_id").count().where("count > 1").count():
        return valid_docs
    sort_key = struct(col("text"))
    deduplicated = valid_docs.groupBy("doc_id").agg(
        max_by(struct("*"), sort_key).alias("row")
    )
    return deduplicated.select("row.*")


def with_group_min(
    rows: DataFrame, keys: Sequence[str], value: str, how: str = "inner"
) -> DataFrame:
    """Add a ``least`` column holding the minimum ``value`` in each group of ``keys``.

    Rows in single-row groups are dropped, or get null if ``how`` is "left". Groups can be of any
    size: they are partially aggregated before the shuffle and joined back on salted keys, in
    partitions that adaptive query execution can split further.
    """
    salted = rows.withColumn("salt", pmod(F.hash(*rows.columns), lit(_NUM_SALTS)))
    group_stats = salted.groupBy(*keys).agg(
        F.min(value).alias("least"),
        count("*").alias("members"),
        expr("bit_or(shiftleft(1L, salt))").alias("salts"),
    )
    salted_minimums = (
        group_stats.where("members > 1")
        .withColumn("salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1))))
        .where("getbit(salts, salt) = 1")
        .select(*keys, "salt", "least")
    )
    return salted.join(salted_minimums, [*keys, "salt"], how).drop("salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | CheckpointResult,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join ``lookup`` if its measured size allows; otherwise salt the hot join keys."""
    checkpoint = lookup if isinstance(lookup, CheckpointResult) else measure(lookup)
    if checkpoint.size <= BROADCAST_BYTES:
        return rows.join(broadcast(checkpoint.rows), list(keys), how)
    return lookup_join(rows, checkpoint, keys, how)


def without_ids(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents whose ``doc_id`` appears in ``rejected``.

    The anti join shuffles texts only if the rejected ids are too large to broadcast.
    """
    ids = measure(rejected.select("doc_id").distinct())
    rejected_ids = broadcast(ids.rows) if ids.size <= BROADCAST_BYTES else ids.rows
    return documents.join(rejected_ids, "doc_id", "anti").select(documents["*"])


def stored(rows: DataFrame, purpose: str, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table (default: shared scratch space) and read it back."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, purpose)
    rows.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        path, compression="zstd"
    )
    return spark.read.schema(rows.schema).parquet(path)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a 0/1 ``label`` for at most ``max_rows`` labelled documents.

    Documents are sampled by a hash of the id, so the training set is deterministic. Null labels
    are ignored, and conflicting labels for a document resolve to the maximum.
    """
    documents = deduplicate_documents(docs.select("doc_id", "text"))
    sampled_labels = (
        labels.where(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("label").cast("boolean").cast("int")).alias("label"))
        .join(documents.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return documents.join(broadcast(sampled_labels), "doc_id")
