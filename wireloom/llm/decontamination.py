"""Detect benchmark contamination in training documents using a positional index."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wireloom.llm.frames import deduplicate_documents, join_lookup, without_ids
from wireloom.llm.positional_index import PositionalIndex, term_of, words
from wireloom.workspace import measure


def find_benchmark_matches(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``start``, ``length`` and ``slack`` for each n-gram match.

    An n-gram is ``window`` consecutive words of an item's ``text``. A shorter item yields a single
    n-gram, and an item with no words yields none. ``slack`` is 0 for an exact match and up to
    ``slop`` for a near match (see :meth:`PositionalIndex.search`). N-grams are deduplicated across
    items before searching. The index can be reused for any number of benchmarks.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        "item_id", transform(words("text"), term_of).alias("terms")
    )
    starts = sequence(lit(1), greatest(size("terms") - window + 1, lit(1)))
    slices = transform(starts, lambda start: F.slice("terms", start, window))
    ngrams = measure(
        items.select("item_id", explode(slices).alias("terms"))
        .where(size("terms") > 0)
        .withColumn("phrase_id", xxhash64("terms"))
    )
    matches = index.search(ngrams.rows.select("phrase_id", "terms").distinct(), slop)
    item_lookup = replace(
        ngrams, rows=ngrams.rows.select("phrase_id", "item_id").distinct()
    )
    return join_lookup(matches, item_lookup, ["phrase_id"]).select(
        "doc_id", "item_id", "start", "length", "slack"
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Report each document's overlap with the benchmark, using :func:`find_benchmark_matches`.

    The output columns are ``doc_id``, ``n_words``, ``hit_words`` (word positions covered by an
    exact match), ``items`` (ids of items with an exact match), ``near_items`` (ids of items with
    only near matches, for review) and ``contaminated`` (whether ``hit_words`` is non-empty).

    Null or empty texts have no words, and texts are never truncated. Rows are deduplicated by id
    (see :func:`deduplicate_documents`). Duplicate items count once; items with a null id contribute
    to ``hit_words`` but are not listed. Other columns are ignored. Empty ``docs`` produces no rows,
    and an empty benchmark leaves all documents uncontaminated.
    """
    documents = deduplicate_documents(docs.select("doc_id", "text"))
    index = PositionalIndex.build(documents)
    is_exact = F.col("slack") == 0
    matches_by_doc = (
        find_benchmark_matches(index, benchmark, window, slop)
        .groupBy("doc_id")
        .agg(
            collect_set(when(is_exact, struct("start", "length"))).alias("spans"),
            collect_set(when(is_exact, F.col("item_id"))).alias("items"),
            collect_set("item_id").alias("all_items"),
        )
    )
    positions = transform(
        "spans", lambda hit: sequence(hit.start, hit.start + hit.length - 1)
    )
    array_cols = {
        "hit_words": array_distinct(flatten(positions)),
        "items": F.col("items"),
        "near_items": array_except("all_items", "items"),
    }
    return (
        documents.select("doc_id")
        .join(index.lengths(), "doc_id", "left")
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            coalesce("n_words", lit(0)).alias("n_words"),
            *(
                sort_array(coalesce(col, array())).alias(name)
                for name, col in array_cols.items()
            ),
        )
        .withColumn("contaminated", size("hit_words") > 0)
    )


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` would flag, preserving all columns."""
    documents = deduplicate_documents(docs)
    matches = find_benchmark_matches(
        PositionalIndex.build(documents), benchmark, window, slop=0
    )
    return without_ids(documents, matches)
