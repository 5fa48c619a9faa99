"""Deduplicate runs of lines across a corpus using only built-in DataFrame functions.

Each sliding window of lines (three by default) is hashed. Only hashes and positions are shuffled
to find duplicate windows; the duplicate line numbers are then joined back to each document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wireloom.llm.frames import deduplicate_documents, with_group_min

_TRIM_CHARACTERS = " \t\r\v\f"


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove duplicate line windows and report the lines removed from each document.

    The output columns are ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed_lines`` and
    ``removed_lines`` (zero-based line numbers).

    A window is ``window`` consecutive non-blank lines, compared after trimming whitespace. Its
    first occurrence is the one with the lowest ``doc_id``, then the lowest line number. A line is
    removed if any later occurrence covers it, whether in the same document or another. All other
    lines are preserved exactly.

    Null texts stay null and have zero lines. Texts shorter than a window are unchanged, and full
    duplicates become empty. Texts are never truncated. Rows are deduplicated by id (see
    :func:`deduplicate_documents`), other columns are ignored, and empty input produces no rows.
    """
    annotated_docs = _mark_repeats(docs.select("doc_id", "text"), window)
    return annotated_docs.select(
        "doc_id",
        "text",
        coalesce(size("lines"), lit(0)).cast("long").alias("n_lines"),
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "removed_lines",
    )


def without_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Deduplicate lines as in :func:`remove_repeated_lines`, preserving all input columns.

    Documents reduced to whitespace are dropped; those that were already null or blank are kept.
    """
    became_blank = (size("removed_lines") > 0) & (
        btrim("text", lit(_TRIM_CHARACTERS + "\n")) == ""
    )
    remaining = _mark_repeats(docs, window).where(~became_blank)
    return remaining.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _mark_repeats(docs: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one line")
    documents = deduplicate_documents(docs)
    duplicates = with_group_min(
        _hash_line_windows(documents, window), ["high", "low"], "place"
    )
    lines_to_remove = (
        duplicates.where("place != least")
        .groupBy(col("place.doc_id").alias("doc_id"))
        .agg(collect_list(sequence("place.first", "last")).alias("ranges"))
        .select(
            "doc_id", sort_array(array_distinct(flatten("ranges"))).alias("covered")
        )
    )
    annotated_docs = (
        documents.select("doc_id", struct("*").alias("row"))
        .join(lines_to_remove, "doc_id", "left")
        .withColumn("lines", split("row.text", "\n"))
        .withColumn("removed_lines", coalesce("covered", array().cast("array<int>")))
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "covered")
    deduped_text = array_join(
        transform(retained_indices, lambda i: col("lines")[i]), "\n"
    )
    is_unchanged = col("covered").isNull()
    return annotated_docs.withColumn(
        "text", when(is_unchanged, col("row.text")).otherwise(deduped_text)
    )


def _hash_line_windows(documents: DataFrame, window: int) -> DataFrame:
    """Return each window's 128-bit hash (``high``, ``low``), start ``place`` and ``last`` line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        hashes = struct(xxhash64(line), xxhash64(lit(1), line))
        return when(
            line != "", struct(line_number.alias("number"), hashes.alias("hashes"))
        )

    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_TRIM_CHARACTERS))
    )
    lines = documents.select(
        "doc_id", array_compact(transform(trimmed, hash_line)).alias("lines")
    )
    n_windows = greatest(size("lines") - window + 1, lit(0))
    shifted = [
        F.slice("lines", shift + 1, n_windows).alias(f"line{shift}")
        for shift in range(window)
    ]
    hash_cols = [f"line{shift}.hashes" for shift in range(window)]
    return lines.select("doc_id", inline(arrays_zip(*shifted))).select(
        xxhash64(*hash_cols).alias("high"),
        xxhash64(lit(1), *hash_cols).alias("low"),
        struct("doc_id", col("line0.number").alias("first")).alias("place"),
        col(f"line{window - 1}.number").alias("last"),
    )
