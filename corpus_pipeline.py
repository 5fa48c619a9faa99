"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. All but the last preserve their input
columns, including extra ones. Null or empty text passes every filter and is packed as a single
separator, text is never truncated, and empty input produces empty output. From line dedup onward,
rows with the same id are treated as one document and rows with a null id are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from wireloom.llm import queries
from wireloom.llm.decontamination import without_contaminated
from wireloom.llm.frames import stored
from wireloom.llm.line_dedup import without_repeated_lines
from wireloom.llm.minhash import SimilarityConfig
from wireloom.llm.near_duplicates import without_near_duplicates
from wireloom.llm.packing import pack_documents
from wireloom.llm.toxicity import drop_toxic_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    return drop_toxic_documents(docs, queries.toxicity_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and drop documents left empty as a result."""
    deduplicated_df = without_repeated_lines(docs)
    if "n_chars" not in deduplicated_df.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (similarity >= 0.8)."""
    return without_near_duplicates(docs, SimilarityConfig(threshold=0.8))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark in ``sf_dir``."""
    return without_contaminated(docs, queries.read_corpus(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks with their token ``ids`` and positions in 1,024-token sequences."""
    return queries.checksum_chunks(
        pack_documents(docs, queries.default_tokenizer_file()), "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet."""
    docs = queries.read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
