"""Run each corpus operator on a directory of tables, using production settings.

The directory contains ``documents`` (doc_id, text, ...), ``pages`` (page_id, url, html), ``labels``
(doc_id, quality, toxic) and ``benchmark`` (item_id, text). Large results are returned as digests
so that runs are easy to compare.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from wireloom.llm.block_training import fit_costs_to_markup
from wireloom.llm.decontamination import find_contamination
from wireloom.llm.line_dedup import remove_repeated_lines
from wireloom.llm.main_text import extract_main_text
from wireloom.llm.minhash import SimilarityConfig
from wireloom.llm.near_duplicates import near_duplicate_groups
from wireloom.llm.noisy_or import ToxicityModel
from wireloom.llm.packing import pack_documents
from wireloom.llm.quality_classifier import fit_quality, score_quality
from wireloom.llm.quality_rules import (
    BASE,
    STANDARD,
    STRICT,
    ablate_rules,
    apply_policy,
    build_quality_metrics,
)
from wireloom.llm.secret_scan import LITERAL, PATTERNS, scan_secrets
from wireloom.llm.toxicity import fit_toxicity, score_toxicity
from wireloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from wireloom.session import apply_scan_defaults
from wireloom.sources.tables import literal_dataframe, table_path

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(threshold=0.85)
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    apply_scan_defaults(spark)
    return spark.read.parquet(table_path(data_dir, table_name))


def default_tokenizer_file() -> Path:
    """Return the path to the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a block classifier fitted to the same pages' markup."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_costs_to_markup(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key metrics and its results under the base and standard policies."""
    return apply_policy(
        build_quality_metrics(read_corpus(spark, data_dir)), STANDARD
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE.keeps(col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "failed_rules",
        "policy",
    )


def quality_rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words recovered by removing each rule from each policy."""
    return ablate_rules(
        build_quality_metrics(read_corpus(spark, data_dir)), BASE, STANDARD, STRICT
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on an 80% split of the labels."""
    labels = _training_labels(spark, data_dir, "toxic", held_out=_fold_id(5) == 0)
    return fit_toxicity(read_corpus(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and spans. ``held_out`` marks the test set."""
    scored = score_toxicity(
        read_corpus(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        (_fold_id(5) == 0).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        _format_spans(col("offending"), "start", "end").alias("offending_spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is good. ``held_out`` marks the 25% test set."""
    docs = read_corpus(spark, data_dir)
    held_out = _fold_id(4) == 2
    forest = fit_quality(docs, _training_labels(spark, data_dir, "quality", held_out))
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return score_quality(docs, forest).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    rules = literal_dataframe(
        spark, URL_RULES, "action string, host string, path string"
    )
    return apply_url_rules(read_corpus(spark, data_dir, "pages"), rules)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document. The digest covers only pattern-based findings."""
    findings = col("findings")
    pattern_findings = F.filter(findings, lambda finding: finding.kind != LITERAL)
    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(findings.kind, kind -> kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PATTERNS
        ),
        sha2(_format_spans(pattern_findings, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(findings, "kind", "start", "end").alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the placement of each piece."""
    return checksum_chunks(
        pack_documents(read_corpus(spark, data_dir), default_tokenizer_file())
    )


def checksum_chunks(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return packed pieces with a checksum in place of their token IDs, plus any ``extra_cols``."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the copy to keep."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line spans that appear earlier in the corpus."""
    return remove_repeated_lines(read_corpus(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    contamination = find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("items").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        size("near_items").cast("long").alias("n_near_items"),
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_corpus(spark, data_dir, "labels")
    return labels.where(~held_out).select("doc_id", col(label_col).alias("label"))


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields joined by colons."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
