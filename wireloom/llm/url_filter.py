"""Match URLs against host and path allow/block rules without joining pages to the rules.

A URL's *lookup keys* are all the rules that could match it: each parent domain combined with each
path prefix that has the length of some rule's path. The first pass finds the corpus keys that are
false positives in a Bloom filter of the rules. A filter cascade built from those is exact for this
corpus and takes a few bytes per rule, so the second pass evaluates every page without a shuffle.
"""

import functools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    flatten,
    greatest,
    inline,
    least,
    left,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wireloom.llm.arrays import to_list_array
from wireloom.llm.bloom_cascade import Level, build_level, build_cascade, contains
from wireloom.llm.frames import lower_ascii
from wireloom.workspace import measure

ALLOW, BLOCK = "allow", "block"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_cascade: int = 2_000_000,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and the ``verdict`` per page.

    ``rules`` has ``action`` (allow or block), ``host`` and ``path``. A rule matches its host and
    all subdomains when its path is a prefix of the URL's path. The longest match takes precedence;
    ties go to block, then to the rule that sorts last. If nothing matches, ``rule`` is null and
    the verdict is ``default``. Rules without a host are ignored, and rules without a path match
    every path. Rule lists longer than ``rules_per_cascade`` are partitioned to limit the data
    collected and broadcast per cascade.

    The host follows the first ``://``, with ASCII letters lowercased, and the path ends before
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Long URLs are not
    truncated. Each input row produces one output row, even with a null or duplicate id. Other
    columns are ignored, and empty input returns an empty result.
    """
    measured_rules = measure(
        _normalise_rules(rules),
        labels=F.max(size(split("host", "[.]"))),
        path_lengths=collect_set(F.length("path")),
        **{action: count_if(col("action") == action) for action in (ALLOW, BLOCK)},
    )
    if (
        measured_rules.metrics[ALLOW] + measured_rules.metrics[BLOCK]
        < measured_rules.count
    ):
        raise ValueError(f"a rule's action must be {ALLOW} or {BLOCK}")
    keyed_pages = _with_lookup_keys(
        pages,
        measured_rules.metrics["labels"] or 1,
        sorted(measured_rules.metrics["path_lengths"]),
    )
    total_keys = keyed_pages.select(F.sum(size("keys"))).first()[0] or 0

    best_match = lit(None).cast("struct<length int, action string, rule string>")
    for action in (ALLOW, BLOCK):
        num_buckets = math.ceil(measured_rules.metrics[action] / rules_per_cascade)
        action_rules = measured_rules.rows.where(col("action") == action)
        digests = action_rules.select(_digest(concat("host", "path")).alias("digest"))
        for bucket in range(num_buckets):
            bucket_digests = digests.where(
                pmod(F.hash("digest"), lit(num_buckets)) == bucket
            )
            is_listed = _cascade_contains(
                pages.sparkSession,
                _build_filter_cascade(bucket_digests, keyed_pages, total_keys),
            )
            keyed_pages = keyed_pages.withColumn(f"{action}{bucket}", is_listed)
            matches = zip_with(
                "keys", f"{action}{bucket}", functools.partial(_rule_priority, action)
            )
            best_match = greatest(best_match, array_max(matches))
    return keyed_pages.withColumn("best", best_match).select(
        "page_id",
        "host",
        "path",
        "best.rule",
        coalesce("best.action", lit(default)).alias("verdict"),
    )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    valid_rules = rules.where(col("host") != "")
    return valid_rules.select(
        "action", lower_ascii(col("host")).alias("host"), path.alias("path")
    )


def _with_lookup_keys(
    pages: DataFrame, max_labels: int, path_lengths: list[int]
) -> DataFrame:
    """Return each page's ``host``, ``path``, lookup ``keys`` and their ``digests``."""
    url, url_pattern = coalesce("url", lit("")), "://([^/?#]*)([^?#]*)"
    parsed_pages = pages.select(
        "page_id",
        lower_ascii(regexp_extract(url, url_pattern, 1)).alias("host"),
        regexp_extract(url, url_pattern, 2).alias("path"),
    )
    depths = sequence(lit(1), least(size(split("host", "[.]")), lit(max_labels)))
    rule_path_lengths = lit(path_lengths).cast("array<int>")
    prefix_lengths = F.filter(
        rule_path_lengths, lambda length: length <= F.length("path")
    )

    def build_keys_at_depth(depth: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -depth)
        return transform(
            prefix_lengths, lambda length: concat(domain, left("path", length))
        )

    keyed_pages = parsed_pages.withColumn(
        "keys", flatten(transform(depths, build_keys_at_depth))
    )
    return keyed_pages.withColumn("digests", transform("keys", _digest))


def _digest(key: Column) -> Column:
    return array(xxhash64(key), xxhash64(lit(1), key))


def _rule_priority(action: str, key: Column, is_listed: Column) -> Column:
    fields = (
        F.length(key).alias("length"),
        lit(action).alias("action"),
        key.alias("rule"),
    )
    return when(is_listed, struct(*fields))


def _digests_to_numpy(digests: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(digests).to_numpy().view(np.uint64).reshape(-1, 2)


def _build_filter_cascade(
    rule_digests: DataFrame, keyed_pages: DataFrame, total_keys: int
) -> list[Level]:
    """Build a cascade, sizing the first level for about one corpus false positive per member."""
    members = _digests_to_numpy(rule_digests.toArrow()["digest"])
    first_level = build_level(
        members, max((total_keys // max(len(members), 64)).bit_length(), 1)
    )
    candidates = (
        keyed_pages.select(
            "digests",
            _cascade_contains(keyed_pages.sparkSession, [first_level]).alias("passes"),
        )
        .select(inline(arrays_zip("digests", "passes")))
        .where("passes")
        .distinct()
    )
    return build_cascade(
        first_level, members, _digests_to_numpy(candidates.toArrow()["digests"])
    )


def _cascade_contains(spark: SparkSession, levels: list[Level]) -> Column:
    """Return a boolean array column marking which of a page's ``digests`` are in the cascade."""
    broadcast_levels = spark.sparkContext.broadcast([tuple(level) for level in levels])

    def look_up(digests: pa.Array) -> pa.Array:
        is_member = contains(
            [Level(*level) for level in broadcast_levels.value],
            _digests_to_numpy(digests.flatten()),
        )
        return to_list_array(is_member, digests.value_lengths().to_numpy())

    return arrow_udf(look_up, "array<boolean>")("digests")
