"""A positional inverted index of a corpus, built and searched using only DataFrame functions.

Postings are sorted by term within each partition, so building the index needs no shuffle. A search
first intersects the posting lists of each phrase's two rarest terms. The long posting lists of
common terms are checked only for the remaining candidate documents.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wireloom.llm.frames import (
    BROADCAST_BYTES,
    join_lookup,
    lower_ascii,
    stored,
    sanitize_text,
)
from wireloom.workspace import CheckpointResult, checkpoint, measure

# Words are delimited by non-alphanumeric ASCII characters. Java matches a character class of
# individual characters faster than one of ranges.
_WORD = "[^{}]+".format(
    "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)


def words(text: str | Column) -> Column:
    return regexp_extract_all(sanitize_text(text), lit(_WORD), 0)


def term_of(word: Column) -> Column:
    """Hash a word to its 64-bit term ID, lowercasing ASCII letters only."""
    return xxhash64(lower_ascii(word))


@dataclass(frozen=True)
class PositionalIndex:
    """A stored postings table with a ``term``, ``doc_id`` and ``position`` per word occurrence."""

    postings: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Index documents with unique IDs, writing to ``path`` or the shared scratch space."""
        tokens = documents.select(
            "doc_id", posexplode(words("text")).alias("position", "word")
        )
        postings = tokens.select(
            term_of(col("word")).alias("term"), "doc_id", "position"
        )
        return cls(stored(postings.sortWithinPartitions("term"), "postings", path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for each document with at least one word."""
        return self.postings.groupBy("doc_id").agg(count("*").alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``phrase_id``, ``doc_id``, ``start``, ``length`` and ``slack`` for every match.

        ``phrases`` must have a unique ``phrase_id`` and a non-empty array of ``terms``. A phrase
        matches at ``start`` if each term occurs at most ``slop`` words after its expected position
        and at least one occurs exactly there. ``slack`` is the largest such distance: 0 for an
        exact match, higher if words were inserted or transposed.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        query_terms = measure(
            phrases.select("phrase_id", posexplode("terms").alias("shift", "term"))
        )
        plans = checkpoint(self._rarest_first(query_terms))
        candidates = measure(self._candidates(plans, query_terms, slop))

        probes = join_lookup(
            candidates.rows, _with_size_bound(query_terms, plans), ["phrase_id"]
        ).select(
            *candidates.rows.columns, size("steps").alias("length"), inline("steps")
        )
        doc_ids = _with_size_bound(
            candidates, candidates.rows.select("doc_id").distinct()
        )
        if doc_ids.size > BROADCAST_BYTES:
            doc_ids = measure(doc_ids.rows)
        postings = join_lookup(
            self._lists(query_terms.rows, query_terms), doc_ids, ["doc_id"], "semi"
        )
        occurrence = struct("shift", (col("position") - col("shift")).alias("origin"))
        occurrences = (
            _join_near_origin(probes, postings, slop, "inner")
            .groupBy(*candidates.rows.columns, "length")
            .agg(collect_list(occurrence).alias("sightings"))
            .where(size("sightings") >= col("length"))
        )
        return _find_phrase_matches(occurrences, slop)

    def _lists(self, terms: DataFrame, query_terms: CheckpointResult) -> DataFrame:
        """Return the postings for ``terms``, a subset of ``query_terms``."""
        vocabulary = _with_size_bound(query_terms, terms.select("term").distinct())
        return join_lookup(self.postings, vocabulary, ["term"], "semi")

    def _rarest_first(self, query_terms: CheckpointResult) -> DataFrame:
        """Return each phrase's terms as ``steps``, sorted by ascending frequency.

        Phrases containing a term that is not in the index are dropped.
        """
        postings = self._lists(query_terms.rows, query_terms)
        frequencies = postings.groupBy("term").agg(count("*").alias("frequency"))
        step = struct(coalesce("frequency", lit(0)).alias("frequency"), "shift", "term")
        return (
            join_lookup(
                query_terms.rows,
                _with_size_bound(query_terms, frequencies),
                ["term"],
                "left",
            )
            .groupBy("phrase_id")
            .agg(sort_array(collect_list(step)).alias("steps"))
            .where("steps[0].frequency > 0")
        )

    def _candidates(
        self, plans: DataFrame, query_terms: CheckpointResult, slop: int
    ) -> DataFrame:
        """Return each ``origin`` implied by the rarest term where the next rarest also matches."""
        pairs = plans.selectExpr(
            "phrase_id",
            "steps[0].term AS term",
            "steps[0].shift AS shift",
            "coalesce(get(steps, 1), steps[0]) AS second",
        )
        anchors = join_lookup(
            self.postings, _with_size_bound(query_terms, pairs), ["term"]
        ).selectExpr(
            "phrase_id",
            "doc_id",
            "position - shift AS origin",
            "second.term",
            "second.shift",
        )
        second_postings = self._lists(pairs.select("second.term"), query_terms)
        matched_anchors = _join_near_origin(anchors, second_postings, slop, "semi")
        return matched_anchors.select("phrase_id", "doc_id", "origin")


def _with_size_bound(upper_bound: CheckpointResult, df: DataFrame) -> CheckpointResult:
    """Reuse a measured table's size for a DataFrame known to be no larger, avoiding a scan."""
    return replace(upper_bound, rows=df)


def _find_phrase_matches(occurrences: DataFrame, slop: int) -> DataFrame:
    """Return the start positions near each origin where every term occurs within ``slop``."""
    start = col("start")

    def slack_if_matched(slack: int) -> Column:
        hits = F.filter(
            "sightings", lambda hit: hit.origin.between(start, start + slack)
        )
        return when(size(array_distinct(hits["shift"])) == col("length"), slack)

    return (
        occurrences.withColumn(
            "start", explode(sequence(col("origin") - slop, "origin"))
        )
        .where(array_contains("sightings.origin", start))
        .withColumn("slack", coalesce(*map(slack_if_matched, range(slop + 1))))
        .where("slack IS NOT NULL")
        .select("phrase_id", "doc_id", "start", "length", "slack")
        .distinct()
    )


def _join_near_origin(
    probes: DataFrame, postings: DataFrame, slop: int, how: str
) -> DataFrame:
    """Join probes to their term's postings within ``slop`` words of ``origin`` plus ``shift``.

    The join key includes a position bucket, so the range join stays linear even when a document
    consists of one repeated word.
    """
    min_pos = col("origin") + col("shift") - slop
    span = 2 * slop
    bucket_size = 32 * slop + 1
    buckets = sequence(
        floor(min_pos / bucket_size), floor((min_pos + span) / bucket_size)
    )
    bucketed = postings.selectExpr(
        "doc_id AS in_doc",
        "term AS of_term",
        f"position div {bucket_size} AS in_zone",
        "position",
    )
    keys_match = expr("doc_id = in_doc AND term = of_term AND zone = in_zone")
    in_range = col("position").between(min_pos, min_pos + span)
    return probes.withColumn("zone", explode(buckets)).join(
        bucketed, keys_match & in_range, how
    )
