import itertools
import math
import random
import re

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_by_id,
    lower_ascii,
    generate_words,
    read_stored_texts,
    table,
)
from wireloom.llm.minhash import NearDuplicateLinker, SimilarityConfig, sketch
from wireloom.llm.near_duplicates import (
    BLOCK_BYTES,
    near_duplicate_groups,
    without_near_duplicates,
)
from wireloom.llm.queries import NEAR_DUPLICATE_SIMILARITY, near_duplicate_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_groups(texts, threshold_percent=85):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return {
        n: (n, len(shingle_sets[n]), min(groups[n]), n == min(groups[n]))
        for n in shingle_sets
    }


def collect_groups(result_df):
    return {doc_id: tuple(row) for doc_id, row in collect_by_id(result_df).items()}


def generate_near_duplicates(seed, count):
    """Repeatedly copy and mutate texts so that many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    variants = [generate_words(seed, 150)]
    while len(variants) < count:
        variant = list(rng.choice(variants))
        for _ in range(rng.choice([0, 1, 1, 2, 3, 4])):
            variant[rng.randrange(len(variant))] = f"edit{rng.random()}"
        variants.append(variant)
    return [" ".join(words) for words in variants]


def test_sample_matches_brute_force(spark, sample_dir):
    expected = brute_force_groups(read_stored_texts(sample_dir))
    assert collect_groups(near_duplicate_documents(spark, sample_dir)) == expected


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 20_000])
def test_large_transitive_groups_match_brute_force_across_block_sizes(
    spark, block_bytes
):
    variants = generate_near_duplicates(1, 300) + generate_near_duplicates(2, 40)
    texts = dict(
        zip(
            random.Random(0).sample(range(-500, 500), len(variants)),
            variants,
            strict=True,
        )
    )
    expected = brute_force_groups(texts)
    assert 20 < sum(is_kept for *_, is_kept in expected.values()) < 200
    result_df = near_duplicate_groups(
        table(spark, texts.items()), NEAR_DUPLICATE_SIMILARITY, block_bytes
    )
    assert collect_groups(result_df) == expected


def test_inclusive_threshold_and_edge_case_texts(spark):
    at_threshold = generate_words(1, 104)
    below_threshold = generate_words(2, 104)
    long_words = generate_words(3, 200_000)
    texts = {
        1: " ".join(at_threshold),
        2: " ".join(at_threshold[:89]),
        3: " ".join(below_threshold),
        4: " ".join(below_threshold[:88]),
        5: "Two\tWORDS",
        6: " two words\n",
        7: "É",
        8: "é",
        9: None,
        10: None,
        11: "",
        12: " \n",
        13: " ".join(long_words),
        14: " ".join(long_words[9:]),
        15: "la " * 5,
        16: "la " * 900,
        17: "la " * 4,
    }
    actual = collect_groups(
        near_duplicate_groups(table(spark, texts.items()), NEAR_DUPLICATE_SIMILARITY)
    )
    assert actual == brute_force_groups(texts)
    assert [
        doc_id for doc_id, *_, is_kept in sorted(actual.values()) if not is_kept
    ] == [2, 6, 14, 16]


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = table(
        spark, [(2, "a b"), (2, "a b"), (3, "A B"), (None, "a b"), (4, None)]
    )
    expected = docs_df.where("doc_id IN (2, 4)").distinct().collect()
    assert sorted(without_near_duplicates(docs_df).collect()) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.95])
def test_false_negative_rate_at_threshold_is_bounded(threshold):
    similarity = SimilarityConfig(threshold, miss_probability=1e-4)
    assert (1 - threshold**similarity.band_rows) ** similarity.bands <= 1e-4
    prune_probability = 0
    for batch, min_matches in enumerate(similarity.least_matches(), 1):
        n_hashes = batch * similarity.batch_hashes
        assert similarity.posterior(min_matches - 1, n_hashes) < 1e-4
        prune_probability += sum(
            math.comb(n_hashes, matches)
            * threshold**matches
            * (1 - threshold) ** (n_hashes - matches)
            for matches in range(min_matches)
        )
    assert prune_probability < 3e-4


def test_dissimilar_candidates_are_pruned_before_exact_comparison(monkeypatch):
    shared_words = generate_words(1, 100)
    texts = pa.array(
        [" ".join(shared_words + generate_words(seed, 100)) for seed in (2, 3)]
    )
    columns = sketch(texts, NEAR_DUPLICATE_SIMILARITY) | {
        "text": texts,
        "label": [1, 2],
        "bands": [[0], [0]],
    }
    monkeypatch.setattr(
        NearDuplicateLinker, "_similar", lambda *_: pytest.fail("compared in full")
    )
    linker = NearDuplicateLinker(
        pa.table(columns),
        NEAR_DUPLICATE_SIMILARITY,
        NEAR_DUPLICATE_SIMILARITY.least_matches(),
    )
    linker.link(range(2), range(2))
    assert linker.labels.tolist() == [1, 2]
