import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    collect_by_id,
    lower_ascii,
    generate_words,
    uses_python_udf,
    read_stored_texts,
    table,
)
from wireloom.llm import frames
from wireloom.llm.decontamination import (
    find_benchmark_matches,
    find_contamination,
    without_contaminated,
)
from wireloom.llm.positional_index import PositionalIndex
from wireloom.llm.queries import benchmark_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def index_item_windows(items, window):
    ngram_index = defaultdict(set)
    for item_id, text in items.items():
        if words := split(text):
            for start in range(max(len(words) - window + 1, 1)):
                ngram_index[tuple(words[start : start + window])].add(item_id)
    return ngram_index


def brute_force_contamination(texts, items, window=10):
    """Return the word count, matched positions and matched item ids for each document."""
    ngram_index = index_item_windows(items, window)
    expected = {}
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in texts.items():
        words = split(text)
        matched_positions = set()
        matched_items = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_items |= item_ids
        expected[doc_id] = (
            len(words),
            sorted(matched_positions),
            sorted(matched_items),
        )
    return expected


def test_sample_matches_brute_force_without_python_udfs(spark, sample_dir):
    result = benchmark_contamination(spark, sample_dir)
    assert not uses_python_udf(result)
    actual = collect_by_id(result)
    expected = brute_force_contamination(
        read_stored_texts(sample_dir), read_stored_texts(sample_dir, "benchmark")
    )
    assert actual.keys() == expected.keys()
    assert any(row.contaminated for row in actual.values())
    for doc_id, (n_words, positions, item_ids) in expected.items():
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        assert actual[doc_id][1:6] == (
            n_words,
            len(positions),
            len(item_ids),
            digest,
            bool(positions),
        )


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, -1])
def test_edge_case_texts_and_items_match_brute_force(
    spark, as_if_huge, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    long_item = generate_words(1, 14)
    items = {
        2: " ".join(long_item),
        10: " ".join(long_item[2:12]),
        3: "Élan, VITAL!",
        4: "solo",
        5: "la " * 12,
        6: None,
        7: "?!",
    }
    texts = {
        1: "Before; " + ",\n".join(long_item) + " after",
        2: " ".join(long_item[:9]),
        3: "élan vital, but Élan_vital",
        4: "SOLO",
        5: "la " * 30_000,
        6: None,
        7: "",
        8: " ".join(generate_words(2, 60_000) + long_item[-10:]),
    }
    result = find_contamination(
        table(spark, texts.items()), table(spark, items.items(), BENCHMARK_SCHEMA)
    )
    assert {
        row.doc_id: row[1:4] for row in result.collect()
    } == brute_force_contamination(texts, items)


def test_proximity_search_on_stored_index_matches_brute_force(spark, tmp_path):
    rng, window, slop = random.Random(0), 4, 2
    texts = {n: " ".join(rng.choices("abcdefg", k=40)) for n in range(25)}
    items = {n: " ".join(rng.choices("abcdefgh", k=n)) for n in range(1, 8)}
    expected = []
    for ngram, item_ids in index_item_windows(items, window).items():
        for doc_id, text in texts.items():
            word_by_pos = dict(enumerate(text.split()))
            for start in range(-slop - window, len(word_by_pos)):
                distances = [
                    next(
                        (
                            d
                            for d in range(slop + 1)
                            if word_by_pos.get(start + offset + d) == word
                        ),
                        None,
                    )
                    for offset, word in enumerate(ngram)
                ]
                if None not in distances and min(distances) == 0:
                    expected += [
                        (doc_id, n, start, len(ngram), max(distances)) for n in item_ids
                    ]
    PositionalIndex.build(table(spark, texts.items()), str(tmp_path / "index"))
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    actual = find_benchmark_matches(
        index, table(spark, items.items(), BENCHMARK_SCHEMA), window, slop
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_inserted_word_yields_near_match_without_contamination(spark):
    item = generate_words(3, 10)
    docs = table(
        spark, [(1, " ".join([*item[:5], "extra", *item[5:]])), (2, " ".join(item))]
    )
    benchmark = table(spark, [(9, " ".join(item))], BENCHMARK_SCHEMA)
    actual = collect_by_id(find_contamination(docs, benchmark))
    assert (actual[1].contaminated, actual[1].near_items) == (False, [9])
    assert (actual[2].contaminated, actual[2].near_items) == (True, [])
    assert (
        without_contaminated(docs, benchmark).collect()
        == docs.where("doc_id = 1").collect()
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = table(spark, [(1, "x a b"), (1, "x a b"), (None, "a b"), (2, "c")])
    benchmark = table(spark, [(5, "a b"), (5, "a b"), (None, "c")], BENCHMARK_SCHEMA)
    assert sorted(map(tuple, find_contamination(docs, benchmark).collect())) == [
        (1, 3, [1, 2], [5], [], True),
        (2, 1, [0], [], [], True),
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    (row,) = find_contamination(
        table(spark, [(1, "a")]), table(spark, [], BENCHMARK_SCHEMA)
    ).collect()
    assert tuple(row) == (1, 1, [], [], [], False)
