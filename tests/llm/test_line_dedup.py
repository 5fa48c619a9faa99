import random

import pytest

from tests.llm.corpora import collect_by_id, uses_python_udf, read_stored_texts, table
from wireloom.llm.line_dedup import remove_repeated_lines, without_repeated_lines
from wireloom.llm.queries import deduplicated_lines


def brute_force_line_dedup(texts, window=3):
    seen, expected = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = [] if text is None else text.split("\n")
        trimmed = [line.strip(" \t\r\v\f") for line in lines]
        non_blank_indices = [i for i, line in enumerate(trimmed) if line]
        removed = set()
        for start in range(len(non_blank_indices) - window + 1):
            window_indices = non_blank_indices[start : start + window]
            key = tuple(trimmed[i] for i in window_indices)
            if key in seen:
                removed.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(key)
        deduplicated = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        expected[doc_id] = (
            doc_id,
            text and deduplicated,
            len(lines),
            len(removed),
            sorted(removed),
        )
    return expected


def test_removes_later_occurrences_and_merges_overlapping_windows(spark):
    rows = [
        (7, "x\na\nb\nc\nd\ny"),
        (3, "a\nb\nc\nd"),
        (8, "a\nb\nz\nc\nd"),
        (9, "top\n a\r\n\nb\t\nc\nend"),
        (10, "p\nq\nr\n-\np\nq\nr"),
        (11, "b\nc\nd"),
    ]
    actual = collect_by_id(remove_repeated_lines(table(spark, rows)))
    assert {doc_id: row.text for doc_id, row in actual.items()} == {
        3: "a\nb\nc\nd",
        7: "x\ny",
        8: "a\nb\nz\nc\nd",
        9: "top\nend",
        10: "p\nq\nr\n-",
        11: "",
    }
    assert actual[7].removed_lines == [1, 2, 3, 4]


@pytest.mark.parametrize("window", [1, 3])
def test_random_and_edge_case_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    lines = ["a", "b", " a ", "é", "", " ", "ab", "c\r"]
    texts = {
        n: "\n".join(rng.choices(lines, k=rng.randint(0, 12))) for n in range(-5, 200)
    }
    texts |= {
        300: None,
        301: "\n\n\n",
        302: "\n".join(f"line {n % 30_000}" for n in range(90_000)),
    }
    actual = collect_by_id(remove_repeated_lines(table(spark, texts.items()), window))
    assert {
        doc_id: tuple(row) for doc_id, row in actual.items()
    } == brute_force_line_dedup(texts, window)


def test_sample_matches_brute_force_without_python_udfs(spark, sample_dir):
    result = deduplicated_lines(spark, sample_dir)
    assert not uses_python_udf(result)
    assert {
        row.doc_id: tuple(row) for row in result.collect()
    } == brute_force_line_dedup(read_stored_texts(sample_dir))


def test_deduplicates_by_id_and_drops_null_ids(spark):
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, None),
        (2, "z"),
        (None, "a\nb\nc"),
        (3, None),
    ]
    actual = collect_by_id(remove_repeated_lines(table(spark, rows)))
    assert {doc_id: row.text for doc_id, row in actual.items()} == {
        1: "a\nb\nc",
        2: "z",
        3: None,
    }


def test_filter_preserves_schema_and_drops_only_emptied_documents(spark):
    docs = table(
        spark, [(1, "a\nb\nc"), (2, "a\nb\nc\n"), (3, "a\nb\nc\nd"), (4, ""), (5, None)]
    )
    result = without_repeated_lines(docs)
    assert result.dtypes == docs.dtypes
    assert sorted((row.doc_id, row.text, row.lines) for row in result.collect()) == [
        (1, "a\nb\nc", "other"),
        (3, "d", "other"),
        (4, "", "other"),
        (5, None, "other"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(table(spark, [])).collect() == []
