import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_id,
    generate_paragraphs,
    read_stored_texts,
    table,
)
from wireloom.llm.measurements import MEASUREMENTS, measure_texts
from wireloom.llm.quality_rules import (
    BASE,
    RULES,
    STANDARD,
    STRICT,
    ablate_rules,
    apply_policy,
    build_quality_metrics,
)
from wireloom.llm.queries import quality_rule_ablation, quality_rule_verdicts

BASE_MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
FRAGMENTS = [
    *" \n\r\t\x0b\x00\x1c\xa0#é🙂",
    "a ",
    "b ",
    "a\n",
    "a long word of many bytes",
]


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_measurements_match_brute_force(texts):
    counts = measure_texts(pa.array(texts))
    assert list(zip(*(counts[name] for name in BASE_MEASUREMENTS))) == list(
        map(brute_force, texts)
    )


def test_computes_all_measurements_for_single_text():
    counts = measure_texts(pa.array(["- Go on...\n\n- Go on...\n42 É\x01�"]))
    assert [counts[name][0] for name in MEASUREMENTS] == [
        *(8, 21, 0, 1, 6),
        *(5, 2, 5, 2),
        *(2, 6, 2, 8, 2),
        *(3, 3, 2, 2, 2),
    ]


def test_policies_and_ablations_use_persisted_metrics(spark, tmp_path):
    clean_text = generate_paragraphs(1, 120)
    texts = {
        1: clean_text,
        2: generate_paragraphs(1, 50),
        3: generate_paragraphs(1, 49),
        4: clean_text.upper(),
        5: clean_text.replace(".", ""),
        6: "- " + clean_text.replace(".", "").replace("\n", "\n- "),
        7: clean_text.replace(" ", "## "),
        8: clean_text + " " + clean_text,
    }
    build_quality_metrics(table(spark, texts.items()), str(tmp_path / "ledger"))
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))
    assert {
        n: row.failed_rules
        for n, row in collect_by_id(apply_policy(metrics_df)).items()
    } == {
        1: "",
        2: "",
        3: "too_few_words",
        4: "shouting",
        5: "unpunctuated",
        6: "unpunctuated,bullet_list",
        7: "symbol_heavy",
        8: "repeated_phrases,duplicate_lines",
    }
    for policy, expected_ids in (
        (BASE, {1, 2, 4, 5, 6, 7}),
        (STANDARD, {1, 2, 5}),
        (STRICT, {1, 2}),
    ):
        assert (
            collect_by_id(apply_policy(metrics_df, policy).where("kept")).keys()
            == expected_ids
        )
    ablation = {
        row[:2]: row[2:] for row in ablate_rules(metrics_df, STANDARD, STRICT).collect()
    }
    assert len(ablation) == 2 * len(RULES)
    assert ablation["standard-1", "unpunctuated"] == (2, 3, 1, 124)
    assert ablation["strict-1", "unpunctuated"] == (2, 2, 1, 120)
    assert ablation["strict-1", "bullet_list"] == (1, 2, 0, 0)


def test_sample_matches_brute_force_and_agrees_with_labels(spark, sample_dir):
    actual = collect_by_id(quality_rule_verdicts(spark, sample_dir))
    for doc_id, text in read_stored_texts(sample_dir).items():
        row = actual[doc_id]
        assert row[1:6] == brute_force(text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    labeled_rows = [(actual[label["doc_id"]], label["quality"]) for label in labels]
    label_matches = [
        row.kept == quality for row, quality in labeled_rows if not row.base_failed
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)
    ablation_df = quality_rule_ablation(spark, sample_dir).where(
        f"policy = '{STANDARD.version}'"
    )
    assert ablation_df.first().kept == sum(row.kept for row in actual.values())


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_paragraphs(2, 300_000)
    rows = [(1, None), (1, ""), (None, " "), (2, long_text), (2, long_text)]
    actual = apply_policy(build_quality_metrics(table(spark, rows))).collect()
    assert Counter(
        (row.doc_id, row.n_words, row.failures, row.kept) for row in actual
    ) == {
        (1, 0, 1, False): 2,
        (None, 0, 1, False): 1,
        (2, 300_000, 0, True): 2,
    }
    empty_df = build_quality_metrics(table(spark, []))
    assert (
        apply_policy(empty_df).collect() == ablate_rules(empty_df, BASE).collect() == []
    )
