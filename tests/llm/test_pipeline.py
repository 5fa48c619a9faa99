from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import collect_by_id, generate_paragraphs, generate_words, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = " ".join(generate_words(500, 12))


def write_corpus(spark, output_dir, texts, labels):
    rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in texts
    ]
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{output_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    benchmark_df = table(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string")
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    single_line_text = " ".join(generate_words(501, 200))
    # The insult is made up for the test.
    texts = [
        (n, generate_paragraphs(n, 120) + " You grump. Grump!" * (n < 20))
        for n in range(100)
    ]
    texts += [
        (100, generate_paragraphs(30, 120)),
        (101, generate_paragraphs(31, 120) + "\nOnly this is new."),
        (102, single_line_text),
        (103, single_line_text + " and more"),
        (104, generate_paragraphs(104, 50) + " " + BENCHMARK_TEXT),
        (105, None),
        (106, ""),
        (107, generate_paragraphs(107, 100_000)),
        (108, "Twice."),
        (108, "Twice."),
        (None, "No id."),
    ]
    labels = [(n, int(n < 20)) for n in range(100)]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts, labels)


def test_each_stage_removes_only_expected_documents(
    spark, corpus_dir, tmp_path, request
):
    docs_df, removed_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        input_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == input_df.dtypes
        ids_before, ids_after = (
            Counter(row.doc_id for row in df.collect()) for df in (input_df, docs_df)
        )
        removed_ids[name] = set(ids_before - ids_after)
    assert removed_ids == {
        "toxicity": set(range(20)),
        "line_dedup": {100, 108, None},
        "near_dedup": {103},
        "decontamination": {104},
    }
    retained_docs = collect_by_id(docs_df)
    assert (retained_docs[101].text, retained_docs[101].n_chars) == (
        "Only this is new.",
        17,
    )
    assert retained_docs[101].score == "other"

    def count_tokens_by_doc(pieces_df):
        return dict(pieces_df.groupBy("doc_id").sum("length").collect())

    token_counts = count_tokens_by_doc(pack(spark, docs_df, corpus_dir))
    assert (
        token_counts.keys() == retained_docs.keys()
        and token_counts[105] == token_counts[106] == 1
    )
    executor_losses = request.getfixturevalue("losses")
    assert (
        count_tokens_by_doc(corpus_pipeline.run(spark, corpus_dir)) == token_counts
        and executor_losses
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
