import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import collect_by_id, generate_paragraphs, table
from wireloom.llm.boosted_trees import BoostingParams, Forest
from wireloom.llm.frames import sample_labelled_documents
from wireloom.llm.noisy_or import ToxicityModel
from wireloom.llm.quality_classifier import fit_quality, score_quality
from wireloom.llm.queries import quality_scores, toxicity_scores
from wireloom.llm.toxicity import fit_toxicity, score_toxicity, drop_toxic_documents

LABEL_SCHEMA = "doc_id long, label int"
SCORERS = [
    (toxicity_scores, "toxic", 5, 0, 0.5),
    (quality_scores, "quality", 4, 2, 0.7),
]


@pytest.mark.parametrize(("query", "name", "folds", "fold", "threshold"), SCORERS)
def test_held_out_recall_is_high_for_each_class(
    spark, large_sample_dir, query, name, folds, fold, threshold
):
    actual = collect_by_id(query(spark, large_sample_dir))
    assert (
        len(actual)
        == pq.read_metadata(f"{large_sample_dir}/documents.parquet").num_rows
    )
    for doc_id, row in actual.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    labels = pq.read_table(f"{large_sample_dir}/labels.parquet").to_pylist()
    for value in (0, 1):
        rows = [actual[label["doc_id"]] for label in labels if label[name] == value]
        assert np.mean([row.predicted == value for row in rows if row.held_out]) > 0.85


@pytest.mark.parametrize(("query", "name", "folds", "fold", "threshold"), SCORERS)
def test_held_out_labels_do_not_affect_scores(
    spark, sample_dir, tmp_path, query, name, folds, fold, threshold
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    for label in labels:
        label[name] ^= zlib.crc32(str(label["doc_id"]).encode()) % folds == fold
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    texts = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet", row_group_size=100)
    assert collect_by_id(query(spark, str(tmp_path))) == collect_by_id(
        query(spark, sample_dir)
    )


def test_model_trained_on_document_labels_flags_sentences_with_unseen_word_forms(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(300):
        words = generate_paragraphs(doc_id, 100).split(" ")
        for _ in range(3 if doc_id % 5 == 0 else 0):
            # Insert a synthetic toxic term with varying suffixes.
            words.insert(
                rng.randrange(90), "grump" + rng.choice(["y", "s", "ish", "o"])
            )
        rows.append((doc_id, " ".join(words)))
    labels = table(spark, [(n, int(n % 5 == 0)) for n in range(300)], LABEL_SCHEMA)
    model = fit_toxicity(table(spark, rows), labels)
    assert list(model.weights) == ["grump"]

    text = "Zéño 3.5 ka. You “GRUMPER”, you!\nBa do\nSuch grumpness"
    docs = table(spark, [(1, text), (2, generate_paragraphs(999, 200_000))])
    actual = collect_by_id(score_toxicity(docs, model))
    toxic_spans = actual[1].offending
    assert [text[span.start : span.end] for span in toxic_spans] == [
        "You “GRUMPER”, you!",
        "Such grumpness",
    ]
    non_toxic_prob = (1 - model.leak) * np.prod(
        [1 - span.score for span in toxic_spans]
    )
    assert (actual[1].score, actual[1].n_sentences) == (
        pytest.approx(1 - non_toxic_prob),
        4,
    )
    assert actual[2].score < 0.01
    assert (
        drop_toxic_documents(docs, model).collect()
        == docs.where("doc_id = 2").collect()
    )


def test_toxicity_score_counts_each_distinct_matching_word_once():
    model = ToxicityModel({"grump": 3.0, "oaf ": 3.0}, leak=0.0)
    texts = ["grumpy", "grumpy grumpy grumpy", "oaf", "grumpy grumps", "grumpy oaf"]
    p_one, p_two = (1 / (1 + np.exp(4 - 3 * n_words)) for n_words in (1, 2))
    assert model.score(pa.array(texts), 0.2)["score"] == pytest.approx(
        [p_one, p_one, p_one, p_two, p_two]
    )


def test_forest_learns_feature_interaction_and_matches_manual_traversal():
    values = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((values[:, 0] > 0.3) ^ (values[:, 2] > -0.5)).astype(int)
    forest = Forest.fit(values[:2000], labels[:2000], BoostingParams(trees=30, depth=3))
    assert np.mean((forest.predict(values[2000:]) > 0.5) == labels[2000:]) > 0.98
    for row in values[:20]:
        margin = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert forest.predict(row[None])[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    docs = table(spark, [(n, "text") for n in (*range(50), 1, None)])
    edge_case_labels = table(
        spark, [(1, 0), (1, 1), (2, None), (None, 1), (99, 1), (3, 0)], LABEL_SCHEMA
    )
    assert sorted(
        map(tuple, sample_labelled_documents(docs, edge_case_labels, 9).collect())
    ) == [
        (1, "text", 1),
        (3, "text", 0),
    ]
    assert (
        sample_labelled_documents(
            docs, table(spark, [(n, 1) for n in range(99)], LABEL_SCHEMA), 9
        ).count()
        == 9
    )


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]
)
def test_fit_and_score_handle_edge_case_rows(spark, fit, score):
    long_text = generate_paragraphs(1, 200_000)
    docs = table(
        spark, [(1, None), (2, ""), (3, long_text), (3, long_text), (None, "?!")]
    )
    model = fit(docs, table(spark, [(1, 0), (2, 1), (3, 0)], LABEL_SCHEMA))
    actual = score(docs, model).collect()
    assert [row.doc_id for row in actual] == [1, 2, 3, 3, None]
    assert all(0 <= row.score <= 1 for row in actual)
    assert (actual[0].score, actual[2].score) == (actual[1].score, actual[3].score)
    assert score(table(spark, []), model).collect() == []


def test_models_trained_on_empty_input_are_neutral(spark):
    empty_docs = table(spark, [])
    empty_labels = table(spark, [], LABEL_SCHEMA)
    docs = table(spark, [(1, "a")])
    assert fit_toxicity(empty_docs, empty_labels) == ToxicityModel({}, 0.1)
    assert (
        score_quality(docs, fit_quality(empty_docs, empty_labels)).first().score == 0.5
    )
