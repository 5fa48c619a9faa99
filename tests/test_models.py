"""Tests for the models on held-out data and degenerate training sets."""

import hashlib
import json

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr

from tests.support import (
    T0,
    make_connection,
    message,
    read_stored_records,
    write_tables,
)
from wireloom.models.anomalies import host_anomaly_scores
from wireloom.models.clusters import cluster_sources, host_behaviour_clusters
from wireloom.models.scanners import get_latest_labels, scanner_model, score_sources
from wireloom.models.traffic_classes import classify_connections, traffic_class_model
from wireloom.models.triage import alert_triage_model, score_alerts
from wireloom.sources.tables import literal_dataframe, read_table


def area_under_roc(rows, label_col, pos_label):
    test_rows = [row for row in rows if row.data_split == "test"]
    pos_scores = np.array(
        [row.score for row in test_rows if row[label_col] == pos_label]
    )[:, None]
    neg_scores = np.array(
        [row.score for row in test_rows if row[label_col] != pos_label]
    )
    return (pos_scores > neg_scores).mean() + (pos_scores == neg_scores).mean() / 2


def collect_scores(df):
    return {row[0]: row.score for row in df.collect()}


def read_traffic_and_labels(spark, data_dir):
    return [
        read_table(spark, data_dir, name)
        for name in ("traffic_messages", "host_labels")
    ]


def test_scanner_model_meets_auc_threshold_on_test_split(
    spark, large_sample_dir, tmp_path
):
    hosts = score_sources(
        *read_traffic_and_labels(spark, large_sample_dir), str(tmp_path)
    ).collect()
    for row in hosts:
        split = (
            "test"
            if hashlib.md5(row.host.encode()).hexdigest()[0] in "0123"
            else "train"
        )
        assert row.data_split == (split if row.host_label else "unlabelled")
    auc = area_under_roc(hosts, "host_label", "scanner")
    assert auc >= 0.85
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_held_out_labels_do_not_leak_into_scanner_model(spark, sample_dir, tmp_path):
    messages_df, labels_df = read_traffic_and_labels(spark, sample_dir)
    train_labels_df = labels_df.where("md5(host) >= '4'")
    assert collect_scores(
        score_sources(messages_df, labels_df, f"{tmp_path}/a")
    ) == pytest.approx(
        collect_scores(score_sources(messages_df, train_labels_df, f"{tmp_path}/b"))
    )


def test_selects_latest_valid_label_per_host(spark):
    rows = [("a", "scanner", 1), ("a", "benign", 2), ("a", None, 3)]
    rows += [("b", "benign", 1), ("b", "scanner", 1), ("c", "Scanner", 1)]
    labels_df = literal_dataframe(
        spark, rows, "host string, host_label string, labelled_at int"
    )
    assert dict(get_latest_labels(labels_df).collect()) == {
        "a": "benign",
        "b": "scanner",
    }


def test_triage_model_ranks_and_calibrates_without_label_leakage(
    spark, large_sample_dir, tmp_path
):
    alerts_df = read_table(spark, large_sample_dir, "stored_alerts")
    scored_df = score_alerts(alerts_df, f"{tmp_path}/a")
    assert area_under_roc(scored_df.collect(), "verdict", "confirmed") >= 0.75
    test_df = scored_df.where("data_split = 'test'")
    assert (
        abs(test_df.selectExpr("avg(score - int(verdict = 'confirmed'))").first()[0])
        < 0.05
    )
    relabelled_df = alerts_df.withColumn(
        "verdict", expr("if(alert_id % 5 = 0, 'confirmed', verdict)")
    )
    assert collect_scores(
        score_alerts(relabelled_df, f"{tmp_path}/b")
    ) == pytest.approx(collect_scores(scored_df))


def test_single_class_training_data_gives_neutral_scores(spark, awkward_dir, tmp_path):
    alerts_df = read_table(spark, awkward_dir, "stored_alerts").where(
        "NOT verdict <=> 'false_alarm'"
    )
    assert set(collect_scores(score_alerts(alerts_df, str(tmp_path))).values()) == {0.5}


@pytest.mark.parametrize("model", [scanner_model, alert_triage_model])
def test_edge_case_rows_get_valid_scores(spark, awkward_dir, model):
    scores = collect_scores(model(spark, awkward_dir))
    assert scores
    assert all(0 <= score <= 1 for score in scores.values())


def test_traffic_classifier_meets_accuracy_threshold_on_test_split(
    spark, sample_dir, tmp_path
):
    messages_df = read_table(spark, sample_dir, "traffic_messages")
    predictions_df = classify_connections(messages_df, str(tmp_path))
    test_rows = predictions_df.where("data_split = 'test'").collect()
    assert np.mean([row.predicted_class == row.known_class for row in test_rows]) >= 0.8
    accuracy_rows = spark.read.parquet(f"{tmp_path}/accuracy").collect()
    assert sum(row.records for row in accuracy_rows) == len(test_rows)


def test_all_edge_case_connections_get_a_known_class(spark, awkward_dir):
    predictions = traffic_class_model(spark, awkward_dir).collect()
    assert sorted(row[:4] for row in predictions) == sorted(
        dict(read_stored_records(awkward_dir))
    )
    assert {row.predicted_class for row in predictions} <= {100, 101}


@pytest.mark.parametrize(("sent", "predicted"), [(0, None), (7, 7)])
def test_traffic_models_handle_single_record(spark, tmp_path, sent, predicted):
    record = make_connection(Class=sent, Conn={"Sip": "10.0.0.1"})
    data_dir = write_tables(tmp_path, traffic_messages=[message(0, record)])
    assert traffic_class_model(spark, data_dir).first().predicted_class == predicted
    assert scanner_model(spark, data_dir).first().score == 0.5
    assert host_behaviour_clusters(spark, data_dir).first().cluster_no == 0
    assert host_anomaly_scores(spark, data_dir).first().score == pytest.approx(0)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_clusters_are_compact_and_centroids_are_saved(spark, request, tmp_path, tables):
    messages_df = read_table(spark, request.getfixturevalue(tables), "traffic_messages")
    hosts = cluster_sources(messages_df, str(tmp_path)).collect()
    points = np.log1p([row[1:6] for row in hosts])
    labels = np.array([row.cluster_no for row in hosts])
    centroids = np.array(
        [points[labels == cluster_no].mean(axis=0) for cluster_no in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    saved_clusters = np.array(
        sorted(spark.read.parquet(f"{tmp_path}/centres").collect())
    )
    assert saved_clusters[:, 1] == pytest.approx(np.bincount(labels))
    assert saved_clusters[:, 2:] == pytest.approx(centroids)


def test_hourly_anomaly_scores_use_per_host_baseline(spark, tmp_path):
    uploads = {
        f"10.0.1.{host}": [100 + 7 * hour for hour in range(12)] for host in range(20)
    }
    uploads["10.0.2.1"] = [10**7] * 12
    uploads["10.0.2.2"] = [100] * 11 + [10**7]
    records = [
        make_connection(host, time=T0 + 3600 * hour, up=bytes_up)
        for host, hourly_bytes in uploads.items()
        for hour, bytes_up in enumerate(hourly_bytes)
    ]
    records += [
        make_connection(None),
        make_connection(time=None),
        make_connection("10.0.3.1", up=-5),
    ]
    data_dir = write_tables(tmp_path, traffic_messages=[message(0, *records)])
    outlier, *inliers = (
        host_anomaly_scores(spark, data_dir).orderBy(desc("score")).collect()
    )
    assert (outlier.host, outlier.hour_start) == ("10.0.2.2", T0 + 11 * 3600)
    assert outlier.main_trait == "flow_up"
    assert outlier.score > 10
    assert all(0 <= row.score < 3 for row in inliers)
