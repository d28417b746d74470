import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.models import generate_text
from tierworks.llm.boosting import BoostedTrees, calibrate, sigmoid
from tierworks.llm.jobs import SITE_LEVELS, read_table
from tierworks.llm.quality_classifier import (
    classify_quality,
    filter_by_classifier,
    url_levels,
)

LABELS_SCHEMA = "doc_id long, quality int"


def predict_by_site(frame, sites):
    """Return the prediction for one unlabelled page per site, using identical text to isolate the site's effect."""
    pages = [
        (site, label)
        for site, (n_good, n_bad) in sites.items()
        for label in [None] + [1] * n_good + [0] * n_bad
    ]
    rows = (
        (doc_id, generate_text(1, 20), f"https://www.{site}/{doc_id}")
        for doc_id, (site, _) in enumerate(pages)
    )
    labels = frame(
        LABELS_SCHEMA, *((doc_id, label) for doc_id, (_, label) in enumerate(pages))
    )
    predictions = classify_quality(
        frame("doc_id long, text string, url string", *rows),
        labels,
        url_levels(col("url")),
    )
    return {
        pages[row.doc_id][0]: row
        for row in predictions.collect()
        if pages[row.doc_id][1] is None
    }


def test_accuracy_on_holdout_set(spark, sample_dir):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.01")
    labels = read_table(spark, data_dir, "labels")
    predictions = classify_quality(
        read_table(spark, data_dir), labels.filter("doc_id % 3 > 0"), SITE_LEVELS
    )
    holdout_df = predictions.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    confusion = Counter((row.quality, row.kept) for row in holdout_df.collect())
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.15 * confusion[0, False]
    )


def test_sparse_sites_fall_back_to_parent_prior(frame, any_size):
    sites = {
        "good.example/a": (95, 5),
        "good.example/new": (0, 0),
        "good.example/ads": (4, 36),
    }
    sites |= {"fair.example/a": (70, 30)}
    sites |= {
        "bad.example/a": (5, 95),
        "bad.example/new": (0, 0),
        "tiny.example/a": (0, 1),
        "new.example/a": (0, 0),
    }
    predictions = predict_by_site(frame, sites)
    prior = {site: row.site_prior for site, row in predictions.items()}
    assert prior["new.example/a"] == pytest.approx(174 / 341, abs=0.01)
    assert (
        prior["bad.example/new"]
        < prior["tiny.example/a"]
        < prior["new.example/a"]
        < prior["good.example/new"]
    )
    assert prior["good.example/a"] > 0.9 and prior["good.example/ads"] < 0.25
    assert (
        predictions["good.example/new"].kept and not predictions["bad.example/new"].kept
    )


def test_site_priors_ignore_sampling_noise(frame):
    predictions = predict_by_site(
        frame, {f"s{i}.example/a": (15 + i % 3, 5 - i % 3) for i in range(12)}
    )
    assert [row.site_prior for row in predictions.values()] == pytest.approx(
        [0.8] * 12, abs=0.005
    )


def test_trees_learn_feature_interaction_and_sql_scores_match(frame):
    features = np.random.default_rng(1).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = BoostedTrees.fit(features[:2500], labels[:2500])
    holdout = features[2500:]
    assert np.mean((model.log_odds(holdout) > 0) == labels[2500:]) > 0.95
    sql_scores = (
        frame("x array<double>", *zip(holdout.tolist()))
        .selectExpr(model.sql("x"))
        .collect()
    )
    assert [row[0] for row in sql_scores] == pytest.approx(model.log_odds(holdout))


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(2)
    log_odds = rng.normal(0, 2, 20_000)
    assert calibrate(
        4 * log_odds + 2, rng.random(20_000) < sigmoid(log_odds)
    ) == pytest.approx((0.25, -0.5), abs=0.05)


def test_edge_case_rows(frame, odd_documents):
    low_quality_df = frame(
        "doc_id long, text string", *((100 + i, "$$$ " * i) for i in range(30))
    )
    high_quality_df = frame(
        "doc_id long, text string",
        *((200 + i, generate_text(i, 40 + i)) for i in range(30)),
    )
    documents = odd_documents.unionByName(
        low_quality_df.union(high_quality_df), allowMissingColumns=True
    )
    labels = [(100 + i, 0) for i in range(30)] + [(200 + i, 1) for i in range(30)]
    labels = frame(LABELS_SCHEMA, *labels, *labels[:5], (None, 0), (4, None), (999, 1))
    predictions = classify_quality(documents, labels, SITE_LEVELS).collect()
    assert len(predictions) == documents.count() and all(
        0 < row.score < 1 for row in predictions
    )
    kept_ids = {row.doc_id for row in predictions if row.kept}
    assert kept_ids >= {4, None, 200} and kept_ids.isdisjoint({1, 2, 110})
    expected = Counter(row for row in documents.collect() if row.doc_id in kept_ids)
    assert (
        Counter(filter_by_classifier(documents, labels, SITE_LEVELS).collect())
        == expected
    )


def test_keeps_all_documents_when_labels_are_empty(frame, odd_documents):
    predictions = classify_quality(odd_documents, frame(LABELS_SCHEMA), []).collect()
    assert {(row.score, row.kept) for row in predictions} == {(0.5, True)}


def test_empty_input(frame, no_documents):
    assert (
        filter_by_classifier(
            no_documents, frame(LABELS_SCHEMA, (1, 1)), SITE_LEVELS
        ).collect()
        == []
    )
