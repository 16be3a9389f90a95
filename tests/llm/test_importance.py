"""Tests for importance resampling, using held-out labels and synthetic weights."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from obole.llm import importance
from obole.llm.tables import read_corpus_table
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, make_dataframe


def test_separates_held_out_documents_by_quality(spark, large_dir):
    docs, labels = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    # Low-quality documents are four times as common in the training labels as in the full set.
    train_labels = labels.where("doc_id % 2 = 0 AND (quality = 0 OR doc_id % 16 = 0)")
    result = importance.select_by_quality(docs, train_labels)
    assert result.count() == docs.count()
    held_out = result.join(labels.where("doc_id % 2 = 1"), "doc_id").groupBy("quality")
    keep_rates = dict(held_out.agg(avg(col("kept").cast("int"))).collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_weights_are_target_to_raw_likelihood_ratios(spark):
    target = ["a b"] * 100
    raw = ["a b"] * 100 + ["a c"] * 300
    ratios = importance.fit_log_ratios(documents(spark, target), documents(spark, raw))
    docs = documents(spark, ["a b", "a c", "a", "unseen"], "log_weight")
    weights = [
        row.log_weight
        for row in importance.add_log_weights(docs, ratios).orderBy("doc_id").collect()
    ]
    prior = importance.PRIOR_COUNT
    ab_log_ratio = math.log((100 + prior) / (25 + prior))
    ac_log_ratio = math.log(prior / (75 + prior))
    scale = importance.PASSAGE_NGRAMS / importance.FEWEST_NGRAMS
    assert weights == pytest.approx(
        [2 * ab_log_ratio * scale, 2 * ac_log_ratio * scale, 0, 0]
    )


def test_resample_selects_top_k_keys_and_follows_weights(spark):
    df = spark.range(40_000).selectExpr(
        "id AS doc_id", "ln(1 + 2 * (id % 2)) AS log_weight"
    )
    sample = importance.resample(df, 1000).toPandas()
    assert set(sample.doc_id[sample.kept]) == set(
        sample.nlargest(1000, "sample_key").doc_id
    )
    assert (sample.doc_id[sample.kept] % 2).mean() == pytest.approx(0.75, abs=0.04)

    def get_sampled_ids(**options) -> set[int]:
        resampled = importance.resample(df.repartition(3), 1000, **options).where(
            "kept"
        )
        return {row.doc_id for row in resampled.collect()}

    assert (
        get_sampled_ids() == set(sample.doc_id[sample.kept]) != get_sampled_ids(seed=1)
    )


@pytest.mark.parametrize("k", [1, 700, 1500, 2999, 3000])
def test_kth_largest_is_exact_with_many_ties(spark, monkeypatch, k):
    monkeypatch.setattr(importance, "QUANTILE_ERROR", 0.02)
    rng = random.Random(9)
    values = [0.0] * 1000 + [rng.gauss(0, 1) for _ in range(2000)]
    df = make_dataframe(spark, "x double", [(value,) for value in values])
    assert importance.kth_largest(df, "x", k, max_collected=20) == sorted(values)[-k]


@pytest.mark.parametrize(
    "labels", [[], [(4, None, 0), (5, 0, None), (5, 1, 0), (99, 1, 0)]]
)
def test_keeps_all_edge_case_rows_without_positive_examples(spark, labels):
    docs = documents(spark, EDGE_CASE_TEXTS, "kept", "quality", "sample_key")
    rows = importance.select_by_quality(
        docs.union(docs), make_dataframe(spark, "labels", labels)
    ).collect()
    assert [(row.log_weight, row.kept) for row in rows] == [(0, True)] * 2 * len(
        EDGE_CASE_TEXTS
    )


def test_edge_case_weights_are_finite_and_duplicates_are_sampled_together(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    weighted = importance.add_log_weights(
        docs, importance.fit_log_ratios(docs.where("doc_id > 4"), docs)
    )
    rows = sorted(importance.resample(weighted.union(weighted), 9).collect())
    assert rows[::2] == rows[1::2] and sum(row.kept for row in rows) == 10
    assert (
        rows[0].log_weight == 0 and np.isfinite([row.sample_key for row in rows]).all()
    )
    assert importance.resample(weighted, 0).where("kept").isEmpty()
