"""Tests for the secret scanner. All credentials are synthetic and grant no access."""

import random
import string

import numpy as np
import pytest

from obole.llm import secret_network, secret_scan
from obole.llm.secret_findings import generate_synthetic_findings
from obole.llm.secret_network import Candidate, SecretClassifier, SecretModel
from obole.llm.tables import read_corpus_table
from tests.llm.brute_force import find_high_confidence_secrets, sha256
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, make_dataframe, generate_text


@pytest.fixture(scope="module")
def model(spark, small_dir):
    docs = read_corpus_table(spark, small_dir, "documents")
    return secret_scan.fit_secret_model(generate_synthetic_findings(docs))


def random_key(rng: random.Random, length: int) -> str:
    return "".join(rng.choices(string.ascii_letters + string.digits, k=length))


def test_model_is_accurate_and_calibrated_on_held_out_findings(spark, large_dir, model):
    docs = read_corpus_table(spark, large_dir, "documents")
    rows = generate_synthetic_findings(docs, passages=3000, seed=1).collect()
    probabilities = model.probabilities([Candidate(*row[:3]) for row in rows])
    is_secret = np.array([row.is_secret for row in rows])
    predicted = probabilities >= model.threshold
    assert predicted[is_secret].mean() > 0.98 and is_secret[predicted].mean() > 0.97
    assert probabilities.mean() == pytest.approx(is_secret.mean(), abs=0.01)
    assert np.mean((probabilities - is_secret) ** 2) < 0.015


def test_model_generalizes_to_unseen_formats(model):
    rng = random.Random(23)

    def detection_rate(*templates: str) -> float:
        values = [
            template.format(
                key=random_key(rng, 34),
                word=generate_text(rng, 1),
                n=rng.randrange(10**6),
            )
            for template in templates * 50
        ]
        candidates = [
            Candidate(f"{generate_text(rng, 9)} ", x, f" {generate_text(rng, 3)}")
            for x in values
        ]
        return np.mean(model.probabilities(candidates) >= model.threshold)

    assert (
        detection_rate("npm_{key}", "hf_{key}", "SG.{key}.{key}", "dop_v1_{key}") > 0.95
    )
    assert (
        detection_rate(
            "report-{word}-{n}.pdf", "{word}/{word}/page{n}", "order_{n}_{word}"
        )
        < 0.05
    )


def test_threshold_is_lowered_to_meet_target_recall_when_classes_overlap(monkeypatch):
    monkeypatch.setattr(secret_network, "TRAINING_STEPS", 40)
    candidates = [Candidate("", "unclear", "")] * 400 + [
        Candidate("", "X9!X9!", "")
    ] * 100
    model = SecretModel.fit(
        candidates, [n % 5 == 0 for n in range(400)] + [True] * 100, 0.99
    )
    ambiguous_prob, secret_prob = model.probabilities([candidates[0], candidates[-1]])
    assert model.threshold <= ambiguous_prob < 0.35 and secret_prob > 0.85


def test_gradients_match_finite_differences():
    network = SecretClassifier(np.random.default_rng(14))
    labels = np.array([1, 0])
    network.weights = {
        name: weight.astype(float) for name, weight in network.weights.items()
    }
    candidates = [Candidate("key=", "a9Zé", " b"), Candidate("", "word", "")]
    gradients = network.gradients(
        [candidate.codes() for candidate in candidates], labels
    )

    def loss() -> float:
        return np.logaddexp(0, (1 - 2 * labels) * network.logits(candidates)).mean()

    for name, weight in network.weights.items():
        step = np.random.default_rng(15).normal(0, 1e-7, weight.shape)
        loss_before = loss()
        weight += step
        assert loss() - loss_before == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-3, abs=0
        )


def test_chunking_a_long_candidate_does_not_change_logits(model, monkeypatch):
    candidate = Candidate("", "a" * 500 + random_key(random.Random(16), 40), "")
    unchunked_logits = model.network.logits([candidate])
    monkeypatch.setattr(secret_network, "POSITIONS_AT_ONCE", 7)
    assert model.network.logits([candidate]) == pytest.approx(
        unchunked_logits, abs=1e-3
    )


def test_high_confidence_spans_match_reference_on_edge_cases(spark, model):
    rng = random.Random(17)
    fragments = [
        "ToKeN",
        "to\N{KELVIN SIGN}en",
        "api_key",
        "passwd",
        "=",
        " : ",
        '"',
        "'",
        "\n",
        "😀",
    ]
    fragments += ["AKIA", "Z9" * 4, "abc", "0f" * 9, "secret=", "token = ", " "]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=30)) for _ in range(400)
    ]
    docs = documents(spark, texts, "secrets")
    rows = secret_scan.scan_secrets(docs.union(docs), model).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        high_confidence = [
            secret[:3]
            for secret in row.secrets
            if secret.kind != secret_scan.LEARNED_KIND
        ]
        assert high_confidence == find_high_confidence_secrets(row.text)


def test_redacts_secrets_missed_by_patterns_and_preserves_benign_values(spark, model):
    rng = random.Random(18)
    secret_templates = [
        "pwd={}",
        "Bearer {}",
        "mysql://root:{}@db.example.com",
        'token = "{}"',
    ]
    benign_values = [
        "10.20.130.140",
        "4041894974608795",
        "kako.42@mail8.example.com",
        "2024-03-20",
    ]
    before = generate_text(rng, 20)
    after = generate_text(rng, 20)
    texts = [
        f"{before} {template.format(random_key(rng, 24))} {after}"
        for template in secret_templates
    ]
    texts += [f'{before} token="{"0f" * 20}" {after}']
    unchanged = [
        f"{before} {value} {after}" for value in benign_values
    ] + EDGE_CASE_TEXTS

    docs = documents(spark, texts + unchanged, "redacted")
    rows = secret_scan.redact_secrets(docs, model).orderBy("doc_id").collect()
    expected = [
        f"{before} {x.format('[SECRET]')} {after}"
        for x in [*secret_templates, 'token="{}"']
    ]
    assert [row.redacted for row in rows[: len(texts)]] == expected
    assert [row.n_secrets for row in rows[len(texts) :]] == [0] * len(unchanged)
    assert [row.redacted for row in rows[len(texts) :]] == unchanged


def test_fit_rejects_single_class_findings(spark):
    rows = [(None, "a", None, True), ("", None, "", False), ("", "b", "", None)]
    findings = make_dataframe(
        spark, "before string, value string, after string, is_secret boolean", rows
    )
    with pytest.raises(ValueError, match="two harmless"):
        secret_scan.fit_secret_model(findings)


def test_query_reports_high_confidence_spans_and_none_for_clean_documents(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    docs = read_corpus_table(spark, data_dir, "documents")
    rows = secret_scan.query_secret_scan(spark, data_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and any(row.spans for row in rows)
    for row in rows:
        spans = find_high_confidence_secrets(row.text, whole_match=True)
        expected_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[1:6] == (*counts, sha256(expected_spans), expected_spans)


def test_query_assignment_span_starts_at_key_name(spark, model, monkeypatch, tmp_path):
    # Synthetic credentials. In the last text, the assignment's key name is inside an access key.
    expected = {
        None: "",
        "token=short": "",
        "😀 Password : 'madeUp4TheTest'": "assign:2:28",
        f'token = "{"0f" * 16}"': "assign:0:41,hex:9:41",
        f"AKIA{'Z9' * 4}TOKEN=AKIA{'Z9' * 6}": "access:0:17,assign:12:34,access:18:34",
    }
    docs = make_dataframe(
        spark, "doc_id bigint, text string", list(enumerate(expected))
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(secret_scan, "fit_secret_model", lambda _: model)
    rows = secret_scan.query_secret_scan(spark, str(tmp_path)).collect()
    for row, expected_spans in zip(sorted(rows), expected.values(), strict=True):
        high_confidence = [
            span
            for span in row.spans.split(",")
            if secret_scan.LEARNED_KIND not in span
        ]
        assert ",".join(high_confidence) == expected_spans
        assert row[1:5] == (
            *map(expected_spans.count, ("assign", "access", "hex")),
            sha256(expected_spans),
        )
