"""Tests for quality ledger metrics against brute force, and filter policies on synthetic texts."""

import random

import numpy as np
import pytest

from obole.llm import quality_rules as rules
from obole.llm.tables import read_corpus_table
from tests.llm.brute_force import compute_text_metrics
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, make_dataframe, generate_text

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_metrics_match_brute_force_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(4)
    fragments = ["a ", "a ", "b ", "a\n", "\n", " \r\n", "é#|\t", "😀\xa0"]
    texts = EDGE_CASE_TEXTS + ["a " * count for count in (7, 8, 9)]
    texts += ["".join(rng.choices(fragments[: 3 + n % 6], k=n)) for n in range(200)]
    docs = documents(spark, texts, "words", "lines", "n_words")
    actual = (
        rules.build_ledger(docs.union(docs)).select("doc_id", *METRIC_COLUMNS).collect()
    )
    assert sorted(actual) == sorted(
        [(n, *compute_text_metrics(text)) for n, text in enumerate(texts)] * 2
    )


def test_each_rule_sets_its_own_failure_bit(spark):
    rng = random.Random(5)
    lines = [generate_text(rng, 6) for _ in range(10)]
    clean = "\n".join(lines)
    failing_texts = {
        rules.TOO_SHORT: lines[0],
        rules.REPEATED_PASSAGES: " ".join(lines * 2),
        rules.SYMBOLS: clean.replace("\n", "#\n"),
        rules.EXCESSIVE_UPPERCASE: clean.upper(),
        rules.FEW_LETTERS: " ".join(f"ab{n:04}" for n in range(30)),
        rules.WORD_LENGTH: clean.replace(" ", "koko" * 3 + " "),
        rules.REPEATED_LINES: clean.replace("\n", "\nagain\n"),
        rules.BULLETS: "- " + clean.replace("\n", "\n • "),
        rules.ELLIPSES: clean.replace("\n", "… \r\n"),
        rules.TOO_LONG: " ".join(
            f"kakoki{n % 997}" if n % 2 else f"ka{n}" for n in range(100_001)
        ),
    }
    assert set(failing_texts) == set(rules.RULES)
    ledger = rules.build_ledger(documents(spark, [clean, *failing_texts.values()]))
    actual = (
        rules.apply_policy(ledger)
        .orderBy("doc_id")
        .select("failure_bits", "kept")
        .collect()
    )
    assert actual == [(0, True)] + [
        (1 << rule.bit, rule in rules.CURRENT_POLICY.minor) for rule in failing_texts
    ]


def test_query_agrees_with_base_rule_and_labels(spark, data_root, capsys):
    corpus_dir = str(data_root / "sf0.01")
    docs, labels = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    rows = (
        rules.query_quality_rules(spark, corpus_dir)
        .join(labels, "doc_id", "left")
        .collect()
    )
    assert len(rows) == docs.count()
    for row in rows:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert all(row.kept for row in rows if row.quality == 1 and not row.base_failed)
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.1

    rules.build_ledger(docs).explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


def test_ablations_and_policy_comparison_match_full_reevaluation(spark):
    def is_kept(bits: int) -> bool:
        return bits % 32 == 0 and bits.bit_count() <= 1

    rng = random.Random(6)
    rows = [
        (sum(1 << bit for bit in range(10) if rng.random() < 0.12), n)
        for n in range(500)
    ]
    ledger = make_dataframe(spark, "failure_bits long, n_words long", rows)
    expected = []
    for rule in rules.RULES:
        recovered_word_counts = [
            n
            for bits, n in rows
            if is_kept(bits & ~(1 << rule.bit)) and not is_kept(bits)
        ]
        num_failures = sum(bits >> rule.bit & 1 for bits, _ in rows)
        expected.append(
            (
                rule.name,
                num_failures,
                len(recovered_word_counts),
                sum(recovered_word_counts),
            )
        )
    assert rules.compute_ablations(ledger).collect() == expected
    assert {row[1:] for row in rules.compute_ablations(ledger.limit(0)).collect()} == {
        (0, 0, 0)
    }

    changes = rules.compare_policies(ledger, rules.BASE_POLICY, rules.CURRENT_POLICY)
    dropped_word_counts = [n for bits, n in rows if bits % 4 == 0 and not is_kept(bits)]
    assert (
        True,
        False,
        len(dropped_word_counts),
        sum(dropped_word_counts),
    ) in changes.collect()


def test_policy_returns_null_when_ledger_lacks_required_rules(spark):
    ledger = rules.build_ledger(documents(spark, ["short"]), rules.BASE_POLICY.fatal)
    assert rules.apply_policy(ledger, rules.BASE_POLICY).first().kept is False
    assert rules.apply_policy(ledger).first().kept is None
    with pytest.raises(ValueError, match="bit of its own"):
        rules.build_rule_mask(
            [rules.SYMBOLS, rules.Rule(rules.SYMBOLS.bit, "other", "true")]
        )
