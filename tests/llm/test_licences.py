"""Tests for the licence scan, using synthetic documents and brute-force passage scoring."""

import random

import pytest

from obole.llm.licence_texts import WORDINGS, Template, known_templates
from obole.llm.licences import query_licence_scan, scan_licences
from obole.llm.tables import read_corpus_table
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


def run_licence_scan(spark, texts, *args) -> list:
    return (
        scan_licences(documents(spark, texts, "dice"), *args)
        .orderBy("doc_id")
        .collect()
    )


def test_detects_every_template_embedded_in_other_text(spark):
    rng = random.Random(7)
    templates = known_templates()
    rows = run_licence_scan(
        spark,
        [
            f"{generate_text(rng, 30)}\n{template.text}\n{generate_text(rng, 30)}"
            for template in templates
        ],
    )
    assert [(row.licence, row.terms) for row in rows] == [
        template[:2] for template in templates
    ]
    assert all(
        row.dice == 1 and row.licence_matches[0].first_word == 30 for row in rows
    )


def test_detection_tolerates_case_comment_markers_and_small_edits(spark):
    def perturb(text: str) -> str:
        text = text.upper().replace("LICENSE", "LICENCE").replace('"', "“")
        return text.replace("\n", "\r\n * ").replace("SOFTWARE", "WIDGET", 1)

    rows = run_licence_scan(spark, list(map(perturb, WORDINGS.values())))
    assert [row.licence for row in rows] == list(WORDINGS)
    assert 0.9 < min(row.dice for row in rows) < 1


def test_detects_adjacent_notices_and_ignores_unknown_licences(spark):
    notices = (
        "All rights reserved. Released under the MIT License or under CC BY-NC 4.0."
    )
    unknown = "This work is licensed under the Imaginary License, version 3. All rights matter."
    notices_row, unknown_row, long_doc_row = run_licence_scan(
        spark, [notices, unknown, f"{EDGE_CASE_TEXTS[-1]} {notices}"]
    )
    expected = ["CC-BY-NC-4.0", "MIT", "All-Rights-Reserved"]
    assert [match.licence for match in notices_row.licence_matches] == expected
    assert [match.licence for match in long_doc_row.licence_matches] == expected
    assert unknown_row.licence_matches == []


@pytest.mark.parametrize(
    "percent, wording", [(60, "abcdefg"), (80, "abcdefg"), (80, "abababacd")]
)
def test_size_bound_pruning_matches_brute_force(spark, percent, wording):
    rng = random.Random(8)
    template_bigrams = set(zip(wording, wording[1:]))

    def compute_max_dice(words: list[str]) -> float:
        bigrams = list(zip(words, words[1:]))
        max_window = len(template_bigrams) * (200 - percent) // percent
        windows = [
            set(bigrams[i : i + n + 1])
            for i in range(len(words))
            for n in range(max_window)
        ]
        return max(
            200 * len(window & template_bigrams) / (len(window) + len(template_bigrams))
            for window in windows
        )

    texts = [
        [word if rng.random() < 0.75 else rng.choice("abcx") for word in wording * 2]
        for _ in range(600)
    ]
    templates = [Template("Made-Up", "restricted", " ".join(wording))]
    rows = run_licence_scan(spark, list(map(" ".join, texts)), templates, percent)
    assert [row.licence is not None for row in rows] == [
        compute_max_dice(t) >= percent for t in texts
    ]
    assert 30 < sum(row.licence is None for row in rows) < len(rows) - 30


def test_edge_case_rows_have_no_licence_and_ties_are_broken_alphabetically(spark):
    rows = run_licence_scan(spark, [*EDGE_CASE_TEXTS, "All rights", "reserved."])
    assert {(row.licence, row.dice, len(row.licence_matches)) for row in rows} == {
        (None, None, 0)
    }
    tied_templates = [Template(name, "restricted", "the same words") for name in "BA"]
    assert [
        row.licence
        for row in run_licence_scan(spark, ["The same words."] * 2, tied_templates)
    ] == ["A", "A"]


def test_query_flags_documents_that_mention_a_licence(spark, data_root):
    corpus_dir = str(data_root / "sf0.01")
    docs = read_corpus_table(spark, corpus_dir, "documents")
    rows = query_licence_scan(spark, corpus_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and len({row.licence for row in rows}) > 4
    for row in rows:
        mentions_licence = (
            "license" in row.text.lower() or "rights reserved" in row.text.lower()
        )
        assert (row.licence is not None) == (row.n_matches > 0) == mentions_licence
