"""Tests for language identification, using held-out documents and synthetic languages."""

import random
import zlib

import numpy as np
import pytest

from obole.llm.language import fit_language_model, identify_languages, query_language_id
from obole.llm.tables import read_corpus_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_dataframe,
    generate_text,
    write_corpus,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 200, lang), lang) for lang in SYLLABLES for _ in range(10)
    ]
    rows += [(None, "north"), ("123", "no letters"), ("unlabelled", None)]
    return fit_language_model(make_dataframe(spark, "text string, lang string", rows))


def test_predicts_language_of_held_out_documents(spark, data_root):
    corpus_dir = str(data_root / "sf0.01")
    docs = read_corpus_table(spark, corpus_dir, "documents")
    rows = (
        query_language_id(spark, corpus_dir).join(docs.drop("text"), "doc_id").collect()
    )
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
    assert all(0 < row.score <= 1 for row in rows)


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    split_labels = {True: "held out", False: "seen"}
    rows = [
        (n, "kako tak", split_labels[zlib.crc32(b"%d" % n) % 5 == 0])
        for n in range(-10, 20)
    ]
    predictions = query_language_id(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert {(row.held_out, row.lang_pred) for row in predictions} == {
        (True, "seen"),
        (False, "seen"),
    }


def test_reports_mixed_language_proportions_and_ignores_single_foreign_word(
    spark, model
):
    rng = random.Random(2)
    mixtures = [{"north": 70, "south": 30}, {"east": 100, "south": 60, "north": 40}]
    texts = [
        " ".join(generate_text(rng, n, lang) for lang, n in mixture.items())
        for mixture in mixtures
    ]
    texts.append(generate_text(rng, 300) + " belque")
    *mixed_rows, mostly_monolingual = sorted(
        identify_languages(documents(spark, texts), model).collect()
    )
    for row, word_counts in zip(mixed_rows, mixtures):
        proportions = {
            lang: count / sum(word_counts.values())
            for lang, count in word_counts.items()
        }
        assert dict(row.languages) == pytest.approx(proportions, abs=0.02)
        assert row.lang_pred == next(iter(word_counts))
        assert row.score == pytest.approx(max(proportions.values()), abs=0.02)
    assert mostly_monolingual.languages == [("north", 1)]


def test_handles_edge_case_rows(spark, model):
    assert model.languages == sorted(SYLLABLES)
    docs = documents(spark, EDGE_CASE_TEXTS, "score", "LANG_PRED")
    rows = sorted(
        identify_languages(docs.union(docs), model).collect(),
        key=lambda row: row.doc_id,
    )
    assert rows[::2] == rows[1::2] and rows[0]["odd.name"] == "extra"
    for text, row in zip(EDGE_CASE_TEXTS, rows[::2], strict=True):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.languages) == ("und", 0, [])


def test_unseen_script_tie_is_broken_alphabetically(spark, model):
    row = identify_languages(documents(spark, ["漢"]), model).first()
    assert (row.lang_pred, row.score) == ("east", pytest.approx(1 / 3))


def test_predicts_undetermined_without_training_data(spark):
    empty_model = fit_language_model(make_dataframe(spark, "documents", []))
    assert (
        identify_languages(documents(spark, ["kako"]), empty_model).first().lang_pred
        == "und"
    )


def test_model_size_respects_max_cells(spark):
    labelled = make_dataframe(
        spark, "text string, lang string", [("kako", str(n)) for n in range(50)]
    )
    assert fit_language_model(labelled, max_cells=1000).log_probabilities.shape == (
        50,
        20,
    )
