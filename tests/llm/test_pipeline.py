"""End-to-end pipeline tests on a corpus with injected cases. The injected credential is fake."""

import random

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

import corpus_pipeline
from obole.llm import (
    bpe,
    importance,
    language,
    licences,
    near_duplicates,
    neighbours,
    packing,
    quality_rules,
    secret_scan,
)
from obole.llm.tables import read_corpus_table, get_tokenizer_path
from obole.session import written
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    with_extra_columns,
    write_corpus,
)


def test_each_stage_processes_previous_stage_output(spark, data_root):
    corpus_dir = str(data_root / "sf0.01")
    docs, labels = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    good_docs = docs.join(labels.filter("quality = 1"), "doc_id", "left_semi")
    first, second = (
        good_docs.filter("n_chars > 3000 AND lang = 'en'").orderBy("doc_id").take(2)
    )
    injected_texts = {
        "language_id": "12345 67890 ---",
        "quality_classifier": " | ".join(first.text.split()),
        "near_duplicates": first.text + " the end.",
        "secret_scan": second.text[:1500] + " password=madeUp4TheTest and on.",
    }
    injected_ids = {name: 10**6 + index for index, name in enumerate(injected_texts)}
    rows = [
        (injected_ids[name], text, None, "planted", len(text))
        for name, text in injected_texts.items()
    ]

    filtered_docs, good_ids = docs.union(make_dataframe(spark, "documents", rows)), {
        row[0] for row in good_docs.collect()
    }
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        input_ids = {row.doc_id for row in filtered_docs.select("doc_id").collect()}
        filtered_docs = written(stage(spark, filtered_docs, corpus_dir))
        dropped_ids = input_ids - {
            row.doc_id for row in filtered_docs.select("doc_id").collect()
        }
        assert filtered_docs.dtypes == docs.dtypes
        assert dropped_ids & set(injected_ids.values()) == {injected_ids[name]} - {
            injected_ids["secret_scan"]
        }
        assert name == "near_duplicates" or len(dropped_ids & good_ids) <= 0.01 * len(
            good_ids
        )

    is_secret_doc = col("doc_id") == injected_ids["secret_scan"]
    redacted = injected_texts["secret_scan"].replace("madeUp4TheTest", "[SECRET]")
    assert filtered_docs.filter(is_secret_doc).first()[1:] == (
        redacted,
        "en",
        "planted",
        len(redacted),
    )

    chunks = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, filtered_docs, corpus_dir)
    assert chunks.filter("piece = 0").count() == filtered_docs.count()
    packed = b"".join(
        row.ids for row in chunks.filter(is_secret_doc).orderBy("piece").collect()
    )
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(packing.TOKENIZER_FILE)))
    assert tokenizer.decode(memoryview(packed).cast("I").tolist()[:-1]) == redacted


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    rows = [
        (n, text, "north" if n % 2 else None, None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows = [
        *rows,
        *rows,
        (None, generate_text(random.Random(19), 30), None, None, None),
    ]
    docs = with_extra_columns(
        make_dataframe(spark, "documents", rows), "score", "kept", "redacted", "length"
    )
    result = stage(spark, docs, write_corpus(tmp_path))
    output_docs = result.filter("piece = 0") if name == "packing" else result
    dropped_without_letters = 8 if name == "language_id" else 0
    assert len(output_docs.collect()) == len(rows) - dropped_without_letters


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        bpe.query_bpe_round_trip,
        importance.query_importance_resampling,
        language.query_language_id,
        licences.query_licence_scan,
        near_duplicates.query_near_duplicates,
        neighbours.query_top_inner_products,
        packing.query_packed_pieces,
        quality_rules.query_quality_rules,
        secret_scan.query_secret_scan,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
