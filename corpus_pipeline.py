"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Intermediate results are checkpointed as Parquet
in shared storage, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from obole.llm.importance import select_by_quality
from obole.llm.language import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
    is_held_out,
)
from obole.llm.near_duplicates import cluster_near_duplicates
from obole.llm.packing import TOKENIZER_FILE, chunk_documents, pack_chunks
from obole.llm.secret_findings import generate_synthetic_findings
from obole.llm.secret_scan import fit_secret_model, redact_secrets
from obole.llm.tables import read_corpus_table, get_tokenizer_path, without
from obole.llm.token_ids import TextEncoder
from obole.session import written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are at least half in one known language, and fill in a null ``lang``.

    Texts that are null or have no letters are always dropped. If the model learns no languages,
    no other filter is applied.
    """
    docs = docs.select(COLUMNS)
    model = fit_language_model(docs.filter(~is_held_out()))
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    identified_df = identify_languages(docs, model).filter(is_known)
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        COLUMNS
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep an importance sample that resembles the documents labelled good.

    Filtering is by id, so rows sharing an id are kept or dropped together. Null ids are kept.
    """
    selection_df = select_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    return without(docs.select(COLUMNS), selection_df.filter(~col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of texts that share 80% of their five-word shingles.

    Filtering is by id, so rows sharing an id are kept or dropped together. Rows with no words or
    a null id are kept.
    """
    return without(
        docs.select(COLUMNS), cluster_near_duplicates(docs).filter(~col("kept"))
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder. No rows are dropped, and clean rows are unchanged."""
    redacted_df = redact_secrets(
        docs.select(COLUMNS), fit_secret_model(generate_synthetic_findings(docs))
    )
    length = when(col("n_secrets") > 0, F.length("redacted")).otherwise(col("n_chars"))
    return redacted_df.withColumns({"text": col("redacted"), "n_chars": length}).select(
        COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with token ids, sequence and offset. Null text is treated as empty."""
    return pack_chunks(
        chunk_documents(docs, TextEncoder.from_file(get_tokenizer_path(TOKENIZER_FILE)))
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir))
    return PIPELINE_STAGES[-1][1](spark, docs, sf_dir)
