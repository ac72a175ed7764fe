"""Check queries on the sample tables against reference SQL where available, otherwise against their invariants."""

import zlib

import duckdb
import pandas as pd
import pytest

from cytoloom.llm import plain_sql, queries
from tests.llm.corpora import words_of
from tests.support import assert_same_rows, to_pandas


@pytest.fixture(scope="module")
def docs(trial_dir) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{trial_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


def assign_folds(ids, n_folds: int) -> pd.Series:
    return pd.Series(
        {doc_id: zlib.crc32(str(doc_id).encode()) % n_folds for doc_id in ids}
    )


@pytest.mark.parametrize(
    "name",
    ["similar_documents", "exact_duplicates", "similar_embeddings", "url_verdicts"],
)
def test_query_matches_reference_sql(spark, trial_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{trial_dir}/{table}.parquet'"
            )
        expected = connection.sql(getattr(plain_sql, name.upper())).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, trial_dir), expected)


def test_every_source_meets_its_target(spark, trial_dir, docs):
    mix = to_pandas(queries.source_mix(spark, trial_dir), "doc_id")
    assert list(mix["size"]) == [len(words_of(text)) for text in docs["text"]]
    sources = mix.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert (sources["size"] == sources["source_size"]).all() and (
        mix["taken"] <= 2 * mix["size"]
    ).all()
    assert sources["target"].sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (sources["taken"] - sources["target"]).abs().max() <= 0.5


def test_predicts_held_out_toxicity_without_label_leakage(
    spark, trial_dir, docs, tmp_path
):
    scores = to_pandas(queries.toxicity_scores(spark, trial_dir), "doc_id")
    assert list(scores["held_out"]) == list(assign_folds(docs.index, 5) == 0)
    labels = pd.read_parquet(f"{trial_dir}/labels.parquet").join(scores, "doc_id")
    held_out = labels[labels["held_out"]]
    assert (held_out["predicted"] == held_out["toxic"]).groupby(
        held_out["toxic"]
    ).mean().min() > 0.8

    labels.loc[labels["held_out"], "toxic"] ^= 1
    labels[["doc_id", "toxic"]].to_parquet(tmp_path / "labels.parquet")
    docs[["text"]].to_parquet(tmp_path / "documents.parquet", index=True)
    flipped_label_scores = to_pandas(
        queries.toxicity_scores(spark, str(tmp_path)), "doc_id"
    )
    assert list(flipped_label_scores["score"]) == pytest.approx(list(scores["score"]))


def test_predicts_held_out_languages(spark, trial_dir, docs):
    predictions = to_pandas(queries.document_languages(spark, trial_dir), "doc_id")
    assert list(predictions["held_out"]) == list(assign_folds(docs.index, 3) == 1)
    assert (predictions["lang_pred"] == docs["lang"])[
        predictions["held_out"]
    ].mean() > 0.98


def test_every_document_is_counted_and_packed(spark, trial_dir, docs):
    counts = to_pandas(queries.token_counts(spark, trial_dir), "doc_id")
    assert list(counts["n_bytes"]) == [len(text.encode()) for text in docs["text"]]
    assert list(counts["over_limit"]) == list(counts["n_tokens"] > 4096)
    segments = to_pandas(queries.packed_sequences(spark, trial_dir))
    packed = segments.groupby("doc_id").agg({"length": "sum", "doc_tokens": "max"})
    assert (
        list(packed.index) == list(docs.index)
        and (packed["length"] == packed["doc_tokens"]).all()
    )
    assert segments["length"].sum() > 0.98 * 2048 * segments["sequence_id"].nunique()
