"""Tests that run the corpus jobs on the sample tables with production settings."""

import os
import re
import struct
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from certkeep import plain_sql
from certkeep.llm import jobs
from certkeep.llm.packing import DEFAULT_TOKENIZER
from tests.llm.test_pii import reference_spans


def table(folder: str, name: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{folder}/{name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def run_reference_sql(name: str, folder: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for view in ("documents", "benchmark"):
            conn.read_parquet(f"{folder}/{view}.parquet").create_view(view)
        conn.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT"
        )
        return sorted(conn.sql(plain_sql.load_sql(name)).fetchall())


@pytest.fixture(scope="module")
def small_folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


def test_near_duplicate_groups_match_reference_sql(spark, small_folder):
    groups_df = jobs.near_duplicate_groups(spark, small_folder)
    assert sorted(groups_df.collect()) == run_reference_sql(
        "near_duplicate_groups", small_folder
    )


def test_benchmark_matches_equal_reference_sql(spark, sample_folder):
    matches_df = jobs.benchmark_matches(spark, sample_folder)
    assert sorted(matches_df.collect()) == run_reference_sql(
        "benchmark_matches", sample_folder
    )


def test_pii_spans_are_reported_only_for_documents_with_pii(spark, sample_folder):
    texts = table(sample_folder, "documents", "text")
    for row in jobs.personal_data(spark, sample_folder).collect():
        text, spans = texts[row.doc_id], row.spans.split(",") if row.spans else []
        base_spans = [":".join(map(str, span)) for span in reference_spans(text)]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert sum(row[1:5]) == len(base_spans) and row.n_spans == len(spans)
        card_spans = [
            f"card:{m.start()}:{m.end()}" for m in re.finditer(r"\b[0-9]{16}\b", text)
        ]
        assert set(base_spans) <= set(spans) and (
            len(base_spans) > 0 or set(card_spans) <= set(spans)
        )
        assert bool(spans) == bool(
            base_spans or card_spans or 'token = "' in text.lower()
        )


def test_unigram_scores_match_reference_sql_and_model_beats_baseline(
    spark, sample_folder
):
    scores_df = jobs.language_model_scores(spark, sample_folder)
    unigram_df = scores_df.select(*scores_df.columns[:5], F.round("base_score", 4))
    assert sorted(unigram_df.collect()) == run_reference_sql(
        "unigram_scores", sample_folder
    )
    base_score, model_score = (
        scores_df.filter("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    )
    assert base_score < model_score < 0


def test_quality_classifier_accuracy_on_held_out_documents(spark, sample_folder):
    labels = table(sample_folder, "labels", "quality")
    rows = jobs.quality_scores(spark, sample_folder).collect()
    assert all(r.held_out == (zlib.crc32(b"%d" % r.doc_id) % 5 == 0) for r in rows)
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.95


def test_language_identification_accuracy_on_held_out_documents(spark, sample_folder):
    languages = table(sample_folder, "documents", "lang")
    rows = jobs.document_languages(spark, sample_folder).filter("held_out").collect()
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in rows]) >= 0.97


def test_packed_pieces_have_valid_checksums_and_little_padding(spark, small_folder):
    texts = table(small_folder, "documents", "text")
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    pieces = jobs.packed_pieces(spark, small_folder).collect()
    for piece in pieces:
        token_ids = tokenizer.encode(
            texts[piece.doc_id], add_special_tokens=False
        ).ids + [0]
        data = struct.pack(
            f"<{piece.length}I", *token_ids[piece.start :][: piece.length]
        )
        assert piece.ids_crc32 == zlib.crc32(data)
    assert (
        len({p.sequence_id for p in pieces}) <= sum(p.length for p in pieces) / 2048 + 2
    )


def test_nearest_neighbours_of_every_twentieth_embedding_match_brute_force(
    spark, sample_folder
):
    sign_bits = {
        i: np.array(v) > 0
        for i, v in table(sample_folder, "embeddings", "embedding").items()
    }
    expected = []
    for query_id in sorted(i for i in sign_bits if i % 20 == 0):
        nearest = sorted(
            ((sign_bits[query_id] != bits).sum(), i) for i, bits in sign_bits.items()
        )[:10]
        expected += [
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(nearest, 1)
        ]
    assert sorted(jobs.nearest_embeddings(spark, sample_folder).collect()) == expected


@pytest.mark.parametrize("job", [jobs.mixed_corpus, jobs.document_licenses])
def test_plan_has_no_python_udfs_rdds_or_cartesian_products(
    spark, small_folder, capsys, job
):
    job(spark, small_folder).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD", "Cartesian")
    )
