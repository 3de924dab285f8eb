"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.texts import generate_text

# Extra input columns whose names collide with columns that the five operators use or add.
CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "kept",
    "version",
    "rank",
    "repeats",
    "rate",
    "ids",
    "task",
)
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
    | dict.fromkeys(CONFLICTING_COLUMNS, "string")
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32"})
PASSAGE = generate_text(999, 70)


def write_corpus(
    directory, texts: dict[int, str | None], labels: dict[int, int]
) -> str:
    rows = [
        {"doc_id": i, "text": t, "source": "web" if i % 9 else None}
        for i, t in texts.items()
    ]
    rows = [row | dict.fromkeys(CONFLICTING_COLUMNS, "mine") for row in rows]
    pq.write_table(
        pa.Table.from_pylist(rows + rows[:1], DOCUMENTS_SCHEMA),
        directory / "documents.parquet",
    )
    pq.write_table(
        pa.table([[*labels], [*labels.values()]], LABELS_SCHEMA),
        directory / "labels.parquet",
    )
    return str(directory)


@pytest.fixture
def inputs_seen(monkeypatch) -> list[list]:
    """Capture the input rows of each stage during a pipeline run."""
    stage_inputs = []

    def capture_inputs(stage_fn):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == DOCUMENTS_SCHEMA.names
            stage_inputs.append(docs.collect())
            return stage_fn(spark, docs, sf_dir)

        return wrapper

    stages = [
        (name, capture_inputs(stage_fn)) for name, stage_fn in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return stage_inputs


def test_each_stage_processes_previous_stage_output(spark, tmp_path, inputs_seen):
    clean = {i: generate_text(i, 120) for i in range(100)}
    low_quality = {100 + i: clean[i].upper().replace(" ", "!! ") for i in range(40)}
    duplicates = {200: clean[1], 201: clean[2] + " ka"}
    with_shared_passage = {
        300 + i: f"{generate_text(300 + i, 120)} {i}{PASSAGE}" for i in range(2)
    }
    very_long = {500 + i: generate_text(500 + i, 60_000) for i in range(3)}
    high_quality = (
        clean | duplicates | with_shared_passage | {400: None, 401: ""} | very_long
    )
    labels = {
        i: int(i in high_quality) for i in high_quality | low_quality if i % 4 != 3
    }

    chunks = corpus_pipeline.run(
        spark, write_corpus(tmp_path, high_quality | low_quality, labels)
    ).collect()

    _, filtered, deduplicated, trimmed, mixed = inputs_seen
    assert {row.doc_id for row in filtered} == set(high_quality)
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        set(high_quality) - set(duplicates)
    )
    assert len(trimmed) == len(deduplicated)
    for row in trimmed:
        assert row.text == (
            high_quality[row.doc_id] and high_quality[row.doc_id].removesuffix(PASSAGE)
        )
        assert row.n_chars == (None if row.text is None else len(row.text))
    assert set(mixed) < set(trimmed) and len(mixed) > len(set(mixed))
    assert very_long.keys() & {row.doc_id for row in mixed}
    assert sorted(c.doc_id for c in chunks if c.piece == 0) == sorted(
        row.doc_id for row in mixed
    )
    assert len({(c.doc_id, c.copy, c.piece) for c in chunks}) == len(chunks)
    assert chunks == sorted(chunks, key=lambda c: (c.sequence_id, c.offset))
    first_chunk_lengths = [c.length for c in chunks if c.offset == 0]
    assert (
        sum(a < b for a, b in pairwise(first_chunk_lengths))
        > len(set(first_chunk_lengths)) / 4
    )
    assert all(row[name] == "mine" for row in mixed for name in CONFLICTING_COLUMNS)


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {}, {})).collect() == []
