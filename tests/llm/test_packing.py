import os
import random
from collections import defaultdict
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from certkeep.llm import packing
from certkeep.llm.bin_completion import (
    best_fit_decreasing,
    pack_by_bin_completion,
    bin_count_lower_bound,
)
from certkeep.llm.tokens import ColumnTokenizer
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text


def read_tokenizer_file(name: str = packing.DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    @cache
    def min_bins_and_load(items: frozenset) -> tuple[int, int]:
        subproblems = [(*min_bins_and_load(items - {i}), sizes[i]) for i in items]
        candidates = [
            (n, load + x) if load + x <= capacity else (n + 1, x)
            for n, load, x in subproblems
        ]
        return min(candidates, default=(0, capacity))

    return min_bins_and_load(frozenset(range(len(sizes))))[0]


def test_bin_completion_is_optimal_and_beats_best_fit():
    rng, num_improved = random.Random(0), 0
    for _ in range(400):
        capacity = rng.choice([12, 20, 41, 100])
        low, high = rng.choice([(1, capacity), (capacity // 6, capacity // 2)])
        sizes = [rng.randint(low, high) for _ in range(rng.randrange(11))]
        bins, optimum = pack_by_bin_completion(
            sizes, capacity, effort=10**6
        ), optimal_bin_count(sizes, capacity)
        assert sorted(sum(bins, [])) == sorted(sizes) and all(
            sum(b) <= capacity for b in bins
        )
        assert (
            bin_count_lower_bound(
                np.bincount(np.array(sizes, int), minlength=capacity + 1)
            )
            <= optimum
        )
        assert len(bins) == optimum
        num_improved += optimum < len(best_fit_decreasing(sizes, capacity))
    assert num_improved > 3


def test_zero_search_budget_falls_back_to_best_fit():
    sizes = [5, 4, 4, 3, 2, 2]
    assert pack_by_bin_completion(sizes, 10, effort=0) == [[5, 4], [4, 3, 2], [2]]
    assert len(pack_by_bin_completion(sizes, 10, effort=100)) == 2


@pytest.mark.parametrize("name", [packing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_column_tokenizer_matches_per_text_encoding(name):
    rng = random.Random(0)
    fragments = [*"ab1.,é😀' \n\t  \x85\x1c\x00", "  ", "'s", " the", "<|endoftext|>"]
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 9000)]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    tokenizer = ColumnTokenizer(read_tokenizer_file(name))
    reference = Tokenizer.from_str(read_tokenizer_file(name))
    for batch in (texts, [None, ""]):
        ((ids, offsets),) = tokenizer.encode(pa.array(batch))
        for text, start, stop in zip(batch, offsets[:-1], offsets[1:], strict=True):
            expected = reference.encode(text or "", add_special_tokens=False)
            assert ids[start:stop].tolist() == expected.ids


def test_every_token_is_packed_once_without_gaps(documents):
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, generate_text(0, 90_000)]
    texts += [generate_text(i, i % 30) for i in range(200)]
    rows = [*enumerate(texts), (8, texts[8]), (None, "nameless")]
    docs = documents(rows).withColumns({"task": F.lit("clash"), "ids": F.lit(1)})
    packed_df = packing.pack_documents(docs, capacity=64, pool_tokens=4000)
    chunks = (
        packed_df.withColumn("ids", packing.token_ids("ids"))
        .orderBy("offset")
        .collect()
    )
    reference = Tokenizer.from_str(read_tokenizer_file())

    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids + [0]
        boundaries = sorted({0, *range(len(ids), 0, -64)})
        expected += [
            (doc_id, i, a, b - a, ids[a:b])
            for i, (a, b) in enumerate(pairwise(boundaries))
        ]
    assert sorted((row[:5] for row in chunks), key=repr) == sorted(expected, key=repr)

    sequences = defaultdict(list)
    for row in chunks:
        assert row.offset == len(sequences[row.sequence_id]) <= 64 - row.length
        sequences[row.sequence_id] += row.ids
    assert (
        len(sequences)
        <= len(best_fit_decreasing([row.length for row in chunks], 64)) + 2
    )
    assembled_df = packing.assemble_sequences(packed_df).select(
        "sequence_id", packing.token_ids("ids")
    )
    assert dict(assembled_df.collect()) == sequences


def test_chunks_from_different_tasks_share_sequences(documents):
    docs = documents((i, " a" * (39 if i < 40 else 23)) for i in range(80))
    packed_df = packing.pack_documents(docs, capacity=64)
    assert packed_df.select("sequence_id").distinct().count() == 40


def test_empty_table(documents):
    assert packing.pack_documents(documents([])).collect() == []
