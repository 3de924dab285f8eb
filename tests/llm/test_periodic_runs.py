"""Test periodic run detection against a brute-force search over all periods."""

import random
from fractions import Fraction

import numpy as np
import pytest

from certkeep.llm.periodic_runs import (
    collapse_runs,
    find_runs,
    find_maximal_runs,
    most_repeated_run,
)
from certkeep.llm.wavelet import WaveletTree
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text


def reference_runs(
    words: list, min_words: int = 24, min_repeats: int = 3
) -> list[tuple]:
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = np.concatenate([[0], symbols[period:] == symbols[:-period], [0]])
        edges = np.flatnonzero(np.diff(match_mask)).reshape(-1, 2)
        lengths = edges[:, 1] - edges[:, 0] + period
        is_long = lengths >= max(min_words, min_repeats * period)
        for span in zip(edges[is_long, 0].tolist(), lengths[is_long].tolist()):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def reference_collapse(words: list[str], runs: list[tuple]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def reference_split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def make_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    """Generate randomly truncated nested repeats over a three-symbol alphabet."""
    if depth == 0:
        return rng.choices(range(3), k=rng.randint(1, 3))
    unit = make_nested_repeats(rng, depth - 1) + make_nested_repeats(
        rng, rng.randrange(depth)
    )
    return (unit * 9)[: rng.randint(1, min(9 * len(unit), 700))]


def test_wavelet_tree_range_successor_matches_brute_force():
    rng = np.random.default_rng(0)
    values = rng.integers(64, size=100)
    lower_bounds = rng.integers(70, size=500)
    start, stop = np.sort(rng.integers(101, size=(2, 500)), axis=0)
    queries = zip(start, stop, lower_bounds)
    expected = [
        min((v for v in values[a:b] if v >= low), default=64) for a, b, low in queries
    ]
    assert (
        WaveletTree(values, 64).successor(start, stop, lower_bounds).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("min_words", "min_repeats"), [(24, 3), (1, 3), (10, 4), (47, 3)]
)
def test_nested_repeats_match_brute_force(min_words, min_repeats):
    rng = random.Random(min_words)
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    interrupted_runs = [
        ([0] * n + [1]) * 3 + [0] * extra
        for n in range(1, 70)
        for extra in (0, n, 2 * n)
    ]
    for words in [
        fibonacci[-1],
        *interrupted_runs,
        *(make_nested_repeats(rng, 1 + n % 4) for n in range(250)),
    ]:
        runs = find_maximal_runs(np.array([-1, *words, -2]), min_words, min_repeats)
        actual = [
            (start - 1, length, period) for start, length, period in runs.T.tolist()
        ]
        assert actual == reference_runs(words, min_words, min_repeats), words


def test_find_runs_matches_brute_force(documents):
    repeated_line = generate_text(1, 9) + "\n"
    tied_runs = "a " * 24 + "b " * 24
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 23,
        "a " * 23,
        "A a\t" * 12,
        repeated_line * 3,
        repeated_line * 3,
        tied_runs,
    ]
    texts.append(generate_text(2, 3000) + f" {generate_text(3, 2500)}" * 3 + " é" * 40)
    docs = documents([(None, text, "old", 7) for text in texts], "runs string, n int")

    actual = find_runs(docs).withColumn("best", most_repeated_run("runs")).collect()

    assert [(row.text, row.n) for row in actual] == [(text, 7) for text in texts]
    for row in actual:
        runs = reference_runs(reference_split_words(row.text))
        assert row.runs == runs
        assert row.collapsed == reference_collapse(
            reference_split_words(row.text), runs
        )
        assert row.best == max(runs, key=lambda run: Fraction(*run[1:]), default=None)


def test_collapses_long_run_and_leaves_other_texts_unchanged(documents):
    docs = documents([(1, "go  " + "on and " * 300_000), (2, "one\n\ntwo"), (3, None)])
    assert sorted(collapse_runs(docs).collect()) == [
        (1, "go on and"),
        (2, "one\n\ntwo"),
        (3, None),
    ]


def test_empty_table(documents):
    assert find_runs(documents([])).collect() == []


def test_rejects_min_repeats_below_three(documents):
    with pytest.raises(ValueError, match="min_repeats"):
        find_runs(documents([]), min_repeats=2)
