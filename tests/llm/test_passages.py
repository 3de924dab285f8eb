import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from certkeep.llm.passages import remove_repeats, split_repeats
from certkeep.llm.staging import write_staging_table
from certkeep.llm.suffix_index import SuffixIndex, sample_suffixes
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text


def brute_force_repeated_spans(texts: list[str | None], size: int) -> dict:
    """Map each text to its repeated byte spans and the bytes outside those spans."""
    encoded = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        data[i : i + size] for data in encoded for i in range(len(data) - size + 1)
    )
    results = {}
    for text, data in zip(texts, encoded):
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if ngram_counts[data[i : i + size]] > 1:
                repeat_mask[i : i + size] = b"x" * size
        remaining_bytes = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        results[text] = (
            [match.span() for match in re.finditer(b"x+", repeat_mask)],
            remaining_bytes,
        )
    return results


def assert_matches_brute_force(docs, size: int, **options) -> None:
    rows = split_repeats(docs, size, **options).collect()
    expected = brute_force_repeated_spans([row.text for row in docs.collect()], size)
    assert len(rows) == docs.count()
    for row in rows:
        assert (list(map(tuple, row.repeats)), row.kept) == expected[row.text]
    if options.get("trim_from"):
        expected = brute_force_repeated_spans(
            [row.text for row in rows], options["trim_from"]
        )
        for row in rows:
            assert row.trimmed == expected[row.text][1].decode(errors="ignore")


def test_long_repeats_match_brute_force(documents):
    passage = generate_text(0, 150)
    original = generate_text(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(10 + i, 5 * i)} {passage} {generate_text(50 + i, 30)}"
            for i in range(25)
        ),
        *(
            f"<{i}{generate_text(2, 200, 'ab cd ef')[:size]}{i}>"
            for i, size in enumerate((399, 399))
        ),
        *(
            f"<{i}{generate_text(3, 200, 'ab cd ef')[:size]}{i}>"
            for i, size in enumerate((400, 400))
        ),
        original,
        original[:700] + "#" + original[701:5000],
        generate_text(4, 120) * 2,
        "ab" * 200 + "a",
        "z" * 401,
        "y" * 400,
        "no " * 5000,
        generate_text(5, 40),
        generate_text(6, 40),
        generate_text(5, 40) + generate_text(6, 40),
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(7, 99)),
        (0, generate_text(8, 99)),
        *[(900, generate_text(9, 99))] * 2,
    ]
    conflicting_columns = {
        name: F.lit("clash") for name in ("doc", "version", "row", "kept", "Repeats")
    }
    assert_matches_brute_force(
        documents(rows).withColumns(conflicting_columns),
        400,
        part_size=4,
        trim_from=256,
    )


@pytest.mark.parametrize(
    "size, batches, part_size, trim", [(7, 1, 1000, 5), (14, 5, 20, None)]
)
def test_dense_random_repeats_match_brute_force(
    documents, size, batches, part_size, trim
):
    rng = random.Random(size)
    alphabet = "ab" if size > 10 else "abcd"
    texts = ("".join(rng.choices(alphabet, k=rng.randrange(90))) for _ in range(60))
    docs = documents(enumerate([*texts, None]))
    assert_matches_brute_force(
        docs, size, batches=batches, part_size=part_size, trim_from=trim
    )


def test_remove_repeats_respects_utf8_boundaries_and_drops_emptied_rows(documents):
    texts = [
        "1é-shared words-è",
        "2ũ-shared words-ê",
        "an exact copy",
        "an exact copy",
        None,
        "",
    ]
    docs = documents(enumerate(texts)).withColumn("kept", F.lit("mine"))
    cleaned_df = remove_repeats(docs, 10, batches=1)
    assert cleaned_df.columns == docs.columns
    expected = [(0, "1", "mine"), (1, "2", "mine"), (4, None, "mine"), (5, "", "mine")]
    assert sorted(cleaned_df.collect()) == expected


def test_empty_table(documents):
    assert split_repeats(documents([]), batches=2).collect() == []


def test_index_merges_equal_size_levels_and_returns_earlier_matches(documents):
    texts = ["the same", "one only", "the same", "and this", "and this", "one only"]
    docs = documents(enumerate(texts)).selectExpr(
        "doc_id AS doc", "0L AS version", "text"
    )
    suffixes = write_staging_table(sample_suffixes(docs, 8))
    index = SuffixIndex(shards=2)
    matches, level_sizes = [], []
    for batch in range(len(texts)):
        matched_df = index.add(suffixes.filter(f"doc = {batch}"))
        matches.append([(row.older.doc, row.length) for row in matched_df.collect()])
        level_sizes.append([level.batches for level in index.levels()])
    assert matches == [[], [], [(0, 8)], [], [(3, 8)], [(1, 8)]]
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1], [4, 2]]
