from itertools import product
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import functions as F

from certkeep.llm import fingerprints
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text

LONG_TEXT = generate_text(1, 13_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "\x00",
    "abcabc",
    "abc",
    "abXabc",
    LONG_TEXT,
    LONG_TEXT[:70_000] + "!" + LONG_TEXT[70_001:],
]


def shared_ends(left: str, right: str) -> float:
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    return (
        (prefix_len + suffix_len) / max(len(left), len(right)) if left or right else 1.0
    )


def test_digests_match_polynomial_hash_at_any_batch_offset():
    def reference_digest(text: str) -> str:
        residues = [0, 0, 0]
        for code_point in map(ord, reversed(text)):
            lanes = zip(residues, fingerprints.BASES, fingerprints.PRIMES)
            residues = [
                (value * base + code_point + 1) % prime for value, base, prime in lanes
            ]
        return "".join(f"{value:08x}" for value in (len(text), *residues))

    hashes = fingerprints.PrefixHashes(pa.array(TEXTS), fingerprints.PolynomialHasher())
    assert hashes.digests() == [reference_digest(text or "") for text in TEXTS]


def test_shared_ends_measures_common_prefix_and_suffix(spark):
    pairs_df = spark.createDataFrame(
        list(product(TEXTS, TEXTS)), "text0 string, text string"
    )
    for left, right, result in pairs_df.select(
        "*", fingerprints.compare("text0", "text")
    ).collect():
        left, right = left or "", right or ""
        assert result.shared_ends == [1.0, shared_ends(left, right)]
        assert (len(set(result.fingerprints)) == 1) == (left == right)


def test_fingerprint_similarity_estimates_dice_coefficient(spark):
    def shingles(text: str) -> set[str]:
        return {text[i : i + 12] for i in range(len(text) - 11)}

    variants = [
        f"!{LONG_TEXT[1:-1]}!",
        LONG_TEXT[40_000:] + LONG_TEXT[:40_000],
        LONG_TEXT[:30_000],
        LONG_TEXT.upper(),
    ]
    texts = [LONG_TEXT, *variants, LONG_TEXT, None, "short"]
    signatures = fingerprints.PrefixHashes(
        pa.array(texts), fingerprints.PolynomialHasher()
    ).fingerprints()
    pairs = [
        *((signatures[0], signature) for signature in signatures[1:]),
        signatures[-2:],
        signatures[-2:-1] * 2,
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, (None, signatures[0])], "one string, other string"
    )

    similarities = [
        value
        for (value,) in pairs_df.select(
            fingerprints.fingerprint_similarity("one", "other")
        ).collect()
    ]

    for estimate, left, right in zip(
        similarities, [shingles(LONG_TEXT)] * 4, map(shingles, variants)
    ):
        assert abs(estimate - 2 * len(left & right) / (len(left) + len(right))) < 0.15
    assert 0.95 < similarities[0] < 1 and similarities[4:] == [1, 0, 0, 0, 1, None]


def test_common_extension_and_span_equality(spark):
    left = "abé😀abé😀x"
    right = "é😀abé😀y"
    offsets = [None, -1, 0, 2, 4, 7, 9, 50]
    offsets_df = spark.createDataFrame(list(product(offsets, offsets)), "i int, j int")
    args = (F.lit(left), offsets_df.i, F.lit(right), offsets_df.j)
    result_cols = fingerprints.common_extension(*args), fingerprints.spans_equal(
        *args, F.lit(3)
    )
    for i, j, length, is_equal in offsets_df.select("*", *result_cols).collect():
        invalid_offset = i is None or j is None or min(i, j) < 0
        assert length == (
            0 if invalid_offset else len(commonprefix([left[i:], right[j:]]))
        )
        assert is_equal == (length >= 3)


def test_with_next_text_handles_sparse_duplicate_and_null_ids(documents):
    rows = [(i**9 - 500, f"text {i}") for i in range(60)]
    rows += [(7, "b"), (7, "a"), (7, "a"), (-500, None), (2**63 - 1, "last")]
    docs = documents([*rows, (None, "nameless")]).withColumn("range", F.lit("clash"))
    ordered = sorted((doc_id, text or "") for doc_id, text in rows)
    expected = [
        (*row, next_row[1]) for row, next_row in zip(ordered, ordered[1:] + ordered[:1])
    ]
    actual = map(tuple, fingerprints.with_next_text(docs).collect())
    assert sorted(actual, key=repr) == sorted(
        [*expected, (None, "nameless", "")], key=repr
    )


def test_single_document_and_empty_table(documents):
    assert fingerprints.with_next_text(documents([(5, "only")])).collect() == [
        (5, "only", "only")
    ]
    empty_df = fingerprints.with_next_text(documents([]))
    assert empty_df.select(fingerprints.fingerprint("text")).collect() == []
