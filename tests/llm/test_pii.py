"""Test PII detection against reference regexes, brute-force CRF inference and held-out text.

All names, addresses, numbers and credentials here are synthetic test data.
"""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from certkeep.llm.pii import find_pii, mask_pii, train_pii_model
from certkeep.llm.pii_examples import generate_labelled_sentence
from certkeep.llm.pii_patterns import find_pattern_spans
from certkeep.llm.semi_markov import OUTSIDE_LABEL, SegmentExamples, SemiMarkovCRF
from tests.llm.marked_sentences import parse_annotated_sentences
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text

SEGMENTS = [
    (start, length) for start in range(6) for length in (1, 2, 3) if start + length <= 6
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_text(n, 60)) for n in range(300)] + [
        (None, text) for text in EDGE_CASE_TEXTS
    ]
    return train_pii_model(spark.createDataFrame(rows, "doc_id long, text string"))


def reference_spans(text: str) -> list[tuple]:
    def reversed_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)][::-1]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(digits[::2]) + sum(2 * n - 9 * (n > 4) for n in digits[1::2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(reversed_digits(m)) <= 19
            and passes_luhn(reversed_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(reversed_digits(m)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def enumerate_labellings(start: int = 0) -> list[tuple]:
    """List all two-label segmentations from token `start` on, as (segment index, label) pairs."""
    return [()] + [
        ((segment_idx, label), *rest)
        for segment_idx, (segment_start, length) in enumerate(SEGMENTS)
        if segment_start >= start
        for label in (0, 1)
        for rest in enumerate_labellings(segment_start + length)
    ]


def counts_of(labelling: tuple) -> tuple[np.ndarray, np.ndarray]:
    segment_counts = np.zeros((len(SEGMENTS), 2))
    transition_counts = np.zeros((2, 2))
    for segment_idx, label in labelling:
        segment_counts[segment_idx, label] += 1
    for (segment_idx, label), (next_idx, next_label) in zip(labelling, labelling[1:]):
        transition_counts[label, next_label] += (
            sum(SEGMENTS[segment_idx]) == SEGMENTS[next_idx][0]
        )
    return segment_counts, transition_counts


def test_pattern_spans_match_reference_regexes():
    rng, seen_types = Random(0), set()
    fragments = [
        *"@@...  -+(_aé01",
        "b.c",
        "255",
        "256",
        "007.",
        "1.2.",
        "4111",
        "11111111",
        "+49 ",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        assert find_pattern_spans(text) == reference_spans(text), text
        seen_types |= {pii_type for pii_type, _, _ in find_pattern_spans(text)}
    assert len(seen_types) == 4


@pytest.mark.parametrize("seed", range(8))
def test_crf_gradients_and_decoding_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    crf = SemiMarkovCRF(15, 2)
    labellings = enumerate_labellings()
    crf.weights[:], crf.joins[:] = rng.normal(-1, 2, (15, 2)), rng.normal(0, 2, (2, 2))
    segment_counts, transition_counts = map(np.array, zip(*map(counts_of, labellings)))
    scores = (segment_counts * crf.weights).sum(axis=(1, 2)) + (
        transition_counts * crf.joins
    ).sum(axis=(1, 2))
    (starts, lengths), gold_idx, gold_labels = (
        np.transpose(SEGMENTS),
        40 + seed,
        np.full(15, OUTSIDE_LABEL),
    )
    for segment_idx, label in labellings[gold_idx]:
        gold_labels[segment_idx] = label

    gradients = crf.gradients(
        SegmentExamples(
            starts * 0, starts, lengths, np.arange(15)[:, None], gold_labels
        )
    )
    row, label = np.nonzero(crf.is_viable(crf.weights))
    best_path = crf.decode(
        starts[row], (starts + lengths)[row], label, crf.weights[row, label]
    )

    probabilities = np.exp(scores) / np.exp(scores).sum()
    for gradient, counts in zip(gradients, (segment_counts, transition_counts)):
        assert np.allclose(
            gradient,
            np.tensordot(probabilities, counts, 1) - counts[gold_idx],
            atol=1e-5,
        )
    assert tuple(zip(row[best_path], label[best_path])) == labellings[scores.argmax()]


def test_precision_and_recall_on_held_out_sentences(model):
    rng = Random(99)
    passages = (generate_text(n, 20, "ba do fu gri pe zan") for n in range(1500))
    texts, gold_spans = zip(
        *(generate_labelled_sentence(passage, rng) for passage in passages)
    )
    predicted_spans = model.further_spans(texts, [[]] * len(texts))
    true_positives = sum(
        len(set(predicted) & set(gold))
        for predicted, gold in zip(predicted_spans, gold_spans)
    )
    assert true_positives > 0.95 * sum(
        map(len, predicted_spans)
    ) and true_positives > 0.95 * sum(map(len, gold_spans))


def test_precision_and_recall_on_annotated_sentences(model):
    texts, gold_spans = zip(*parse_annotated_sentences())
    predicted_spans = [
        {span[:3] for span in spans} for spans in model.findings(pa.array(texts))
    ]
    true_positives = sum(
        len(predicted & gold) for predicted, gold in zip(predicted_spans, gold_spans)
    )
    assert true_positives >= 0.9 * sum(
        map(len, predicted_spans)
    ) and true_positives >= 0.85 * sum(map(len, gold_spans))


def test_masks_pii_in_handwritten_sentences(documents, model):
    masked_by_input = {
        "Ask jo.doe [at] example [dot] org, please.": "Ask <EMAIL>, please.",
        "é😀 jo@example.com or (202) 555-0143 today": "é😀 <EMAIL> or <PHONE> today",
        "We met Dr. Ada Quill at 12 Mill Road yesterday.": (
            "We met Dr. <PERSON> at <ADDRESS> yesterday."
        ),
        "She was born on 3 May 1984 and left on 4 June 2001.": (
            "She was born on <BIRTH_DATE> and left on 4 June 2001."
        ),
        "Pay with 4111 1111 1111 1112 or from DE00123456780000000000.": (
            "Pay with <CARD> or from <BANK_ACCOUNT>."
        ),
        'Set api_key = "0123456789abcdef0123456789abcdef" first': 'Set api_key = "<SECRET>" first',
        "Seen from 2001:db8::7334 and 192.0.2.1": "Seen from <IP> and <IP>",
        "Both at once: +192.168.100.200!": "Both at once: <PHONE>!",
    }
    non_pii_texts = [
        "In 1999 about 1,250,000 people paid $4.50 each, see page 12.",
        "Licensed under the Apache License, Version 2.0.",
        "The train leaves at 10:45 and covers 320 km.",
        *EDGE_CASE_TEXTS,
    ]
    expected = masked_by_input | {text: text for text in non_pii_texts}
    actual = mask_pii(documents(enumerate(expected)), model).collect()
    assert [text for _, text in sorted(actual)] == list(expected.values())


def test_masks_repeated_mentions_within_the_same_document(documents, model):
    masked_by_input = {
        "Quill wrote.\nWe met Dr. Ada Quill there, and Ada Quill liked Quills.\nThanks, Ada": (
            "<PERSON> wrote.\nWe met Dr. <PERSON> there, and <PERSON> liked Quills.\n"
            "Thanks, <PERSON>"
        ),
        "Quill has 2 pens.": "Quill has 2 pens.",
        "Ask Mr. Will Stroud today.\nWill he come? Stroud will, says Stroud@example.com": (
            "Ask Mr. <PERSON> today.\nWill he come? <PERSON> will, says <EMAIL>"
        ),
        'password = "a1b2c3d4e5f6a7b8c9d0"\nlogin(a1b2c3d4e5f6a7b8c9d0)': (
            'password = "<SECRET>"\nlogin(<SECRET>)'
        ),
        "born on 3 May 1984 here\nIt rained on 3 May 1984 and on 3 May 1985.": (
            "born on <BIRTH_DATE> here\nIt rained on <BIRTH_DATE> and on 3 May 1985."
        ),
    }
    actual = mask_pii(
        documents(enumerate(masked_by_input)).coalesce(1), model
    ).collect()
    assert [text for _, text in sorted(actual)] == list(masked_by_input.values())


def test_handles_edge_case_rows_and_very_long_texts(documents, model):
    long_prefix = (
        generate_text(1, 200_000)
        + " "
        + "7" * 50_000
        + " "
        + "a" * 50_000
        + "\n"
        + "1, " * 20_000
    )
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [(1, "SSN 000-12-3456")] * 2
    rows.append((2, f"{long_prefix}\nmail x@y.zz or call 202-555-0143"))

    actual = find_pii(
        documents([(*row, "old") for row in rows], "pii string"), model
    ).collect()

    end = len(rows[-1][1])
    trailing_spans = [
        ("email", end - 27, end - 21, True),
        ("phone", end - 12, end, False),
    ]
    expected = (
        [[]] * len(EDGE_CASE_TEXTS)
        + [[("national_id", 4, 15, False)]] * 2
        + [trailing_spans]
    )
    assert [row.pii for row in actual] == expected


def test_findings_are_independent_of_adjacent_rows(model):
    texts = [
        "password =",
        '"a1b2c3d4e5f6a7b8c9d0"',
        "born on",
        "2001-02-03",
        "Dear ",
        "Jo 7",
    ]
    per_row_findings = [model.findings(pa.array([text]))[0] for text in texts]
    assert model.findings(pa.array(texts)) == per_row_findings


def test_training_and_detection_handle_empty_table(documents):
    empty_df = documents([])
    assert (
        find_pii(empty_df, train_pii_model(empty_df, sample_size=50, steps=2)).collect()
        == []
    )
