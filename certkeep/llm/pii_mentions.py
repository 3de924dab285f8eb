"""Find other mentions of a PII value that was detected from context elsewhere in the same text.

"Dr. Ada Quill" is recognisable as a name while a later "Quill" is not, but masking only the first
still leaks the identity. The same applies to a password or birth date repeated without its label.
"""

from collections.abc import Iterator

import numpy as np

from certkeep.llm.pii_examples import PII_TYPES
from certkeep.llm.span_features import TokenizedTexts

_PERSON_TYPE_ID = PII_TYPES.index("person")
_CONTEXT_DEPENDENT_TYPE_IDS = {
    _PERSON_TYPE_ID,
    PII_TYPES.index("secret"),
    PII_TYPES.index("birth_date"),
}
_MIN_CHARS = 3


def _values(
    tokens: TokenizedTexts, detected: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield the segments to search for: full values, and each capitalised word of a name."""
    for first, last, label in detected.T.tolist():
        if label in _CONTEXT_DEPENDENT_TYPE_IDS:
            yield first, last, label
        if label == _PERSON_TYPE_ID:
            token_indices = range(first, last + 1)
            yield from (
                (i, i, label)
                for i in token_indices
                if tokens.spelled(i, i)[0].isupper()
            )


def find_mentions(tokens: TokenizedTexts, detected: np.ndarray) -> np.ndarray:
    """Return all segments that match a ``detected`` value from the same text. Results may overlap.

    Segments are columns of (first token, last token, type). A word such as "Will" is not treated as
    a standalone name if it also appears in lowercase in the same text.
    """
    labels, first_tokens, end_offsets = {}, [], set()
    for first, last, label in _values(tokens, detected):
        if len(value := tokens.spelled(first, last)) >= _MIN_CHARS:
            labels.setdefault((tokens.text_of[first], value), label)
            first_tokens.append(first)
            end_offsets.add(last - first)
    starts = tokens.namesakes(first_tokens).tolist() if first_tokens else []
    for text_id, word in {(tokens.text_of[i], tokens.spelled(i, i)) for i in starts}:
        if (
            word.islower()
            and labels.get((text_id, word.capitalize())) == _PERSON_TYPE_ID
        ):
            del labels[text_id, word.capitalize()]
    segments = [
        (first, first + offset, labels[key])
        for first in starts
        for offset in sorted(end_offsets)
        if first + offset < len(tokens.starts)
        and (key := (tokens.text_of[first], tokens.spelled(first, first + offset)))
        in labels
    ]
    return np.array(segments, np.int64).reshape(-1, 3).T
