import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from certkeep.llm.words import hash_lowercase_words
from tests.llm.texts import tokenize_words


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAb\x00é \n\x0b", max_size=40), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_lowercase_words(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    expected = [tokenize_words(text) for text in texts]
    assert (offsets[1:] - offsets[:-1]).tolist() == list(map(len, expected))
    words = sum(expected, [])
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_hash_depends_on_every_byte_of_a_long_word():
    words = ["a" * 50, *("a" * i + "b" + "a" * (49 - i) for i in range(50))]
    assert len(set(hash_lowercase_words(pa.array(words))[0])) == len(words)
