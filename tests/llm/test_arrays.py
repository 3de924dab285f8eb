import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from certkeep.llm.arrays import distinct_hashes

# Values near either end of the uint64 range differ only in the low bits reused to store indices.
HASHES = (
    st.integers(0, 40) | st.integers(2**64 - 40, 2**64 - 1) | st.integers(0, 2**64 - 1)
)


@settings(deadline=None, database=None)
@given(st.lists(HASHES, max_size=70))
def test_distinct_hashes_match_sorted_set(values):
    distinct, inverse = distinct_hashes(np.array(values, np.uint64))
    assert distinct.tolist() == sorted(set(values))
    assert distinct[inverse].tolist() == values
