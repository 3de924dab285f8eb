"""Shuffle test helpers: a table that batches reference only a small part of, and row metrics."""

from collections.abc import Iterator

from tests.samples import make_request

STORED_REQUESTS = [
    make_request(request_id, request_id, "A", "Failed") for request_id in range(20_000)
]
REFERENCED_REQUEST_COUNT = 2000
SHUFFLE_ROW_LIMIT = len(STORED_REQUESTS) / 2


def iter_shuffle_row_counts(plan) -> Iterator[int]:
    """Yield the number of rows written by each shuffle in an executed plan."""
    if plan.nodeName() == "Exchange":
        yield plan.metrics().apply("shuffleRecordsWritten").value()
    children = plan.children()
    for index in range(children.size()):
        yield from iter_shuffle_row_counts(children.apply(index))
