"""Tests that a failed job logs one Error row, has no other side effects and can be retried."""

import inspect
from pathlib import Path

import pytest

from certkeep import Store
from certkeep.sources.schemas import INPUT_SPECS
from certkeep.workflows import jobs


@pytest.fixture(scope="module")
def corrupt_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corrupt")
    for name in INPUT_SPECS:
        # Deliberately corrupted.
        Path(folder, f"{name}.parquet").write_text("not Parquet at all")
    return str(folder)


def test_original_exception_propagates_when_error_logging_fails(
    spark, messy_folder, output, monkeypatch
):
    errors = iter([ZeroDivisionError(), OSError()])

    def raise_next_error(*_):
        raise next(errors)

    monkeypatch.setattr(Store, "commit", raise_next_error)
    with pytest.raises(ZeroDivisionError):
        jobs.notify_expiry_queue(spark, messy_folder, output)
