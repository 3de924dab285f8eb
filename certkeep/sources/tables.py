"""Typed reads from a folder that stores each table as a ``NAME.parquet`` file or directory."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Mapping, MutableMapping, Sequence
from functools import cached_property, partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certkeep.operators.numbering import last_id
from certkeep.session import run_in_parallel
from certkeep.sources.files import Folder
from certkeep.sources.keyed import BucketedRequests
from certkeep.sources.schemas import INPUT_SPECS, TABLE_SPECS


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table's files or has the wrong type."""


def get_table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def create_empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimizer eliminate joins against it."""
    return spark.sql(
        f"SELECT r.* FROM (SELECT CAST(NULL AS struct<{ddl}>) AS r) WHERE false"
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Embed a few rows of numbers and strings as a plan literal, which needs no Python worker."""
    column_names = [column.split()[0] for column in ddl.split(", ")]
    rows_json = json.dumps([dict(zip(column_names, row, strict=True)) for row in rows])
    parsed = F.from_json(
        F.lit(rows_json), f"array<struct<{ddl}>>", {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Tables written only by jobs start empty."""
    if name not in INPUT_SPECS:
        return create_empty_table(spark, TABLE_SPECS[name].ddl)
    return spark.read.schema(TABLE_SPECS[name].ddl).parquet(
        get_table_path(folder, name)
    )


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    reader = spark.readStream.schema(TABLE_SPECS[name].ddl)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob matching only that file.
    escaped_folder = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", folder)
    return reader.parquet(get_table_path(escaped_folder, f"{{{name}}}"))


def verify_schemas(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Fail fast on missing or mistyped columns.

    Reading with an explicit schema would hide these errors or raise them only at execution time.
    """

    def find_mismatches(name: str) -> list[str]:
        actual_types = dict(spark.read.parquet(get_table_path(folder, name)).dtypes)
        return [
            f"{name}.{column.name} should be {column.type}, not {actual_types.get(column.name, 'missing')}"
            for column in TABLE_SPECS[name].fields
            if actual_types.get(column.name) != column.type
        ]

    checks = (partial(find_mismatches, name) for name in names)
    if mismatches := list(chain.from_iterable(run_in_parallel(spark, *checks))):
        raise SchemaMismatchError("; ".join(mismatches))


def compute_fingerprint(spark: SparkSession, folder: str, names: Iterable[str]) -> str:
    """Hash the file metadata of the given tables to distinguish a rerun from new input."""
    files = [Folder(spark, get_table_path(folder, name)).data_files() for name in names]
    return hashlib.sha256(json.dumps(files).encode()).hexdigest()


class Tables:
    """The tables available to an operator, as ``tables.requests`` or ``tables["requests"]``.

    Tables are loaded lazily, so a job needs only the files that it reads. Any max ID computed by
    scanning a table is cached in ``last_ids``.
    """

    def __init__(
        self,
        load: Callable[[str], DataFrame],
        last_ids: MutableMapping[str, int] | None = None,
        load_keyed: Callable[[], BucketedRequests | None] | None = None,
        retired_ids: Mapping[str, int | None] | None = None,
    ):
        self._load, self._load_keyed = load, load_keyed
        self._last_ids = {} if last_ids is None else last_ids
        self._retired_ids = retired_ids or {}
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Tables:
        """Open the tables in a Parquet folder. For catalog tables, use ``Tables(spark.table)``."""
        return cls(partial(scan_table, spark, folder))

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""

        def load(name: str) -> DataFrame:
            return overrides[name] if name in overrides else self[name]

        last_ids = {
            name: max_id
            for name, max_id in dict(self._last_ids).items()
            if name not in overrides
        }
        load_keyed = None if "requests" in overrides else lambda: self.keyed_requests
        return Tables(load, last_ids, load_keyed, self._retired_ids)

    @cached_property
    def keyed_requests(self) -> BucketedRequests | None:
        """The bucketed view of the requests table, or None if it is not bucketed."""
        return self._load_keyed and self._load_keyed()

    @property
    def opened(self) -> set[str]:
        """The names of the tables loaded so far."""
        return set(self._opened)

    def last_id(self, name: str) -> int:
        """Return a table's max ID, or 0. The table is scanned only if no commit has recorded it.

        Deleted IDs are included: logs and late commands still reference them, so they must not be
        reused.
        """
        if name not in self._last_ids:
            self._last_ids[name] = last_id(self[name])
        max_id = self._last_ids[name]
        max_deleted_id = self._retired_ids.get(name)
        return max_id if max_deleted_id is None else max(max_id, max_deleted_id)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._load(name)
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SPECS:
            raise AttributeError(name)
        return self[name]
