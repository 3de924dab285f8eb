"""Change sets that describe a stage's table writes, for a store to commit."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Merge:
    """Rows to upsert by ``key``. Keys in ``retract`` are deleted unless they are also in ``rows``.

    ``columns`` lists the updated columns when the rest are passed through unchanged. If it is
    omitted, write validation must compare against the stored rows to find what changed. If it is
    set, any non-key columns in ``retract`` must hold the stored values.
    """

    rows: DataFrame
    key: Sequence[str]
    retract: DataFrame | None = None
    columns: Collection[str] | None = None

    @classmethod
    def deleting(cls, stored_df: DataFrame, key: Sequence[str]) -> Merge:
        """Create a merge that deletes the given full table rows. Only their keys are written."""
        return cls(stored_df.limit(0), key, retract=stored_df, columns=())

    def as_patch(self) -> DataFrame:
        upserts_df = self.rows.withColumn("is_retracted", F.lit(False))
        if self.retract is None:
            return upserts_df
        tombstones_df = self.retract.select(
            *self.key, F.lit(True).alias("is_retracted")
        ).distinct()
        return upserts_df.unionByName(tombstones_df, allowMissingColumns=True)

    def leaves_alone(self, column: str) -> bool:
        """Return whether ``column`` is known to hold its stored value in all rows and retractions."""
        has_column = self.retract is None or column in self.retract.columns
        return has_column and self.columns is not None and column not in self.columns


@dataclass(frozen=True)
class Changes:
    """One stage's writes, keyed by table name, along with its reported results.

    ``counts`` holds summary metrics, and ``details`` has one row per action taken.
    ``partition_by`` gives the partition column of a replaced table. With ``keyed``, a replaced
    requests table is stored in the bucketed layout. ``loaded_by`` names the job when the replaced
    tables are derived only from the input, and ``read`` lists the tables the stage depends on.

    Except for such loads, written rows must satisfy every rule in ``quality.write_rules`` that is
    not ``waived`` for their table. If ``today`` is set, no enrollment may be dated after it.
    """

    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    append: Mapping[str, DataFrame] = field(default_factory=dict)
    merge: Mapping[str, Merge] = field(default_factory=dict)
    counts: Mapping[str, int] = field(default_factory=dict)
    details: DataFrame | None = None
    partition_by: Mapping[str, str] = field(default_factory=dict)
    waived: Mapping[str, Collection[str]] = field(default_factory=dict)
    today: date | None = None
    keyed: bool = False
    read: Collection[str] = ()
    loaded_by: str | None = None

    def __post_init__(self):
        if len(self.table_names) < len(self.replace) + len(self.append) + len(
            self.merge
        ):
            raise ValueError("a table can be changed in only one way at a time")

    def __or__(self, other: Changes) -> Changes:
        """Combine two change sets, which must write to different tables."""
        if shared_tables := self.table_names & other.table_names:
            raise ValueError(f"both sides change {sorted(shared_tables)}")
        return Changes(
            {**self.replace, **other.replace},
            {**self.append, **other.append},
            {**self.merge, **other.merge},
            {**self.counts, **other.counts},
            self.details if other.details is None else other.details,
            {**self.partition_by, **other.partition_by},
            {**self.waived, **other.waived},
            self.today or other.today,
            self.keyed or other.keyed,
            {*self.read, *other.read},
        )

    @property
    def table_names(self) -> set[str]:
        return {*self.replace, *self.append, *self.merge}

    def rows(self, table_name: str) -> DataFrame:
        """Return the rows written to a table, regardless of write mode."""
        upserts = {table: merge.rows for table, merge in self.merge.items()}
        return {**self.replace, **self.append, **upserts}[table_name]

    def applied_to(self, table_name: str, stored_df: DataFrame) -> DataFrame:
        """Return the table with these changes applied."""
        if table_name in self.append:
            return stored_df.unionByName(self.append[table_name])
        if merge := self.merge.get(table_name):
            changed_keys_df = merge.as_patch().select(*merge.key)
            return stored_df.join(
                changed_keys_df, list(merge.key), "left_anti"
            ).unionByName(merge.rows)
        return self.replace.get(table_name, stored_df)
