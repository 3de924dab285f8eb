"""File metadata and merge-on-read logic for a stored table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certkeep.domain import EMPLOYEE_ID, REQUEST_ID
from certkeep.operators.bitmaps import without
from certkeep.operators.pruning import is_in_integers
from certkeep.operators.selection import union_all
from certkeep.operators.skew import top_n_per_key
from certkeep.sources.files import FileIdentity, Folder
from certkeep.sources.keyed import BucketedFiles, BucketedRequests
from certkeep.sources.pins import read_pinned


@dataclass(frozen=True)
class TableFiles:
    """A table's manifest entry: its base data and the patches merged on ``key``, oldest first.

    Base data is stored in ``pinned`` input files, a bucketed ``keyed`` layout and plain ``parts``.
    ``origin`` describes the input that the table was created from. ``loaded_by`` is retained only
    while the table can be reloaded from that input without data loss. ``changed_by`` maps each
    stage that has written rows to the store version of its latest write. ``retired_id`` is the
    largest ID ever deleted.
    """

    columns: Mapping[str, str]
    parts: Sequence[str] = ()
    patches: Sequence[str] = ()
    key: Sequence[str] = ()
    pinned: Sequence[FileIdentity] = ()
    keyed: BucketedFiles | None = None
    origin: str | None = None
    loaded_by: str | None = None
    last_id: int | None = None
    retired_id: int | None = None
    changed_by: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def parse(cls, entry: dict) -> TableFiles:
        pinned = [FileIdentity(*file) for file in entry.get("pinned", ())]
        keyed = entry.get("keyed") and BucketedFiles(*entry["keyed"])
        return cls(**{**entry, "pinned": pinned, "keyed": keyed})

    @property
    def version(self) -> int:
        return max(self.changed_by.values(), default=0)

    @property
    def directories(self) -> list[str]:
        return [*([self.keyed.path] if self.keyed else []), *self.parts, *self.patches]

    def patched_share(self, spark: SparkSession) -> float:
        """Return the fraction of the table's bytes stored in patches."""
        sizes = {path: Folder(spark, path).size() for path in self.directories}
        total_bytes = sum(sizes.values()) + sum(file.length for file in self.pinned)
        return sum(sizes[path] for path in self.patches) / total_bytes

    def read(self, spark: SparkSession, watch: bool = False) -> DataFrame:
        """Read the current rows. With ``watch``, every query revalidates the pinned files."""
        base_dfs = (
            [read_pinned(spark, self.pinned, self._ddl, watch)] if self.pinned else []
        )
        base_dfs += [self.keyed.read(spark)] if self.keyed else []
        base_df = union_all([*base_dfs, *self._read_parts(spark)]).selectExpr(
            *self.columns
        )
        return union_all([self._untouched(base_df), *self._read_overwritten(spark)])

    def read_keyed(self, spark: SparkSession) -> BucketedRequests | None:
        """Read the current rows by employee bucket, shuffling only rows written since bucketing."""
        if (layout := self.keyed) is None:
            return None
        buckets_df = layout.read_buckets(spark)
        part_dfs = self._read_parts(spark)

        def union_into_buckets(
            clustered_df: DataFrame, delta_dfs: list[DataFrame]
        ) -> DataFrame:
            if not delta_dfs:
                return clustered_df
            non_skewed_df = union_all(delta_dfs).where(
                ~is_in_integers(EMPLOYEE_ID, layout.crowded)
            )
            return union_all(
                [clustered_df, non_skewed_df.repartition(layout.buckets, EMPLOYEE_ID)]
            )

        if EMPLOYEE_ID in self.key:
            # No request has changed employee, so each row and its patch are in the same bucket.
            versions_df = union_into_buckets(
                buckets_df, [*part_dfs, self.read_latest_patches(spark)]
            )
            patch_first = [F.asc_nulls_last("is_retracted")]
            latest_df = top_n_per_key(
                versions_df, [EMPLOYEE_ID, REQUEST_ID], patch_first
            )
            clustered_df = latest_df.where("is_retracted IS NOT TRUE").drop(
                "is_retracted"
            )
        else:
            delta_dfs = [
                *map(self._untouched, part_dfs),
                *self._read_overwritten(spark),
            ]
            clustered_df = union_into_buckets(self._untouched(buckets_df), delta_dfs)
        owners = layout.read_owners(spark, *self.parts, *self.patches)
        return BucketedRequests(clustered_df, layout.crowded, owners)

    def read_latest_patches(self, spark: SparkSession) -> DataFrame:
        """Return the latest patch record for each key, including retractions."""
        reader = spark.read.schema(f"{self._ddl}, is_retracted boolean")
        patches_df = union_all(
            reader.parquet(path).withColumn("patch_number", F.lit(patch_number))
            for patch_number, path in enumerate(self.patches)
        )
        newest_first = [F.desc("patch_number"), F.asc("is_retracted")]
        latest_df = (
            top_n_per_key(patches_df, self.key, newest_first)
            if self.patches[1:]
            else patches_df
        )
        return latest_df.drop("patch_number")

    @property
    def _ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def _read_parts(self, spark: SparkSession) -> list[DataFrame]:
        return [spark.read.schema(self._ddl).parquet(*self.parts)] if self.parts else []

    def _read_overwritten(self, spark: SparkSession) -> list[DataFrame]:
        if not self.patches:
            return []
        return [
            self.read_latest_patches(spark)
            .where("NOT is_retracted")
            .drop("is_retracted")
        ]

    def _untouched(self, df: DataFrame) -> DataFrame:
        if not self.patches:
            return df
        patches_df = df.sparkSession.read.schema(self._ddl).parquet(*self.patches)
        return without(df, patches_df, self.key).selectExpr(*self.columns)
