"""Change detection for input files that a committed table references and that must not change.

Appending to or patching an input table does not copy it. Instead, each of its files is pinned by
path, length and modification time, and readers validate that metadata first.
"""

import re
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certkeep.sources.files import FileIdentity, Folder

_PARTITIONED_PATH_PATTERN = re.compile(r"(.*\.parquet)(?:/[^/=]+=[^/]*)+/[^/]+")
_FILE_CHANGED_MESSAGE = (
    "{} is part of a stored table but has changed."
    " Restore it with its modification time, or use a new output folder."
)


class StateConflict(ValueError):
    """Raised when the input and committed tables have both changed, so continuing would lose data."""


def require_unchanged(
    spark: SparkSession, pinned_files: Sequence[FileIdentity]
) -> None:
    """Raise ``StateConflict`` if a pinned file was rewritten or deleted. New files are ignored."""
    directories = {file.path.rpartition("/")[0] for file in pinned_files}
    # List a single-file table directly, since it shares its directory with all the other tables.
    paths = [pinned_files[0].path] if len(pinned_files) == 1 else directories
    current_files = {
        file for path in paths for file in Folder(spark, path).data_files()
    }
    for file in pinned_files:
        if file not in current_files:
            raise StateConflict(_FILE_CHANGED_MESSAGE.format(file.path))


def read_pinned(
    spark: SparkSession, pinned_files: Sequence[FileIdentity], ddl: str, watch: bool
) -> DataFrame:
    """Validate and read pinned files. With ``watch``, revalidate them in every later query."""
    require_unchanged(spark, pinned_files)
    reader = spark.read.schema(ddl)
    if partition_match := _PARTITIONED_PATH_PATTERN.fullmatch(pinned_files[0].path):
        reader = reader.option("basePath", partition_match[1])
    df = reader.parquet(*(file.path for file in pinned_files))
    return (
        df.where(_build_unchanged_check(spark, pinned_files).scalar()) if watch else df
    )


def _build_unchanged_check(
    spark: SparkSession, pinned_files: Sequence[FileIdentity]
) -> DataFrame:
    """Build a scalar query that returns true if the files are unchanged and raises otherwise.

    Tasks fetch file metadata on every execution and never read file contents.
    """
    non_empty_files = [file for file in pinned_files if file.length]
    expected_checksum = sum(
        zlib.crc32(f"{file.length} {file.modified}".encode())
        for file in non_empty_files
    )
    fingerprint = F.concat_ws(" ", "length", F.unix_millis("modificationTime"))
    error = F.raise_error(
        _FILE_CHANGED_MESSAGE.format(
            f"{pinned_files[0].path}, or a file pinned with it,"
        )
    )
    check = F.when(F.sum(F.crc32(fingerprint)) != expected_checksum, error).otherwise(
        True
    )
    return (
        spark.read.format("binaryFile")
        .load([file.path for file in non_empty_files])
        .agg(check)
    )
