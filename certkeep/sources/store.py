"""An output folder that supports atomic commits across multiple Parquet tables.

Data is first written to new directories that are not visible to readers. A small manifest, written
last, then lists the directories that make up each table. An interrupted run or a write that fails
validation leaves only unreferenced files, and nothing is ever overwritten or deleted. A store
supports one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from certkeep.domain import EMPLOYEE_ID
from certkeep.quality.write_rules import ValidatedRows, validate_write
from certkeep.session import run_in_parallel
from certkeep.sources.changes import Changes, Merge
from certkeep.sources.files import FileIdentity, Folder
from certkeep.sources.keyed import BucketedFiles, get_data_skipping_options
from certkeep.sources.pins import StateConflict, require_unchanged
from certkeep.sources.schemas import INPUT_SPECS, JOB_TABLES, REQUESTS, TABLE_SPECS
from certkeep.sources.scratch import new_scratch_path, workspace
from certkeep.sources.table_files import TableFiles
from certkeep.sources.tables import (
    Tables,
    create_empty_table,
    compute_fingerprint,
    scan_table,
    get_table_path,
)

log = logging.getLogger(__name__)

# Patches are merged on read. At MAX_PATCHES they are compacted into a single patch or, if they
# exceed MAX_PATCHED_FRACTION of the table's bytes, into the base table.
MAX_PATCHES = 16
MAX_PATCHED_FRACTION = 0.2


class StateTable(NamedTuple):
    """A state table that one job maintains across commits. Read it with ``store.read(*table)``."""

    name: str
    ddl: str


class _WrittenPart(NamedTuple):
    path: str
    rows: int
    last_id: int | None
    retired_id: int | None


class Store:
    """Versioned tables under ``root``, overlaid on the tables in the input folder ``source``.

    A table that no commit has changed is read from ``source``. An append or a patch pins the
    current input files to avoid copying them, and reads fail if a pinned file changes. From then on
    the store owns the table: a job is rejected if it specifies a ``source`` in which the table has
    gained or lost data. The most recent ``source`` is saved in the manifest. ``root`` defaults to a
    new folder under ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, source: str | None = None
    ):
        self.spark = spark
        self._folder = Folder(spark, root or new_scratch_path(spark))
        self._source = source and Folder(spark, source).url
        self._checks_source = source is not None
        self._inputs_read: dict[str, Sequence[FileIdentity]] = {}
        self._opened: set[str] = set()
        # Max IDs cached by this version's snapshots, so that the next commit can persist them.
        self._last_ids: dict[str, int] = {}
        manifest_names = (
            name for name in self._folder.names("commits") if name.endswith(".json")
        )
        self.version = max(
            (int(name.removesuffix(".json")) for name in manifest_names), default=0
        )
        self._files: dict[str, TableFiles] = {}
        self._stages: dict[str, dict] = {}
        if self.version:
            manifest = json.loads(
                self._folder.read_text(_get_manifest_path(self.version))
            )
            self._files = {
                n: TableFiles.parse(entry) for n, entry in manifest["tables"].items()
            }
            self._stages = manifest["stages"]
            if self._source in (None, self.root):
                self._source = manifest["source"]
                self._checks_source = False

    @property
    def root(self) -> str:
        return self._folder.url

    @property
    def tables(self) -> Tables:
        """A snapshot of all tables for use by a job, isolated from later commits."""
        return self.snapshot(watch=False)

    def snapshot(self, watch: bool = True) -> Tables:
        """Return all tables as of the last commit.

        Pinned files are validated when a table is opened and before a commit. With ``watch``, they
        are also validated on every query, which is useful for long-lived views.
        """
        last_ids = self._last_ids
        last_ids |= {spec.name: 0 for spec in JOB_TABLES if spec.name not in self}
        last_ids |= {
            name: f.last_id for name, f in self._files.items() if f.last_id is not None
        }
        request_files = self._files.get(REQUESTS.name)
        load_keyed = request_files and partial(request_files.read_keyed, self.spark)
        retired_ids = {name: files.retired_id for name, files in self._files.items()}
        return Tables(
            partial(self._read, self._files, watch=watch),
            last_ids,
            load_keyed,
            retired_ids,
        )

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def can_read(self, name: str) -> bool:
        """Return whether an input table is in the store or a source folder is configured."""
        return name in self or self._source is not None

    def read(self, name: str, ddl: str | None = None) -> DataFrame:
        """Read a table as of the last commit. With ``ddl``, an unwritten table is read as empty."""
        if ddl is not None and name not in self:
            return create_empty_table(self.spark, ddl)
        return self._read(self._files, name, watch=True)

    def read_original(self, name: str) -> DataFrame:
        """Read an input table as it was before any commit, provided the source is unchanged."""
        if name in self:
            require_unchanged(self.spark, self._files[name].pinned)
            self._require_origin(name, self._files[name].origin)
        return self._read({}, name)

    def live_paths(self) -> set[str]:
        """Return the files and directories that the tables reference; retention must keep these."""
        entries = self._files.values()
        pinned_paths = {file.path for files in entries for file in files.pinned}
        return pinned_paths.union(*(files.directories for files in entries))

    def loaded_by(self, name: str) -> str | None:
        """Return the job that loaded a table from the input, or None if it has changed since."""
        return self._files[name].loaded_by

    def input_state(self, names: Iterable[str]) -> str | None:
        """Return a fingerprint of the given tables' input files."""
        return self._source and compute_fingerprint(self.spark, self._source, names)

    def state_of(self, names: Sequence[str]) -> str:
        """Return a fingerprint of the given tables' committed versions and input files."""
        state = [self._versions(names), self.input_state(names)]
        return hashlib.sha256(json.dumps(state).encode()).hexdigest()

    def write(self, changes: Changes) -> dict[str, TableFiles]:
        """Write ``changes``, or raise ``WriteRefused``. The data is not visible until committed.

        Tables whose append or merge writes no rows are omitted from the result.
        """
        tables = self.tables
        names = sorted(changes.table_names)
        written = run_in_parallel(
            self.spark, *(partial(self._change, tables, n, changes) for n in names)
        )
        return {
            name: replace(
                files, origin=self._origin(name, changes), loaded_by=changes.loaded_by
            )
            for name, files in zip(names, written)
            if files is not None
        }

    def commit(
        self, stage: str, changes: Changes, token: str | None = None
    ) -> dict[str, int]:
        """Write ``changes``, commit them atomically and return their counts."""
        changed_files = {
            name: replace(
                files, changed_by={**self._changers(name), stage: self.version + 1}
            )
            for name, files in self.write(changes).items()
        }
        read_versions = self._versions(changes.read)
        self._list(
            stage,
            changed_files,
            {"token": token, "counts": dict(changes.counts), "read": read_versions},
        )
        return self.affected_counts(stage)

    def commit_once(
        self,
        stage: str,
        token: str,
        plan_changes: Callable[[], Changes],
        force: bool = False,
    ) -> dict[str, int]:
        """Plan and commit a stage, unless its last commit used the same ``token``.

        The token is an idempotency key for the unit of work, such as a date or a micro-batch. It
        lets a restarted job resume after its last completed stage. ``force`` bypasses the check.
        """
        if self.last_token(stage) == token and not force:
            log.info("%s is already committed for %s", stage, token)
            return self.affected_counts(stage)
        with workspace(self.spark):
            return self.commit(stage, plan_changes(), token)

    def compact(self, stage: str, names: Sequence[str], keyed: bool = False) -> None:
        """Rewrite each table as a single part with no pinned input files, leaving rows unchanged.

        With ``keyed``, the requests table uses the bucketed layout from now on.
        """

        def rewrite_table(name: str) -> TableFiles:
            files = self._replace(name, ValidatedRows(self.tables[name]), keyed=keyed)
            loaded_by = self.loaded_by(name) if name in self else stage
            origin = self._origin(name, Changes())
            changed_by = self._changers(name)
            return replace(
                files, origin=origin, loaded_by=loaded_by, changed_by=changed_by
            )

        written = run_in_parallel(
            self.spark, *(partial(rewrite_table, name) for name in names)
        )
        self._list(stage, dict(zip(names, written)), {"counts": {}})

    def last_token(self, stage: str) -> str | None:
        """Return the token of a stage's last commit, if any."""
        return self._stages.get(stage, {}).get("token")

    def is_outdated(self, stage: str, ignored_stages: Collection[str]) -> bool:
        """Return whether a table read by ``stage`` was since changed by a non-ignored stage."""
        return any(
            version > read_version and writer_stage not in ignored_stages
            for name, read_version in self._stages.get(stage, {})
            .get("read", {})
            .items()
            for writer_stage, version in self._changers(name).items()
        )

    def affected_counts(self, stage: str) -> dict[str, int]:
        """Return the counts from a stage's last commit, such as rows queued or notices sent."""
        return dict(self._stages[stage]["counts"])

    def _changers(self, name: str) -> Mapping[str, int]:
        return self._files[name].changed_by if name in self else {}

    def _versions(self, names: Iterable[str]) -> dict[str, int]:
        return {
            name: self._files[name].version if name in self else 0
            for name in sorted(names)
        }

    def _list(
        self, stage: str, changed_files: Mapping[str, TableFiles], metadata: dict
    ) -> None:
        dependencies = [self._files[name] for name in self._opened & self._files.keys()]
        for pinned in {
            tuple(files.pinned) for files in (*dependencies, *changed_files.values())
        }:
            require_unchanged(self.spark, pinned)
        files = {**self._files, **changed_files}
        stages = {**self._stages, stage: metadata}
        tables = {name: asdict(entry) for name, entry in files.items()}
        manifest = {
            "stage": stage,
            "source": self._source,
            "tables": tables,
            "stages": stages,
        }
        self._folder.create_text(
            _get_manifest_path(self.version + 1), json.dumps(manifest, indent=1)
        )
        self._files, self._stages, self.version = files, stages, self.version + 1
        self._last_ids = {}
        log.info(
            "%s committed version %d of %s %s",
            stage,
            self.version,
            self.root,
            metadata["counts"],
        )

    def _read(
        self, entries: Mapping[str, TableFiles], name: str, watch: bool = False
    ) -> DataFrame:
        self._opened.add(name)
        if name in entries:
            if self._checks_source:
                self._require_origin(name, entries[name].origin)
            return entries[name].read(self.spark, watch)
        if name not in INPUT_SPECS:
            return create_empty_table(self.spark, TABLE_SPECS[name].ddl)
        if self._source is None:
            raise LookupError(f"{self.root} holds no {name} and names no input folder")
        if name not in self._inputs_read:
            self._inputs_read[name] = self._input_files(name)
        return scan_table(self.spark, self._source, name)

    def _input_files(self, name: str) -> list[FileIdentity]:
        if name not in INPUT_SPECS or self._source is None:
            return []
        return Folder(self.spark, get_table_path(self._source, name)).data_files()

    def _require_origin(self, name: str, origin: str | None) -> None:
        if origin is not None and (
            current := _describe_files(self._input_files(name))
        ) not in (None, origin):
            raise StateConflict(
                f"{name} in {self.root} started from {origin}, but {self._source} now holds {current}."
                " Publish it again if no job has changed it; otherwise restore the input, or use"
                " a new output folder."
            )

    def _origin(self, name: str, changes: Changes) -> str | None:
        if changes.loaded_by is None:
            if name in self:
                return self._files[name].origin
            self._require_origin(name, _describe_files(self._inputs_read.get(name, ())))
        return _describe_files(self._input_files(name))

    def _present_files(self, tables: Tables, name: str) -> TableFiles | None:
        if name in self._files or name not in INPUT_SPECS or self._source is None:
            return self._files.get(name)
        columns = dict(tables[name].dtypes)
        pinned = self._inputs_read[name]
        return TableFiles(columns, pinned=pinned) if pinned else None

    def _change(self, tables: Tables, name: str, changes: Changes) -> TableFiles | None:
        files = None if name in changes.replace else self._present_files(tables, name)
        _require_schema(name, files, changes.rows(name))
        validated = validate_write(tables, name, changes)
        if files is None:
            return self._replace(
                name, validated, changes.partition_by.get(name), changes.keyed
            )
        files = replace(files, last_id=self._last_ids.get(name))
        if name in changes.append:
            return self._append(name, files, validated)
        return self._merge(name, files, validated, changes.merge[name])

    def _replace(
        self,
        name: str,
        validated: ValidatedRows,
        partition_by: str | None = None,
        keyed: bool = False,
    ) -> TableFiles:
        df = validated.rows.drop("broken_rules") if validated.rules else validated.rows
        retired_id = self._files[name].retired_id if name in self else None
        empty_entry = TableFiles(dict(df.dtypes), retired_id=retired_id)
        if name != REQUESTS.name or not (keyed or self._is_keyed(name)):
            part = self._write_part(name, validated, partition_by)
            return replace(empty_entry, parts=[part.path], last_id=part.last_id)
        if validated.rules:
            df = self.spark.read.schema(df.schema).parquet(
                self._write_part(name, validated).path
            )
        layout, last_id = BucketedFiles.write(df, self._new_path(name))
        return replace(empty_entry, keyed=layout, last_id=last_id)

    def _append(
        self, name: str, files: TableFiles, validated: ValidatedRows
    ) -> TableFiles | None:
        part = self._write_part(name, validated)
        updated_files = replace(
            files, parts=[*files.parts, part.path], last_id=_get_last_id(files, part)
        )
        return updated_files if part.rows else None

    def _merge(
        self, name: str, files: TableFiles, validated: ValidatedRows, merge: Merge
    ) -> TableFiles | None:
        key = list(merge.key)
        # As long as no patch changes a request's employee, employee filters can be pushed down to
        # every patch.
        if files.keyed and merge.leaves_alone(EMPLOYEE_ID) and list(files.key) != key:
            key.append(EMPLOYEE_ID)
        patch_df = replace(merge, rows=validated.rows, key=key).as_patch()
        patch = self._write_part(name, ValidatedRows(patch_df, validated.rules))
        if not patch.rows:
            return None
        files = replace(
            files,
            patches=[*files.patches, patch.path],
            key=key,
            last_id=_get_last_id(files, patch),
            retired_id=max({files.retired_id, patch.retired_id} - {None}, default=None),
        )
        if len(files.patches) < MAX_PATCHES:
            return files
        if files.patched_share(self.spark) > MAX_PATCHED_FRACTION:
            return self._replace(name, ValidatedRows(files.read(self.spark)))
        compacted = self._write_part(
            name, ValidatedRows(files.read_latest_patches(self.spark))
        )
        return replace(files, patches=[compacted.path])

    def _is_keyed(self, name: str) -> bool:
        return name in self and self._files[name].keyed is not None

    def _new_path(self, name: str) -> str:
        return f"{self.root}/{name}/{self.version + 1:06d}-{uuid4().hex[:12]}"

    def _write_part(
        self, name: str, validated: ValidatedRows, partition_by: str | None = None
    ) -> _WrittenPart:
        """Write a part, collecting its row count, max ID and rule violations in the same pass."""
        df = validated.rows
        path = self._new_path(name)
        options = {}
        if self._is_keyed(name):
            df = df.sortWithinPartitions(EMPLOYEE_ID)
            options = get_data_skipping_options(EMPLOYEE_ID)
        metric_exprs = [F.expr("count(*) AS rows"), *validated.tallies()]
        if name in TABLE_SPECS and TABLE_SPECS[name].fields[0].type == "bigint":
            id_column = TABLE_SPECS[name].id_column
            metric_exprs.append(F.expr(f"coalesce(max({id_column}), 0) AS last_id"))
            if "is_retracted" in df.columns:
                metric_exprs.append(
                    F.expr(f"max(if(is_retracted, {id_column}, NULL)) AS retired_id")
                )
        observation = Observation()
        writer = df.observe(observation, *metric_exprs).write.options(**options)
        writer.parquet(path, partitionBy=partition_by)
        metrics = observation.get
        validated.require_sound(name, metrics, path)
        return _WrittenPart(
            path, metrics["rows"], metrics.get("last_id"), metrics.get("retired_id")
        )


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the tables in an input folder, or those in an output folder as of its last commit."""
    store = Store(spark, folder)
    return store.snapshot() if store.version else Tables.read(spark, folder)


def _get_manifest_path(version: int) -> str:
    return f"commits/{version:010d}.json"


def _describe_files(files: Sequence[FileIdentity]) -> str | None:
    return (
        f"{len(files)} files of {sum(file.length for file in files)} bytes"
        if files
        else None
    )


def _get_last_id(files: TableFiles, part: _WrittenPart) -> int | None:
    # An empty table records 0, which would mask the true maximum if all IDs are negative.
    is_known = files.last_id is not None and min(files.last_id, part.last_id) >= 0
    return max(files.last_id, part.last_id) if is_known else None


def _require_schema(name: str, files: TableFiles | None, rows: DataFrame) -> None:
    declared = (
        {field.name: field.type for field in TABLE_SPECS[name].fields}
        if name in TABLE_SPECS
        else None
    )
    if (columns := files.columns if files else declared) not in (
        None,
        dict(rows.dtypes),
    ):
        raise ValueError(
            f"{name} holds {columns}, but the new rows hold {dict(rows.dtypes)}"
        )
