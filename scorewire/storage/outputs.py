"""Atomic, idempotent Parquet outputs that a failed or retried write cannot corrupt.

Spark has no built-in MERGE for Parquet, and overwrite mode deletes the old rows before the new ones
are written. Rows are therefore written to a hidden staging directory, which is renamed into place
once complete. Like Spark's streaming checkpoints, this requires a single writer at a time and a
file system with atomic renames.
"""

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorewire.operators.joins import filter_by_keys
from scorewire.settings import PARQUET_DEFAULTS, SMALL_PART_BYTES, use_session_defaults
from scorewire.storage.files import Location
from scorewire.storage.scratch import create_scratch_folder

CombineFn = Callable[[DataFrame], DataFrame]

_METADATA_FILE = "_description.json"
_PART_NAME_PATTERN = re.compile(r"v([0-9]+)-([0-9]+)")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def publish(
    rows: DataFrame,
    root: Location,
    name: str,
    notes: Mapping[str, Any] | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Atomically write rows to a new directory under `root`."""
    staging_dir = root / f"_pending-{uuid.uuid4().hex}"
    try:
        with use_session_defaults(rows.sparkSession, PARQUET_DEFAULTS):
            rows.write.parquet(staging_dir.path, partitionBy=list(partition_by) or None)
        metadata = {"schema": rows.schema.jsonValue(), "notes": notes or {}}
        (staging_dir / _METADATA_FILE).write_text(json.dumps(metadata))
        staging_dir.move_to(root / name)
    except Exception:
        staging_dir.remove()
        raise


class BatchFolder:
    """An append-only Parquet directory with one `batch=N` partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Location(spark, path)

    def has(self, batch_id: int) -> bool:
        return (self._root / f"batch={batch_id}").exists()

    def append(
        self, rows: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a batch unless it already exists, and return the stored batch."""
        if self.has(batch_id + 1):
            raise ValueError(
                f"{self._root.path} is past batch {batch_id}; "
                "a stream with a new checkpoint needs a new folder"
            )
        name = f"batch={batch_id}"
        if not self.has(batch_id):
            publish(rows, self._root, name, partition_by=partition_by)
        return rows.sparkSession.read.schema(rows.schema).parquet(
            (self._root / name).path
        )

    def read(self, schema: str, before: int | None = None) -> DataFrame:
        """Read the columns in `schema` from all batches, or from those with IDs below `before`."""
        if not self._root.exists():
            return create_empty_df(self._spark, schema)
        rows = self._spark.read.schema(f"{schema}, batch bigint").parquet(
            self._root.path
        )
        return (rows if before is None else rows.filter(rows.batch < before)).drop(
            "batch"
        )


class _TablePart(NamedTuple):
    """A directory that holds the merged rows for an inclusive range of versions."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"v{self.first:08d}-{self.last:08d}"


class VersionedTable:
    """A Parquet table that is updated through atomic, numbered versions.

    `replace` overwrites the table. `merge` upserts changes using the table's `combine` function,
    an aggregation that returns one row per key, such as keeping the latest record or summing
    counts. The function must give the same result however its input was partially aggregated.

    Each merge writes a new part, and parts are merged on read. An older part is compacted into
    the new one only once the parts after it have reached its size in total. This keeps small
    merges into a large table cheap and the number of parts low.

    An earlier version stays readable until `keep_versions` newer ones exist. The instance then
    deletes the expired parts that it wrote; `obsolete_paths` lists those from earlier runs. Without
    a path, the table is stored in a scratch directory until the application exits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        combine: CombineFn | None = None,
        keep_versions: int = 10,
    ):
        if keep_versions < 2:
            raise ValueError(
                "repeating a batch needs the version before it: keep at least 2"
            )
        self._spark = spark
        self._root = (
            create_scratch_folder(spark) if path is None else Location(spark, path)
        )
        self._combine = combine
        self._keep_versions = keep_versions
        self._written: set[_TablePart] = set()

    def exists(self) -> bool:
        return bool(self._parts())

    def version(self) -> int:
        """Return the latest version, or -1 if none has been committed."""
        return max((part.last for part in self._parts()), default=-1)

    def notes(self, before: int | None = None) -> dict[str, Any]:
        """Return the writer's metadata for the latest version, or the latest below `before`."""
        parts = _resolve_part_chain(self._parts(), before)
        return self._description(parts[0])["notes"] if parts else {}

    def read(
        self,
        schema: StructType | str | None = None,
        *,
        before: int | None = None,
        keys: DataFrame | None = None,
        combined: bool = True,
    ) -> DataFrame:
        """Read the latest version, or the latest below `before`, optionally filtered by `keys`.

        A table with no versions reads as empty if a schema is given. With `combined=False`, rows
        from different parts are returned unmerged, which avoids a shuffle.
        """
        parts = _resolve_part_chain(self._parts(), before)
        if not parts:
            if schema is None:
                raise FileNotFoundError(
                    f"no table has been written to {self._root.path}"
                )
            return create_empty_df(self._spark, schema)
        rows = self._scan(parts)
        if keys is not None:
            rows = filter_by_keys(rows, keys)
        return self._combined(rows) if combined and len(parts) > 1 else rows

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        notes: Mapping[str, Any] | None = None,
        partition_by: Sequence[str] = (),
    ) -> "VersionedTable":
        """Overwrite the table with `rows`. Retrying the latest version is a no-op."""
        version = self._claim(version)
        if version is not None:
            self._commit(rows, _TablePart(0, version), notes, partition_by)
        return self

    def merge(
        self,
        changes: DataFrame,
        version: int | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> "VersionedTable":
        """Merge `changes` into the stored rows. Retrying the latest version is a no-op."""
        version = self._claim(version)
        if version is None:
            return self
        parts_to_compact = self._outgrown()
        if parts_to_compact:
            changes = self._scan(parts_to_compact).unionByName(changes)
        first_version = min((part.first for part in parts_to_compact), default=version)
        self._commit(self._combined(changes), _TablePart(first_version, version), notes)
        return self

    def current_paths(self) -> list[str]:
        """Return the latest version's Parquet directories. After `replace`, there is only one."""
        return [
            (self._root / part.name).path for part in _resolve_part_chain(self._parts())
        ]

    def forget_history(self) -> list[str]:
        """Delete earlier versions written by this instance and return other runs' stale paths."""
        for part in self._written.difference(_resolve_part_chain(self._parts())):
            (self._root / part.name).remove()
            self._written.remove(part)
        all_paths = {(self._root / name).path for name in self._root.names()}
        return sorted(all_paths.difference(self.current_paths()))

    def obsolete_paths(self) -> list[str]:
        """Return the directories that no retained version needs, for cleanup after earlier runs."""
        return [(self._root / part.name).path for part in sorted(self._obsolete())]

    def _claim(self, version: int | None) -> int | None:
        latest_version = self.version()
        if version is None:
            return latest_version + 1
        if version < latest_version:
            raise ValueError(
                f"{self._root.path} is at version {latest_version} and cannot take version {version}; "
                "a stream with a new checkpoint needs a new table"
            )
        return version if version > latest_version else None

    def _outgrown(self) -> list[_TablePart]:
        """Return the parts to compact, newest first.

        These run back to the oldest part that is no larger than all newer parts combined plus
        `SMALL_PART_BYTES`.
        """
        parts = _resolve_part_chain(self._parts())
        num_to_compact = 0
        threshold_bytes = SMALL_PART_BYTES.of(self._spark)
        for position, part in enumerate(parts, start=1):
            part_bytes = (self._root / part.name).size()
            if part_bytes <= threshold_bytes:
                num_to_compact = position
            threshold_bytes += part_bytes
        return parts[:num_to_compact]

    def _commit(
        self,
        rows: DataFrame,
        part: _TablePart,
        notes: Mapping[str, Any] | None,
        partition_by: Sequence[str] = (),
    ) -> None:
        publish(rows, self._root, part.name, notes, partition_by)
        self._written.add(part)
        for obsolete_part in self._obsolete() & self._written:
            (self._root / obsolete_part.name).remove()
            self._written.remove(obsolete_part)

    def _obsolete(self) -> set[_TablePart]:
        parts = self._parts()
        retained = parts[: self._keep_versions]
        return set(parts).difference(
            *(_resolve_part_chain(parts, part.last + 1) for part in retained)
        )

    def _parts(self) -> list[_TablePart]:
        matches = filter(None, map(_PART_NAME_PATTERN.fullmatch, self._root.names()))
        parts = (_TablePart(int(match[1]), int(match[2])) for match in matches)
        return sorted(parts, key=lambda part: part.last, reverse=True)

    def _description(self, part: _TablePart) -> dict[str, Any]:
        return json.loads((self._root / part.name / _METADATA_FILE).read_text())

    def _scan(self, parts: Sequence[_TablePart]) -> DataFrame:
        schema = StructType.fromJson(self._description(parts[0])["schema"])
        paths = [(self._root / part.name).path for part in parts]
        return self._spark.read.schema(schema).parquet(*paths)

    def _combined(self, rows: DataFrame) -> DataFrame:
        if self._combine is None:
            raise ValueError(
                f"{self._root.path} needs a combine rule to merge its rows"
            )
        return self._combine(rows)


def write_table(
    rows: DataFrame, path: str | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a `VersionedTable` with `rows` and read them back."""
    return (
        VersionedTable(rows.sparkSession, path)
        .replace(rows, partition_by=partition_by)
        .read()
    )


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the latest version of a table that a job overwrites on each run."""
    return VersionedTable(spark, table_path).read()


def _resolve_part_chain(
    parts_newest_first: Sequence[_TablePart], before: int | None = None
) -> list[_TablePart]:
    """Return the parts that together cover each version below `before` exactly once."""
    chain = []
    for part in parts_newest_first:
        if before is None or part.last < before:
            chain.append(part)
            before = part.first
    return chain
