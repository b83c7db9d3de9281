"""Versioned output tables that remain readable if a job is interrupted.

Each write goes to a new subdirectory of its table and becomes visible once it has a commit marker.
Nothing is overwritten or renamed, so writes are safe on object stores, and a table can be replaced
by a query that reads from it.
"""

import re
import uuid
from collections import Counter
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siloscope.errors import MissingInputError
from siloscope.session import run_concurrently, get_shared_dir

COMMIT_MARKER = "_COMMITTED"

# Number of versions at one level that triggers compaction into the next. The last level is never
# compacted, which bounds write amplification regardless of the length of the table's history.
ROLL_UP = 8
LAST_LEVEL = 4

_FULL_SNAPSHOT_LEVEL = LAST_LEVEL + 1
_VERSION_KINDS = (
    "batch",
    *[f"rollup{level}" for level in range(1, _FULL_SNAPSHOT_LEVEL)],
    "all",
)
_VERSION_DIR_PATTERN = re.compile(rf"(\d+)-({'|'.join(_VERSION_KINDS)})-")
_PARTITION_COLUMN = "part"

CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
    "mode": "FAILFAST",
}


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark resolves it, for use by other libraries."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def require_path(spark: SparkSession, path: str, what: str) -> str:
    if not exists(spark, path):
        raise MissingInputError(f"{what} was not found at {path}.")
    return path


class Version(NamedTuple):
    """A committed write. In its partitions, it supersedes lower-level versions up to its number.

    An unpartitioned table has a single partition, ``None``.
    """

    number: int
    level: int
    path: str
    parts: frozenset


def _parts(entry_names: list[str]) -> frozenset:
    """Parse a version's partition values from its directory listing."""
    values = [
        name.partition(f"{_PARTITION_COLUMN}=")[2]
        for name in entry_names
        if not name.startswith(("_", "."))
    ]
    return frozenset(int(part) if part else None for part in values)


def hash_bucket(*keys: str, buckets: int = 32) -> Column:
    """Return a hash partition expression for tables where a batch touches only some keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


def _resolve_active_versions(versions: list[Version]) -> list[Version]:
    """Return the active versions, newest first, excluding their superseded partitions."""
    level_by_part, active = {}, []
    for version in sorted(versions, reverse=True):
        parts = frozenset(
            part
            for part in version.parts
            if level_by_part.get(part, 0) <= version.level
        )
        level_by_part |= dict.fromkeys(parts, version.level)
        if parts or not active:
            active.append(version._replace(parts=parts))
    return active


def _restrict_to_partitions(versions: list[Version], parts: set) -> list[Version]:
    return [version._replace(parts=version.parts & parts) for version in versions]


class Table:
    """A versioned table that supports atomic replace and append.

    ``merge`` reduces rows from multiple versions to the table's current rows, for example the
    latest record per key. Without it, the table is the union of all appends. ``partition`` is a
    low-cardinality integer expression; rows that merge must share a partition. A partitioned
    table requires a ``schema`` because it has no data files while empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        file_format: str = "parquet",
        partition: Column | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.merge = merge
        self.file_format = file_format
        self.partition = partition
        self.options = CSV_OPTIONS if file_format == "csv" else {}
        # A stream is its table's only writer, so cache versions to avoid a listing on every batch.
        self._appended: list[Version] = []
        self._own_folders: set[str] = set()

    def versions(self, before: int | None = None) -> list[Version]:
        """Return the committed versions that make up the table, newest first."""
        candidates = []
        for name in list_dir(self.spark, self.path):
            if (match := _VERSION_DIR_PATTERN.match(name)) and (
                before is None or int(match[1]) < before
            ):
                candidates.append(
                    (
                        int(match[1]),
                        _VERSION_KINDS.index(match[2]),
                        f"{self.path}/{name}",
                    )
                )
        committed = []
        for number, level, path in sorted(candidates, reverse=True):
            if COMMIT_MARKER in (entry_names := list_dir(self.spark, path)):
                committed.append(Version(number, level, path, _parts(entry_names)))
                if level == _FULL_SNAPSHOT_LEVEL:
                    break
        return _resolve_active_versions(committed)

    def exists(self) -> bool:
        return bool(self.versions())

    def next_number(self) -> int:
        versions = self.versions()
        return versions[0].number + 1 if versions else 0

    def read(self) -> DataFrame:
        versions = self.versions()
        if not versions:
            raise MissingInputError(f"Nothing has been saved at {self.path}.")
        return self._load(versions)

    def read_before(
        self, batch_id: int, lookup_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as it was before ``batch_id``, which must be the latest or next batch.

        If ``lookup_df`` is given, the read is pruned to the partitions its rows map to.
        """
        versions = self._appended
        if not versions or versions[0].number >= batch_id:
            versions = self.versions(before=batch_id)
        if versions and lookup_df is not None and self.partition is not None:
            parts = lookup_df.select(self.partition).distinct().collect()
            versions = _restrict_to_partitions(versions, {part for (part,) in parts})
        return self._load(versions)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Atomically replace the table's contents with ``rows`` and return the stored data."""
        return self._load([self._write(rows, self.next_number(), _FULL_SNAPSHOT_LEVEL)])

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, skipping a committed micro-batch that is replayed after a restart."""
        self._appended = self._appended or self.versions()
        last_number = self._appended[0].number if self._appended else -1
        if batch_id is not None and batch_id <= last_number:
            # The batch must still be evaluated for the streaming query's state to advance.
            rows.write.save(format="noop", mode="append")
            return
        number = last_number + 1 if batch_id is None else batch_id
        superseded_paths = self._own_folders - {
            version.path for version in self._appended
        }
        self._add(self._write(rows, number, level=0))
        compacted = [self._roll_up(number, level) for level in range(LAST_LEVEL)]
        # Defer cleanup to the next compaction so that readers and retried batches keep their input.
        if any(compacted):
            self._remove(superseded_paths)

    def _roll_up(self, number: int, level: int) -> bool:
        """Compact partitions with at least ``ROLL_UP`` versions at ``level``; return True if any."""
        versions = [version for version in self._appended if version.level == level]
        version_counts = Counter(part for version in versions for part in version.parts)
        to_compact = {
            part for part, count in version_counts.items() if count >= ROLL_UP
        }
        if to_compact:
            self._add(
                self._write(
                    self._load(_restrict_to_partitions(versions, to_compact)),
                    number,
                    level + 1,
                )
            )
        return bool(to_compact)

    def _add(self, version: Version) -> None:
        self._own_folders.add(version.path)
        self._appended = _resolve_active_versions([version, *self._appended])

    def _remove(self, owned_paths: set[str]) -> None:
        """Delete version directories, which must have been appended by this instance."""
        for path in owned_paths:
            fs, hadoop_path = _get_fs_and_path(self.spark, path)
            fs.delete(hadoop_path, True)
        self._own_folders -= owned_paths

    def _write(self, rows: DataFrame, number: int, level: int) -> Version:
        path = (
            f"{self.path}/{number:010d}-{_VERSION_KINDS[level]}-{uuid.uuid4().hex[:8]}"
        )
        self.schema = self.schema or rows.schema
        writer = rows.write
        if self.partition is not None:
            partitioned_df = rows.withColumn(_PARTITION_COLUMN, self.partition).hint(
                "rebalance", _PARTITION_COLUMN
            )
            writer = partitioned_df.write.partitionBy(_PARTITION_COLUMN)
        writer.format(self.file_format).options(**self.options).save(path)
        touch(self.spark, f"{path}/{COMMIT_MARKER}")
        parts = (
            frozenset([None])
            if self.partition is None
            else _parts(list_dir(self.spark, path))
        )
        return Version(number, level, path, parts)

    def _load(self, versions: list[Version]) -> DataFrame:
        paths = [
            (
                version.path
                if part is None
                else f"{version.path}/{_PARTITION_COLUMN}={part}"
            )
            for version in versions
            for part in version.parts
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        options = self.options | {"recursiveFileLookup": "true"}
        df = self.spark.read.load(paths, self.file_format, self.schema, **options)
        return self.merge(df) if self.merge and len(versions) > 1 else df


class Workspace:
    """The root directory for a job's tables, models and reports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Workspace":
        """Return a uniquely named workspace in the cluster's shared directory."""
        return cls(spark, f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def child(self, name: str) -> "Workspace":
        return Workspace(self.spark, self.path(name))

    def table(self, name: str, **settings) -> Table:
        return Table(self.spark, self.path(name), **settings)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a Parquet table and read it back, which also truncates the lineage."""
        return self.table(name).replace(rows)

    def save_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Save multiple independent tables concurrently with :meth:`save`."""
        writes = [partial(self.save, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))
