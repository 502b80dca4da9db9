"""Parquet tables with atomic commits, which stay consistent if a job fails mid-write.

Overwriting a Parquet folder deletes the old files before the new ones are in place, so a failure in
between loses data. Here every write goes to a new folder and is then committed by adding a commit
log entry that lists the table's active folders::

    aqi/journal/00000002.json
    aqi/write=00000001-5c1e9a7b/part=2025-03-30/
    aqi/write=00000002-90d4f2e6/part=2025-03-31/

Readers never see a partial write, and the tasks of a lost executor can be recomputed from immutable
files. Nothing is ever deleted; ``superseded_folders`` lists what a retention policy may remove.
Concurrent writers to the same table are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from sensorlake.operators.merge import last_per_key, get_unmatched_rows
from sensorlake.session import run_concurrently
from sensorlake.sources import files

PARTITION_COLUMN = "part"
MAX_FOLDERS_PER_PARTITION = 16
MOST_PATCHES = 16

# Rewrite a partition once upserts have changed this fraction of its rows.
REWRITE_THRESHOLD = 0.25

_WRITE_PREFIX = "write="

CommitMetadata = Mapping[str, Any] | None


class CommitLog:
    """A log of numbered JSON commits. The latest is the current state, but none may be deleted."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = f"{folder}/journal"
        self.length = self._find_length()
        self.last: dict[str, Any] = {}
        if self.length:
            self.last = json.loads(files.read_text(spark, self._entry(self.length)))
        elif files.exists(spark, f"{folder}/_journal"):
            raise ValueError(
                f"{folder} has an earlier layout; start a new store from its rows"
            )

    def new_folder_name(self) -> str:
        """Return a data folder name for the next commit that won't collide with failed attempts."""
        return f"{self.length + 1:08d}-{uuid.uuid4().hex[:8]}"

    def add(self, entry: dict[str, Any]) -> None:
        """Commit an entry. Fails if another writer has committed since this log was opened."""
        files.create_text_atomically(
            self._spark, self._entry(self.length + 1), json.dumps(entry)
        )
        self.length += 1
        self.last = entry

    def _entry(self, number: int) -> str:
        return f"{self.folder}/{number:08d}.json"

    def _find_length(self) -> int:
        """Find the latest commit number by exponential search, relying on gapless numbering."""

        def has_no_next_entry(length: int) -> bool:
            return not files.exists(self._spark, self._entry(length + 1))

        low, high = 0, 0
        while not has_no_next_entry(high):
            low, high = high + 1, 2 * high + 1
        return bisect_left(range(high), True, low, key=has_no_next_entry)


@dataclass(frozen=True)
class _Manifest:
    """The table state stored in a commit. An unpartitioned table has the single partition ``""``.

    ``patches`` are merge-on-read folders, oldest first, whose rows override those with the same
    ``key``. Each maps the partitions it still applies to onto its row count in that partition.
    """

    schema: str | None
    partition_by: str | None
    folders: dict[str, list[str]] = field(default_factory=dict)
    adopted: str | None = None
    replaced_in_adopted: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    patches: dict[str, dict[str, int]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class ParquetTable:
    """A table at the version it was opened at, plus any commits made through this instance.

    ``schema`` and ``partition_by`` apply only to a new table; an existing one loads them from its
    manifest. ``partition_by`` is a SQL expression for a non-null date, and partitions are named
    like "2025-03-31". Every write accepts ``notes``, small JSON metadata values that are committed
    atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._journal = CommitLog(spark, path)
        self._contents = _Manifest(
            **(self._journal.last or {"schema": schema, "partition_by": partition_by})
        )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._journal.length > 0

    @property
    def notes(self) -> dict[str, Any]:
        """The commit metadata, with the latest value for each key."""
        return self._contents.notes

    @property
    def partition_by(self) -> str | None:
        """The SQL expression that the table is partitioned by."""
        return self._contents.partition_by

    @property
    def written_partitions(self) -> list[str]:
        """The partitions in the table's own folders, in ascending order."""
        return sorted(self._contents.folders)

    def count_by_partition(self, df: DataFrame) -> dict[str, int]:
        """Return the row count of ``df`` for each table partition it maps to."""
        counts_df = self._placed(df).groupBy(PARTITION_COLUMN).count()
        return dict(
            counts_df.selectExpr(f"string({PARTITION_COLUMN})", "count").collect()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions, pruning the rest."""
        if partitions is None:
            return self.read_between().drop(PARTITION_COLUMN)
        return (
            self._scan(partitions)
            .filter(self._is_in(partitions))
            .drop(PARTITION_COLUMN)
        )

    def read_between(
        self, start: str | None = None, end: str | None = None
    ) -> DataFrame:
        """Read partitions ``start`` to ``end`` inclusive. A filter on ``part`` prunes further."""
        names = {*self.written_partitions, *self._patched()}
        df = self._scan(
            [name for name in names if (start or name) <= name <= (end or name)]
        )
        for bound, comparison in ((start, ">="), (end, "<=")):
            if bound:
                df = df.filter(f"{PARTITION_COLUMN} {comparison} DATE '{bound}'")
        return df

    def adopt(self, source_path: str) -> None:
        """Initialize the table from existing Parquet data, read in place and never modified."""
        if self.exists:
            raise FileExistsError(f"{self.path} already holds a table")
        self._commit({}, adopted=files.absolute_path(self.spark, source_path))

    def overwrite(self, df: DataFrame, notes: CommitMetadata = None) -> None:
        """Overwrite the whole table with ``df``."""
        folders = {
            name: [folder] for name, folder in self._write(self.arranged(df)).items()
        }
        reset_fields = {"adopted": None, "replaced_in_adopted": [], "patches": {}}
        self._commit(notes, schema=df.schema.toDDL(), folders=folders, **reset_fields)

    def replace(
        self,
        partitions: Collection[str],
        df: DataFrame,
        notes: CommitMetadata = None,
        arranged: bool = False,
    ) -> None:
        """Truncate the given partitions and append ``df`` in a single commit.

        Set ``arranged`` to skip the shuffle if ``df`` is already rebalanced. Other partitions are
        compacted only if repeated appends have fragmented them.
        """
        folders = self._contents.folders
        fragmented = {
            name for name in folders if len(folders[name]) >= MAX_FOLDERS_PER_PARTITION
        }
        if to_compact := fragmented - set(partitions):
            df = self.read(to_compact).unionByName(df, allowMissingColumns=True)
            arranged = False
        written = self._write(df if arranged else self.arranged(df))
        schema = self._contents.schema or df.schema.toDDL()
        self._commit(
            notes, schema=schema, **self._replacing({*partitions, *to_compact}, written)
        )

    def append(self, df: DataFrame, notes: CommitMetadata = None) -> None:
        """Append ``df`` to the table."""
        self.replace([], df, notes)

    def upsert(
        self, df: DataFrame, key: Sequence[str], notes: CommitMetadata = None
    ) -> None:
        """Upsert ``df``, which must be cheap to recompute and have a unique, non-null ``key``.

        Write volume scales with the batch size. Heavily changed partitions are rewritten, and the
        remaining rows go into one merge-on-read patch. At the patch limit, all are compacted.
        """
        counts = self.count_by_partition(df)
        pending = self._patched() + Counter(counts)
        if len(self._contents.patches) < MOST_PATCHES:
            sizes = Counter(self.count_by_partition(self.read(counts)))
            to_rewrite = {
                name
                for name in counts
                if pending[name] >= REWRITE_THRESHOLD * sizes[name]
            }
        else:
            to_rewrite = set(pending) if counts else set()
        to_patch = {
            name: count for name, count in counts.items() if name not in to_rewrite
        }

        def rewrite() -> dict[str, str]:
            unchanged_df = get_unmatched_rows(
                self.read(to_rewrite), df, key, sum(counts.values())
            )
            return self._write(
                unchanged_df.unionByName(self.arranged(self._rows_in(to_rewrite, df)))
            )

        def write_patch() -> dict[str, dict[str, int]]:
            folder = self._new_folder()
            self._rows_in(to_patch, df).hint("rebalance").write.parquet(
                f"{self.path}/{folder}"
            )
            return {folder: to_patch}

        written, patches = run_concurrently(
            self.spark,
            lambda: rewrite() if to_rewrite else {},
            lambda: write_patch() if to_patch else {},
        )
        manifest_updates = self._replacing(to_rewrite, written)
        manifest_updates["patches"] |= patches
        self._commit(notes, key=list(key), **manifest_updates)

    def compact(self) -> None:
        """Merge all patches into their partitions, leaving the table as plain Parquet."""
        if patched := self._patched():
            self.replace(patched, self.read(patched))

    def arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so small partitions get one file and large ones span several tasks."""
        if not self.partition_by:
            return df
        return (
            self._placed(df).hint("rebalance", PARTITION_COLUMN).drop(PARTITION_COLUMN)
        )

    def current_folders(self) -> list[str]:
        """List the table's own active folders, readable as plain Parquet after ``compact``."""
        patch_paths = (f"{self.path}/{folder}" for folder in self._contents.patches)
        return [*self._paths(self.written_partitions), *patch_paths]

    def superseded_folders(self) -> list[str]:
        """List folders of superseded or failed writes, needed only by readers of older versions."""
        next_write_prefix = f"{_WRITE_PREFIX}{self._journal.length + 1:08d}"
        candidates = set()
        for name in files.list_names(self.spark, self.path):
            if _WRITE_PREFIX < name < next_write_prefix:
                folder = f"{self.path}/{name}"
                children = files.list_names(self.spark, folder)
                parts = [
                    child
                    for child in children
                    if child.startswith(f"{PARTITION_COLUMN}=")
                ]
                candidates.update([f"{folder}/{part}" for part in parts] or [folder])
        return sorted(candidates - set(self.current_folders()))

    def _paths(self, partitions: Collection[str]) -> list[str]:
        folders = self._contents.folders
        return [
            f"{self.path}/{folder}"
            for name in partitions
            for folder in folders.get(name, [])
        ]

    def _patched(self) -> Counter[str]:
        return sum(map(Counter, self._contents.patches.values()), Counter())

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PARTITION_COLUMN, expr(self.partition_by or "''"))

    def _is_in(self, partitions: Collection[str]) -> str:
        type_prefix = "DATE " if self.partition_by else ""
        literals = ", ".join(f"{type_prefix}'{name}'" for name in sorted(partitions))
        return f"{PARTITION_COLUMN} IN ({literals})" if partitions else "false"

    def _rows_in(self, partitions: Collection[str], df: DataFrame) -> DataFrame:
        return self._placed(df).filter(self._is_in(partitions)).drop(PARTITION_COLUMN)

    def _scan(self, partitions: Collection[str]) -> DataFrame:
        """Scan the partitions with patches applied, keeping ``part``. May include other partitions."""
        manifest = self._contents
        if manifest.schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        base_dfs = []
        if paths := self._paths(sorted(partitions)):
            base_dfs.append(self._read_partitions(paths))
        if manifest.adopted:
            is_active = f"NOT {self._is_in(manifest.replaced_in_adopted)}"
            base_dfs.append(self._read_folders(manifest.adopted).filter(is_active))
        if not base_dfs:
            # limit(0) tells the optimizer that the relation is empty.
            base_dfs.append(
                self._placed(self.spark.createDataFrame([], manifest.schema).limit(0))
            )
        return self._with_patches(
            reduce(DataFrame.unionByName, base_dfs), set(partitions)
        )

    def _with_patches(self, df: DataFrame, partitions: set[str]) -> DataFrame:
        """Apply patches on read, joining only patched partitions. Spark broadcasts small patches."""
        patched = partitions & set(self._patched())
        key = self._contents.key
        if not patched:
            return df
        layer_dfs = [
            self._read_folders(f"{self.path}/{folder}")
            .filter(self._is_in(active_partitions))
            .withColumn("_layer", lit(layer))
            for layer, (folder, counts) in enumerate(self._contents.patches.items())
            if (active_partitions := patched & set(counts))
        ]
        patches_df = reduce(DataFrame.union, layer_dfs)
        latest_df = last_per_key(patches_df, [*key, PARTITION_COLUMN], ["_layer"])
        return (
            df.filter(f"NOT {self._is_in(patched)}")
            .unionByName(
                df.filter(self._is_in(patched)).join(
                    patches_df.select(key), key, "anti"
                )
            )
            .unionByName(
                (latest_df if len(layer_dfs) > 1 else patches_df).drop("_layer")
            )
        )

    def _read_folders(self, *paths: str) -> DataFrame:
        return self._placed(
            self.spark.read.schema(self._contents.schema).parquet(*paths)
        )

    def _read_partitions(self, paths: list[str]) -> DataFrame:
        if not self.partition_by:
            return self._read_folders(*paths)
        schema = f"{self._contents.schema}, write string, {PARTITION_COLUMN} date"
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).drop("write")

    def _new_folder(self) -> str:
        return _WRITE_PREFIX + self._journal.new_folder_name()

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new folder and return each partition's relative path."""
        name = self._new_folder()
        target_path = f"{self.path}/{name}"
        if not self.partition_by:
            df.write.parquet(target_path)
            return {"": name}
        self._placed(df).write.partitionBy(PARTITION_COLUMN).parquet(target_path)
        return {
            child.partition("=")[2]: f"{name}/{child}"
            for child in files.list_names(self.spark, target_path)
        }

    def _replacing(
        self, partitions: set[str], written: Mapping[str, str]
    ) -> dict[str, Any]:
        """Return manifest updates that truncate ``partitions`` and add the ``written`` folders."""
        manifest = self._contents
        folders = {
            name: paths
            for name, paths in manifest.folders.items()
            if name not in partitions
        }
        for name, folder in written.items():
            folders[name] = [*folders.get(name, []), folder]
        patches = {
            folder: {name: counts[name] for name in counts if name not in partitions}
            for folder, counts in manifest.patches.items()
            if not partitions.issuperset(counts)
        }
        replaced = (
            sorted({*manifest.replaced_in_adopted, *partitions})
            if manifest.adopted
            else []
        )
        return {"folders": folders, "patches": patches, "replaced_in_adopted": replaced}

    def _commit(self, notes: CommitMetadata, **updates: Any) -> None:
        manifest = replace(
            self._contents, notes={**self.notes, **(notes or {})}, **updates
        )
        self._journal.add(asdict(manifest))
        self._contents = manifest
