"""Output tables that stay consistent when a job fails midway or retries a step.

Both table types are directories of plain Parquet or text files and support a single writer. Every
write has an ID (a streaming batch ID, or the next available one) that makes it idempotent.
Neither type overwrites files or deletes files left by a previous run.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketflow.plans.caching import cached
from marketflow.sources.files import Folder, write_files


@dataclass
class _Table:
    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None
    file_format: str = "parquet"

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _load(self, subdirs: Sequence[str]) -> DataFrame:
        """Read the given table subdirectories, returning an empty DataFrame if there are none."""
        paths = [(self.folder / subdir).path for subdir in subdirs]
        df = self.spark.read.load(paths, self.file_format, self.schema)
        return df if paths else df.limit(0)


@dataclass
class AppendTable(_Table):
    """An append-only table stored as ``path/[column=value/]batch=N/``, readable by any Spark job.

    Each batch is written to a hidden staging directory and committed by renaming. With
    ``in_order``, streaming readers receive a batch's files in the order of the tasks that wrote them.
    """

    in_order: bool = False
    _batches: set[int] | None = field(default=None, init=False)

    def batches(self) -> list[int]:
        """Return the stored batch IDs in ascending order. The directory listing is cached."""
        if self._batches is None:
            partition_glob = f"{self.partition_by}=*" if self.partition_by else ""
            batch_dirs = self.folder.names(f"{partition_glob}/batch=*")
            self._batches = {int(name.removeprefix("batch=")) for name in batch_dirs}
        return sorted(self._batches)

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        return self._load([""] if self.folder.exists() else []).drop("batch")

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches. The partition column, if any, is returned as null."""
        batch_dirs = [f"batch={batch_id}" for batch_id in batch_ids]
        if self.partition_by:
            partitions = self.folder.names(f"{self.partition_by}=*")
            candidates = [
                f"{partition}/{name}" for partition in partitions for name in batch_dirs
            ]
            batch_dirs = [name for name in candidates if self.folder.exists(name)]
        return self._load(batch_dirs)

    def append(
        self, df: DataFrame, batch_id: int, depends_on: Future | None = None
    ) -> None:
        """Append a batch idempotently. A retry with the same rows commits only missing partitions.

        With ``depends_on``, the batch is staged immediately but committed only after that future
        succeeds.
        """
        batch_dir = f"batch={batch_id}"
        if self.folder.exists(batch_dir):
            return
        temp_dir = f"_draft-{uuid.uuid4().hex}"

        def commit_partition(partition: str) -> None:
            if not self.folder.exists(f"{partition}/{batch_dir}"):
                self.folder.move(
                    f"{staging_dir}/{partition}", f"{partition}/{batch_dir}"
                )

        # Invalidate the cache: after a failed write, only a new listing shows what was committed.
        cached_ids, self._batches = self._batches, None
        try:
            staging_dir = self._draft(df, temp_dir)
            if depends_on:
                depends_on.result()
            if self.in_order:
                self.folder.date_in_order(
                    f"{staging_dir}/{'*=*' if self.partition_by else ''}/part-*"
                )
            partitions = (
                self.folder.names(f"{staging_dir}/*=*") if self.partition_by else [""]
            )
            with ThreadPoolExecutor() as pool:
                list(pool.map(commit_partition, partitions))
        finally:
            (self.folder / temp_dir).remove()
        if cached_ids is not None:
            self._batches = cached_ids | {batch_id} if partitions else cached_ids

    def append_new(self, df: DataFrame, key_columns: Sequence[str] = ("seq",)) -> None:
        """Append the rows whose key is not yet in the table as the next batch."""
        self.append_next(self.unknown(df, key_columns))

    def append_next(self, df: DataFrame, depends_on: Future | None = None) -> None:
        """Append ``df`` using the next available batch ID."""
        self.append(df, max(self.batches(), default=-1) + 1, depends_on)

    def unknown(
        self, df: DataFrame, key_columns: Sequence[str] = ("seq",)
    ) -> DataFrame:
        """Return the rows whose key is not in the table. ``key_columns`` must include ``seq``."""
        if self.batches():
            # Filter on the incoming seq range so Parquet statistics can skip the rest of the table.
            min_seq, max_seq = df.agg(F.min("seq"), F.max("seq")).first()
            existing_df = self.read().filter(col("seq").between(min_seq, max_seq))
            df = df.join(
                existing_df.select(*key_columns), list(key_columns), "left_anti"
            )
        return df

    def _draft(self, df: DataFrame, temp_dir: str) -> str:
        """Stage a batch at or below ``temp_dir`` and return the directory that contains it."""
        write_files(
            df, (self.folder / temp_dir).path, self.partition_by, self.file_format
        )
        return temp_dir


@dataclass
class VersionedTable(_Table):
    """A mutable table with atomic commits. Readers see the latest fully committed version.

    Each version is written to a new directory and committed by creating ``_versions/N.json``. This
    manifest maps every partition to its current directory, so unchanged partitions are not copied.
    Superseded directories are deleted unless ``keep_versions`` is set.
    """

    keep_versions: bool = False
    _latest: int | None = field(default=None, init=False)
    _written: set[str] = field(default_factory=set, init=False)

    def latest(self) -> int:
        """Return the latest version, or -1 if there is none. Versions are consecutive from 0."""
        if self._latest is None:
            names = self.folder.names("_versions/*.json")
            self._latest = max(
                (int(name.removesuffix(".json")) for name in names), default=-1
            )
        latest = self._latest
        while self.has(latest + 1):
            latest += 1
        self._latest = latest
        return latest

    def has(self, version: int) -> bool:
        return self.folder.exists(f"_versions/{version}.json")

    def folders(self, before: int | None = None) -> dict[str, str]:
        """Return the manifest mapping partition values to directories relative to the table."""
        version = self.latest() if before is None else before - 1
        if version < 0:
            return {}
        return json.loads(self.folder.read_text(f"_versions/{version}.json"))

    def read(
        self, before: int | None = None, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the latest version or the one preceding ``before``, optionally pruning partitions."""
        manifest = self.folders(before)
        selected = manifest if partitions is None else partitions
        return self._load([manifest[value] for value in selected if value in manifest])

    def rewritten(self, version: int) -> list[str]:
        """Return the partitions written by ``version``."""
        manifest = self.folders(before=version + 1)
        return [
            value
            for value, subdir in manifest.items()
            if subdir.startswith(f"v{version}-")
        ]

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        partitions: Iterable[str] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        version = self.latest() + 1 if version is None else version
        if self.has(version):
            return
        old_manifest = self.folders()
        replaced = set(old_manifest if partitions is None else partitions)
        manifest = {
            value: subdir
            for value, subdir in old_manifest.items()
            if value not in replaced
        }
        manifest |= self._write(df, f"v{version}-{uuid.uuid4().hex[:12]}")
        self.folder.write_text(
            f"_versions/{version}.json", json.dumps(manifest, sort_keys=True)
        )
        if not self.keep_versions:
            self._remove_own_except({*old_manifest.values(), *manifest.values()})

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        version: int,
    ) -> None:
        """Merge ``changes`` into the affected partitions.

        ``merge_fn`` reduces existing and new rows to one row per key. ``changes`` must already have
        one row per key.
        """
        if self.has(version):
            return
        if self.latest() < 0:
            self.replace(changes, version)
        elif not self.partition_by:
            self.replace(merge_fn(self.read().unionByName(changes)), version)
        else:
            with cached(changes):
                partition_values = changes.select(
                    col(self.partition_by).cast("string")
                ).distinct()
                affected_partitions = [value for (value,) in partition_values.collect()]
                merged_df = merge_fn(
                    self.read(partitions=affected_partitions).unionByName(changes)
                )
                self.replace(merged_df, version, affected_partitions)

    def _write(self, df: DataFrame, version_dir: str) -> dict[str, str]:
        path = (self.folder / version_dir).path
        if self.partition_by:
            # Partition by a copy so the files keep the column and each partition is readable alone.
            output_df = df.withColumn("part", col(self.partition_by))
            write_files(output_df, path, "part", self.file_format)
            partition_dirs = self.folder.names(f"{version_dir}/part=*")
            entries = {
                name.removeprefix("part="): f"{version_dir}/{name}"
                for name in partition_dirs
            }
        else:
            write_files(df, path, None, self.file_format)
            entries = {"": version_dir}
        self._written.update(entries.values())
        return entries

    def _remove_own_except(self, retained_dirs: set[str]) -> None:
        """Delete directories written by this instance that the last two versions do not reference."""
        retained_versions = {subdir.partition("/")[0] for subdir in retained_dirs}
        for subdir in self._written - retained_dirs:
            version_dir = subdir.partition("/")[0]
            (
                self.folder
                / (subdir if version_dir in retained_versions else version_dir)
            ).remove()
        self._written &= retained_dirs


def list_current_folders(spark: SparkSession, path: str) -> list[str] | None:
    """List the current data directories of the versioned tables at or directly below ``path``.

    Results are relative to ``path``. Return None if there is no versioned table, in which case all
    files at the path are current.
    """
    folder = Folder(spark, path)
    if folder.is_file():
        return None
    tables = (
        [""]
        if folder.exists("_versions")
        else [f"{n}/" for n in folder.holders("_versions")]
    )
    if not tables:
        return None
    return [
        f"{table}{subdir}"
        for table in tables
        for subdir in VersionedTable(spark, (folder / table).path, schema="")
        .folders()
        .values()
    ]


def resolve_current_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the paths a Spark reader must load to get the current rows of any table at ``path``."""
    subdirs = list_current_folders(spark, path)
    return (
        [path]
        if subdirs is None
        else [f"{path.rstrip('/')}/{subdir}" for subdir in subdirs]
    )
