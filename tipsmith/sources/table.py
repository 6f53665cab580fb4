"""A table of Parquet datasets, usually one per month, tracked by a commit log.

    <zone>/<prefix>/month=<key>/part-*.parquet   partitioned table, readable by any Parquet reader
    <zone>/<prefix>_<key>/part-*.parquet         or sibling datasets, such as models keyed by tag
    <zone>/_commits/<prefix>/00000007.json       manifest of committed keys and job metadata

New and appended rows are written in place by Spark's own writer and committer. The job then
validates them and *commits*, which writes only the manifest. Reads never modify storage.

A direct read of a key's path must return only its current rows, and nothing is ever deleted, so
files are moved in two cases. A replacement is written under ``_staging`` and swapped in as a whole
directory. Uncommitted files from an interrupted job are moved out before the job is retried. In
both cases the old files are archived under ``_retired``. ``jobs.issue_history`` needs neither move.

A table supports a single writer and any number of concurrent readers.
"""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from tipsmith.errors import MissingDatasetError, OutputExistsError, SchemaError
from tipsmith.sources import partitions
from tipsmith.sources.files import FileStore

COMMITS = "_commits"
STAGING = "_staging"
RETIRED = "_retired"
# Spark includes the write job's UUID in every output file name.
WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")


@dataclass(frozen=True)
class Dataset:
    """Manifest entry for one key: the files in ``folder`` whose write IDs are in ``writes``.

    ``waiting`` is a replacement's staging directory, which holds its files for as long as it
    exists. ``notes`` is job metadata. ``version`` is the last commit that changed the rows.
    """

    folder: str
    writes: list[str]
    schema: str
    waiting: str | None = None
    notes: dict[str, Any] = field(default_factory=dict)
    version: int | None = None

    @classmethod
    def empty(cls, template_df: DataFrame) -> "Dataset":
        return cls("", [], _schema_json(template_df))

    def noting(self, **notes: Any) -> "Dataset":
        return replace(self, notes={**self.notes, **notes})


class Table:
    """The datasets that share a prefix in a zone. ``schema`` is used for empty reads.

    Writing multiple keys at once requires a ``partition`` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        zone: str,
        prefix: str,
        schema: StructType,
        partition: str | None,
    ) -> None:
        self.spark = spark
        self.zone = zone
        self.prefix = prefix
        self.layout = schema
        self._files = FileStore(spark, zone)
        self._log = f"{zone}/{COMMITS}/{prefix}"
        commits = [
            name for name in self._files.names_in(self._log) if name.endswith(".json")
        ]
        manifest = (
            json.loads(self._files.read_text(f"{self._log}/{commits[-1]}"))
            if commits
            else {}
        )
        self.datasets = {
            key: Dataset(**entry) for key, entry in manifest.get("datasets", {}).items()
        }
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self.partition = manifest.get("partition", partition)
        self._number = manifest.get("number", 0)
        self._replaced = manifest.get("replaced", {})

    def __contains__(self, key: str) -> bool:
        return key in self.datasets

    def keys(self) -> list[str]:
        return sorted(self.datasets)

    def name(self, key: str) -> str:
        """Return the path of a key's dataset relative to the zone."""
        if self.partition:
            return f"{self.prefix}/{self.partition}={partitions.label(key)}"
        return f"{self.prefix}_{partitions.label(key)}"

    def path(self, key: str) -> str:
        """Return the full path of a key's current data, which is stable across reissues."""
        return f"{self.zone}/{self.name(key)}"

    def require_absent(self, keys: Iterable[str]) -> None:
        existing = [self.name(key) for key in keys if key in self]
        if existing:
            raise OutputExistsError(f"{self.zone} already holds {', '.join(existing)}.")

    def require_present(self, keys: Iterable[str]) -> None:
        missing = [self.name(key) for key in keys if key not in self]
        if missing:
            raise MissingDatasetError(
                f"{self.zone} does not hold {', '.join(missing)}."
            )

    def read(self, keys: Iterable[str] | None = None) -> DataFrame:
        """Read the given keys (all by default) without listing or opening other keys' files."""
        keys = self.keys() if keys is None else list(keys)
        self.require_present(keys)
        return self.read_datasets(self.datasets[key] for key in keys)

    def read_datasets(self, datasets: Iterable[Dataset]) -> DataFrame:
        """Read and union committed or staged datasets, filling missing columns with nulls."""
        by_schema = defaultdict(list)
        for dataset in datasets:
            by_schema[dataset.schema].append(dataset)
        scans = (
            self._scan(
                self.spark.read.schema(StructType.fromJson(json.loads(schema))), group
            )
            for schema, group in (by_schema or {self.layout.json(): []}).items()
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), scans
        )

    def read_from_footers(self, datasets: Iterable[Dataset]) -> DataFrame:
        """Read datasets that share a schema, inferring it from the Parquet footers."""
        return self._scan(self.spark.read, list(datasets))

    def file_sizes(self, dataset: Dataset) -> list[int]:
        """Return the size in bytes of each file in a committed or staged dataset."""
        sizes = (
            self._files.data_files(self._location(dataset)) if dataset.writes else {}
        )
        return [
            size
            for name, size in sizes.items()
            if _extract_write_id(name) in dataset.writes
        ]

    def stage(self, df: DataFrame, key: str, files: int | None = None) -> Dataset:
        """Write a key's full dataset without committing, repartitioning to ``files`` if set."""
        exists = key in self or self._files.exists(self.path(key))
        staging_dir = self._new_folder(STAGING, self.name(key)) if exists else None
        output_dir = staging_dir or self.name(key)
        (df.repartition(files) if files else df).write.parquet(
            f"{self.zone}/{output_dir}"
        )
        return Dataset(
            self.name(key), self._writes_in(output_dir), _schema_json(df), staging_dir
        )

    def append_by(
        self,
        df: DataFrame,
        key: Column,
        keys: Collection[str] | None = None,
        shuffled: bool = False,
        files: int | None = None,
    ) -> dict[str, Dataset]:
        """Append rows in a single partitioned write and return the updated, uncommitted datasets.

        Pass all ``keys`` that can occur to avoid listing the files of other partitions. See
        ``partitions.write`` for ``shuffled`` and ``files``.
        """
        root = f"{self.zone}/{self.prefix}"
        schema = _schema_json(df)

        def list_candidate_keys() -> Collection[str | None]:
            return (
                partitions.list_partition_keys(self._files, root)
                if keys is None
                else [*keys, None]
            )

        self.withdraw(list_candidate_keys())
        partitions.write(df, key, self.partition, root, shuffled, files)
        updated = {}
        for partition_key in list_candidate_keys():
            previous = self.datasets.get(partition_key, Dataset("", [], schema))
            directory = self.name(partition_key)
            if (write_ids := self._writes_in(directory)) != previous.writes:
                updated[partition_key] = Dataset(
                    directory, write_ids, previous.schema, notes=previous.notes
                )
        if None in updated or any(
            dataset.schema != schema for dataset in updated.values()
        ):
            self.withdraw(updated)
            raise SchemaError(
                f"Some rows for {root} have a null key, or not their key's columns."
            )
        return updated

    def stage_by(
        self,
        df: DataFrame,
        key: Column,
        shuffled: bool = False,
        files: int | None = None,
    ) -> dict[str, Dataset]:
        """Stage an overwrite of every partition present in ``df``, using a single write."""
        if not self.datasets:
            return self.append_by(df, key, None, shuffled, files)
        batch_dir = self._new_folder(STAGING)
        partitions.write(
            df, key, self.partition, f"{self.zone}/{batch_dir}", shuffled, files
        )
        staged = {}
        for partition_key in partitions.list_partition_keys(
            self._files, f"{self.zone}/{batch_dir}"
        ):
            if partition_key is None:
                raise SchemaError(
                    f"Some rows for {self.zone}/{self.prefix} have a null key."
                )
            target_dir = self.name(partition_key)
            staging_dir = batch_dir + target_dir.removeprefix(self.prefix)
            staged[partition_key] = Dataset(
                target_dir, self._writes_in(staging_dir), _schema_json(df), staging_dir
            )
        return staged

    def commit(self, changes: Mapping[str, Dataset | None], **notes: Any) -> None:
        """Commit the given datasets atomically. ``None`` removes a key and archives its files."""
        self.finish_replacements()
        version = self._number + 1
        datasets = dict(self.datasets)
        replaced = {}
        for key, dataset in changes.items():
            previous = datasets.pop(key, None)
            if dataset:
                datasets[key] = replace(dataset, version=dataset.version or version)
            old_ids, new_ids = (
                set(entry.writes if entry else ()) for entry in (previous, dataset)
            )
            if old_ids - new_ids or (dataset and dataset.waiting):
                replaced[key] = sorted(old_ids - new_ids)
        manifest = {
            "number": version,
            "partition": self.partition,
            "datasets": {key: asdict(datasets[key]) for key in sorted(datasets)},
            "notes": self.notes | notes,
            "replaced": replaced,
        }
        try:
            self._files.create_text(
                f"{self._log}/{version:08d}.json", json.dumps(manifest)
            )
        except FileExistsError as error:
            raise OutputExistsError(
                f"Another job has changed {self._log} meanwhile."
            ) from error
        self.datasets, self.notes = dict(sorted(datasets.items())), manifest["notes"]
        self._number, self._replaced = version, replaced
        self.finish_replacements()

    def create(self, df: DataFrame, key: str, files: int | None = None) -> str:
        """Write and commit a new key and return its path. Raise if the key already exists."""
        self.require_absent([key])
        self.commit({key: self.stage(df, key, files)})
        return self.path(key)

    def finish_replacements(self) -> None:
        """Complete the last commit's pending directory swaps, including any interrupted ones."""
        for key, old_write_ids in self._replaced.items():
            dataset = self.datasets.get(key)
            pending = (
                dataset
                and dataset.waiting
                and self._files.exists(f"{self.zone}/{dataset.waiting}")
            )
            if pending or set(old_write_ids) & set(self._writes_in(self.name(key))):
                self._retire(self.name(key))
            if pending:
                self._files.move(f"{self.zone}/{dataset.waiting}", self.path(key))
        self._replaced = {}

    def withdraw(self, keys: Iterable[str | None]) -> None:
        """Roll back uncommitted writes to the given keys by archiving their files."""
        self.finish_replacements()
        # Otherwise the next write here would also commit the completed tasks of a killed job.
        self._retire(f"{self.prefix}/_temporary")
        for key in keys:
            if key not in self:
                self._retire(self.name(key))
                continue
            for name in self._files.data_files(self.path(key)):
                if _extract_write_id(name) not in self.datasets[key].writes:
                    self._retire(f"{self.name(key)}/{name}")

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded or uncommitted data."""
        internal_dirs = (
            f"{self.zone}/{subdir}/{self.prefix}" for subdir in (STAGING, RETIRED)
        )
        dataset_glob = (
            f"{self.prefix}/{self.partition}=*"
            if self.partition
            else f"{self.prefix}_*"
        )
        patterns = [
            f"{self.zone}/{dataset_glob}",
            *(f"{root}/*/*" for root in internal_dirs),
        ]
        paths = (path for pattern in patterns for path in self._files.matching(pattern))
        active = set(map(self._location, self.datasets.values()))
        return [
            path
            for path in paths
            if path not in active and not path.endswith("/_SUCCESS")
        ]

    def _scan(self, reader: DataFrameReader, datasets: list[Dataset]) -> DataFrame:
        write_ids = ",".join(
            sorted({write_id for dataset in datasets for write_id in dataset.writes})
        )
        paths = (self._location(dataset) for dataset in datasets if dataset.writes)
        return reader.parquet(*paths, pathGlobFilter=f"*{{{write_ids}}}*")

    def _location(self, dataset: Dataset) -> str:
        pending = dataset.waiting and self._files.exists(
            f"{self.zone}/{dataset.waiting}"
        )
        return f"{self.zone}/{dataset.waiting if pending else dataset.folder}"

    def _writes_in(self, directory: str) -> list[str]:
        return sorted(
            set(
                map(
                    _extract_write_id,
                    self._files.data_files(f"{self.zone}/{directory}"),
                )
            )
        )

    def _new_folder(self, subdir: str, original_path: str = "") -> str:
        batch_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        return f"{subdir}/{self.prefix}/{batch_id}/{original_path.rpartition('/')[2]}".rstrip(
            "/"
        )

    def _retire(self, name: str) -> None:
        if self._files.exists(path := f"{self.zone}/{name}"):
            self._files.move(path, f"{self.zone}/{self._new_folder(RETIRED, name)}")


def _extract_write_id(file_name: str) -> str:
    return next(iter(WRITE_ID_PATTERN.findall(file_name)), file_name)


def _schema_json(df: DataFrame) -> str:
    return df.schema.toNullable().json()
