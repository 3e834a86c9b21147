"""Versioned Parquet tables with atomic commits, for read-modify-write workloads.

Overwriting a table in place would destroy the only copy of its data if the job failed midway.
Instead, each commit writes its rows to a new directory, then publishes a small manifest listing
the directories that make up the new version::

    <root>/data/write=<id>/<column>=<value>/*.parquet
    <root>/versions/<number>.json

Until the manifest is published, readers and reruns see the previous version. After a grace period
for active readers, a writer deletes the directories that it both wrote and replaced. It never
deletes data written by an earlier run.
"""

import json
import posixpath
import time
from collections import deque
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterline.errors import InputError, OutputBusyError
from meterline.sources.files import Location, ManagedLocation
from meterline.sources.sinks import DEFAULT_ROWS_PER_FILE
from meterline.sources.tables import partition_names

READER_GRACE_SECONDS = 3600


class VersionedTable:
    """A snapshot of a table's latest version when opened, plus commits made by this instance.

    The optional partition column must hold integers or dates. Partitions are identified by their
    string value. Only one writer at a time is supported.
    """

    def __init__(
        self, spark: SparkSession, root: str, partition_column: str | None = None
    ):
        self.spark = spark
        self.root = root
        self.partition_column = partition_column
        self._data = posixpath.join(root, "data")
        self._own_writes: dict[str, ManagedLocation] = {}
        self._replaced: deque[tuple[float, str]] = deque()
        manifests = [
            n for n in Location(spark, root, "versions").names() if n.endswith(".json")
        ]
        self._state = self._state_of(
            int(max(manifests, default="0").removesuffix(".json"))
        )

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits."""
        return self._state["version"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise InputError(f"no table at {self.root}")
        return StructType.fromJson(self._state["schema"])

    @property
    def notes(self) -> Mapping:
        """Metadata committed atomically with the data, such as the last micro-batch ID."""
        return self._state["notes"]

    @property
    def partition_of_folder(self) -> Mapping[str, str | None]:
        """This version's directories, relative to `<root>/data`, mapped to partition values."""
        return self._state["partition_of_folder"]

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the directory paths of the given partitions (default: all)."""
        return [
            posixpath.join(self._data, folder)
            for folder in self._folders_in(partitions)
        ]

    def superseded_folders(self) -> list[str]:
        """Return directories not referenced by this version, including those from earlier runs."""
        writes = Location(self.spark, self._data).names()
        all_paths = {
            posixpath.join(self._data, f) for w in writes for f in self._folders_of(w)
        }
        return sorted(all_paths.difference(self.folders()))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`."""
        return partition_names(df, self.partition_column)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all), unaffected by later commits."""
        return self.read_folders(self._folders_in(partitions))

    def folders_added_after(self, version: int) -> set[str]:
        return (
            self.partition_of_folder.keys()
            - self._state_of(version)["partition_of_folder"]
        )

    def read_appended_after(self, version: int) -> DataFrame:
        """Read the rows written after the given version."""
        return self.read_folders(self.folders_added_after(version))

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        return self._read(folders, self.schema)

    def append(
        self, df: DataFrame, notes: Callable[[DataFrame], Mapping] | None = None
    ) -> None:
        """Append `df` atomically. `notes` builds the commit metadata from the written rows."""
        written = self._write(df)
        self._publish(
            df.schema, written, (), notes and notes(self._read(written, df.schema))
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Atomically overwrite the given partitions (default: the whole table) with `df`."""
        written = self._write(df)
        if partitions is not None and (
            unexpected := set(written.values()).difference(partitions)
        ):
            raise ValueError(
                f"rows fall outside the replaced partitions: {sorted(unexpected)}"
            )
        self._publish(df.schema, written, self._folders_in(partitions), notes)

    def replace_folders(
        self, df: DataFrame, folders: Collection[str], notes: Mapping | None = None
    ) -> None:
        """Atomically replace the given directories of this version with `df`."""
        self._publish(df.schema, self._write(df), folders, notes)

    def expire(self, grace_seconds: float, wait: bool = False) -> None:
        """Delete directories that this instance wrote, `grace_seconds` after it replaced them.

        If `wait` is true, block until all of them have expired.
        """
        if wait and self._replaced:
            time.sleep(max(self._replaced[-1][0] + grace_seconds - time.monotonic(), 0))
        while (
            self._replaced and self._replaced[0][0] + grace_seconds <= time.monotonic()
        ):
            _, folder = self._replaced.popleft()
            write_dir = self._own_writes.pop(folder)
            if write_dir in self._own_writes.values():
                write_dir.remove_entry(posixpath.basename(folder))
            else:
                write_dir.remove()

    def _folders_in(self, partitions: Collection[str] | None) -> list[str]:
        entries = self.partition_of_folder.items()
        return [
            folder
            for folder, name in entries
            if partitions is None or name in partitions
        ]

    def _listing(self, version: int) -> Location:
        return Location(self.spark, self.root, "versions", f"{version:012d}.json")

    def _state_of(self, version: int) -> dict:
        if not version:
            return {
                "version": 0,
                "schema": None,
                "partition_of_folder": {},
                "notes": {},
            }
        return json.loads(self._listing(version).read_text())

    def _read(self, folders: Collection[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema)
        paths = [posixpath.join(self._data, folder) for folder in folders]
        if paths and self.partition_column:
            return (
                reader.option("basePath", self._data)
                .parquet(*paths)
                .select(schema.names)
            )
        return reader.parquet(*paths)

    def _write(self, df: DataFrame) -> dict[str, str | None]:
        write_dir = ManagedLocation(
            self.spark, self._data, f"write=v{self.version + 1}"
        )
        writer = df.write.option("maxRecordsPerFile", DEFAULT_ROWS_PER_FILE)
        writer.parquet(write_dir.path, partitionBy=self.partition_column)
        written = self._folders_of(write_dir.name)
        if not written:
            write_dir.remove()
        self._own_writes |= dict.fromkeys(written, write_dir)
        return written

    def _folders_of(self, write_dir: str) -> dict[str, str | None]:
        if not self.partition_column:
            return {write_dir: None}
        prefix = f"{self.partition_column}="
        names = Location(self.spark, self._data, write_dir).names()
        return {
            f"{write_dir}/{n}": n.removeprefix(prefix)
            for n in names
            if n.startswith(prefix)
        }

    def _publish(
        self,
        schema: StructType,
        written: Mapping,
        replaced: Collection[str],
        notes: Mapping | None,
    ) -> None:
        replaced = set(replaced)
        retained = {
            f: name for f, name in self.partition_of_folder.items() if f not in replaced
        }
        manifest = {
            "version": self.version + 1,
            "schema": schema.jsonValue(),
            "partition_of_folder": {**retained, **written},
            "notes": {**self.notes, **(notes or {})},
        }
        if not self._listing(manifest["version"]).publish_text(json.dumps(manifest)):
            raise OutputBusyError(f"another run changed {self.root} in the meantime")
        self._state = manifest
        self._replaced += [
            (time.monotonic(), f) for f in replaced if f in self._own_writes
        ]
        self.expire(READER_GRACE_SECONDS)
