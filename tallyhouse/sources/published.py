"""Publish multiple Parquet folders atomically.

A transaction writes its parts (whole tables or monthly partitions) to new folders under `data/`. They become
visible when a manifest that lists them is committed under `versions/`. Published folders are immutable and
transactions never delete them, so readers keep a consistent snapshot while the next version is written.
"""

import json
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files
from tallyhouse.sources.sinks import create, table_codec


@dataclass
class Version:
    """A snapshot of the parts, each with its folder and schema, plus job metadata in `notes`."""

    spark: SparkSession
    root: str
    number: int = 0
    parts: dict[str, dict[str, str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def read(self, *names: str) -> DataFrame:
        """Read one or more parts with the same schema as a single DataFrame."""
        missing = [name for name in names if name not in self.parts]
        if missing or not names:
            raise FileNotFoundError(
                f"{self.root} has not published {', '.join(missing) or 'anything'}"
            )
        folders = [
            posixpath.join(self.root, "data", self.parts[name]["folder"])
            for name in names
        ]
        return self.spark.read.schema(self.parts[names[0]]["schema"]).parquet(*folders)


@dataclass
class DraftVersion(Version):
    """An uncommitted version, initialized with the current version's parts and metadata."""

    written: list[files.ManagedFolder] = field(default_factory=list)

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Add or replace a part and return a DataFrame backed by the written files."""
        folder = self._new_folder(name)
        stored_df = create(df, folder.path)
        self.parts[name] = {"folder": folder.name, "schema": stored_df.schema.toDDL()}
        return stored_df

    def put_each(self, table: str, df: DataFrame, partition_by: str) -> list[str]:
        """Add or replace the part `table/value` for each value of `partition_by` in one write; return the values."""
        folder = self._new_folder(table)
        df.write.parquet(
            folder.path, partitionBy=partition_by, compression=table_codec(self.spark)
        )
        schema = df.drop(partition_by).schema.toNullable().toDDL()
        subdirs = {
            name.removeprefix(f"{partition_by}="): name
            for name in files.list_names(self.spark, folder.path)
        }
        for value, subdir in subdirs.items():
            self.parts[f"{table}/{value}"] = {
                "folder": posixpath.join(folder.name, subdir),
                "schema": schema,
            }
        return list(subdirs)

    def drop(self, *names: str) -> None:
        """Remove parts from this version. Their files are retained for readers of earlier versions."""
        for name in names:
            self.parts.pop(name, None)

    def _new_folder(self, label: str) -> files.ManagedFolder:
        folder = files.ManagedFolder(
            self.spark, posixpath.join(self.root, "data"), label
        )
        self.written.append(folder)
        return folder


class PublishedFolder:
    """A versioned folder that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._written: list[files.ManagedFolder] = []

    def current(self) -> Version:
        """Return the latest version, or an empty version 0 before the first commit."""
        version_number = self._latest_number()
        if version_number == 0:
            return Version(self.spark, self.root)
        manifest = json.loads(
            files.read_text(self.spark, self._listing_path(version_number))
        )
        return Version(
            self.spark, self.root, version_number, manifest["parts"], manifest["notes"]
        )

    @contextmanager
    def change(self) -> Iterator[DraftVersion]:
        """Yield a draft version and commit any changes on success; delete its files if the block raises."""
        base = self.current()
        draft = DraftVersion(
            self.spark,
            self.root,
            base.number + 1,
            deepcopy(base.parts),
            deepcopy(base.notes),
        )
        try:
            yield draft
        except BaseException:
            for folder in draft.written:
                folder.discard()
            raise
        self._written += draft.written
        if (draft.parts, draft.notes) != (base.parts, base.notes):
            manifest = json.dumps(
                {"parts": draft.parts, "notes": draft.notes}, indent=1
            )
            files.create_text(self.spark, self._listing_path(draft.number), manifest)

    def retired_folders(self) -> list[str]:
        """List data folders that the current version doesn't reference, left by earlier versions or killed runs.

        They can be archived or deleted once no writer or reader of an earlier version is active.
        """
        data_dir = posixpath.join(self.root, "data")
        referenced = {
            posixpath.join(data_dir, part["folder"])
            for part in self.current().parts.values()
        }
        parents = {data_dir, *map(posixpath.dirname, referenced)}
        existing = {
            posixpath.join(parent, name)
            for parent in parents
            for name in files.list_names(self.spark, parent)
        }
        return sorted(existing - referenced - parents)

    def folders_of(self, table: str) -> list[str]:
        """List all existing data folders for a table, including unreferenced ones."""
        data_dir = posixpath.join(self.root, "data")
        names = files.list_names(self.spark, data_dir)
        return [
            posixpath.join(data_dir, name)
            for name in names
            if name.startswith(f"{table}-")
        ]

    def discard_own_retired(self) -> None:
        """Delete data written through this instance that the current version no longer references."""
        referenced = [
            part["folder"].partition("/") for part in self.current().parts.values()
        ]
        for folder in self._written:
            subdirs = {subdir for name, _, subdir in referenced if name == folder.name}
            if not subdirs:
                folder.discard()
            elif "" not in subdirs:
                folder.discard_all_but(subdirs)

    def _listing_path(self, version_number: int) -> str:
        return posixpath.join(self.root, "versions", f"{version_number:010d}.json")

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Numbers are contiguous, so no full listing is needed."""
        latest, step = 0, 1
        while step:
            if files.exists(self.spark, self._listing_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest
