"""Plain Parquet output folders that are replaced on every run, for consumers that read from fixed paths."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from spintally.sources.folders import RESERVED_NAME, Folder

log = logging.getLogger(__name__)

# Records a folder's staging name and file list. Parquet readers ignore names that start with an underscore.
_MANIFEST = "_manifest.json"


class ForeignOutputError(ValueError):
    """An output folder is also a job input, or contains files that the job did not write."""


class StagedOutputs:
    """Output folders that are written under staging names and published only after all writes complete."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, location)
        self._drafts: dict[str, str] = {}

    def read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(self._folder.path(name))

    @contextmanager
    def replacing(
        self, names: Iterable[str], input_files: Iterable[str]
    ) -> Iterator[None]:
        """Publish the outputs staged with `draft` on exit. If the block raises, existing outputs are unchanged.

        Each replaced folder is renamed back to its staging name. It is deleted if this process wrote it;
        otherwise its location is logged so that its owner can clean it up.
        """
        input_folders = {unquote(file).rpartition("/")[0] for file in input_files}
        input_locations = {
            Folder(self._spark, path).absolute_location for path in input_folders
        }
        backup_names = {
            name: self._former_name(name, input_locations)
            for name in names
            if self._folder.exists(name)
        }
        try:
            yield
            for name, staging_name in self._drafts.items():
                self._swap(name, staging_name, backup_names.get(name))
        finally:
            self._folder.discard_all(self._drafts.values())
            self._drafts = {}
        for location in self._folder.discard_all(backup_names.values()):
            log.info(
                "the output of an earlier run is now in %s, and is no longer needed",
                location,
            )

    def draft(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` to a staging folder for the output `name` and read it back."""
        staging_name = self._drafts[name] = self._folder.reserve(f"_{name}")
        df.write.parquet(self._folder.path(staging_name))
        manifest = {
            "written_as": staging_name,
            "files": self._folder.children(staging_name),
        }
        self._folder.create_file(
            f"{staging_name}/{_MANIFEST}", json.dumps(manifest).encode()
        )
        return self._spark.read.schema(df.schema).parquet(
            self._folder.path(staging_name)
        )

    def _former_name(self, name: str, input_locations: set[str]) -> str:
        folder = Folder(self._spark, self._folder.path(name))
        if folder.absolute_location in input_locations:
            raise ForeignOutputError(f"{folder.location} is an input of the job")
        manifest = (
            {}
            if folder.is_file() or not folder.exists(_MANIFEST)
            else json.loads(folder.read_text(_MANIFEST))
        )
        is_job_output = RESERVED_NAME.fullmatch(manifest.get("written_as", ""))
        if not is_job_output or not set(folder.children(".")) <= {
            _MANIFEST,
            *manifest["files"],
        }:
            raise ForeignOutputError(
                f"{folder.location} holds something that this job did not write"
            )
        return manifest["written_as"]

    def _swap(self, name: str, staging_name: str, backup_name: str | None) -> None:
        if backup_name:
            self._folder.rename(name, backup_name)
        try:
            self._folder.rename(staging_name, name)
        except BaseException:
            if backup_name:
                self._folder.rename(backup_name, name)
            raise
