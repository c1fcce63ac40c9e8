"""Parquet datasets at fixed paths, written all-or-nothing and readable by any Parquet reader.

A dataset is staged under ``_work`` and then moved to ``<name>.parquet``, replacing the previous version.
The previous version is deleted if the current run wrote it, and archived under ``_work`` if an earlier run did.
"""

from __future__ import annotations

import logging
import re
import time
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wattloom.sources.locations import Location, ManagedFolder

log = logging.getLogger(__name__)

# Parquet readers ignore files and folders whose names start with an underscore.
_ATTACHMENT_DIR = "_fit"
_MANIFEST_FILE = "_receipt.json"
_WORK_DIR = "_work"

_JOB_ID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")
_SPARK_OUTPUT_PREFIXES = ("part-", "_temporary", "_SUCCESS")

# Work folders for this run's unfinished and completed writes, keyed by dataset path and folder name.
_staging_folders: dict[str, dict[str, ManagedFolder]] = defaultdict(dict)
_published_folders: dict[str, dict[str, ManagedFolder]] = defaultdict(dict)


@dataclass(frozen=True)
class Manifest:
    """Metadata for a completed write: its unique ID, schema, inputs and output entries."""

    id: str
    schema: dict[str, Any]
    inputs: dict[str, Any]
    entries: list[str]


class StoredDataset:
    """A dataset stored as ``<name>.parquet`` in the given folder. Concurrent writers are not supported."""

    def __init__(self, folder: Location, name: str):
        self._work = folder / _WORK_DIR / name
        self.location = folder / f"{name}.parquet"

    def receipt(self) -> Manifest | None:
        """Return the current manifest, if any, after completing any write that was interrupted while publishing."""
        if not self.location.exists():
            latest_write = self._work.last_entry("write-*")
            if latest_write and (latest_write / "new" / _MANIFEST_FILE).exists():
                (latest_write / "new").move_to(self.location)
        manifest_file = self.location / _MANIFEST_FILE
        return Manifest(**manifest_file.read_json()) if manifest_file.exists() else None

    def is_complete(self) -> bool:
        return self.receipt() is not None

    def attachment(self) -> Location:
        """Return the location of the files attached to the dataset."""
        self._required_receipt()
        return self.location / _ATTACHMENT_DIR

    def read(self) -> DataFrame:
        """Read the current version. The returned DataFrame becomes invalid once the dataset is overwritten."""
        schema = StructType.fromJson(self._required_receipt().schema)
        return self.location.spark.read.schema(schema).parquet(self.location.path)

    def write(
        self,
        rows: DataFrame | Mapping[str, DataFrame],
        inputs: Mapping[str, Any] | None = None,
        partition_by: Sequence[str] = (),
        attach: Callable[[Location], None] | None = None,
    ) -> StoredDataset:
        """Overwrite the dataset with a DataFrame, or with several DataFrames keyed by output file name prefix.

        ``rows`` may be derived from the version being replaced. ``attach`` can save extra files, such as fitted
        parameters, before the dataset is marked complete. Files added to the dataset's folder by others are preserved.
        """
        folder = ManagedFolder(self._work, f"write-{time.time_ns()}")
        staging_dir = folder / "new"
        pending_folders = _staging_folders[self.location.path]
        pending_folders[folder.name] = folder
        try:
            for prefix, df in (
                rows if isinstance(rows, Mapping) else {"part": rows}
            ).items():
                writer = df.write.mode("append").option(
                    "mapreduce.output.basename", prefix
                )
                writer.parquet(staging_dir.path, partitionBy=list(partition_by) or None)
            if attach:
                attach(staging_dir / _ATTACHMENT_DIR)
            entries = sorted(
                set(map(_extract_job_id, [*staging_dir.names(), _MANIFEST_FILE]))
            )
            manifest = Manifest(
                folder.name, df.schema.jsonValue(), dict(inputs or {}), entries
            )
            (staging_dir / _MANIFEST_FILE).publish_json(asdict(manifest))
        except Exception:
            pending_folders.pop(folder.name).remove()
            raise
        _published_folders[self.location.path][folder.name] = pending_folders.pop(
            folder.name
        )
        self._replace_by(folder)
        while pending_folders:
            pending_folders.popitem()[1].remove()
        log.info("wrote %s", self.location)
        return self

    def unused_folders(self) -> list[Location]:
        """List folders with superseded or incomplete writes from earlier runs. Cleanup is left to a retention job."""
        folders = [self._work / name for name in self._work.names()]
        return [folder for folder in folders if folder.names()]

    def _replace_by(self, folder: ManagedFolder) -> None:
        if not self.location.exists():
            (folder / "new").move_to(self.location)
            return
        if not self.location.is_folder():
            raise FileExistsError(
                f"{self.location} is a file that this library did not write"
            )
        old_manifest = self.receipt()
        archive_dir = (
            self._work
            / (old_manifest.id if old_manifest else f"found-by-{folder.name}")
            / "old"
        )
        self.location.move_to(archive_dir)
        (folder / "new").move_to(self.location)
        for name in archive_dir.names():
            if not (
                _extract_job_id(name) in old_manifest.entries
                if old_manifest
                else name.startswith(_SPARK_OUTPUT_PREFIXES)
            ):
                (archive_dir / name).move_to(self.location / name)
        if old_manifest and (
            owned_folder := _published_folders[self.location.path].pop(
                old_manifest.id, None
            )
        ):
            owned_folder.remove()
        else:
            log.warning(
                "the earlier content of %s was set aside in %s",
                self.location,
                archive_dir,
            )

    def _required_receipt(self) -> Manifest:
        manifest = self.receipt()
        if manifest is None:
            raise FileNotFoundError(f"there is no complete dataset at {self.location}")
        return manifest


def _extract_job_id(entry: str) -> str:
    """Extract the Spark job ID, shared by all of a job's files, from a file name. Return other names unchanged."""
    match = _JOB_ID_PATTERN.search(entry)
    return match.group() if match else entry
