"""Versioned storage that replaces data atomically without deleting the output of earlier runs.

Data is written to a new folder and becomes current when a numbered manifest referencing it is published. A failure at
any point leaves either the old or the new version, and unreferenced files are never read.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from wattloom.sources.locations import Location, ManagedFolder

_DATA_LABEL = "data"


class VersionStore:
    """Single-writer store for a location's data folders and manifests. ``own_folders`` tracks the folders it wrote."""

    def __init__(self, location: Location):
        self.location = location
        self._records = location / "_versions"
        self.own_folders: dict[str, ManagedFolder] = {}

    def latest(self) -> dict[str, Any] | None:
        """Return the latest manifest, or None if none has been published."""
        manifest_file = self._records.last_entry("*.json")
        return manifest_file.read_json() if manifest_file else None

    @contextmanager
    def new_folder(self) -> Iterator[ManagedFolder]:
        """Yield a new data folder, deleting it if the block raises an exception."""
        folder = ManagedFolder(self.location, _DATA_LABEL)
        try:
            yield folder
        except Exception:
            folder.remove()
            raise
        self.own_folders[folder.name] = folder

    def publish(self, manifest: Mapping[str, Any]) -> None:
        """Publish a manifest as the latest version. Fails if another writer has already used its ``number``."""
        (self._records / f"{manifest['number']:012d}.json").publish_json(manifest)

    def folder_names(self) -> list[str]:
        """List the names of all data folders, including those that no manifest references."""
        return [
            name for name in self.location.names() if name.startswith(f"{_DATA_LABEL}-")
        ]
