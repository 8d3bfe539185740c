"""Job state that persists between runs, such as the files already loaded."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from tripmart.sources.files import Folder, join

JOURNAL_FOLDER = "_journal"


class Journal:
    """Versioned JSON state. Each version is a new file, so an interrupted save leaves the previous one in effect."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._folder = Folder(spark, join(root, JOURNAL_FOLDER))
        self.version = 0
        self.notes: dict[str, Any] = {}
        if version_files := self._folder.names():
            self.version = int(version_files[-1].removesuffix(".json"))
            self.notes = json.loads(self._folder.read_text(version_files[-1]))

    def update(self, **updates: Any) -> None:
        """Merge ``updates`` into the state and save it. Fails if another job has saved since the state was read."""
        self._save(self.notes | updates)

    def clear(self) -> None:
        """Save a new version with empty state."""
        self._save({})

    def _save(self, state: dict[str, Any]) -> None:
        state_json = json.dumps(state, indent=1, sort_keys=True, default=str)
        self._folder.add_text(f"{self.version + 1:010d}.json", state_json)
        self.version += 1
        self.notes = json.loads(state_json)
