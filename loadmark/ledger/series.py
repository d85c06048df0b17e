"""Distinguish the runs of a backfill or refresh chain from earlier runs of the same targets."""

import hashlib

from loadmark.ledger.store import Ledger
from loadmark.sources.storage import Storage


class RunSeries:
    """A named series of runs. Stores only its baseline run key; run state lives in the ledger."""

    def __init__(self, ledger: Ledger, name: str):
        warehouse = ledger.warehouse
        digest = hashlib.sha256(name.encode()).hexdigest()
        self._folder = f"{warehouse.root}/_series/{digest}"
        self._storage = Storage(warehouse.spark, self._folder)
        self._ledger = ledger

    def resume(self) -> int:
        """Return the exclusive lower bound of the series' run keys, starting it if necessary."""
        version = self._storage.last_number(self._path, after=0)
        return (
            int(self._storage.read_text(self._path(version)))
            if version
            else self.begin()
        )

    def begin(self) -> int:
        """Start or restart the series, excluding all existing runs, and return its baseline key."""
        version = self._storage.last_number(self._path, after=0)
        baseline_key = self._ledger.last_key()
        self._storage.create_once(self._path(version + 1), str(baseline_key))
        return baseline_key

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version}"
