"""Crash-safe file commits: an interruption at any point neither loses nor duplicates data.

    <path>.upkeep/staged/<attempt>/<step>/     new files and a manifest of the files they replace
    <path>/_changes/<attempt>.<batch>.ready    the attempt is fully staged and must be committed
    <path>.upkeep/superseded/                  replaced files

An attempt without a marker has not modified the table. Once the marker exists, the commit is
idempotent and any process can complete it. Readers do not need to know about this protocol.
"""

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count

from logkiln.sources.filesystem import Location

_READY = "ready"
_DONE = "done"
_NO_BATCH = "upkeep"
_REPLACES = "_replaces"
_FILE_MOVE_THREADS = 8


class StagedChange:
    """A commit attempt whose files are being staged."""

    def __init__(self, attempt_dir: Location) -> None:
        self._steps = (attempt_dir / f"{index:06d}" for index in count())

    def new_step(self, replacing: Iterable[str] = ()) -> Location:
        """Return a staging directory for files that replace the given table-relative paths."""
        step_dir = next(self._steps)
        if manifest := "\n".join(replacing):
            (step_dir / _REPLACES).create(manifest)
        return step_dir


class StagingArea:
    """Stages and commits changes to the Parquet files `depth` directories below `root`.

    A replaced file is deleted only if this instance wrote it. Other replaced files are moved
    intact to `superseded`, and their cleanup is left to the table's owner.
    """

    def __init__(self, root: Location, depth: int) -> None:
        self._root = root
        self._markers = root / "_changes"
        self._staged = root.with_suffix(".upkeep/staged")
        self.superseded = root.with_suffix(".upkeep/superseded")
        self._data_files = "*/" * depth + "[^_.]*"
        self._run = uuid.uuid4().hex
        self._attempts = (f"{self._run}-{index}" for index in count())
        self._last_batch_marker: Location | None = None

    def batches(self) -> set[int]:
        """Return the recorded micro-batch ids, which always include the last one staged."""
        labels = (name.split(".")[1] for name in self._marker_names(_READY, _DONE))
        return {int(label) for label in labels if label != _NO_BATCH}

    def finish_interrupted(self) -> None:
        """Complete commits that were interrupted while moving files."""
        for name in self._marker_names(_READY):
            self._finish(*name.split(".")[:2])

    @contextmanager
    def change(self, batch_id: int | None = None) -> Iterator[StagedChange]:
        """Stage a change and commit it if the block exits without an exception."""
        attempt_id = next(self._attempts)
        label = _NO_BATCH if batch_id is None else str(batch_id)
        try:
            yield StagedChange(self._staged / attempt_id)
        except Exception:
            (self._staged / attempt_id).remove()
            raise
        (self._markers / f"{attempt_id}.{label}.{_READY}").create()
        stale_marker = self._finish(attempt_id, label)
        (self._staged / attempt_id).remove()
        if batch_id is not None:
            stale_marker, self._last_batch_marker = (
                self._last_batch_marker,
                stale_marker,
            )
        if stale_marker:
            stale_marker.remove()

    def _marker_names(self, *states: str) -> list[str]:
        return [name for name in self._markers.names() if name.endswith(states)]

    def _finish(self, attempt_id: str, label: str) -> Location:
        attempt_dir = self._staged / attempt_id
        run_id = attempt_id.partition("-")[0]
        for step in attempt_dir.names():
            self._take_step(attempt_dir / step, run_id)
        done_marker = self._markers / f"{attempt_id}.{label}.{_DONE}"
        (self._markers / f"{attempt_id}.{label}.{_READY}").move(done_marker)
        return done_marker

    def _take_step(self, step_dir: Location, run_id: str) -> None:
        def commit_file(file: str) -> None:
            (step_dir / file).move(
                self._root / f"{file.removesuffix('.parquet')}.{run_id}.parquet"
            )

        manifest = step_dir / _REPLACES
        replaced_files = (
            manifest.read_bytes().decode().split("\n") if manifest.exists() else []
        )
        with ThreadPoolExecutor(_FILE_MOVE_THREADS) as pool:
            list(pool.map(commit_file, step_dir.matches(self._data_files)))
            list(pool.map(self._retire, replaced_files))

    def _retire(self, file: str) -> None:
        if file.endswith(f".{self._run}.parquet"):
            (self._root / file).remove()
        else:
            (self._root / file).move(self.superseded / file)
