"""Atomic writes on plain files.

Each write goes to a new ``commit=<number>-<batch>`` folder and becomes visible only once that folder
contains a marker file with JSON metadata. Nothing is overwritten or deleted, so failed writes are
harmless and files never disappear during a read. A dataset supports one writer at a time.

A compaction commit (``fold``) supersedes a range of earlier commits. It records their batches, so
their folders are no longer needed.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

from pulsekeep.sources.files import Folder

MARKER = "_COMMITTED"

# A commit of at least this size is recompacted only once the later commits add up to its size.
SETTLED_BYTES = 1 << 30

_DIGITS = 10
_BATCH_NAME = re.compile(r"[A-Za-z0-9_.-]+")
_FOLDER_NAME = re.compile(r"commit=(\d+)(?:-fold~(\d+)~(\d+)|-(.+))?")

CommitMetadata = dict[str, Any]
WriteFn = Callable[[Folder], CommitMetadata | None]


class Commit(NamedTuple):
    """A write holding the rows of commits ``first`` to ``last``. Both equal ``number``, except in a compaction."""

    number: int
    batch: str | None
    folder: Folder
    first: int
    last: int

    @property
    def is_fold(self) -> bool:
        return self.last != self.number

    def is_finished(self) -> bool:
        return (self.folder / MARKER).exists()

    def note(self) -> CommitMetadata:
        return json.loads(self.folder.read_text(MARKER) or "{}")

    def replaces(self, other: "Commit") -> bool:
        return (
            self.first <= other.first
            and other.last <= self.last
            and other.number < self.number
        )


class CommittedBatch(NamedTuple):
    """The commit that currently holds a batch, with the batch's original commit number and fingerprint."""

    commit: Commit
    number: int
    fingerprint: str | None


class CommitLog:
    """The log of completed commits for the dataset in a folder."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._folded_batches: dict[int, dict[str, list]] = {}

    def newest_first(self) -> Iterator[Commit]:
        """Iterate over active commits, newest first. Markers are checked lazily, so stopping early is cheap."""
        return filter(Commit.is_finished, reversed(self._unreplaced(self._listed())))

    def latest(self) -> Commit | None:
        return next(self.newest_first(), None)

    def latest_number(self) -> int:
        """Return the number of the latest non-compaction commit, or 0 if there is none."""
        latest = self.latest()
        return 0 if latest is None else latest.last

    def finished(self) -> list[Commit]:
        """Return the active (completed and not superseded) commits, oldest data first."""
        return [
            commit
            for commit, _ in self.find_in(self._unreplaced(self._listed()), MARKER)
        ]

    def folders(self) -> list[Folder]:
        """Return the folders of the :meth:`finished` commits."""
        return [commit.folder for commit in self.finished()]

    def find_in(
        self, commits: Sequence[Commit], glob_pattern: str
    ) -> list[tuple[Commit, str]]:
        """Return ``(commit, name)`` for each glob match in the commits' folders, preserving commit order."""
        number_prefixes = ",".join(
            {f"{commit.number:0{_DIGITS}d}"[:-2] for commit in commits}
        )
        names_by_path: dict[str, list[str]] = {}
        for match in (
            self.folder.find(f"commit={{{number_prefixes}}}*/{glob_pattern}")
            if commits
            else []
        ):
            folder, _, name = match.partition("/")
            names_by_path.setdefault((self.folder / folder).path, []).append(name)
        return [
            (commit, name)
            for commit in commits
            for name in names_by_path.get(commit.folder.path, [])
        ]

    def delivery(
        self, batch: str, fingerprint: str | None = None
    ) -> CommittedBatch | None:
        """Look up a committed batch, or return None. Raise ``ValueError`` on a fingerprint mismatch."""
        return self._delivery(self._listed(), batch, fingerprint)

    def add(
        self,
        write_fn: WriteFn,
        batch: str | None = None,
        fingerprint: str | None = None,
    ) -> Commit:
        """Call ``write_fn`` on a new folder, then commit it with the metadata that the call returns.

        Writes of a named ``batch`` are idempotent: a replay returns the existing commit, or raises
        ``ValueError`` if the input fingerprints differ.
        """
        all_commits = self._listed()
        if batch is not None and (
            existing := self._delivery(all_commits, batch, fingerprint)
        ):
            return existing.commit
        return self._write(
            all_commits,
            "" if batch is None else f"-{batch}",
            write_fn,
            {"fingerprint": fingerprint},
        )

    def fold(self, commits: Sequence[Commit], write_fn: WriteFn) -> Commit:
        """Atomically replace consecutive commits with a compaction commit written by ``write_fn``."""
        batches = {}
        for commit in commits:
            if commit.is_fold:
                batches |= commit.note()["batches"]
            elif commit.batch is not None:
                batches[commit.batch] = [
                    commit.number,
                    commit.note().get("fingerprint"),
                ]
        return self._write(
            self._listed(),
            f"-fold~{commits[0].first}~{commits[-1].last}",
            write_fn,
            {"batches": batches},
        )

    def worth_folding(self) -> list[Commit]:
        """Return compaction candidates, if at least two. Skip large leading commits to limit write amplification."""
        commits = self.finished()
        sizes = [commit.folder.size() for commit in commits]
        while sizes and sizes[0] >= max(SETTLED_BYTES, sum(sizes[1:])):
            del commits[0], sizes[0]
        return commits if len(commits) > 1 else []

    def replaced(self) -> list[Folder]:
        """Return the folders superseded by compaction."""
        all_commits = self._listed()
        current_paths = {commit.folder.path for commit in self._unreplaced(all_commits)}
        return [
            commit.folder
            for commit in all_commits
            if commit.folder.path not in current_paths
        ]

    def _listed(self) -> list[Commit]:
        return [self._named(name) for name in self.folder.find("commit=*")]

    @staticmethod
    def _unreplaced(all_commits: list[Commit]) -> list[Commit]:
        """Return commits not superseded by a completed compaction, including incomplete writes, oldest data first."""
        compactions: list[Commit] = []
        for commit in reversed(all_commits):
            if (
                commit.is_fold
                and not any(other.replaces(commit) for other in compactions)
                and commit.is_finished()
            ):
                compactions.append(commit)
        uncompacted = [
            c
            for c in all_commits
            if not c.is_fold and not any(other.replaces(c) for other in compactions)
        ]
        return sorted(compactions + uncompacted, key=lambda commit: commit.last)

    def _delivery(
        self, all_commits: list[Commit], batch: str, fingerprint: str | None
    ) -> CommittedBatch | None:
        if not _BATCH_NAME.fullmatch(batch):
            raise ValueError(
                f"a batch name has only letters, digits, '_', '.' and '-': {batch!r}"
            )
        current_commits = self._unreplaced(all_commits)
        cache = self._folded_batches
        existing = None
        compacted_batches = {
            c.number: cache.get(c.number) or c.note()["batches"]
            for c in current_commits
            if c.is_fold
        }
        self._folded_batches = compacted_batches
        for commit in current_commits:
            if commit.is_fold and batch in compacted_batches[commit.number]:
                existing = CommittedBatch(
                    commit, *compacted_batches[commit.number][batch]
                )
            elif commit.batch == batch and commit.is_finished():
                existing = CommittedBatch(
                    commit, commit.number, commit.note().get("fingerprint")
                )
        if existing and fingerprint and existing.fingerprint not in (None, fingerprint):
            raise ValueError(
                f"other input was already ingested as batch {batch} into {self.folder.path}"
            )
        return existing

    def _write(
        self,
        all_commits: list[Commit],
        suffix: str,
        write_fn: WriteFn,
        note: CommitMetadata,
    ) -> Commit:
        number = 1 + max((commit.number for commit in all_commits), default=0)
        commit = self._named(f"commit={number:0{_DIGITS}d}{suffix}")
        commit.folder.write_text(
            MARKER, json.dumps((write_fn(commit.folder) or {}) | note)
        )
        return commit

    def _named(self, name: str) -> Commit:
        number, first, last, batch = _FOLDER_NAME.fullmatch(name).groups()
        return Commit(
            int(number),
            batch,
            self.folder / name,
            int(first or number),
            int(last or number),
        )
