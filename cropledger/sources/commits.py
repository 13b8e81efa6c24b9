"""Table commit log: numbered manifests that each list the data files of one snapshot."""

import json
import uuid
from typing import NamedTuple

from cropledger.sources.files import HadoopFileSystem


class Commit(NamedTuple):
    """A table snapshot: its data files, schema and the time of the last full overwrite.

    Paths in ``files`` are relative to the table directory. Number 0 means it was never written.
    """

    number: int = 0
    files: frozenset[str] = frozenset()
    schema: str | None = None
    replaced_at: str | None = None


class CommitLog:
    """Reads and writes the manifests in a table's ``_commits`` directory."""

    def __init__(self, files: HadoopFileSystem, table_path: str):
        self._files = files
        self._folder = f"{table_path}/_commits"

    def latest(self) -> Commit:
        """Return the latest commit, or an empty one if the table has never been written."""
        manifest_path = self._files.last_matching(f"{self._folder}/*.json")
        if manifest_path is None:
            return Commit()
        commit = Commit(**json.loads(self._files.read_text(manifest_path)))
        return commit._replace(files=frozenset(commit.files))

    def superseded(self) -> list[str]:
        """Return the paths of all manifests except the latest."""
        return self._files.matching(f"{self._folder}/*.json")[:-1]

    def publish(self, commit: Commit) -> None:
        """Publish a commit atomically. Fails if another writer has already used its number."""
        temp_path = f"{self._folder}/{uuid.uuid4().hex}.draft"
        manifest = commit._replace(files=sorted(commit.files))._asdict()
        self._files.write_text(temp_path, json.dumps(manifest, indent=1))
        self._files.rename(temp_path, f"{self._folder}/{commit.number:012d}.json")
