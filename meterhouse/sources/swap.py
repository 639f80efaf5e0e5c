"""Replace multiple partition folders of a table in one all-or-nothing operation.

Spark's dynamic overwrite handles partitions one at a time, deleting each before moving its replacement in. A
failure midway loses one month and leaves the rest a mix of old and new data. This module uses only renames, so
every step can be rolled back.
"""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from meterhouse.sources.filesystem import Folder


class FolderSwap:
    """A journaled swap for one table. All state is in `workspace`, so a later run can roll back an interrupted swap.

    The commit point is the single rename that moves the workspace, including the replaced files, into `archive`.
    """

    def __init__(self, folder: Folder, workspace: str, archive: str):
        self._folder = folder
        self._workspace = workspace
        self._archive = archive
        self._journal = f"{workspace}/subfolders"
        self.incoming = f"{workspace}/incoming"
        self.outgoing = f"{workspace}/outgoing"

    def is_unfinished(self) -> bool:
        return self._folder.exists(self._journal)

    def entered(self) -> set[str]:
        """Return the subfolders that an uncommitted swap has already moved into the table."""
        return {
            name
            for name in self._subfolders()
            if not self._folder.exists(f"{self.incoming}/{name}")
        }

    def begin(self) -> None:
        """Reset the workspace by rolling back any uncommitted swap and archiving files left by a failed write."""
        self.roll_back()
        if self._folder.exists(self._workspace):
            self._close()

    def commit(self, subfolders: Sequence[str]) -> None:
        """Replace the given table subfolders with those in `incoming`. On failure, roll back and raise."""
        folder = self._folder
        try:
            folder.write_text(f"{self._journal}.draft", "\n".join(subfolders))
            folder.move(f"{self._journal}.draft", self._journal)
            for name in subfolders:
                if folder.exists(name):
                    folder.move(name, f"{self.outgoing}/{name}")
                folder.move(f"{self.incoming}/{name}", name)
            self._close()
        finally:
            self.roll_back()

    def roll_back(self) -> None:
        """Roll back the uncommitted swap, if any. Safe to retry if interrupted."""
        if not self.is_unfinished():
            return
        for name in self.entered():
            self._folder.move(name, f"{self.incoming}/{name}")
        for name in self._subfolders():
            if self._folder.exists(f"{self.outgoing}/{name}"):
                self._folder.move(f"{self.outgoing}/{name}", name)
        self._close()

    def _subfolders(self) -> list[str]:
        return self._folder.read_text(self._journal).splitlines()

    def _close(self) -> None:
        self._folder.move(
            self._workspace,
            f"{self._archive}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}",
        )
