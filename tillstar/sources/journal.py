"""A journal for persisting small amounts of state between runs."""

import json

from tillstar.sources.folder import Folder


class Journal:
    """A single-writer log of numbered JSON files. The latest entry holds the current state."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def length(self) -> int:
        """Return the number of entries ever recorded, including expired ones."""
        entry_files = self._folder.glob("*.json")
        return int(entry_files[-1].removesuffix(".json")) if entry_files else 0

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if there is none."""
        version = self.length()
        return (
            json.loads(self._folder.read_text(f"{version:010d}.json"))
            if version
            else {}
        )

    def record(self, entry: dict) -> None:
        """Append an entry atomically."""
        self._folder.write_text(f"{self.length() + 1:010d}.json", json.dumps(entry))

    def superseded(self) -> list[str]:
        """Return the paths of all but the latest entry. Expiring them keeps file listing fast."""
        return [(self._folder / name).path for name in self._folder.glob("*.json")[:-1]]
