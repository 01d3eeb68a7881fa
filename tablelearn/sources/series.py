"""Immutable tables stored under increasing version numbers."""

from dataclasses import dataclass

from tablelearn.sources.folders import StorageFolder


@dataclass(frozen=True)
class VersionedTables:
    """The tables in a folder, indexed by version number."""

    folder: StorageFolder

    def __getitem__(self, number: int) -> StorageFolder:
        return self.folder / f"{number:012d}"

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the existing version numbers in ascending order."""
        numbers = (int(name) for name in self.folder.names() if name.isdigit())
        return [number for number in numbers if before is None or number < before]

    def latest(self) -> int:
        """Return the highest committed version number, or -1 if there is none."""
        return next(
            (number for number in reversed(self.numbers()) if self[number].has_table()),
            -1,
        )
