"""Copies that are replaced without deleting anything.

A versioned folder holds the data of every write in a folder of its own, and a list of pointers. A pointer names the
folders that make up one version, each under the name of its part: a table, a key range, or nothing for a copy in one
piece. It is written after the data, so readers see the old version until the new one is complete, and a run that
stops half-way changes nothing. Data of earlier versions stays until its owner removes it; ``superseded`` lists it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from quarry.sources import paths

POINTERS = "_versions"
WHOLE = ""  # the part of a copy in one piece


class VersionConflict(RuntimeError):
    """Another run published a version since this one read its basis."""


@dataclass(frozen=True)
class Version:
    """Folders by part; number 0 means that nothing was published yet."""

    number: int = 0
    parts: Mapping[str, str] = field(default_factory=dict)


def _pointer(base: str, number: int) -> str:
    return f"{base}/{POINTERS}/{number:010d}"


def _published(spark: SparkSession, base: str) -> list[Version]:
    """Every version, the latest first. A pointer whose write was cut short counts as the number only."""
    found = []
    for name in reversed(paths.data_files(spark, f"{base}/{POINTERS}")):
        try:
            parts = json.loads(paths.read_text(spark, _pointer(base, int(name))))
        except json.JSONDecodeError:
            parts = {}
        found.append(Version(int(name), {part: f"{base}/{folder}" for part, folder in parts.items()}))
    return found


def current(spark: SparkSession, base: str) -> Version:
    """The version that readers see."""
    found = _published(spark, base)
    if not found:
        return Version()
    return Version(found[0].number, next((v.parts for v in found if v.parts), {}))


def new_folder(base: str) -> str:
    """A folder for the data of a new version."""
    return f"{base}/data-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, base: str, basis: Version, parts: Mapping[str, str]) -> Version:
    """Make ``parts`` (folders under ``base``) the current version.

    ``basis`` is what ``current`` returned before the data was made. If another run published since then, this
    one fails and its data stays unseen.
    """
    number = basis.number + 1
    text = json.dumps({part: folder.removeprefix(f"{base}/") for part, folder in parts.items()})
    if not paths.create_text(spark, _pointer(base, number), text):
        raise VersionConflict(f"{base} has a newer version than {basis.number}")
    return Version(number, dict(parts))


def located(spark: SparkSession, path: str) -> str:
    """The current data of a copy in one piece; ``path`` itself where it was never replaced."""
    return current(spark, path).parts.get(WHOLE, path)


def superseded(spark: SparkSession, base: str) -> list[str]:
    """Folders that only earlier versions use, for the owner's own clean-up once no reader needs them."""
    published = _published(spark, base)
    in_use = set(current(spark, base).parts.values())
    return sorted({folder for v in published for folder in v.parts.values()} - in_use)
