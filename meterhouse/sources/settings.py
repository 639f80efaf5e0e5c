"""Custom cleaning rules and data tests, stored in the lakehouse root so that all jobs share the same configuration."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from typing import Any

from pyspark.sql import SparkSession

from meterhouse.sources.filesystem import Folder

SETTINGS_FILE = "settings.toml"


@dataclass(frozen=True)
class Settings:
    """Additions to the default rules and tests. An entry with the same name as a default overrides it.

    `invalid` and `suspicious` map rule names to SQL conditions. Each entry in `tests` specifies a `model`, a
    `column`, a `kind` of check and any check-specific fields.
    """

    invalid: Mapping[str, str] = field(default_factory=dict)
    suspicious: Mapping[str, str] = field(default_factory=dict)
    tests: Sequence[Mapping[str, Any]] = ()


def read_settings(spark: SparkSession, path: str) -> Settings:
    """Load settings from a TOML file. Unknown sections raise an error so that typos are not silently ignored."""
    sections = tomllib.loads(Folder(spark, path).read_text("."))
    if unknown_sections := sections.keys() - {
        section.name for section in fields(Settings)
    }:
        raise ValueError(
            f"Unknown sections in {path}: {', '.join(sorted(unknown_sections))}"
        )
    return Settings(**sections)
