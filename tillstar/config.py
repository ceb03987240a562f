"""Deployment configuration loaded from a TOML file. See the README for an example."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tillstar.jobs.daily import Sources
from tillstar.periods import REPORTING_YEAR, Period
from tillstar.sources.database import DatabaseTable
from tillstar.sources.extracts import Extract
from tillstar.sources.schemas import SOURCE_SCHEMAS
from tillstar.storage.lakehouse import Lakehouse


@dataclass(frozen=True)
class Installation:
    """Configuration for one deployment: storage root, data sources and reporting period.

    With `strict`, an unparseable price or sale timestamp fails the silver job.
    """

    root: str
    sources: Sources
    name: str = "retail"
    calendar: Period = REPORTING_YEAR
    strict: bool = False

    @classmethod
    def from_toml(cls, text: str) -> "Installation":
        """Parse a TOML configuration. Raise ValueError for missing or unknown settings."""
        try:
            settings = tomllib.loads(text)
            if "calendar" in settings:
                settings["calendar"] = Period(**settings["calendar"])
            return cls(
                **{**settings, "sources": _build_sources(**settings.get("sources", {}))}
            )
        except TypeError as error:
            raise ValueError(
                f"The settings are incomplete or misspelled: {error}"
            ) from error

    def lakehouse(self, spark: SparkSession) -> Lakehouse:
        """Return the configured lakehouse, creating it on first use."""
        return Lakehouse.create(spark, self.root, self.name)


def _build_sources(
    feeds: Mapping, lookups: Mapping | None = None, **folders: str
) -> Sources:
    return Sources(
        feeds={name: _build_source(name, settings) for name, settings in feeds.items()},
        lookups={
            name: _build_source(name, settings)
            for name, settings in (lookups or {}).items()
        },
        **folders,
    )


def _build_source(name: str, settings: Mapping[str, Any]) -> Extract | DatabaseTable:
    if name not in SOURCE_SCHEMAS:
        raise ValueError(f"There is no feed or lookup table called {name!r}")
    if "url" in settings:
        return _build_database_table(**settings)
    return Extract(columns=SOURCE_SCHEMAS[name], **settings)


def _build_database_table(
    password_variable: str | None = None, **settings: Any
) -> DatabaseTable:
    """Build a database source. The password comes from the environment to keep it out of the config."""
    if password_variable:
        if password_variable not in os.environ:
            raise ValueError(f"The environment variable {password_variable} is not set")
        credentials = {"password": os.environ[password_variable]}
        settings["options"] = {**settings.get("options", {}), **credentials}
    return DatabaseTable(**settings)
