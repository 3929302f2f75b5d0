"""Deployment settings, read from Spark properties prefixed with ``spark.tickweave.``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

PREFIX = "spark.tickweave."


class MissingSettingsError(ValueError):
    """Raised when a job is started without its required settings."""


def session_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's ``spark.tickweave.*`` properties with the prefix removed."""
    return get_section(spark.conf.getAll, PREFIX)


def get_section(settings: Mapping[str, str], prefix: str) -> dict[str, str]:
    """Return the settings whose names start with ``prefix``, with the prefix removed."""
    return {
        name.removeprefix(prefix): value
        for name, value in settings.items()
        if name.startswith(prefix)
    }


def require_settings(settings: Mapping[str, str], *names: str) -> None:
    """Raise ``MissingSettingsError`` if any of ``names`` is missing or empty, listing all such settings."""
    missing = [PREFIX + name for name in names if not settings.get(name)]
    if missing:
        raise MissingSettingsError(f"missing settings: {', '.join(missing)}")


def int_setting(spark: SparkSession, name: str, default: int) -> int:
    """Return an integer setting from the session, or ``default`` if it is unset."""
    return int(spark.conf.get(PREFIX + name, str(default)))
