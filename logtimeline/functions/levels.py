"""Log level extraction and filtering for application log lines."""

import re
import tomllib
from dataclasses import dataclass
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtimeline.functions.messages import payload_text
from logtimeline.functions.text import token_at

# Log levels that indicate a failed request.
FAILURE_LEVELS = ("ERROR", "CRITICAL")

# Matches an opening bracket before, or a closing bracket after, a letter, digit or underscore.
LEVEL_BRACKETS_PATTERN = r"\[(?=[\p{L}\p{N}_])|(?<=[\p{L}\p{N}_])\]"


def extract_level(
    line: Column, cleanup_pattern: str | None, position: int | None = 2
) -> Column:
    """Return the token at zero-based `position` with `cleanup_pattern` removed; null if absent."""
    if position is None or position < 0:
        return F.lit(None).cast("string")
    token = token_at(line, position)
    return F.regexp_replace(token, cleanup_pattern, "") if cleanup_pattern else token


def is_failure(level: Column) -> Column:
    """Return whether a log level indicates a failure (case-sensitive)."""
    return level.isin(*FAILURE_LEVELS)


def classify_outcome(
    level: Column, failure_label: str = "failed", success_label: str = "served"
) -> Column:
    """Map a log level to a failure or success label."""
    return F.when(is_failure(level), failure_label).otherwise(success_label)


@dataclass(frozen=True)
class LevelRule:
    """Log levels to filter on and the level's token position. Empty `levels` disables filtering.

    `accepts` uses `levels` as an allowlist for the extracted level. `spares` uses it as a denylist
    matched anywhere in the line, which is how the chart selects failures by default.
    """

    levels: tuple[str, ...] = ()
    position: int | None = None
    clean_up: str | None = None

    @classmethod
    def from_toml(cls, path: str | Path) -> "LevelRule":
        """Load a TOML file's `[log_level]` section. Return an empty rule if the file is missing."""
        config_path = Path(path)
        settings = (
            tomllib.loads(config_path.read_text("utf-8"))
            if config_path.exists()
            else {}
        )
        section = settings.get("log_level", {})
        levels = tuple(section.get("accept", ()))
        return cls(levels, section.get("position"), section.get("clean_up_pattern"))

    def level(self, payload: Column) -> Column:
        """Extract the log level from a message payload."""
        return extract_level(payload_text(payload), self.clean_up, self.position)

    def accepts(self, payload: Column) -> Column:
        """Return whether the payload's log level is in `levels`. Never null."""
        if not self.levels:
            return F.lit(True)
        return F.coalesce(self.level(payload).isin(*self.levels), F.lit(False))

    def spares(self, payload: Column) -> Column:
        """Return whether the payload is non-null and matches no regex in `levels`. Never null."""
        if not self.levels:
            return F.lit(True)
        matches_any = reduce(
            or_, (_payload_matches(payload, pattern) for pattern in self.levels)
        )
        return payload.isNotNull() & ~matches_any


DEFAULT_RULE = LevelRule(
    ("DEBUG", "INFO", "WARNING"), position=2, clean_up=LEVEL_BRACKETS_PATTERN
)


def _payload_matches(payload: Column, pattern: str) -> Column:
    # For a literal word, a byte search is several times faster than decoding and regex matching.
    if re.fullmatch(r"\w+", pattern, re.ASCII):
        return payload.cast("string").contains(pattern)
    return payload_text(payload).rlike(pattern)
