"""Common interface for log directories, backed by either live folders or archived tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from logtimeline.functions.file_names import LOG_PATTERN


@dataclass(frozen=True)
class LogSource:
    """Monitored directories, their entries, and a reader for the files that a job selects.

    Attributes:
        dirs: `dir_id`, `host_name`, `dir_path`, `topic`, `host_zone` and `month_lang`.
        entries: `file_id`, `dir_id`, `file_name`, `is_regular` and `modified_at`.
        read_lines: takes rows of `entries` and returns `file_id`, `line_no` and `line_text` for
            those files. The result may include other files too.
        pattern: the glob pattern for log file names.
        is_live: whether the entries are live files, which may grow or be renamed.
    """

    dirs: DataFrame
    entries: DataFrame
    read_lines: Callable[[DataFrame], DataFrame]
    pattern: str = LOG_PATTERN
    is_live: bool = False
