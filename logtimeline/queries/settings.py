"""Default reference time and replay settings for the queries."""

from datetime import UTC, datetime

# Snapshot time of the archive, used as the default "now" by queries with a lookback window.
ARCHIVE_TIME = datetime(2024, 11, 5, 12, 15, tzinfo=UTC)

# Number of micro-batches used to replay the archive through a streaming job.
REPLAY_WAVES = 2
