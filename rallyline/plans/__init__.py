"""Named queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is read-only and holds the tables of ``rallyline.schemas`` as ``<name>.parquet``. A
query that writes tables or runs a stream does so in a new workspace under ``spark.checkpoint.dir``
and returns the output read back from there.

Each module has a companion ``<module>_sql`` with reference implementations in plain DuckDB SQL,
which are not written to scale. The tests compare the two.
"""

from datetime import UTC, datetime

# Default reference time for time-dependent queries; callers can override it.
AS_OF = datetime(2025, 6, 30, 12, tzinfo=UTC)

# Train/holdout split: models train on data before this timestamp and score the data after it.
HOLDOUT_START = datetime(2025, 6, 1, tzinfo=UTC)
