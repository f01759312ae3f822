"""Default reporting dates and run times for the named queries."""

from datetime import UTC, date, datetime, timedelta

# As-of date for report lookback windows.
REPORT_DATE = date(2025, 10, 31)

# Run times for the replay review, the weekly jobs and the daily signal job.
REPLAY_REVIEW_AT = datetime(2025, 11, 10, 0, tzinfo=UTC)
WEEKLY_RUN_AT = datetime(2025, 11, 10, 3, tzinfo=UTC)
DAILY_RUN_AT = datetime(2025, 11, 10, 7, tzinfo=UTC)

# Tables are loaded in two runs: a backfill of rows received before this cutoff, then an incremental load.
BACKFILL_END = datetime(2025, 10, 1, tzinfo=UTC)

# Training cutoff date (inclusive) for each model.
DIRECTION_TRAIN_END = date(2025, 4, 30)
DEMAND_TRAIN_END = date(2025, 8, 8)
OUTAGE_TRAIN_END = date(2025, 9, 8)

# Return profiles cover the quarter ending on the report date.
PROFILE_SPAN = timedelta(weeks=13)
