"""Default dates for job parameters. All timestamps are timezone-naive local times."""

from datetime import datetime, timedelta

# The as-of time of a run. Always passed as an argument so that runs are reproducible.
CURRENT_TIME = datetime(2023, 10, 12, 10, 20)

# Lookback window for re-reading payments in a refresh; also the allowed lateness of a payment.
REFRESH_WINDOW = timedelta(days=3)

# Date range extracted from the lake for training (end exclusive).
LAKE_START = datetime(2020, 1, 1)
LAKE_END = datetime(2023, 9, 1)

# High-water mark of the last run that extended the monthly archive.
LAST_ARCHIVED = datetime(2023, 3, 15)

# Training cutoff (inclusive). Later buckets are held out.
TRAIN_UNTIL = datetime(2023, 3, 1)

# Start of the band history backfilled from the operational database.
BACKFILL_START = datetime(2023, 8, 31)

# As-of time of the last completed scoring run.
LAST_RUN = datetime(2023, 10, 11, 6, 10)

# First day whose payments arrive as a separate daily load.
FIRST_DAILY_LOAD = datetime(2023, 10, 9)

# Date range covered by both the lake and the operational database (end exclusive).
OVERLAP_START = datetime(2023, 8, 28)
OVERLAP_END = datetime(2023, 9, 10)

# When operators began to log incidents.
INCIDENT_LOG_START = datetime(2023, 8, 28)
