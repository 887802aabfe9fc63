"""Study constants shared across jobs.

Each job takes its reporting time as an argument so that reruns and backfills are reproducible.
The dates here are the defaults for the predefined queries.
"""

from datetime import date, datetime, time, timedelta

FIELD_WORK_START = date(2023, 8, 14)
REPORTING_TIME = datetime(2023, 11, 30, 21, 0)

# Models are trained on visits before this date and score the remaining visits.
TRAINING_CUTOFF = date(2023, 11, 1)

# Timestamps are in UTC; the local day at the study sites ends at 21:00 UTC.
SITE_UTC_OFFSET = timedelta(hours=3)
END_OF_DAY = time(21, 0)

# Forms are pulled twice a day, so anything older than this has missed a pull.
PULL_INTERVAL = timedelta(hours=12)

VISITS = ("V1", "V2", "V3", "V4", "V5", "V6", "V7")

# Placeholder IDs that field workers enter when the household or participant is unknown.
PLACEHOLDER_HHID = "00000000"
PLACEHOLDER_EXTID = "00000000-00"
