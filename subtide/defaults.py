"""Default parameters for queries and jobs.

Transforms never read the system clock. Each takes its reporting date as an argument so that reports are reproducible.
"""

from datetime import date

# Default reporting period: from the start of the accounting records to the end of the most recently closed
# financial year.
DEFAULT_START_DATE = date(2023, 1, 1)
DEFAULT_END_DATE = date(2024, 12, 31)

# Inclusive training cutoff. The final quarter is held out for testing.
TRAINING_END_DATE = date(2024, 9, 30)

# Lookback window for the first run of an incremental job, when it has no bookmark yet.
LOOKBACK_DAYS = 7

# Days of history in the customer-by-day BI table.
DAYS_BACK = 90
