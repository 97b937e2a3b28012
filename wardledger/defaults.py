"""Default reporting period for the named queries.

The jobs themselves take every date as an argument.
"""

from datetime import UTC, date, datetime

PERIOD_START = date(2025, 6, 1)
REPORT_DATE = date(2025, 8, 15)

# Queries that replay an incremental job load the data landed by this cutoff first, then the rest.
FIRST_LOAD_AT = datetime(2025, 8, 10, 12, tzinfo=UTC)

# An accreditation is expiring if it ends within this many days.
WINDOW_DAYS = 180
