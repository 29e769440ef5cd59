"""The default reporting period. Named reports use these values unless the caller overrides them.

Only ``now`` and ``today`` parameters default to the current time; see :mod:`tallyboard.anchored`.
"""

# The reporting date range, inclusive.
DEFAULT_FIRST_DAY = "2023-09-14"
DEFAULT_LAST_DAY = "2023-10-23"

# The report date for that range, and the anchor timestamp for hourly reports.
DEFAULT_REPORT_DAY = "2023-10-24"
DEFAULT_ANCHOR = "2023-10-24T14:35:36.784"

# Models are trained on items created before this date and score the rest.
SCORE_FROM = "2023-10-01"

# The first day of the two-week activity forecast.
FORECAST_FROM = "2023-10-10"
