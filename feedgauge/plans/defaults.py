"""Default dates and experiment groups for jobs. The CLI passes the current date to scheduled jobs."""

from datetime import date, datetime

from feedgauge.functions.calendar import DateRange

RUN_DATE = date(2024, 8, 14)
RUN_TIME = datetime(2024, 8, 14, 23, 0)
FIRST_LOAD_UNTIL = datetime(2024, 8, 1)

LOOKBACK_DAYS = 30
COHORT_WEEK = DateRange(date(2024, 7, 29), date(2024, 8, 4))

AA_DATES = DateRange(date(2024, 6, 21), date(2024, 6, 27))
AA_GROUPS = (2, 3)
AB_DATES = DateRange(date(2024, 6, 28), date(2024, 7, 4))
AB_GROUPS = (2, 1)
LINEARIZED_PAIRS = ((3, 0), (2, 1))

BASELINE_DATES = DateRange(date(2024, 6, 21), date(2024, 7, 11))
CAMPAIGN_DATES = DateRange(date(2024, 7, 12), date(2024, 7, 18))
FOLLOWUP_DATES = DateRange(date(2024, 7, 19), date(2024, 8, 1))

LOAD_DATES = DateRange(date(2024, 6, 1), date(2024, 8, 10))
HOLDOUT_START = date(2024, 7, 30)
