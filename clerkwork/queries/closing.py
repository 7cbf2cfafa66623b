"""Dates and settings for the closing period used by the predefined queries.

To run for another date, call the jobs in ``clerkwork.plans`` with your own values.
"""

from datetime import date, datetime, timedelta

from clerkwork.operators.addresses.eligibility import MoveRules
from clerkwork.operators.ingest.lookback import Lookback

RUN_TS = datetime(2024, 3, 15, 6, 0)
LAST_FULL_DAY = RUN_TS.date() - timedelta(days=1)
LOOKBACK = Lookback(RUN_TS.date())
PULL_DATES = (date(2024, 3, 8), date(2024, 3, 15), date(2024, 4, 5))

# Exclude member 22218, which the postal service is known to match incorrectly.
MOVE_RULES = MoveRules(export_date=date(2024, 1, 15), excluded_ids=["22218"])

QUOTES_AS_OF = date(2024, 3, 10)
QUOTE_PERIOD = (date(2024, 2, 1), date(2024, 2, 29))

# Queries that run in two batches put records before these cutoffs in the first batch.
PREVIOUS_CLOSING = datetime(2024, 2, 1)
PREVIOUS_RUN_TS = datetime(2024, 2, 1, 6, 0)
SECOND_EXPORT_DATE = date(2024, 2, 15)
PREVIOUS_QUOTE_LOAD = datetime(2024, 3, 8, 13, 0)
