"""Column expressions shared by the jobs: calendar, exact rounding, keys and codes.

Everything here returns a Spark ``Column`` built from built-in functions, so the
expressions stay inside whole-stage code generation.
"""

from ledgerstar.functions.calendar import (
    CALENDAR_ANCHOR,
    LAST_STEP,
    calendar_date_of_step,
    date_key_of_step,
    day_key_of_date_key,
    day_key_of_step,
    step_start,
)
from ledgerstar.functions.numeric import div_half_up, pct_half_up, pct_or_null
from ledgerstar.functions.keys import account_version_key
from ledgerstar.functions.text import clean_code

__all__ = [
    "CALENDAR_ANCHOR",
    "LAST_STEP",
    "account_version_key",
    "calendar_date_of_step",
    "clean_code",
    "date_key_of_step",
    "day_key_of_date_key",
    "day_key_of_step",
    "div_half_up",
    "pct_half_up",
    "pct_or_null",
    "step_start",
]
