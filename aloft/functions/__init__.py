"""Column expressions: all built-in Spark functions, so they stay in whole-stage codegen."""

from aloft.functions.parsing import (
    INT_TEXT, DECIMAL_TEXT, SHORT_DATE_TEXT, parse_int, parse_double, parse_short_date, calendar_date,
)
from aloft.functions.calendar import hour_of, date_key, days_from_holiday
from aloft.functions.labels import delay_label, is_late
from aloft.functions.text import decimal_text, fixed2

__all__ = [
    "INT_TEXT", "DECIMAL_TEXT", "SHORT_DATE_TEXT", "parse_int", "parse_double", "parse_short_date",
    "calendar_date", "hour_of", "date_key", "days_from_holiday", "delay_label", "is_late",
    "decimal_text", "fixed2",
]
