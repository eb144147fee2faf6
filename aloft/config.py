"""Constants of the delay study, exposed as overridable defaults."""

from __future__ import annotations

import datetime as _dt

# The five hub airports whose departures the study models.
HUB_AIRPORTS: tuple[str, ...] = ("ORD", "JFK", "ATL", "DFW", "LAX")

# Listed holidays used for the "days from nearest holiday" feature, in
# calendar order.  The list stops at 2008, so late-December 2008 dates
# measure back to Christmas 2008.
HOLIDAYS: tuple[str, ...] = (
    "2007-01-01", "2007-01-15", "2007-02-19", "2007-05-28", "2007-06-07", "2007-07-04",
    "2007-09-03", "2007-10-08", "2007-11-11", "2007-11-22", "2007-12-25",
    "2008-01-01", "2008-01-21", "2008-02-18", "2008-05-22", "2008-05-26", "2008-07-04",
    "2008-09-01", "2008-10-13", "2008-11-11", "2008-11-27", "2008-12-25",
)

# Upper bound of the holiday distance (also the value when no holiday is nearer).
HOLIDAY_DISTANCE_CAP = 3000

# A departure this many minutes late or more is labeled late (1.0).
DELAY_THRESHOLD_MINUTES = 15.0

# Training and test periods.
TRAIN_YEAR = 2007
TEST_YEAR = 2008

# Feature order of the two feature sets.
FLIGHT_FEATURES: tuple[str, ...] = (
    "month", "day_of_month", "day_of_week", "dep_hour", "distance", "days_from_holiday",
)
WEATHER_FEATURES: tuple[str, ...] = ("awnd", "prcp", "snow", "tmax", "tmin")
FLIGHT_WEATHER_FEATURES: tuple[str, ...] = FLIGHT_FEATURES + WEATHER_FEATURES

FEATURE_SETS: dict[str, tuple[str, ...]] = {
    "flight": FLIGHT_FEATURES,
    "flight_weather": FLIGHT_WEATHER_FEATURES,
}


def holiday_dates(holidays: tuple[str, ...] = HOLIDAYS) -> list[_dt.date]:
    return [_dt.date.fromisoformat(h) for h in holidays]
