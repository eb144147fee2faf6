"""The delay label."""

from __future__ import annotations

from pyspark.sql import Column

from aloft.config import DELAY_THRESHOLD_MINUTES


def is_late(dep_delay: Column, threshold: float = DELAY_THRESHOLD_MINUTES) -> Column:
    """True when the departure left ``threshold`` minutes late or more (exactly 15 is late)."""
    return dep_delay >= threshold


def delay_label(dep_delay: Column, threshold: float = DELAY_THRESHOLD_MINUTES) -> Column:
    """1.0 for late departures, 0.0 otherwise; a null delay stays null."""
    return is_late(dep_delay, threshold).cast("double")
