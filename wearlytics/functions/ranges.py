"""Plausible-range rules for stored signal values."""

from __future__ import annotations

from pyspark.sql import Column

from wearlytics.settings import RANGES


def out_of_range(value: Column, low: float, high: float) -> Column:
    """True strictly outside [low, high]; null values are never outliers."""
    return (value < low) | (value > high)


def field_range(field: str) -> tuple[float, float]:
    """(low, high) of a signal field."""
    for rules in RANGES.values():
        for name, low, high in rules:
            if name == field:
                return low, high
    raise KeyError(field)
