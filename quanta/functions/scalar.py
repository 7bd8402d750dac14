"""Scalar Column functions: value mapping, cyclical encoding, risk scoring."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_values(col: Column, mapping: Mapping[str, str]) -> Column:
    """Replace listed values, all at once from the original value.

    A chain a->b, b->c sends a to b only.  Unlisted values and nulls pass
    through.  The mapping is a literal map, so it stays inside codegen.
    """
    pairs = [(k, v) for k, v in mapping.items() if v is not None]
    if not pairs:
        return col
    lookup = F.create_map(*[F.lit(x) for kv in pairs for x in kv])
    return F.coalesce(F.try_element_at(lookup, col), col)


def cyclical_encode(col: Column, period: float, unknown: tuple = ()) -> Column:
    """cos(2 pi x / period); listed unknown codes and nulls give null."""
    value = F.cos(col.cast("double") * F.lit(2 * math.pi / period))
    if unknown:
        return F.when(col.isin(*unknown), F.lit(None).cast("double")).otherwise(value)
    return value


def risk_score(frequency: Column, severity: Column, max_severity: float, weight: float = 0.5) -> Column:
    """w * frequency + (1 - w) * severity / max, clamped to [0, 1]; null in, null out."""
    raw = F.lit(weight) * frequency + F.lit(1 - weight) * severity / F.lit(float(max_severity))
    clamped = F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))
    return F.when(frequency.isNull() | severity.isNull(), F.lit(None).cast("double")).otherwise(clamped)


def risk_category(score: Column) -> Column:
    """Unknown for null; Low below 0.5; Medium below 0.7; else High."""
    return (F.when(score.isNull(), F.lit("Unknown"))
             .when(score < 0.5, F.lit("Low Risk"))
             .when(score < 0.7, F.lit("Medium Risk"))
             .otherwise(F.lit("High Risk")))


def dynamic_price(cars: Column, capacity: float = 500.0, base: float = 2.0, slope: float = 20.0):
    """(occupancy rate, price): rate = min(100, cars / capacity * 100); price = base + rate / 100 * slope."""
    rate = F.least(F.lit(100.0), cars.cast("double") / F.lit(float(capacity)) * F.lit(100.0))
    return rate, F.lit(base) + rate / F.lit(100.0) * F.lit(slope)
