"""Feature standardisation."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from ratewright.functions.sql import array, literal
from ratewright.operators.frames import aggregate, replace_columns
from ratewright.schema import FEATURES


class Scaler(NamedTuple):
    """Standardises each feature as ``(value - center) / scale``. Defaults to the identity transform."""

    centers: tuple[float, ...] = (0.0,) * len(FEATURES)
    scales: tuple[float, ...] = (1.0,) * len(FEATURES)

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Scaler:
        return cls(tuple(document["centers"]), tuple(document["scales"]))

    def to_document(self) -> dict[str, Any]:
        return {"features": FEATURES, "centers": self.centers, "scales": self.scales}

    def transform(self, records: DataFrame) -> DataFrame:
        scaled_exprs = {
            feature: f"({feature} - {literal(center)}) / {literal(scale)}"
            for feature, center, scale in zip(
                FEATURES, self.centers, self.scales, strict=True
            )
        }
        return replace_columns(records, scaled_exprs)


def fit_scaler(records: DataFrame) -> Scaler:
    """Fit a scaler using each feature's mean and population standard deviation.

    A constant feature is centered on its value and has a scale of 1.
    """
    center_exprs = (
        f"IF(min({name}) < max({name}), avg({name}), coalesce(min({name}), 0D))"
        for name in FEATURES
    )
    scale_exprs = (
        f"IF(min({name}) < max({name}), stddev_pop({name}), 1D)" for name in FEATURES
    )
    return Scaler(
        *map(
            tuple,
            aggregate(
                records, centers=array(center_exprs), scales=array(scale_exprs)
            ).first(),
        )
    )
