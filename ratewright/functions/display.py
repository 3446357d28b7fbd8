"""Labels and number formatting for displaying predictions."""

from __future__ import annotations

from collections.abc import Mapping

from ratewright.functions.numbers import is_present, nearest_whole
from ratewright.functions.sql import case_when, literal

# Band labels mapped to their exclusive upper bounds, followed by feature display names.
RISK_TIERS = {"Low Risk": 8000.0, "Medium Risk": 20000.0, "High Risk": float("inf")}
BMI_BANDS = {
    "Underweight": 18.5,
    "Normal": 25.0,
    "Overweight": 30.0,
    "Obese": float("inf"),
}
FEATURE_LABELS = {
    "age": "Age",
    "sex": "Sex",
    "bmi": "BMI",
    "children": "Children",
    "smoker": "Smoker",
    "region_northwest": "Region NW",
    "region_southeast": "Region SE",
    "region_southwest": "Region SW",
}


def _assign_band(
    value: str, bands: Mapping[str, float], missing_label: str | None
) -> str:
    cases = [
        (f"{value} < {literal(upper_bound)}", literal(label))
        for label, upper_bound in bands.items()
    ]
    return case_when([(f"NOT {is_present(value)}", literal(missing_label)), *cases])


def risk_tier(charge: str) -> str:
    return _assign_band(charge, RISK_TIERS, None)


def bmi_band(bmi: str) -> str:
    return _assign_band(bmi, BMI_BANDS, "Unknown")


def dollar_text(amount: str) -> str:
    """Format as whole dollars with thousands separators, rounding half away from zero: '$12,345' or '-$1,200'."""
    return (
        f"concat(IF({amount} < 0, '-$', '$'), format_number(round(abs({amount})), 0))"
    )


def format_signed_dollars(amount: str) -> str:
    """Format as signed whole dollars, rounding half towards +inf: '+$12,345' or '-$1,200'. Zero is always '+$0'."""
    dollars = nearest_whole(amount)
    return f"concat(IF({dollars} < 0, '-$', '+$'), format_number(abs({dollars}), 0))"


def format_thousands(amount: str) -> str:
    """Format as '$13k', '$-2k' or '$0k', rounding half towards +inf first to dollars and then to thousands."""
    thousands = nearest_whole(f"({nearest_whole(amount)} / 1000)")
    return f"concat(IF({thousands} < 0, '$-', '$'), format_number(abs({thousands}), '0'), 'k')"


def feature_label(feature: str) -> str:
    """Return a feature's display name. Unknown names pass through unchanged."""
    cases = (
        (f"{feature} = {literal(name)}", literal(label))
        for name, label in FEATURE_LABELS.items()
    )
    return case_when(cases, otherwise=feature)
