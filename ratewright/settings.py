"""Job configuration: active model family, hyperparameters, train/test split and alert thresholds."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from ratewright import __version__

# Default hyperparameters for each model family.
DEFAULT_HYPERPARAMETERS: dict[str, dict[str, float]] = {
    "linear_regression": {},
    "ridge": {"alpha": 1.0},
    "lasso": {"alpha": 1.0},
    "random_forest": {
        "n_estimators": 100,
        "max_depth": 5,
        "random_state": 42,
        "max_bins": 256,
    },
    "boosted_trees": {
        "n_estimators": 300,
        "learning_rate": 0.05,
        "max_depth": 6,
        "random_state": 42,
        "subsample": 0.8,
        "colsample_bytree": 0.8,
        "min_child_weight": 3,
        "max_bins": 256,
        "rate_per_step": 1.0,
    },
}
FAMILIES = tuple(DEFAULT_HYPERPARAMETERS)


@dataclass(frozen=True)
class Settings:
    """Configuration shared by all jobs. ``hyperparameters`` overrides the defaults per model family."""

    model_name: str = "charge_model"
    family: str = "lasso"
    hyperparameters: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    test_share: float = 0.2
    seed: int = 42
    folds: int = 5
    psi_threshold: float = 0.2
    degradation_limit_pct: float = 10.0
    latency_limit_ms: float = 200.0
    cycle_days: int = 7
    code_version: str = __version__

    def __post_init__(self) -> None:
        for family in (self.family, *self.hyperparameters):
            if family not in FAMILIES:
                raise ValueError(
                    f"unknown model family {family!r}; choose from {', '.join(FAMILIES)}"
                )
            unknown = set(self.hyperparameters.get(family, ())) - set(
                DEFAULT_HYPERPARAMETERS[family]
            )
            if unknown:
                raise ValueError(
                    f"{family} has no hyperparameter {', '.join(sorted(unknown))}"
                )
        if not 0 < self.test_share < 1:
            raise ValueError("test_share must lie between 0 and 1")

    @property
    def parameters(self) -> dict[str, float]:
        """The hyperparameters of the active family."""
        return {
            **DEFAULT_HYPERPARAMETERS[self.family],
            **self.hyperparameters.get(self.family, {}),
        }

    def for_family(self, family: str, **overrides: float) -> Settings:
        """Return a copy with ``family`` as the active family and any hyperparameter overrides applied."""
        merged_overrides = {**self.hyperparameters.get(family, {}), **overrides}
        return replace(
            self,
            family=family,
            hyperparameters={**self.hyperparameters, family: merged_overrides},
        )

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        return cls(**tomllib.loads(text))


DEFAULTS = Settings()
