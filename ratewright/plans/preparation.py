"""Split processed records into train and test sets, and fit the feature transforms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from ratewright.functions.hashing import random_sort_key
from ratewright.functions.sql import literal
from ratewright.operators.capping import Fence, apply_fences, cap_outliers
from ratewright.operators.encoding import encode_valid_records
from ratewright.operators.frames import project
from ratewright.operators.sampling import Split, exact_split
from ratewright.operators.scaling import Scaler, fit_scaler
from ratewright.plans.training_table import INITIAL, TrainingTable
from ratewright.schema import CAPPED_COLUMNS, FEATURES, ID, TARGET
from ratewright.session import run_concurrently
from ratewright.settings import DEFAULTS, Settings
from ratewright.sources.location import Location
from ratewright.sources.outputs import read_parquet

_PREPARED_SCHEMA = f"{ID} bigint, " + ", ".join(
    f"{name} double" for name in (*FEATURES, TARGET)
)


def split_table(table: TrainingTable, settings: Settings) -> Split:
    """Return a seeded train/test split. If several origins share an ID, the initial record sorts first."""
    sort_key = f"concat({random_sort_key(settings.seed, ID)}, IF(origin = {literal(INITIAL)}, '', origin))"
    return exact_split(table.read(), sort_key, settings.test_share, about=table.rows)


def split_raw_records(
    records: DataFrame,
    settings: Settings,
    capped_columns: Sequence[str] = CAPPED_COLUMNS,
) -> tuple[Split, Mapping[str, Fence]]:
    """Return the split and outlier fences that ingesting and preparing raw records would produce, writing nothing."""
    valid_df = encode_valid_records(records, ID)
    split, capped = run_concurrently(
        records.sparkSession,
        lambda: exact_split(
            valid_df,
            random_sort_key(settings.seed, ID),
            settings.test_share,
            about=records.count(),
        ),
        lambda: cap_outliers(valid_df, capped_columns),
    )
    return replace(split, records=capped.records), capped.fences


@dataclass(frozen=True)
class PreparedDatasets:
    """A directory containing the standardised ``train`` and ``test`` tables and the scaler fitted on ``train``."""

    folder: Location

    @classmethod
    def write(cls, split: Split, folder: Location) -> PreparedDatasets:
        scaler = fit_scaler(split.train)
        train_df, test_df = (
            scaler.transform(project(df, ID, *FEATURES, TARGET))
            for df in (split.train, split.test)
        )
        with folder.staged() as staging_dir:
            run_concurrently(
                folder.spark,
                lambda: train_df.write.parquet((staging_dir / "train").path),
                lambda: test_df.write.parquet((staging_dir / "test").path),
            )
            (staging_dir / "scaler.json").write_json(scaler.to_document())
        return cls(folder)

    @property
    def scaler(self) -> Scaler:
        return Scaler.from_document((self.folder / "scaler.json").read_json())

    def read(self, name: str) -> DataFrame:
        return read_parquet(_PREPARED_SCHEMA, self.folder / name)


@dataclass(frozen=True)
class FeatureTransforms:
    """The feature transforms fitted during training: the outlier fences and the scaler."""

    fences: Mapping[str, Fence]
    scaler: Scaler

    @classmethod
    def fit(
        cls, records: DataFrame, settings: Settings = DEFAULTS
    ) -> FeatureTransforms:
        split, fences = split_raw_records(records, settings, ["bmi"])
        return cls(fences, fit_scaler(split.train))

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> FeatureTransforms:
        fences = {
            column: Fence(*bounds) for column, bounds in document["fences"].items()
        }
        return cls(fences, Scaler.from_document(document))

    def to_document(self) -> dict[str, Any]:
        return {"fences": self.fences, **self.scaler.to_document()}

    def apply(self, features_df: DataFrame) -> DataFrame:
        """Cap and standardise the features of new records. ``bmi_capped`` flags rows whose BMI was capped."""
        is_capped_expr = self.fences["bmi"].excludes("bmi") if self.fences else "FALSE"
        return self.scaler.transform(
            apply_fences(
                project(features_df, "*", bmi_capped=is_capped_expr), self.fences
            )
        )
