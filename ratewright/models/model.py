"""A fitted model of any family, represented in its storage format."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Any

import numpy as np
import pyarrow as pa

from ratewright.operators.scaling import Scaler
from ratewright.schema import FEATURES

NODE_TYPE = pa.struct(
    {
        "tree_no": pa.int32(),
        "node_no": pa.int32(),
        "feature_no": pa.int32(),
        "threshold": pa.float64(),
        "left_no": pa.int32(),
        "right_no": pa.int32(),
        "leaf_value": pa.float64(),
        "cover": pa.float64(),
    }
)
# Models are shipped to every executor, where this many nodes take about 100 MB.
NODE_LIMIT = 1_000_000


@dataclass(frozen=True, eq=False)
class Model:
    """A model that scores standardised features z as ``intercept + weights @ z`` plus one leaf value per tree.

    The scaler is stored with the model, so scoring always uses the same feature scaling as training.
    """

    family: str
    scaler: Scaler
    intercept: float
    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    nodes: pa.StructArray = field(
        default_factory=lambda: pa.array([], NODE_TYPE), repr=False
    )

    def __post_init__(self) -> None:
        if len(self.nodes) > NODE_LIMIT:
            raise ValueError(
                f"a model may have {NODE_LIMIT} tree nodes, and this one has {len(self.nodes)}"
            )

    @property
    def has_trees(self) -> bool:
        return len(self.nodes) > 0

    @property
    def slopes(self) -> np.ndarray:
        """The coefficients in the units of the unscaled features."""
        return np.divide(self.weights, self.scaler.scales)

    def with_scaler(self, scaler: Scaler) -> Model:
        return replace(self, scaler=scaler)

    def terms(self) -> list[dict[str, Any]]:
        """Return the intercept, followed by each feature's coefficient, center and scale."""
        features = zip(FEATURES, self.weights, *self.scaler, strict=True)
        names = ("term", "coefficient", "center", "scale")
        return [
            {"term": "intercept", "coefficient": self.intercept},
            *(dict(zip(names, term)) for term in features),
        ]

    def to_row(self) -> dict[str, Any]:
        linear_fields = {
            "intercept": self.intercept,
            **self.scaler.to_document(),
            "weights": self.weights,
        }
        return {
            "model_family": self.family,
            **linear_fields,
            "nodes": self.nodes.to_pylist(),
        }

    @classmethod
    def from_row(cls, table: pa.Table) -> Model:
        """Load the model from the first row of ``table``, a slice of the ``stored_models`` table."""
        row = table.drop_columns("nodes").to_pylist()[0]
        scaler = Scaler.from_document(row)
        return cls(
            row["model_family"],
            scaler,
            row["intercept"],
            tuple(row["weights"]),
            table["nodes"][0].values,
        )
