"""Incrementally update a linear model from a stream of labelled records, matching the result of a full refit."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ratewright.models.linear import fit_linear
from ratewright.models.moments import Moments, aggregate_moments
from ratewright.operators.encoding import encode_valid_records
from ratewright.settings import Settings
from ratewright.sources.location import Location
from ratewright.sources.outputs import AppendTable, format_sequence_number
from ratewright.streaming.job import StreamJob


def _update_moments(document: dict | None, records: DataFrame) -> dict | None:
    """Merge the moments of ``records`` into the serialized moments. None means that no records have been seen."""
    row = aggregate_moments(records).first()
    if not row.records:
        return document
    batch_moments = Moments.from_aggregates(row)
    return (
        Moments.from_document(document) + batch_moments if document else batch_moments
    ).to_document()


class LinearRefit(StreamJob):
    """Publishes the configured linear model's terms after each micro-batch. Its only state is one set of moments."""

    def __init__(
        self,
        records: DataFrame,
        folder: Location,
        initial: Callable[[], DataFrame],
        settings: Settings,
    ) -> None:
        super().__init__(encode_valid_records(records), folder)
        self.settings = settings
        self._initial = self.fixed_at_first_start(
            "initial_moments", lambda: _update_moments(None, initial())
        )
        schema = "term string, coefficient double, center double, scale double, records bigint"
        self._models = AppendTable(folder / "models", schema)

    def _state(self, batch_id: int) -> Location:
        return self.folder / "moments" / f"{format_sequence_number(batch_id)}.json"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        state_file = self._state(batch_id)
        if not state_file.exists():
            state_file.publish_json(
                _update_moments(
                    (
                        self._state(batch_id - 1).read_json()
                        if batch_id
                        else self._initial
                    ),
                    batch,
                )
            )
        if document := state_file.read_json():
            moments = Moments.from_document(document)
            terms = fit_linear(
                moments, self.settings.family, self.settings.parameters
            ).terms()
            self._models.append_rows(
                ({**term, "records": int(moments.count)} for term in terms), batch_id
            )

    def result(self) -> DataFrame:
        return self._models.last_part()
