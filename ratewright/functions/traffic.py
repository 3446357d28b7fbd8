"""SQL expressions for classifying logged prediction requests and validating feedback posts."""

from ratewright.functions.json_values import is_object
from ratewright.functions.numbers import is_present
from ratewright.functions.sql import all_of
from ratewright.schema import ANSWERED, FAILED, PREDICTION, REJECTED

IS_SUCCESS = f"(http_status = {ANSWERED})"
IS_REJECTED = f"(http_status = {REJECTED})"
IS_ERROR = f"(http_status >= {FAILED})"
HAS_PREDICTION = all_of([IS_SUCCESS, is_present(PREDICTION)])
HAS_LATENCY = all_of([IS_SUCCESS, is_present("latency_ms")])

SERVED_VERSION = "coalesce(model_version, 'unknown')"

IS_VALID_FEEDBACK = all_of(
    [
        "prediction_id IS NOT NULL",
        *(
            f"{is_present(column)} AND {column} >= 0"
            for column in ("actual_charge", PREDICTION)
        ),
        is_object("input_features"),
    ]
)
