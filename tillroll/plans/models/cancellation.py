"""Booking cancellation risk model, using only features that are known regardless of the outcome."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillroll.plans.models.training import fit_classifier, with_probability

# Lead time and party size matter by order of magnitude, so they are log2-scaled and binned in fractional steps.
_NUMERIC_FEATURES = {
    "lead_doublings": "round(4 * log2(1 + greatest(lead_time_days, 0))) / 4",
    "party_doublings": "round(2 * log2(greatest(party_size, 1))) / 2",
    "is_same_day": "int(lead_time_days <=> 0)",
    "lacks_lead_time": "int(lead_time_days IS NULL)",
    "lacks_party_size": "int(party_size IS NULL)",
}
_CATEGORICAL_FEATURES = ("platform", "venue_key")

# Regularize so that a venue needs a few hundred bookings before its own history outweighs the global pattern.
_L2_PENALTY = 12.0


def _with_features(bookings: DataFrame) -> DataFrame:
    return bookings.withColumns(
        {name: expr(feature) for name, feature in _NUMERIC_FEATURES.items()}
    )


def train(bookings: DataFrame) -> PipelineModel:
    """Fit the model on bookings whose ``is_cancelled`` is known."""
    labelled = _with_features(bookings).withColumn(
        "label", col("is_cancelled").cast("int")
    )
    return fit_classifier(
        labelled, list(_NUMERIC_FEATURES), _CATEGORICAL_FEATURES, _L2_PENALTY
    )


def score(model: PipelineModel, bookings: DataFrame) -> DataFrame:
    """Add ``cancel_probability``. Rows with missing inputs or venues unseen in training are also scored."""
    return with_probability(model, _with_features(bookings), "cancel_probability").drop(
        *_NUMERIC_FEATURES
    )
