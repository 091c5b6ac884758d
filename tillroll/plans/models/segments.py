"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit

from tillroll.functions.money import round_amount_or_zero
from tillroll.plans.models.training import build_weighted_cases
from tillroll.session import run_named_in_parallel

FEATURES = {
    "recency": "double(recency_days)",
    "frequency": "ln(1 + bookings)",
    "spend": "ln(1 + greatest(net_takings_usd, 0))",
}

# Width, in standard deviations, of the grid cells that features are binned into before fitting.
_CELL_WIDTH = 0.125
_NUM_RESTARTS = 4


def compute_rfm(dollar_takings: DataFrame, as_of: date) -> DataFrame:
    """Compute each person's days since last activity, booking count and net takings in USD."""
    return (
        dollar_takings.filter("person_key IS NOT NULL")
        .groupBy("person_key")
        .agg(
            F.expr(
                f"datediff(DATE '{as_of}', max(activity_date_local)) AS recency_days"
            ),
            count("*").alias("bookings"),
            round_amount_or_zero(F.sum("net_takings_usd")).alias("net_takings_usd"),
        )
    )


def standardize_features(rfm: DataFrame) -> DataFrame:
    """Add each feature scaled to zero mean and unit variance. Constant features are set to 0."""
    stat_exprs = (
        f"array(round(avg({expr}), 9), round(stddev_pop({expr}), 9))"
        for expr in FEATURES.values()
    )
    stats = rfm.selectExpr(*stat_exprs).first()
    scaled = {
        name: (F.expr(expr) - mean) / stddev if stddev else lit(0.0)
        for (name, expr), (mean, stddev) in zip(FEATURES.items(), stats, strict=True)
    }
    return rfm.withColumns(scaled)


def assign_segments(rfm: DataFrame, num_segments: int) -> DataFrame:
    """Cluster the standardized features and assign each person a ``segment`` using the lowest-cost k-means restart."""
    binned = rfm.select(
        *(
            (F.round(col(name) / _CELL_WIDTH) * _CELL_WIDTH).alias(name)
            for name in FEATURES
        )
    )
    weighted_cells, total_weight = build_weighted_cases(binned, list(FEATURES))
    if total_weight == 0:
        return rfm.withColumn("segment", lit(0))
    feature_vector = array_to_vector(array(*FEATURES))
    fit_tasks = {
        str(seed): partial(
            KMeans(
                k=num_segments,
                seed=seed,
                weightCol="weight",
                predictionCol="segment",
                tol=0.01,
            ).fit,
            weighted_cells.withColumn("features", feature_vector),
        )
        for seed in range(_NUM_RESTARTS)
    }
    best_model = min(
        run_named_in_parallel(rfm.sparkSession, fit_tasks).values(),
        key=lambda model: round(model.summary.trainingCost, 3),
    )
    return best_model.transform(rfm.withColumn("features", feature_vector)).drop(
        "features"
    )


def compute_centroids(segmented: DataFrame) -> DataFrame:
    """Compute each segment's size and its centroid in both standardized and original units."""
    measures = (*FEATURES, "recency_days", "bookings", "net_takings_usd")
    means = (avg(name).alias(name) for name in measures)
    return segmented.groupBy("segment").agg(count("*").alias("people"), *means)
