"""Shared helpers for model training and scoring."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillroll.operators.frames import union_all
from tillroll.sources.tables import create_literal_df, materialize

_CASES_PER_TASK = 250_000
_NUM_HASHED_FEATURES = 2**12
PROBABILITY_DECIMALS = 6


def build_weighted_cases(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the distinct combinations of ``columns`` with their row counts as ``weight``, and the total weight.

    Fitting on these cases is equivalent to fitting on the original rows, but with low-cardinality features the cost per
    iteration doesn't grow with the data. Cases are partitioned and sorted by value to make training reproducible.
    """
    cases = materialize(df.groupBy(*columns).agg(count("*").alias("weight")))
    num_cases, total_weight = cases.selectExpr(
        "count(*)", "coalesce(sum(weight), 0)"
    ).first()
    return (
        cases.repartition(
            1 + num_cases // _CASES_PER_TASK, *columns
        ).sortWithinPartitions(*columns),
        total_weight,
    )


def fit_classifier(
    df: DataFrame,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
    l2_penalty: float,
) -> PipelineModel:
    """Fit a logistic regression on a 0/1 ``label``. ``l2_penalty`` is the precision of each coefficient's prior."""
    cases, total_weight = build_weighted_cases(
        df, [*numeric_columns, *categorical_columns, "label"]
    )
    # A pseudo-count of 0.5 per class keeps the fit well defined when the input is empty or has only one class.
    pseudo_counts = create_literal_df(
        df.sparkSession, [(0, 0.5), (1, 0.5)], "label int, weight double"
    )
    hasher = FeatureHasher(
        inputCols=list(categorical_columns),
        outputCol="hashed",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    hash_stages = [hasher] if categorical_columns else []
    assembler = VectorAssembler(
        inputCols=[*numeric_columns, *(stage.getOutputCol() for stage in hash_stages)],
        outputCol="features",
    )
    reg_param = l2_penalty / (total_weight + 1)
    regression = LogisticRegression(
        weightCol="weight", regParam=reg_param, standardization=False, maxIter=50
    )
    return Pipeline(stages=[*hash_stages, assembler, regression]).fit(
        union_all([cases, pseudo_counts]).fillna(0, list(numeric_columns))
    )


def with_probability(
    model: PipelineModel, df: DataFrame, output_column: str
) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_column``."""
    probability = F.round(vector_to_array("probability")[1], PROBABILITY_DECIMALS)
    return model.transform(df).select(*df.columns, probability.alias(output_column))
