"""Referential integrity: separate rows with a matching parent from orphan rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tillroll.operators.sizing import prepare_for_skew_join, is_small


def split_by_parent_match(
    df: DataFrame, parent_df: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose key exists in ``parent_df``, and the unmatched rows, including those with a null key.

    Only distinct keys are compared. Normally few are unmatched, so the rows themselves are split by a broadcast join
    and never shuffled. If ``df`` is small, ``parent_df`` isn't shuffled either.
    """
    distinct_keys = df.select(join_key).distinct()
    if is_small(distinct_keys) and not is_small(parent_df):
        parent_df = parent_df.join(broadcast(distinct_keys), join_key, "left_semi")
    missing_keys = prepare_for_skew_join(
        distinct_keys.join(parent_df, join_key, "left_anti").toDF("_missing")
    )
    is_missing = col(join_key).eqNullSafe(col("_missing"))
    return df.join(missing_keys, is_missing, "left_anti"), df.join(
        missing_keys, is_missing, "left_semi"
    )
