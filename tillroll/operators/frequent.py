"""Frequent value (heavy hitter) detection without shuffling every distinct value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod, xxhash64

from tillroll.operators.sizing import broadcast_if_small

_BUCKETS_PER_FREQUENT_VALUE = 16
_BYTES_PER_BUCKET = 16


def find_frequent_values(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return values making up at least ``1 / one_in`` of a column's non-null values, with ``count`` and ``total``.

    The first pass counts into a fixed number of hash buckets, like one row of a count-min sketch. A frequent value
    makes its bucket frequent, and at most ``one_in`` buckets can be frequent. The second pass counts only the values in
    those buckets.
    """
    bucket = pmod(xxhash64(column), lit(one_in * _BUCKETS_PER_FREQUENT_VALUE))
    values = df.filter(isnotnull(column)).select(column, bucket.alias("bucket"))
    is_frequent = col("count") * one_in >= col("total")
    frequent_buckets = (
        values.groupBy("bucket")
        .count()
        .withColumn("total", F.sum("count").over(Window.partitionBy()))
        .filter(is_frequent)
        .drop("count")
    )
    candidates = values.join(
        broadcast_if_small(frequent_buckets, known_bytes=one_in * _BYTES_PER_BUCKET),
        "bucket",
    )
    return (
        candidates.groupBy(column, "total")
        .count()
        .filter(is_frequent)
        .select(column, "count", "total")
    )
