"""Incremental extraction with per-tenant watermarks, avoiding a full database copy on every run."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.operators.frames import union_all
from tillroll.operators.sizing import broadcast_if_small
from tillroll.sources.store import Commit

WATERMARK_OVERLAP = timedelta(hours=72)
_VERSION_KEY = ["reservation_key", "version_seq", "landed_at"]


def pull(
    commit: Commit, source: DataFrame, overlap: timedelta = WATERMARK_OVERLAP
) -> None:
    """Append the rows each operator wrote since its watermark to ``versions``, and advance ``watermarks``.

    The pull looks back by ``overlap`` to catch late commits; reread rows are deduplicated. Rows and watermarks are
    committed atomically, so a watermark never advances past the stored data.
    """
    extracted = new_rows = source
    operator_stats = []
    if commit.holds("watermarks"):
        watermarks = commit.read("watermarks")
        lower_bounds = broadcast_if_small(
            watermarks.select(
                "operator_key", (col("watermark") - overlap).alias("since")
            )
        )

        def filter_by_watermark(df: DataFrame) -> DataFrame:
            filtered = df.join(lower_bounds, "operator_key", "left").filter(
                "(valid_from_utc >= since) IS NOT FALSE"
            )
            return filtered.select(*df.columns)

        extracted = filter_by_watermark(source)
        new_rows = extracted.join(
            filter_by_watermark(commit.read("versions")), _VERSION_KEY, "left_anti"
        ).select(*source.columns)
        operator_stats.append(watermarks)

    appended = commit.append("versions", new_rows)
    operator_stats += [
        appended.selectExpr(
            "operator_key",
            "1 AS rows_loaded",
            "0 AS rows_taken",
            "valid_from_utc AS watermark",
        ),
        extracted.selectExpr("operator_key", "0 AS rows_loaded", "1 AS rows_taken"),
    ]
    totals = (F.sum(name).alias(name) for name in ("rows_loaded", "rows_taken"))
    new_watermarks = (
        union_all(operator_stats)
        .groupBy("operator_key")
        .agg(F.max("watermark").alias("watermark"), *totals)
    )
    commit.replace("watermarks", new_watermarks)


def summarize_pulls(watermarks: DataFrame, source: DataFrame) -> DataFrame:
    """Count, per operator, the rows loaded, reread, and missed because they arrived too late for the overlap window."""
    return watermarks.join(
        source.groupBy("operator_key").count(), "operator_key"
    ).selectExpr(
        "operator_key",
        "watermark",
        "rows_loaded",
        "rows_taken - rows_loaded AS rows_reread",
        "count - rows_loaded AS rows_missed",
    )
