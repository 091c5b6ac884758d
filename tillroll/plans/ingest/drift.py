"""Per-tenant schema drift handling for source extracts."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tillroll.functions.parsing import ColumnKind, parse
from tillroll.operators.frames import union_all
from tillroll.plans.ingest import gates
from tillroll.plans.ingest.extracts import ExtractError
from tillroll.plans.staging.stages import parse_columns
from tillroll.sources import files
from tillroll.sources.csv_files import inspect_csv_files, read_by_name
from tillroll.sources.feeds import FEEDS
from tillroll.sources.store import TableStore
from tillroll.sources.tables import interim_scope, write_table

# The columns of each schema version of the reservation feed.
RESERVATION_SCHEMAS = {
    version: (*FEEDS["reservation_versions"].content, "landed_at", *added_columns)
    for version, added_columns in {
        1: (),
        **gates.SCHEMA_VERSIONS["reservation_versions"],
    }.items()
}


def load_site_tickets(
    spark: SparkSession, extracts_dir: str, output_dir: str
) -> DataFrame:
    """Load each site's ticket extract unless it has missing columns or malformed records, and report per site.

    ``extracts_dir`` contains one CSV file or folder of CSV files per site, with the site number in its name. Added
    columns are kept in ``raw/tickets``, and all schema differences are logged in ``drift_events``. Files that match
    no site are also listed in ``file_verdicts``, and add one report row with the status ``stray``.
    """
    with interim_scope(spark), TableStore(spark, output_dir).begin() as commit:
        file_inspection = gates.inspect(
            spark, extracts_dir, "tickets", check_types=False
        )
        site_results = file_inspection.verdicts.withColumn(
            "reason", F.min("reason").over(Window.partitionBy("venue_no"))
        )
        inspection = replace(
            file_inspection, verdicts=commit.replace("file_verdicts", site_results)
        )
        commit.replace(
            "drift_events",
            inspection.drift_events()
            .drop("tbl")
            .withColumnRenamed("venue_no", "site_no"),
        )
        loaded_tickets = commit.replace("raw/tickets", inspection.accepted("tickets"))
    return _build_site_report(inspection.verdicts, loaded_tickets)


def _build_site_report(
    validation_results: DataFrame, loaded_tickets: DataFrame
) -> DataFrame:
    def format_changed_columns(change_type: str) -> Column:
        column_names = (
            f"sort_array(array_distinct(flatten(collect_set({change_type}))))"
        )
        return expr(
            f"nullif(array_join({column_names}, ','), '') AS {change_type}_columns"
        )

    row_counts = loaded_tickets.groupBy(
        parse("site_no", ColumnKind.LONG).alias("site_no")
    ).agg(
        expr("count(*) AS loaded"), expr("count_if(outcome = 'WITHDRAWN') AS withdrawn")
    )
    return (
        validation_results.groupBy(col("venue_no").alias("site_no"))
        .agg(
            format_changed_columns("added"),
            format_changed_columns("missing"),
            count("reason").alias("stopped_files"),
        )
        .join(row_counts, "site_no", "left")
        .selectExpr(
            "site_no",
            """CASE WHEN site_no IS NULL THEN 'stray'
                    WHEN stopped_files > 0 THEN 'stopped'
                    WHEN added_columns IS NOT NULL THEN 'drifted'
                    ELSE 'ok' END AS status""",
            "added_columns",
            "missing_columns",
            "coalesce(loaded, 0) AS loaded_rows",
            "coalesce(withdrawn, 0) AS withdrawn_rows",
        )
    )


def read_versioned_extracts(
    spark: SparkSession, extracts_dir: str, schemas: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Read mixed-schema CSV files into one DataFrame, tagging rows with the latest version their file satisfies."""
    files_by_version = {version: [] for version in schemas}
    for file in inspect_csv_files(spark, files.list_data_files(spark, extracts_dir)):
        matching_versions = [
            version
            for version, columns in schemas.items()
            if set(columns) <= set(file.header)
        ]
        if not matching_versions:
            raise ExtractError(
                f"{file.path} has the columns of no known schema version"
            )
        files_by_version[max(matching_versions)].append(file)
    return union_all(
        read_by_name(spark, version_files, at_least=schemas[version]).withColumn(
            "schema_version", lit(version)
        )
        for version, version_files in files_by_version.items()
    )


def align_reservation_schemas(
    spark: SparkSession, extracts_dir: str, output_dir: str
) -> DataFrame:
    """Write reservation extracts of all schema versions to one table, and record each operator's migration progress."""
    versions = read_versioned_extracts(spark, extracts_dir, RESERVATION_SCHEMAS)
    aligned = write_table(versions, output_dir, "raw/reservation_versions")
    schema_usage = (
        parse_columns(
            aligned, {"operator_key": ColumnKind.LONG, "landed_at": ColumnKind.UTC}
        )
        .groupBy("operator_key", "schema_version")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(channel = 'web') AS web_rows"),
            expr("count_if(lifecycle = 'CANCELLED') AS cancelled_rows"),
            expr("min(landed_at) AS first_landed_at"),
            expr("max(landed_at) AS last_landed_at"),
        )
        .withColumn(
            "is_current",
            expr(
                "schema_version = max(schema_version) OVER (PARTITION BY operator_key)"
            ),
        )
    )
    return write_table(schema_usage, output_dir, "tenant_schemas")
