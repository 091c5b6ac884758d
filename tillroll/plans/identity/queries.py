"""Jobs that audit and extend customer identity resolution across all venues."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.frequent import find_frequent_values
from tillroll.plans.identity import matching
from tillroll.plans.warehouse import Warehouse


def _load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse.open(spark, data_dir, without=["sites"]).dim_customer


def email_identity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails that may belong to more than one person: multiple names, or multiple records at the same venue."""
    return matching.find_suspect_emails(_load_customers(spark, data_dir))


def approx_frequent_emails(
    spark: SparkSession, data_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Find emails so frequent that they are probably placeholders not yet on the placeholder list."""
    frequent_emails = find_frequent_values(
        _load_customers(spark, data_dir), "email", one_in
    )
    return frequent_emails.toDF("email", "approx_records", "total_records")


def fuzzy_customer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match records without an email to a known person at the same venue whose name is within edit distance 1."""
    return matching.match_by_name(_load_customers(spark, data_dir))


def person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records by the broadest matching rule: transitive links through shared emails and same-venue names."""
    return matching.cluster_customers(_load_customers(spark, data_dir))
