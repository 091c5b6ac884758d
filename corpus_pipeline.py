"""Build training sequences from raw documents: language filter, boilerplate removal, dedup, decontamination, packing.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve their input columns, including any extra ones. Every stage accepts duplicate ids, null ids and an empty input
table.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import (
    boilerplate,
    decontamination,
    language,
    packing,
    simhash,
    tokens,
)
from tillroll.sources.tables import resolve_output_folder, write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are unlikely to be in a language from the ``lang`` column."""
    return language.filter_by_language(docs, language.train(docs))


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by many sources and short boilerplate-only texts. Keep syndicated articles and null texts."""
    return boilerplate.clean_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose passages, in any order, cover at least half of a benchmark item. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, sequence id and offset. Null text yields one EOS token."""
    return packing.pack(tokens.pieces(docs, packing.CAPACITY))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each output under its stage name, and return the final output."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    output_folder = resolve_output_folder(spark, output_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_folder, name)
    return docs
