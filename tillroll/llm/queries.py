"""Queries that run each operator on a full Parquet table in a data directory, with one summary row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tillroll.llm import (
    boilerplate,
    decontamination,
    embeddings,
    language,
    licences,
    packing,
    personal_data,
    personal_examples,
    personal_patterns,
    simhash,
    substrings,
    tokens,
    toxicity,
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify documents that cover at least half of a benchmark item, along with the matching tiles."""
    return decontamination.detect_contamination(
        _read_table(spark, data_dir, "documents"),
        _read_table(spark, data_dir, "benchmark"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family, or ``unknown``, and the paragraphs detected as licence notices."""
    documents = _read_table(spark, data_dir, "documents")
    return licences.scan(documents, licences.train(documents))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of the ``held_out`` fold (one of five) from training."""
    documents = _read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    model = toxicity.train(
        toxicity.sample_training_data(
            documents, _read_table(spark, data_dir, "labels").filter(~is_held_out)
        )
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score(documents, model).select(
        "doc_id", is_held_out, "score", predicted, "worst_word"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings at cosine similarity >= 0.93, marking each cluster's smallest id as ``kept``."""
    clusters = embeddings.near_duplicates(_read_table(spark, data_dir, "embeddings"))
    return clusters.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and its cluster of fingerprints linked by Hamming distance <= 2."""
    clusters = simhash.find_near_duplicates(_read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicated 35-word windows, and hash the remaining words."""
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    deduplicated = substrings.remove_repeats(_read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def cross_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's boilerplate lines (found in ten or more sources), and hash the remaining text."""
    return boilerplate.remove_boilerplate(
        _read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        col("n_lines").cast("bigint"),
        size("removed_lines").cast("bigint").alias("n_removed"),
        sha2("text", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences, returning each piece's placement and token id checksum."""
    pieces = tokens.pieces(_read_table(spark, data_dir, "documents"), packing.CAPACITY)
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` fold (one of three) from training."""
    documents = _read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions = language.identify_language(
        documents, language.train(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out, col("language").alias("lang_pred"), "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's validated regex spans, plus all spans including the tagger's."""
    tagger = personal_data.train(personal_examples.generate_examples(spark))
    detections = personal_data.find_spans(
        _read_table(spark, data_dir, "documents"), tagger
    )
    validated_spans = F.filter("spans", lambda span: span.checked)
    return detections.select(
        "doc_id",
        *(
            _count_spans(validated_spans, kind).alias(f"n_{kind}")
            for kind in personal_patterns.PATTERNS
        ),
        sha2(_format_spans(validated_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")


def _count_spans(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("bigint")


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
