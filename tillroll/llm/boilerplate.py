"""Remove lines common to many sites, such as cookie notices and share buttons. Uses only DataFrame functions.

A line repeated within one site may be real content, while a line repeated across sites is boilerplate, so lines are
classified by their distinct site count. HyperLogLog sketches estimate that count in bounded memory per line, and only
lines whose estimate is near the threshold are counted exactly.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    nullif,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillroll.llm.joins import (
    document_key,
    wrap_with_key,
    salted_join,
    join_document_results,
)
from tillroll.llm.tasks import stored_result
from tillroll.sources.tables import materialize

MIN_SITES = 10
ARTICLE_WORDS = 50
SKETCH_BITS = 10
_STANDARD_ERRORS = 6
_SKETCHES_PER_LINE = 32
_TRIM_CHARS = " \t\r\f\v"


def remove_boilerplate(
    documents: DataFrame, min_sites: int = MIN_SITES, site: str = "source"
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, removing lines that appear on at least ``min_sites`` sites.

    Lines are split on line feeds and trimmed for comparison. Blank lines are always kept, and null text stays null
    with zero lines. Documents with a null site are cleaned but do not affect site counts; neither do duplicate rows.
    ``n_lines`` is the input line count, and ``removed_lines`` lists the zero-based indices of the removed lines.
    """
    cleaned_df = _strip_boilerplate(
        documents.select("doc_id", "text", col(site).alias("site")), min_sites, "site"
    )
    return cleaned_df.select("document.doc_id", "text", "n_lines", "removed_lines")


def clean_documents(
    documents: DataFrame,
    min_sites: int = MIN_SITES,
    site: str = "source",
    article_words: int = ARTICLE_WORDS,
) -> DataFrame:
    """Clean each document's text as in :func:`remove_boilerplate`, updating ``n_chars`` if that column exists.

    A document containing only boilerplate is dropped unless it has at least ``article_words`` words. In that case it
    is treated as a widely copied article and left intact, since emptying every copy would lose it; near-duplicate
    removal can then keep one copy. Documents whose text was already null or blank are kept.
    """
    document = col("document").withField("text", col("text"))
    if "n_chars" in documents.columns:
        document = document.withField(
            "n_chars", length("text").cast(documents.schema["n_chars"].dataType)
        )
    is_all_boilerplate = (size("removed_lines") > 0) & ~col("text").rlike(r"\S")
    is_article = regexp_count("document.text", lit(r"\S+")) >= article_words
    return (
        _strip_boilerplate(documents, min_sites, site)
        .filter(~is_all_boilerplate | is_article)
        .withColumn(
            "text",
            when(is_all_boilerplate, col("document.text")).otherwise(col("text")),
        )
        .select(document.alias("document"))
        .select("document.*")
    )


def find_boilerplate_lines(
    lines_df: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each ``line`` that occurs with at least ``min_sites`` distinct ``site`` values.

    Estimates within six standard errors of the threshold (a margin of at least two sites) are recounted exactly.
    ``exact`` indicates whether ``sites`` is an exact count or a sketch estimate.
    """
    error_margin = max(
        2, math.ceil(min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    )
    site_lines_df = lines_df.filter("site IS NOT NULL")
    estimates_df = materialize(
        site_lines_df.groupBy("line", pmod(F.hash("site"), lit(_SKETCHES_PER_LINE)))
        .agg(hll_sketch_agg("site", sketch_bits).alias("sketch"))
        .groupBy("line")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("sites"))
        .filter(col("sites") >= min_sites - error_margin)
    )
    is_above_margin = col("sites") > min_sites + error_margin
    exact_counts_df = (
        salted_join(
            site_lines_df, estimates_df.filter(~is_above_margin).select("line"), "line"
        )
        .groupBy("line")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return (
        estimates_df.filter(is_above_margin)
        .withColumn("exact", lit(False))
        .union(exact_counts_df.withColumn("exact", lit(True)))
    )


@stored_result
def _find_lines_to_remove(documents: DataFrame, min_sites: int, site: str) -> DataFrame:
    site_hash = when(isnotnull(site), xxhash64(site)).alias("site")
    lines_df = materialize(
        documents.select(document_key(), site_hash, "text")
        .select("key", "site", posexplode(split("text", "\n")).alias("line_no", "line"))
        .withColumn(
            "line", unhex(md5(nullif(btrim("line", lit(_TRIM_CHARS)), lit(""))))
        )
    ).filter("line IS NOT NULL")
    boilerplate_df = materialize(
        find_boilerplate_lines(lines_df, min_sites).select("line")
    )
    matched_df = salted_join(lines_df, boilerplate_df, "line")
    return matched_df.groupBy("key").agg(
        array_sort(collect_set("line_no")).alias("removed_lines")
    )


def _strip_boilerplate(documents: DataFrame, min_sites: int, site: str) -> DataFrame:
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), "removed_lines"
    )
    cleaned_text = array_join(
        transform(retained_indices, lambda line_no: get("lines", line_no)), "\n"
    )
    return (
        join_document_results(
            wrap_with_key(documents), _find_lines_to_remove(documents, min_sites, site)
        )
        .withColumn("lines", split("document.text", "\n"))
        .select(
            "document",
            when(isnull("removed_lines"), col("document.text"))
            .otherwise(cleaned_text)
            .alias("text"),
            coalesce(array_size("lines"), lit(0)).alias("n_lines"),
            coalesce("removed_lines", array()).alias("removed_lines"),
        )
    )
