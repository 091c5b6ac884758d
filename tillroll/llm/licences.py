"""Licence detection: classify paragraphs by licence family with logistic regression, then confirm against templates.

Scanning uses DataFrame functions only. The model is a bounded table with one row of weights per word n-gram; paragraphs
are scored by joining to it and summing the weights. The same join collects the n-grams needed for template matching, so
no text is shuffled. Almost no paragraphs in a corpus are licence notices, so ``unknown`` is a separate class, trained
on background text from the corpus, and its probability is calibrated on held-out examples.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    array_sort,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exp,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from tillroll.llm.joins import document_key, join_document_results
from tillroll.llm.licence_notices import HARD_NEGATIVES, TEMPLATES
from tillroll.llm.tasks import stored_result
from tillroll.sources.tables import create_literal_df, materialize

UNKNOWN = "unknown"
MIN_SIMILARITY = 0.6
MAX_NGRAMS = 20_000
MAX_BACKGROUND = 2_000
_NUM_VARIANTS = 40
_WORD_DROPOUT_ONE_IN = 12
_MAX_BACKGROUND_LENGTH = 2_000
_WORD_BREAK = r"[^\p{L}\p{N}]+"
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"


@dataclass(frozen=True)
class LicenceModel:
    """A trained licence classifier and the templates used to confirm its predictions.

    ``classes`` starts with ``unknown``. ``weights`` maps each ``ngram`` to an array with one weight per class.
    ``templates`` maps each ``family`` to the bigram hashes of its ``notices``. ``calibration`` is the Platt scaling
    slope and intercept for the log odds of any licence versus none.
    """

    classes: list[str]
    intercepts: list[float]
    weights: DataFrame
    templates: DataFrame
    calibration: tuple[float, float] = (1.0, 0.0)


def scan(
    documents: DataFrame, model: LicenceModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``licence``, all confirmed ``families`` and the detected ``notices`` for each input row.

    A paragraph ends at a blank line, or at a line break after a full sentence. It is a notice if its calibrated
    probability of being ``unknown`` is below 0.5, and ``confirmed`` if it contains at least ``min_similarity`` of the
    bigrams in one of its family's templates. ``licence`` is the family of the first confirmed notice, or ``unknown`` if
    there is none, including for null and empty texts. Duplicate rows are preserved.
    """
    confirmed_families = expr("filter(notices, notice -> notice.confirmed).family")
    return (
        join_document_results(
            documents.select(document_key()),
            _detect_notices(documents, model, min_similarity),
        )
        .withColumn("notices", coalesce("notices", array()))
        .select(
            "key.doc_id",
            coalesce(get(confirmed_families, 0), lit(UNKNOWN)).alias("licence"),
            array_sort(array_distinct(confirmed_families)).alias("families"),
            "notices",
        )
    )


def train(
    corpus: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
    max_background: int = MAX_BACKGROUND,
) -> LicenceModel:
    """Train a classifier on augmented licence templates and at most ``max_background`` corpus paragraphs.

    Templates and hard negatives are augmented with word dropout, and about half the variants are prefixed with corpus
    text. Corpus paragraphs similar to a template are excluded from the ``unknown`` examples. The corpus may be empty.
    """
    spark = corpus.sparkSession
    classes = [UNKNOWN, *templates]
    seed_rows = [
        (family, text)
        for family, texts in {UNKNOWN: hard_negatives, **templates}.items()
        for text in texts
    ]
    seeds = materialize(
        create_literal_df(spark, seed_rows, "family string, text string").withColumn(
            "words", _words("text")
        )
    )
    notice_bigrams = collect_list(array_distinct(_hash_bigrams("words"))).alias(
        "notices"
    )
    family_templates = materialize(
        seeds.filter(col("family") != UNKNOWN).groupBy("family").agg(notice_bigrams)
    )

    examples = materialize(
        _build_training_examples(
            seeds, _sample_background(corpus, family_templates, max_background)
        ).coalesce(1)
    )
    terms = _hash_ngrams("words").cast("array<string>").alias("terms")
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", binary=True, vocabSize=MAX_NGRAMS
    )
    vectorizer_model = vectorizer.fit(seeds.select(terms))
    label = (array_position(lit(classes), col("family")) - 1).alias("label")
    lr = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    lr_model = lr.fit(
        vectorizer_model.transform(examples.filter("NOT held_out").select(terms, label))
    )

    weight_rows = zip(
        map(int, vectorizer_model.vocabulary),
        lr_model.coefficientMatrix.toArray().T.round(4).tolist(),
        strict=True,
    )
    weights = materialize(
        create_literal_df(spark, weight_rows, "ngram bigint, weights array<double>")
    )
    model = LicenceModel(
        classes,
        lr_model.interceptVector.toArray().round(4).tolist(),
        weights,
        family_templates,
    )

    held_out_scores = _classify_paragraphs(
        examples.filter("held_out").selectExpr("example", "family AS truth", "words"),
        model,
    )
    calibration_data = held_out_scores.select(
        array_to_vector(array("log_odds")).alias("features"),
        (col("truth") != UNKNOWN).cast("int").alias("label"),
    )
    platt = LogisticRegression(regParam=1e-3, maxIter=20).fit(
        materialize(calibration_data.coalesce(1))
    )
    return replace(
        model,
        calibration=(round(float(platt.coefficients[0]), 4), round(platt.intercept, 4)),
    )


@stored_result
def _detect_notices(
    documents: DataFrame, model: LicenceModel, min_similarity: float
) -> DataFrame:
    paragraphs = _split_paragraphs(documents).select(
        "key", "paragraph", _words("text").alias("words")
    )
    slope, intercept = model.calibration
    licence_probability = 1 / (1 + exp(-(slope * col("log_odds") + intercept)))
    notice = struct(
        "paragraph",
        "family",
        F.round(licence_probability * col("share"), 4).alias("probability"),
        F.round("similarity", 4).alias("similarity"),
        (col("similarity") >= min_similarity).alias("confirmed"),
    )
    return (
        _classify_paragraphs(paragraphs, model)
        .filter(licence_probability > 0.5)
        .join(broadcast(model.templates), "family")
        .withColumn("similarity", _max_containment(col("notices"), col("ngrams")))
        .groupBy("key")
        .agg(array_sort(collect_set(notice)).alias("notices"))
    )


def _classify_paragraphs(paragraphs: DataFrame, model: LicenceModel) -> DataFrame:
    """Return uncalibrated licence ``log_odds`` and the top ``family`` for rows with a known n-gram in ``words``."""
    key_columns = [name for name in paragraphs.columns if name != "words"]
    ngrams = collect_set("ngram")
    num_copies = count("*") / size(
        ngrams
    )  # Duplicate rows are aggregated into the same group.
    logits = [
        F.sum(col("weights")[i]) / num_copies + intercept
        for i, intercept in enumerate(model.intercepts)
    ]
    max_logit = array_max("logits")
    sum_exp = reduce(
        add, (exp(col("logits")[i] - max_logit) for i in range(len(model.classes) - 1))
    )
    return (
        paragraphs.select(*key_columns, _hash_ngrams("words").alias("ngrams"))
        .select(*key_columns, explode_outer("ngrams").alias("ngram"))
        .join(broadcast(model.weights), "ngram")
        .groupBy(*key_columns)
        .agg(
            ngrams.alias("ngrams"),
            logits[0].alias("none"),
            array(*logits[1:]).alias("logits"),
        )
        .select(
            *key_columns,
            "ngrams",
            (max_logit + log(sum_exp) - col("none")).alias("log_odds"),
            get(
                lit(model.classes), array_position("logits", max_logit).cast("int")
            ).alias("family"),
            (1 / sum_exp).alias("share"),
        )
    )


def _sample_background(
    corpus: DataFrame, templates: DataFrame, limit: int
) -> DataFrame:
    """Sample the ``words`` of at most ``limit`` short paragraphs dissimilar to all templates, indexed by ``slot``."""
    sample_modulus = corpus.count() // limit + 1
    paragraphs = _split_paragraphs(
        corpus.filter(pmod(xxhash64("doc_id"), lit(sample_modulus)) == 0)
    )
    short_paragraphs = (
        paragraphs.filter(length("text") <= _MAX_BACKGROUND_LENGTH)
        .select("text")
        .distinct()
    )
    sample = (
        short_paragraphs.orderBy(xxhash64("text"))
        .limit(limit)
        .select(_words("text").alias("words"))
    )
    notice_bigrams = templates.agg(flatten(collect_list("notices"))).scalar()
    return (
        sample.withColumns({"pairs": _hash_bigrams("words"), "notices": notice_bigrams})
        .withColumn("resemblance", _max_containment(col("notices"), col("pairs")))
        .withColumn(
            "slot",
            row_number().over(Window.orderBy("resemblance", xxhash64("words"))) - 1,
        )
        .filter(col("resemblance") < MIN_SIMILARITY / 2)
        .select("slot", "words")
    )


def _build_training_examples(seeds: DataFrame, background: DataFrame) -> DataFrame:
    """Return ``example``, ``family``, ``words`` and ``held_out`` for augmented seeds and background paragraphs."""
    background = materialize(background)
    example_id = col("example")
    variants = (
        seeds.withColumn("variant", explode(sequence(lit(1), lit(_NUM_VARIANTS))))
        .withColumn("example", xxhash64("text", "variant"))
        .withColumn(
            "words",
            F.filter(
                "words",
                lambda _, i: xxhash64(example_id, i) % _WORD_DROPOUT_ONE_IN != 0,
            ),
        )
        .withColumn("slot", pmod(example_id, lit(2 * background.count() + 1)))
        .join(broadcast(background.withColumnRenamed("words", "prose")), "slot", "left")
        .select(
            "example",
            "family",
            concat(coalesce("prose", array()), "words").alias("words"),
        )
    )
    background_examples = background.select(xxhash64("slot"), lit(UNKNOWN), "words")
    return variants.union(background_examples).withColumn(
        "held_out", xxhash64(example_id) % 4 == 0
    )


def _split_paragraphs(documents: DataFrame) -> DataFrame:
    return documents.select(document_key(), "text").select(
        "key", posexplode(split("text", _PARAGRAPH_BREAK)).alias("paragraph", "text")
    )


def _words(text_col: str) -> Column:
    return array_remove(split(lower(text_col), _WORD_BREAK), "")


def _hash_bigrams(words_col: str) -> Column:
    num_bigrams = greatest(size(words_col) - 1, lit(0))
    return zip_with(
        F.slice(words_col, 1, num_bigrams),
        F.slice(words_col, 2, num_bigrams),
        lambda a, b: xxhash64(a, b),
    )


def _hash_ngrams(words_col: str) -> Column:
    """Return the distinct unigram and bigram hashes."""
    return array_union(
        transform(words_col, lambda word: xxhash64(word)), _hash_bigrams(words_col)
    )


def _max_containment(notices: Column, ngrams: Column) -> Column:
    """Return the largest fraction of any one notice's bigrams contained in ``ngrams``."""
    scores = transform(
        notices,
        lambda bigrams: try_divide(
            size(array_intersect(bigrams, ngrams)), size(bigrams)
        ),
    )
    return coalesce(array_max(scores), lit(0.0))
