"""Licence notice detection with a trained paragraph classifier. No Python runs on the executors.

A multinomial logistic regression over word unigrams and bigrams labels each paragraph with a family
or ``unknown``. Its probabilities are calibrated on held-out examples. A prediction is confirmed only
if the paragraph also contains most of the n-grams in one of that family's templates.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.functions.binding import bind, expand_struct
from embergrid.llm.expressions import argmax, literal_table, softmax
from embergrid.llm.license_notices import (
    FAMILIES,
    LicenseFamily,
    build_negative_examples,
    notices,
)
from embergrid.scaling.joins import look_up
from embergrid.scaling.workspace import materialise

UNKNOWN = "unknown"
EXAMPLES_PER_CLASS = 200
MIN_CONFIDENCE = 0.5
MIN_SIMILARITY = 0.7

# Too common to be unigram features; used only in bigrams with a non-stop word.
_STOP_WORDS = (
    *(
        "a",
        "an",
        "and",
        "any",
        "are",
        "at",
        "be",
        "been",
        "by",
        "can",
        "has",
        "in",
        "into",
        "is",
    ),
    *(
        "it",
        "its",
        "los",
        "may",
        "no",
        "of",
        "or",
        "she",
        "the",
        "this",
        "to",
        "was",
        "with",
        "you",
    ),
)
_DROPOUT_PERCENT = 10
_HELD_OUT_PERCENT = 25
_TEMPERATURES = [0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0]
_UNKNOWN_SHIFTS = [-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0]


class LicenseModel(NamedTuple):
    """A fitted licence classifier. ``unknown`` is the first class; table sizes depend only on the templates."""

    classes: list[str]
    intercepts: list[float]
    words: list[str]
    weights: DataFrame
    templates: DataFrame
    temperature: float = 1.0
    unknown_shift: float = 0.0


def fit_license_model(
    spark: SparkSession,
    families: Mapping[str, LicenseFamily] = FAMILIES,
    examples_per_class: int = EXAMPLES_PER_CLASS,
) -> LicenseModel:
    """Train on about ``examples_per_class`` examples per family, generated from its templates by feature dropout.

    The ``unknown`` class gets three times as many, from hard negatives and isolated words of
    notices. A quarter of all examples is held out to select the temperature and ``unknown`` logit
    offset that minimise log loss.
    """
    classes = [UNKNOWN, *families]
    texts_by_class = [build_negative_examples(), *map(notices, families.values())]
    templates = literal_table(
        spark,
        [
            (label, text, len(texts))
            for label, texts in enumerate(texts_by_class)
            for text in texts
        ],
        "label int, text string, n_texts int",
    )
    templates = materialise(
        templates.withColumn(
            "features", bind(_tokenise(F.col("text")), _extract_features)
        )
    )
    vocabulary = sorted(
        {feature for row in templates.collect() for feature in row.features}
    )
    examples = materialise(
        _generate_examples(templates, examples_per_class, len(classes))
    )

    vectoriser = CountVectorizerModel.from_vocabulary(vocabulary, "features", "vector")
    classifier = LogisticRegression(
        featuresCol="vector",
        family="multinomial",
        regParam=1e-4,
        standardization=False,
        maxIter=40,
    ).fit(vectoriser.transform(examples.filter("NOT held_out")))
    weights = zip(
        vocabulary, classifier.coefficientMatrix.toArray().T.round(4).tolist()
    )
    model = LicenseModel(
        classes=classes,
        intercepts=classifier.interceptVector.toArray().tolist(),
        words=[feature for feature in vocabulary if " " not in feature],
        weights=materialise(
            literal_table(spark, weights, "feature string, weights array<double>")
        ),
        templates=templates.filter("label > 0")
        .groupBy("label")
        .agg(F.collect_list("features").alias("templates")),
    )
    return _calibrate(model, examples.filter("held_out"))


def classify_paragraphs(
    docs: DataFrame, model: LicenseModel, paragraph_break: str = "\n"
) -> DataFrame:
    """Return the paragraphs of (``doc_id``, ``text``) whose predicted class is a licence ``family``.

    Each row has a zero-based ``paragraph_no``, the prediction's ``confidence`` and ``similarity``: the
    largest fraction of a template's n-grams found in the paragraph. ``paragraph_break`` is a regex; use
    one that matches blank lines for hard-wrapped text. Duplicate rows are reported once.
    """
    paragraphs = docs.select(
        "doc_id",
        F.posexplode(F.split("text", paragraph_break)).alias(
            "paragraph_no", "paragraph"
        ),
    ).select(
        "doc_id",
        "paragraph_no",
        expand_struct(F.struct(_tokenise(F.col("paragraph")).alias("words"))),
    )
    # Every feature contains a vocabulary word, so paragraphs without one cannot match a template.
    candidates = (
        paragraphs.filter(F.exists("words", lambda word: word.isin(model.words)))
        .select(
            "doc_id",
            "paragraph_no",
            _extract_features(F.col("words"), model.words).alias("features"),
        )
        .distinct()
    )
    probabilities = _probabilities(
        F.col("scores"), F.lit(model.temperature), F.lit(model.unknown_shift)
    )

    def build_prediction(values: Column) -> Column:
        return F.struct(
            argmax(values).alias("label"),
            F.round(F.array_max(values), 4).alias("confidence"),
        )

    similarities = F.transform(
        "templates",
        lambda ngrams: F.size(F.array_intersect(ngrams, "features")) / F.size(ngrams),
    )
    return (
        _with_scores(candidates, model)
        .select("*", expand_struct(bind(probabilities, build_prediction)))
        .join(F.broadcast(model.templates), "label")
        .select(
            "doc_id",
            "paragraph_no",
            F.get(F.lit(model.classes), F.col("label")).alias("family"),
            "confidence",
            F.round(F.array_max(similarities), 4).alias("similarity"),
        )
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_confidence: float = MIN_CONFIDENCE,
    min_similarity: float = MIN_SIMILARITY,
    paragraph_break: str = "\n",
) -> DataFrame:
    """Detect licence notices in the full text of each row of (``doc_id``, ``text``).

    ``license``, ``confidence``, ``similarity`` and ``paragraph_no`` describe the best confirmed
    notice, ranked by similarity, then confidence, then earliest position. ``families`` is a
    comma-separated list of all confirmed families. ``n_unconfirmed`` counts the predictions below
    either threshold, which are worth reviewing manually.

    Null or empty text, or text without a confirmed notice, is ``unknown``. Rows with the same id,
    including null, are treated as one document and each get its result. Empty input returns no rows.
    """
    is_confirmed = (F.col("confidence") >= min_confidence) & (
        F.col("similarity") >= min_similarity
    )
    notice = F.struct(
        "similarity", "confidence", -F.col("paragraph_no"), "paragraph_no", "family"
    )
    doc_licenses = (
        classify_paragraphs(docs, model, paragraph_break)
        .groupBy("doc_id")
        .agg(
            F.max(F.when(is_confirmed, notice)).alias("best"),
            F.sort_array(F.collect_set(F.when(is_confirmed, F.col("family")))).alias(
                "families"
            ),
            F.count_if(is_confirmed).alias("n_notices"),
            F.count_if(~is_confirmed).alias("n_unconfirmed"),
        )
    )
    return look_up(docs.select("doc_id"), doc_licenses, ["doc_id"], "left").select(
        "doc_id",
        F.coalesce("best.family", F.lit(UNKNOWN)).alias("license"),
        "best.confidence",
        "best.similarity",
        "best.paragraph_no",
        F.concat_ws(",", "families").alias("families"),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("n_notices", "n_unconfirmed")
        ),
    )


def _tokenise(text: Column) -> Column:
    normalised = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalised, F.lit(r"[\p{L}\d]+"), 0)


def _extract_features(words: Column, known: list[str] | None = None) -> Column:
    """Return the distinct unigrams and bigrams that contain a keyword.

    Keywords are the words in ``known`` or, before a model has been fitted, all non-stop words.
    """

    def build_ngrams(word: Column, i: Column) -> Column:
        prev_word = F.get(words, i - 1)
        next_word = F.get(words, i + 1)
        is_keyword = word.isin(known) if known else ~word.isin(*_STOP_WORDS)
        bigrams = F.concat(prev_word, F.lit(" "), word), F.concat(
            word, F.lit(" "), next_word
        )
        return F.when(is_keyword, F.array(word, *bigrams))

    return F.array_distinct(
        F.array_compact(F.flatten(F.array_compact(F.transform(words, build_ngrams))))
    )


def _generate_examples(
    templates: DataFrame, examples_per_class: int, n_classes: int
) -> DataFrame:
    """Generate copies of each template with feature dropout, plus one- or two-word ``unknown`` examples."""

    def replicate_templates(count: Column) -> DataFrame:
        copy_ids = F.sequence(F.lit(1), F.ceil(count / F.col("n_texts")))
        return templates.withColumn("copy", F.explode(copy_ids))

    def hash_to_percent(*keys: Column) -> Column:
        return F.pmod(F.xxhash64("text", "copy", *keys), 100)

    augmented = replicate_templates(
        F.when(F.col("label") == 0, 2 * examples_per_class).otherwise(
            examples_per_class
        )
    ).withColumn(
        "features",
        F.filter(
            "features", lambda feature: hash_to_percent(feature) >= _DROPOUT_PERCENT
        ),
    )
    unigrams = F.filter("features", lambda feature: ~feature.contains(" "))
    shuffled = F.sort_array(
        F.transform(
            unigrams, lambda word: F.struct(hash_to_percent(word), word.alias("word"))
        )
    )
    short_negatives = replicate_templates(
        F.lit(examples_per_class / n_classes)
    ).withColumns(
        {
            "label": F.lit(0),
            "features": F.slice(
                shuffled["word"], 1, (hash_to_percent() % 2 + 1).cast("int")
            ),
        }
    )
    return (
        augmented.unionByName(short_negatives)
        .withColumn("held_out", hash_to_percent() < _HELD_OUT_PERCENT)
        .coalesce(1)
    )


def _with_scores(df: DataFrame, model: LicenseModel) -> DataFrame:
    """Add per-class logits to distinct rows, computing the sparse dot product as a join and a sum."""
    scores = (
        F.sum(F.get("weights", i)) + intercept
        for i, intercept in enumerate(model.intercepts)
    )
    return (
        df.withColumn("feature", F.explode_outer("features"))
        .join(F.broadcast(model.weights), "feature")
        .groupBy(*df.columns)
        .agg(F.array(*scores).alias("scores"))
    )


def _probabilities(
    scores: Column, temperature: Column, unknown_shift: Column
) -> Column:
    def calibrate_score(score: Column, label: Column) -> Column:
        return F.when(label == 0, score + unknown_shift).otherwise(score) / temperature

    return softmax(F.transform(scores, calibrate_score))


def _calibrate(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    probabilities = _probabilities(
        F.col("scores"), F.col("temperature"), F.col("unknown_shift")
    )
    best_params = (
        _with_scores(held_out, model)
        .withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
        .withColumn("unknown_shift", F.explode(F.lit(_UNKNOWN_SHIFTS)))
        .groupBy("temperature", "unknown_shift")
        .agg(F.avg(-F.log(F.get(probabilities, F.col("label")))).alias("loss"))
        .orderBy("loss", "temperature", "unknown_shift")
        .first()
    )
    return model._replace(
        temperature=best_params.temperature, unknown_shift=best_params.unknown_shift
    )
