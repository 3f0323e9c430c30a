"""Language identification that combines text scores with page metadata and host-level priors.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | address)

The last factor is a hierarchical, Dirichlet-smoothed prior over the corpus, address suffix, domain
and host. The text likelihood dominates for long texts; the other signals resolve short and mixed ones.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.functions.binding import bind, expand_struct
from embergrid.llm import addresses
from embergrid.llm.batches import apply_kernel, text_of
from embergrid.llm.expressions import argmax, normalise_weights, softmax
from embergrid.llm.language_model import UNDETERMINED, LanguageModel, language_code
from embergrid.scaling.joins import look_up
from embergrid.scaling.workspace import materialise

# The country-code TLDs in which each language is predominant.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)"""


@dataclass(frozen=True)
class FusionConfig:
    """Evidence weights and acceptance criteria for language identification."""

    # Odds multipliers for the page's declared language and for the language of its country-code TLD.
    declared_odds: float = 30.0
    country_odds: float = 10.0
    # Weight of the parent level's prior, as a pseudo-count of votes.
    smoothing: float = 5.0
    min_confidence: float = 0.5
    # Allowlist of languages. If empty, all of the model's languages are allowed.
    wanted: tuple[str, ...] = ()


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Convert web pages (``page_id``, ``url``, ``html``) to the input schema of :func:`identify_languages`."""
    return pages.select(
        F.col("page_id").alias("doc_id"),
        F.regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
        F.regexp_extract("html", _HTML_LANG_PATTERN, 1).alias("declared"),
        F.col("url").alias("address"),
    )


def extract_document_evidence(docs: DataFrame) -> DataFrame:
    """Convert extracted documents to evidence, mapping ``lang`` to ``declared`` and ``source`` to ``address``."""
    return docs.select(
        "doc_id",
        "text",
        F.col("lang").alias("declared"),
        F.col("source").alias("address"),
    )


def identify_languages(
    evidence: DataFrame, model: LanguageModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Predict the most likely ``language`` for each row of (``doc_id``, ``text``, ``declared``, ``address``).

    ``confidence`` is that language's posterior probability, and ``text_language`` is the prediction
    from the text alone. Text that matches no known language is labelled ``und``. A row is ``accepted``
    if its language is known, allowed and meets the confidence threshold. If the model has no
    languages, every text containing a letter is accepted.

    Null text, or text without letters, is ``und`` with confidence 0. A null or unknown declared
    language is ignored, and rows without an address are grouped as one host. Ties are broken
    alphabetically. Null and duplicate ids pass through, and empty input returns an empty result.

    Texts are read once and never shuffled.
    """
    classes = [*model.languages, UNDETERMINED]
    scores = apply_kernel(
        evidence.sparkSession,
        model.score,
        "n_letters bigint, scores array<double>",
        text_of(),
    )
    scored = materialise(
        evidence.select(
            "doc_id",
            language_code(F.col("declared")).alias("declared"),
            addresses.site(F.col("address")).alias("host"),
            scores,
        )
    )
    has_letters = F.col("n_letters") > 0
    scored = scored.withColumn("vote", F.when(has_letters, softmax(F.col("scores"))))
    host_priors = _compute_host_priors(scored.filter(has_letters), classes, config)

    # Exclude each document's own vote from its prior to avoid double-counting its text.
    prior = _add_weighted(
        _subtract_clamped(F.col("host_votes"), F.col("vote")),
        F.col("above_host"),
        config.smoothing,
    )
    declared_odds = F.transform(
        F.lit(classes),
        lambda language: F.when(
            language == F.col("declared"), config.declared_odds
        ).otherwise(1.0),
    )
    context_scores = F.zip_with(
        prior, declared_odds, lambda weight, odds: F.log(weight * odds)
    )
    posterior = F.when(
        has_letters, softmax(_add_weighted(F.col("scores"), context_scores))
    )

    def get_top_language(probabilities: Column) -> Column:
        return F.coalesce(
            F.get(F.lit(classes), argmax(probabilities)), F.lit(UNDETERMINED)
        )

    def build_prediction(probabilities: Column) -> Column:
        confidence = F.coalesce(F.round(F.array_max(probabilities), 6), F.lit(0.0))
        return F.struct(
            get_top_language(probabilities).alias("language"),
            confidence.alias("confidence"),
        )

    is_allowed = F.col("language").isin(*(config.wanted or model.languages))
    is_accepted = (
        is_allowed & (F.col("confidence") >= config.min_confidence)
        if model.languages
        else has_letters
    )
    return (
        look_up(scored, host_priors, ["host"], "left")
        .select("*", expand_struct(bind(posterior, build_prediction)))
        .select(
            "doc_id",
            "language",
            "confidence",
            is_accepted.alias("accepted"),
            bind(F.col("vote"), get_top_language).alias("text_language"),
            "declared",
            "host",
        )
    )


def _compute_host_priors(
    scored: DataFrame, classes: list[str], config: FusionConfig
) -> DataFrame:
    """Return each ``host``'s summed document votes and the prior inherited from its parent levels.

    Each host contributes one vote to its parent levels, so a large host cannot dominate its suffix.
    Each level excludes its child's votes, because they are added at the child level.
    """

    def sum_votes(
        df: DataFrame, votes_col: str, output_col: str, *keys: str
    ) -> DataFrame:
        totals = (
            F.coalesce(F.sum(F.get(votes_col, i)), F.lit(0.0))
            for i in range(len(classes))
        )
        return df.groupBy(*keys).agg(F.array(*totals).alias(output_col))

    hosts = materialise(
        sum_votes(scored, "vote", "host_votes", "host").withColumns(
            {
                "host_share": normalise_weights(F.col("host_votes")),
                "domain": addresses.domain(F.col("host")),
                "suffix": addresses.suffix(F.col("host")),
            }
        )
    )
    domains = sum_votes(hosts, "host_share", "domain_votes", "domain")
    suffixes = sum_votes(hosts, "host_share", "suffix_votes", "suffix")
    corpus_votes = F.lit(sum_votes(hosts, "host_share", "votes").first()[0])

    tld = F.substring_index("suffix", ".", -1)
    country_odds = (
        F.when(
            tld.isin(*COUNTRY_SUFFIXES.get(language, ())), config.country_odds
        ).otherwise(1.0)
        for language in classes
    )
    other_suffix_votes = _subtract_clamped(corpus_votes, F.col("suffix_votes"))
    prior = normalise_weights(
        F.zip_with(
            other_suffix_votes,
            F.array(*country_odds),
            lambda votes, odds: (votes + 1) * odds,
        )
    )
    for parent_col, child_col in (
        ("suffix_votes", "domain_votes"),
        ("domain_votes", "host_share"),
    ):
        prior = normalise_weights(
            _add_weighted(
                _subtract_clamped(F.col(parent_col), F.col(child_col)),
                prior,
                config.smoothing,
            )
        )
    joined = look_up(look_up(hosts, domains, ["domain"]), suffixes, ["suffix"])
    return joined.select("host", "host_votes", prior.alias("above_host"))


def _add_weighted(left: Column, right: Column, weight: float = 1.0) -> Column:
    return F.zip_with(left, right, lambda a, b: a + weight * b)


def _subtract_clamped(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: F.greatest(a - b, F.lit(0.0)))
