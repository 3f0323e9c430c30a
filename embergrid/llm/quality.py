"""Document quality rules and rejection of hosts with high failure rates.

Only built-in Spark functions are used. Texts are read once and never shuffled.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.functions.binding import bind, expand_struct
from embergrid.llm import addresses
from embergrid.scaling.joins import look_up
from embergrid.scaling.workspace import materialise

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "[#*$%&|<>]+"
_WINDOW = 3
# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality and host failure rate."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_dup_line_percent: int = 50
    max_symbols_per_100_words: int = 10
    mean_word_length: tuple[int, int] = (3, 12)
    max_host_failure_rate: float = 0.5
    # Posterior standard deviations by which a host's failure rate must exceed the threshold for rejection.
    host_margin: float = 2.0

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the fields of :func:`text_measures`."""
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeat_word_percent * n_words,
            "repeated_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_line_percent * F.col("n_lines"),
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


class BetaPrior(NamedTuple):
    """A beta prior on failure rates, parameterised by its mean and its pseudo-count of documents."""

    mean: float
    strength: float


def evaluate_document_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for each row of (``doc_id``, ``text``, ``source``).

    ``source`` is a URL, a host or any other source identifier; subdomains roll up to their domain.
    ``failed_rules`` lists the rules that the text fails, and ``base_failed`` flags text that is too
    short or too repetitive. A document is kept if it passes every rule and its host is not rejected.

    Null text is treated as empty, so it is too short. Documents without a source are evaluated on their
    text alone. Every row is counted, including duplicates, regardless of id. Empty input returns no rows.
    """
    failures = rules.failures()
    host = bind(addresses.site(F.col("source")), addresses.domain)
    metrics = materialise(
        docs.select(
            "doc_id", host.alias("host"), expand_struct(text_measures(F.col("text")))
        )
    )
    doc_quality = metrics.withColumns(
        {
            "base_failed": failures["too_short"] | failures["repeated_words"],
            "failed_rules": F.concat_ws(
                ",", *(F.when(failed, name) for name, failed in failures.items())
            ),
        }
    )
    host_quality = evaluate_host_quality(doc_quality, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    return (
        look_up(doc_quality, host_quality, ["host"], "left")
        .fillna({"host_rejected": False})
        .withColumn("kept", (F.col("failed_rules") == "") & ~F.col("host_rejected"))
    )


def evaluate_host_quality(
    doc_quality: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``n_docs``, ``n_failed``, the smoothed ``host_failure_rate`` and ``host_rejected`` per ``host``.

    The rate is the posterior mean under a prior fitted to all hosts, so a small host is not rejected
    for a few bad documents. A host is rejected if the lower credible bound on its rate exceeds both
    the threshold and the prior mean.
    """
    hosts = materialise(
        doc_quality.filter(F.col("host") != "")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.col("failed_rules") != "").alias("n_failed"),
        )
    )
    prior = fit_prior(hosts)
    posterior_strength = F.col("n_docs") + prior.strength
    rate = (F.col("n_failed") + prior.mean * prior.strength) / posterior_strength
    lower_bound = rate - rules.host_margin * F.sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    return hosts.withColumns(
        {
            "host_failure_rate": rate,
            "host_rejected": lower_bound > max(rules.max_host_failure_rate, prior.mean),
        }
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to (``n_docs``, ``n_failed``) by the method of moments (Kleinman, 1973).

    Hosts are weighted equally, so a large host cannot dominate the prior. Between-host variance is
    estimated by subtracting sampling noise from the variance of the observed rates.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, noise = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH
    if not variance or noise == 1:
        return BetaPrior(mean or 0.0, max_strength)
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return BetaPrior(mean, min(max(strength, min_strength), max_strength))


def text_measures(text: Column) -> Column:
    """Return a struct of quality metrics for the full text. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words and ``n_symbols`` counts the characters ``#*$%&|<>``.
    ``n_lines`` counts non-blank lines, of which ``n_dup_lines`` duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any three-word window that occurs more than once.
    """
    text = F.coalesce(text, F.lit(""))

    def compute_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.length(text)
            - F.length(F.regexp_replace(text, _SYMBOLS, "")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_covered_words(_find_repeated_windows(words)),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return bind(
        F.regexp_extract_all(text, F.lit(_WORD), 0),
        lambda words: bind(
            lines, lambda bound_lines: compute_metrics(words, bound_lines)
        ),
    )


def _find_adjacent_duplicates(sorted_items: Column, key) -> Column:
    """Return the elements of a sorted array that have the same ``key`` as an adjacent element."""
    return bind(
        sorted_items,
        lambda items: F.filter(
            items,
            lambda item, i: key(item).isin(
                key(F.get(items, i - 1)), key(F.get(items, i + 1))
            ),
        ),
    )


def _find_repeated_windows(words: Column) -> Column:
    """Return the sorted start positions of windows that occur more than once, in O(n log n) time.

    Sorting integers with a window's hash in the high bits and its position in the low bits finds
    candidates cheaply. Only those candidates are then sorted by their words to rule out hash collisions.
    """

    def get_window(start: Column) -> list[Column]:
        return [F.get(words, start + i) for i in range(_WINDOW)]

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    packed = F.transform(
        F.slice(words, _WINDOW, F.size(words)),
        lambda _, start: F.shiftleft(F.xxhash64(*get_window(start)), 31).bitwiseOR(
            start
        ),
    )
    candidates = _find_adjacent_duplicates(
        F.sort_array(packed), lambda item: F.shiftright(item, 31)
    )
    repeated = _find_adjacent_duplicates(
        F.sort_array(F.transform(candidates, unpack_window)), lambda item: item["words"]
    )
    return F.sort_array(repeated["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by at least one window, given ``starts`` in ascending order."""
    increments = bind(
        starts,
        lambda positions: F.transform(
            positions,
            lambda start, i: F.least(start - F.get(positions, i - 1), F.lit(_WINDOW)),
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda total, n: total + n)
