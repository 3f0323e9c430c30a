import random
import re
from collections import Counter

import pytest

from embergrid.llm import quality, queries
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    split_whitespace,
    documents,
    random_text,
    stored,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def measured(text):
    words = split_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_reference_for_edge_case_borderline_and_long_texts(spark):
    rng = random.Random(3)
    half_repeated = " ".join(
        [random_text(1, 25), random_text(2, 50), random_text(1, 25)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("ab  \n#", k=rng.randrange(90))) for _ in range(200)),
        *(
            random_text(0, 49),
            random_text(0, 50),
            half_repeated,
            half_repeated.replace(random_text(2, 50), random_text(2, 49)),
        ),
        f"{random_text(5, 100_000)}\n{random_text(6, 200_000)}\n{random_text(5, 100_000)}",
        "spam " * 200_000,
    ]
    quality_df = quality.evaluate_document_quality(
        with_conflicting_columns(documents(spark, texts), "host", "kept", "n_words")
    )
    assert collect_rows(quality_df.orderBy("doc_id").select(*METRIC_COLUMNS)) == list(
        map(measured, texts)
    )


def test_failed_rules_are_reported_by_name(spark):
    # Synthetic texts, deliberately corrupted and keyed by the rule they should fail.
    texts = {
        "": random_text(1, 80),
        "too_short": random_text(1, 20),
        "repeated_words": " ".join([random_text(1, 30)] * 3),
        "repeated_lines": random_text(1, 80) + "\nmenu" * 4,
        "symbols": random_text(1, 80).replace(" ", "$ "),
        "word_length": random_text(1, 80).replace(" ", "zzzzzzzzzz "),
    }
    quality_df = quality.evaluate_document_quality(
        documents(spark, list(texts.values()))
    )
    assert collect_rows(
        quality_df.orderBy("doc_id").select("failed_rules", "kept")
    ) == [(r, not r) for r in texts]


def test_rejects_low_quality_domain_but_keeps_domain_with_few_samples(spark):
    def make_host_rows(source, n_good, n_bad):
        texts = [random_text(i, 60) for i in range(n_good)] + ["too short"] * n_bad
        return [(None, text, "en", source, 0) for text in texts]

    rows = [
        *(
            row
            for i in range(30)
            for row in make_host_rows(f"site{i}.example", 18, i % 4)
        ),
        *make_host_rows("https://a.junk.test/page", 2, 30),
        *make_host_rows("WWW.b.junk.test:8080", 2, 30),
        *make_host_rows("unlucky.test", 1, 2),
        *make_host_rows(None, 1, 60),
    ]
    quality_df = quality.evaluate_document_quality(
        make_df(spark, rows, DOCUMENTS_SCHEMA)
    )
    passing_rows = (
        quality_df.filter("failed_rules = ''")
        .select("host", "kept", "host_failure_rate")
        .collect()
    )
    assert quality_df.count() == len(rows)
    assert Counter(row.host for row in passing_rows if not row.kept) == {"junk.test": 4}
    failure_rates = {row.host: row.host_failure_rate for row in passing_rows}
    assert (
        failure_rates["site0.example"] > 0
        and failure_rates["unlucky.test"] < 0.5
        and failure_rates[""] is None
    )


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = random.Random(5)
    hosts = [(rng.randint(1, 60), rng.betavariate(4, 16)) for _ in range(4000)]
    counts = [(n, sum(rng.random() < rate for _ in range(n))) for n, rate in hosts]
    prior = quality.fit_prior(
        make_df(spark, [*counts, (10**9, 10**9)], "n_docs bigint, n_failed bigint")
    )
    assert prior.mean == pytest.approx(
        0.2, abs=0.01
    ) and prior.strength == pytest.approx(20, rel=0.25)


def test_handles_empty_input(spark):
    assert collect_rows(quality.evaluate_document_quality(documents(spark, []))) == []


def test_query_matches_reference_metrics_and_quality_labels(spark, data_dir):
    result_df = queries.host_quality(spark, data_dir).orderBy("doc_id")
    assert collect_rows(result_df.select(*METRIC_COLUMNS)) == [
        measured(text) for (text,) in stored(data_dir, "documents", "text")
    ]
    kept_by_doc_id = dict(
        collect_rows(result_df.filter("NOT base_failed").select("doc_id", "kept"))
    )
    assert all(
        kept_by_doc_id[i] == bool(label)
        for i, label in stored(data_dir, "labels", "doc_id", "quality")
        if i in kept_by_doc_id
    )
