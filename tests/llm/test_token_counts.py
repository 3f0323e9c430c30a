import random
from collections import Counter

import pytest

from embergrid.llm import queries
from embergrid.llm.token_counts import (
    ATTRIBUTION_RULES,
    SENTENCE_PATTERN,
    count_tokens,
    join_fields,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    stored,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

SECTIONED_DOCS_SCHEMA = "doc_id bigint, text string, sections array<struct<name string, start bigint, end bigint>>"


def expected_attribution(encoder, doc_id, text, sections, rule):
    """Compute the expected token count rows by mapping each character to its section."""
    text, sections = text or "", sorted(sections, key=lambda section: section[1])
    section_by_pos = {
        pos: index
        for index, (_, start, end) in reversed(list(enumerate(sections)))
        for pos in range(start, end)
    }
    char_positions = iter(
        [pos for pos, character in enumerate(text) for _ in character.encode()]
    )
    assigned = Counter()
    crossing = Counter()
    tokens = encoder.decode_tokens_bytes(encoder.encode_ordinary(text))
    for token in tokens:
        overlaps = Counter(
            section_by_pos[pos]
            for pos in sorted({next(char_positions) for _ in token})
            if pos in section_by_pos
        )
        if overlaps:
            selected = {
                "first": min(overlaps),
                "last": max(overlaps),
                "largest": max(overlaps, key=overlaps.get),
            }[rule]
            assigned[selected] += 1
            crossing[selected] += len(overlaps) > 1
    counts = [
        (index, section[0], assigned[index], crossing[index])
        for index, section in enumerate(sections)
    ]
    return [
        (doc_id, len(tokens), len(tokens) - assigned.total(), *row)
        for row in counts or [(None,) * 4]
    ]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_random_sections_with_gaps_and_overlaps(
    spark, vocabulary, library_encoder, rule
):
    rng = random.Random(2)

    def random_sections(text):
        spans = [
            sorted(rng.choices(range(len(text or "") + 1), k=2))
            for _ in range(rng.randrange(7))
        ]
        return [(f"s{i}", start, end) for i, (start, end) in enumerate(spans)]

    rows = [
        (i, text, random_sections(text))
        for i, text in enumerate([*EDGE_CASE_TEXTS, "internationalization"] * 12)
    ]
    counts_df = count_tokens(
        with_conflicting_columns(
            make_df(spark, rows, SECTIONED_DOCS_SCHEMA), "n_tokens", "name"
        ),
        vocabulary,
        rule,
    )
    expected = [
        expected_row
        for row in rows
        for expected_row in expected_attribution(library_encoder, *row, rule)
    ]
    assert collect_rows(counts_df.drop("start", "end")) == expected
    assert any(expected_row[-1] for expected_row in expected)


def test_null_reversed_and_out_of_bounds_sections(spark, vocabulary):
    rows = [
        (None, "one two", None),
        (1, "one two", [None]),
        (1, "one two", [("late", 3, 99), ("early", -5, None)]),
        (2, "one two", [("reversed", 5, 2)]),
    ]
    assert collect_rows(
        count_tokens(make_df(spark, rows, SECTIONED_DOCS_SCHEMA), vocabulary)
    ) == [
        (None, 2, 2, *[None] * 6),
        (1, 2, 0, 0, None, 0, 7, 2, 0),
        (1, 2, 0, 0, "early", 0, 7, 2, 0),
        (1, 2, 0, 1, "late", 7, 7, 0, 0),
        (2, 2, 2, 0, "reversed", 5, 5, 0, 0),
    ]
    assert (
        collect_rows(
            count_tokens(make_df(spark, [], SECTIONED_DOCS_SCHEMA), vocabulary)
        )
        == []
    )


def test_joined_fields_are_tokenized_as_one_text(spark, vocabulary):
    records_df = make_df(
        spark,
        [(1, "Hello", "big world"), (2, None, "big")],
        "doc_id int, title string, body string",
    )
    counts_df = count_tokens(
        join_fields(records_df, ["title", "body"], ": "), vocabulary
    )
    assert collect_rows(
        counts_df.select("doc_id", "name", "n_tokens", "unassigned_tokens")
    ) == [
        (1, "title", 1, 1),
        (1, "body", 2, 1),
        (2, "title", 0, 1),
        (2, "body", 1, 1),
    ]


def test_long_text_is_fully_attributed(spark, vocabulary, library_encoder):
    text = ". ".join(random_text(i, 10) for i in range(30_000))
    counts_df = count_tokens(
        documents(spark, [text]), vocabulary, pattern=SENTENCE_PATTERN
    )
    totals_df = counts_df.selectExpr(
        "count(*)", "sum(n_tokens)", "max(end)", "sum(n_crossing) > 0"
    )
    assert collect_rows(totals_df) == [
        (30_000, len(library_encoder.encode_ordinary(text)), len(text), True)
    ]


def test_paragraph_counts_sum_to_document_totals(spark, data_dir, library_encoder):
    totals_df = (
        queries.paragraph_token_counts(spark, data_dir)
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    texts = stored(data_dir, "documents", "doc_id", "text")
    assert sorted(collect_rows(totals_df)) == [
        (i, len(library_encoder.encode_ordinary(text))) for i, text in texts
    ]
