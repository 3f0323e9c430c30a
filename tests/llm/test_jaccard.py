import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from embergrid.llm import jaccard, queries
from embergrid.llm.jaccard import near_duplicate_groups, similarity_classes
from embergrid.llm.prefix_tree import build_tree, find_similar_sets
from embergrid.scaling import joins
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    split_whitespace,
    documents,
    apply_random_edits,
    lower_ascii,
    random_text,
    stored,
    with_conflicting_columns,
)
from tests.support import collect_rows


def brute_force_components(texts, width, percent):
    shingle_sets = []
    for words in (split_whitespace(lower_ascii(text)) for text in texts):
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    components, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        passes_size_filter = 100 * min(len(a), len(b)) >= percent * max(
            len(a), len(b), 1
        )
        if passes_size_filter and (100 + percent) * len(a & b) >= percent * (
            len(a) + len(b)
        ):
            n_links[i], n_links[j] = n_links[i] + 1, n_links[j] + 1
            min_label, max_label = sorted((components[i], components[j]))
            components = [
                min_label if label == max_label else label for label in components
            ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), components, n_links)
    )


rank_sets = st.lists(
    st.tuples(
        st.sets(
            st.sampled_from([0, 1, 2, 3, 62, 63, 64, 65, 127, 128, 300]), min_size=1
        ),
        st.integers(0, 2),
    ),
    min_size=1,
    max_size=9,
)


@settings(max_examples=300, deadline=None)
@given(rank_sets, rank_sets, st.sampled_from([1, 30, 50, 75, 100]))
def test_prefix_tree_search_matches_brute_force(indexed_sets, probe_sets, percent):
    def make_block(sets):
        return [np.array(sorted(s)) for s, _ in sets], np.array(
            [len(s) + n_unshared for s, n_unshared in sets]
        )

    expected = [
        [100 * len(a & b) >= percent * (len(a | b) + x + y) for b, y in probe_sets]
        for a, x in indexed_sets
    ]
    assert (
        find_similar_sets(
            *make_block(indexed_sets), *make_block(probe_sets), percent
        ).tolist()
        == expected
    )


def test_sets_with_common_prefix_share_tree_path():
    (node,) = build_tree(
        [np.array(s) for s in ([1, 2, 5, 6], [1, 2], [1, 2, 3])], np.array([4, 2, 3])
    )
    assert (node.label.tolist(), node.ending, node.most_left, node.least_size) == (
        [1, 2],
        [1],
        2,
        2,
    )
    assert [child.label.tolist() for child in node.children] == [[3], [5, 6]]


def make_edge_case_corpus():
    chain_words = random_text("chain", 400).split()
    passage = random_text("passage", 90)
    long_text = random_text("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("two words", "a a a", "A  a\ta\na a a"),
        *(" ".join(chain_words[:n]) for n in (10, 11, 12, 13, 14)),
        *(" ".join(chain_words[start : start + 100]) for start in range(100, 300, 4)),
        *(apply_random_edits(random_text("crowd", 120), i, i % 5) for i in range(150)),
        *(apply_random_edits(random_text(i // 3, 70), i, i % 3) for i in range(90)),
        *(f"{passage} {random_text(i, i % 14)}" for i in range(60)),
        *(
            f"{random_text(f'form {n}', 60)} {random_text(f'{n} {i}', n)}"
            for n in (1, 4, 5, 10, 12)
            for i in range(4)
        ),
        *(random_text(f"form {n}", 60) for n in (4, 10)),
        *(
            long_text,
            apply_random_edits(long_text, 1, 200),
            f"{long_text[:200_000]} {random_text('tail', 30_000)}",
        ),
    ]
    random.Random(1).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, percent, block_sets, broadcast_bytes",
    [(3, 90, 256, 1 << 25), (5, 80, 9, -1), (1, 50, 40, 1 << 25)],
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, width, percent, block_sets, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    texts = make_edge_case_corpus()
    docs = with_conflicting_columns(
        documents(spark, texts), "component_id", "shingles", "fingerprint", "set_id"
    )
    result_df = similarity_classes(docs, width, percent, block_sets)
    assert sorted(collect_rows(result_df)) == brute_force_components(
        texts, width, percent
    )


def test_templated_documents_collapse_to_one_set_before_tree_join(spark, monkeypatch):
    set_counts = []
    original_join = jaccard._join_in_blocks
    monkeypatch.setattr(
        jaccard,
        "_join_in_blocks",
        lambda sets_df, *args: set_counts.append(sets_df.count())
        or original_join(sets_df, *args),
    )
    text = F.concat(F.lit(f"{random_text('form', 60)} "), "id")
    result_df = similarity_classes(
        spark.range(10_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    )
    assert collect_rows(result_df.groupBy("component_id", "n_links").count()) == [
        (0, 9_999, 10_000)
    ]
    assert set_counts == [1]


@pytest.fixture
def small_crowds(monkeypatch):
    monkeypatch.setattr(jaccard, "CROWD_BLOCKS", 1)


def make_near_duplicate_clusters():
    """Build two overlapping near-duplicate clusters and a disjoint third, with 0 to 5 edits per copy."""
    words = random_text("crowds", 130).split()
    originals = [" ".join(words[:120]), " ".join(words[10:]), random_text("apart", 80)]
    texts = [
        apply_random_edits(text, f"{n} {i}", i % 6)
        for n, text in enumerate(originals)
        for i in range(150)
    ]
    texts += [*texts[:40], *EDGE_CASE_TEXTS]
    random.Random(2).shuffle(texts)
    return texts


def test_link_counts_match_brute_force_for_dense_clusters_and_outliers(
    spark, small_crowds
):
    texts = make_near_duplicate_clusters()
    result_df = similarity_classes(documents(spark, texts), block_sets=16)
    assert sorted(collect_rows(result_df)) == brute_force_components(texts, 5, 80)


def test_near_duplicate_groups_match_brute_force_components(spark, small_crowds):
    texts = [*make_near_duplicate_clusters(), *make_edge_case_corpus()]
    result_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts), "linked", "circle"),
        block_sets=16,
    )
    assert sorted(collect_rows(result_df)) == [
        (*row, n_links > 0) for *row, n_links in brute_force_components(texts, 5, 80)
    ]


@pytest.mark.parametrize(
    "join, n_edits", [(similarity_classes, 2), (near_duplicate_groups, 4)]
)
def test_large_near_duplicate_cluster_generates_no_block_pairs(
    spark, monkeypatch, join, n_edits
):
    block_pair_counts = []
    original_pair_blocks = jaccard._meetings
    monkeypatch.setattr(
        jaccard,
        "_meetings",
        lambda assignments_df: block_pair_counts.append(
            original_pair_blocks(assignments_df).count()
        )
        or original_pair_blocks(assignments_df),
    )
    words = random_text("original", 200).split()
    rng = random.Random(3)
    edit_positions = [
        set(),
        *(set(rng.sample(range(200), n_edits)) for _ in range(2_999)),
    ]
    texts = [
        " ".join("edit" if i in positions else word for i, word in enumerate(words))
        for positions in edit_positions
    ]
    result_df = join(documents(spark, texts), block_sets=32)
    assert collect_rows(result_df.groupBy("component_id").count()) == [(0, 3_000)]
    assert block_pair_counts == [0]


def test_shared_boilerplate_does_not_cause_bucket_skew(spark, monkeypatch):
    bucketing_results = []
    original_assign_buckets = jaccard._homes
    monkeypatch.setattr(
        jaccard,
        "_homes",
        lambda *args: bucketing_results.append(original_assign_buckets(*args))
        or bucketing_results[-1],
    )

    def make_phrase(name, n_words):
        return " ".join(f"{name}-{i}" for i in range(n_words))

    # Each text shares each of its three suffix phrases with one other text, so no two collapse into one set.
    suffix_names = (
        (f"a{i // 2}", f"b{(i + 1) // 2}", f"c{i % 1_500}") for i in range(3_000)
    )
    texts = [
        " ".join(
            [make_phrase("passage", 164), *(make_phrase(name, 12) for name in names)]
        )
        for names in suffix_names
    ]
    result_df = similarity_classes(documents(spark, texts))
    assert collect_rows(result_df.groupBy("n_links").count()) == [(0, 3_000)]
    assert [max_bucket_size for _, max_bucket_size in bucketing_results] == [2]


@pytest.mark.parametrize("percent", [60, 80, 100])
def test_small_sets_near_threshold_match_brute_force(spark, percent):
    rng, texts = random.Random(percent), []
    for group_id in range(150):
        words = [f"{group_id}-{i}" for i in range(10)]
        texts += [" ".join(rng.sample(words, rng.randint(6, 10))) for _ in range(4)]
    result_df = similarity_classes(
        documents(spark, texts), width=1, percent=percent, block_sets=1
    )
    assert sorted(collect_rows(result_df)) == brute_force_components(texts, 1, percent)


def test_handles_null_and_duplicate_ids(spark):
    duplicate_text = random_text(1, 14)
    unique_text = random_text(2, 14)
    docs = documents(
        spark,
        [
            duplicate_text,
            duplicate_text,
            duplicate_text,
            unique_text,
            random_text(3, 14),
        ],
        [5, 5, None, 5, None],
    )
    expected = [
        (5, 10, 5, 0),
        (5, 10, 5, 2),
        (5, 10, 5, 2),
        (None, 10, 5, 2),
        (None, 10, None, 0),
    ]
    assert sorted(collect_rows(similarity_classes(docs)), key=str) == expected


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert collect_rows(similarity_classes(documents(spark, []))) == []
    with pytest.raises(ValueError):
        similarity_classes(documents(spark, []), percent=0)


def test_query_matches_brute_force(spark, data_dir):
    texts = [
        text for _, text in sorted(stored(data_dir, "documents", "doc_id", "text"))
    ]
    assert sorted(
        collect_rows(queries.jaccard_components(spark, data_dir))
    ) == brute_force_components(texts, 3, 90)
