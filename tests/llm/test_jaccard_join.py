"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import re
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicmart.llm import jaccard_join
from civicmart.llm.components import connected_components
from civicmart.llm.divide_skip import InvertedIndex
from civicmart.llm.jaccard_join import drop_near_duplicates, similarity_groups
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)


def brute_force_jaccard(texts, shingle_words, threshold):
    def get_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }

    sets = list(map(get_shingles, texts))
    min_similarity = Fraction(str(threshold))
    neighbours = [
        [
            j
            for j, b in enumerate(sets)
            if i != j and a and len(a & b) >= min_similarity * len(a | b)
        ]
        for i, a in enumerate(sets)
    ]
    component = {}
    for start in range(len(sets)):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component:
                component[node] = start
                stack += neighbours[node]
    return [
        (i, len(sets[i]), component[i], len(neighbours[i])) for i in range(len(sets))
    ]


def make_synthetic_corpus():
    rng = Random(5)

    def mutate_text(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
        return " ".join(words)

    chain = [generate_prose(1, 100)]
    for _ in range(40):
        chain.append(mutate_text(chain[-1], 1))
    cluster = [
        mutate_text(generate_prose(2, 120), rng.randint(0, 4)) for _ in range(120)
    ]
    shared_suffix = [
        generate_prose(seed, seed % 25) + " " + generate_prose(3, 100)
        for seed in range(100, 150)
    ]
    short_texts = [" ".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(80)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        *chain,
        *cluster,
        *shared_suffix,
        *short_texts,
    ]
    texts += [
        generate_prose(4, 50),
        generate_prose(4, 50).upper().replace(" ", "\n "),
    ] * 15
    rng.shuffle(texts)
    return texts


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=14),
    st.integers(1, 8),
)
def test_divide_skip_finds_sets_meeting_overlap_threshold(sets, min_overlap):
    probe, *indexed = sets
    set_ids, elements = np.transpose(
        [(i, e) for i, members in enumerate(indexed) for e in members]
    )
    actual = InvertedIndex(elements, set_ids).search(
        np.array(list(probe)), min_overlap, len(indexed)
    )
    overlaps = [(i, len(probe & members)) for i, members in enumerate(indexed)]
    assert list(zip(*actual)) == [pair for pair in overlaps if pair[1] >= min_overlap]


@pytest.mark.parametrize(
    ("width", "threshold", "block"), [(4, 0.85, 5_000), (2, 0.5, 1 << 17)]
)
def test_groups_and_link_counts_match_brute_force(spark, width, threshold, block):
    texts = make_synthetic_corpus()
    options = {"shingle_words": width, "threshold": threshold, "block_shingles": block}
    groups = similarity_groups(make_documents(spark, texts), **options)
    assert collect_sorted_rows(groups) == brute_force_jaccard(texts, width, threshold)


def test_deduplication_keeps_lowest_id_per_brute_force_group(spark):
    texts = make_synthetic_corpus()
    deduped_df = drop_near_duplicates(
        make_documents(spark, texts), block_shingles=3_000
    )
    assert collect_sorted_rows(deduped_df, "doc_id") == sorted(
        {row[2:3] for row in brute_force_jaccard(texts, 5, 0.8)}
    )


def test_deduplicates_large_cluster_without_comparing_all_block_pairs(
    spark, monkeypatch
):
    original_search = jaccard_join._search
    pair_counts = []

    def spy_search(blocks, pairs, threshold):
        pair_counts.append(pairs.count())
        return original_search(blocks, pairs, threshold)

    monkeypatch.setattr(jaccard_join, "_search", spy_search)
    texts = [f"{generate_prose(1, 100)} {number}" for number in range(600)]
    deduped_df = drop_near_duplicates(
        make_documents(spark, texts), block_shingles=7_100
    )
    assert collect_sorted_rows(deduped_df, "doc_id") == [(0,)]
    assert pair_counts == [30, 0]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def join_range(*bounds):
        return " ".join(map(str, range(*bounds)))

    prefix = join_range(1_000, 151_000)
    texts = [join_range(17), join_range(20), join_range(100, 116), join_range(100, 120)]
    texts += [prefix, f"{prefix} the end", f"{prefix} {join_range(200_000, 240_000)}"]
    groups = similarity_groups(
        make_documents(spark, texts), shingle_words=1, threshold=0.85
    )
    assert [row[2] for row in collect_sorted_rows(groups)] == [0, 0, 2, 3, 4, 4, 6]


def test_deduplication_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (2, "b"),
        (None, "c"),
        (None, "c"),
        (5, None),
        (6, None),
    ]
    docs = make_documents(
        spark, [text for _, text in rows], doc_id=[doc_id for doc_id, _ in rows]
    )
    docs = with_conflicting_columns(docs, "leader", "digest", "first")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    actual = collect_sorted_rows(deduped_df, "doc_id", "text")
    assert actual == [(None, "c"), (2, "a"), (2, "b"), (5, None), (6, None)]


def test_empty_input_returns_no_rows(spark):
    assert similarity_groups(make_documents(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(200).tolist()
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 600)), (7, 7)]
    actual = collect_sorted_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    )
    assert actual == [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
