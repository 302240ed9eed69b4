"""Tests for the Jaccard similarity join and its helpers against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from loanloom.llm import components, fingerprints, metric_join
from loanloom.llm.components import connected_components
from loanloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from loanloom.runtime.literals import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    assign_random_ids,
    generate_words,
    sliding_windows,
    split_words,
)
from tests.support import assert_rows, to_tuples


def find_similar_pairs(
    shingle_sets: dict[int, set], percent: int
) -> list[tuple[int, int]]:
    pairs = combinations([item for item in shingle_sets.items() if item[1]], 2)
    return [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if 100 * len(a & b) >= percent * len(a | b)
    ]


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        generate_words(rng, 1)[0] if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def test_groups_and_link_counts_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(fingerprints, "RECORDS_PER_BUCKET", 20_000)
    rng = random.Random(0)
    boilerplate = generate_words(rng, 30)
    original = generate_words(rng, 90)
    long_doc = generate_words(rng, 30_000)
    chain_words = generate_words(rng, 300)
    texts = [replace_random_words(rng, original, rng.randrange(4)) for _ in range(230)]
    texts += [boilerplate + generate_words(rng, rng.randrange(12)) for _ in range(30)]
    texts += [chain_words[start : start + 100] for start in range(0, 200, 10)]
    texts += [
        long_doc,
        replace_random_words(rng, long_doc, 500),
        long_doc[:20_000],
        chain_words[:7],
        chain_words[:8],
        chain_words[:9],
        ["a", "b"],
    ]
    rows = assign_random_ids(
        rng,
        [
            *EDGE_CASE_TEXTS * 2,
            "A \n B",
            "a b c",
            *[" ".join(original)] * 40,
            *map(" ".join, texts),
        ],
    )

    words_by_id = {doc_id: split_words(lower(text)) for doc_id, text in rows}
    shingle_sets = {
        doc_id: set(sliding_windows(words, min(5, len(words)))) if words else set()
        for doc_id, words in words_by_id.items()
    }
    links = find_similar_pairs(shingle_sets, 75)
    link_counts = Counter(node for link in links for node in link)
    roots = find_connected_components(list(shingle_sets), links)
    docs_df = documents(spark, [*rows, *rows[-9:] * 2, (None, rows[-1][1])])
    groups_df = group_near_duplicates(docs_df, count_links=True).drop(
        "text_hash", "n_rows"
    )
    assert_rows(
        groups_df,
        [
            (doc_id, len(shingles), roots[doc_id], link_counts[doc_id])
            for doc_id, shingles in shingle_sets.items()
        ],
    )


@pytest.mark.parametrize("percent", [75, 90])
def test_recursive_partitioning_counts_each_similar_pair_exactly_once(
    spark, monkeypatch, percent
):
    monkeypatch.setattr(metric_join, "BLOCK_WEIGHT", 6000)
    rng = random.Random(percent)
    starts = [rng.choice((0, rng.randrange(60))) for _ in range(250)]
    shingle_sets = {
        doc_id: set(rng.sample(range(start, start + 50), 48))
        for doc_id, start in enumerate(starts)
    }
    rows = [
        (doc_id, len(shingles), 1 + doc_id % 3, sorted(shingles), 0)
        for doc_id, shingles in shingle_sets.items()
    ]
    sets_df = create_local_df(
        spark,
        rows,
        "doc_id long, n_shingles long, n_copies long, shared array<long>, island long",
    )

    actual_rows = to_tuples(
        metric_join.similarity_self_join(sets_df, percent, count_links=True)
    )
    links = find_similar_pairs(shingle_sets, percent)
    actual_counts = Counter()
    expected_counts = Counter()
    for doc_id, _, n_links in actual_rows:
        actual_counts[doc_id] += n_links
    for id_a, id_b in links:
        expected_counts.update({id_a: 1 + id_b % 3, id_b: 1 + id_a % 3})
    assert actual_counts == expected_counts
    assert find_connected_components(
        list(shingle_sets), [row[:2] for row in actual_rows]
    ) == find_connected_components(list(shingle_sets), links)


def make_overlapping_sets(spark, size_expr: str):
    """Build sets that share exactly 100 shingles, with total sizes given by the SQL expression ``size_expr``."""
    columns = (
        "id AS doc_id",
        "1L AS n_copies",
        "sequence(1L, 100L) AS shared",
        "0 AS island",
    )
    return spark.range(3000).selectExpr(*columns, f"bigint({size_expr}) AS n_shingles")


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(metric_join, "BLOCK_WEIGHT", 6000)
    links_df = metric_join.similarity_self_join(
        make_overlapping_sets(spark, "105"), 75, count_links=True
    )
    assert_rows(links_df, [(doc_id, 0, 2999) for doc_id in range(3000)])


def test_star_shaped_cluster_is_joined_in_one_step(spark):
    sets_df = make_overlapping_sets(
        spark, "CASE id WHEN 7 THEN 100 WHEN 0 THEN 134 ELSE 133 END"
    )
    assert_rows(
        metric_join.similarity_self_join(sets_df, 75, count_links=False),
        [(doc_id, 1) for doc_id in range(1, 3000)],
    )


def test_initial_regions_prune_candidates_by_set_size(spark):
    sets_df = make_overlapping_sets(
        spark, "CASE WHEN id = 0 THEN 100 WHEN id < 1000 THEN 110 ELSE 133 + id % 2 END"
    )
    region_sizes_df = (
        metric_join._build_initial_regions(sets_df, 75)
        .groupBy("region", "side")
        .count()
    )
    assert_rows(
        region_sizes_df, [("0/close", 0, 1000), ("0/loose", 1, 1), ("0/loose", 2, 1000)]
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_similarity_join_matches_brute_force_for_mixed_set_sizes_and_overlaps(
    spark, count_links
):
    rng = random.Random(3)
    shared_by_id = {
        doc_id: range(rng.randrange(6), 24 + rng.randrange(10)) for doc_id in range(300)
    }
    shingle_sets = {
        doc_id: {(doc_id // 10, shingle) for shingle in shared}
        | {(-1, doc_id, edit) for edit in range(rng.randrange(11))}
        for doc_id, shared in shared_by_id.items()
    }
    rows = [
        (doc_id, len(shingle_sets[doc_id]), 1, list(shared), doc_id // 10)
        for doc_id, shared in shared_by_id.items()
    ]
    sets_df = create_local_df(
        spark,
        rows,
        "doc_id long, n_shingles long, n_copies long, shared array<long>, island long",
    )

    actual_rows = to_tuples(metric_join.similarity_self_join(sets_df, 75, count_links))
    links = find_similar_pairs(shingle_sets, 75)
    assert find_connected_components(
        list(shingle_sets), [row[:2] for row in actual_rows]
    ) == find_connected_components(list(shingle_sets), links)
    if count_links:
        actual_counts = Counter(
            doc_id for doc_id, _, n_links in actual_rows for _ in range(n_links)
        )
        assert actual_counts == Counter(node for link in links for node in link)


def test_connected_components_merges_chains_and_stars_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 1)
    nodes = random.Random(0).sample(range(-200, 200), 150)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((max(nodes[70:]), node) for node in nodes[70:]),
        (nodes[65], nodes[65]),
    ]
    components_df = connected_components(
        create_local_df(spark, edges * 2, "one bigint, other bigint")
    )
    assert_rows(
        components_df,
        [
            (node, root)
            for node, root in find_connected_components(nodes, edges).items()
            if node != root
        ],
    )


def test_keeps_one_row_with_lowest_id_per_group_and_preserves_ungrouped_rows(spark):
    rows = [
        (1, "first"),
        (2, "second"),
        (3, "first"),
        (3, "second"),
        (4, "FIRST"),
        (4, "FIRST"),
        (None, "first"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, [*rows, rows[0]]))
    assert_rows(
        deduped_df.select("doc_id", "region"),
        [(1, "clash"), (2, "clash"), (3, "clash"), (None, "clash")],
    )


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
