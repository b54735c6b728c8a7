"""Test the prefix-tree Jaccard join and connected components against an all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenreach.llm import jaccard_join
from screenreach.llm.components import connected_components
from screenreach.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from screenreach.llm.set_trie import find_component_links
from screenreach.llm.shingles import shingle_sets
from screenreach.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    count_by_columns,
)


def find_connected_components(edges) -> dict:
    groups = {}
    for src, dst in edges:
        if src not in groups.get(dst, ()):
            merged = groups.get(src, {src}) | groups.get(dst, {dst})
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items() if node != min(group)}


def find_similar_pairs(sets, threshold: Fraction) -> list:
    return [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(sets, 2)
        if left and len(left & right) >= threshold * len(left | right)
    ]


def cluster_brute_force(rows, shingle_size: int, threshold: Fraction) -> Counter:
    sets = []
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        sets.append((doc_id, {tuple(words[i : i + shingle_size]) for i in starts}))
    component_ids = find_connected_components(
        find_similar_pairs([entry for entry in sets if entry[0] is not None], threshold)
    )
    return Counter(
        (doc_id, len(shingles), component_ids.get(doc_id, doc_id))
        for doc_id, shingles in sets
    )


def generate_near_duplicates() -> list:
    """Generate chains of edited copies above and below the similarity threshold, plus edge cases."""
    rng, texts = random.Random(0), []
    for cluster in range(6):
        versions = [generate_text(cluster, 60 + 25 * cluster).split()]
        for _ in range(25):
            words = list(rng.choice(versions))[rng.randrange(4) :]
            for _ in range(rng.randrange(3)):
                words[rng.randrange(0, len(words), 9)] = rng.choice(["x", "Y"])
            versions.append(words)
        texts += map(" ".join, versions)
    boundary_words = [f"w{n}" for n in range(23)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:20]),
        " ".join(boundary_words[4:]),
    ]
    texts += ["a b", "A\n B", "a b c", "É b", "é b", "ab"]
    return [
        *zip(rng.sample(range(800), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (950, " "),
        (907, "a B"),
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(17, 20), Fraction(1)])
def test_tile_components_match_all_pairs_comparison(threshold):
    rng = random.Random(1)
    for _ in range(60):
        size = rng.choice([3, 12, 200])
        lengths = rng.choices(range(size * 3 // 4, size + 1), k=9)
        shared_tokens = [np.sort(rng.sample(range(size), length)) for length in lengths]
        sets = [
            {*tokens, *[(i, n) for n in range(i % 3)]}
            for i, tokens in enumerate(shared_tokens)
        ]
        labels = rng.sample(range(50), len(sets))
        edges = find_component_links(
            shared_tokens, list(map(len, sets)), labels, threshold
        )
        assert dict(edges) == find_connected_components(
            find_similar_pairs(zip(labels, sets), threshold)
        )


def test_connected_components_handles_long_chain_and_high_degree_node(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *[(n, 5000) for n in range(100, 1600)], (7, 7)]
    edges_df = create_small_dataframe(
        spark, [*edges, (None, 3)], "one long, other long"
    )
    assert dict(connected_components(edges_df).collect()) == find_connected_components(
        edges
    )


def test_groups_match_brute_force(spark):
    result_df = find_near_duplicate_groups(
        create_corpus_df(spark, generate_near_duplicates()), 4, 0.85
    )
    assert count_by_columns(result_df) == cluster_brute_force(
        generate_near_duplicates(), 4, Fraction(85, 100)
    )


def test_second_pass_alone_finds_all_edges_across_small_slices(spark, monkeypatch):
    def shingle_sets_without_first_pass_keys(*args):
        return shingle_sets(*args).withColumn("meetings", F.slice("meetings", 1, 0))

    monkeypatch.setattr(
        jaccard_join, "shingle_sets", shingle_sets_without_first_pass_keys
    )
    monkeypatch.setattr(jaccard_join, "SLICE_SETS", 2)
    result_df = find_near_duplicate_groups(
        create_corpus_df(spark, generate_near_duplicates())
    )
    assert count_by_columns(result_df) == cluster_brute_force(
        generate_near_duplicates(), 5, Fraction(4, 5)
    )


def test_keeps_one_document_from_large_near_duplicate_cluster(spark):
    near_duplicates = [
        (n, f"{generate_text(0, 60)} {n}") for n in range(1700, 1000, -1)
    ]
    deduplicated_df = drop_near_duplicates(
        create_corpus_df(spark, near_duplicates + EDGE_CASE_ROWS)
    )
    expected_df = create_corpus_df(spark, [near_duplicates[-1], *EDGE_CASE_ROWS])
    assert deduplicated_df.columns == expected_df.columns
    assert count_by_columns(deduplicated_df) == count_by_columns(expected_df)


def test_variants_matching_only_their_template_are_not_compared_pairwise(
    spark, monkeypatch
):
    tile_row_counts = []
    original_tiles = jaccard_join._tiles
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda df: tile_row_counts.append(original_tiles(df).count())
        or original_tiles(df),
    )
    monkeypatch.setattr(jaccard_join, "SLICE_SETS", 8)
    template = generate_text(0, 44)
    rows = [
        (n, template + "".join(f" {n}.{word}" for word in range(7))) for n in range(600)
    ]
    result_df = find_near_duplicate_groups(
        create_corpus_df(spark, [*rows, (600, template)])
    )
    assert count_by_columns(result_df, "component_id") == {(0,): 601}
    assert 400 < tile_row_counts[0] < 1000


def test_empty_table(spark):
    assert find_near_duplicate_groups(create_corpus_df(spark, [])).collect() == []
