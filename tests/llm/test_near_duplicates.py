"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random

import pytest

from cartable.llm import banding
from cartable.llm.banding import LSHBands
from cartable.llm.hashing import generate_odd_multipliers, mix64
from cartable.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    super_minhash,
)
from cartable.llm.union_find import find_connected_components
from tests.llm.brute_force import run_reference_sql, cluster_by_jaccard, shingles
from tests.llm.made_up import (
    make_dataframe,
    make_edge_case_rows,
    make_text,
    replace_words,
    make_words,
)
from tests.support import assert_same_rows


def make_near_duplicates(seed, count, max_edits):
    rng = random.Random(seed)
    text = make_text(seed, 100)
    return [
        replace_words(text, *rng.sample(range(0, 100, 9), rng.randint(0, max_edits)))
        for _ in range(count)
    ]


def test_early_stopping_matches_full_permutation_signature():
    def compute_full_signature(elements, n_hashes):
        signature = [1 << 64] * n_hashes
        for element in elements:
            permutation = list(range(n_hashes))
            for rank, hash_value in enumerate(
                mix64(element + generate_odd_multipliers(n_hashes, seed=2)).tolist()
            ):
                swap_index = rank + ((hash_value >> 32) * (n_hashes - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                signature[permutation[rank]] = min(
                    signature[permutation[rank]], rank << 32 | hash_value & 0xFFFFFFFF
                )
        return signature

    sets = [generate_odd_multipliers(size, seed=size) for size in (1, 2, 700, 15, 90)]
    assert super_minhash(sets, 32).tolist() == [
        compute_full_signature(elements, 32) for elements in sets
    ]


def test_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    pools = generate_odd_multipliers(600 * 40, seed=9).reshape(600, 40)
    estimates = (
        super_minhash(list(pools[:, :30]), 64) == super_minhash(list(pools[:, 10:]), 64)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 64


def test_band_tuning_maximises_selectivity_at_target_recall():
    assert LSHBands.tuned(64, 0.8, 0.999) == LSHBands(count=14, rows=4)
    with pytest.raises(ValueError):
        LSHBands.tuned(2, 0.5, 0.999)


@pytest.mark.parametrize("block_shingles", [1 << 19, 1_500])
def test_groups_match_pairwise_reference_regardless_of_block_size(
    spark, block_shingles
):
    chain = [
        " ".join(make_words("chain", 400)[start : start + 100])
        for start in range(0, 200, 5)
    ]
    borderline_texts = [" ".join(make_words("limit", count)) for count in (19, 22, 26)]
    texts = [
        *make_near_duplicates(1, 70, 4),
        *chain,
        *borderline_texts,
        *["Same Two", "same\ttwo", "same", ""] * 3,
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows(), (None, chain[0])]
    groups_df = find_near_duplicate_groups(
        make_dataframe(spark, rows),
        SimilarityConfig(3, 0.85, block_shingles=block_shingles),
    )
    assert_same_rows(groups_df, run_reference_sql("near_duplicates", rows))


def test_texts_that_only_share_a_passage_are_not_compared_across_blocks(
    spark, monkeypatch
):
    compared_node_counts = []
    original_tiles_across_blocks = banding._tiles_across_blocks

    def spy_tiles_across_blocks(members, *args):
        compared_node_counts.append(members.select("node").distinct().count())
        return original_tiles_across_blocks(members, *args)

    monkeypatch.setattr(banding, "_tiles_across_blocks", spy_tiles_across_blocks)
    rows = [(n, f"{make_text('common', 100)} {make_text(n, 30)}") for n in range(150)]
    docs_df = make_dataframe(spark, [*rows, (150, replace_words(rows[7][1], 110))])
    groups_df = find_near_duplicate_groups(
        docs_df, SimilarityConfig(3, 0.85, block_shingles=1_500)
    )
    assert_same_rows(
        groups_df.filter("NOT kept").select("doc_id", "component_id"), [(150, 7)]
    )
    assert compared_node_counts == [2]


def test_keeps_exactly_one_row_per_group(spark):
    rows = [*enumerate(make_near_duplicates(2, 25, 5)), *make_edge_case_rows()]
    component_ids = cluster_by_jaccard([shingles(row[1], 5) for row in rows], "0.8")
    docs_df = make_dataframe(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [rows[i][:2] for i in set(component_ids)],
    )


@pytest.mark.parametrize("links_per_forest", [1_000, 7])
def test_connected_components_are_independent_of_forest_size(spark, links_per_forest):
    edges_df = spark.range(60).selectExpr("id * 7 % 60 AS a", "id * 7 % 60 + 2 AS b")
    assert_same_rows(
        find_connected_components(edges_df, links_per_forest),
        [(node, node % 2) for node in range(2, 62)],
    )
