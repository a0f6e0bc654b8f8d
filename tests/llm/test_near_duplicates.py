from itertools import combinations

import pytest

from playmart import scratch
from playmart.llm import queries, sql
from playmart.llm.buckets import replicate_to_tiles
from playmart.llm.minhash import MinHash
from playmart.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    collect_sorted_by_id,
    find_connected_components,
    make_docs_from_texts,
    replace_random_words,
    generate_text,
    make_docs_from_rows,
)
from tests.support import arrow_to_multiset, to_multiset, run_sql


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def compute_expected_clusters(texts, threshold_percent):
    shingle_sets = [get_shingles(text) for text in texts]

    def is_similar(left, right):
        return shingle_sets[left] and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= threshold_percent * len(shingle_sets[left] | shingle_sets[right])

    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(
            find_connected_components(len(shingle_sets), is_similar)
        )
    ]


def test_clusters_edge_case_texts_and_threshold_boundary_pairs(spark):
    words = generate_text(1, 104).split()
    long_text = generate_text(2, 150_000)
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    short_texts = ["A b", "a\t\x0bB ", "b a", "a", "É", "é", "a b", "x " * 50, "x " * 9]
    texts = [
        None,
        "",
        " \n",
        None,
        *short_texts,
        " ".join(words),
        at_threshold,
        below_threshold,
        long_text,
        replace_random_words(long_text, 3, 99),
    ]
    actual = collect_sorted_by_id(
        find_near_duplicates(make_docs_from_texts(spark, *texts))
    )
    assert actual == compute_expected_clusters(texts, 80)
    assert [row.kept for row in actual[-5:]] == [True, False, True, True, False]


def test_clusters_stay_connected_when_buckets_span_many_blocks(spark, no_broadcast):
    original = generate_text(4, 300)
    variants = [replace_random_words(original, seed, seed % 9) for seed in range(150)]
    variants_without_original = [
        replace_random_words(generate_text(5, 300), seed, 3) for seed in range(40)
    ]
    chain = [replace_random_words(original, 0, 7)]
    for seed in range(20):
        chain.append(replace_random_words(chain[-1], 1000 + seed, 3))
    texts = chain[::2] + variants + variants_without_original + chain[1::2]
    clusters_df = find_near_duplicates(
        make_docs_from_texts(spark, *texts), MinHash(percent=85), block_documents=8
    )
    assert collect_sorted_by_id(clusters_df) == compute_expected_clusters(texts, 85)


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(6, 200)
    other_text = generate_text(7, 200)
    expected_rows = [
        (-3, replace_random_words(text, 1, 1)),
        (7, other_text),
        (8, None),
        (9, None),
        (None, text),
        (None, text),
    ]
    docs_df = make_docs_from_rows(
        spark, (5, text), (2**62, text), (7, other_text), *expected_rows
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        make_docs_from_rows(spark, *expected_rows)
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_docs_from_texts(spark)).isEmpty()


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_lsh_bands_bound_false_negative_rate(percent):
    minhash = MinHash(percent)
    false_negative_rate = (1 - (percent / 100) ** minhash.band_rows) ** (
        minhash.hashes // minhash.band_rows
    )
    assert false_negative_rate <= minhash.miss_chance
    assert 0 < minhash.least_agreement <= minhash.hashes * percent / 100


def test_tiles_cover_all_pairs_except_within_cliques(spark):
    cliques = [None] * 12 + [1] * 60 + [2] * 9
    rows = [(0, member_id, 1, clique) for member_id, clique in enumerate(cliques)] + [
        (1, 0, 1, 1),
        (1, 1, 1, 1),
    ]
    members_df = spark.createDataFrame(
        rows, "bucket long, id long, weight int, clique long"
    )
    with scratch.temporary_folder(spark) as scratch_dir:
        tiled_rows = replicate_to_tiles(members_df, 6, scratch_dir).collect()
    block_by_id = {row.id: row.block for row in tiled_rows}
    tile_assignments = {(row.id, row.low_block, row.high_block) for row in tiled_rows}
    assert len(tile_assignments) == len(tiled_rows) and {
        row.bucket for row in tiled_rows
    } == {0}
    for pair in combinations(range(len(cliques)), 2):
        tile = sorted(block_by_id[member_id] for member_id in pair)
        in_same_clique = (
            cliques[pair[0]] is not None and cliques[pair[0]] == cliques[pair[1]]
        )
        assert (
            all((member_id, *tile) in tile_assignments for member_id in pair)
            != in_same_clique
        )


def test_minhash_dedup_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sql.NEAR_DUPLICATE_DOCUMENTS_SQL, sample_dir)
    assert to_multiset(queries.minhash_dedup(spark, sample_dir)) == arrow_to_multiset(
        expected
    )
