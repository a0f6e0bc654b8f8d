import numpy as np
import pytest

from playmart.llm import queries, sql
from playmart.llm.binary_codes import Quantiser, l2_normalize
from playmart.llm.embedding_duplicates import find_embedding_duplicates
from tests.llm.corpus import collect_sorted_by_id, find_connected_components
from tests.support import arrow_to_multiset, to_multiset, run_sql


def make_embeddings_df(spark, rows):
    rows = [(vec_id, vector, "clash", "clash") for vec_id, vector in rows]
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, id string, vector string"
    )


def test_matches_brute_force_on_clusters_chains_and_near_threshold_pairs(
    spark, no_broadcast
):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((500, 64)))

    def sample_around(centres, count, noise_std):
        return centres + noise_std * rng.standard_normal((count, 64))

    chain = l2_normalize(
        base_vectors[3] + np.cumsum(0.03 * rng.standard_normal((30, 64)), axis=0)
    )
    tight_cluster = sample_around(base_vectors[0], 400, 0.018)
    loose_cluster = sample_around(base_vectors[1], 150, 0.03)
    exact_duplicates = [base_vectors[2]] * 90
    vectors = np.concatenate(
        [
            base_vectors,
            sample_around(base_vectors[100:300], 200, 0.041),
            chain,
            tight_cluster,
            loose_cluster,
            exact_duplicates,
        ]
    )
    vectors = rng.permutation(vectors) * rng.uniform(0.5, 2, (len(vectors), 1))
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    roots = find_connected_components(len(vectors), lambda i, j: adjacency[i, j])
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, enumerate(vectors.tolist())), block_vectors=64
    )
    assert collect_sorted_by_id(result_df) == [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]


def test_zero_and_invalid_vectors_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1e-300, 2e-300]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (23, [1.0, 2.0, 0.0]),
        (24, [-1.0, -2.0]),
        (None, [1.0, 2.0]),
    ]
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 23, 24]
    ]
    expected_cluster = [(vec_id, 2, 20, vec_id == 20) for vec_id in (20, 21, 22)]
    assert collect_sorted_by_id(
        find_embedding_duplicates(make_embeddings_df(spark, rows))
    ) == sorted(expected_singletons + expected_cluster)


def test_empty_table(spark):
    assert find_embedding_duplicates(make_embeddings_df(spark, [])).isEmpty()


@pytest.mark.parametrize("dimensions", [8, 64, 150])
def test_similarity_estimates_are_unbiased_with_predicted_deviation(dimensions):
    pair = np.zeros((2, dimensions))
    pair[:, :2] = [(1, 0), (0.95, np.sqrt(1 - 0.95**2))]
    z_scores = []
    for seed in range(300):
        quantiser = Quantiser(dimensions, seed)
        codes, factors = quantiser.encode(pair)
        estimate = (
            quantiser.decode(codes, factors, 0)[0]
            @ quantiser.decode(codes, factors, 1)[1]
        )
        z_scores.append(
            (estimate - 0.95) / quantiser.deviation(factors[0, 0], factors[1, 1], 0.95)
        )
    assert abs(np.mean(z_scores)) < 0.2
    assert 0.85 < np.std(z_scores) < 1.15


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sql.NEAR_DUPLICATE_EMBEDDINGS_SQL, sample_dir)
    assert to_multiset(queries.embedding_dedup(spark, sample_dir)) == arrow_to_multiset(
        expected
    )
