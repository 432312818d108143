import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from guildhall.llm import jaccard_join, queries, queries_sql
from guildhall.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from guildhall.llm.parity_sketches import ShingleSets, SimilarityConfig
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_matches_sql, sort_rows, values


def get_shingles(text, shingle_size):
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_similar_pairs_brute_force(sets, similarity):
    threshold = Fraction(*similarity.ratio)
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]


def cluster_documents_brute_force(rows, similarity):
    sets = [get_shingles(text, similarity.shingle_words) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in find_similar_pairs_brute_force(sets, similarity):
        merged = groups[left] | groups[right]
        for i in merged:
            groups[i] = merged
    component_ids = (
        min((rows[j][0] for j in group if rows[j][0] is not None), default=None)
        for group in groups
    )
    return sort_rows(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, sets),
            component_ids,
            map(len, groups),
        )
    )


def make_near_duplicate_clusters(seed, sizes):
    """Generate texts by making small edits to earlier ones, so that many pairs are near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for size in sizes:
        cluster = [prose(size, (seed, size)).split()]
        for _ in range(24):
            words = list(rng.choice(cluster))
            start = rng.randrange(len(words) + 1)
            max_edit_words = 1 + size // 4
            words[start : start + rng.randint(0, max_edit_words)] = prose(
                rng.randint(0, max_edit_words), rng.random()
            ).split()
            cluster.append(words)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(0.6, shingle_words=1, first_band=2)],
)
def test_connected_components_match_brute_force(spark, similarity):
    base = prose(44, "edge").split()
    boundary_texts = [
        " ".join(base),
        " ".join(base[:34]),
        " ".join(base[11:]),
        "Tiny TEXT",
        "tiny\ntext",
        "tiny tÉxt",
    ]
    texts = [
        *make_near_duplicate_clusters(1, [3, 12, 40, 200, 1_000]),
        *boundary_texts,
        *[prose(30, "copied")] * 20,
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    assert values(
        near_duplicate_groups(create_documents_df(spark, rows), similarity)
    ) == cluster_documents_brute_force(rows, similarity)


def test_large_cluster_only_needs_comparisons_with_its_centre(spark, monkeypatch):
    template = prose(104, "template").split()
    original_contenders = jaccard_join._contenders
    outlier_counts = []

    def spy_on_contenders(*args):
        members_df = original_contenders(*args)
        outlier_counts.append(members_df.filter("outsider").count())
        return members_df

    def make_variant(doc_id):
        n_unique_words = 20 if doc_id % 2 else 5
        return " ".join(
            [
                *template[:-n_unique_words],
                *(f"{doc_id}.{i}" for i in range(n_unique_words)),
            ]
        )

    monkeypatch.setattr(jaccard_join, "_contenders", spy_on_contenders)
    groups_df = near_duplicate_groups(
        create_documents_df(
            spark, [(doc_id, make_variant(doc_id)) for doc_id in range(4_000)]
        )
    )
    assert values(groups_df, "doc_id", "component_id") == [
        (doc_id, doc_id * (doc_id % 2)) for doc_id in range(4_000)
    ]
    assert outlier_counts == [0]


def test_finds_all_similar_pairs_of_distinct_sets_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TEXT_BYTES_PER_PART", 5_000)
    monkeypatch.setattr(jaccard_join, "TILE_MEMBERS", 4)
    rows = [*enumerate(make_near_duplicate_clusters(3, [2, 30, 1_000])), (99, None)]
    sets = [frozenset(get_shingles(text, 5)) for _, text in rows]
    first_id_by_set = {}
    canonical_ids = [
        first_id_by_set.setdefault(shingles or doc_id, doc_id)
        for (doc_id, _), shingles in zip(rows, sets)
    ]
    pairs_df, members_df = find_similar_pairs(create_documents_df(spark, rows))
    assert values(members_df) == [
        (doc_id, canonical_id) for (doc_id, _), canonical_id in zip(rows, canonical_ids)
    ]
    assert values(pairs_df) == [
        (left, right, len(sets[left] & sets[right]) / len(sets[left] | sets[right]))
        for left, right in find_similar_pairs_brute_force(sets, SimilarityConfig())
        if (canonical_ids[left], canonical_ids[right]) == (left, right)
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.75, 0.9, 1.0])
@pytest.mark.parametrize("first_band", [1, 16, 1024])
def test_sketches_have_no_false_negatives(threshold, first_band):
    similarity = SimilarityConfig(threshold, 1, first_band)
    texts = make_near_duplicate_clusters(2, [1, 2, 3, 4, 6, 9, 17, 33, 70])
    sets = ShingleSets.of(pa.array(texts), 1)
    expected = [get_shingles(text, 1) for text in texts]
    signatures = similarity.signatures(sets)
    bitmaps = sets.bitmaps()
    for left, right in find_similar_pairs_brute_force(expected, similarity):
        band = min(signatures.band[signatures.owner == i].max() for i in (left, right))
        left_mask, right_mask = (
            (signatures.owner == i) & (signatures.band == band) for i in (left, right)
        )
        assert (
            len(set(signatures.key[left_mask]) & set(signatures.key[right_mask]))
            >= signatures.needed[left_mask | right_mask].max()
        )
        hamming_distance = sum(
            word.bit_count() for word in (bitmaps[left] ^ bitmaps[right]).tolist()
        )
        assert hamming_distance <= len(expected[left] ^ expected[right])


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(80, 1)
    rows = [
        (None, text),
        (4, text + " more"),
        (3, text),
        (3, text),
        (3, "other"),
        (8, ""),
        (9, ""),
        (None, None),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "leads", "component_id", "suspect"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "text") == sort_rows(rows[3:])


def test_handles_empty_input(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, samples):
    data_dir = str(samples / "sf0.01")
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir),
        queries_sql.NEAR_DUPLICATE_GROUPS,
        data_dir,
    )
