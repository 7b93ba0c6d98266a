"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
from itertools import combinations

import pytest

from seisframe.llm import linking, near_duplicates
from seisframe.llm.components import connected_components
from seisframe.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from seisframe.session import create_local_df
from tests.helpers import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    prose,
)


def reference_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def reference_near_duplicates(texts, shingle_words):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(w[i : i + shingle_words])
            for i in range(max(1, len(w) - shingle_words + 1))
            if w
        }
        for w in tokenized
    ]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if shingles[i]
        and 5 * len(shingles[i] & shingles[j]) >= 4 * len(shingles[i] | shingles[j])
    ]
    return [
        (i, len(shingles[i]), root, i == root)
        for i, root in reference_connected_components(
            range(len(shingles)), edges
        ).items()
    ]


@pytest.fixture(scope="module")
def texts():
    """Return groups straddling the similarity threshold, chained edits, shared boilerplate, duplicates and edge cases."""
    rng = random.Random(1)
    originals = [prose(rng, 150) for _ in range(3)]
    boilerplate = prose(rng, 80)
    texts = [
        replace_random_words(rng, text, rng.randrange(14))
        for text in originals
        for _ in range(60)
    ]
    for _ in range(30):
        texts.append(replace_random_words(rng, texts[-1], 2))
    texts += [f"{boilerplate}\n{prose(rng, rng.randrange(5, 60))}" for _ in range(50)]
    texts += [
        originals[0].upper(),
        originals[1].replace(" ", "\n\t"),
        "one two",
        "One  two",
        "two one",
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[originals[2]] * 40]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("length, block_documents", [(5, 1_000), (2, 3)])
def test_clusters_match_reference_across_block_sizes(
    spark, texts, length, block_documents
):
    settings = MinHashSettings(shingle_words=length, block_documents=block_documents)
    assert collect_sorted(
        find_duplicate_clusters(make_documents(spark, texts).repartition(3), settings)
    ) == reference_near_duplicates(texts, length)


def test_similarity_threshold_is_inclusive(spark):
    def make_pair(prefix, n_shared, n_extra):
        words = [f"{prefix}-{i}" for i in range(n_shared + n_extra)]
        return [" ".join(words[:n_shared]), " ".join(words)]

    texts = [
        text
        for i in range(100)
        for text in (*make_pair(f"at{i}", 400, 100), *make_pair(f"below{i}", 400, 101))
    ]
    clusters = find_duplicate_clusters(
        make_documents(spark, texts), MinHashSettings(shingle_words=1)
    )
    assert [row[3] for row in collect_sorted(clusters)] == [
        True,
        False,
        True,
        True,
    ] * 100


def test_templated_pages_scale_linearly_without_missing_duplicates(spark, monkeypatch):
    rng = random.Random(3)
    original_block_pairs = linking._block_pairs
    row_counts = []
    template = prose(rng, 160)

    def spy_block_pairs(members):
        row_counts[-1] += (block_pairs := original_block_pairs(members)).count()
        return block_pairs

    monkeypatch.setattr(linking, "_block_pairs", spy_block_pairs)
    for n_pages in (150, 600):
        pages = [f"{template} {prose(rng, 40)}" for _ in range(n_pages)]
        pages += [
            " ".join([*page.split()[:-20], prose(rng, rng.randint(18, 28))])
            for page in pages[::5]
        ]
        row_counts.append(0)
        clusters = collect_sorted(
            find_duplicate_clusters(
                make_documents(spark, pages), MinHashSettings(block_documents=20)
            )
        )
        assert clusters == reference_near_duplicates(pages, 5) and n_pages < sum(
            row[-1] for row in clusters
        ) < len(pages)
    assert 0 < row_counts[1] <= 5 * row_counts[0]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    duplicate = docs.filter("doc_id = 7").withColumn("doc_id", docs.doc_id + 100)
    deduplicated = drop_near_duplicates(docs.union(duplicate))
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated.select("doc_id", "kept")) == [
        (i, "mine") for i in (None, *range(len(EDGE_CASE_TEXTS)))
    ]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_match_threshold_is_derived_from_miss_probability():
    assert (
        MinHashSettings().match_threshold
        < MinHashSettings(miss_probability=0.01).match_threshold
        < 0.8 * 96
    )
    assert MinHashSettings(similarity=1).match_threshold == 96
    with pytest.raises(ValueError, match="too few"):
        MinHashSettings(coordinates=4)


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.95])
def test_combined_thresholds_stay_within_miss_probability(similarity):
    def probability_below(threshold, n):
        return sum(
            math.comb(n, k) * similarity**k * (1 - similarity) ** (n - k)
            for k in range(threshold)
        )

    settings = MinHashSettings(similarity=similarity)
    prefilter_miss_rate = probability_below(
        settings.first_threshold, settings.first_coordinates
    )
    assert (
        prefilter_miss_rate
        + probability_below(settings.match_threshold, settings.coordinates)
        <= settings.miss_probability
    )


def test_prefilter_prunes_documents_without_minhash_collisions(spark, monkeypatch):
    rng = random.Random(5)
    original_candidate_clusters = near_duplicates._candidate_clusters
    sketch_counts = []

    def spy_candidate_clusters(sketches, settings):
        sketch_counts.append(sketches.count())
        return original_candidate_clusters(sketches, settings)

    monkeypatch.setattr(near_duplicates, "_candidate_clusters", spy_candidate_clusters)
    texts = [prose(rng, 200) for _ in range(200)]
    texts += [replace_random_words(rng, text, 3) for text in texts[:20]]
    assert collect_sorted(
        find_duplicate_clusters(make_documents(spark, texts))
    ) == reference_near_duplicates(texts, 5) and sketch_counts == [40]


def test_connected_components_of_path_and_star_graphs_across_partitions_and_batches(
    spark, conf, many_partitions
):
    conf("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    nodes = random.Random(2).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((10**12, node) for node in nodes[200:]),
        (7_000, 7_000),
    ]
    actual = connected_components(
        create_local_df(spark, edges, "id long, component long"), links_at_once=3
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
