"""Test best-fit packing against a linear scan of the bins, and packed tokens against their source documents."""

import random
from collections import Counter, defaultdict

import pytest

from seisframe.llm.packing import (
    PackingSettings,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from seisframe.session import create_local_df
from tests.helpers import collect_sorted
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    prose,
)


def reference_packing(items, capacity):
    bins, placements = [], []
    for size, source, cluster in items:
        candidates = [
            (capacity - used, bin_index)
            for bin_index, bin_items in enumerate(bins)
            if (used := sum(item[0] for item in bin_items)) + size <= capacity
            and (source is None or source not in [item[1] for item in bin_items])
            and (cluster is None or cluster not in [item[2] for item in bin_items])
        ]
        free_space, bin_index = min(candidates, default=(capacity, len(bins)))
        bins += [[]] if bin_index == len(bins) else []
        bins[bin_index].append((size, source, cluster))
        placements.append((bin_index, capacity - free_space))
    return placements


def test_assigns_each_item_to_best_fitting_compatible_bin():
    rng = random.Random(8)
    sources = ["hot"] * 4 + [None, *"abcdefg"]
    clusters = [None, *range(30)]
    items = [
        (rng.randint(1, 100), rng.choice(sources), rng.choice(clusters))
        for _ in range(600)
    ]
    assert pack_best_fit(*zip(*items), 100) == reference_packing(items, 100)


@pytest.mark.parametrize("capacity", [1, 7, 8])
def test_handles_item_sizes_up_to_bin_capacity(capacity):
    rng = random.Random(capacity)
    items = [(rng.randint(1, capacity), rng.choice("aab"), None) for _ in range(200)]
    assert pack_best_fit(*zip(*items), capacity) == reference_packing(items, capacity)


@pytest.mark.parametrize("doc_id", [5, None])
def test_duplicate_rows_do_not_skew_shards(spark, tokenizer, doc_id):
    docs_df = make_documents(
        spark, ["again"] * 3_000 + ["once"], [doc_id] * 3_000 + [6]
    )
    settings = PackingSettings(
        source_column=None, cluster_column="text", shard_bytes=200_000
    )
    shard_sizes = Counter(
        piece.sequence_id >> 32
        for piece in pack_documents(docs_df, tokenizer, settings).collect()
    )
    assert shard_sizes.total() == 3_001 and max(shard_sizes.values()) < 500


def test_packs_every_token_once_and_separates_related_documents(
    spark, tokenizer, library_ids
):
    rng = random.Random(9)
    settings = PackingSettings(capacity=128, shard_bytes=100_000)
    texts = [prose(rng, rng.randrange(1, 120)) for _ in range(300)] + [
        prose(rng, 8)
    ] * 60
    rows = [
        (i, text, "hot" if i % 3 == 0 else f"site{i % 17}")
        for i, text in enumerate(texts)
    ]
    docs_df = create_local_df(spark, rows, "doc_id long, text string, source string")
    packed_df = pack_documents(docs_df, tokenizer, settings)

    tokens_by_doc = defaultdict(list)
    pieces_by_sequence = defaultdict(list)
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        tokens_by_doc[piece.doc_id] += piece.token_ids
        pieces_by_sequence[piece.sequence_id].append(piece)
    assert list(tokens_by_doc.values()) == list(map(library_ids, texts))
    assert sum(map(len, tokens_by_doc.values())) > 0.93 * 128 * len(pieces_by_sequence)
    for sequence in assemble_sequences(packed_df).collect():
        pieces = pieces_by_sequence[sequence.sequence_id]
        assert len(sequence.token_ids) <= 128
        assert (
            len({piece.source for piece in pieces})
            == len({texts[piece.doc_id] for piece in pieces})
            == len(pieces)
        )
        assert all(
            sequence.token_ids[p.offset : p.offset + p.n_tokens] == p.token_ids
            for p in pieces
        )
    assert collect_sorted(
        pack_documents(docs_df.repartition(5), tokenizer, settings)
    ) == collect_sorted(packed_df)


def test_clusters_by_text_similarity_regardless_of_doc_id(
    spark, tokenizer, library_ids
):
    rng = random.Random(10)
    first_text = prose(rng, 120)
    second_text = prose(rng, 120)
    near_duplicates = [
        replace_random_words(rng, text, 1)
        for text in (first_text, second_text)
        for _ in range(40)
    ]
    # These share two thirds of their words with the first cluster, which is below the similarity threshold.
    partial_matches = [
        " ".join([*first_text.split()[:80], prose(rng, 40)]) for _ in range(10)
    ]
    texts = near_duplicates + partial_matches
    expected_clusters = [0] * 40 + [1] * 40 + list(range(2, 12))
    doc_ids = [None] * 40 + [i % 7 for i in range(50)]
    pieces = pack_documents(
        make_documents(spark, texts, doc_ids),
        tokenizer,
        PackingSettings(source_column=None),
    ).collect()

    tokens = [tuple(library_ids(text)) for text in texts]
    assert Counter(
        (piece.doc_id, tuple(piece.token_ids)) for piece in pieces
    ) == Counter(zip(doc_ids, tokens))
    labelled_pieces = [
        (expected_clusters[tokens.index(tuple(piece.token_ids))], piece)
        for piece in pieces
    ]
    assert len({(label, piece.sequence_id) for label, piece in labelled_pieces}) == len(
        texts
    )
    assert (
        len({(label, piece.cluster) for label, piece in labelled_pieces})
        == len({piece.cluster for piece in pieces})
        == 12
    )


def test_cluster_column_overrides_derived_clusters(spark, tokenizer):
    docs_df = make_documents(spark, ["same"] * 6).selectExpr(
        "*", "if(doc_id < 2, 'twins', NULL) AS family"
    )
    packed_df = pack_documents(
        docs_df, tokenizer, PackingSettings(source_column=None, cluster_column="family")
    )
    assert [row.sequence_id for row in packed_df.orderBy("doc_id").collect()] == [
        0,
        1,
        0,
        0,
        0,
        0,
    ]


def test_handles_edge_case_rows_and_empty_input(spark, tokenizer, library_ids):
    docs_df = make_edge_case_documents(spark)
    pieces = pack_documents(docs_df, tokenizer).drop("token_ids").collect()
    assert sum(piece.n_tokens for piece in pieces) == sum(
        len(library_ids(row.text)) for row in docs_df.collect()
    )
    assert sorted(piece.doc_id for piece in pieces if piece.sequence_id is None) == [
        0,
        1,
        2,
    ]
    assert len({piece.sequence_id for piece in pieces if piece.doc_id == 3}) == 2
    assert (
        pack_documents(docs_df.filter("doc_id = 0"), tokenizer).first().token_ids == []
    )
    assert pack_documents(docs_df.limit(0), tokenizer).isEmpty()
