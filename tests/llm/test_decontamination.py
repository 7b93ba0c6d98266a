"""Tests for winnowing-based decontamination against a brute-force comparison of all windows."""

import random
import re

import pytest

from seisframe.llm import decontamination
from seisframe.llm.decontamination import (
    OverlapSettings,
    benchmark_overlap,
    drop_contaminated,
)
from seisframe.session import create_local_df
from tests.helpers import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    prose,
)


def make_items_df(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def words_of(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(text, items):
    words = words_of(text)
    hit_positions = set()
    item_ids = []
    for item_id, item in enumerate(map(words_of, items)):
        length = min(13, len(item))
        windows = {
            tuple(item[i : i + length]) for i in range(len(item) - length + 1) if item
        }
        starts = [
            i for i in range(len(words)) if tuple(words[i : i + length]) in windows
        ]
        hit_positions.update(
            position for start in starts for position in range(start, start + length)
        )
        item_ids += [item_id] if starts else []
    return len(words), sorted(hit_positions), item_ids


@pytest.mark.parametrize("gram_words, large_benchmark", [(8, False), (2, True)])
def test_overlap_matches_reference(spark, monkeypatch, gram_words, large_benchmark):
    if large_benchmark:
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(decontamination, "_MAX_FILTER_CELLS", 2)
    rng = random.Random(3)
    items = [prose(rng, n) for n in (3, 12, 13, 14, 40, 60)]
    items += [items[4], f"{items[5][:120]} other", "la " * 20, "WORD", "", None, "..."]
    texts = [*EDGE_CASE_TEXTS[:7], "la " * 50, "la " * 12]
    for item in items[:8] * 4:
        excerpt = " ".join(
            replace_random_words(rng, item, rng.randrange(3)).split()[
                rng.randrange(2) :
            ]
        )
        texts.append(
            f"{prose(rng, rng.randrange(300))}\n{excerpt.replace(' ', ' - ')} {item[:70]}"
        )
    # A window must not match across the boundary between two documents.
    texts += [" ".join(items[2].split()[:6]), " ".join(items[2].split()[6:])]

    benchmark = make_items_df(spark, enumerate(items))
    settings = OverlapSettings(gram_words=gram_words)
    actual = collect_by_doc_id(
        benchmark_overlap(make_documents(spark, texts), benchmark, settings)
    )
    assert len(actual) == len(texts) and 10 < sum(
        row.contaminated for row in actual.values()
    ) < len(texts)
    for doc_id, row in actual.items():
        n_words, hit_positions, item_ids = reference_contamination(texts[doc_id], items)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [
            position for span in row.spans for position in range(span.start, span.end)
        ] == hit_positions
        assert row.contaminated == (
            len(hit_positions) > 0 and 20 * len(hit_positions) >= n_words
        )


def test_passage_shared_by_many_items_matches_once_per_position(spark, monkeypatch):
    hit_counts = []
    original_merged_spans = decontamination._merged_spans

    def spy_merged_spans(hits):
        hit_counts.append(hits.count())
        return original_merged_spans(hits)

    monkeypatch.setattr(decontamination, "_merged_spans", spy_merged_spans)
    instruction = prose(random.Random(5), 42)
    items = make_items_df(
        spark,
        [(None, instruction), *((i, f"{instruction} question{i}") for i in range(300))],
    )
    rows = benchmark_overlap(
        make_documents(spark, [f"{instruction} pause {instruction}"] * 10), items
    ).collect()
    assert [(row.n_hit, row.item_ids) for row in rows] == [(84, list(range(300)))] * 10
    assert hit_counts == [10 * 2 * (42 - 12)]


def test_documents_matching_same_passages_share_one_item_list(spark, monkeypatch):
    list_counts = []
    original_united_items = decontamination._united_items

    def spy_united_items(matched, members):
        list_counts.append(
            (item_lists := original_united_items(matched, members)).count()
        )
        return item_lists

    monkeypatch.setattr(decontamination, "_united_items", spy_united_items)
    even, odd = (prose(random.Random(seed), 20) for seed in (6, 7))
    docs = make_documents(
        spark, [even, odd, f"{even} pause {odd}", f"{odd} pause {even}"] * 25
    )
    rows = collect_by_doc_id(
        benchmark_overlap(docs, make_items_df(spark, enumerate([even, odd] * 20)))
    )
    expected = [range(0, 40, 2), range(1, 40, 2), range(40), range(40)] * 25
    assert [rows[i].item_ids for i in range(100)] == list(
        map(list, expected)
    ) and list_counts == [3]


def test_five_percent_threshold_is_inclusive_and_applied_per_row(spark):
    item = prose(random.Random(4), 13)
    at_threshold, below_threshold = (f"{item} {'other ' * n}" for n in (247, 248))
    docs = make_documents(
        spark,
        [at_threshold, below_threshold, at_threshold, below_threshold],
        ids=[1, 1, None, None],
    )
    assert collect_sorted(
        drop_contaminated(docs, make_items_df(spark, [(None, item)]))
    ) == [(None, below_threshold), (1, below_threshold)]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    items = make_items_df(spark, [(1, "again and " * 7)] * 2)
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert collect_sorted(clean_docs.select("doc_id")) == [
        (i,) for i in (None, 0, 1, 2, 3, 3, 4, 5, 6)
    ]
    assert (
        benchmark_overlap(docs, items.limit(0)).filter("n_hit = 0").count()
        == docs.count()
    )
    assert benchmark_overlap(docs.limit(0), items).isEmpty()
