"""Toxicity, quality and language by held-out accuracy. The insults and the junk are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import asc_nulls_last, col, lit

from seisframe.errors import InvalidModelError
from seisframe.llm import toxicity
from seisframe.llm.classifiers import (
    ClassifierSettings,
    FlatTrees,
    fit_calibration,
    fit_spark_model,
    sample_labelled_docs,
    probability,
)
from seisframe.llm.languages import LanguageSettings, fit_languages, identify_languages
from seisframe.llm.quality import document_statistics, fit_quality, score_quality
from seisframe.llm.texts import Texts
from seisframe.llm.toxicity import (
    Lexicon,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    compute_toxicity_signals,
)
from seisframe.session import create_local_df
from tests.helpers import collect_sorted
from tests.llm.corpora import (
    VOCABULARY,
    make_documents,
    make_edge_case_documents,
    prose,
)

FEW_ROUNDS_SETTINGS = ClassifierSettings(n_rounds=5)
INSULTS = ["blorgwit", "snarfoid", "gronkish"]


def make_labelled_documents(spark, make_positive_text, n_rows=600):
    """Return documents and labels for the first two thirds of them. Every fourth document is a positive example."""
    rng = random.Random(13)
    texts = [
        (prose if i % 4 else make_positive_text)(rng, rng.randrange(40, 200))
        for i in range(n_rows)
    ]
    labels = create_local_df(
        spark,
        [(i, int(i % 4 == 0)) for i in range(2 * n_rows // 3)],
        "doc_id long, label int",
    )
    return make_documents(spark, texts), labels


def holdout_accuracy(scores):
    return (
        scores.where("doc_id >= 400")
        .selectExpr("avg(int((score >= 0.5) = (doc_id % 4 = 0)))")
        .first()[0]
    )


def assert_scores_edge_cases(spark, score_fn):
    scores = [
        row.score
        for row in score_fn(make_edge_case_documents(spark))
        .orderBy(asc_nulls_last("doc_id"))
        .collect()
    ]
    assert (
        len(scores) == 10
        and all(0 <= value <= 1 for value in scores)
        and scores[0] == scores[1]
    )
    assert score_fn(make_documents(spark, [])).isEmpty()


def test_flat_trees_match_spark_model(spark):
    features = np.random.default_rng(14).integers(0, 9, (400, 3)).astype(float)
    labels = (features[:, 0] > 6) | (features[:, 1] + features[:, 2] > 10)
    rows = zip(range(400), features.tolist(), labels.astype(int).tolist())
    rows = create_local_df(
        spark, rows, "doc_id long, features array<double>, label int"
    )
    model = fit_spark_model(rows, FEW_ROUNDS_SETTINGS)
    expected = model.transform(
        rows.withColumn("features", array_to_vector(col("features")))
    ).collect()
    actual = probability(FlatTrees.of(spark, model).log_odds(features))
    np.testing.assert_allclose(
        actual, [row.probability[1] for row in expected], rtol=1e-12
    )


def test_sample_is_bounded_and_ignores_partitioning_and_invalid_labels(spark):
    docs = make_documents(spark, ["text"] * 500)
    settings = ClassifierSettings(max_rows=40)
    labels = docs.selectExpr(
        "doc_id",
        "CASE doc_id % 4 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE doc_id % 2 END AS label",
    )
    sample = collect_sorted(sample_labelled_docs(docs, labels, settings))
    assert len(sample) == 40 and all(doc_id % 4 > 1 for doc_id, _, _ in sample)
    assert (
        collect_sorted(
            sample_labelled_docs(
                docs.union(docs), labels.union(labels).repartition(7), settings
            )
        )
        == sample
    )


def test_toxicity_model_learns_from_labels_and_detects_obfuscated_terms(spark):
    docs, labels = make_labelled_documents(
        spark, lambda rng, n: prose(rng, n, VOCABULARY + INSULTS * 30)
    )
    model = fit_toxicity(docs, labels, FEW_ROUNDS_SETTINGS)
    assert holdout_accuracy(score_toxicity(docs, model)) >= 0.97
    assert (np.diff(model.calibration[1]) >= 0).all()

    clean_text = prose(random.Random(15), 60)
    unseen_docs = make_documents(
        spark,
        [clean_text, f"{clean_text} BL0RGW1T, $narfoid! gr0nki5h snarf01d bl0rgwit"],
    )
    assert [row.doc_id for row in drop_toxic(unseen_docs, model).collect()] == [0]
    assert (
        drop_toxic(make_edge_case_documents(spark), model).collect()
        == make_edge_case_documents(spark).collect()
    )
    assert_scores_edge_cases(spark, lambda df: score_toxicity(df, model))


def test_folds_keep_all_sampled_documents_and_lexicon_matches_reference(spark):
    rng = random.Random(16)
    footer = prose(rng, 40)
    texts = [
        f"{prose(rng, 45, VOCABULARY + INSULTS * 20 * (i % 4 == 0))} {footer}"
        for i in range(200)
    ]
    rows = [
        (i, int(i % 4 == 0 or i >= 200), text)
        for i, text in enumerate(texts + [texts[0]] * 30)
    ]
    sample = toxicity._assign_folds(
        create_local_df(spark, rows, "doc_id long, label int, text string")
    )
    assert (
        sample.count() == 230
        and sample.select("family", "fold").distinct().count() == 200
    )

    log_ratios = Counter()
    for _, label, text in rows[:200]:
        for word in set(re.findall(r"\w+", text.lower())):
            log_ratios[word] += math.log(0.9 / 0.25 if label else 0.1 / 0.75)
    hashes = Texts.of(pa.array(list(log_ratios))).spaced_words().hashes().view(np.int64)
    weights = toxicity._learn_lexicons(sample, 0.25, max_terms=1_000)[-1].lookup(hashes)
    assert weights == pytest.approx(
        [value * (value >= 3.5) for value in log_ratios.values()], abs=0.05
    )
    assert all(log_ratios[word] > 20 for word in INSULTS)
    with pytest.raises(InvalidModelError, match="max_terms"):
        toxicity._learn_lexicons(sample, 0.25, max_terms=2)


def test_calibration_matches_isotonic_regression_formula(spark):
    rng = np.random.default_rng(17)
    grid = np.arange(-6.0, 7.0)
    log_odds = rng.uniform(-5, 5, 40)
    labels = (rng.random(40) < probability(log_odds / 2)).astype(int)
    curve = fit_calibration(
        create_local_df(spark, zip(log_odds, labels), "log_odds double, label int")
    )
    x, y = np.array(sorted([*zip(log_odds, labels), *zip(grid, probability(grid))])).T
    expected = [
        max(min(y[a : b + 1].mean() for b in range(i, len(y))) for a in range(i + 1))
        for i in range(len(y))
    ]
    assert np.interp(x, *curve) == pytest.approx(expected, abs=0.001)


def test_toxicity_signals_match_known_values():
    word_hashes = Texts.of(pa.array(["blorg"])).spaced_words().hashes().view(np.int64)
    texts = pa.array(["YOUR bl0rg!! a b c d e f g blorg", "you", ""])
    signals = compute_toxicity_signals(
        Lexicon(pd.Index(word_hashes), np.array([12.0])), texts
    )
    expected = {
        "word_density_2": 0.2,
        "word_hits_3": 0,
        "addressed_hit_share": 0.5,
        "capital_rate": 0.2,
        "shout_rate": 0.1,
        "repeated_exclamation_rate": 0.1,
        "obfuscated_hit_rate": 0.1,
    }
    assert {name: signals[name][0] for name in expected} == expected
    assert not any(values[2] for values in signals.values())


def test_quality_model_separates_spam_from_prose(spark):
    def make_spam(rng, n_words):
        return rng.choice([" | ", "### ", " buy buy buy "]).join(
            prose(rng, n_words).split()
        )

    docs, labels = make_labelled_documents(spark, make_spam)
    model = fit_quality(
        docs, labels.withColumn("label", 1 - col("label")), FEW_ROUNDS_SETTINGS
    )
    assert (
        holdout_accuracy(
            score_quality(docs, model).withColumn("score", 1 - col("score"))
        )
        >= 0.97
    )
    assert_scores_edge_cases(spark, lambda df: score_quality(df, model))


def test_document_statistics_match_known_values():
    statistics = document_statistics(pa.array(["Go go | é1\nend.\nend.", "end.", ""]))
    expected = {
        "characters": 20,
        "words": 6,
        "stutter_share": 2 / 6,
        "letterless_word_share": 1 / 6,
        "repeated_line_share": 1 / 3,
        "unfinished_line_share": 1 / 3,
        "digit_share": 1 / 20,
    }
    assert {name: statistics[name][0] for name in expected} == expected
    assert not any(values[2] for values in statistics.values())


def test_document_statistics_match_python_reference():
    def reference_statistics(text):
        def mean(values):
            return np.mean(values) if values else 0

        def duplicate_rate(items):
            return mean([item in items[:i] for i, item in enumerate(items)])

        words = [word.decode() for word in text.encode().lower().split()]
        lines = re.findall(r"[^\r\n]+", text)
        byte_lengths = [len(word.encode()) for word in words]
        trigrams = list(zip(words, words[1:], words[2:]))
        predicates = (str.isalpha, str.isupper, str.isdigit, "#|€".__contains__)
        return [
            *(
                len(text),
                len(words),
                len(lines),
                *(mean(list(map(predicate, text))) for predicate in predicates),
            ),
            *(
                mean(byte_lengths),
                max(byte_lengths, default=0),
                mean([length <= 3 for length in byte_lengths]),
            ),
            mean([not word[0].isalnum() and not word[-1].isalnum() for word in words]),
            sum(len(run.encode()) >= 3 for run in re.findall("[.!,#|€]+", text))
            / max(len(words), 1),
            mean([word[-1] in ".!?" for word in words]),
            mean(
                [
                    word == next_word
                    for word, next_word in zip(words, [*words[1:], None])
                ]
            ),
            *(
                duplicate_rate(words),
                duplicate_rate(trigrams),
                duplicate_rate(lines),
                len(words) / max(len(lines), 1),
            ),
            *(
                mean([len(line.encode()) < 30 for line in lines]),
                mean([line[-1] not in ".!?" for line in lines]),
            ),
        ]

    rng, fragments = random.Random(18), [
        *"aAbÉé東7.!,#|€\n\r\t",
        *" " * 6,
        "go on go on ",
        "line\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(300)]
    actual = np.column_stack(list(document_statistics(pa.array(texts)).values()))
    np.testing.assert_allclose(actual, list(map(reference_statistics, texts)))


def test_empty_labels_give_zero_toxicity_and_neutral_quality(spark):
    docs = make_edge_case_documents(spark)
    labels = create_local_df(spark, [], "doc_id long, label int")
    assert {
        row.score for row in score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    } == {0.0}
    assert {
        row.score for row in score_quality(docs, fit_quality(docs, labels)).collect()
    } == {0.5}


def test_classifiers_train_on_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS label")
    toxicity_model = fit_toxicity(docs, labels, FEW_ROUNDS_SETTINGS)
    quality_model = fit_quality(docs, labels, FEW_ROUNDS_SETTINGS)
    assert_scores_edge_cases(spark, lambda df: score_toxicity(df, toxicity_model))
    assert_scores_edge_cases(spark, lambda df: score_quality(df, quality_model))


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (
            "en",
            "The thing is that nothing with the weather was worth thinking through, or with schnitzel",
        ),
        ("de", "Der Schnee schmilzt schnell und die Schüler schreiben schlecht"),
        ("el", "Η θάλασσα είναι ήσυχη σήμερα"),
        (None, "the der the der"),
        ("xx", None),
    ]
    return fit_languages(create_local_df(spark, rows, "lang string, text string"))


def test_language_id_prefers_known_words_and_backs_off_to_ngrams(spark, languages):
    cases = {
        "SCHNITZEL": "en",
        "schnüren schreit": "de",
        "thinker": "en",
        "ΘΑ": "el",
        "12 + 3": "und",
        None: "und",
    }
    rows = (
        identify_languages(make_documents(spark, list(cases)), languages)
        .orderBy("doc_id")
        .collect()
    )
    assert languages.languages == ["en", "de", "el"]
    assert [row.lang_pred for row in rows] == list(cases.values())
    assert all(
        row.score == 0 if row.lang_pred == "und" else row.score > 0.5 for row in rows
    )


def test_language_id_uses_full_text(spark, languages):
    text = "the weather " * 5_000 + "der schnee " * 9_000
    assert (
        identify_languages(make_documents(spark, [text]), languages).first().lang_pred
        == "de"
    )
    assert_scores_edge_cases(spark, lambda df: identify_languages(df, languages))


def test_language_model_limits_collected_entries_and_handles_unlabelled_input(spark):
    rng = random.Random(16)
    docs = make_documents(spark, [prose(rng, 500) for _ in range(20)]).selectExpr(
        "*", "string(doc_id % 2) AS lang"
    )
    model = fit_languages(docs, LanguageSettings(broadcast_entries=100))
    assert 0 < len(model.scorer.common.key) <= 100 < model.rare.count()
    unlabelled = make_edge_case_documents(spark)
    assert {
        row.lang_pred
        for row in identify_languages(unlabelled, fit_languages(unlabelled)).collect()
    } == {"und"}


def test_broadcast_entries_are_independent_of_corpus_size(spark):
    text = "often " * 2_000 + prose(random.Random(17), 1_000)
    corpora = (
        make_documents(spark, [text] * n).withColumn("lang", lit("aa")) for n in (1, 30)
    )
    small, large = (
        fit_languages(docs, LanguageSettings(broadcast_entries=100)).scorer
        for docs in corpora
    )
    np.testing.assert_array_equal(small.common.key, large.common.key)

    rare_words = large.scan(
        pa.array(["often new NEW often odd new", "", "often", "new"])
    )["rare_words"].to_pylist()
    word_counts = [
        sorted((word["text"], word["n"]) for word in words) for words in rare_words
    ]
    assert word_counts == [[("new", 3), ("odd", 1)], [], [], [("new", 1)]]


def reference_languages(
    training: dict[str, str], texts: list[str]
) -> list[tuple[str, float]]:
    def get_features(word, order):
        return (
            [
                f" {word} "[start : start + order]
                for start in range(len(word) + 3 - order)
            ]
            if order
            else [word]
        )

    def compute_weights(order):
        counts = [
            Counter(f for word in text.split() for f in get_features(word, order))
            for text in training.values()
        ]
        totals = np.array([count.total() for count in counts])
        frequencies = {
            f: np.array([count[f] for count in counts]) / totals
            for f in set().union(*counts)
        }
        return {
            f: np.log(np.maximum(1, 10 * totals.max() * frequency))
            for f, frequency in frequencies.items()
        }

    def score_word(word):
        matches = (
            [
                weights[order][f]
                for f in get_features(word, order)
                if f in weights[order]
            ]
            for order in (0, 4, 3, 2, 1)
        )
        return np.mean(next(filter(None, matches)), axis=0)

    weights = [compute_weights(order) for order in range(5)]
    means = [
        np.mean([score_word(word) for word in text.split()], axis=0) for text in texts
    ]
    return [
        (list(training)[mean.argmax()], 1 / np.exp(mean - mean.max()).sum())
        for mean in means
    ]


def test_language_id_matches_reference_across_broadcast_sizes(spark, many_partitions):
    rng = random.Random(18)
    alphabets = {"aa": "abcdef", "bb": "defghé", "cc": "aghθλ"}

    def make_text(letters, n_words):
        return " ".join(
            "".join(rng.choices(letters, k=rng.randrange(1, 7))) for _ in range(n_words)
        )

    training = {
        lang: make_text(letters, 150 * len(letters))
        for lang, letters in alphabets.items()
    }
    texts = [
        make_text(letters + "z", rng.randrange(5, 30))
        for letters in [*alphabets.values()] * 15
    ]
    texts += [max(text.split(), key=len) for text in training.values()] + [
        make_text("aghθλ", 3_000).replace(" ", "")
    ]
    training_df = create_local_df(spark, training.items(), "lang string, text string")
    models = [
        fit_languages(training_df, LanguageSettings(broadcast_entries=n))
        for n in (0, 500, 100_000)
    ]
    first, *others = (
        collect_sorted(identify_languages(make_documents(spark, texts), model))
        for model in models
    )

    expected_languages, expected_scores = zip(*reference_languages(training, texts))
    assert (
        others == [first, first]
        and tuple(row[1] for row in first) == expected_languages
    )
    np.testing.assert_allclose([row[2] for row in first], expected_scores, atol=1e-3)
