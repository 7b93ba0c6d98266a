"""Score toxicity with calibrated gradient-boosted trees over dense features.

The features are lexicon term densities, proximity to second-person pronouns, and rates of
capitals, punctuation and obfuscated spellings. The lexicon is learned from the labelled data, so it
covers the same languages. To avoid label leakage, training features are computed out of fold: each
document is featurized with a lexicon learned without it or its near duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from seisframe.errors import InvalidModelError
from seisframe.llm.classifiers import (
    ClassifierSettings,
    FlatTrees,
    fit_calibration,
    fit_trees,
    sample_labelled_docs,
    safe_divide,
)
from seisframe.llm.near_duplicates import estimate_duplicate_clusters
from seisframe.llm.texts import (
    CAPITAL,
    LETTER,
    MARK,
    Texts,
    Words,
    segmented_unique,
    derive_text_column,
    map_texts,
    segmented_reduce,
)
from seisframe.operators.arrays import map_rows
from seisframe.storage.scratch import stage

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself yourselves u ur "
    "du dich dir dein deine euch euer "
    "tu toi ton tes vous votre vos "
    "tú tus usted ustedes vosotros"
)
# Leetspeak characters used to evade filters, and the letters they map to.
_LEET_CHARS = "013457@$!"
_LEET_TRANSLATION_TABLE = np.frombuffer(
    bytes.maketrans(_LEET_CHARS.encode(), b"oieastasi"), np.uint8
)

_SECOND_PERSON_WINDOW = 5
_STEM_BYTES = 5
# A term's evidence is a log-likelihood ratio. These thresholds need about 2, 3, 5 and 10 toxic documents and no clean ones.
_EVIDENCE_LEVELS = (3.5, 6.0, 10.0, 20.0)
# Expected fraction of toxic documents among those containing a truly toxic term.
_TOXIC_TERM_PURITY = 0.9
_N_FOLDS = 5


class Lexicon(NamedTuple):
    """Word and stem hashes, each with a toxicity evidence score."""

    terms: pd.Index
    evidence: np.ndarray

    def lookup(self, terms: np.ndarray) -> np.ndarray:
        """Return the evidence score of each term, or 0 for unknown terms."""
        return np.append(self.evidence, 0)[self.terms.get_indexer(terms)]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, trees trained on its features, and a calibration curve from log odds to probability."""

    lexicon: Lexicon
    trees: FlatTrees
    calibration: tuple[np.ndarray, np.ndarray]

    def score(self) -> Column:
        """Return a column with the probability that the full ``text`` is toxic."""

        def score_batch(texts: pa.Array) -> np.ndarray:
            return np.interp(
                self.trees.log_odds(_build_feature_matrix(self.lexicon, texts)),
                *self.calibration,
            )

        return derive_text_column(score_batch, "double")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
    max_terms: int = 2_000_000,
) -> ToxicityModel:
    """Fit a model from ``labels`` (``doc_id``, and ``label`` 1 for toxic text) on a sample of at most ``max_rows``.

    The trees are trained on four fifths of the sample and calibrated on the rest by isotonic regression.
    The lexicon holds every word and stem in the sample that indicates toxicity. It is sent to every task, so
    the fit fails if it exceeds ``max_terms``. If there are no toxic examples, every text scores 0.
    """
    sample = _assign_folds(sample_labelled_docs(docs, labels, settings))
    toxic_rate = sample.agg(avg("label")).first()[0]
    if not toxic_rate:
        return ToxicityModel(
            _build_lexicon([], []), FlatTrees.constant(0), (np.zeros(1), np.zeros(1))
        )

    *out_of_fold_lexicons, lexicon = _learn_lexicons(sample, toxic_rate, max_terms)
    featurized_folds = [
        sample.where(col("fold") == fold).withColumn(
            "features",
            derive_text_column(
                partial(_build_feature_matrix, fold_lexicon), "array<double>"
            ),
        )
        for fold, fold_lexicon in enumerate(out_of_fold_lexicons)
    ]
    features = stage(reduce(DataFrame.union, featurized_folds).drop("text"))
    trees = fit_trees(features.where("fold > 0"), settings)
    holdout = features.where("fold = 0").withColumn(
        "log_odds", map_rows(trees.log_odds, "features", "double")
    )
    return ToxicityModel(lexicon, trees, fit_calibration(holdout))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, including duplicates. Null text counts as empty.

    Texts are never truncated, other columns are ignored, and an empty input returns no rows.
    """
    return docs.select("doc_id", model.score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below the threshold, with all their columns.

    Each row is scored on its full, untruncated text, so duplicates are kept or dropped together. Null text
    counts as empty, and an empty input returns no rows.
    """
    return docs.where(model.score() < threshold)


def compute_toxicity_signals(
    lexicon: Lexicon, column: pa.Array
) -> dict[str, np.ndarray]:
    """Compute the toxicity features of each full text. Empty texts get zeros."""
    texts = Texts.of(column)
    kinds = texts.kinds()
    is_char_start = texts.starts_character()
    words, is_obfuscated = _deobfuscate_words(column)
    n_words, (word_hashes, stem_hashes) = words.per_text(), _hash_words_and_stems(words)
    word_evidence = lexicon.lookup(word_hashes)
    stem_evidence = lexicon.lookup(stem_hashes)
    is_second_person = np.isin(
        word_hashes,
        _hash_words_and_stems(
            _deobfuscate_words(pa.array([SECOND_PERSON_PRONOUNS]))[0]
        )[0],
    )
    is_hit = np.maximum(word_evidence, stem_evidence) >= _EVIDENCE_LEVELS[1]
    n_capitals, n_letters = (
        texts.count(is_char_start & (kinds & kind > 0)) for kind in (CAPITAL, LETTER)
    )
    capital_runs = texts.runs(kinds & CAPITAL > 0)
    exclamation_runs = texts.runs(texts.any_of("!?"))

    signals = {"words": n_words}
    for name, evidence in (("word", word_evidence), ("stem", stem_evidence)):
        signals[f"strongest_{name}"] = segmented_reduce(
            np.maximum, evidence, words.offsets
        )
        for level, threshold in enumerate(_EVIDENCE_LEVELS):
            signals[f"{name}_hits_{level}"] = words.count(evidence >= threshold)
            signals[f"{name}_density_{level}"] = safe_divide(
                signals[f"{name}_hits_{level}"], n_words
            )
    return signals | {
        "second_person_rate": safe_divide(words.count(is_second_person), n_words),
        "addressed_hit_share": safe_divide(
            words.count(_has_nearby_target(words, is_hit, is_second_person)),
            words.count(is_hit),
        ),
        "capital_rate": safe_divide(n_capitals, n_letters),
        "shout_rate": safe_divide(
            capital_runs.count(capital_runs.ends - capital_runs.starts >= 4), n_words
        ),
        "exclamation_rate": safe_divide(exclamation_runs.per_text(), n_words),
        "repeated_exclamation_rate": safe_divide(
            exclamation_runs.count(
                exclamation_runs.ends - exclamation_runs.starts >= 2
            ),
            n_words,
        ),
        "obfuscation_rate": safe_divide(words.count(is_obfuscated), n_words),
        "obfuscated_hit_rate": safe_divide(
            words.count(is_obfuscated & is_hit), n_words
        ),
    }


def _build_feature_matrix(lexicon: Lexicon, texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_toxicity_signals(lexicon, texts).values()))


def _deobfuscate_words(column: pa.Array) -> tuple[Words, np.ndarray]:
    """Return lower-cased words and an obfuscation mask. '1d10t' becomes 'idiot', and 'f**l' stays one word."""
    texts = Texts.of(pc.utf8_lower(column))
    in_word = texts.kinds() & (LETTER | MARK) > 0
    leet_runs = texts.runs(texts.any_of(_LEET_CHARS + "*"))
    before_letter = np.append(in_word, False)[leet_runs.ends] & ~np.isin(
        leet_runs.ends, texts.offsets
    )
    is_substitution = before_letter & (leet_runs.ends - leet_runs.starts <= 2)
    positions = np.union1d(
        leet_runs.starts[is_substitution], leet_runs.ends[is_substitution] - 1
    )

    data = texts.data.copy()
    data[positions] = _LEET_TRANSLATION_TABLE[data[positions]]
    in_word[positions] = True
    words = Texts(data, texts.offsets).runs(in_word)
    is_obfuscated = np.zeros(len(words.starts), bool)
    is_obfuscated[np.searchsorted(words.starts, positions, "right") - 1] = True
    return words, is_obfuscated


def _hash_words_and_stems(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and stem hashes. The two differ even when a word equals its stem."""
    return words.hashes().view(np.int64), ~words.hashes(_STEM_BYTES).view(np.int64)


def _has_nearby_target(
    words: Words, is_candidate: np.ndarray, is_target: np.ndarray
) -> np.ndarray:
    """Flag the candidate words that have a target word within the context window in the same text."""
    positions = np.flatnonzero(is_candidate)
    text_indices = words.owners()
    has_target = np.zeros_like(is_candidate)
    window = np.clip(
        positions[:, None]
        + np.arange(-_SECOND_PERSON_WINDOW, _SECOND_PERSON_WINDOW + 1),
        0,
        len(is_candidate) - 1,
    )
    has_target[positions] = (
        is_target[window]
        & (text_indices[window] == text_indices[positions, None])
        & (window != positions[:, None])
    ).any(axis=1)
    return has_target


def _assign_folds(sample: DataFrame) -> DataFrame:
    """Add each document's near-duplicate cluster as ``family``, and a ``fold`` shared by the whole cluster."""
    clusters = stage(
        estimate_duplicate_clusters(sample).select(
            "doc_id", xxhash64("component_id").alias("family")
        )
    )
    return sample.join(broadcast(clusters), "doc_id").withColumn(
        "fold", pmod("family", lit(_N_FOLDS))
    )


def _learn_lexicons(
    sample: DataFrame, toxic_rate: float, max_terms: int
) -> list[Lexicon]:
    """Return an out-of-fold lexicon per fold, then one from all folds. Near duplicates count once per term and label."""

    def extract_distinct_terms(texts: pa.Array) -> dict:
        words = _deobfuscate_words(texts)[0]
        terms, offsets = segmented_unique(
            np.column_stack(_hash_words_and_stems(words)).ravel(), 2 * words.offsets
        )
        return {"terms": pa.ListArray.from_arrays(offsets.astype(np.int32), terms)}

    prior = min(toxic_rate, 0.5)
    toxic_weight = math.log(_TOXIC_TERM_PURITY / prior)
    clean_weight = math.log((1 - _TOXIC_TERM_PURITY) / (1 - prior))
    postings = map_texts(
        sample,
        extract_distinct_terms,
        "terms array<long>",
        keep=("fold", "family", "label"),
    ).select(
        "fold",
        "family",
        # Use integer thousandths so the sum does not depend on aggregation order.
        when(col("label") == 1, round(1000 * toxic_weight))
        .otherwise(round(1000 * clean_weight))
        .alias("vote"),
        explode("terms").alias("term"),
    )
    sums = [
        expr(f"sum(if(fold = {held_out_fold}, 0, vote)) / 1000")
        for held_out_fold in range(_N_FOLDS + 1)
    ]
    terms = postings.distinct().groupBy("term").agg(array(*sums).alias("evidence"))
    terms = stage(terms.where(array_max("evidence") >= _EVIDENCE_LEVELS[0]))
    if (n_terms := terms.count()) > max_terms:
        raise InvalidModelError(
            f"The lexicon has {n_terms} terms; raise max_terms from {max_terms}, or lower max_rows"
        )
    term_table = terms.toArrow()
    evidence = (
        term_table["evidence"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FOLDS + 1)
    )
    return [
        _build_lexicon(term_table["term"].to_numpy(), column) for column in evidence.T
    ]


def _build_lexicon(terms: Sequence[int], evidence: Sequence[float]) -> Lexicon:
    terms = np.asarray(terms, np.int64)
    evidence = np.asarray(evidence, np.float64)
    meets_threshold = evidence >= _EVIDENCE_LEVELS[0]
    return Lexicon(pd.Index(terms[meets_threshold]), evidence[meets_threshold])
