"""Identify languages using word frequencies with character n-gram backoff, as in Jauhiainen et al. (2016).

A word seen in any training language is scored by its log frequency in each language. An out-of-vocabulary
(OOV) word is scored by the mean over its longest known character n-grams, backing off to shorter n-grams
until there is a match. Each text is assigned the language with the highest mean word score.

The model keeps every training word and n-gram, so it grows with the corpus. Only entries above a fixed
relative frequency are broadcast, which keeps the split between local lookups and joins stable at any scale.
Broadcast entries cover most words. The rest are deduplicated per text and looked up with a join on the word
itself. Unmatched words fall back to n-gram scoring, which runs once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    exp,
    explode,
    inline,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
    zip_with,
)

from seisframe.errors import InvalidModelError
from seisframe.llm.texts import (
    LETTER,
    MARK,
    Texts,
    Words,
    decode_code_points,
    split_batches,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    segmented_reduce,
    rolling_hashes,
    sanitized_text,
)
from seisframe.operators.arrays import as_lists
from seisframe.storage.scratch import briefly_staged, stage

UNDETERMINED = "und"

_COUNTS_SCHEMA = "lang string, key long, text string, n long, order int"
_MAX_LANGUAGES = 2_000
_PART_BYTES = 4 << 20
# Smoothing: a word unseen in a language counts as this many times rarer than a singleton in the largest language.
_ABSENCE_FACTOR = 10
# Store log frequencies as integer thousandths so that sums do not depend on aggregation order.
_FIXED_POINT_SCALE = 1_000
# Rarity buckets per halving of relative frequency; a few hundred buckets cover any corpus.
_STEPS_PER_HALVING = 16


@dataclass(frozen=True)
class LanguageSettings:
    """Maximum n-gram length and maximum number of broadcast entries.

    The broadcast limit does not affect the results. A word or n-gram whose relative frequency within its
    order is below ``1 / broadcast_entries`` is never broadcast.
    """

    max_ngram: int = 4
    broadcast_entries: int = 1_000_000

    def __post_init__(self) -> None:
        if self.max_ngram < 1:
            raise ValueError(f"max_ngram must be positive, not {self.max_ngram}")


class _FrequencyTable(NamedTuple):
    """Sorted feature hashes, each with a language and a gain: its log frequency relative to an unseen feature."""

    key: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> _FrequencyTable:
        """Build a table sorted by key from an Arrow table with the same columns."""
        sorted_entries = entries.sort_by("key")
        return cls(*(sorted_entries[name].to_numpy() for name in cls._fields))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and entry count for each key."""
        keys, inverse = np.unique(keys, return_inverse=True)
        starts = np.searchsorted(self.key, keys)[inverse]
        return starts, np.searchsorted(self.key, keys, "right")[inverse] - starts


@dataclass(frozen=True)
class _LanguageScorer:
    """The part of the model sent to every task. ``common`` holds either all of a key's entries or none."""

    n_languages: int
    max_ngram: int
    common: _FrequencyTable

    def scan(self, column: pa.Array) -> dict:
        """Sum the gains of each text's common words, and list its remaining distinct words with their counts."""
        words, has_letter = _words(column)
        encoded = words.strings().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        gains, is_known = self._mean_gains(encoded.dictionary, 0, [self.common])
        sums = [segmented_reduce(np.add, row[word_ids], words.offsets) for row in gains]
        is_rare = ~is_known[word_ids]
        pair_keys, counts = np.unique(
            words.owners()[is_rare] * len(is_known) + word_ids[is_rare],
            return_counts=True,
        )
        row_indices, rare_word_ids = np.divmod(pair_keys, len(is_known))
        word_counts = pa.StructArray.from_arrays(
            [encoded.dictionary.take(rare_word_ids), counts], ["text", "n"]
        )
        offsets = lengths_to_offsets(
            np.bincount(row_indices, minlength=len(column))
        ).astype(np.int32)
        return {
            "n_words": words.per_text() * has_letter,
            "gains": as_lists(np.column_stack(sums)),
            "rare_words": pa.ListArray.from_arrays(offsets, word_counts),
        }

    def rare_ngrams(self, words: pa.Array) -> dict:
        """Return each word's n-gram keys that are not in ``common``."""
        features = [
            _hash_features(words, order) for order in range(1, self.max_ngram + 1)
        ]
        word_indices, keys = map(np.concatenate, zip(*features))
        is_rare = self.common.find(keys)[1] == 0
        offsets = lengths_to_offsets(
            np.bincount(word_indices[is_rare], minlength=len(words))
        ).astype(np.int32)
        return {
            "keys": pa.ListArray.from_arrays(
                offsets, keys[is_rare][np.argsort(word_indices[is_rare])]
            )
        }

    def back_off(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score OOV words by n-gram backoff, using ``common`` and the rare n-grams in the ``entries`` column."""
        for chunk in split_batches(batches):
            entries = pa.Table.from_struct_array(chunk["entries"].flatten())
            tables = [
                self.common,
                _FrequencyTable.of(
                    entries.group_by(entries.column_names, use_threads=False).aggregate(
                        []
                    )
                ),
            ]
            gains = np.zeros((self.n_languages, len(chunk)), np.int64)
            unscored = np.arange(len(chunk))
            for order in range(self.max_ngram, 0, -1):
                gains[:, unscored], is_known = self._mean_gains(
                    chunk["text"].take(unscored), order, tables
                )
                unscored = unscored[~is_known]
            yield pa.record_batch({"word": chunk["word"], "gains": as_lists(gains.T)})

    def _mean_gains(
        self, words: pa.Array, order: int, tables: list[_FrequencyTable]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Average the gains of each word's known features of the given order.

        Return a language-by-word matrix and a mask of the words with at least one known feature.
        """
        word_indices, keys = _hash_features(words, order)
        sums = np.zeros((self.n_languages, len(words)), np.int64)
        n_known = np.zeros(len(words), np.int64)
        for table in tables:
            starts, n_entries = table.find(keys)
            entries = concat_ranges(starts, n_entries)
            flat_indices = table.language[entries].astype(np.int64) * len(
                words
            ) + np.repeat(word_indices, n_entries)
            np.add.at(sums.ravel(), flat_indices, table.gain[entries].astype(np.int64))
            n_known += np.bincount(word_indices[n_entries > 0], minlength=len(words))
        return sums // np.maximum(n_known, 1), n_known > 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, with frequent entries in ``scorer`` and the rest staged in ``rare``.

    ``languages`` is sorted by training word count, descending. In ``rare``, ``text`` holds the word itself
    and is null for n-grams, which are identified only by ``key``.
    """

    languages: list[str]
    scorer: _LanguageScorer
    rare: DataFrame


def fit_languages(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model from per-language word and n-gram counts, skipping documents with a null ``lang``."""
    labelled = docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), sanitized_text().alias("text")
    )
    word_counts = labelled.mapInArrow(_count_words, "lang string, word string, n long")
    word_counts = word_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts = word_counts.mapInArrow(
        partial(_count_features, settings.max_ngram), _COUNTS_SCHEMA
    )
    counts = (
        counts.repartition("key")
        .groupBy("key", "text", "order", "lang")
        .agg(F.sum("n").alias("n"))
    )
    counts = counts.withColumn("key_total", F.sum("n").over(Window.partitionBy("key")))

    with briefly_staged(counts, docs.sparkSession) as counts:
        totals = counts.groupBy("order", "lang").agg(F.sum("n").alias("total"))
        top_languages = (
            totals.filter("order = 0")
            .orderBy(desc("total"), "lang")
            .limit(_MAX_LANGUAGES + 1)
        )
        languages = [row.lang for row in top_languages.collect()]
        if len(languages) > _MAX_LANGUAGES:
            raise InvalidModelError(
                f"'lang' has more than {_MAX_LANGUAGES} values; it should hold language codes"
            )
        order_window = Window.partitionBy("order")
        scale = _ABSENCE_FACTOR * F.max("total").over(order_window) / col("total")
        totals = totals.withColumns(
            {"scale": scale, "order_total": F.sum("total").over(order_window)}
        )
        scaled = counts.join(broadcast(totals), ["order", "lang"])
        language_id = (
            array_position(lit(languages).cast("array<string>"), col("lang")) - 1
        )
        gain = F.round(_FIXED_POINT_SCALE * log(col("n") * col("scale")))
        rarity = ceil(_STEPS_PER_HALVING * log2(col("order_total") / col("key_total")))
        columns = {
            "language": language_id.cast("short"),
            "gain": gain.cast("int"),
            "rarity": rarity,
        }
        entries = stage(
            scaled.withColumns(columns).select(
                "rarity", "text", *_FrequencyTable._fields
            )
        )

    is_common = col("rarity") <= _find_broadcast_cutoff(
        entries, settings.broadcast_entries
    )
    common = _FrequencyTable.of(
        entries.filter(is_common).select(*_FrequencyTable._fields).toArrow()
    )
    rare = entries.filter(~is_common).drop("rarity")
    return LanguageModel(
        languages, _LanguageScorer(len(languages), settings.max_ngram, common), rare
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each row, including duplicates.

    The score is the predicted language's probability, computed as a softmax over the mean word gains. Texts that
    are null or have no letters get 'und' and 0, as do all texts if the model is empty. Ties go to the language
    with more training text.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if not model.languages:
        return docs.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    schema = "n_words long, gains array<long>, rare_words array<struct<text: string, n: long>>"
    scanned = stage(
        map_texts(docs, model.scorer.scan, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_sums = _score_rare_words(scanned.select("row", inline("rare_words")), model)

    gains = coalesce(
        zip_with("gains", "rare_gains", lambda common, rare: common + rare), "gains"
    )
    totals = (
        scanned.join(rare_sums, "row", "left")
        .withColumn("gains", gains)
        .withColumn("best", array_max("gains"))
    )
    max_gain = col("best")
    n_words = col("n_words")
    language = element_at(
        lit(model.languages), array_position("gains", max_gain).cast("int")
    )
    sum_exp = aggregate(
        "gains",
        lit(0.0),
        lambda acc, gain: acc + exp((gain - max_gain) / (_FIXED_POINT_SCALE * n_words)),
    )
    return totals.select(
        "doc_id",
        when(n_words > 0, language).otherwise(UNDETERMINED).alias("lang_pred"),
        when(n_words > 0, 1 / sum_exp).otherwise(0.0).alias("score"),
    )


def _find_broadcast_cutoff(entries: DataFrame, max_entries: int) -> int:
    """Return the highest rarity bucket to broadcast, or -1 if none qualifies.

    Its relative frequency must be at least ``1 / max_entries`` and its cumulative entry count at most ``max_entries``.
    """
    frequent = entries.filter(
        F.pow(2, col("rarity") / _STEPS_PER_HALVING) <= max_entries
    )
    buckets = (
        frequent.groupBy("rarity")
        .agg(count("*").alias("n"))
        .orderBy("rarity")
        .collect()
    )
    running_totals = accumulate(bucket.n for bucket in buckets)
    return max(
        (
            bucket.rarity
            for bucket, total in zip(buckets, running_totals)
            if total <= max_entries
        ),
        default=-1,
    )


def _score_rare_words(word_counts: DataFrame, model: LanguageModel) -> DataFrame:
    """For each ``row``, sum the gains of words missing from the broadcast table, weighted by their count ``n``."""
    language_ids = range(len(model.languages))
    is_oov = col("gain").isNull()
    joined = word_counts.join(model.rare.drop("key"), "text", "left")
    joined = stage(joined.withColumn("text", when(is_oov, col("text"))))

    gain_vector = array(
        *[when(col("language") == i, col("gain")).otherwise(0) for i in language_ids]
    )
    known_scores = joined.filter(~is_oov).select(
        "row", "n", gain_vector.cast("array<long>").alias("gains")
    )
    oov_words = joined.filter(is_oov).select("row", "n", "text")
    # A word can be as long as a whole text, so use its hash as the join key for its n-grams.
    word_hash = xxhash64("text").alias("word")
    backoff_scores = stage(
        _score_with_ngram_backoff(
            oov_words.select("text").distinct().select(word_hash, "text"), model
        )
    )
    oov_scores = (
        oov_words.select("row", "n", word_hash)
        .join(backoff_scores, "word")
        .drop("word")
    )
    sums = array(*[F.sum(col("n") * col("gains")[i]) for i in language_ids])
    return (
        known_scores.unionByName(oov_scores)
        .groupBy("row")
        .agg(sums.alias("rare_gains"))
    )


def _score_with_ngram_backoff(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each distinct OOV ``word`` by the n-grams of its ``text``, using both broadcast and staged entries."""
    keys = map_texts(
        words, model.scorer.rare_ngrams, "keys array<long>", keep=("word",)
    )
    ngrams = model.rare.filter("text IS NULL")
    matched = keys.select("word", explode(array_distinct("keys")).alias("key")).join(
        ngrams, "key"
    )
    entries = matched.groupBy("word").agg(
        collect_list(struct(*_FrequencyTable._fields)).alias("entries")
    )
    return words.join(entries, "word", "left").mapInArrow(
        model.scorer.back_off, "word long, gains array<long>"
    )


def _words(column: pa.Array) -> tuple[Words, np.ndarray]:
    """Return lower-cased runs of letters and combining marks, and a mask of the texts that contain a letter."""
    texts = Texts.of(pc.utf8_lower(column))
    char_classes = texts.kinds()
    return (
        texts.runs(char_classes & (LETTER | MARK) > 0),
        texts.count(char_classes & LETTER > 0) > 0,
    )


def _hash_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash whole words (order 0) or the n-grams of space-padded words, returning ``(word_indices, hashes)``."""
    if order == 0:
        texts = Texts.of(words)
        whole_words = Words(
            texts.data, texts.offsets[:-1], texts.offsets[1:], np.arange(len(words) + 1)
        )
        return np.arange(len(words)), whole_words.hashes().view(np.int64)
    padded = pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    lengths = pc.utf8_length(padded).to_numpy()
    n_grams = np.maximum(lengths - order + 1, 0)
    hashes = rolling_hashes(decode_code_points(Texts.of(padded).data), order)[
        concat_ranges(lengths_to_offsets(lengths)[:-1], n_grams)
    ]
    return np.repeat(np.arange(len(words)), n_grams), hashes.view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for chunk in split_batches(
                [batch.filter(pc.equal(batch["lang"], lang))], _PART_BYTES
            ):
                words, counts = (
                    _words(chunk["text"])[0].strings().value_counts().flatten()
                )
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(words)), "word": words, "n": counts}
                )


def _count_features(
    max_ngram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            words = batch.filter(pc.equal(batch["lang"], lang))
            yield _build_counts_batch(
                lang, 0, _hash_features(words["word"], 0)[1], words["word"], words["n"]
            )
            for order in range(1, max_ngram + 1):
                word_indices, keys = _hash_features(words["word"], order)
                keys, inverse = np.unique(keys, return_inverse=True)
                counts = np.zeros(len(keys), np.int64)
                np.add.at(counts, inverse, words["n"].to_numpy()[word_indices])
                yield _build_counts_batch(
                    lang, order, keys, pa.nulls(len(keys), words["word"].type), counts
                )


def _build_counts_batch(
    lang: pa.Scalar, order: int, keys: np.ndarray, words: pa.Array, counts: ArrayLike
) -> pa.RecordBatch:
    langs = pa.repeat(lang, len(keys))
    orders = np.full(len(keys), order, np.int32)
    return pa.record_batch(
        {"lang": langs, "key": keys, "text": words, "n": counts, "order": orders}
    )
