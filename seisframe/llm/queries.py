"""Queries that run each operator with its production settings on a directory of corpus tables."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    size,
    transform,
)

from seisframe.errors import InvalidSettingsError, MissingInputError
from seisframe.llm.conversation_trie import build_trie, compute_terminal_digests
from seisframe.llm.decontamination import benchmark_overlap
from seisframe.llm.harmonic_packing import HarmonicSettings, pack_harmonic
from seisframe.llm.languages import fit_languages, identify_languages
from seisframe.llm.licenses import find_notices
from seisframe.llm.near_duplicates import MinHashSettings, find_duplicate_clusters
from seisframe.llm.neighbours import nearest_neighbours
from seisframe.llm.packing import PackingSettings, pack_documents
from seisframe.llm.pseudonyms import pseudonymize
from seisframe.llm.quality import fit_quality, score_quality
from seisframe.llm.spelling import group_variants, extract_word_occurrences
from seisframe.llm.tables import read_corpus_table
from seisframe.llm.text_encoder import TextEncoder
from seisframe.llm.tokenizer import Tokenizer
from seisframe.llm.tokens import count_tokens
from seisframe.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

CONTEXT_TOKENS = 2_048
TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
# Spark redacts any option with 'secret' in its name when it lists its configuration.
KEY_OPTION = "spark.seisframe.pseudonyms.secret"

_PUBLIC_DEMO_KEY = "public trial key"
# Notices whose exact matches the license report counts separately from fuzzy matches.
_BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

_log = logging.getLogger(__name__)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity; 20% of documents are ``held_out`` from training."""
    scores = score_toxicity(
        _read_documents(spark, tables_dir), train_toxicity_model(spark, tables_dir)
    )
    return _apply_threshold(scores, _is_held_out(5, 0), threshold=0.5)


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's license labels, exact base-phrase matches and best match similarity (``score``)."""

    def format_labels(notices: Column) -> Column:
        return array_join(array_sort(array_distinct(notices["label"])), ",")

    notices = col("notices")
    base_matches = F.filter(
        notices,
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*_BASE_PHRASES),
    )
    similarities = transform(
        notices, lambda notice: 1 - notice["edits"] / length(notice["phrase"])
    )
    return find_notices(_read_documents(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(notices).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        "notices",
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a 0.8 similarity threshold on two-word shingles."""
    return find_duplicate_clusters(
        _read_documents(spark, tables_dir), MinHashSettings(shingle_words=2)
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language; 25% of documents are ``held_out`` from training."""
    docs = _read_documents(spark, tables_dir)
    held_out = _is_held_out(4, 2)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's quality; 25% of documents are ``held_out`` from training."""
    docs = _read_documents(spark, tables_dir)
    held_out = _is_held_out(4, 2)
    trees = fit_quality(
        docs, _read_labels(spark, tables_dir, "quality").filter(~held_out)
    )
    return _apply_threshold(score_quality(docs, trees), held_out, threshold=0.7)


def packed_pieces(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack each document's tokens into context-length sequences."""
    return pack_documents(
        _read_documents(spark, tables_dir),
        load_tokenizer(tokenizer_dir),
        PackingSettings(CONTEXT_TOKENS),
    )


def harmonic_pieces(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack each document's byte-level tokens and EOS id 0 into 1,024-token sequences, with a checksum per piece."""
    encoder = TextEncoder(tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir))
    pieces = pack_harmonic(
        _read_documents(spark, tables_dir),
        encoder,
        HarmonicSettings(capacity=1_024, end_id=0),
    )
    checksum = crc32("tokens").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, whether it exceeds the context window, and how much of the text fits."""
    counts = count_tokens(
        _read_documents(spark, tables_dir),
        load_tokenizer(tokenizer_dir),
        CONTEXT_TOKENS,
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "fit_chars", "fit_tokens"
    )


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matching item ids."""
    overlap = benchmark_overlap(
        _read_documents(spark, tables_dir),
        read_corpus_table(spark, tables_dir, "benchmark"),
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(array_sort(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document using the session's key."""
    return pseudonymize(_read_documents(spark, tables_dir), get_pseudonym_key(spark))


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``trie_report`` on all conversations."""
    return trie_report(read_corpus_table(spark, tables_dir, "conversations"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each frequent word of six or more letters to a much more frequent word that it may be a misspelling of."""
    return group_variants(extract_word_occurrences(_read_documents(spark, tables_dir)))


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Report each conversation prefix with a digest of the conversations ending there. Code points count as tokens."""
    trie = build_trie(turns, conversations=conversations)
    return trie.nodes.join(
        compute_terminal_digests(trie.ends), "node_id", "left"
    ).selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_chars AS saved_tokens",
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
    )


def train_toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Train the toxicity model on the stored labels, holding out 20% for evaluation."""
    return fit_toxicity(
        _read_documents(spark, tables_dir),
        _read_labels(spark, tables_dir, "toxic").filter(~_is_held_out(5, 0)),
    )


def load_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the tokenizer from a local directory (default: TOKENIZER_DIR). Executors do not need the file."""
    return Tokenizer(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in a local directory (default: TOKENIZER_DIR)."""
    path = os.path.join(tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), filename)
    if not os.path.isfile(path):
        raise MissingInputError(
            f"No tokenizer at '{path}'; name its folder, or set TOKENIZER_DIR"
        )
    return path


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonym key from the session config, falling back to a public demo key with a warning."""
    if key := spark.conf.get(KEY_OPTION, None):
        return key
    _log.warning(
        "%s is not set; using a public key, so anyone can undo these pseudonyms",
        KEY_OPTION,
    )
    return _PUBLIC_DEMO_KEY


def require_secret_key(spark: SparkSession) -> None:
    """Raise if no secret key is configured. Use this in jobs that persist pseudonyms."""
    if not spark.conf.get(KEY_OPTION, None):
        raise InvalidSettingsError(f"Set {KEY_OPTION} to a secret key of your own")


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_corpus_table(spark, tables_dir, "documents")


def _read_labels(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    return read_corpus_table(spark, tables_dir, "labels").select(
        "doc_id", col(column).alias("label")
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def _apply_threshold(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
