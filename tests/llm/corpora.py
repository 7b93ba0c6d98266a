"""Small synthetic text corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seisframe.session import create_local_df

VOCABULARY = [
    a + b + c
    for a in "bdfgklmnprst"
    for b in ("a", "e", "i", "o", "u", "ä", "ou")
    for c in "lmnrstxé"
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "?!... 123 ---",
    "Ünḯcödé İstanbul ΟΔΟΣ 東京 🙂\x00\x1f end",
    "x" * 100_000,
    "again and " * 100_000,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "size",
    "score",
    "label",
    "group",
    "kept",
    "words",
    "cluster",
    "text_hash",
    "a.b",
)


def prose(generator: random.Random, n_words: int, vocabulary=VOCABULARY) -> str:
    """Generate sentences of random words."""
    words = generator.choices(vocabulary, k=n_words)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def replace_random_words(generator: random.Random, text: str, n_changes: int) -> str:
    """Replace ``n_changes`` randomly chosen words in the text with random vocabulary words."""
    words = text.split()
    for word_idx in generator.sample(range(len(words)), n_changes):
        words[word_idx] = generator.choice(VOCABULARY)
    return " ".join(words)


def make_documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Create a DataFrame of documents, numbered from 0 unless ``ids`` is given."""
    return create_local_df(
        spark,
        zip(range(len(texts)) if ids is None else ids, texts),
        "doc_id long, text string",
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create the edge-case documents plus a duplicate of row 3 and a null-ID row, all with conflicting column names."""
    ids = [*range(len(EDGE_CASE_TEXTS)), 3, None]
    docs = make_documents(
        spark, [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[3], "no id at all"], ids
    )
    null_string = lit(None).cast("string")
    return docs.withColumns(
        {
            "lang": null_string,
            "source": null_string,
            **dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")),
        }
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect a DataFrame's rows into a dict keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}
