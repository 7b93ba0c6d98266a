"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
label and benchmark tables. All stages except the last preserve their input columns, regardless of name.
Every stage processes text of any length without truncation and returns no rows for empty input.
"""

from __future__ import annotations

import argparse
import logging
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from seisframe.errors import SeisframeError
from seisframe.llm.decontamination import drop_contaminated
from seisframe.llm.near_duplicates import drop_near_duplicates
from seisframe.llm.packing import PackingSettings, assemble_sequences, pack_documents
from seisframe.llm.pseudonyms import pseudonymize
from seisframe.llm.queries import (
    CONTEXT_TOKENS,
    load_tokenizer,
    require_secret_key,
    get_pseudonym_key,
    train_toxicity_model,
)
from seisframe.llm.tables import read_corpus_table
from seisframe.llm.toxicity import drop_toxic
from seisframe.session import build_session
from seisframe.storage.scratch import briefly_staged, scratch_scope, stage_and_cleanup
from seisframe.storage.tables import write_table

_log = logging.getLogger("seisframe.llm.pipeline")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the stored labels and drop documents that score 0.5 or higher.

    Nothing is dropped if there are no toxic labels. Null text is treated as empty, and duplicate rows
    are either all kept or all dropped.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Documents are linked when their five-word shingle similarity is at least 0.8. Documents with blank
    or null text are all kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Documents with blank or null text are kept, and duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII, preserving all rows and the length of each text.

    Null text remains null, and duplicate rows remain identical.
    """
    return pseudonymize(docs, get_pseudonym_key(spark), kinds_column=None)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into context-length sequences.

    Deduplication has already left one document per near-duplicate cluster, so ``doc_id`` serves as the cluster ID,
    which also keeps duplicate rows apart. Blank or null text produces a row with no sequence assignment.
    """
    return pack_documents(
        docs, load_tokenizer(), PackingSettings(CONTEXT_TOKENS, cluster_column="doc_id")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", replace_identifiers),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the stored documents, materializing each result in the shared directory.

    Each result is released once the next is written, so the directory holds at most two copies of the corpus.
    A stage's own scratch data is cleaned up when the stage ends.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ExitStack() as staging_stack:
        for name, stage in cleaning_stages:
            with staging_stack.pop_all(), scratch_scope():
                docs = staging_stack.enter_context(
                    briefly_staged(stage(spark, docs, sf_dir), spark)
                )
            if _log.isEnabledFor(logging.INFO):
                _log.info("%d documents are left after %s", docs.count(), name)
        return stage_and_cleanup(spark, lambda: final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line and write the ``sequences`` table."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables",
        help="the folder that holds the documents, labels and benchmark tables",
    )
    parser.add_argument("output", help="the folder that receives the sequences")
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        require_secret_key(spark := build_session())
        write_table(
            assemble_sequences(run(spark, args.tables)), args.output, "sequences"
        )
    except SeisframeError as error:
        parser.exit(1, f"error: {error}\n")


if __name__ == "__main__":
    main()
