"""Apply one corpus operator to a folder of tables, and write its result as a table of the same name."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from seisframe.errors import SeisframeError
from seisframe.llm import queries
from seisframe.session import build_session
from seisframe.storage.tables import write_table

_QUERIES = (
    queries.toxicity_scores,
    queries.quality_scores,
    queries.document_languages,
    queries.license_report,
    queries.near_duplicate_classes,
    queries.contamination_report,
    queries.pseudonymized_documents,
    queries.token_counts,
    queries.packed_pieces,
    queries.harmonic_pieces,
    queries.embedding_neighbours,
    queries.conversation_prefixes,
    queries.spelling_variants,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the query named on the command line and return the exit status."""
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m seisframe.llm", description=__doc__
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="one of %(choices)s"
    )
    parser.add_argument(
        "--input", required=True, help="the folder that holds the corpus tables"
    )
    parser.add_argument(
        "--output", required=True, help="the folder that receives the result"
    )
    args = parser.parse_args(argv)
    try:
        spark = build_session()
        if queries_by_name[args.name] is queries.pseudonymized_documents:
            queries.require_secret_key(spark)
        write_table(
            queries_by_name[args.name](spark, args.input), args.output, args.name
        )
    except SeisframeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
