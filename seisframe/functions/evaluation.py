"""Prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines a projected expression into every filter that references it, which would
    parse the same text repeatedly. The optimizer does not inline the output of a single-element generator.
    """
    return explode(array(expr))
