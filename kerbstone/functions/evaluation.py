"""Control where Spark evaluates expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator, which must be selected as a top-level column.

    Spark inlines a plain expression into every downstream filter and join condition that references
    its column, and re-evaluates it each time. Generator output is not inlined.
    """
    return explode(array(expr))
