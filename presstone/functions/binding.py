"""Let-binding for reusing a value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``expr``, evaluating ``expr`` once however often it is referenced.

    Spark's subexpression elimination does not apply inside conditional branches or higher-order
    array functions.
    """
    return transform(array(expr), func)[0]
