"""Small general-purpose column helpers."""

import operator
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def sum_of(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def all_not_null(*column_names: str) -> Column:
    """Check that all named columns are non-null. Unlike ``dropna``, supports predicate pushdown."""
    return all_of(F.col(name).isNotNull() for name in column_names)


def blank_to_null(text: Column) -> Column:
    """Convert empty strings, which feeds use for missing IDs, to null."""
    return F.nullif(text, F.lit(""))


def fold_id(text: Column) -> Column:
    """Normalize an ID by trimming spaces and lowercasing ASCII letters, so that variants match."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)
