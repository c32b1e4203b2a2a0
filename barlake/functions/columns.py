"""Helpers for building columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def non_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(F.octet_length(text) > 0, text)


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed text, via a one-row generator to evaluate them once.

    Catalyst would otherwise inline their expressions into every downstream filter that uses them.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.drop(*columns).select("*", F.inline(F.array(values)))


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, this supports pushdown.

    On join keys it also keeps two branches of the same DataFrame identical, enabling exchange
    reuse; Catalyst would otherwise infer the not-null filter on only one of them.
    """
    return df.filter(reduce(and_, map(F.isnotnull, columns)))
