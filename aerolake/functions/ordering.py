"""Build sort expressions from column names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def build_sort_columns(
    keys: Iterable[str], only_where: Column | None = None
) -> list[Column]:
    """Build nulls-last sort expressions from column names. A ``-`` prefix means descending order.

    Rows that do not satisfy ``only_where`` all compare equal.
    """
    sort_columns = []
    for key in keys:
        column = col(key.removeprefix("-"))
        if only_where is not None:
            column = when(only_where, column)
        sort_columns.append(
            column.desc_nulls_last() if key.startswith("-") else column.asc_nulls_last()
        )
    return sort_columns
