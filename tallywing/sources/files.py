"""Helpers for detecting packed input files and mapping columns by header name.

Input arrives either as individual files in a directory or packed into a Parquet table with one
file per row, because millions of small files are slow to list and open. Readers support both.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    coalesce,
    expr,
    get,
    lit,
    transform,
)


def is_packed(source: str) -> bool:
    """Check whether a path refers to a Parquet table of files rather than individual files."""
    return str(source).rstrip("/").endswith(".parquet")


class HeaderBinding:
    """Resolves columns by name across files with different headers.

    `positions` is evaluated once per header and `columns` once per record. A column may have
    several header aliases; the first alias that is present is used.
    """

    def __init__(self, header_names: Mapping[str, Sequence[str]]):
        self._header_names = header_names

    def positions(self, header: Column) -> Column:
        """Return an array of each column's index in the header, with -1 for missing columns."""
        column_aliases = lit([list(aliases) for aliases in self._header_names.values()])
        column_aliases = column_aliases.cast("array<array<string>>")

        def find_position(aliases: Column) -> Column:
            first_match = get(array_intersect(aliases, header), 0)
            return coalesce(array_position(header, first_match) - 1, lit(-1)).cast(
                "int"
            )

        return transform(column_aliases, find_position)

    def columns(self, cells_col: str, positions_col: str) -> list[Column]:
        """Extract the named columns from a cell array; missing columns and empty cells are null."""
        return [
            expr(f"nullif(get({cells_col}, {positions_col}[{index}]), '') AS {name}")
            for index, name in enumerate(self._header_names)
        ]
