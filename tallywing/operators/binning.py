"""Histograms and density grids of instrument readings.

Readings are first converted to integer tenths and counted by value. Range computation and bin
assignment then run on distinct values only, using arithmetic that is exact at every bin edge.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    rint,
    sequence,
    when,
)

from tallywing.functions.numeric import tenths
from tallywing.operators.combine import with_summary
from tallywing.operators.tallies import WEIGHT, count_by_keys, total, filter_not_null

# Pad the range of a constant measure by half a unit (five tenths) on each side.
_CONSTANT_RANGE_MARGIN = 5


def _count_by_tenths(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    readings = [tenths(col(name)).alias(name) for name in measures]
    return filter_not_null(count_by_keys(df, *by, *readings), *measures).filter(
        col(WEIGHT) > 0
    )


def _with_range(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add each measure's global minimum as `<measure>_low` and range as `<measure>_span`."""
    minimums = [F.min(name).alias(f"{name}_low") for name in measures]
    spans = [(F.max(name) - F.min(name)).alias(f"{name}_span") for name in measures]
    return with_summary(readings, readings.agg(*minimums, *spans))


def _bin_index(offset: Column, span: Column, bins: int) -> Column:
    """Return the zero-based equal-width bin index. The last bin includes its upper edge."""
    return least(floor(offset * bins / greatest(span, lit(1))), lit(bins - 1)).cast(
        "int"
    )


def histogram(df: DataFrame, measure: str, by: Sequence[str], bins: int) -> DataFrame:
    """Count readings in equal-width bins over each group's range, including empty bins."""
    readings = _count_by_tenths(filter_not_null(df, *by), [measure], by)
    margin = when(F.min(measure) == F.max(measure), _CONSTANT_RANGE_MARGIN).otherwise(0)
    extents = readings.groupBy(*by).agg(
        (F.min(measure) - margin).alias("low"),
        (F.max(measure) - F.min(measure) + 2 * margin).alias("span"),
    )
    low = col("low")
    span = col("span")
    bin_no = col("bin_no")
    binned = readings.join(extents, list(by)).withColumn(
        "bin_no", _bin_index(col(measure) - low, span, bins)
    )
    all_bins = extents.withColumn("bin_no", explode(sequence(lit(0), lit(bins - 1))))
    return (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(
            *by,
            bin_no,
            ((low * bins + bin_no * span) / (10 * bins)).alias("bin_low"),
            ((low * bins + (bin_no + 1) * span) / (10 * bins)).alias("bin_high"),
        )
        .agg(total().alias("observations"))
    )


def density_grid(
    df: DataFrame, x: str, y: str, by: Sequence[str], bins: int
) -> DataFrame:
    """Count non-null (x, y) pairs per group on a rectangular grid shared by all groups."""
    pairs = _with_range(_count_by_tenths(df, [x, y], by), [x, y])
    cells = [
        _bin_index(col(name) - col(f"{name}_low"), col(f"{name}_span"), bins).alias(
            f"{name}_bin"
        )
        for name in (x, y)
    ]
    return pairs.groupBy(*by, *cells).agg(total().alias("observations"))


class _HexAxis:
    """One axis of a hexagonal grid. Cell coordinates are doubled so that all are integers."""

    def __init__(self, measure: str, cells: int):
        self._low = col(f"{measure}_low")
        self._span = col(f"{measure}_span")
        self._cells = cells
        self.unit = greatest(self._span, lit(1))
        scaled = (col(measure) - self._low) * cells
        nearest = rint(scaled / self.unit)
        self.even_cell = nearest * 2
        self.odd_cell = least(floor(scaled / self.unit), lit(cells - 1)) * 2 + 1
        self.gap_to_even = F.abs(scaled - nearest * self.unit)

    def cell(self, is_even: Column) -> Column:
        return when(is_even, self.even_cell).otherwise(self.odd_cell).cast("int")

    def center(self, cell: Column) -> Column:
        return (self._low * (2 * self._cells) + cell * self._span) / (20 * self._cells)


def hexbin(df: DataFrame, x: str, y: str, gridsize: int) -> DataFrame:
    """Count non-null (x, y) pairs on a hexagonal grid that is `gridsize` cells wide.

    Hexagon centres form two interleaved rectangular lattices (Carr et al., "Scatterplot Matrix
    Techniques for Large N", 1987). A point lying (u, v) cells from its nearest even centre lies
    (1/2 - u, 1/2 - v) from its nearest odd one. With squared distance dx^2 + 3dy^2, the even
    centre is closer if and only if u + 3v < 1.
    """
    x_axis = _HexAxis(x, gridsize)
    y_axis = _HexAxis(y, max(1, int(gridsize / math.sqrt(3))))
    is_even = (
        x_axis.gap_to_even * y_axis.unit + 3 * y_axis.gap_to_even * x_axis.unit
        < x_axis.unit * y_axis.unit
    )
    return (
        _with_range(_count_by_tenths(df, [x, y]), [x, y])
        .withColumns({"cell_x": x_axis.cell(is_even), "cell_y": y_axis.cell(is_even)})
        .groupBy(
            "cell_x",
            "cell_y",
            x_axis.center(col("cell_x")).alias(f"center_{x}"),
            y_axis.center(col("cell_y")).alias(f"center_{y}"),
        )
        .agg(total().alias("observations"))
    )
