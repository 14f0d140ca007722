"""SQL workspace: run a trusted user's ad hoc Spark SQL on the filtered observations."""

import logging
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallywing.analyses.selection import DEFAULT_SELECTION, Selection
from tallywing.operators.profiling import numeric_columns, preview

log = logging.getLogger(__name__)

VIEW_NAME = "bird_data"
PREVIEW_ROWS = 50

# Spark resolves table references during analysis, so the view only needs locking until then.
_VIEW_LOCK = threading.Lock()

SAMPLE_QUERY = f"""
    SELECT common_name, count(*) AS obs
    FROM {VIEW_NAME}
    GROUP BY common_name
    ORDER BY obs DESC, common_name NULLS LAST
    LIMIT 10
"""


@dataclass(frozen=True)
class QueryResult:
    """A query's result, its shape, and the (name, type) of each column in the source view."""

    rows: DataFrame
    row_count: int
    column_count: int
    numeric_columns: list[str]
    available_columns: list[tuple[str, str]]


def run_sql(
    observations: DataFrame,
    sql: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> QueryResult:
    """Register the filtered observations as the temp view `bird_data` and run `sql`.

    Returns a preview of the view if `sql` is missing or blank. The statement runs with the
    session's full privileges, and errors propagate to the caller. The result is counted but not
    materialized, so later filters are still pushed down to the scan. Concurrent callers each
    query their own selection.
    """
    filtered_df = selection.apply(observations).withColumn(
        "observation_date", col("survey_date")
    )
    has_query = bool(sql and sql.strip())
    with _VIEW_LOCK:
        filtered_df.createOrReplaceTempView(VIEW_NAME)
        result_df = (
            filtered_df.sparkSession.sql(sql)
            if has_query
            else preview(filtered_df, PREVIEW_ROWS)
        )
    result = QueryResult(
        result_df,
        result_df.count(),
        len(result_df.columns),
        numeric_columns(result_df),
        filtered_df.dtypes,
    )
    log.info(
        "%d rows, %d columns; numeric: %s",
        result.row_count,
        result.column_count,
        result.numeric_columns,
    )
    return result
