"""Validation and type casting of staging rows for the fact table.

Staging strings are trimmed of spaces only, not other whitespace. Values that are then empty or
invalid for their column type become null.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    left,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    when,
)

from tallywing.functions.calendar import date_key
from tallywing.functions.flags import is_set
from tallywing.functions.parsing import (
    clock_time,
    flag,
    plain_date,
    plain_decimal,
    whole_number,
)
from tallywing.functions.text import first_match, trim_to_null
from tallywing.operators.combine import Lookup
from tallywing.operators.tallies import filter_not_null

# Required fact columns and the reject reason reported when each is null.
REQUIRED_COLUMN_REJECT_REASONS = {
    "admin_unit_code": "no_unit",
    "plot_name": "no_plot",
    "aou_code": "no_species",
    "observer_name": "no_observer",
    "habitat_source": "no_habitat",
    "survey_year": "bad_year",
    "survey_date": "bad_date",
}

FACT_TYPES = {
    "admin_unit_code": "string",
    "plot_name": "string",
    "date_key": "int",
    "observer_name": "string",
    "aou_code": "string",
    "habitat_source": "string",
    "survey_year": "int",
    "visit": "int",
    "interval_length": "string",
    "interval_mid_min": "decimal(5,2)",
    "id_method": "string",
    "start_time": "string",
    "end_time": "string",
    "start_hour": "int",
    "season": "string",
    "distance": "string",
    "distance_rank": "int",
    "flyover_observed": "boolean",
    "sex": "string",
    "previously_obs": "boolean",
    "initial_three_min_cnt": "boolean",
    "temperature": "decimal(5,1)",
    "humidity": "decimal(5,1)",
    "sky": "string",
    "sky_clean": "string",
    "wind": "string",
    "wind_category": "string",
    "disturbance": "string",
    "disturbance_level": "string",
    "at_risk": "boolean",
    "source_sheet": "string",
}
FACT_COLUMNS = list(FACT_TYPES)

# Stored facts add a surrogate key and load timestamp, and reference the observer by ID, not name.
STORED_FACT_TYPES = {
    "observation_id": "bigint",
    "observer_id": "int",
    **{name: dtype for name, dtype in FACT_TYPES.items() if name != "observer_name"},
    "loaded_at": "timestamp_ntz",
}


def _parse_unsigned_byte(text: Column) -> Column:
    number = whole_number(text)
    return when(number.between(0, 255), number)


_PARSERS: dict[str, Callable[[Column], Column]] = {
    "survey_date": lambda text: plain_date(left(text, lit(10))),
    "survey_year": lambda text: whole_number(text, "smallint").cast("int"),
    "visit": _parse_unsigned_byte,
    "start_hour": _parse_unsigned_byte,
    "distance_rank": _parse_unsigned_byte,
    "start_time": clock_time,
    "end_time": clock_time,
    "interval_mid_min": partial(plain_decimal, precision=5, scale=2),
    "temperature": partial(plain_decimal, precision=5, scale=1),
    "humidity": partial(plain_decimal, precision=5, scale=1),
    "flyover_observed": flag,
    "previously_obs": flag,
    "initial_three_min_cnt": flag,
    "at_risk": lambda text: is_set(flag(text)),
}


def cast_staging_columns(staging: DataFrame) -> DataFrame:
    """Trim and cast the staging columns used by the fact table, without filtering rows."""
    renamed_df = staging.withColumnRenamed("observer", "observer_name")
    input_columns = [
        name
        for name in renamed_df.columns
        if name in FACT_COLUMNS or name in REQUIRED_COLUMN_REJECT_REASONS
    ]
    trimmed_df = renamed_df.select(
        *[trim_to_null(name) for name in input_columns]
    ).toDF(*input_columns)
    return trimmed_df.withColumns(
        {name: parse(col(name)) for name, parse in _PARSERS.items()}
    )


def get_valid_facts(staging: DataFrame) -> DataFrame:
    """Return valid staging rows cast to the fact schema, keeping duplicates."""
    valid_df = filter_not_null(
        cast_staging_columns(staging), *REQUIRED_COLUMN_REJECT_REASONS
    )
    # Valid dates are never null. A non-nullable key avoids join null checks that reparse the date.
    date_key_expr = coalesce(date_key(col("survey_date")), lit(0))
    return valid_df.withColumn("date_key", date_key_expr).select(FACT_COLUMNS)


def count_validation_outcomes(staging: DataFrame) -> DataFrame:
    """Count staging rows by `outcome`: "admitted" or the first matching reject reason."""
    outcome = first_match(
        (
            (isnull(name), reason)
            for name, reason in REQUIRED_COLUMN_REJECT_REASONS.items()
        ),
        "admitted",
    )
    return (
        cast_staging_columns(staging)
        .groupBy(outcome.alias("outcome"))
        .agg(count("*").alias("row_count"))
    )


def add_fact_keys_and_load_time(
    facts: DataFrame, observers: DataFrame, first_id: int = 1
) -> DataFrame:
    """Add a surrogate key, the observer foreign key and a load timestamp to valid facts.

    IDs start at `first_id` and are not consecutive. Write the result without another shuffle, so
    that IDs are generated by the task that commits them and a retry cannot produce duplicates.
    """
    generated_columns = {
        "observation_id": monotonically_increasing_id() + first_id,
        "loaded_at": localtimestamp(),
    }
    joined_df = Lookup(observers, ["observer_name"]).attach(facts)
    return joined_df.withColumns(generated_columns).select(*STORED_FACT_TYPES)
