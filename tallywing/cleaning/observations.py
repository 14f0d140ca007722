"""Apply the cleaning rules in order and deduplicate sightings."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftleft, shiftrightunsigned, xxhash64

from tallywing.cleaning import rules
from tallywing.cleaning.layout import SHEET_ORDER
from tallywing.cleaning.readings import (
    cap_outliers,
    compute_group_medians,
    impute_median,
    compute_outlier_fences,
)
from tallywing.functions.parsing import DATE_FORMATS
from tallywing.operators.combine import Lookup
from tallywing.operators.dedup import count_copies, keep_first
from tallywing.operators.tallies import WEIGHT, count_by_keys, ensure_weight
from tallywing.schema import (
    CLEAN_COLUMNS,
    RECORDED_FIELDS,
    SIGHTING_KEY,
    SURVEY_KEY,
    UNIT_HABITAT,
)
from tallywing.storage import run_concurrently

# Open grassland is warmer than forest, so temperature outlier fences are computed per habitat.
FENCE_GROUP_KEYS = ["habitat_source"]

# Parsing these columns before a shuffle reduces the row size.
_TYPED_COLUMNS = [field.name for field in RECORDED_FIELDS if field.type != "string"]


def temperature_fences(parsed: DataFrame) -> Lookup:
    """Build a lookup of temperature outlier fences per habitat."""
    return Lookup(
        compute_outlier_fences(parsed, "temperature", FENCE_GROUP_KEYS),
        FENCE_GROUP_KEYS,
    )


def humidity_medians(parsed: DataFrame) -> Lookup:
    """Build a lookup of median humidity per park and habitat."""
    return Lookup(compute_group_medians(parsed, "humidity", UNIT_HABITAT), UNIT_HABITAT)


def aggregate_raw_rows(raw: DataFrame) -> DataFrame:
    """Pre-aggregate raw rows into weighted rows for computing reading statistics and row counts.

    Rows in a survey share the same readings, so the result has at most about one row per survey.
    """
    return count_by_keys(raw, *UNIT_HABITAT, "source_sheet", *rules.readings())


def compute_reading_statistics(raw: DataFrame) -> list[Lookup]:
    """Compute temperature fences and humidity medians concurrently. `raw` may be pre-aggregated."""
    reading_rules = rules.readings()
    parsed = (
        ensure_weight(raw)
        .select(*UNIT_HABITAT, *reading_rules, WEIGHT)
        .withColumns(reading_rules)
    )
    tasks = [partial(temperature_fences, parsed), partial(humidity_medians, parsed)]
    return run_concurrently(raw.sparkSession, tasks)


def correct_readings(parsed: DataFrame, fences: Lookup, medians: Lookup) -> DataFrame:
    """Cap temperature outliers and impute missing humidity."""
    return impute_median(
        cap_outliers(parsed, "temperature", fences), "humidity", medians
    )


def _correct_and_derive(parsed: DataFrame, raw: DataFrame) -> DataFrame:
    corrected = correct_readings(parsed, *compute_reading_statistics(raw))
    return corrected.transform(rules.derive_calendar).transform(rules.derive_risk)


def _deduplicate_sightings(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Keep the first row of each sighting, clustering the output by park and survey.

    Spark sorts quickly on the first key and falls back to full row comparison on ties. Parks have
    low cardinality, so the leading key combines hashes of the park and the survey. It is derived
    from the sighting key, so it does not change the deduplication groups.
    """
    survey_hash = shiftleft(xxhash64("admin_unit_code"), 40).bitwiseOR(
        shiftrightunsigned(xxhash64(*SURVEY_KEY), 24)
    )
    with_hash = df.withColumn("_survey", survey_hash)
    return keep_first(with_hash, ["_survey", *SIGHTING_KEY], order).drop("_survey")


def apply_rules(
    raw: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Clean every raw row, flagging modified readings with `capped` and `imputed`.

    Fences and medians are computed eagerly over all rows, each with a separate scan of only the
    columns it needs.
    """
    return _correct_and_derive(rules.parse_text(raw, date_formats), raw)


def clean_observations(
    raw: DataFrame,
    order: Sequence[str] = SHEET_ORDER,
    dedup: bool = True,
    date_formats: Sequence[str] = DATE_FORMATS,
    raw_tally: DataFrame | None = None,
) -> DataFrame:
    """Transform aligned raw rows into the 43 clean columns, preceded by any extra `order` columns.

    With `dedup`, only the first row of each sighting is kept; fences and medians still use all
    rows. The rows are shuffled at most once, for deduplication. Numbers and flags are parsed
    before the shuffle to reduce row size. The other non-key rules run on the deduplicated rows,
    unless `order` depends on them.
    Pass a materialized `aggregate_raw_rows` result as `raw_tally` to avoid two scans of `raw`.
    """
    extra_order_columns = [name for name in order if name not in CLEAN_COLUMNS]
    other_rules = rules.text_rules(date_formats)
    key_rules = {
        name: other_rules.pop(name) for name in SIGHTING_KEY if name in other_rules
    }
    can_dedup_early = all(
        name in raw.columns and name not in other_rules for name in order
    )
    df = raw.withColumns(key_rules)
    if dedup and can_dedup_early:
        cast_rules = {
            name: other_rules.pop(name)
            for name in _TYPED_COLUMNS
            if name in other_rules
        }
        df = _deduplicate_sightings(df.withColumns(cast_rules), order)
    stats_input = raw if raw_tally is None else raw_tally
    cleaned = _correct_and_derive(df.withColumns(other_rules), stats_input).select(
        *extra_order_columns, *CLEAN_COLUMNS
    )
    return (
        _deduplicate_sightings(cleaned, order)
        if dedup and not can_dedup_early
        else cleaned
    )


def sighting_keys(
    raw: DataFrame,
    order: Sequence[str] = SHEET_ORDER,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Return the `order` columns and normalized sighting key for each raw row."""
    cleaned = raw.withColumns(
        rules.dates_and_times(date_formats) | {"sex": rules.normalized_sex()}
    )
    return cleaned.select(*order, *SIGHTING_KEY)


def count_sightings(
    raw: DataFrame,
    order: Sequence[str] = SHEET_ORDER,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Return each distinct sighting with its first position and raw row count (`copies`)."""
    return count_copies(sighting_keys(raw, order, date_formats), SIGHTING_KEY, order)
