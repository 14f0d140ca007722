"""Species occurrence rates across surveys.

Each survey counts once per species, regardless of how many birds it records, so these metrics are
comparable across locations and years with different effort and are unaffected by duplicate rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    size,
    try_divide,
    when,
    year,
)

from tallywing.functions.flags import is_set
from tallywing.operators.combine import Lookup
from tallywing.operators.tallies import filter_not_null
from tallywing.schema import CONSERVATION_FLAGS, SURVEY_KEY, UNIT_HABITAT
from tallywing.vocabulary import HABITATS

LIST_NAMES = dict(zip(CONSERVATION_FLAGS, ("PIF Watchlist", "Regional Priority")))

_UNIT, _CODE = "admin_unit_code", "aou_code"
_PARK_SURVEY_KEY = [_UNIT, *SURVEY_KEY]


def _explode_with_survey_total(codes: Column | str) -> Column:
    """Explode a survey's species codes, adding a null sentinel row used to count surveys."""
    return explode(array_append(codes, lit(None).cast("string"))).alias(_CODE)


def watchlist_trends(observations: DataFrame) -> DataFrame:
    """Count listed species and the surveys detecting them, per park, year and conservation list.

    A code is listed if it was ever recorded with that flag, so status changes do not create false
    trends. Species gained and lost are relative to the park's previous surveyed year.
    """
    valid_observations = filter_not_null(observations, *_PARK_SURVEY_KEY)
    flag_exprs = [bool_or(is_set(flag)).alias(flag) for flag in LIST_NAMES]
    status_lookup = Lookup(
        filter_not_null(valid_observations, _CODE).groupBy(_CODE).agg(*flag_exprs),
        [_CODE],
    )
    listed_code_exprs = [
        collect_set(when(col(flag), col(_CODE))).alias(list_name)
        for flag, list_name in LIST_NAMES.items()
    ]
    is_survey_row = isnull(_CODE)
    yearly_summary = (
        status_lookup.attach(valid_observations.select(*_PARK_SURVEY_KEY, _CODE))
        .groupBy(*_PARK_SURVEY_KEY)
        .agg(*listed_code_exprs)
        .unpivot(
            [_UNIT, "survey_date"], list(LIST_NAMES.values()), "list_name", "codes"
        )
        .select("*", _explode_with_survey_total("codes"))
        .groupBy(_UNIT, year("survey_date").alias("calendar_year"), "list_name")
        .agg(
            count_if(is_survey_row).alias("surveys"),
            count_if(is_survey_row & (size("codes") > 0)).alias("listed_surveys"),
            collect_set(_CODE).alias("now"),
        )
    )
    year_window = Window.partitionBy(_UNIT, "list_name").orderBy("calendar_year")
    previous_codes = lag("now").over(year_window)
    return yearly_summary.select(
        *yearly_summary.columns[:-1],
        array_size("now").cast("long").alias("listed_species"),
        (col("listed_surveys") / col("surveys")).alias("listed_share"),
        lag("calendar_year").over(year_window).alias("compared_year"),
        array_size(array_except("now", previous_codes))
        .cast("long")
        .alias("gained_species"),
        array_size(array_except(previous_codes, "now"))
        .cast("long")
        .alias("lost_species"),
    )


def habitat_affinity(observations: DataFrame) -> DataFrame:
    """Score each species' preference for forest (1) or grassland (0), stratified by park.

    A habitat's rate is the fraction of its surveys that record the species, averaged over parks
    with both habitats. A park with F forest and G grassland surveys has the Mantel-Haenszel weight
    F * G / (F + G), so differences between parks do not confound habitat preference.
    """
    habitat_cols = [habitat.lower() for habitat in HABITATS]
    habitat = col("habitat_source")
    counts = (
        filter_not_null(observations.filter(habitat.isin(*HABITATS)), *_PARK_SURVEY_KEY)
        .groupBy(*UNIT_HABITAT, *SURVEY_KEY)
        .agg(collect_set(_CODE).alias("codes"))
        .select(*UNIT_HABITAT, _explode_with_survey_total("codes"))
        .groupBy(_UNIT, _CODE)
        .agg(
            *[
                count_if(habitat == label).alias(name)
                for label, name in zip(HABITATS, habitat_cols)
            ]
        )
    )
    # The maximum is the park's survey total (the sentinel row), which no species count can exceed.
    survey_totals = {
        name: F.max(name).over(Window.partitionBy(_UNIT)).cast("double")
        for name in habitat_cols
    }
    forest_total, grassland_total = survey_totals.values()
    weight = forest_total * grassland_total / (forest_total + grassland_total)
    weighted_rates = {
        f"{name}_part": try_divide(weight * col(name), survey_totals[name])
        for name in habitat_cols
    }
    by_species = counts.withColumns(weighted_rates | {"weight": weight}).groupBy(_CODE)
    by_species = by_species.agg(
        *[
            F.sum(name).alias(name)
            for name in [*habitat_cols, *weighted_rates, "weight"]
        ]
    )

    # The null sentinel row covers all parks. This global window only sees one row per species.
    total_weight = F.max(when(isnull(_CODE), col("weight"))).over(Window.partitionBy())
    rates = [
        try_divide(coalesce(rate_col, lit(0.0)), total_weight)
        for rate_col in weighted_rates
    ]
    return by_species.select(
        _CODE,
        *[col(name).alias(f"{name}_surveys") for name in habitat_cols],
        *[rate.alias(f"{name}_rate") for name, rate in zip(habitat_cols, rates)],
        try_divide(rates[0], rates[0] + rates[1]).alias("forest_affinity"),
    ).filter(isnotnull(_CODE))
