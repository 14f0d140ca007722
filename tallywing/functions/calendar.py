"""Calendar attributes of a date."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, year

from tallywing.functions.text import first_match, lookup
from tallywing.vocabulary import MONTH_NAMES, SEASON_MONTHS


def short_month_name(date: Column) -> Column:
    """Return the abbreviated month name (Jan to Dec)."""
    return lookup(F.month(date), dict(enumerate(MONTH_NAMES, 1)))


def season(date: Column) -> Column:
    """Return the meteorological season for the northern hemisphere."""
    month = F.month(date)
    return first_match(
        (month.isin(*months), name) for name, months in SEASON_MONTHS.items()
    )


def date_key(date: Column) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return year(date) * 10_000 + F.month(date) * 100 + dayofmonth(date)
