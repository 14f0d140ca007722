"""Conservation flag expressions. Null flags are treated as false."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit


def is_set(flag: Column | str) -> Column:
    """Return whether a nullable flag is true, treating null as false."""
    return coalesce(flag, lit(False))


def is_at_risk() -> Column:
    """Return whether the detected species is on the PIF watchlist or is a regional priority."""
    return is_set("pif_watchlist_status") | is_set("regional_stewardship_status")
