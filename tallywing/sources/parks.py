"""Default park and location lookup tables, used when callers do not supply their own."""

from pyspark.sql import DataFrame, SparkSession

REGION = "National Capital Region"

# Monitored parks in the region: code and official name.
PARKS = (
    ("ANTI", "Antietam National Battlefield"),
    ("CATO", "Catoctin Mountain Park"),
    ("CHOH", "Chesapeake & Ohio Canal National Historic Park"),
    ("GWMP", "George Washington Memorial Parkway"),
    ("HAFE", "Harpers Ferry National Historical Park"),
    ("MANA", "Manassas National Battlefield Park"),
    ("MONO", "Monocacy National Battlefield"),
    ("NACE", "National Capital Parks-East"),
    ("PRWI", "Prince William Forest Park"),
    ("ROCR", "Rock Creek Park"),
    ("WOTR", "Wolf Trap National Park for the Performing Arts"),
)

# Locations of the same parks: code, latitude and longitude of the centre, map label and state.
LOCATIONS = (
    ("ANTI", 39.4765, -77.7430, "Antietam National Battlefield", "MD"),
    ("CATO", 39.6376, -77.4638, "Catoctin Mountain Park", "MD"),
    ("CHOH", 39.1020, -77.2300, "C&O Canal National Historic Park", "MD"),
    ("GWMP", 38.9180, -77.0850, "George Washington Memorial Pkwy", "VA"),
    ("HAFE", 39.3239, -77.7447, "Harpers Ferry National Historical Park", "WV"),
    ("MANA", 38.8149, -77.5253, "Manassas National Battlefield Park", "VA"),
    ("MONO", 39.3829, -77.3672, "Monocacy National Battlefield", "MD"),
    ("NACE", 38.8050, -76.9100, "National Capital Parks-East", "MD"),
    ("PRWI", 38.5671, -77.3867, "Prince William Forest Park", "VA"),
    ("ROCR", 38.9601, -77.0511, "Rock Creek Park", "DC"),
    ("WOTR", 38.9387, -77.2684, "Wolf Trap National Park", "VA"),
)


def default_parks(spark: SparkSession) -> DataFrame:
    """Return the park lookup: `admin_unit_code`, `admin_unit_name` and `region_name`."""
    return spark.createDataFrame(
        [(code, name, REGION) for code, name in PARKS],
        "admin_unit_code string, admin_unit_name string, region_name string",
    )


def default_park_locations(spark: SparkSession) -> DataFrame:
    """Return the location lookup: `admin_unit_code`, `lat`, `lon`, `park_name` and `state_code`."""
    return spark.createDataFrame(
        list(LOCATIONS),
        "admin_unit_code string, lat double, lon double, park_name string, state_code string",
    )
