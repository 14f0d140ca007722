"""Canonical labels for the point-count protocol and mappings from raw field values."""

FOREST = "Forest"
GRASSLAND = "Grassland"
HABITATS = (FOREST, GRASSLAND)

MALE = "Male"
FEMALE = "Female"
UNDETERMINED = "Undetermined"
SEXES = (MALE, FEMALE, UNDETERMINED)

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Seasons in reporting order, with their months.
SEASON_MONTHS = {
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
    "Winter": (12, 1, 2),
}
SEASONS = tuple(SEASON_MONTHS)

# Fallback labels for missing and unrecognised condition values, respectively.
UNKNOWN = "Unknown"
OTHER = "Other"

# Maps sky conditions on the field form to canonical labels.
SKY_LABELS = {
    "Clear or Few Clouds": "Clear",
    "Partly Cloudy": "Partly Cloudy",
    "Cloudy/Overcast": "Overcast",
    "Mist/Drizzle": "Mist/Drizzle",
    "Fog": "Fog",
    "Rain": "Rain",
}

# Distance bands ranked from nearest to farthest.
DISTANCE_RANKS = {"<= 50 Meters": 1, "50 - 100 Meters": 2, "> 100 Meters": 3}

# The four intervals of a ten-minute survey and their midpoints in minutes.
INTERVAL_MIDPOINTS = {
    "0-2.5 min": 1.25,
    "2.5 - 5 min": 3.75,
    "5 - 7.5 min": 6.25,
    "7.5 - 10 min": 8.75,
}

# Keywords in a wind note (the numbers are mph ranges), in order of precedence.
WIND_KEYWORDS = {
    "calm": "Calm",
    "1-3": "Light Air",
    "4-7": "Light Breeze",
    "8-12": "Gentle Breeze",
}
STRONG_WIND_LEVEL = "Strong"
WIND_LEVELS = (*WIND_KEYWORDS.values(), STRONG_WIND_LEVEL)

# Keywords in a disturbance note, in order of precedence. "None" is a level, not a null.
DISTURBANCE_KEYWORDS = {
    "no effect": "None",
    "slight": "Slight",
    "moderate": "Moderate",
    "major": "High",
    "high": "High",
}
DISTURBANCE_LEVELS = ("None", "Slight", "Moderate", "High")

# Accepted boolean strings. Spreadsheets also store booleans as numbers; exports never do.
EXPORT_BOOLEAN_VALUES = {"True": True, "False": False}
SHEET_BOOLEAN_VALUES = {
    **EXPORT_BOOLEAN_VALUES,
    "1": True,
    "0": False,
    "1.0": True,
    "0.0": False,
}

# Aliases for the date column in hand-edited exports, in order of precedence.
DATE_HEADERS = ("Observation_Date", "Date", "date", "OBS_DATE")
