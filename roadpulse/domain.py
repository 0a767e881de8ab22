"""Domain constants for the traffic feed, road network and calendar."""

# Vehicle type codes used by the feed; 31 denotes cars.
CAR_VEHICLE_TYPE = 31
VEHICLE_TYPES = (31, 32, 41, 42, 5)

# The feed reports once per five-minute slot.
SLOT_MINUTES = 5
SLOTS_PER_DAY = 24 * 60 // SLOT_MINUTES

# Speed classes and their thresholds in km/h. The SLOW range includes both thresholds.
CONGESTED, SLOW, FREE = 0, 1, 2
SPEED_CLASSES = (CONGESTED, SLOW, FREE)
CONGESTED_SPEED_THRESHOLD = 50.0
FREE_FLOW_SPEED_THRESHOLD = 80.0

# Day type codes used by the day calendar.
WORKDAY, DAY_OFF, LONG_HOLIDAY = 0, 1, 2

# Maps each of the five studied holidays to the name of its pre-holiday extract.
HOLIDAY_EXTRACTS = {
    "Lunar New Year": "prior_lunar",
    "dragon": "prior_dragon",
    "moon": "prior_moon",
    "New Year": "prior_new_year",
    "national": "prior_national",
}
PRE_HOLIDAY_ORDER = -1

# Maps old station ids to new ones; can be used instead of a station alias table.
STATION_RENAMES = {"01F0509S": "01F0511S", "01F0509N": "01F0511N"}

# Segments excluded from model training. This one ends on a ramp.
EXCLUDED_SEGMENTS = ("05F0438N-05FR143N",)

# Default year for the yearly jobs.
DEFAULT_YEAR = 2020
