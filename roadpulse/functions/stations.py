"""Column expressions that parse road attributes from station ids and segment names.

A station id such as ``01F0511S`` encodes the road (characters 1-2), road type (3, ``H`` if
elevated), position in tenths of a km (4-7, non-numeric on ramps) and direction (8). A segment name
is two station ids joined by ``-``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    create_map,
    explode,
    length,
    lit,
    substring,
    when,
)

STATION_LENGTH = 8
SEGMENT_LENGTH = 2 * STATION_LENGTH + 1


def segment_name(start: Column | str, end: Column | str) -> Column:
    """Build the segment name ``start-end``; null if either station is null."""
    return concat(start, lit("-"), end)


def segment_start_station(segment: Column | str) -> Column:
    """Extract the start station id of a segment."""
    return substring(segment, 1, STATION_LENGTH)


def segment_end_station(segment: Column | str) -> Column:
    """Extract the end station id of a segment."""
    return substring(segment, STATION_LENGTH + 2, STATION_LENGTH)


def explode_endpoints(segment: Column | str) -> Column:
    """Explode a segment into one row per ``station``; ``arrives`` is true for the end station."""
    endpoints = create_map(
        lit(True),
        segment_end_station(segment),
        lit(False),
        segment_start_station(segment),
    )
    return explode(endpoints).alias("arrives", "station")


def is_segment_name(text: Column | str) -> Column:
    """Return whether ``text`` has the length and separator of a segment name."""
    return (length(text) == SEGMENT_LENGTH) & (
        substring(text, STATION_LENGTH + 1, 1) == "-"
    )


def extract_road(place: Column | str) -> Column:
    """Extract the road code from a station id or segment name."""
    return substring(place, 1, 2)


def extract_road_type(station: Column | str) -> Column:
    """Extract the road type letter from a station id."""
    return substring(station, 3, 1)


def extract_direction_letter(place: Column | str) -> Column:
    """Extract the direction letter from a station id or segment name."""
    return substring(place, STATION_LENGTH, 1)


def direction_flag(place: Column | str) -> Column:
    """Return 0 for a southbound station or segment and 1 for any other direction."""
    return (extract_direction_letter(place) != "S").cast("int")


def extract_carriageway(place: Column | str) -> Column:
    """Extract the road code and direction letter. A valid segment never spans two carriageways."""
    return concat(extract_road(place), extract_direction_letter(place))


def high_flag(segment: Column | str) -> Column:
    """Return 1 if either segment endpoint is on an elevated road, otherwise 0."""
    return (
        (extract_road_type(segment_start_station(segment)) == "H")
        | (extract_road_type(segment_end_station(segment)) == "H")
    ).cast("int")


def length_km(segment: Column | str) -> Column:
    """Compute the segment length in km; null if either endpoint has no numeric position."""
    return (
        F.abs(
            _extract_position(segment_end_station(segment))
            - _extract_position(segment_start_station(segment))
        )
        / 10.0
    )


def _extract_position(station: Column) -> Column:
    digits = substring(station, 4, 4)
    return when(digits.rlike(r"\A\d{4}\z"), digits.try_cast("int"))
