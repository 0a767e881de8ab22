"""Small synthetic input tables with many edge cases and deliberately malformed records."""

from __future__ import annotations

import datetime as dt
import random
from itertools import pairwise

from roadpulse.domain import HOLIDAY_EXTRACTS
from roadpulse.schemas import READING_COLUMNS
from tests.support import parse_datetime, make_tar_gz

STATION_CHAIN = [f"01F{position:04d}S" for position in range(100, 2200, 100)]
STATION_PAIRS = [
    *pairwise(STATION_CHAIN),
    # A bypass, a reversed segment and a self-loop.
    (STATION_CHAIN[2], "01H0410S"),
    ("01H0410S", STATION_CHAIN[5]),
    (STATION_CHAIN[9], STATION_CHAIN[8]),
    (STATION_CHAIN[-1], STATION_CHAIN[-1]),
    # A cycle with one inbound segment.
    ("02F0005N", "02F0010N"),
    ("02F0010N", "02F0030N"),
    ("02F0030N", "02F0020N"),
    ("02F0020N", "02F0010N"),
    # Ramps, renamed stations, unusual letters, and IDs that sort differently in UTF-16.
    ("05F0438N", "05FR143N"),
    ("05F0528N", "05F0438N"),
    ("01F0099S", "01F0200S"),
    ("03F0001S", "03F0020S"),
    ("03F0090S", "03F0095S"),
    ("0aF0010x", "0aF0020x"),
    ("07Ｆ0010S", "07F0020S"),
    ("07\U0001f6970010S", "07F0020S"),
]
BAD_STATIONS = [None, "", "01F010S", " 01F0100S", "01F0100N", "09F0100S", "01f0100s"]
BAD_TIMES = [
    None,
    "",
    "2020",
    "2020/03/09",
    "2020/02/30 01:00",
    "0000/03/09 07:00",
    "2020/03/09 24:00",
    "2020/03/09 07:60",
    "2020/03/09 07:00:60",
    "2020/03/09 07:5",
    "2020/03/09T07:05",
    "2020/03/09 07:05\n",
    "2020/03/09 07:05 UTC",
    "２020/03/09 07:05",
]
SPEEDS = [7.5, 20.0, 30.0, 30.0, 41.25, 49.0, 50.0, 65.0, 80.0, 81.0, 104.5]
BAD_SPEEDS = [None, 0.0, -0.0, -3.0, float("nan"), float("inf"), float("-inf")]
DELAY_SECONDS = [
    300.25,
    610,
    610,
    610,
    900,
    3600,
    3600.5,
    -3600,
    -3601,
    -0.5,
    7200,
    4_000_000,
]
# Bursts that cross midnight, month and year boundaries, and both DST transitions.
BURST_START_TIMES = [
    "2019-10-10 23:10",
    "2019-12-31 23:20",
    "2020-03-08 01:30",
    "2020-03-08 05:55",
    "2020-03-15 01:30",
    "2020-03-22 01:30",
    "2020-06-30 23:30",
    "2020-10-09 23:15",
    "2020-11-01 00:50",
    "2020-12-31 23:25",
]
BOM = "\N{BYTE ORDER MARK}"
EDGE_CASE_LINES = [
    "",
    ",,,,,",
    " 2020/03/09 07:00 ,\tab,c\\,31,1.50,007",
    '"a,b",c,31,-0,-0',
    'say "hi",#x,a\rb,-2147483648,9,922337203685477580',
    "a,b,c,2147483648,1,1",
    "a,b,c,1,1,9223372036854775808",
    f"a,b,c,1,{'9' * 400},1",
    "a,b,c,1,1.,1",
    "a,b,c,1,1e2,1",
    "a,b,c,+1,1,1",
    "a,b,c, 1,1,1",
    "a,b,c,1.0,1,1",
    "a,b,c,１,1,1",
    "a,b,c,1,NaN,1",
    "a,b,c,1,1",
    "a,b,c,1,1,1,",
    "a;b;c;1;1;1",
    "Time,S-Station,E-Station,V-Type,Speed,Count",
]


def tables() -> dict[str, list]:
    rng = random.Random(7)
    extracts = [*HOLIDAY_EXTRACTS.values(), "prior_other"]
    alias_chain = [f"03F{position:04d}S" for position in range(1, 13)]
    return {
        "readings": _generate_readings(rng),
        "holiday_readings": [
            row | {"abnormal": rng.choice([0, 0, 1, None, 7])}
            for row in _generate_readings(rng)
        ],
        "pre_holiday_readings": [
            row | {"extract_name": rng.choice(extracts)}
            for row in _generate_readings(rng)[::5]
        ],
        "station_aliases": [
            ("01F0099S", "01F0100S"),
            *pairwise(alias_chain),
            ("03F0090S", "03F0091S"),
            ("03F0091S", "03F0092S"),
            ("03F0092S", "03F0091S"),
            ("03F0095S", "03F0095S"),
        ],
        "day_calendar": [
            (20200101, 2),
            (20200101, 1),
            (20200315, None),
            (20200315, None),
            (20200630, 1),
            (20200630, None),
            (20201010, 0),
            (20200230, 2),
            (202003, 1),
            (None, 1),
        ],
        "holiday_calendar": [
            (20191010, "national", 1),
            (20191011, "national", 2),
            (20191231, "New Year", 1),
            (20200101, "New Year", 2),
            (20200101, "New Year", 2),
            (20200308, "Dragon", 1),
            (20200315, "dragon", None),
            (20200701, "dragon", 1),
            (20200701, "moon ", 1),
            (20201009, "national", 1),
            (20201010, "national", 2),
            (20201010, "moon", 1),
            (20210101, "New Year", 1),
            (20210101, "New Year", 2),
            (None, None, 1),
        ],
        "climb_segments": [
            ("01F0100S-01F0200S", 1),
            ("01F0100S-01F0200S", 0),
            ("05F0528N-05F0438N", None),
            ("01f0200s-01f0300s", 1),
            ("01F0200S-01F0300S ", 1),
            (None, 1),
        ],
        **_generate_files(rng),
    }


def _generate_readings(rng: random.Random) -> list[dict]:
    def maybe_corrupt(bad_values: list, value):
        return rng.choice(bad_values) if rng.random() < 0.02 else value

    rows = []
    for burst_index, burst_start in enumerate(BURST_START_TIMES):
        all_congested = burst_index == 2
        for slot in range(16):
            # One station ID changes halfway through, with no entry in the alias table.
            for start, end in [
                *STATION_PAIRS,
                ("04F0100S", "04F0150S" if burst_index < 5 else "04F0152S"),
            ]:
                for _ in range(2 if all_congested else rng.choice([0, 1, 1, 3])):
                    offset_seconds = 300 * slot + rng.choice([0, 0, 0, 0, 1, 120])
                    reading_time = parse_datetime(burst_start) + dt.timedelta(
                        seconds=offset_seconds
                    )
                    delay = dt.timedelta(seconds=rng.choice(DELAY_SECONDS))
                    vehicle_type = (
                        31 if all_congested else rng.choice([31, 31, 31, 31, 5, 99])
                    )
                    row = {
                        "time_text": maybe_corrupt(
                            BAD_TIMES, _format_time_randomly(reading_time, rng)
                        ),
                        "start_station": maybe_corrupt(BAD_STATIONS, start),
                        "end_station": maybe_corrupt(BAD_STATIONS, end),
                        "vehicle_type": maybe_corrupt([None], vehicle_type),
                        "speed": maybe_corrupt(
                            BAD_SPEEDS, 30.0 if all_congested else rng.choice(SPEEDS)
                        ),
                        "volume": rng.choice([None, -1, 0, 1, 8, 8, 40]),
                        "received_at": reading_time + delay,
                    }
                    rows.extend([row] * maybe_corrupt([2], 1))
    rng.shuffle(rows)
    return rows


def _format_time_randomly(time: dt.datetime, rng: random.Random) -> str:
    variants = [f"{time:%Y-%m-%d %H:%M:%S}"]
    if time.second == 0:
        variants.append(f"{time:%Y/%m/%d %H:%M}")
        variants.append(f"{time.year}/{time.month}/{time.day} {time.hour}:{time:%M}")
    return rng.choice(variants)


def _generate_files(rng: random.Random) -> dict[str, list]:
    lines = EDGE_CASE_LINES + [
        ",".join(
            "" if row[name] is None else str(row[name]) for name in READING_COLUMNS
        )
        for row in _generate_readings(rng)[:300]
    ]
    unix_csv = "\n".join(lines)
    windows_csv = BOM + "\r\n".join(reversed(lines)) + "\r\n"
    indexed_csv = "\n".join(f"{i % 7},{line}" for i, line in enumerate(lines))
    daily_csv = f",{EDGE_CASE_LINES[-1]}\n{indexed_csv}"
    archive = make_tar_gz(
        [
            ("x/20200308", None),
            ("x/20200308/07/a.csv", unix_csv),
            ("x/20200308/07/a.csv", windows_csv),
            ("./20200308/empty.csv", ""),
            ("x/20200308/b.CSV", unix_csv),
            ("x/20200309/c.csv", unix_csv),
            ("20200308.csv", unix_csv),
        ]
    )
    return {
        "unpacked_files": [
            ("unpacked/d1/20200308/a.csv", unix_csv),
            ("unpacked/d1/x/20200230/20200308/20200309/b.csv", windows_csv),
            ("unpacked/d 2=%/20200308/a.csv", unix_csv),
            ("unpacked/d3/20200309/empty.csv", ""),
            ("unpacked/d3/20200309/a.csv.tmp", unix_csv),
            ("unpacked/20200310/a.csv", unix_csv),
            ("unpacked/d3/20200311.csv", unix_csv),
            ("loose.csv", unix_csv),
        ],
        "daily_files": [
            ("days/d1/20200308.csv", daily_csv),
            ("days/d2/20200308.csv", BOM + daily_csv.replace("\n", "\r\n")),
            ("days/d2/20200309.csv", f",{EDGE_CASE_LINES[-1]}"),
            ("days/d1/20200230.csv", daily_csv),
            ("days/d1/x20200310.csv", daily_csv),
            ("days/d1/20210101.csv", daily_csv),
            ("days/d1/2020.csv", daily_csv),
        ],
        "daily_archives": [
            (
                f"downloads/{name}",
                f"https://roads.example/{name}",
                parse_datetime(f"2020-03-{day}"),
                payload,
            )
            for name, day, payload in [
                ("d1/20200308.tar.gz", 10, archive),
                ("d2/20200308.tar.gz", 11, archive[:-4]),
                ("d2/20200309.tar.gz", 20, archive),
                ("d3/20200308.tar.gz", 12, b""),
                ("d3/20200309.tar.gz", 13, b"<html>busy</html>"),
                ("d3/20200308 (1).tar.gz", 14, archive),
                ("d3/20200230.tar.gz", 15, archive),
            ]
        ],
    }
