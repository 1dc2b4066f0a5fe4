"""Small input tables of edge-case rows. All names, readings and corrupted lines are synthetic."""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime, timedelta
from itertools import product

STATIONS = [
    ("Alder", -30.0, 140.0),
    ("Alder", -30.0, 140.0),
    ("Alder", -12.5, 131.0),
    ("Birch", -30.0, 142.0),
    ("birch", -30.0, 142.0),
    ("Cedar", -35.25, 149.125),
    ("Ébène", -35.25, 149.125),
    ("\N{FULLWIDTH LATIN CAPITAL LETTER W}ide", -20.0, 120.0),
    ("\N{EVERGREEN TREE}Pine", -20.0, 120.0),
    ("", -41.0, 146.0),
    ("DateLineEast", -30.0, -179.9),
    ("DateLineWest", -30.5, 179.5),
    ("DateLine", 10.0, 180.0),
    ("Pole", -90.0, 45.0),
    ("NearPole", -89.0, -135.0),
    ("Silent", -25.0, 133.0),
    ("NoCode", -28.0, 115.0),
    ("Swapped", 140.0, -30.0),
    ("NoPoint", None, None),
    ("NotANumber", math.nan, 140.0),
    (None, -31.0, 141.0),
]
REVISED_STATIONS = [
    *(row for row in STATIONS if row[0] not in ("Birch", "Cedar", "Silent")),
    ("Cedar", -35.5, 149.0),
    ("Newcomer", -24.0, 134.0),
]
CODES = [
    ("Alder", "ALD"),
    ("Alder", "ALD"),
    ("Birch", " B R "),
    ("Birch", 'B|"X'),
    ("Cedar", None),
    ("Ébène", "ALD"),
    ("\N{FULLWIDTH LATIN CAPITAL LETTER W}ide", ""),
    ("", "EMP"),
    ("DateLineEast", "NA"),
    ("DateLineWest", "DLW\\"),
    ("DateLine", "DLN"),
    ("Pole", "POLE"),
    ("NearPole", "POLE"),
    ("Silent", "SIL"),
    ("ALDER", "UPP"),
    (None, "SIL"),
]
_REPORTING_STATIONS = sorted({row[0] for row in STATIONS} - {None, "Silent"}) + [
    "Unlisted",
    " Alder",
    None,
]

_EDGE_CASE_POINTS = [
    (-30.0, 141.0),
    (-30.0, 140.0),
    (-30.0, 142.0),
    (-35.25, 149.125),
    (-30.1, 180.0),
    (-30.1, -180.0),
    (10.0, -180.0),
    (-90.0, -100.0),
    (90.0, 0.0),
    (0.0, 0.0),
    (-0.0, 0.0),
    (-0.004, 100.005),
    (-27.005, 131.445),
    (30.0, -40.0),
    (141.0, -30.0),
    (-91.0, 140.0),
    (-30.0, 181.0),
    (math.inf, 140.0),
    (math.nan, 140.0),
    (None, 140.0),
    (-30.0, None),
]
_EDGE_CASE_NAMES = [
    ("Twin", "VA"),
    ("Twin", "OVA"),
    ("TwinO", "VA"),
    ("twin", "VA"),
    ("Twin ", "VA"),
    ("", "VA"),
    ("Stateless", ""),
    (None, "VA"),
    ("Stateless", None),
    ('A "long", |' + "x" * 1_200, "va"),
]
_EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "NA",
        "NA",
        "NA",
        " NA",
        "NaN",
        "Infinity",
        "-inf",
        "trace",
        "--",
        "1.2.3",
        "3,5",
        "5d",
        "0x10",
    ),
    *("1e999", "1 2", "\t7", "7\n", "\N{ARABIC-INDIC DIGIT THREE}", "e", "."),
    *(
        " 12.5 ",
        "+4",
        "-0.0",
        "1.",
        ".5",
        "2E1",
        "-99.9",
        "5",
        "10",
        "20",
        "50.9",
        "51",
        "85",
        "99.9",
        "100",
        "2500",
    ),
]
_EDGE_CASE_DATES = [
    *(None, "", "NA", "03/04/2016", " 2016-03-04", "2016-3-4", "2016-03"),
    *("2016-02-30", "2016-13-01", "0000-01-01"),
]
_RAIN_FLAGS = ["Yes", "No", "No", "No", "No", "No", "NA", "yes", " Yes", "", None]

_CSV_FILES = {
    "stations/a.csv": [
        "City,latitude,longitude",
        "Alder,-30,140",
        '"Birch",-30.0,142',
        "Bad,95,10",
        ",1,1",
        "Cut,-3",
    ],
    "stations/b.csv": [
        "\N{BYTE ORDER MARK}LONGITUDE,city,Latitude,City",
        "149.125,Cedar,-35.25,X",
        "",
        '1,"Open,2',
    ],
    "stations/c.csv": ['"City,latitude,longitude', "Unread,-20,120"],
    "stations/d.csv": ["", "Unread,-20,120"],
    "codes/a.csv": [
        "IATA_ICAO_CODE,Location_Name",
        "ALD,Alder",
        "ALD,Alder",
        '"B,""R""",Birch',
        '"",Cedar',
        "XXX,",
    ],
    "codes/header_only.csv": ["Location_Name,,IATA_ICAO_CODE"],
    "notes/types.csv": [
        'whole,long,number,day,"mi""xed",blank',
        '+1,1234567890123456789," 2 ",2016-01-01T09:00,2016-01-01,',
        '"-2",1,1e3,2016-02-29,3,""',
    ],
}


def _make_record(rng: random.Random, station: str | None, day: date) -> tuple:
    min_temp = rng.uniform(-4, 18)
    readings = [
        min_temp,
        min_temp + rng.uniform(0, 15),
        rng.expovariate(0.15),
        rng.uniform(0, 14),
    ]
    readings += [rng.uniform(15, 60), rng.uniform(20, 99), rng.uniform(995, 1035)]
    fields = [
        rng.choice(_EDGE_CASE_NUMBERS) if rng.random() < 0.2 else f"{reading:.1f}"
        for reading in readings
    ]
    if station in ("Alder", "Pole") or day.day == 13:
        fields[-1] = "NA"
    date_str = day.isoformat() + rng.choice(
        ["", "", "", " 23:30:00", "T00:00:00+10:00", "junk"]
    )
    return (
        rng.choice(_EDGE_CASE_DATES) if rng.random() < 0.03 else date_str,
        station,
        *fields,
        rng.choice(_RAIN_FLAGS),
    )


def _places(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(600):
        random_point = round(rng.uniform(-44, -10), 3), round(rng.uniform(113, 154), 3)
        point = rng.choice(_EDGE_CASE_POINTS) if i % 3 == 0 else random_point
        name = (
            rng.choice(_EDGE_CASE_NAMES)
            if i % 4 == 0
            else (f"Town{i}", rng.choice(["VA", "VA", "ZU", "ELM"]))
        )
        rows.append((7 * i - 50, *name, *point, None))
    return rows


def _make_observations(rng: random.Random) -> list[tuple]:
    days = [date(2015, 11, 1) + timedelta(days=offset) for offset in range(500)]
    records = [
        _make_record(rng, station, day)
        for station in _REPORTING_STATIONS
        for day in days[rng.randrange(120) : 500 - rng.randrange(120)]
        if day.day != 7
        for _ in range(
            rng.choice([0, 1, 1, 1, 1, 2]) * (4 if station == "Alder" else 1)
        )
    ]
    records += [
        _make_record(rng, "LongAgo", date(1999, 5, 5)),
        _make_record(rng, "NotYet", date(2031, 5, 5)),
    ]
    rng.shuffle(records)
    return [(record_id, *record) for record_id, record in enumerate(records)]


def _feed(rng: random.Random) -> list[tuple]:
    messages = []
    for message_id in rng.sample(range(10_000), 700):
        day = date(2016, 1, 1) + timedelta(
            days=rng.choice([rng.randrange(-30, 400), rng.randrange(545, 552)])
        )
        received_at = datetime(2017, 7, 1, tzinfo=UTC) + timedelta(
            hours=12 * rng.randrange(120)
        )
        messages.append(
            (
                message_id,
                received_at,
                *_make_record(rng, rng.choice(_REPORTING_STATIONS), day),
            )
        )
    # No station has a record for the seventh of a month, so these messages backfill gaps in the history.
    for message_id, (station, month) in enumerate(
        product(_REPORTING_STATIONS, range(1, 13)), 10_000
    ):
        messages.append(
            (
                message_id,
                datetime(2017, 7, 2, tzinfo=UTC),
                *_make_record(rng, station, date(2016, month, 7)),
            )
        )
    return messages + rng.sample(messages, 70)


def _make_csv_line(fields: tuple, rng: random.Random) -> str:
    texts = ["" if field is None else str(field).replace("\n", "") for field in fields]
    quoted = [
        text for text in texts if "," in text or '"' in text or rng.random() < 0.1
    ]
    line = ",".join(
        '"' + text.replace('"', '""') + '"' if text in quoted else text
        for text in texts
    )
    malformed_lines = [
        "",
        line[: len(line) // 2],
        line + ",surplus",
        '"' + line,
        line + '"x',
        "Date,Location",
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.05 else line


def _make_csv_lines(
    rng: random.Random, places: list[tuple], observations: list[tuple]
) -> list[tuple]:
    header = "Date,Location,MinTemp,MaxTemp,Rainfall,Sunshine,WindGustSpeed,Humidity9am,Pressure9am,RainToday"
    history = [
        row[1:] for row in observations if row[2] in ("Alder", "Birch", "Cedar", None)
    ]
    files = {
        **_CSV_FILES,
        "places/a.csv": ["anything", *(_make_csv_line(row[1:], rng) for row in places)],
        "observations/a.csv": [
            header,
            *(_make_csv_line(row, rng) for row in history[::2]),
        ],
        "observations/b.csv": [
            'Remarks,"raintoday",MAXTEMP,MinTemp,Location,Date',
            *(
                _make_csv_line(('dry, "mostly"', row[9], *row[3::-1]), rng)
                for row in history[1::2]
            ),
        ],
    }
    lines = [
        (path, line_number, text)
        for path, texts in files.items()
        for line_number, text in enumerate(texts, 1)
    ]
    return [*lines, ("observations/no_header.csv", 2, "2016-01-01,Alder")]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every input table, keyed by table name."""
    rng = random.Random(7)
    places = _places(rng)
    observations = _make_observations(rng)
    return {
        "places": places,
        "stations": STATIONS,
        "stations_revised": REVISED_STATIONS,
        "station_codes": CODES,
        "observations": observations,
        "observation_feed": _feed(rng),
        "csv_lines": _make_csv_lines(rng, places, observations),
    }
