"""Generate a small random dataset dominated by edge cases: ties, nulls, duplicates and boundary values.

All data is synthetic, including the truncated and wrongly typed records.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import log_line, millis

ARTISTS = ["Ann", "Ann", "ann", "Bo", "Cé", "Cé", " Bo ", "", "😀 Crew", "Ａ", "1:2"]
TITLES = [
    "Tune",
    "Tune",
    "TUNE",
    "Tunes",
    "a } { b",
    'say "hi"',
    "",
    "Жук",
    "two  words",
    "two words",
]
SONG_IDS = [*[f"S{i}" for i in range(24)], "", "é" * 10, "é" * 11, "Ａ", "😀"]
ARTIST_IDS = [*[f"A{i}" for i in range(9)], "a1", "A" * 20, "A" * 21, "Ａ", "😀"]
PAGES = [*["NextSong"] * 12, "nextsong", "Home", "Upgrade", "Submit Upgrade", "Error"]

# Range limits, a daylight saving gap in some time zones, and week, month and year boundaries.
BASE_TIMESTAMPS_MS = [
    0,
    *map(millis, ["2020-03-08T02:00:00", "2020-11-30T23:30:00", "2020-12-27T23:00:00"]),
    *map(millis, ["2020-12-31T23:30:00", "2021-01-03T23:59:59", "2021-01-24T12:00:00"]),
]
OFFSETS_MS = [
    0,
    0,
    300,
    999,
    1000,
    60_000,
    1_800_000,
    3_600_000,
    3_600_001,
    5_400_001,
    86_400_000,
]
MAX_TIMESTAMP_MS = millis("9999-12-31T23:59:59")


def tables(seed):
    """Generate the test tables as keyword arguments for `write_dataset`."""
    rng = random.Random(seed)
    events = [_generate_event(rng) for _ in range(900)]
    events += rng.choices(events, k=100)
    rng.shuffle(events)
    events.append(
        {
            **_generate_event(rng),
            "page": "NextSong",
            "user_id": 1,
            "ts": MAX_TIMESTAMP_MS,
        }
    )
    event_ids = sorted(
        rng.sample(range(200_000), 600)
        + rng.sample(range(2**20, 2**50), len(events) - 600)
    )
    songs = [_generate_song(rng) for _ in range(70)]
    songs += rng.choices(songs, k=10)
    raw_events = [_generate_event(rng) for _ in range(200)] + events[:40]
    raw_songs = [_generate_song(rng) for _ in range(40)] + songs[:20]
    staged_events = [
        {**event, "staging_event_id": event_id}
        for event_id, event in zip(event_ids, events)
    ]
    return {
        "events": rng.sample(staged_events, len(staged_events)),
        "songs": songs,
        "log_files": _files(
            rng,
            "log_data/2021/01",
            raw_events,
            log_line,
            ["ts", "status", "length"],
            "level",
        ),
        "song_files": _files(
            rng, "song_data/A/B/C", raw_songs, json.dumps, ["year"], "title"
        ),
        "repairs": [{**_generate_repair(rng), "repair_id": 3 * i} for i in range(900)],
    }


def _generate_repair(rng):
    source, folder, valid_json = rng.choice(
        [
            ("log", "log_data/2021/01", log_line(_generate_event(rng))),
            ("song", "song_data/A/B/C", json.dumps(_generate_song(rng))),
        ]
    )
    choices = {
        "source": [source, source, source.upper()],
        "path": [f"{folder}/file {i}+%.json" for i in range(14)],
        "record_no": [*range(21), 1, 1, 2, 2**32 + 1],
        "corrected_text": [
            valid_json,
            f"\r\n {valid_json}\n",
            f"{valid_json}\n{valid_json}",
            valid_json[:9],
            " ",
            '{"ts": "x", "year": "x"}',
        ],
    }
    return _with_nulls(
        rng, {name: rng.choice(options) for name, options in choices.items()}
    )


def _with_nulls(rng, row):
    return {name: None if rng.random() < 0.06 else value for name, value in row.items()}


def _generate_event(rng):
    choices = {
        "artist": [*ARTISTS, "Nobody"],
        "song": [*TITLES, "Tuna", "tune\t"],
        "auth": ["Logged In", ""],
        "first_name": ["Kim", "Kim", "kim"],
        "last_name": ["Lee"],
        "gender": ["F", "M"],
        "iteminsession": [*range(12), 5000, 2**31 - 1, -(2**31)],
        "length": [0.0, -1.0, 0.6, 2.0, 100.0, 120.0, 150.0],
        "level": ["free", "free", "paid", "paid", "Paid"],
        "location": ["North", "North", "", "South"],
        "method": ["PUT"],
        "page": PAGES,
        "registration": [1600000000123.0],
        "session_id": [1, 2, 3, 2**40],
        "status": [200, 200, 399, 400],
        "user_agent": ['"agent/1"', "agent/2"],
        "user_id": [0, 1, 1, 1, 2, 3, 4, 5, -5, 2**40],
    }
    event = {name: rng.choice(options) for name, options in choices.items()}
    return _with_nulls(
        rng, {**event, "ts": rng.choice(BASE_TIMESTAMPS_MS) + rng.choice(OFFSETS_MS)}
    )


def _generate_song(rng):
    choices = {
        "num_songs": [1],
        "artist_id": ARTIST_IDS,
        "artist_latitude": [None, 0.0, 1.5],
        "artist_longitude": [None, -2.25],
        "artist_location": ["", "East", "West"],
        "artist_name": ARTISTS,
        "song_id": SONG_IDS,
        "title": TITLES,
        "duration": [90.0, 110.0, 130.0],
        "year": [0, -1, 9, 1999, 2000],
    }
    return _with_nulls(
        rng, {name: rng.choice(options) for name, options in choices.items()}
    )


def _files(rng, folder, rows, serialize, numeric_cols, text_col):
    records = []
    for row in rows:
        numeric_col = rng.choice(numeric_cols)
        corruptions = [
            {numeric_col: "7"},
            {numeric_col: ""},
            {numeric_col: "many"},
            {numeric_col: 2**70},
            {text_col: "é" * 101},
        ]
        extra_fields = [
            {"extra": [1, "a"]},
            {"extra": {"in": True}},
            {"extra": False},
            {text_col.upper(): "x"},
        ]
        mutated_row = {**row, **rng.choice([*corruptions, *extra_fields, *[{}] * 20])}
        text = serialize(
            mutated_row, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )
        records.append(
            text[: rng.randrange(1, len(text))] if rng.random() < 0.05 else text
        )

    bodies = ["", " \r\n\n", "stray words\n{}"]
    while records:
        batch = [
            records.pop() for _ in range(min(rng.choice([1, 2, 20]), len(records)))
        ]
        bodies.append(
            rng.choice(["", "\n"]) + rng.choice(["\n", "\r\n", "\n\n \t"]).join(batch)
        )
    bodies.append(bodies[-1])
    first_arrival = datetime(2021, 1, 25, 12)
    return [
        {
            "path": f"{folder}/file {i}+%.json",
            "arrived_at": first_arrival + timedelta(rng.randrange(7)),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
