"""Small input tables with a high proportion of edge cases.

All data is synthetic, including the access keys and the deliberately malformed JSON.
"""

import json
from datetime import date, timedelta
from functools import cache
from random import Random

from placetally.categories import DEFAULT_CATEGORIES
from tests.support import epoch_nanos, utc

SKEWED_CITY = "Busyport"

# City, place id and collector. The first four city names differ only in Unicode normalization, case and whitespace.
REGIONS = [
    ("Ålby", "r1", "north rim"),
    ("A\u030alby", "r1", "north rim"),
    ("ålby", "r1", "delta_2"),
    ("Ålby ", "r2", "delta_2"),
    (SKEWED_CITY, "r0", "north rim"),
    ('St. "Quote", a/b', 'r"3\\', "delta_2"),
    ("error", "r4", "50%+#"),
    ("[Bracket]", "r5", "50%+#"),
    ("Long" * 60, "r6", "delta_2"),
    ("\U0001f600 Point", "r7", "north rim"),
    ("\uff37ide", "r7", "solo"),
    ("Nowhere", "empty", "solo"),
]
CITIES = [city for city, _, _ in REGIONS]

_EDGE_CASE_RESPONSES = [
    '{"count": " +7 "}',
    '{"count": "1_000"}',
    '{"count": "-3"}',
    '{"count": 0}',
    '{"count": 12.0}',
    '{"count": 1e3}',
    '{"count": 12.5}',
    '{"count": "12.0"}',
    '{"count": true}',
    '{"count": [4]}',
    '{"count": "99999999999999999999"}',
    '{"Count": 5}',
    '{"count": null, "insights": [{"count": 5}]}',
    '{"insights": [{}, {"count": 6}]}',
    '{"insights": {"count": 6}}',
    "{}",
    "[]",
    "null",
    '"42"',
]
_MALFORMED_RESPONSES = [None, "", "<html>", '{"count": "', '{"count": 1} trailing']
_ERRORS = [
    "",
    "429 over quota at https://counts.example.invalid/?key=MADE-UP_1&x=1 again?",
    "404 at https://counts.example.invalid/?a=b&key=MADE-UP_2",
    '503 said "no"\non two lines',
    "Read TIMED OUT",
    "42",
]
_EDGE_CASE_FILES = {
    "solo/cafe_restaurant_data_backup.json": '{"Nowhere": {"cafes": {"count": 1}}}',
    "stray/notes.txt": "see ?key=MADE-UP_1 and &key=MADE-UP_1, not ?KEY=other",
    "broken/maps_data/2025-04-02/maps_data.json": '{"Cut": {"cafes": {"cou',
    "blank/maps_data/2025-04-02/maps_data.json": "",
    "hollow/maps_data/2025-04-02/maps_data.json": '{"Bare": {}, "Three": 3, "Null": null, "Failed": {"error": null}}',
    "hollow/maps_data/2025-04-01/maps_data.json": "{}",
    "hollow/maps_data/2025-03-31/maps_data.json": '[{"Listed": {"cafes": {"count": 1}}}]',
    "twice/maps_data/2025-04-02/maps_data.json": (
        '{"Echo": {"cafes": {"count": 1}}, "": {"cafes": {"count": 2}}, "\\u0045cho": '
        '{"restaurants": {"count": 3}, "restaurants": {"count": 4}}}'
    ),
    "twice/cafe_restaurant_data_20250402_000000.json": '{"Twin": {"cafes": {"count": 5}}}',
    "twice/maps_data/2025-02-30/maps_data.json": '{"Never": {"cafes": {"count": 6}}}',
    "twice/maps_data/latest/maps_data.json": '{"Undated": {"cafes": {"count": 7}}}',
    "twice/maps_data/2025-04-03/maps_data.json.tmp": '{"Draft": {"cafes": {"count": 8}}}',
}


@cache
def odd_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, with values in schema column order."""
    rng = Random(seed)
    runs = _runs(rng)
    snapshots = _generate_snapshots(rng)
    processed = [
        name
        for name, _, landed_at in snapshots
        if landed_at < utc("2025-03-31") and rng.random() < 0.8
    ]
    return {
        "categories": list(reversed(DEFAULT_CATEGORIES)),
        "regions": REGIONS,
        "collector_runs": runs,
        "responses": _responses(rng, runs),
        "snapshots": snapshots,
        "processed_files": [
            (name,) for name in (*processed, "gone/maps_data/2025-01-01/maps_data.json")
        ],
        "raw_maps_data": _generate_history(rng),
        "venues": _venues(rng),
    }


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 15)
    rng.shuffle(rows)
    return rows


def _answer(rng: Random) -> str:
    count = rng.choice([10, 11, 12, 40, "10", "13"])
    valid_response = rng.choice([{"count": count}, {"insights": [{"count": count}]}])
    return (
        rng.choice(_EDGE_CASE_RESPONSES)
        if rng.random() < 0.25
        else json.dumps(valid_response)
    )


def _runs(rng: Random) -> list[tuple]:
    runs = []
    for day in range(8):
        base_time = utc("2025-04-01T06:00") + timedelta(days=day)
        for collector in ("north rim", "delta_2", "50%+#", "solo", "without cities"):
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                start = base_time + timedelta(minutes=rng.choice([0, 0, 30, 45, 1079]))
                runs.append(
                    (
                        collector,
                        start,
                        "dated",
                        rng.choice([None] * 6 + ["", SKEWED_CITY, "Mistyped"]),
                    )
                )
        for _ in range(4):
            start = base_time + timedelta(
                hours=rng.choice([1, 9]), milliseconds=rng.choice([0, 999])
            )
            runs.append(
                (
                    "solo",
                    start,
                    "legacy",
                    rng.choice([None, "", SKEWED_CITY, SKEWED_CITY, "busyport"]),
                )
            )
    return [
        (run_id, *run) for run_id, run in zip(rng.sample(range(1000), len(runs)), runs)
    ]


def _responses(rng: Random, runs: list[tuple]) -> list[tuple]:
    unrecorded_run = (-1, "delta_2", utc("2025-04-03T23:59:59"), "dated", None)
    rows = []
    for run_id, collector, started_at, _, requested_city in (*runs, unrecorded_run):
        for city in (
            [requested_city]
            if requested_city
            else [city for city, _, owner in REGIONS if owner == collector]
        ):
            for category in rng.choice(
                [DEFAULT_CATEGORIES] * 8 + [DEFAULT_CATEGORIES[1:], [("bars",)]]
            ):
                requested_at = started_at + timedelta(
                    seconds=rng.choice([0, 1, 2, 60] * 8 + [-1, 61, 1800, 3600, 3601])
                )
                error = (
                    rng.choice(_ERRORS)
                    if rng.random() < (0.4 if city == "error" else 0.04)
                    else None
                )
                response = (
                    rng.choice(_MALFORMED_RESPONSES)
                    if rng.random() < 0.03
                    else _answer(rng)
                )
                rows.append((run_id, city, category[0], requested_at, response, error))
    return _add_duplicates(rng, rows)


def _generate_snapshots(rng: Random) -> list[tuple]:
    def make_city_entry(city: str) -> str:
        names = rng.sample(
            [category.category for category in DEFAULT_CATEGORIES] + ["Cafes"], 4
        )
        responses = ", ".join(f'"{name}": {_answer(rng)}' for name in names)
        content = (
            json.dumps({"error": rng.choice(_ERRORS)})
            if rng.random() < 0.2
            else f"{{{responses}}}"
        )
        return f"{json.dumps(city, ensure_ascii=rng.random() < 0.5)}: {content}"

    rows = [
        (name, body, utc("2025-04-02T07:00")) for name, body in _EDGE_CASE_FILES.items()
    ]
    for collector in sorted({owner for _, _, owner in REGIONS}):
        for timestamp in (
            utc("2025-03-27T06:00") + timedelta(days=day) for day in range(8)
        ):
            names = [
                f"{collector}/maps_data/{timestamp:%Y-%m-%d}/maps_data.json",
                f"{collector}/backup/{timestamp:%Y-%m-%d}/maps_data.json",
                f"{collector}/cafe_restaurant_data_{timestamp:%Y%m%d_%H%M%S}.json",
            ]
            for name in rng.sample(names, rng.choice([1, 1, 2])):
                body = (
                    "{\n"
                    + ",\n".join(
                        make_city_entry(city)
                        for city, _, owner in REGIONS
                        if owner == collector
                    )
                    + "\n}"
                )
                rows.append(
                    (name, body, timestamp + timedelta(hours=rng.choice([0, 0, 1, 50])))
                )
    return rows


def _generate_history(rng: Random) -> list[tuple]:
    category_keys = [
        (category.place_type, category.rating_filter) for category in DEFAULT_CATEGORIES
    ]
    edge_case_keys = [
        ("Cafe", None),
        ("coffee_shop-BAR o'clock", None),
        ("cafe", 4.0),
        (None, None),
        ("", None),
    ]
    minute = 60 * 10**9
    day_end_offset = 18 * 3600 * 10**9 - 1
    rows = []
    for index, city in enumerate([*CITIES[:-1], "Retired"]):
        level = rng.choice([3, 30, 160])
        shift_day = rng.randrange(10, 120)
        for day in range(rng.randrange(5), 35 if city == "Retired" else 70):
            base_nanos = epoch_nanos("2025-01-21T06:00") + day * 1440 * minute
            offsets = rng.choice(
                [[index]] * 8
                + [[], [], [0], [day_end_offset], [index, index + 60 * minute]]
            )
            batch = []
            for place_type, rating_filter in [*category_keys, *edge_case_keys]:
                if rng.random() < (
                    0.93 if (place_type, rating_filter) in category_keys else 0.1
                ):
                    baseline = level * (2 if day >= shift_day else 1) // (
                        4 if rating_filter else 1
                    ) + rng.randrange(3)
                    batch.append(
                        (
                            city,
                            place_type,
                            rating_filter,
                            rng.choice([baseline] * 40 + [0, -2, None, 900]),
                        )
                    )
            poll_offsets = (
                range(0, 300 * minute, 25 * minute) if city == SKEWED_CITY else []
            )
            rows += [
                (base_nanos + offset, *row)
                for offset in (*offsets, *poll_offsets)
                for row in batch
            ]
    rows += [
        (None, SKEWED_CITY, "cafe", None, 5),
        (epoch_nanos("2025-06-01"), None, "cafe", None, 5),
        (None,) * 5,
    ]
    return _add_duplicates(rng, rows)


def _venues(rng: Random) -> list[tuple]:
    type_lists = [
        ["cafe"],
        ["restaurant"],
        ["restaurant", "cafe"],
        ["bar", "cafe", "cafe"],
        ["bar", "bakery"],
    ] * 3
    type_lists += [None, [], [None], ["cafe", None], ["Cafe"], ["café", "cafe "]]
    places = (
        [place for _, place, _ in REGIONS[:-1]] + ["r0"] * 5 + [None, "uncatalogued"]
    )
    places_by_venue = {venue: [rng.choice(places)] for venue in range(-3, 150)}
    places_by_venue |= {
        1000 + link: [f"chain{link}", f"chain{link + 1}"] for link in range(6)
    }
    places_by_venue |= {
        2000: ["r0", "r1"],
        2001: ["r1", "r2", "r7"],
        2**62: ["r2", *(f"star{n}" for n in range(20))],
    }
    rows = []
    for venue, venue_places in places_by_venue.items():
        types = rng.choice(type_lists)
        rating_tenths = rng.randrange(30, 51)
        for day in (1, 2, 5, 8, 20):
            for place in venue_places * rng.choice([0, 1, 1, 1, 1, 2]):
                rating = rng.choice([None, 4.5, 4.4] + [rating_tenths / 10] * 7)
                listed_types = rng.choice(type_lists) if rng.random() < 0.2 else types
                rows.append((date(2025, 4, day), venue, place, listed_types, rating))
    return _add_duplicates(rng, rows)
