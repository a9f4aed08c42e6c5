"""Tests for overlapping region groups against a pure-Python reference implementation."""

from collections import defaultdict
from datetime import date
from random import Random

from placetally import schemas
from placetally.operators.components import connected_components
from placetally.operators.region_groups import overlapping_region_groups
from placetally.sources.storage import Scratch
from tests.support import assert_same_rows, collect_rows, table


def _reference_connected_components(
    places_by_venue: dict[int, list[str]],
) -> list[tuple]:
    adjacency = defaultdict(set)
    for places in places_by_venue.values():
        for place in places:
            adjacency[place].update(places)
    rows = []
    for place, component in adjacency.items():
        while (
            expanded := set().union(*(adjacency[member] for member in component))
        ) != component:
            component = expanded
        venue_count = sum(places[0] in component for places in places_by_venue.values())
        rows.append(
            (
                place,
                min(component),
                len(adjacency[place]) - 1,
                len(component),
                venue_count,
            )
        )
    return rows


def test_region_groups_match_reference_for_venues_in_few_or_many_regions(spark):
    rng = Random(8)
    places = [f"p{i}" for i in range(150)]
    places_by_venue = {
        venue: rng.sample(places, rng.choice([1, 1, 1, 2, 2, 3])) for venue in range(90)
    }
    places_by_venue |= {
        venue: rng.sample(places[:25], 9) for venue in range(90, 94)
    } | {100: places_by_venue[0], 101: places_by_venue[0]}
    places_by_venue[102] = places[10:70]
    rows = [
        (date(2025, 8, 1), venue, place, None, None)
        for venue in places_by_venue
        for place in places_by_venue[venue]
    ]
    venues = table(
        spark, schemas.VENUES, [*rows, *rows, (date(2025, 8, 1), 0, None, None, None)]
    )
    with Scratch(spark) as scratch:
        assert_same_rows(
            overlapping_region_groups(venues, scratch.keep),
            _reference_connected_components(places_by_venue),
        )


def test_connected_components_converges_quickly_on_long_chain_across_partitions(spark):
    edges = table(
        spark,
        "a string, b string",
        ((f"n{n}", f"n{n + 1}") for n in range(2000) if n != 999),
    )
    checkpoints = []
    with Scratch(spark) as scratch:

        def checkpoint_and_repartition(df):
            checkpoints.append(scratch.keep(df).repartition(4))
            return checkpoints[-1]

        labels = dict(
            collect_rows(connected_components(edges, checkpoint_and_repartition))
        )

    assert labels == {
        f"n{n}": "n0" if n < 1000 else "n1000"
        for n in range(2001)
        if n not in (0, 1000)
    }
    assert len(checkpoints) <= 15
