"""Test risk zones, events and distances on multi-tile maps against a reference BFS."""

import random
from collections import deque
from datetime import date, timedelta
from itertools import product

import pytest

from embergrid.operators import risk_map
from embergrid.scaling.components import connected_components
from tests.support import assert_same_rows, make_df

CELLS_SCHEMA = "event_date date, cell_y int, cell_x int, mean_ffwi double"
DAY = timedelta(days=1)


@pytest.fixture(scope="module")
def risk():
    rng = random.Random(17)
    start_date = date(1969, 12, 20)
    cells = {}
    for day, y, x in product(range(20), range(120, 136), range(-136, -120)):
        cells[start_date + day * DAY, y, x] = rng.choices(
            (5.0, 20.0, 30.0 + rng.random()), (4, 4, 2)
        )[0]
    for x in range(-400, 400):
        cells[date(2025, 1, 1), 127 + x % 2, x] = 45.0
        cells[date(2025, 1, 3), 127 + x % 2, x] = 45.0 if x == 399 else 15.0
    for y, x in product((-900, 900), (-1800, 1800)):
        cells[date(2025, 1, 1), y, x] = 30.0 if x < 0 else 20.0
    return cells


@pytest.fixture(scope="module")
def cells(spark, risk):
    return make_df(spark, [(*cell, mean) for cell, mean in risk.items()], CELLS_SCHEMA)


def bfs_distances(sources, allowed, across_days=False) -> dict:
    distances = dict.fromkeys(sources, 0)
    queue = deque(sources)
    while queue:
        day, y, x = cell = queue.popleft()
        neighbours = [(day, y + dy, x + dx) for dy, dx in product((-1, 0, 1), repeat=2)]
        for neighbour in neighbours + (
            [(day - DAY, y, x), (day + DAY, y, x)] if across_days else []
        ):
            if neighbour in allowed and neighbour not in distances:
                distances[neighbour] = distances[cell] + 1
                queue.append(neighbour)
    return distances


def reference_components(risk, across_days):
    unvisited = {cell for cell, mean in risk.items() if mean >= 30}
    while unvisited:
        component = sorted(bfs_distances([unvisited.pop()], unvisited, across_days))
        unvisited.difference_update(component)
        yield component


def test_risk_zones_match_bfs(cells, risk):
    expected = [
        (*cell, *zone[0][1:], len(zone))
        for zone in reference_components(risk, False)
        for cell in zone
    ]
    assert_same_rows(risk_map.find_risk_zones(cells), expected)


def test_risk_events_match_bfs(cells, risk):
    expected = [
        (
            *event[0],
            event[-1][0],
            len(event),
            len({cell[1:] for cell in event}),
            max(map(risk.get, event)),
        )
        for event in reference_components(risk, True)
    ]
    assert_same_rows(risk_map.find_risk_events(cells), expected)


def test_distance_to_high_risk_matches_bfs(cells, risk):
    elevated = {cell for cell, mean in risk.items() if mean >= 15}
    distances = bfs_distances([cell for cell in elevated if risk[cell] >= 30], elevated)
    assert max(distances.values()) == 799
    assert_same_rows(
        risk_map.distance_to_high_risk(cells),
        [(*cell, distances.get(cell)) for cell in elevated],
    )


def test_connected_components_handles_chains_and_cycles(spark):
    chain = random.Random(19).sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:]), (50, 51), (51, 52), (52, 50), (51, 50), (60, 60)]
    roots = connected_components(make_df(spark, edges, "node bigint, link bigint"))
    assert_same_rows(
        roots, [(node, -20) for node in chain] + [(node, 50) for node in (50, 51, 52)]
    )
