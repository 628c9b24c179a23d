"""Spatial jobs against brute force: neighbour pairs, components, coordinate equality."""

import math
import random

from isobar.functions.coords import EARTH_RADIUS_KM
from isobar.operators.graph import connected_components
from isobar.operators.locations import duplicate_locations, neighbor_pairs


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dphi, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def _points(n=300, seed=3):
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        if i % 5 == 0:
            lat, lon = rnd.uniform(89.0, 90.0), rnd.uniform(-180, 180)
        elif i % 5 == 1:
            lat, lon = rnd.uniform(-10, 10), rnd.choice([-1, 1]) * rnd.uniform(179.0, 180.0)
        else:
            lat, lon = rnd.uniform(-40, -39), rnd.uniform(10, 12)
        pts.append((i, lat, lon))
    pts.append((n, pts[2][1], pts[2][2]))
    return pts


def test_neighbor_pairs_match_brute_force(spark):
    pts = _points()
    df = spark.createDataFrame(pts, "location_id bigint, lat double, lon double")
    for radius in (50.0, 1.0):
        got = {(r.a, r.b) for r in neighbor_pairs(df, radius).collect()}
        want = {(a[0], b[0]) for a in pts for b in pts
                if a[0] != b[0] and haversine(a[1:], b[1:]) <= radius}
        assert got == want


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = {(rnd.randrange(200), rnd.randrange(200)) for _ in range(180)}
    edges |= {(i, i + 1) for i in range(300, 340)}
    both = [(a, b) for a, b in edges if a != b] + [(b, a) for a, b in edges if a != b]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in both:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in {a for a, _ in both}:
        groups.setdefault(find(node), []).append(node)
    want = {n: min(g) for g in groups.values() for n in g}
    df = spark.createDataFrame(both, "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want


def test_duplicate_locations_compare_numbers(spark):
    rows = [(1, "-31.4200", "64.1"), (2, "-31.42", "64.10"), (3, " -31.42 ", "+64.1"), (4, "-31.421", "64.1"),
            (5, "0.0", "-0"), (6, "-0.00", "0"), (7, "n/a", "1")]
    df = spark.createDataFrame(rows, "location_id bigint, latitude string, longitude string")
    got = {r.location_id: (r.canonical_id, r.group_size) for r in duplicate_locations(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 5: (5, 2), 6: (5, 2)}


def test_join_places_equals_plain_join(spark):
    from isobar.operators.joins import join_places
    facts = spark.createDataFrame([(i % 3 if i % 4 else 0, i) for i in range(500)] + [(None, 999), (42, 1000)],
                                  "location_id bigint, n bigint")
    places = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "location_id bigint, name string")
    small = sorted(facts.join(places, "location_id", "left").collect(), key=repr)
    salted = sorted(join_places(facts, places, salts=4).collect(), key=repr)
    assert small == salted and len(small) == 502


def test_long_chain_is_one_component(spark):
    links = spark.range(999).selectExpr("id as a", "id + 1 as b")
    found = connected_components(links).groupBy("component").count().collect()
    assert [tuple(r) for r in found] == [(0, 1000)]
