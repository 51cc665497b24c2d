"""Test spatial operators against brute force, with tile limits small enough to force splits."""

import math
import random
from collections import Counter

import pytest

from staylens.operators.box_sums import BoxSums
from staylens.operators.box_votes import most_frequent_in_box
from staylens.operators.components import connected_components
from staylens.operators.nearest import nearest_in_box
from staylens.operators.proximity import proximity_clusters
from tests.compare import assert_same_rows
from tests.samples import make_dataframe

HALF_WIDTH = 0.01
STEP = 0.0005
INVALID_COORDINATES = [(None, 1.0), (math.nan, 0.0), (0.0, math.inf)]


def generate_points(seed: int, count: int) -> list[tuple[float, float]]:
    """Generate distinct points: a box-edge grid, scatter, a dense cluster, a line and outliers."""
    rng = random.Random(seed)
    samplers = [
        lambda: (rng.randint(-6, 6) / 200, rng.randint(-6, 6) / 200),
        lambda: (rng.uniform(-0.03, 0.03), rng.uniform(-0.03, 0.03)),
        lambda: (rng.gauss(0.01, 1e-6), rng.gauss(0.02, 1e-6)),
        lambda: (0.015, rng.uniform(0, 0.03)),
        lambda: (rng.randint(4068, 4072) / 100, rng.choice([179.995, 180.0, -180.0])),
    ]
    return sorted(
        {rng.choice(samplers)() for _ in range(count)}
        | {(1e300, -1e300), (1e299, -1e300)}
    )


def in_box(point, centre) -> bool:
    return all(
        c - HALF_WIDTH <= value <= c + HALF_WIDTH for value, c in zip(point, centre)
    )


def make_centres_df(spark, centres):
    return make_dataframe(
        spark, centres * 2 + INVALID_COORDINATES, "latitude double, longitude double"
    )


@pytest.mark.parametrize("tile_rows", [100_000, 150])
def test_box_sums_match_brute_force(spark, tile_rows):
    rng = random.Random(3)
    centres = generate_points(2, 600)
    coords = generate_points(1, 900) + [(0.0, 0.0)] * 300
    points = [
        (rng.choice("aaab"), *coord, 1, rng.randint(-9, 2**40)) for coord in coords
    ]
    schema = "kind string, latitude double, longitude double, n bigint, total bigint"
    invalid_points = [("a", *coord, 1, 1) for coord in INVALID_COORDINATES]
    index = BoxSums(
        make_dataframe(spark, points + invalid_points, schema),
        ["n", "total"],
        HALF_WIDTH,
        ["kind"],
        tile_rows,
    )
    expected = [
        (kind, *centre, len(values), sum(values))
        for centre in centres
        for kind in "ab"
        if (values := [p[4] for p in points if p[0] == kind and in_box(p[1:3], centre)])
    ]
    centres_df = make_centres_df(spark, centres).distinct()
    centres_by_kind_df = centres_df.selectExpr("explode(array('a', 'b')) AS kind", "*")
    assert_same_rows(index.around(centres_by_kind_df).where("n > 0"), expected)
    expected_kind_a = {row[1:3]: row for row in expected if row[0] == "a"}
    assert_same_rows(
        index.around(centres_df.selectExpr("'a' AS kind", "*")),
        [
            expected_kind_a.get(centre, ("a", *centre, 0, 0))
            for centre in centres + INVALID_COORDINATES
        ],
    )


@pytest.mark.parametrize("tile_rows, k", [(100_000, 3), (100_000, 12), (150, 3)])
def test_nearest_neighbours_match_brute_force(spark, tile_rows, k):
    coords = generate_points(4, 900)
    centres = generate_points(5, 600)
    coords += coords[::7] * 2 + [(0.0, 0.0)] * 200
    points = list(
        zip(random.Random(6).sample(range(10**6), len(coords)), *zip(*coords))
    )
    points_df = make_dataframe(
        spark, points, "id bigint, latitude double, longitude double"
    )
    expected = []
    for y, x in centres:
        candidates = sorted(
            ((p[1] - y) * (p[1] - y) + (p[2] - x) * (p[2] - x), p[0])
            for p in points
            if in_box(p[1:], (y, x))
        )
        expected += [
            (y, x, rank, i, math.sqrt(d))
            for rank, (d, i) in enumerate(candidates[:k], 1)
        ]
    result_df = nearest_in_box(
        points_df, make_centres_df(spark, centres), k, HALF_WIDTH, tile_rows
    )
    assert_same_rows(result_df, expected)


def reference_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_connected_components_merge_across_partitions(spread):
    rng = random.Random(8)
    shuffled_nodes = rng.sample(range(1000, 2000), 300)
    edges = [
        *((node, node + 1) for node in range(400)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((-1, leaf) for leaf in range(3000, 3300)),
        *((rng.randrange(5000, 5200), rng.randrange(5000, 5200)) for _ in range(100)),
    ]
    nodes_by_component = {}
    edges_df = make_dataframe(spread, edges, "node bigint, other bigint")
    for node, component in connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_proximity_clusters_match_brute_force(spark):
    rng, groups = random.Random(9), {}
    groups["chain"] = [
        (round(40.7 + n * STEP, 5), round(-74 - n * STEP, 5)) for n in range(60)
    ]
    groups["cloud"] = [
        (rng.uniform(-0.005, 0.005), rng.uniform(-0.005, 0.005)) for _ in range(300)
    ]
    groups["one spot"] = [(1e300, 0.0)] * 5 + [
        (2e300, 0.0),
        (0.0, 180.0),
        (0.0, -180.0),
    ]
    # Two slanted lines of points in diagonal cells; bounding boxes cannot determine connectivity.
    for i in range(60):
        gap, sign = STEP * rng.uniform(0.985, 1.002), rng.choice([1, -1])
        groups[f"rows {i}"] = [
            (position + shift, sign * (-position + shift))
            for shift in (0, gap)
            for position in (rng.uniform(-2e-4, 2e-4) for _ in range(6))
        ]
    rows = [(key, *coord) for key, coords in groups.items() for coord in coords]
    points = [
        (point_id, *row)
        for point_id, row in zip(rng.sample(range(10**6), len(rows)), rows)
    ]
    edges = [
        (a, b)
        for a in points
        for b in points
        if a[1] == b[1] and abs(a[2] - b[2]) <= STEP and abs(a[3] - b[3]) <= STEP
    ]
    expected = [
        (*point, min(cluster)[0], len(cluster))
        for cluster in reference_connected_components(points, edges)
        for point in cluster
    ]
    points_df = make_dataframe(
        spark, points, "id bigint, title string, latitude double, longitude double"
    )
    assert_same_rows(proximity_clusters(points_df, ["title"], STEP), expected)


def assert_vote_winners(spark, points, centres):
    expected = []
    for centre in centres:
        if votes := Counter(key for key, *coord in points if in_box(coord, centre)):
            winner = min(votes, key=lambda key: (-votes[key], key))
            expected.append((*centre, winner, votes[winner], votes.total()))
    points_df = make_dataframe(
        spark, points, "area string, latitude double, longitude double"
    )
    result_df = most_frequent_in_box(
        points_df, make_centres_df(spark, centres), ["area"], HALF_WIDTH
    )
    assert_same_rows(result_df, expected)


def test_votes_are_exact_when_dense_clusters_outside_box_inflate_bounds(spark):
    rng = random.Random(4)
    coords = generate_points(6, 600) + [(0.0, 0.0)] * 600
    assert_vote_winners(
        spark,
        [(f"area {rng.randrange(300)}", *coord) for coord in coords],
        generate_points(5, 300),
    )


def test_most_frequent_in_box_prunes_candidates_in_high_cardinality_tile(
    spark, monkeypatch
):
    rng, box_counts = random.Random(4), []
    coords = [(rng.uniform(0, 0.08), rng.uniform(0, 0.08)) for _ in range(8_300)]

    def around_spy(index, boxes_df, original_around=BoxSums.around):
        box_counts.append(boxes_df.count())
        return original_around(index, boxes_df)

    monkeypatch.setattr(BoxSums, "around", around_spy)
    points = [(f"area {i % 4_000}", *coord) for i, coord in enumerate(coords[300:])]
    assert_vote_winners(spark, points, coords[:300])
    assert sum(box_counts) < 60 * 300
