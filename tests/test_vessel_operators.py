import itertools
import math
import random
from collections import Counter

from lexwake.operators.vessels import sea_graph, stops, tracks, two_stations
from lexwake.operators.vessels.encounters import vessel_encounters
from lexwake.operators.vessels.positions import most_tracked_vessels
from lexwake.operators.vessels.simplification import simplify_tracks
from lexwake.plans.inputs import LEGS_SQL, log
from tests import brute_force
from tests.compare import assert_rows, get_physical_plan, sql_rows
from tests.samples import START_TIME, make_timestamp, create_log_df, report


def test_most_tracked_vessels_prunes_columns_and_avoids_full_sort(spark, dirty_dir):
    plan = get_physical_plan(most_tracked_vessels(log(spark, dirty_dir)))
    assert "ReadSchema: struct<mmsi:string,longitude:string,latitude:string>" in plan
    assert "PushedFilters: [IsNotNull(mmsi)" in plan
    assert "TakeOrderedAndProject" in plan


def test_avg_speed_uses_single_scan_and_no_join(spark, dirty_dir):
    plan = get_physical_plan(
        two_stations.avg_sog_at_both_stations(log(spark, dirty_dir))
    )
    assert plan.count("FileScan") == 1
    assert "Join" not in plan


def test_avg_speed_includes_only_eligible_vessels(spark):
    def make_report_pair(mmsi, first_fields, second_fields):
        return [
            report(mmsi=mmsi, **first_fields),
            report(mmsi=mmsi, station="10003", **second_fields),
        ]

    reports = [
        *make_report_pair(
            "unreadable days",
            {"timestamp": "x"},
            {"timestamp": "y", "speedoverground": 12.3},
        ),
        *make_report_pair(
            "no numbers", {"speedoverground": "n/a"}, {"speedoverground": "?"}
        ),
        *make_report_pair("nan", {}, {"speedoverground": "NaN"}),
        *make_report_pair("no speed", {}, {"speedoverground": None}),
        *make_report_pair("no time", {"timestamp": "x"}, {"timestamp": None}),
        *make_report_pair("two days", {}, {"timestamp": make_timestamp(24 * 60)}),
        *make_report_pair(None, {}, {}),
    ]
    assert_rows(
        two_stations.avg_sog_at_both_stations(create_log_df(spark, reports)),
        [
            ("unreadable days", 11.150000095367432),
            ("no numbers", None),
            ("nan", math.nan),
        ],
    )


def test_vessel_days_are_sorted_by_station_count_descending(spark, dirty_dir):
    rows = two_stations.stations_per_vessel_day(log(spark, dirty_dir)).collect()
    assert [n for n, _ in itertools.groupby(row.n_stations for row in rows)] == [2, 1]


def test_gap_of_exactly_thirty_minutes_does_not_split_tracks_or_stops(spark):
    minutes = [340, 370, 400.02, 420.02, 500, 519]
    stationary_df = create_log_df(
        spark, [report(minute, speedoverground=0) for minute in minutes]
    )
    intervals = [
        (make_timestamp(340), make_timestamp(370)),
        (make_timestamp(400.02), make_timestamp(420.02)),
        (make_timestamp(500), make_timestamp(519)),
    ]
    assert_rows(
        tracks.vessel_tracks(stationary_df).select("start_time", "end_time"), intervals
    )
    assert_rows(
        stops.vessel_stops(stationary_df).select("start_time", "end_time"),
        intervals[:2],
    )


def test_encounters_match_brute_force_including_poles_and_antimeridian(spark):
    rng = random.Random(6)
    regions = [
        (0, 0, 0.02),
        (180, -37, 0.02),
        (45, 45, 0.03),
        (0, 89.99, 180),
        (0, -89.99, 180),
    ]
    positions = {
        f"v{len(regions) * n + i}": (
            (lon + rng.uniform(-lon_jitter, lon_jitter) + 180) % 360 - 180,
            lat + rng.uniform(-0.01, 0.01),
        )
        for n in range(40)
        for i, (lon, lat, lon_jitter) in enumerate(regions)
    }
    reports = [
        report(mmsi=mmsi, longitude=lon, latitude=lat)
        for mmsi, (lon, lat) in positions.items()
    ]
    later_same_minute_reports = [report(0.5, mmsi=mmsi) for mmsi in positions]
    expected = [
        (mmsi_a, mmsi_b, START_TIME.date(), 1, km)
        for mmsi_a, mmsi_b in itertools.combinations(sorted(positions), 2)
        if (km := brute_force.distance_km(positions[mmsi_a], positions[mmsi_b])) <= 0.5
    ]
    assert_rows(
        vessel_encounters(create_log_df(spark, later_same_minute_reports + reports)),
        expected,
    )


def simplify_trajectories(fixes):
    trajectories = itertools.groupby(sorted(fixes), lambda fix: (fix[0], fix[1].date()))
    return [
        fix
        for _, trajectory in trajectories
        for fix in brute_force.douglas_peucker(list(trajectory))
    ]


def test_simplification_matches_recursive_douglas_peucker(spark, dirty_dir):
    fixes = sql_rows(f"WITH {LEGS_SQL} FROM fixes", dirty_dir)
    assert_rows(simplify_tracks(log(spark, dirty_dir)), simplify_trajectories(fixes))


def test_simplification_matches_reference_above_max_section_fixes(spark):
    rng = random.Random(7)
    shapes = {
        "loop": lambda i: (
            math.sin(i * math.pi / 20) * (i < 40),
            math.cos(i * math.pi / 20),
        ),
        "straight": lambda i: (i / 100, rng.uniform(0, 0.001)),
        "tied": lambda i: (i / 100, 0.1 * (15 <= i <= 25)),
    }
    fixes = [
        (name, make_timestamp(i), *shape(i))
        for name, shape in shapes.items()
        for i in range(41)
    ]
    fixes += [("short", make_timestamp(0), 1.0, 1.0)]
    reports = [
        report(mmsi=mmsi, timestamp=ts, longitude=lon, latitude=lat)
        for mmsi, ts, lon, lat in fixes
    ]
    assert_rows(
        simplify_tracks(create_log_df(spark, reports), max_section_fixes=16),
        simplify_trajectories(fixes),
    )


def compute_cell_transitions(data_dir, cells_per_degree):
    """Return (destination, source) grid cells per fix; they are equal if no valid leg ends there."""
    return sql_rows(
        f"""WITH {LEGS_SQL}
        SELECT [floor(c * {cells_per_degree})::INT FOR c IN [lon, lat]] AS dst,
               if(seconds <= 1800 AND km / (seconds / 3600) <= 120,
                  [floor(c * {cells_per_degree})::INT FOR c IN [from_lon, from_lat]], dst)
        FROM legs""",
        data_dir,
    )


def test_sea_cell_rank(spark, dirty_dir):
    edges = [
        (src, dst) for dst, src in compute_cell_transitions(dirty_dir, 16) if src != dst
    ]
    expected = [(*cell, score) for cell, score in brute_force.page_rank(edges).items()]
    assert_rows(sea_graph.sea_cell_rank(log(spark, dirty_dir)), expected)


def test_sea_route_distances(spark, dirty_dir):
    transitions = compute_cell_transitions(dirty_dir, 8)
    edge_lengths = {
        edge: brute_force.distance_km(
            *(((x + 0.5) / 8, (y + 0.5) / 8) for x, y in edge)
        )
        for dst, src in transitions
        for edge in itertools.permutations({src, dst}, 2)
    }
    fix_counts = Counter(dst for dst, _ in transitions)
    origin = min(
        (src for src, _ in edge_lengths), key=lambda cell: (-fix_counts[cell], cell)
    )
    expected = [
        (*cell, km)
        for cell, km in brute_force.shortest_distances(edge_lengths, origin).items()
    ]
    assert_rows(sea_graph.sea_route_distances(log(spark, dirty_dir)), expected)
