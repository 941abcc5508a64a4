import itertools
import random
import statistics
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lexwake.scaling import graphs, joins, ranking, scratch, sequences
from tests import brute_force
from tests.compare import assert_rows, get_physical_plan
from tests.samples import make_timestamp, create_df


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(1).coalesce(1)).inputFiles()
    assert scratch.get_checkpoint_dir(spark).removeprefix("file:") in file


def test_task_retry_does_not_duplicate_rows_or_metrics(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    flaky_df = spark.range(0, 100, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )
    materialized_df, n_rows = scratch.materialize_and_measure(flaky_df, F.count("*"))
    assert n_rows == 100
    assert_rows(materialized_df, zip(range(100)))


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**6, "BroadcastHash"), (10**4, "SortMerge")]
)
def test_broadcasts_only_below_size_limit(spark, monkeypatch, limit, strategy):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    right_df = spark.range(10).withColumn(
        "texts", F.array_repeat(F.repeat(F.lit("x"), 100), 20)
    )
    assert strategy in get_physical_plan(
        spark.range(99).join(joins.broadcast_if_small(right_df), "id")
    )


def test_tiled_join_distributes_skewed_key_and_keeps_all_pairs(spark):
    rows = [("hot", n) for n in range(60)] + [("cold", 1), ("cold", 2)]
    left_df = create_df(spark, [*rows, ("alone", 1)], "key string, a int")
    joined_df = joins.tiled_join(
        left_df, create_df(spark, rows, "key string, b int"), ["key"], tile_rows=8
    )
    assert_rows(
        joined_df,
        [(key, a, b) for key, a in rows for right_key, b in rows if key == right_key],
    )
    max_partition_rows = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 60 * 60 / 3


def test_dense_matrix_has_every_cell_once(spark):
    cells_df = joins.build_dense_matrix(
        spark.range(13).toDF("a"), spark.range(7).toDF("b"), tile_rows=3
    )
    assert_rows(cells_df, itertools.product(range(13), range(7)))


def test_rank_by_count_across_orders_of_magnitude(spark):
    counts = [0, 1, 1, 2, 3, 7, 7, 8, 1000, 2**40, 2**40]
    ranked_df = ranking.rank_by_count(create_df(spark, zip(counts), "n long"), "n")
    assert_rows(
        ranked_df, [(n, 1 + sum(other > n for other in counts)) for n in counts]
    )


def test_exact_median(spark):
    rng = random.Random(2)
    groups = {
        n: [rng.choice([0.0, 1.0, rng.random()]) for _ in range(n)]
        for n in range(1, 40)
    }
    df = create_df(
        spark,
        [(n, v) for n, values in groups.items() for v in values],
        "key int, value double",
    )
    expected = [(n, n, statistics.median(values)) for n, values in groups.items()]
    assert_rows(ranking.exact_median(df, "key", "value", bin_width=0.2), expected)


@pytest.fixture(scope="module")
def histories():
    """Return time-ordered ``(minute, value)`` events per key, with short and long gaps."""
    rng = random.Random(3)
    gaps = [0.5, 1.0, 1.0, 2.0, 10.0, 10.001, 45.0, 600.0]
    return {
        key: [
            (t, rng.choice([0, 0, 0, 1]))
            for t in itertools.accumulate(rng.choices(gaps, k=n))
        ]
        for key, n in {"single": 1, "few": 9, "many": 400}.items()
    }


@pytest.fixture(scope="module")
def events(spark, histories):
    rows = [
        (key, make_timestamp(t), t, v)
        for key, history in histories.items()
        for t, v in history
    ]
    return create_df(
        spark, rows, "key string, instant timestamp, minute double, value int"
    )


@pytest.mark.parametrize("slice_seconds", [240, 3600])
def test_finds_previous_event_across_time_slices(events, histories, slice_seconds):
    expected = [
        (key, previous and previous[0], current[0])
        for key, history in histories.items()
        for previous, current in zip([None, *history], history)
    ]
    expected_recent = [
        (k, a if a and b - a < 10.0005 else None, b) for k, a, b in expected
    ]
    columns = ("key", "previous.minute AS a", "current.minute AS b")
    assert_rows(
        sequences.with_previous(events, "key", slice_seconds).selectExpr(*columns),
        expected,
    )
    lagged_df = sequences.with_recent_previous(events, "key", 600, slice_seconds)
    assert_rows(lagged_df.selectExpr(*columns), expected_recent)


@pytest.mark.parametrize("slice_seconds", [240, 3600, 10**9])
def test_sessionize_is_independent_of_slice_size(events, histories, slice_seconds):
    expected = []
    for key, history in histories.items():
        sessions = [
            [t for t, _ in group]
            for _, group in itertools.groupby(history, lambda e: e[1])
        ]
        for session, next_session in zip(sessions, [*sessions[1:], None]):
            next_instant = next_session and make_timestamp(next_session[0])
            expected.append(
                (
                    key,
                    make_timestamp(session[0]),
                    len(session),
                    session[-1] - session[0],
                    next_instant,
                )
            )
    sessions_df = sequences.sessionize(
        events,
        "key",
        continues=F.expr("previous.value = current.value"),
        step=F.expr("current.minute - previous.minute"),
        slice_seconds=slice_seconds,
    )
    assert_rows(
        sessions_df.select("key", "first.instant", "n_events", "total", "next_instant"),
        expected,
    )


def test_connected_components_merges_long_chains_across_tasks(spark, configured):
    rng = random.Random(4)
    nodes = [f"n{index}" for index in rng.sample(range(1000), 130)]
    components = [nodes[:100], nodes[100:128], nodes[128:]]
    edges = [pair for component in components for pair in itertools.pairwise(component)]
    edges += [(nodes[100], node) for node in components[1]] + [("loop", "loop")]
    rng.shuffle(edges)
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        result_df = graphs.connected_components(
            create_df(spark, edges, "src string, dst string")
        )
    assert_rows(
        result_df,
        [(node, min(component)) for component in components for node in component],
    )


@pytest.mark.parametrize("block_nodes", [16, 1000])
def test_finds_roots_within_and_across_blocks(spark, block_nodes):
    nodes = random.Random(5).sample(range(300), 201)
    edges = [(node, nodes[i - 1]) for i, node in enumerate(nodes) if i % 20]
    result_df = graphs.find_roots_by_block(
        create_df(spark, zip(nodes), "node long"),
        create_df(spark, edges, "node long, parent long"),
        block_nodes,
    )
    assert_rows(result_df, [(node, nodes[i - i % 20]) for i, node in enumerate(nodes)])


def test_finds_roots_and_depths_in_deep_tree(spark):
    forest = [(0, None), (99, None), *((node, node - 1) for node in range(1, 12))]
    result_df = graphs.find_roots_and_depths(
        create_df(spark, forest, "node int, parent int")
    )
    assert_rows(result_df, [(99, 99, 0), *((node, 0, node) for node in range(12))])


def test_page_rank_handles_dangling_and_source_nodes(spark):
    edges = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (5, 1), (6, 7)]
    edges_df = create_df(spark, edges, "src long, dst long").withColumn(
        "weight", F.lit(1)
    )
    assert_rows(
        graphs.page_rank(edges_df, 7, 0.85), brute_force.page_rank(edges, 7).items()
    )


def test_shortest_paths_can_leave_and_reenter_a_region(spark):
    lengths = {
        (0, 1): 9.0,
        (0, 10): 1.0,
        (10, 20): 1.0,
        (20, 1): 1.0,
        (1, 2): 1.0,
        (2, 11): 0.5,
    }
    lengths |= {(10, 11): 8.0, (2, 0): 1.0, (30, 0): 1.0}
    edges_df = create_df(
        spark,
        [
            (src, src // 10, dst, dst // 10, length)
            for (src, dst), length in lengths.items()
        ],
        "src long, src_region long, dst long, dst_region long, length double",
    )
    result_df = graphs.shortest_distances(
        edges_df, create_df(spark, [(0, 0)], "node long, region long")
    )
    assert_rows(result_df, brute_force.shortest_distances(lengths, 0).items())
