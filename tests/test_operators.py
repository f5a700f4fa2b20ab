"""Tests that the operators match single-task reference implementations and distribute skewed keys."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dipstick.operators.components import find_connected_components
from dipstick.operators.grid import forward_fill
from dipstick.operators.joins import join_dimension, lookup
from dipstick.operators.newest import get_latest_rows
from dipstick.operators.ranking import exact_percentiles, with_natural_rank
from dipstick.operators.slicing import SLICE, Slicing, deduplicate_skewed_rows
from dipstick.operators.timeline import RunningAggregate, Timeline
from dipstick.session import settings, create_small_dataframe
from dipstick.sources.schemas import BIGINT, INT, columns
from tests.support import get_max_partition_rows, get_physical_plan, collect_sorted_rows

ROW_COUNT = 600_000


@pytest.fixture(scope="module")
def history(spark):
    """Return rows for four keys (one null), with duplicate positions and null values."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice([1, 1, 1, 2, 3, None]),
            position,
            rng.choice([position // 40 % 2] * 8 + [5, None]),
        )
        for position in (rng.randrange(-100, 300) for _ in range(900))
    ]
    return create_small_dataframe(
        spark, rows + [(1, 7, 1)] * 200, columns(key=INT, position=BIGINT, value=BIGINT)
    )


@pytest.fixture(params=["whole", "cut"])
def points(request, history) -> Timeline:
    if request.param == "cut":
        request.getfixturevalue("thin_slices")
    timeline = Timeline.of_points(history, ["key"], "position", {"value": F.max})
    assert timeline.is_cut == (request.param == "cut")
    return timeline


@pytest.fixture(scope="module")
def plain_points(history):
    return history.groupBy("key", "position").agg(F.max("value").alias("value"))


def test_lag_and_running_aggregates_match_window_functions(points, plain_points):
    window = Window.partitionBy("key").orderBy("position")
    expected_df = plain_points.withColumns(
        {
            "before": F.lag("value").over(window),
            "total": F.sum("value").over(window),
            "least_ahead": F.min("value").over(window.orderBy(F.desc("position"))),
            "grand_total": F.sum("value").over(Window.partitionBy("key")),
            "number": F.row_number().over(window),
        }
    )
    actual = (
        points.with_previous(before="value")
        .with_running(
            total=RunningAggregate(F.sum, "value"),
            least_ahead=RunningAggregate(F.min, "value", "onward"),
            grand_total=RunningAggregate(F.sum, "value", "all"),
        )
        .numbered("number")
    )
    assert collect_sorted_rows(
        actual.rows, *expected_df.columns
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("fewest_rows", [1, 6])
def test_runs_match_sequential_reference(points, plain_points, fewest_rows):
    expected = []
    for key, key_rows in groupby(collect_sorted_rows(plain_points), lambda row: row[0]):
        runs = [
            (value, [row[1] for row in run])
            for value, run in groupby(key_rows, lambda row: row[2])
        ]
        next_starts = [positions[0] for _, positions in runs[1:]] + [None]
        for (value, positions), next_start in zip(runs, next_starts):
            if len(positions) >= fewest_rows:
                expected.append(
                    (
                        key,
                        positions[0],
                        positions[-1],
                        next_start,
                        len(positions),
                        value,
                        sum(positions),
                    )
                )
    actual = points.with_columns(total=F.col("position")).runs(
        ["value"], keep=F.col("run_rows") >= fewest_rows, total=F.sum("total")
    )
    assert (
        collect_sorted_rows(
            actual.rows,
            "key",
            "run_first",
            "run_last",
            "run_next",
            "run_rows",
            "value",
            "total",
        )
        == expected
    )


@pytest.mark.parametrize(
    "hot_position",
    [
        "id",
        "if(id % 1000 = 0, id * 1000000000, id)",
        "if(id % 2 = 0, id, id + 4000000000000000)",
        "42",
    ],
    ids=["steady", "burst_with_strays", "two_bursts", "copies"],
)
def test_hot_key_is_split_into_small_slices(spark, hot_position):
    log_df = spark.range(ROW_COUNT).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) + if(id % 3 = 0, 0, 1) AS key",
        f"if(id % 3 = 0, {hot_position}, id) AS position",
        "1 AS copies",
    )
    sliced_df = Timeline.of_rows(
        log_df, ["key"], "position", merge={"copies": F.sum}
    ).rows
    slice_counts_df = sliced_df.groupBy("key", SLICE).agg(
        F.count("*").alias("rows"), F.sum("copies").alias("copies")
    )
    max_slice_rows, total_rows = slice_counts_df.agg(
        F.max("rows"), F.sum("copies")
    ).first()
    assert total_rows == ROW_COUNT
    assert max_slice_rows < ROW_COUNT / 25


@pytest.mark.parametrize(
    "key", ["id % 1000", "if(id % 3 = 0, 0, id % 1000)"], ids=["even", "flooding"]
)
def test_partition_size_stays_bounded_for_large_timelines(
    spark, monkeypatch, rows_per_task, key
):
    monkeypatch.setattr(
        "dipstick.operators.slicing.FEWEST_ROWS_PER_SLICE", rows_per_task // 2
    )
    log_df = spark.range(50 * rows_per_task).selectExpr(
        f"{key} AS key", "id AS position", "id AS value"
    )
    timeline = Timeline.of_points(log_df, ["key"], "position", {"value": F.max})
    assert timeline.is_cut == key.startswith("if")
    assert timeline.rows.count() == 50 * rows_per_task
    assert get_max_partition_rows(timeline.rows) < 4 * rows_per_task


def test_slice_size_stays_below_task_size_for_long_history(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr("dipstick.operators.slicing.FEWEST_ROWS_PER_SLICE", 1)
    log_df = spark.range(ROW_COUNT).selectExpr("1 AS key", "id AS position")
    (boundaries,) = Slicing.measure(log_df, ["key"], "position").cuts.values()
    assert ROW_COUNT / len(boundaries) < rows_per_task / 2


def test_runs_are_independent_of_task_size(history, points, monkeypatch):
    expected = collect_sorted_rows(points.runs(["value"]).rows.drop(SLICE))
    monkeypatch.setattr("dipstick.operators.slicing.ROWS_PER_TASK", 100)
    repartitioned_timeline = Timeline.of_points(
        history, ["key"], "position", {"value": F.max}
    )
    assert (
        collect_sorted_rows(repartitioned_timeline.runs(["value"]).rows.drop(SLICE))
        == expected
    )


def test_deduplicates_skewed_rows_and_keeps_other_duplicates(spark):
    df = spark.range(ROW_COUNT).selectExpr("if(id % 3 = 0, NULL, id div 3) AS key")
    assert deduplicate_skewed_rows(df).agg(F.count("*"), F.count("key")).first() == (
        ROW_COUNT * 2 // 3 + 1,
        ROW_COUNT * 2 // 3,
    )


def test_uniformly_distributed_keys_are_not_sliced(spark):
    log_df = spark.range(ROW_COUNT).selectExpr("id % 5000 AS key", "id AS position")
    assert not Slicing.measure(log_df, ["key"], "position").cuts


@pytest.mark.parametrize(
    ("limit", "operator"), [("10m", "BroadcastHashJoin"), ("1", "WindowGroupLimit")]
)
def test_latest_rows_match_correlated_subquery_above_and_below_broadcast_threshold(
    spark, history, limit, operator
):
    log_df = history.where("position <= 7").unionByName(
        history.withColumn("position", F.lit(None))
    )
    subquery = "SELECT * FROM {log} a WHERE position = (SELECT max(position) FROM {log} b WHERE b.key = a.key)"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        latest_df = get_latest_rows(log_df, ["key"], "position")
        assert operator in get_physical_plan(latest_df)
        assert collect_sorted_rows(latest_df) == collect_sorted_rows(
            spark.sql(subquery, log=log_df)
        )


def test_lookup_allows_aqe_skew_join_between_two_aggregates(spark, nothing_small):
    fact_df = spark.range(ROW_COUNT).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    dimension_df = (
        spark.range(2000)
        .groupBy((F.col("id") % 1000).alias("key"))
        .agg(F.max("id").alias("limit"))
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        totals_df = (
            lookup(fact_df, dimension_df, ["key"])
            .groupBy("key")
            .agg(F.count_if(F.col("value") > F.col("limit")))
        )
        assert len(totals_df.collect()) == 1000
        assert "skew=true" in get_physical_plan(totals_df)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_join_dimension_does_not_shuffle_hot_key_rows(spark, nothing_small, hot_key):
    log_df = spark.range(0, ROW_COUNT, numPartitions=8).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 1000) AS key"
    )
    dimension_df = spark.range(900).selectExpr("id AS key", "id * 2 AS limit")
    enriched_df = join_dimension(log_df, dimension_df, ["key"], "left")
    expected_df = log_df.join(dimension_df, "key", "left")
    assert collect_sorted_rows(
        enriched_df.groupBy("key", "limit").count()
    ) == collect_sorted_rows(expected_df.groupBy("key", "limit").count())
    assert (
        enriched_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < ROW_COUNT / 8
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_ranks_are_consecutive_across_partitions(spark, nothing_small):
    stores_df = (
        spark.range(1, 5001)
        .selectExpr("id", "concat('Mart ', id) AS name")
        .repartition(5)
    )
    ranked_df = with_natural_rank(stores_df, "name", "rank")
    assert ranked_df.select(F.spark_partition_id()).distinct().count() > 1
    assert [(store.id, store.rank) for store in ranked_df.collect()] == [
        (n, n) for n in range(1, 5001)
    ]


def test_exact_percentiles_match_sort_based_reference(history, thin_slices):
    histogram_df = history.groupBy("key", "position").count()
    expected = []
    for key, rows in groupby(collect_sorted_rows(history), lambda row: row[0]):
        values = [row[1] for row in rows]
        expected.append(
            (key, values[(len(values) - 1) // 2], values[(95 * len(values) - 1) // 100])
        )
    assert (
        collect_sorted_rows(
            exact_percentiles(
                histogram_df, ["key"], "position", "count", {"p50": 50, "p95": 95}
            )
        )
        == expected
    )


def test_forward_fill_emits_each_slot_in_long_gap_exactly_once(spark):
    sparse_df = create_small_dataframe(
        spark, [(1, 0), (1, 10_000), (2, 10_002)], columns(key=INT, slot=BIGINT)
    )
    expected = [(1, slot, slot // 10_000 * 10_000) for slot in range(10_003)] + [
        (2, 10_002, 10_002)
    ]
    assert (
        collect_sorted_rows(
            forward_fill(sparse_df, ["key"], 10_002), "key", "slot", "source_slot"
        )
        == expected
    )


def test_forward_fill_distributes_long_gap_across_partitions(spark):
    grid_df = forward_fill(
        create_small_dataframe(
            spark, [(1, 0), (1, 2_000_000)], columns(key=INT, slot=BIGINT)
        ),
        ["key"],
    )
    partition_sizes = [
        row_count
        for (row_count,) in collect_sorted_rows(
            grid_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 2_000_001
    assert max(partition_sizes) < 400_000


def test_connected_components_handle_long_chains_and_cycles(spark):
    nodes = random.Random(5).sample(range(-500, 1500), 400)
    chain = nodes[:200]
    cycle = nodes[200:301]
    tail = nodes[301:]
    small_cycle = [2000, 2001, 2002]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *zip(tail, tail[1:] + cycle[50:]),
    ]
    edges += [*zip(small_cycle, small_cycle[1:] + small_cycle[:1]), (3000, 3000)]
    rows = [(1, *edge) for edge in edges] + [(2, chain[0], cycle[0])]
    labels_df = find_connected_components(
        create_small_dataframe(
            spark, rows, columns(store=INT, node=BIGINT, partner=BIGINT)
        ),
        "store",
    )
    expected = dict.fromkeys(chain[:-1], chain[-1]) | dict.fromkeys(
        cycle + tail, min(cycle)
    )
    expected |= dict.fromkeys(small_cycle, 2000) | {3000: 3000}
    assert collect_sorted_rows(labels_df) == [
        *((1, *label) for label in sorted(expected.items())),
        (2, chain[0], cycle[0]),
    ]
