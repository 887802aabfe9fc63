"""Compare each operator with a naive reference implementation on data with one hot key."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    floor,
    greatest,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from fieldlake.operators import ordered
from fieldlake.operators.graph import connected_components, transitive_closure
from fieldlake.operators.quantiles import (
    nearest_rank_percentile,
    build_ranked_histogram,
)
from fieldlake.operators.skew import join_small_table, salted_join
from fieldlake.operators.timeline import as_of_join, count_overlaps
from fieldlake.session import session_settings
from tests.support.compare import assert_rows_equal
from tests.support.rows import parse_timestamp


@pytest.fixture(scope="module")
def skewed(spark):
    choice = random.Random(3).choice
    rows = [
        (
            choice(["hot"] * 30 + [None, *map(str, range(40))]),
            n,
            choice([None] * 6 + [-2, 1, 5]),
        )
        for n in range(-600, 600)
    ]
    return spark.createDataFrame(
        [*rows, ("single", 9_000, 1)], "key string, n int, value long"
    )


@pytest.mark.parametrize("block_width", [1, 7, 10_000, None])
def test_ordered_scan_matches_window_functions_for_any_block_width(skewed, block_width):
    value, n = col("value"), col("n")
    actual_df = ordered.scan_in_order(
        skewed,
        ["key"],
        ["n"],
        block=floor(n / block_width) if block_width else None,
        position=ordered.position(),
        running=ordered.running_sum(value),
        total=ordered.group_sum(value),
        last=ordered.last_non_null(value),
        first=ordered.first_non_null(value),
        before=ordered.lag_value(n),
        after=ordered.lead_value(n),
    )
    window = Window.partitionBy("key").orderBy("n")
    expected_df = skewed.select(
        "*",
        row_number().over(window),
        zeroifnull(F.sum(value).over(window)),
        F.sum(value).over(Window.partitionBy("key")),
        last(value, True).over(window),
        first(value, True).over(window),
        lag(n).over(window),
        lead(n).over(window),
    )
    assert_rows_equal(actual_df, expected_df.collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("3", 3), (None, 4)], ["key", "x"]
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], ["n"], how, rows_per_salt=10)
    assert_rows_equal(salted_df, skewed.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize("max_bytes, is_salted", [(1_000, False), (10, True)])
def test_table_is_broadcast_only_within_size_limit(
    spark, skewed, capsys, max_bytes, is_salted
):
    lookup_df = spark.createDataFrame([("hot", 1), ("3", 3)], "key string, x int")
    joined_df = join_small_table(skewed, lookup_df, ["key"], ["n"], "left", max_bytes)
    assert_rows_equal(joined_df, skewed.join(lookup_df, "key", "left").collect())
    joined_df.explain()
    assert ("_salt" in capsys.readouterr().out) == is_salted


def test_salted_join_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(30_000).withColumn("key", greatest(col("id"), lit(10_000)))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = salted_join(
            facts_df, facts_df.groupBy("key").count(), ["key"], ["id"], rows_per_salt=50
        )
        partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 30_000 / 6


@pytest.fixture(scope="module")
def ranges():
    choice = random.Random(5).choice
    times = [
        parse_timestamp("11-01 00:00") + timedelta(minutes=25 * step)
        for step in range(14)
    ] + [None]
    return [
        (choice(["a", "a", "b", None]), n, choice(times), choice(times))
        for n in range(240)
    ]


def create_ranges_df(spark, rows):
    string_rows = [
        (key, n, start and str(start), end and str(end)) for key, n, start, end in rows
    ]
    return spark.createDataFrame(
        string_rows, "key string, id int, start string, end string"
    ).withColumns({name: col(name).cast("timestamp_ntz") for name in ("start", "end")})


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, ranges, forward):
    probes, events = ranges[12:], ranges[:12]
    expected = []
    for key, n, time, _ in probes:
        times = [
            end
            for event_key, _, _, end in events
            if key and event_key == key and end and time
        ]
        if forward:
            expected.append(
                (n, min((end for end in times if end >= time), default=None))
            )
        else:
            expected.append(
                (n, max((end for end in times if end <= time), default=None))
            )
    left_df = create_ranges_df(spark, probes).drop("end")
    right_df = create_ranges_df(spark, events)
    joined_df = as_of_join(left_df, right_df, ["key"], "start", "end", forward)
    assert_rows_equal(joined_df.select("id", "end"), expected)


def test_count_overlaps_handles_adjacent_empty_and_reversed_intervals(spark, ranges):
    probes, intervals = ranges[:120], ranges[120:]
    expected = [
        (
            n,
            sum(
                k == key and s < end and e > start
                for k, _, s, e in intervals
                if k and s and e
            ),
        )
        for key, n, start, end in probes
        if start and end
    ]
    actual_df = count_overlaps(
        create_ranges_df(spark, probes),
        create_ranges_df(spark, intervals),
        "key",
        "id",
        "start",
        "end",
    )
    assert_rows_equal(actual_df, expected)


def test_nearest_rank_percentile(spark):
    df = spark.createDataFrame(
        [("k", v) for v in [None, *range(1, 21), -5]], "key string, v int"
    )
    histogram_df = build_ranked_histogram(df, ["key"], "v", block_width=4)
    assert_rows_equal(
        histogram_df.agg(*[nearest_rank_percentile("v", p) for p in (1, 50, 95, 100)]),
        [(-5, 10, 19, 20)],
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(n, n + 1) for n in range(10_000, 210_000)]
    star = [(n, 9_999) for n in range(3_000, 5_000)]
    cycle = [
        (6_000, 6_001),
        (6_001, 6_002),
        (6_002, 6_000),
        (6_000, 6_000),
        (7_000, None),
    ]
    components_df = connected_components(
        spark.createDataFrame(chain + star + cycle, "a int, b int")
    )
    assert_rows_equal(
        components_df.groupBy("component")
        .agg(F.min("node"), count("*"))
        .drop("component"),
        [(10_000, 200_001), (3_000, 2_001), (6_000, 3)],
    )


def test_transitive_closure_terminates_on_cycle(spark):
    edges_df = spark.createDataFrame(
        [(1, 2), (2, 3), (3, 2), (None, 1)], "above int, below int"
    )
    assert_rows_equal(
        transitive_closure(edges_df), [(1, 2), (1, 3), (2, 2), (2, 3), (3, 2), (3, 3)]
    )
