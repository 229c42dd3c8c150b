"""Tests that ordered operations return the same rows when a key spans many range blocks."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from skyledger.operators.numbering import with_ids
from skyledger.operators.ordered import (
    as_of_join,
    assign_range_blocks,
    with_preceding_aggregates,
)
from skyledger.plans.catalog import QUERIES, statement
from tests.builders import make_df, collect_rows
from tests.comparing import assert_matches_sql

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_running_sum_over_single_key_is_evenly_partitioned(spark):
    df = spark.range(1300).withColumn("key", F.lit("busy"))
    blocks = assign_range_blocks(df, ["key", "id"])
    running_sum_df = with_preceding_aggregates(
        blocks, ["key"], ["id"], before=(F.sum, F.col("id"))
    )
    rows = sorted(
        running_sum_df.select(
            "id", "before", F.spark_partition_id().alias("task")
        ).collect()
    )
    assert [row.before for row in rows] == [None, *accumulate(range(1299))]
    partition_ids = [row.task for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < 150


def test_as_of_join_matches_brute_force_search(spark):
    rng = Random(2)
    probes = [
        (rng.choice("aaaabc"), rng.randrange(30), row_id) for row_id in range(300)
    ]
    records = [(rng.choice("aaaabd"), rng.randrange(3, 30), n, -n) for n in range(300)]
    schema = "key string, time int, row_id int"
    input_dfs = make_df(spark, schema, probes), make_df(
        spark, f"{schema}, value int", records
    )

    def find_latest_record(key, time):
        candidates = [
            (ts, value)
            for record_key, ts, _, value in records
            if record_key == key and ts <= time
        ]
        return max(candidates, default=None)

    actual = dict(collect_rows(as_of_join(*input_dfs, "key"), "row_id", "latest"))
    assert actual == {
        row_id: find_latest_record(key, time) for key, time, row_id in probes
    }


@pytest.mark.parametrize(
    "positions",
    [
        [],
        [7, 9, 12],
        [-(2**63), 0, 5, 2**63 - 1],
        [n // 66 * 2**16 + n % 66 for n in range(300)],
    ],
)
def test_ids_are_consecutive_for_any_sequence_numbers(spark, positions):
    df = make_df(spark, "seq bigint", [(position,) for position in reversed(positions)])
    actual = collect_rows(with_ids(df, ["seq"], 100), "id", "seq")
    assert sorted(actual) == list(enumerate(positions, 100))


@pytest.mark.parametrize(
    "name",
    [
        "status_episodes",
        "publisher_outages",
        "freshness_at_request_time",
        "stream_late_readings",
        "stream_monthly_records",
    ],
)
def test_block_boundaries_do_not_affect_results(spark, odd, name):
    assert_matches_sql(QUERIES[name](spark, odd), odd, statement(name))
