"""Tests for the generic operators against brute force, with and without hot-key splitting."""

from __future__ import annotations

import itertools
from collections import Counter
from random import Random

import pytest
from pyspark.sql import DataFrame, functions as F

from cagewatch.operators.digest import GroupDigest
from cagewatch.operators.sequences import (
    with_neighbours,
    with_preceding,
    with_running_total,
)
from cagewatch.operators.skew import HotKeys, hot_key_rows, salted_join
from cagewatch.operators.spans import with_span_group
from tests.builders import case_hash
from tests.comparison import rows_of

pytestmark = pytest.mark.usefixtures("any_key_size")


@pytest.fixture
def events() -> list[tuple[str, int, int | None]]:
    """Return unordered (key, time, value) rows with a hot key and long runs of null values."""
    rng = Random(3)
    keys = ["hot"] * 6 + ["warm", "warm", *"abcdefgh"]
    return [
        (
            rng.choice(keys),
            time,
            None if 40 < time < 100 else rng.choice([None, time * 7]),
        )
        for time in rng.sample(range(150), 150)
    ]


@pytest.fixture
def frame(spark, events) -> DataFrame:
    return spark.createDataFrame(events, "key string, time bigint, value bigint")


def _group_events_by_key(events: list[tuple]) -> list[list[tuple]]:
    return [
        list(rows) for _, rows in itertools.groupby(sorted(events), lambda row: row[0])
    ]


def test_detects_hot_keys_above_threshold(spark, frame, events):
    key_counts = Counter(key for key, _, _ in events)
    hot_keys_df = HotKeys.find(frame, ["key"]).split(frame)[0].select("key").distinct()
    expected = {key for key, count in key_counts.items() if count > hot_key_rows(spark)}
    assert {key for (key,) in hot_keys_df.collect()} == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, frame, how):
    left_df = frame.union(frame.withColumn("key", F.lit(None)))
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], ["key", "tag"]
    )
    actual_df = salted_join(left_df, lookup_df, ["key"], how, spread_by=["time"])
    assert rows_of(actual_df) == rows_of(left_df.join(lookup_df, "key", how))


def test_neighbours_are_found_across_slices(frame, events):
    expected = Counter()
    for timeline in _group_events_by_key(events):
        times = [None, *[time for _, time, _ in timeline], None]
        expected.update(
            (*row, i + 1, times[i], times[i + 2]) for i, row in enumerate(timeline)
        )
    hot_keys = HotKeys.find(frame, ["key"])
    assert (
        rows_of(with_neighbours(frame, ["key"], ["time"], F.col("time"), hot_keys))
        == expected
    )


def test_preceding_values_are_found_across_empty_slices(frame, events):
    expected = Counter()
    for timeline in _group_events_by_key(events):
        previous_values = [None, None]
        for row in timeline:
            expected[(*row, previous_values[-1], previous_values[-2])] += 1
            previous_values += [] if row[2] is None else [row[2]]
    actual_df = with_preceding(
        frame, ["key"], ["time"], "value", ["last", "before_last"]
    )
    assert rows_of(actual_df) == expected


def test_running_total_is_global(frame):
    totals_df = with_running_total(frame, [F.desc("time")], "time", "total").select(
        "time", "total"
    )
    assert dict(totals_df.collect()) == {
        time: sum(range(time, 150)) for time in range(150)
    }


def test_spans_overlapping_a_long_span_share_a_group(spark):
    spans = [("a", 0, 10), ("a", 1, 2), ("a", 10, 11), ("a", 12, 12), ("b", 1, 1)]
    df = spark.createDataFrame(spans, ["key", "start", "end"])
    grouped_df = with_span_group(df, ["key"], "start", F.col("end"), "group")
    assert [row.group for row in sorted(grouped_df.collect())] == [1, 1, 1, 2, 1]


@pytest.mark.parametrize("way", [GroupDigest.gathered, GroupDigest.streamed])
def test_digest_strategies_match_reference(spark, events, way):
    rows = [
        (key, [None, "", "é"][time % 3], value and value % 40)
        for key, time, value in events
    ]
    rows.append(("nothing", "x", None))
    expected = Counter()
    for (key, source), count in Counter(row[:2] for row in rows).items():
        ids = [row[2] for row in rows if row[0] == key and row[2] is not None]
        expected[
            key,
            source,
            count,
            None if source is None else case_hash(key + source, *ids),
        ] = 1
    df = spark.createDataFrame(rows, "key string, source string, id bigint")
    digest = GroupDigest(["key"], ["key", "source"], "id", [F.count("*").alias("rows")])
    assert rows_of(way(digest, df)) == expected
