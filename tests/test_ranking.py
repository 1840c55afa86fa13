"""Tests that range-partitioned ranking matches a standard window and balances load across tasks."""

import random
import re
import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    nullif,
    rand,
    rank,
    row_number,
    xxhash64,
)

from tablewright.operators.leaders import Contenders, first_rows, top_ranks
from tablewright.operators.ordering import asc, desc, sort_columns
from tablewright.operators.quantiles import (
    exact_median,
    value_counts,
    get_values_at_ranks,
)
from tablewright.operators.ranking import (
    first_row,
    top_k_with_ties,
    rank_categories,
    rows_at,
    sorted_with_position,
    with_rank,
    with_rank_by_lookup,
    with_row_number,
)
from tablewright.plans import sizing
from tablewright.sources.local import table_from_rows, table_from_values
from tests.awkward_tables import NON_BMP_CHAR, MAX_LONG, MIN_LONG, FULLWIDTH_CHAR
from tests.helpers import (
    assert_rows_equal,
    largest_partition_fraction,
    get_physical_plan,
    plan_nodes_for_column,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

N_ROWS = 3000


@pytest.fixture(params=[0, 10**9], ids=["broadcast", "in the plan"])
def any_cuts(request, monkeypatch, as_if_large):
    monkeypatch.setattr(sizing, "PLAN_CONSTANT_BYTES", request.param)


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data: one team has about half the rows, and a third of all rows tie at its top pay."""
    rng = random.Random(1)

    def make_row(row_id):
        if row_id % 3 == 0:
            return row_id, "hot", 900
        team = (
            "hot"
            if rng.random() < 0.25
            else rng.choice([None, "", *"abcdefg", NON_BMP_CHAR])
        )
        pay = rng.choice([None, MIN_LONG, 5, rng.randrange(900), rng.randrange(900)])
        return row_id, team, pay

    return table_from_rows(
        spark, map(make_row, range(N_ROWS)), "id bigint, team string, pay bigint"
    )


def with_reference_window(df, window_func, order, groups=()):
    window = Window.partitionBy(*groups).orderBy(*sort_columns(order))
    return df.withColumn("plain", window_func.over(window))


@pytest.mark.parametrize("groups", [[], ["team"]])
@pytest.mark.parametrize("order", [[desc("pay")], [asc("pay"), desc("team")]])
def test_ranks_match_reference_window(skewed, order, groups):
    expected = with_reference_window(skewed, rank(), order, groups).collect()
    assert_rows_equal(with_rank(skewed, order, groups), expected)


@pytest.mark.parametrize("order", [[desc("pay")], [asc("pay"), desc("team")]])
@pytest.mark.parametrize(("limit", "shuffles_rows"), [(10**6, False), (100, True)])
def test_rank_lookup_avoids_shuffle_only_below_broadcast_threshold(
    skewed, monkeypatch, order, limit, shuffles_rows
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", limit)
    ranked_df = with_rank_by_lookup(skewed, order)
    assert ("Exchange" in plan_nodes_for_column(ranked_df, "id")) == shuffles_rows
    assert_rows_equal(ranked_df, with_reference_window(skewed, rank(), order).collect())


@pytest.mark.parametrize(("rows_per_task", "sliced"), [(10**6, False), (200, True)])
def test_category_ranking_is_range_partitioned_only_at_high_cardinality(
    skewed, monkeypatch, rows_per_task, sliced
):
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", rows_per_task)
    ranked_df = rank_categories(
        skewed, "team", "pay", [count("*").alias("count")], [desc("count")]
    )
    assert ("_segment" in get_physical_plan(ranked_df)) == sliced
    counts_df = skewed.groupBy("team", "pay").count()
    assert_rows_equal(
        ranked_df,
        with_reference_window(counts_df, rank(), [desc("count")], ["team"]).collect(),
    )


def test_standard_window_ranks_null_empty_and_duplicate_categories(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 10**6)
    rows = [
        (None, "a", 2),
        (None, "a", 2),
        (None, None, 2),
        (None, "", None),
        ("", "a", 1),
    ]
    input_df = table_from_rows(spark, rows, ["a.b", "job", "pay"])

    def rank_by_mean_pay(df):
        return rank_categories(
            df, "a.b", "job", [avg("pay").alias("mean")], [desc("mean")]
        )

    assert_rows_equal(
        rank_by_mean_pay(input_df),
        [
            (None, "a", 2.0, 1),
            (None, None, 2.0, 1),
            (None, "", None, 3),
            ("", "a", 1.0, 1),
        ],
    )
    assert rank_by_mean_pay(input_df.limit(0)).isEmpty()


def test_groups_with_colliding_hashes_are_ranked_separately(spark):
    rows = [(*keys, pay) for pay in range(200) for keys in [("a", None), (None, "a")]]
    df = table_from_rows(spark, rows, ["left", "right", "pay"])
    assert df.select(xxhash64("left", "right")).distinct().count() == 1
    ranked_df = with_rank(df, [asc("pay")], ["left", "right"])
    assert_rows_equal(ranked_df, [(*row, row[2] + 1) for row in rows])


@pytest.mark.parametrize("groups", [[], ["team"], ["team", "pay"]])
def test_row_numbers_match_reference_window(skewed, groups):
    order = [desc("pay"), asc("id")]
    expected = with_reference_window(skewed, row_number(), order, groups).collect()
    assert_rows_equal(with_row_number(skewed, order, groups), expected)


@pytest.mark.parametrize("k", [1, 3, 1200])
@pytest.mark.parametrize(
    "order", [[desc("pay")], [asc("pay")], [desc("pay"), asc("id")]]
)
def test_top_ranks_include_all_ties(skewed, order, k):
    expected_df = with_reference_window(skewed, rank(), order, ["team"]).filter(
        col("plain") <= k
    )
    assert_rows_equal(top_ranks(skewed, k, order, ["team"]), expected_df.collect())


def test_hot_key_has_few_top_k_candidates_unless_tied(skewed):
    candidates = Contenders.of(skewed, 3, [desc("pay"), asc("id")], ["team"])
    assert (
        not candidates.crowd_a_task
        and 3 <= candidates.rows.filter("team = 'hot'").count() < 100
    )
    assert Contenders.of(skewed, 3, [desc("pay")], ["team"]).crowd_a_task


def test_ranks_are_correct_with_hundreds_of_partitions(skewed, monkeypatch, any_cuts):
    monkeypatch.setattr(sizing, "DEFAULT_MAX_TASKS", 300)
    expected = with_reference_window(skewed, rank(), [desc("pay")], ["team"]).collect()
    assert_rows_equal(with_rank(skewed, [desc("pay")], ["team"]), expected)


def test_codegen_methods_stay_under_jit_limit_with_thousands_of_partitions(
    spark, monkeypatch, capsys, any_cuts
):
    monkeypatch.setattr(sizing, "DEFAULT_MAX_TASKS", 5000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    key_cols = {
        name: nullif(col("id") % modulus, lit(0))
        for name, modulus in zip("abc", (3, 5, 7))
    }
    df = session.range(5000).withColumns(key_cols).withColumn("payload", rand(1))
    with_row_number(df, [desc("b"), asc("c"), asc("id")], ["a"]).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize(
    ("value_type", "values"),
    [
        (
            "double",
            [float("nan"), float("inf"), -float("inf"), -0.0, 0.0, 1e-300, 0.1 + 0.2],
        ),
        (
            "string",
            ["", " ", "a", "A", '"', "\\", FULLWIDTH_CHAR, NON_BMP_CHAR, "x" * 5000],
        ),
        ("bigint", [MIN_LONG, MAX_LONG, MAX_LONG - 1, 0]),
        (
            "decimal(20,2)",
            [Decimal("0.01"), Decimal("0.10"), Decimal("-99999999999999999.99")],
        ),
        (
            "timestamp_ntz",
            [datetime(2025, 3, 9, 2) + timedelta(microseconds=n) for n in range(5)],
        ),
        (
            "timestamp",
            [datetime(2025, 1, 1) + timedelta(microseconds=n) for n in range(5)],
        ),
        ("boolean", [True, False]),
    ],
)
def test_sortable_types_work_as_sort_and_partition_keys(
    spark, any_cuts, value_type, values
):
    rows = enumerate([*values, None] * 20)
    df = table_from_rows(spark, rows, f"id int, value {value_type}")
    expected = (
        with_reference_window(df, rank(), [desc("value")]).drop("value").collect()
    )
    assert_rows_equal(with_rank(df, [desc("value")]).drop("value"), expected)
    expected = (
        with_reference_window(df, row_number(), [asc("id")], ["value"])
        .drop("value")
        .collect()
    )
    assert_rows_equal(
        with_row_number(df, [asc("id")], ["value"]).drop("value"), expected
    )


def test_hot_keys_and_ties_do_not_cause_partition_skew(skewed):
    assert largest_partition_fraction(with_rank(skewed, [desc("pay")], ["team"])) < 0.25
    assert (
        largest_partition_fraction(with_rank(skewed.drop("id"), [desc("pay")])) < 0.25
    )
    assert (
        largest_partition_fraction(with_row_number(skewed, [asc("id")], ["team"]))
        < 0.25
    )


def test_ties_from_a_single_file_do_not_cause_partition_skew(spark, skewed, tmp_path):
    skewed.coalesce(1).write.parquet(str(tmp_path / "table"))
    df = spark.read.parquet(str(tmp_path / "table"))
    assert largest_partition_fraction(with_rank(df, [desc("pay")], ["team"])) < 0.25


def test_sorted_rows_are_returned_in_position_order(skewed):
    order = [desc("pay"), asc("id")]
    rows = sorted_with_position(skewed, order).collect()
    assert [row.position for row in rows] == list(range(1, N_ROWS + 1))
    assert [row[1:] for row in rows] == skewed.orderBy(*sort_columns(order)).collect()


def test_duplicate_rows_get_consecutive_positions(spark):
    duplicates_df = table_from_values(spark, [2, 1, 2, 2, 1] * 4)
    expected = enumerate([1] * 8 + [2] * 12, start=1)
    assert_rows_equal(sorted_with_position(duplicates_df, [asc("value")]), expected)


@pytest.mark.parametrize("top", [top_ranks, first_rows])
def test_top_k_prunes_rows_before_the_shuffle(skewed, top):
    plan = get_physical_plan(top(skewed, 3, [desc("pay")], ["team"]))
    assert "WindowGroupLimit" in plan and "3, Partial" in plan


@pytest.mark.parametrize(
    "indexes",
    [
        [0, 4, -1, -7],
        [0, 1499, 1500, -1000, N_ROWS - 1, -N_ROWS],
        list(range(370, 385)),
    ],
)
def test_rows_at_supports_any_valid_index(skewed, indexes):
    order = [asc("pay"), desc("id")]
    sorted_rows = skewed.orderBy(*sort_columns(order)).collect()
    assert rows_at(skewed, order, indexes) == {
        index: sorted_rows[index] for index in indexes
    }


@pytest.mark.parametrize("k", [1, 3, 5, 9])
@pytest.mark.parametrize("key", [asc("value"), desc("value")])
def test_top_k_with_ties_returns_rows_up_to_rank_k(spark, key, k):
    df = table_from_values(spark, [None, 7, MIN_LONG, 7, None, 2])
    expected_df = (
        with_reference_window(df, rank(), [key]).filter(col("plain") <= k).drop("plain")
    )
    assert_rows_equal(top_k_with_ties(df, key, k), expected_df.collect())


def test_rows_at_omits_out_of_range_indexes(spark, skewed):
    assert rows_at(skewed, [asc("id")], [N_ROWS, -N_ROWS - 1]) == {}
    assert list(rows_at(spark.range(2), [asc("id")], [1, 2, -3])) == [1]


def test_empty_input_has_no_ranks_or_first_row(skewed):
    empty_df = skewed.filter("id < 0")
    assert with_rank(empty_df, [desc("pay")], ["team"]).isEmpty()
    assert first_row(empty_df, [desc("pay")]).isEmpty()


def test_medians_are_exact(spark, skewed):
    df = skewed.union(table_from_rows(spark, [(-1, "unpaid", None)], skewed.schema))
    pay_by_team = defaultdict(list)
    for row in df.collect():
        pay_by_team[row.team] += [] if row.pay is None else [row.pay]
    expected = [
        (team, len(values), float(statistics.median(values)) if values else None)
        for team, values in pay_by_team.items()
    ]
    assert_rows_equal(exact_median(df, "pay", ["team"]), expected)


@pytest.mark.parametrize("n_rows", [0, 1, 2, 1000, 1001])
def test_median_without_grouping(spark, n_rows):
    expected = (n_rows - 1) / 2 if n_rows else None
    assert_rows_equal(exact_median(spark.range(n_rows), "id"), [(n_rows, expected)])


def test_values_at_ranks_account_for_duplicates(spark):
    counts = value_counts(table_from_values(spark, [7, 7, 7, None, 1, 9]), "value")
    assert get_values_at_ranks(counts, [1, 2, 4, 5, 6]) == [1, 7, 7, 9, None]
