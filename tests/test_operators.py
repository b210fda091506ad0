"""Test that skew-safe operators match their plain Spark equivalents and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from policyframe.functions.money import amount_bucket
from policyframe.operators.components import merge_overlapping_sets
from policyframe.operators.groups import with_group_aggregates
from policyframe.operators.joins import join_lookup, join_summary
from policyframe.operators.narrowing import scan_candidate_slices, select_rows_at_ranks
from policyframe.operators.ordered import SLICE, deduplicate_events, scan_in_order
from policyframe.operators.pivot import unpivot_sums, pivot_sums
from policyframe.operators.selection import top_n_per_group
from policyframe.operators.sizes import (
    broadcast_limit,
    estimated_bytes,
    fits_broadcast,
    repartition_if_small,
)
from policyframe.operators.skew import find_hot_keys, salt
from policyframe.operators.ties import count_ties, expand_ties, rank_ties
from policyframe.operators.trailing import trailing_totals
from policyframe.workspace import materialize
from tests.building import make_df_from_columns
from tests.comparing import (
    assert_same_rows,
    largest_task_share,
    get_physical_plan,
    collect_rows,
)

# A third of the rows have key 0; an even distribution over 32 tasks would give each about 3%.
MAX_TASK_SHARE = 0.12


def make_skewed_df(session, num_rows=60_000):
    return session.range(0, num_rows, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )


def test_find_hot_keys_returns_only_non_null_hot_keys(many_tasks):
    assert find_hot_keys(make_skewed_df(many_tasks), F.col("key")) == [0]
    assert find_hot_keys(make_skewed_df(many_tasks), F.col("id")) == []
    assert find_hot_keys(make_skewed_df(many_tasks), F.nullif("key", F.lit(0))) == []


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_matches_plain_join(at_scale, how):
    # Key 1 is hot in the fact table, 2 in the lookup table, and 3 and null on both sides.
    fact_keys = [1] * 40 + [2] + [3] * 30 + [None] * 20 + list(range(10, 30))
    lookup_keys = [1] + [2] * 9 + [3] * 5 + [None] * 9 + list(range(20, 40))
    facts = make_df_from_columns(
        at_scale, key=fact_keys, fact=[i % 7 for i in range(len(fact_keys))]
    )
    lookup = make_df_from_columns(
        at_scale, key=lookup_keys, entry=list(range(len(lookup_keys)))
    )
    lookup = lookup.withColumn("key", F.col("key").cast("int"))
    assert_same_rows(
        collect_rows(join_lookup(facts, lookup, ["key"], how)),
        collect_rows(facts.join(lookup, "key", how)),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_summary_join_is_null_safe(at_scale, how):
    facts = make_df_from_columns(
        at_scale, key=["a"] * 30 + [None] * 30 + ["b"] * 30 + ["c", "d"]
    )
    summary = make_df_from_columns(
        at_scale, key=["a", None, "c", "e"], figure=[1, 2, 3, 4]
    )
    expected = facts.join(
        summary.withColumnRenamed("key", "other"), F.expr("key <=> other"), how
    ).drop("other")
    assert_same_rows(
        collect_rows(join_summary(facts, summary, ["key"], how)), collect_rows(expected)
    )


def test_duplicate_hot_key_rows_are_distributed_across_tasks(many_tasks):
    lookup = many_tasks.range(60_000).selectExpr("id AS key", "-id AS entry")
    assert (
        largest_task_share(
            join_lookup(make_skewed_df(many_tasks).select("key"), lookup, ["key"])
        )
        < MAX_TASK_SHARE
    )


def test_facts_with_a_map_column_can_be_salted(many_tasks):
    facts = make_skewed_df(many_tasks).selectExpr("key", "array(map('id', id)) AS tags")
    lookup = many_tasks.range(60_000).selectExpr("id AS key", "-id AS entry")
    assert largest_task_share(join_lookup(facts, lookup, ["key"])) < MAX_TASK_SHARE


def test_duplicates_from_single_partition_are_distributed_across_tasks(many_tasks):
    facts = materialize(
        make_skewed_df(many_tasks).select("key").coalesce(1), "one-file"
    )
    summary = many_tasks.range(60_000).selectExpr("id AS key", "-id AS figure")
    assert largest_task_share(join_summary(facts, summary, ["key"])) < MAX_TASK_SHARE


@pytest.mark.parametrize("stored", [False, True])
def test_salt_is_independent_of_row_order(spark, stored):
    df = (
        materialize(make_skewed_df(spark, 600), "rows")
        if stored
        else make_skewed_df(spark, 600)
    )
    sorted_dfs = [
        df.sortWithinPartitions(order) for order in (F.asc("id"), F.desc("id"))
    ]
    assert_same_rows(
        *(
            collect_rows(sorted_df.withColumn("piece", salt(sorted_df)))
            for sorted_df in sorted_dfs
        )
    )


def test_hot_lookup_key_is_distributed_across_tasks(many_tasks):
    facts = many_tasks.range(60_000).toDF("key")
    assert (
        largest_task_share(join_lookup(facts, make_skewed_df(many_tasks), ["key"]))
        < MAX_TASK_SHARE
    )


def test_only_tables_under_the_size_limit_are_broadcast(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    claims, rates, handlers = (
        session.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("claims", "policy_rates", "policy_handlers")
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(claims, rates, ["policy_type"])
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookup(claims, handlers, ["policy_id"])
    )

    type_counts = claims.groupBy("policy_type").count()
    assert not fits_broadcast(type_counts)
    assert "BroadcastHashJoin" in get_physical_plan(
        join_summary(claims, materialize(type_counts, "types"), ["policy_type"])
    )


def test_small_file_with_high_row_count_is_not_broadcast(spark):
    lookup = materialize(
        spark.range(0, 500_000, 1, 1).selectExpr(
            "0L AS key", "repeat('x', 50) AS entry"
        ),
        "copies",
    )
    assert estimated_bytes(lookup) < broadcast_limit(spark) / 100
    assert "Broadcast" not in get_physical_plan(
        join_lookup(spark.range(10).toDF("key"), lookup, ["key"])
    )


@pytest.mark.parametrize(
    ("setting", "expected"),
    [("-1", -1), ("300", 300), ("20k", 20 * 1024), ("1GB", 1024**3)],
)
def test_broadcast_limit_parses_size_units(spark, setting, expected):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
    assert broadcast_limit(session) == expected


@pytest.mark.parametrize(
    "key",
    ["key div 4", "nullif(key, 0) div 4", "id div 4"],
    ids=["hot", "hot null", "even"],
)
def test_group_aggregates_match_plain_window_without_task_skew(many_tasks, key):
    df = make_skewed_df(many_tasks).selectExpr(f"{key} AS key", "id")
    actual = with_group_aggregates(
        df, "key", {"most": F.max("id"), "size": F.count("*")}
    )
    window = Window.partitionBy("key")
    assert_same_rows(
        collect_rows(actual),
        collect_rows(
            df.select("*", F.max("id").over(window), F.count("*").over(window))
        ),
    )
    assert largest_task_share(actual.filter("size > 0")) < MAX_TASK_SHARE


def test_only_small_tables_are_repartitioned(spark):
    assert "RoundRobin" in get_physical_plan(
        repartition_if_small(spark.range(0, 1000, 1, 1))
    )
    assert "Exchange" not in get_physical_plan(
        repartition_if_small(spark.range(10**12))
    )


@pytest.mark.parametrize("descending", [False, True])
def test_sliced_scan_matches_plain_window(spark, descending):
    df = spark.range(300).selectExpr(
        "nullif(id % 3, 2) AS team",
        "id",
        "nullif(id * 7 % 5, 3) AS amount",
        "nullif(string(id % 4), '0') AS note",
    )
    sliced = df.withColumn(SLICE, F.expr("if(team <=> 1, null, id div 17)"))
    scanned = scan_in_order(
        sliced,
        ["team"],
        "id",
        descending=descending,
        sums=["amount"],
        neighbours=["note"],
    )

    window = Window.partitionBy("team").orderBy(F.desc("id") if descending else "id")
    expected = df.select(
        "id",
        F.coalesce(
            F.sum("amount").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
        F.sum("amount").over(Window.partitionBy("team")),
        F.lag("note").over(window),
        F.lead("note").over(window),
    )
    actual = scanned.select(
        "id", "amount_before", "amount_total", "previous_note", "next_note"
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_hot_key_scan_is_distributed_across_tasks(many_tasks):
    events = deduplicate_events(make_skewed_df(many_tasks), ["key"], F.col("id"))
    assert (
        largest_task_share(
            scan_in_order(events, ["key"], "id", neighbours=["id"]).dropna(how="all")
        )
        < MAX_TASK_SHARE
    )


def test_scan_without_hot_keys_shuffles_once(many_tasks):
    events = deduplicate_events(
        many_tasks.range(1000).selectExpr("id % 500 AS key", "id"), ["key"], F.col("id")
    )
    assert (
        get_physical_plan(
            scan_in_order(events, ["key"], "id", neighbours=["id"])
        ).count("hashpartitioning")
        == 1
    )


def test_large_tie_expansion_is_distributed_across_tasks(many_tasks):
    amounts = make_skewed_df(many_tasks, 150_000).selectExpr(
        "'Auto' AS team", "key % 1000 AS amount"
    )
    ranked = rank_ties(count_ties(amounts, ["team"], "amount"), ["team"], "amount")
    expanded = expand_ties(ranked, ["team", "amount"])
    assert largest_task_share(expanded) < MAX_TASK_SHARE
    row_numbers = expanded.selectExpr("tie_rows_before + copy_no AS place")
    assert row_numbers.selectExpr(
        "min(place)", "max(place)", "count(DISTINCT place)"
    ).first() == (1, 150_000, 150_000)


def test_amount_buckets_are_monotonic(spark):
    rng = random.Random(1)
    magnitudes = [
        0.0,
        0.01,
        4999.99,
        5000.0,
        9_999_999_999.99,
        *(10 ** rng.uniform(-2, 10) for _ in range(500)),
    ]
    amounts = make_df_from_columns(
        spark,
        amount=[None, float("inf"), *magnitudes, *(-value for value in magnitudes)],
    )
    buckets = [
        bucket
        for (bucket,) in amounts.orderBy("amount")
        .select(amount_bucket(F.col("amount")))
        .collect()
    ]
    assert buckets == sorted(buckets)


@pytest.mark.parametrize("hot", [False, True])
def test_trailing_totals_match_brute_force(spark, at_scale, hot):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([1, 1, None, rng.randrange(40)]),
            rng.choice([None, *range(-20, 20)]),
            amount,
        )
        for amount in [None] * 30 + list(range(170))
    ]
    df = make_df_from_columns(
        at_scale if hot else spark, **dict(zip(["key", "time", "amount"], zip(*rows)))
    )

    def compute_prior_totals(key, time):
        if key is None or time is None:
            return None, None
        prior_amounts = [
            a or 0
            for k, t, a in rows
            if k == key and t is not None and time - 10 <= t < time
        ]
        return len(prior_amounts), sum(prior_amounts)

    expected = [
        (key, time, amount, *compute_prior_totals(key, time))
        for key, time, amount in rows
    ]
    assert_same_rows(
        collect_rows(trailing_totals(df, "key", "time", "amount", span=10)), expected
    )


def test_trailing_totals_with_large_span_match_sliding_window(at_scale):
    # Time values include duplicates, fall on both sides of 0, and are often exactly one span apart.
    df = at_scale.range(4000).selectExpr(
        "if(id % 4 = 0, id % 200, id % 2) AS key",
        "if(id % 5 = 0, 70, pmod(hash(id), 900) - 400) * 10L AS time",
        "id",
    )
    window = Window.partitionBy("key").orderBy("time").rangeBetween(-2500, -1)
    expected = df.select(
        "*", F.count("*").over(window), F.zeroifnull(F.sum("id").over(window))
    )
    assert_same_rows(
        collect_rows(trailing_totals(df, "key", "time", "id", span=2500)),
        collect_rows(expected),
    )


@pytest.mark.parametrize(
    ("key", "time"),
    [("key", "id"), ("key", "key"), ("nullif(key, 0)", "id")],
    ids=["a busy key", "a busy moment", "no key"],
)
def test_trailing_totals_are_distributed_across_tasks(many_tasks, key, time):
    df = make_skewed_df(many_tasks, 300_000).selectExpr(
        f"{key} AS key", f"{time} AS time", "id AS amount"
    )
    totals = trailing_totals(df, "key", "time", "amount", span=100_000)
    assert (
        largest_task_share(totals.filter("prior_count IS DISTINCT FROM -1"))
        < MAX_TASK_SHARE
    )


@pytest.mark.parametrize("descending", [False, True])
def test_candidate_scan_returns_exact_sums_for_candidate_slices_only(spark, descending):
    df = spark.range(200).selectExpr(
        "nullif(id % 2, 0) AS team", "id div 6 AS value", "id AS weight"
    )
    contains_median = F.expr(
        "2 * weight_before < weight_total AND weight_total <= 2 * (weight_before + weight)"
    )
    options = {
        "slice_number": F.expr("value div 5"),
        "sums": {"weight": F.col("weight")},
        "descending": descending,
    }
    actual = scan_candidate_slices(
        df, ["team"], ["value"], may_hold_answer=contains_median, **options
    )

    value_weights = df.groupBy("team", "value").agg(F.sum("weight").alias("weight"))
    full_scan = scan_in_order(
        value_weights, ["team"], "value", sums=["weight"], descending=descending
    )
    is_candidate = F.bool_or(contains_median).over(
        Window.partitionBy("team", F.expr("value div 5"))
    )
    assert_same_rows(
        collect_rows(actual),
        collect_rows(
            full_scan.withColumn("chosen", is_candidate).filter("chosen").drop("chosen")
        ),
    )


def test_select_rows_at_ranks_matches_full_sort(spark):
    values = [value // 3 for value in range(100)] + [7] * 40
    df = make_df_from_columns(
        spark, team=[None] * len(values) + ["b"], value=[*values, 5]
    )
    actual = select_rows_at_ranks(
        df,
        ["team"],
        ["value"],
        F.expr("value div 4"),
        lambda group_size: F.sequence(F.lit(1), group_size, F.lit(9)),
    )
    expected = [
        (None, value, 140, index) for index, value in enumerate(sorted(values)[::9], 1)
    ]
    assert_same_rows(collect_rows(actual), [*expected, ("b", 5, 1, 1)])


def test_large_top_n_uses_salted_prefilter(spark):
    top_n = top_n_per_group(
        make_skewed_df(spark, 6000), ["key"], [F.desc("id")], 1500, "place"
    ).filter("key = 0")
    assert "_salt" in get_physical_plan(top_n)
    assert_same_rows(
        collect_rows(top_n), [(0, 6000 - 3 * rank, rank) for rank in range(1, 1501)]
    )


def test_long_chains_merge_into_connected_components(spark):
    ids = random.Random(3).sample(range(-1000, 1000), 260)
    components = [ids[:200], ids[200:258], ids[258:259], ids[259:]]
    pairs = [
        (member, label)
        for ids in components
        for label, next_id in zip(ids, ids[1:])
        for member in (label, next_id)
    ]
    pairs += [(member, member) for member in ids[258:]]
    memberships = make_df_from_columns(
        spark, **dict(zip(["member", "label"], zip(*pairs)))
    )

    merged = merge_overlapping_sets(memberships, overlaps_per_task=50)
    actual = [
        members
        for _, members in merged.groupBy("label")
        .agg(F.collect_list("member"))
        .collect()
    ]
    assert sorted(map(sorted, actual)) == sorted(map(sorted, components))


def test_pivot_preserves_labels_with_colliding_column_names(spark):
    labels = [None, "", "A", "a", "null", "team"]
    pivoted = pivot_sums(
        make_df_from_columns(spark, team=["t"] * 6, label=labels, amount=range(6)),
        "team",
        "label",
        "amount",
    )
    assert pivoted.columns == ["team", "null", "empty", "A", "a_2", "null_2", "team_2"]
    assert_same_rows(
        collect_rows(unpivot_sums(pivoted, "label", "amount")),
        zip("tttttt", labels, range(6)),
    )


def test_pivot_raises_when_labels_exceed_max_values(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.pivotMaxValues", 3)
    with pytest.raises(ValueError, match="more than 3 values"):
        pivot_sums(
            session.range(4).selectExpr("1 AS team", "id AS label", "id"),
            "team",
            "label",
            "id",
        )
