"""Tests for the distributed operators, against brute-force references and under data skew."""

import math
import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyward.operators.enrich import add_segments
from tallyward.operators.fuzzy import find_nearest_names
from tallyward.operators.joins import null_safe_join, lookup_join
from tallyward.operators.numbering import add_row_numbers
from tallyward.operators.percentiles import (
    exact_percentile,
    group_percentiles,
    value_counts,
)
from tallyward.operators.ranking import top_by_revenue
from tallyward.operators.sampling import stratified_sample
from tallyward.schema import AMOUNT_TYPE, DIMENSION_SCHEMA
from tallyward.sources.tables import create_local_table
from tests.helpers import collect_row_counts, collect_sorted_tuples, get_query_plan


def percentile(values, fraction):
    sorted_values = sorted(values)
    position = Decimal(str(fraction)) * (len(values) - 1)
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return lower + position % 1 * (upper - lower)


def make_amount_groups():
    rng = random.Random(3)
    groups = {
        "single": [5],
        "equal": [7] * 50,
        "mostly zero": [0] * 90 + list(range(11)),
        "wide": [
            rng.randint(-(10**17), 10**17) // 10 ** rng.randrange(17)
            for _ in range(500)
        ],
        "crowded": [
            10**17 + rng.randrange(10 ** rng.randrange(1, 13)) for _ in range(500)
        ],
        "extremes": [1 - 10**18, 10**18 - 1],
        None: [rng.randint(-50, 50) for _ in range(101)],
    }
    return {
        name: [Decimal(unscaled).scaleb(-4) for unscaled in group]
        for name, group in groups.items()
    }


@pytest.mark.parametrize("name", make_amount_groups())
def test_exact_percentile(spark, name):
    values = make_amount_groups()[name]
    df = create_local_table(
        spark, [(value,) for value in [*values, None]], f"amount {AMOUNT_TYPE}"
    )
    for fraction in (0, 0.5, 0.9, 1):
        assert exact_percentile(df, F.col("amount"), fraction) == percentile(
            values, fraction
        )


def test_percentile_returns_zero_for_empty_input_and_validates_fraction(spark):
    assert exact_percentile(spark.range(0), F.col("id"), 0.9) == 0
    with pytest.raises(ValueError):
        exact_percentile(spark.range(1), F.col("id"), 90)


def test_group_percentiles(spark, no_broadcast):
    groups = make_amount_groups()
    fractions = {"least": 0, "median": 0.5, "odd": 0.123457, "most": 1}
    pairs = [(name, value) for name, values in groups.items() for value in values]
    df = create_local_table(spark, pairs, f"name string, amount {AMOUNT_TYPE}")
    percentiles_df = group_percentiles(
        value_counts(df, ["name"], F.col("amount")), ["name"], fractions
    )
    assert collect_row_counts(percentiles_df) == Counter(
        (name, *(percentile(values, fraction) for fraction in fractions.values()))
        for name, values in groups.items()
    )


@pytest.mark.parametrize("partitions", [1, 7, 300])
def test_row_numbers_and_running_sums_do_not_depend_on_partitioning(
    spark, configured, no_broadcast, partitions
):
    df = spark.range(200).withColumn(
        "amount", F.expr("CAST(id % 3 - 0.75 AS decimal(9, 2))")
    )
    with configured({"spark.sql.shuffle.partitions": partitions}):
        numbered = add_row_numbers(
            df, [F.desc("amount"), "id"], "place", 2**40, {"sum": "amount"}
        )
        actual = collect_sorted_tuples(numbered.rows, "place", "id", "sum")
    ids, amounts = zip(*sorted(df.collect(), key=lambda row: (-row.amount, row.id)))
    assert actual == list(zip(range(2**40 + 1, 2**40 + 201), ids, accumulate(amounts)))
    assert numbered.count == 200
    assert "SinglePartition" not in get_query_plan(numbered.rows)


@pytest.mark.parametrize("hot", ["900", None])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_distributes_skewed_key_across_partitions(
    spark, configured, no_broadcast, hot, how
):
    join_key = F.when(F.col("id") % 2 == 0, F.lit(hot)).otherwise(
        (F.col("id") % 997).cast("string")
    )
    facts_df = spark.range(40_000).withColumn("key", join_key)
    lookup_rows = [(hot, -1), *((str(number), number) for number in range(800))]
    lookup_df = create_local_table(spark, lookup_rows, "key string, found int")
    with configured({"spark.sql.shuffle.partitions": 16}):
        joined_df = lookup_join(facts_df, lookup_df, ["key"], ["id"], how)
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row[:-1] for row in rows) == collect_row_counts(
        null_safe_join(facts_df, lookup_df, ["key"], how)
    )
    assert max(Counter(row.task for row in rows).values()) < 40_000 / 6
    assert "Broadcast" not in get_query_plan(joined_df)


def test_lookup_join_broadcasts_small_lookup_table(spark):
    plan = get_query_plan(
        lookup_join(spark.range(10**12), spark.range(10), ["id"], ["id"])
    )
    assert "BroadcastHashJoin" in plan


def test_add_segments_fans_out_on_duplicate_keys_and_never_matches_nulls(
    spark, no_broadcast
):
    visits_df = create_local_table(
        spark, enumerate(["1", "2", "007", None]), "id int, cliente_id string"
    )
    dimension_rows = [
        ("1", "Ouro"),
        ("1", "Ouro"),
        ("1", "Prata"),
        ("2", None),
        ("7", "x"),
        (None, "x"),
    ]
    joined_df = add_segments(
        visits_df, create_local_table(spark, dimension_rows, DIMENSION_SCHEMA), ["id"]
    )
    assert collect_sorted_tuples(joined_df, "id", "segmento", "matched") == [
        *[(0, "Ouro", True), (0, "Ouro", True), (0, "Prata", True), (1, None, True)],
        *[(2, None, False), (3, None, False)],
    ]


def test_ranking_breaks_ties_by_ascending_label_with_nulls_last(spark):
    totals = [(None, 5), ("b", 5), ("B", 5), ("a", None), ("z", -1)]
    ranked_df = top_by_revenue(
        create_local_table(spark, totals, "label string, receita int"), "label", 5
    )
    assert collect_sorted_tuples(ranked_df, "rank_no", "label") == list(
        enumerate(["B", "b", None, "z", "a"], 1)
    )


@pytest.mark.parametrize("count", [0, 3, 1500])
def test_top_n_per_group(spark, count):
    totals_df = spark.range(4000).selectExpr(
        "id % 2 AS side", "id AS label", "-id AS receita"
    )
    top_df = top_by_revenue(totals_df, "label", count, within=["side"])
    assert collect_sorted_tuples(top_df, "label", "rank_no") == [
        (n, n // 2 + 1) for n in range(2 * count)
    ]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("reach", [0, 1, 3])
def test_find_nearest_names_matches_brute_force(spark, reach):
    rng = random.Random(reach)
    alphabet = "abcÉé \N{MUSICAL SYMBOL G CLEF}"
    names = sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(1, 16))) for _ in range(40)}
    )

    def add_typos(name):
        for _ in range(rng.randint(0, 5)):
            position = rng.randint(0, len(name))
            name = (
                name[:position]
                + rng.choice(["", *alphabet])
                + name[position + rng.randint(0, 1) :]
            )
        return name

    spellings = {add_typos(rng.choice(names)) for _ in range(1000)}
    best_matches = {
        text: min((edit_distance(text.lower(), name.lower()), name) for name in names)
        for text in spellings
    }
    matches_df = find_nearest_names(
        create_local_table(spark, zip(spellings), "spelling string"),
        create_local_table(spark, zip(names), "name string"),
        reach,
    )
    assert collect_row_counts(matches_df) == Counter(
        (text, name, distance)
        for text, (distance, name) in best_matches.items()
        if distance <= reach
    )


def test_stratified_sample_is_exact_deterministic_and_unbiased(spark, no_broadcast):
    stratum = F.expr(
        "CASE WHEN id < 1 THEN 'one' WHEN id < 51 THEN 'a' WHEN id < 102 THEN 'b' END"
    )
    df = spark.range(200_102).withColumn("stratum", stratum)
    sample = stratified_sample(df, "stratum", "id", one_in=50).collect()
    sizes = Counter((row.stratum, row.group_rows, row.sample_rows) for row in sample)
    quotas = [("one", 1, 1), ("a", 50, 1), ("b", 51, 2), (None, 200_000, 4000)]
    assert sizes == {quota: quota[-1] for quota in quotas}
    assert abs(sum(row.id < 100_102 for row in sample) - 2004) < 3 * math.sqrt(1000)

    repartitioned_sample = stratified_sample(
        df.repartition(5), "stratum", "id", one_in=50
    ).collect()
    reseeded_sample = stratified_sample(
        df, "stratum", "id", one_in=50, seed=1
    ).collect()
    assert set(repartitioned_sample) == set(sample) != set(reseeded_sample)
