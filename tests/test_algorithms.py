"""Test scalable operators against naive reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    desc,
    expr,
    length,
    sort_array,
    spark_partition_id,
)

from landfall.operators.joins import (
    SkewAwareLookup,
    find_hot_keys,
    exclude_stored_rows,
    salted_join,
)
from landfall.operators.matrices import column_products
from landfall.operators.names import find_fuzzy_matches
from landfall.operators.sampling import stratified_sample
from landfall.operators.sketches import (
    find_busiest_routes,
    estimate_distinct_visitors,
    build_visitor_sketches,
)
from landfall.operators.versions import (
    match_closed_stays,
    get_latest_per_id,
    join_closing_candidates,
)
from landfall.operators.visits import connected_components, link_visits
from landfall.plans import estimates, quality
from landfall.plans.common_sql import WITH_DOCUMENTS, WITH_FACT
from landfall.runtime import BROADCAST_LIMIT_SETTING, fits_broadcast, create_summary_df
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.data import make_arrival, make_input_df


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(
                min(row[j] + 1, previous_row[j + 1] + 1, previous_row[j] + (a != b))
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_matching_finds_all_pairs_within_edit_distance(spark, max_edits):
    rng = random.Random(0)
    texts = sorted(
        {"".join(rng.choices("ab😀", k=rng.randrange(9))) for _ in range(150)}
    )
    queries_df, candidates_df = (
        create_summary_df(spark, zip(texts), f"{name} string")
        for name in ("wanted", "offered")
    )
    expected = [
        (a, b, distance)
        for a in texts
        for b in texts
        if (distance := edit_distance(a, b)) <= max_edits
    ]
    assert (
        collect_sorted_rows(
            find_fuzzy_matches(queries_df, candidates_df, max_edits).distinct()
        )
        == expected
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_country_name_repairs_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    codes = collect_sorted_rows(
        run_sql("SELECT * FROM country_codes WHERE country IS NOT NULL", data_dir)
    )
    names = [
        name
        for (name,) in collect_sorted_rows(
            run_sql("SELECT country FROM happiness", data_dir)
        )
    ]
    arrival_counts = dict(
        collect_sorted_rows(
            run_sql(
                f"{WITH_FACT} SELECT arrival_country, count(*) FROM fact GROUP BY 1",
                data_dir,
            )
        )
    )
    candidates = [
        name
        for name in names
        if name.rstrip(" ") not in {country.rstrip(" ") for _, country in codes}
    ]

    def normalize(name):
        return name.strip(" ").encode().lower().decode()

    expected = []
    for code, country in codes:
        if country.rstrip(" ") not in {name.rstrip(" ") for name in names}:
            distance, nearest = min(
                (edit_distance(normalize(country), normalize(name)), name)
                for name in candidates
            )
            suggestion = (nearest, distance) if distance <= 2 else (None, None)
            expected.append((code, country, arrival_counts.get(code, 0), *suggestion))
    assert (
        collect_sorted_rows(quality.repair_country_names(spark, data_dir)) == expected
    )


def test_column_products_over_many_tiles(spark):
    rng = random.Random(0)
    matrix = {
        (rng.choice([None, *"abcdefghijkl"]), rng.randrange(-9, 9)): rng.random()
        for _ in range(60)
    }
    matrix |= {("full", column): 1.0 for column in range(-9, 0)}
    cells = [(row, column, value) for (row, column), value in matrix.items()]
    entries_df = create_summary_df(spark, cells, "row string, column int, value double")
    rows, expected = {row for row, _ in matrix}, []
    for left, right in combinations(range(-9, 9), 2):
        terms = [
            matrix[row, left] * matrix[row, right]
            for row in rows
            if {(row, left), (row, right)} <= matrix.keys()
        ]
        expected += [(left, right, sum(terms), len(terms))] if terms else []
    assert_same_rows(column_products(entries_df, tile_size=4), expected)


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    ids = random.Random(0).sample(range(-(10**15), 10**15), 6000)
    sorted_chain, random_chain, (hub, *spokes), cycle = (
        sorted(ids[:2000]),
        ids[2000:4000],
        ids[4000:5990],
        ids[5990:],
    )
    edges = [
        *pairwise(sorted_chain),
        *pairwise(random_chain),
        *((hub, spoke) for spoke in spokes),
        *pairwise(cycle * 2),
        (7, 7),
    ]
    components_df = connected_components(
        create_summary_df(spark, edges, "id bigint, other bigint")
    )
    actual = [
        ids
        for _, ids in components_df.groupBy("component")
        .agg(sort_array(collect_list("id")))
        .collect()
    ]
    assert sorted(actual) == sorted(
        map(sorted, (sorted_chain, random_chain, [hub, *spokes], cycle))
    )


def test_placeholder_admission_numbers_do_not_link_visits(spark):
    filings = [
        (1, 0),
        (2, 0),
        (3, None),
        (4, None),
        (5, 8),
        (6.5, 8),
        (6, 9),
        (None, 9),
        (None, 7),
        (4, 7),
        (7, 9),
    ]
    raw_df = make_input_df(
        spark,
        "arrivals",
        [
            make_arrival(cicid=record_id, admnum=admission_number)
            for record_id, admission_number in filings
        ],
    )
    assert collect_sorted_rows(link_visits(raw_df)) == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 1),
        (4, 4, 1),
        (5, 5, 3),
        (6, 5, 3),
        (7, 5, 3),
    ]


def test_broadcast_limit_counts_string_bytes(spark, settings):
    settings(BROADCAST_LIMIT_SETTING, "1000")
    short_text_df, long_text_df = (
        create_summary_df(spark, [[text], [None]], "name string")
        for text in ("é", "é" * 500)
    )
    dfs = (short_text_df, long_text_df, short_text_df.filter("false"), spark.range(100))
    assert list(map(fits_broadcast, dfs)) == [True, False, True, False]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, without_broadcasts, how):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "elt(int(id % 4) + 1, 7, 8, NULL, id)::bigint AS key"
    )
    lookup_df = spark.range(1, 30_000, 3).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        SkewAwareLookup(lookup_df, "key", df).join(df, how),
        df.join(lookup_df, "key", how),
    )


def test_hot_key_rows_are_spread_across_partitions(spark, without_broadcasts, settings):
    settings("spark.sql.adaptive.enabled", "false")
    df = spark.range(30_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 7, id) AS key"
    )
    joined_df = SkewAwareLookup(spark.range(100).toDF("key"), "key", df).join(df)
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_salted_join_handles_hot_keys_on_either_or_both_sides(
    spark, without_broadcasts
):
    left_df = spark.range(12_000, numPartitions=5).selectExpr(
        "elt(int(id % 3) + 1, 2, 5, id)::bigint AS key", "id AS a"
    )
    right_df = spark.range(12_000, numPartitions=3).selectExpr(
        "elt(int(id % 3) + 1, 2, 8, id)::bigint AS key", "id AS b"
    )
    assert sorted(find_hot_keys(left_df, "key")) == [2, 5] and sorted(
        find_hot_keys(right_df, "key")
    ) == [2, 8]
    actual_df, expected_df = (
        joined_df.groupBy("key").agg(F.count("*"), expr("sum(a * b)"))
        for joined_df in (
            salted_join(left_df, right_df, "key"),
            left_df.join(right_df, "key"),
        )
    )
    assert_same_rows(actual_df, expected_df)


def test_hot_key_threshold_depends_on_shuffle_partition_count(spark, settings):
    df = spark.range(4_000_000).selectExpr("if(id % 2000 < 3, -1, id) AS key")
    assert find_hot_keys(df, "key") == {}
    settings("spark.sql.shuffle.partitions", "1000")
    assert list(find_hot_keys(df, "key")) == [-1]


def test_range_join_limits_hot_id_to_adjacent_time_buckets(spark):
    def timestamp_expr(days):
        return f"timestamp_seconds({days} * 86400 + id)"

    open_stays_df = (
        spark.range(50_000)
        .selectExpr("7L", "20545D", timestamp_expr(0))
        .toDF("id", "arrdate", "filed_at")
    )
    revisions_df = spark.range(50_000).selectExpr(
        "7L", "id", "20550D", timestamp_expr("if(id = 0, 90, if(id % 2 = 0, 181, -2))")
    )
    revisions_df = revisions_df.toDF("id", "revision_id", "depdate", "revised_at")
    assert (
        join_closing_candidates(open_stays_df, revisions_df).count()
        == match_closed_stays(open_stays_df, revisions_df).count()
        == 50_000
    )


def test_many_to_many_join_of_small_inputs_is_spread_across_partitions(spark):
    left_df, right_df = (
        spark.range(300, numPartitions=1).selectExpr("id % 1 AS key", f"id AS {name}")
        for name in "ab"
    )
    partition_sizes = [
        count
        for _, count in salted_join(left_df, right_df, "key")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 300 * 300
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


@pytest.mark.parametrize("limit", ["-1", "1000000"])
def test_exclude_stored_rows_drops_only_exact_matches(spark, settings, limit):
    settings(BROADCAST_LIMIT_SETTING, limit)
    stored_df = create_summary_df(
        spark, [(1, "a"), (2, None), (None, "a")], "id int, text string"
    )
    incoming_df = create_summary_df(
        spark, [(1, "a"), (1, None), (2, None), (3, "a")], "id int, text string"
    )
    assert collect_sorted_rows(exclude_stored_rows(incoming_df, stored_df, "id")) == [
        (1, None),
        (3, "a"),
    ]


def test_latest_per_id_prunes_versions_before_shuffle(spark):
    latest_df = get_latest_per_id(
        spark.range(100, numPartitions=4).selectExpr("id % 2 AS id", "id AS number"),
        ["number"],
    )
    _, pre_shuffle_plan = (
        get_physical_plan(latest_df).split("\n\n")[0].split("Exchange")
    )
    assert "WindowGroupLimit" in pre_shuffle_plan and collect_sorted_rows(
        latest_df
    ) == [(0, 98), (1, 99)]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
def test_sample_is_subset_of_input_with_exact_sizes_and_weights(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"{WITH_DOCUMENTS} SELECT region, visa, id, arrival_date, country, duration FROM docs"
    documents = collect_sorted_rows(run_sql(sql, data_dir))
    stratum_sizes = Counter(row[:2] for row in documents)
    sample = collect_sorted_rows(estimates.sample_documents(spark, data_dir))
    assert Counter(row[:2] for row in sample) == {
        stratum: min(size, 100) for stratum, size in stratum_sizes.items()
    }
    assert Counter(row[:-1] for row in sample) <= Counter(documents)
    assert all(
        row[-1] == stratum_sizes[row[:2]] / min(stratum_sizes[row[:2]], 100)
        for row in sample
    )


def test_sample_depends_on_seed_but_not_on_order_or_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "nullif(id % 3, 0) AS stratum", "nullif(id % 500, 5) AS value"
    )

    def collect_sample(source_df, seed):
        return collect_sorted_rows(
            stratified_sample(source_df, ["stratum"], 20, seed, buckets=16)
        )

    assert (
        collect_sample(df, 1)
        == collect_sample(df.repartition(5).sortWithinPartitions(desc("value")), 1)
        != collect_sample(df, 2)
    )


@pytest.mark.parametrize("bucket_rows", [10, 1])
def test_sampling_is_uniform_and_counts_duplicates_separately(spark, bucket_rows):
    df = spark.range(4000).selectExpr(
        "id AS stratum", "explode(array(0, 0, 0, 0, 1, 2, 3, 4, 5, 6)) AS value"
    )
    sample = collect_sorted_rows(
        stratified_sample(
            df, ["stratum"], 3, seed=0, buckets=4, bucket_rows=bucket_rows
        )
    )
    value_counts = Counter(value for _, value, _ in sample)
    assert [value_counts[value] for value in range(7)] == pytest.approx(
        [4800] + [1200] * 6, abs=130
    )
    num_strata_without_zero = 4000 - len(
        {stratum for stratum, value, _ in sample if value == 0}
    )
    assert num_strata_without_zero == pytest.approx(4000 / 6, abs=100)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
def test_distinct_visitor_estimates_are_within_five_percent_at_every_level(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    sql = f"""{WITH_FACT}
    SELECT coalesce(nullif(concat_ws('_', if(arrival_country IS NULL, NULL, 'country'),
            if(arrival_month IS NULL, NULL, 'month')), ''), 'all'),
        arrival_country, arrival_month, count(DISTINCT id) AS visitors
    FROM fact GROUP BY CUBE (arrival_country, arrival_month) HAVING visitors > 0"""
    exact = {row[:3]: row[3] for row in collect_sorted_rows(run_sql(sql, data_dir))}
    estimated = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            estimates.approx_distinct_visitors(spark, data_dir)
        )
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_sketches_stay_small_and_count_each_id_once_across_groups(spark):
    fact_df = spark.range(600_000).selectExpr(
        "id % 300000 AS id",
        "int(id DIV 200000) AS arrival_country",
        "DATE '2016-04-01' AS arrival_date",
    )
    sketches_df = build_visitor_sketches(fact_df)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 17_000
    assert estimate_distinct_visitors(sketches_df).filter(
        "level = 'all'"
    ).first().visitors == pytest.approx(300_000, rel=0.03)


def test_finds_heavy_hitters_when_routes_far_outnumber_counters(spark):
    port_expr = """CASE WHEN id < 200 THEN NULL WHEN id % 1000 = 500 THEN 'spread'
        WHEN id BETWEEN 201 AND 399 THEN 'one short' ELSE string(id) END AS i94port"""
    df = spark.range(200_000, numPartitions=6)
    fact_df = df.selectExpr(
        "1 AS arrival_country", "'AB' AS airline", "1 AS mode", port_expr
    )
    assert collect_sorted_rows(find_busiest_routes(fact_df)) == [
        (1, "AB", None, 200),
        (1, "AB", "spread", 200),
    ]
