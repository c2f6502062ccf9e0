"""Test toolkit functions against brute-force references, using low thresholds to exercise the large-data code paths."""

import math
import random
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    nullif,
    rand,
    when,
)

from leasetrail.operators.search import count_matches
from leasetrail.toolkit import bitsets, tiles
from leasetrail.toolkit.graphs import connected_components, nearest_sources
from leasetrail.toolkit.keyed import FILTER_WORDS, join_lookup, sift
from leasetrail.toolkit.neighbours import nearest_points
from leasetrail.toolkit.ordered import (
    exact_quantiles,
    value_band,
    with_preceding_min,
    with_row_numbers,
    with_preceding_sum,
)
from leasetrail.toolkit.spelling import find_fuzzy_matches
from tests.brute_force import group_by, places
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    make_df,
    read_tables,
    collect_dicts,
)

MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_join_lookup_allows_skew_join_optimization(spark, configured):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", when(col("id") % 4 == 0, col("id"))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(skew_join_conf):
        joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
        assert {row["count"] for row in joined_df.collect() if row.key is None} == {
            45_000
        }
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_bitsets_round_trip(spark):
    numbers = [-65, -64, -1, 0, 1, 63, 64, 127, 20_000]
    packed_df = bitsets.pack_bitset(make_df(spark, number=numbers * 2), [], "number")
    unpacked_df = packed_df.select(
        explode(bitsets.unpack_word(col("word"), col("bits")))
    )
    assert sorted(row[0] for row in unpacked_df.collect()) == numbers


def test_quantiles_are_exact(spark):
    rng = random.Random(1)
    groups = {
        None: [rng.uniform(-1e6, 1e6) for _ in range(500)],
        "one band": [2000 + rng.random() / 10 for _ in range(300)],
        "ties": rng.choices([0.0, 1.0, 1.0, 5.0, None], k=201),
        "two": [1.0, 1e9],
        "single": [7.0],
        "nothing": [None, None],
    }
    keys, values = zip(
        *(
            (key, value)
            for key, group_values in groups.items()
            for value in group_values
        )
    )
    probabilities = {"least": 0.0, "p33": 0.33, "median": 0.5, "greatest": 1.0}
    expected = []
    for key, group_values in groups.items():
        non_null = [value for value in group_values if value is not None]
        quantiles = {
            name: float(np.quantile(non_null, p)) if non_null else None
            for name, p in probabilities.items()
        }
        expected.append(
            {
                "key": key,
                "row_count": len(group_values),
                "value_count": len(non_null),
                **quantiles,
            }
        )
    assert_same_rows(
        collect_dicts(
            exact_quantiles(
                make_df(spark, key=keys, value=values), ["key"], "value", probabilities
            )
        ),
        expected,
    )


def test_running_aggregates_accumulate_across_bands(spark):
    values = random.Random(2).choices(range(1000), k=300)
    df = make_df(spark, at=range(5000, 5300), value=values)
    order_col = col("at")
    df = with_preceding_sum(df, "total", "value", [], order_col, value_band(order_col))
    actual = (
        with_preceding_min(df, "least", "value", [], order_col, value_band(order_col))
        .orderBy(order_col)
        .collect()
    )
    assert [row.total for row in actual] == [0, *accumulate(values[:-1])]
    assert [row.least for row in actual] == [None, *accumulate(values[:-1], min)]


def test_row_numbers_are_consecutive_across_partitions(spark, configured):
    with configured(MANY_TASKS_CONF):
        actual = with_row_numbers(spark.range(1000), "place", desc("id")).collect()
    assert sorted(actual) == [(value, 1000 - value) for value in range(1000)]


def test_connected_components_handles_long_chains_and_hubs(spark, configured):
    rng = random.Random(3)
    nodes = rng.sample(range(10_000), 700)
    chain = nodes[:300]
    star = nodes[300:500]
    other_nodes = nodes[500:]
    edges = {
        *pairwise(chain),
        *((star[0], node) for node in star),
        *(tuple(rng.choices(other_nodes, k=2)) for _ in range(110)),
    }
    src_nodes, dst_nodes = zip(*edges)
    with configured(MANY_TASKS_CONF):
        actual = dict(
            connected_components(
                make_df(spark, a=src_nodes, b=dst_nodes), nodes_per_task=3
            ).collect()
        )
    expected = places.find_components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert actual == {
        node: min(component)
        for component in expected
        for node in component
        if node != min(component)
    }


def test_nearest_sources_has_no_hop_limit_and_breaks_ties_by_min_source(spark):
    edges_df = make_df(spark, a=[*range(40), 100], b=[*range(1, 41), 101])
    actual = {
        row.node: (row.hops, row.source)
        for row in nearest_sources(edges_df, make_df(spark, node=[0, 40])).collect()
    }
    assert actual == {node: min((node, 0), (40 - node, 40)) for node in range(41)}


@pytest.mark.parametrize("bucket_size", [3, 1000])
def test_fuzzy_matching_finds_all_pairs_within_edit_distance(spark, bucket_size):
    rng = random.Random(4)

    def generate_texts() -> list[str]:
        stems = (
            "".join(rng.choices("abé\U0001f3e0", k=rng.randrange(8)))
            for _ in range(150)
        )
        return [stem + rng.choice(["", " st"]) for stem in stems]

    queries = generate_texts()
    references = generate_texts()
    input_dfs = (
        make_df(spark, block=["1"] * 150 + [unmatched_block], text=[*texts, "a"])
        for unmatched_block, texts in zip("xy", (queries, references))
    )
    expected = {
        ("1", a, b, distance)
        for a in queries
        for b in references
        if (distance := places.edit_distance(a, b)) <= 2
    }
    assert sorted(find_fuzzy_matches(*input_dfs, 2, bucket_size).collect()) == sorted(
        expected
    )


def test_nearest_points_matches_brute_force_across_densities(spark):
    rng = random.Random(5)
    std_devs = [0, 1e-7, 3e-6, 2e-5, 3e-4, 5e-3, 3e-2]
    positions = [
        (43.6 + rng.gauss(0, sigma), -79.4 + rng.gauss(0, sigma))
        for sigma in std_devs
        for _ in range(70)
    ]
    positions += [(90 - rng.random() / 200, rng.uniform(-180, 180)) for _ in range(40)]
    positions += [
        (rng.gauss(0, 2e-3), rng.choice([-1, 1]) * (180 - rng.random() / 300))
        for _ in range(40)
    ]
    rng.shuffle(positions)
    lats, lons = zip(*positions)
    points_df = make_df(spark, id=range(len(positions)), lat=lats, lon=lons).withColumn(
        "kind", col("id") % 2
    )

    actual = nearest_points(
        points_df, "kind", "id", lit(True), k=4, radius_m=500, points_per_salt=20
    ).collect()
    assert len(actual) == len(
        {(point_id % 2, position) for point_id, position in enumerate(positions)}
    )
    points_by_kind = group_by(enumerate(positions), lambda point: point[0] % 2)
    for row in actual:
        distances = (
            (
                math.floor(
                    places.great_circle_distance_m((row.lat, row.lon), position) + 0.5
                ),
                point_id,
            )
            for point_id, position in points_by_kind[row.kind]
        )
        within_radius = sorted(pair for pair in distances if pair[0] <= 500)
        assert [
            (neighbour.distance_m, neighbour.id) for neighbour in row.nearest
        ] == within_radius[:4]


@pytest.mark.parametrize("further_price_bounds", [0, 300])
def test_count_matches_across_many_tiles_and_search_groups(
    spark, folders, further_price_bounds
):
    tables = dict(read_tables(folders["awkward"]))
    tables["saved_searches"] = tables["saved_searches"] + [
        {
            "search_id": max_price,
            "params": [{"param": "price", "vals": [f"<={max_price}"]}],
        }
        for max_price in range(1800, 1800 + further_price_bounds)
    ]
    searches_df, listings_df = (
        spark.createDataFrame(to_arrow_table(name, tables[name]))
        for name in ("saved_searches", "listing_attrs")
    )
    counts_df = count_matches(
        searches_df, listings_df, points_per_tile=7, searches_per_group=100
    )
    assert_same_rows(collect_dicts(counts_df), places.saved_search_counts(tables))


def test_tile_join_finds_all_points_in_bbox_with_few_false_positives(spark):
    points_df = spark.range(100_000).select(
        "id", (43 + rand(1)).alias("lat"), (rand(2) - 80).alias("lon")
    )
    points_df = tiles.with_tiles(points_df, "id", points_per_tile=50)
    bbox_df = make_df(
        spark, lat_min=[43.11], lat_max=[43.53], lon_min=[-79.9], lon_max=[-79.5]
    )
    in_bbox = col("lat").between(43.11, 43.53) & col("lon").between(-79.9, -79.5)
    candidate_count, match_count = (
        tiles.explode_overlapping_tiles(bbox_df, points_df)
        .join(points_df, "tile")
        .agg(count("*"), count_if(in_bbox))
        .first()
    )
    assert (
        match_count == points_df.filter(in_bbox).count()
        and candidate_count < 1.25 * match_count
    )


@pytest.mark.parametrize(
    ("words", "most_others"), [(1, 5000), (100, 500), (FILTER_WORDS, 0)]
)
def test_sift_keeps_each_matching_row_once_with_bounded_false_positives(
    spark, words, most_others
):
    df = spark.range(5000).select("id", nullif("id", lit(0)).alias("key"))
    keys_df = df.filter("id % 10 = 0").select(col("key").cast("int"))
    filtered_ids = [
        row.id for row in sift(df, keys_df.union(keys_df), ["key"], words).collect()
    ]
    assert sorted(row_id for row_id in filtered_ids if row_id % 10 == 0) == list(
        range(0, 5000, 10)
    )
    assert len(filtered_ids) <= 500 + most_others
