"""Tests for the physical plan properties that the jobs rely on to scale."""

from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from leasetrail.catalog import discover_jobs
from leasetrail.functions.address import with_address_parts
from leasetrail.operators import enrichment, extraction, geocoding, planner
from leasetrail.session import CHECKPOINT_DIR_KEY, materialize, new_scratch_path
from leasetrail.settings import SearchSpec
from leasetrail.sources.tables import PARSE_PARTITIONS_SETTING, Tables
from leasetrail.toolkit.keyed import sift
from tests.exact_jobs import JOBS
from tests.support import assert_same_rows, collect_dicts, run_reference_sql


def executed_plan(rows) -> str:
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_columns(rows) -> set[str]:
    def to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    nodes = [rows._jdf.queryExecution().executedPlan().initialPlan()]
    column_names = set()
    while nodes:
        node = nodes.pop()
        nodes += to_list(node.children())
        if node.nodeName() == "Exchange":
            column_names |= {column.name() for column in to_list(node.output())}
    return column_names


@pytest.fixture
def plan_of(spark, folders, configured):
    def explain(job: str) -> str:
        with configured({"spark.sql.maxMetadataStringLength": "5000"}):
            return executed_plan(JOBS[job](spark, folders["sample"]))

    return explain


def test_search_and_run_filters_are_pushed_down(plan_of):
    pushed_filters = plan_of("search_filter").partition("PushedFilters")[2]
    assert all(
        predicate in pushed_filters
        for predicate in (
            "LessThanOrEqual(price,2500.00)",
            "EqualTo(area,Toronto)",
            "In(bedrooms",
        )
    )
    assert "In(run_ts" in plan_of("snapshot_diff").partition("PushedFilters")[2]


def test_listing_spells_prunes_sightings_to_two_columns(plan_of):
    assert "ReadSchema: struct<run_ts:timestamp_ntz,url:string>" in plan_of(
        "listing_spells"
    )


def test_exact_quantiles_scan_input_once(plan_of):
    assert plan_of("market_weekly").count("sightings.parquet") == 1


def test_itinerary_features_scans_legs_once_without_joins(plan_of):
    plan = plan_of("itinerary_features")
    assert (
        plan.count("trip_legs.parquet") == 1
        and plan.count("Exchange ") == 2
        and "Join" not in plan
    )


def test_shortlist_applies_window_group_limit_before_shuffle(plan_of):
    assert "row_number(), 5, Partial" in plan_of("commute_shortlist")


def test_filters_do_not_recompute_expensive_expressions(spark, folders, plan_of):
    tables = Tables(spark, folders["sample"])
    ok_plans_df = (
        planner.parse_answers(tables.read("plan_responses"))
        .filter("transit_status = 'OK'")
        .select("reason")
    )
    numbered_addresses_df = with_address_parts(tables.read("listing_attrs")).filter(
        col("address").rlike("[0-9]")
    )
    for plan in (
        executed_plan(ok_plans_df),
        executed_plan(numbered_addresses_df),
        plan_of("reappeared_listings"),
    ):
        assert not [
            line for line in plan.splitlines() if "Filter " in line and "lambda" in line
        ]


@pytest.mark.parametrize("partitions", ["0", "3"])
def test_raw_responses_are_repartitioned_only_when_configured(
    spark, folders, configured, partitions
):
    with configured({PARSE_PARTITIONS_SETTING: partitions}):
        parsed_df = JOBS["geocode_parse"](spark, folders["awkward"])
    assert ("RoundRobinPartitioning" in executed_plan(parsed_df)) == (partitions != "0")
    assert_same_rows(
        collect_dicts(parsed_df), run_reference_sql("geocode_parse", folders["awkward"])
    )


def test_selecting_captures_does_not_shuffle_raw_payloads(spark, folders, configured):
    tables = Tables(spark, folders["sample"])
    pages_df = extraction.normalize_fetches(tables.read("detail_pages"))
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        extracted_df = extraction.extract_requested_pages(
            pages_df, pages_df.select(*extraction.PAGE).distinct()
        )
        listings_df = materialize(extracted_df)
        gazetteer = geocoding.build_gazetteer(
            geocoding.filter_responses_for_listings(
                tables.read("geocode_responses"), listings_df
            )
        )
        enriched_df = enrichment.enrich_listings(
            listings_df, gazetteer, tables.read("plan_responses")
        )
        for shuffled in map(shuffled_columns, (extracted_df, enriched_df)):
            assert "url" in shuffled and not shuffled & {"html", "body"}


@pytest.mark.parametrize(
    "job", ["incremental_run", "new_listing_requests", "commute_backfill"]
)
def test_saturated_bloom_filter_does_not_change_results(
    spark, folders, monkeypatch, job
):
    expected = collect_dicts(discover_jobs()[job](spark, folders["sample"]))
    for module in (enrichment, extraction, geocoding):
        monkeypatch.setattr(module, "sift", partial(sift, words=1))
    assert_same_rows(
        collect_dicts(discover_jobs()[job](spark, folders["sample"])), expected
    )


def test_single_result_page_avoids_global_sort(spark, folders):
    available_rentals = SearchSpec(
        allowed={"sale_or_rent": ["RENT"], "availability": ["A"]}
    )
    page_df = JOBS["search_filter"](
        spark, folders["sample"], available_rentals, page_skip=200
    )
    reference_rows = sorted(
        run_reference_sql("search_result_pages", folders["sample"]),
        key=lambda row: row["result_no"],
    )
    assert [row.url for row in page_df.collect()] == [
        row["url"] for row in reference_rows if row["page_skip"] == 200
    ]
    assert "TakeOrderedAndProject" in executed_plan(page_df)


def test_scratch_path_on_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    configured = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    assert new_scratch_path(configured).startswith("hdfs:///shared/leasetrail/app-1/")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))
