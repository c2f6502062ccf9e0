"""Test model accuracy on held-out labels and sketch estimates against their error bounds."""

import math
from bisect import bisect_left, bisect_right
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from leasetrail.plans import market, predictions, routes
from leasetrail.sources.outputs import OutputFolder
from tests.brute_force import group_by, newest
from tests.exact_jobs import JOBS
from tests.support import (
    assert_same_rows,
    day,
    read_tables,
    collect_dicts,
    run_reference_sql,
    url,
    write_tables,
)

PREDICTION_COLUMNS = {
    "rent_model": "predicted_rent",
    "commute_estimate_model": "estimated_sec",
    "quick_loss_model": "loss_probability",
    "rent_forecast": "forecast_rent",
    "listing_segments": "segment",
}


@pytest.fixture(scope="module")
def large(folders) -> str:
    return str(Path(folders["sample"]).with_name("sf0.1"))


def accuracy(spark, out_dir):
    return OutputFolder(spark, out_dir).read("accuracy").first()


def copy_with_overrides(source_dir: str, target_dir: Path, **overrides) -> str:
    return write_tables(target_dir, **(read_tables(source_dir) | overrides))


def test_rent_model_beats_median_baseline(spark, folders, tmp_path):
    pdf = (
        predictions.rent_model(spark, folders["sample"], tmp_path)
        .where("price > 0")
        .toPandas()
    )
    price = pdf.price.astype(float)
    model_error = (pdf.predicted_rent - price).abs().median()
    baseline_error = (price - price.median()).abs().median()
    assert model_error < 0.45 * baseline_error
    metrics = accuracy(spark, tmp_path)
    assert (metrics.model_median_error, metrics.baseline_median_error) == pytest.approx(
        (model_error, baseline_error), rel=0.01
    )


def test_listing_price_does_not_leak_into_its_own_prediction(spark, folders, tmp_path):
    listings = read_tables(folders["sample"])["listing_attrs"]
    target = next(
        row
        for row in listings
        if row["sale_or_rent"] == "RENT" and 1500 < (row["price"] or 0) < 3000
    )
    perturbed = [
        {**row, "price": row["price"] * 2} if row is target else row
        for row in reversed(listings)
    ]
    before, after = (
        dict(
            predictions.rent_model(spark, data_dir)
            .select("url", "predicted_rent")
            .collect()
        )
        for data_dir in (
            folders["sample"],
            write_tables(tmp_path, listing_attrs=perturbed),
        )
    )
    assert after[target["url"]] == before[target["url"]]
    assert after != before


def test_commute_model_beats_median_baseline(spark, folders, tmp_path):
    pdf = (
        predictions.commute_estimate_model(spark, folders["sample"], tmp_path)
        .dropna()
        .toPandas()
    )
    model_error = (pdf.estimated_sec - pdf.commute_sec).abs().mean()
    assert (
        model_error < 0.35 * (pdf.commute_sec - pdf.commute_sec.median()).abs().mean()
    )
    assert accuracy(spark, tmp_path).model_mean_error == pytest.approx(model_error)


def test_quick_loss_model_meets_auc_threshold(spark, large, tmp_path):
    pdf = predictions.quick_loss_model(spark, large, tmp_path).toPandas()
    pos_scores, neg_scores = (
        pdf.loss_probability[pdf.lost_in_14_days == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc > 0.68
    assert accuracy(spark, tmp_path).area_under_roc == pytest.approx(auc, abs=1e-3)


def test_quick_loss_labels_match_reference_and_scored_listings_are_held_out(
    spark, folders, tmp_path
):
    data_dir = folders["sample"]
    scored_rows = collect_dicts(predictions.quick_loss_model(spark, data_dir))
    as_of_date = max(
        run["run_ts"] for run in run_reference_sql("finished_runs", data_dir)
    ).date()
    assert {row["url"]: row["lost_in_14_days"] for row in scored_rows} == {
        spell["url"]: bool(spell["lost_date"])
        and (spell["lost_date"].date() - spell["first_seen"].date()).days <= 14
        for spell in run_reference_sql("listing_spells", data_dir)
        if spell["spell_no"] == 1
        and 14 <= (as_of_date - spell["first_seen"].date()).days <= 41
    }
    dropped_urls = {row["url"] for row in scored_rows[::2]}
    remaining = [
        sighting
        for sighting in read_tables(data_dir)["sightings"]
        if sighting["url"] not in dropped_urls
    ]
    rescored_df = predictions.quick_loss_model(
        spark, copy_with_overrides(data_dir, tmp_path, sightings=remaining)
    )
    assert_same_rows(collect_dicts(rescored_df), scored_rows[1::2])


def test_segment_clusters_are_compact_and_converged(spark, folders):
    listings_pdf = pd.DataFrame(read_tables(folders["sample"])["listing_attrs"])
    pdf = (
        predictions.listing_segments(spark, folders["sample"])
        .toPandas()
        .merge(listings_pdf, on="url")
    )
    features = pdf[["bedrooms", "bathrooms", "commute_sec"]].assign(
        rent=np.log(pdf.price.astype(float))
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(pdf.segment).mean()
    assert list(centroids.index) == list(range(8))
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() > 0.98
    assert (
        squared_distances[np.arange(len(pdf)), pdf.segment].sum()
        < 0.4 * (features**2).to_numpy().sum()
    )


def test_forecast_is_no_worse_than_naive_baseline(spark, large, tmp_path):
    pdf = predictions.rent_forecast(spark, large, tmp_path).dropna().toPandas()
    model_error, baseline_error = (
        (pdf[column] - pdf.actual_rent).abs().mean()
        for column in ("forecast_rent", "naive_rent")
    )
    assert model_error <= 1.02 * baseline_error
    metrics = accuracy(spark, tmp_path)
    assert (metrics.model_mean_error, metrics.baseline_mean_error) == pytest.approx(
        (model_error, baseline_error)
    )


def test_forecast_rows_match_reference_and_forecast_weeks_are_held_out(
    spark, folders, tmp_path
):
    data_dir = folders["sample"]
    weekly_rows = [
        r
        for r in run_reference_sql("market_weekly", data_dir)
        if None not in (r["neighbourhood"], r["median_rent"])
    ]
    forecast_weeks = [
        max(row["week_start"] for row in weekly_rows) - timedelta(weeks=offset)
        for offset in range(4)
    ]
    medians = {
        (row["neighbourhood"], row["week_start"]): row["median_rent"]
        for row in weekly_rows
    }
    training_rows = [
        row for row in weekly_rows if row["week_start"] < forecast_weeks[-1]
    ]
    latest_by_neighbourhood = newest(
        training_rows, "week_start", lambda row: row["neighbourhood"]
    )
    forecast_df = predictions.rent_forecast(spark, data_dir)
    assert sorted(forecast_df.drop("forecast_rent").collect()) == sorted(
        (
            neighbourhood,
            week_start,
            medians.get((neighbourhood, week_start)),
            row["median_rent"],
        )
        for neighbourhood, row in latest_by_neighbourhood.items()
        for week_start in forecast_weeks
    )
    perturbed = [
        {**s, "price": "$9"} if s["run_ts"].date() >= forecast_weeks[-1] else s
        for s in read_tables(data_dir)["sightings"]
    ]
    perturbed_df = predictions.rent_forecast(
        spark, copy_with_overrides(data_dir, tmp_path, sightings=perturbed)
    )
    assert_same_rows(
        collect_dicts(perturbed_df.drop("actual_rent")),
        collect_dicts(forecast_df.drop("actual_rent")),
    )


@pytest.mark.parametrize("job", PREDICTION_COLUMNS)
def test_edge_case_predictions_are_finite_and_independent_of_row_order(
    spark, folders, tmp_path, job
):
    rows = collect_dicts(JOBS[job](spark, folders["awkward"]))
    assert rows and all(0 <= row[PREDICTION_COLUMNS[job]] < math.inf for row in rows)
    reversed_tables = {
        name: table[::-1] for name, table in read_tables(folders["awkward"]).items()
    }
    assert_same_rows(
        collect_dicts(JOBS[job](spark, write_tables(tmp_path, **reversed_tables))), rows
    )


def test_rent_index_matches_least_squares_fit(spark, tmp_path):
    # Synthetic repeat listings, one per home: (old month, new month, old rent, new rent).
    valid_pairs = [
        (0, 1, 1000, 1100),
        (0, 1, 2000, 2100),
        (1, 2, 1500, 1500),
        (0, 2, 1000, 2000),
        (4, 5, 900, 950),
    ]
    excluded_pairs = [(0, 0, 1000, 1500), (0, 3, 1000, 2001), (0, 3, 0, 0)]
    live_rows, lost_rows = [], []
    for i, (old_month, new_month, old_rent, new_rent) in enumerate(
        valid_pairs + excluded_pairs
    ):
        home = {"row_no": i, "address": f"{i} Elm Road"}
        listed_ts = day(31 * old_month)
        lost_rows.append(
            {
                **home,
                "url": url(i),
                "first_seen": listed_ts,
                "lost_date": listed_ts,
                "price": str(old_rent),
            }
        )
        live_rows.append(
            {
                **home,
                "url": url(f"{i}b"),
                "first_seen": day(31 * new_month),
                "price": str(new_rent),
            }
        )
    data_dir = write_tables(tmp_path, live_listings=live_rows, lost_listings=lost_rows)
    index_rows = sorted(predictions.repeat_rent_index(spark, data_dir).collect())

    design_matrix = [
        [(new == month) - (old == month) for month in (1, 2)]
        for old, new, _, _ in valid_pairs[:4]
    ]
    log_levels = np.linalg.lstsq(
        design_matrix, [math.log(new / old) for _, _, old, new in valid_pairs[:4]]
    )[0]
    assert [(row.month_start.month, row.pair_count) for row in index_rows] == [
        (1, 3),
        (2, 3),
        (3, 2),
        (5, 1),
        (6, 1),
    ]
    assert [row.rent_index for row in index_rows] == pytest.approx(
        [100, *(100 * np.exp(log_levels)), None, None]
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_sketches_merged_across_batches_estimate_distinct_listings(
    spark, folders, tmp_path, tables
):
    sightings = read_tables(folders[tables])["sightings"]
    for i, batch in enumerate((sightings[::2], sightings[1::2] + sightings[::4])):
        data_dir = write_tables(tmp_path / str(i), sightings=batch)
        estimates = market.approx_distinct_listings(
            spark, data_dir, tmp_path / "out"
        ).collect()

    def get_week_key(sighting: dict) -> tuple:
        return sighting["neighbourhood"], sighting["run_ts"].date() - timedelta(
            days=sighting["run_ts"].weekday()
        )

    weekly_urls = {
        key: {s["url"] for s in group}
        for key, group in group_by(
            (s for s in sightings if s["url"]), get_week_key
        ).items()
    }
    assert len(estimates) == len(weekly_urls)
    for neighbourhood, week_start, weekly_count, cumulative_count in estimates:
        cumulative_urls = set().union(
            *(
                urls
                for (name, start), urls in weekly_urls.items()
                if name == neighbourhood and start <= week_start
            )
        )
        assert (weekly_count, cumulative_count) == pytest.approx(
            (len(weekly_urls[neighbourhood, week_start]), len(cumulative_urls)),
            rel=0.03,
        )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_rent_quantiles_are_within_one_percent_rank_error(spark, folders, tables):
    rent_by_price = {
        row["price"]: row["rent"]
        for row in run_reference_sql("price_rents", folders[tables])
    }
    priced_sightings = (
        s
        for s in read_tables(folders[tables])["sightings"]
        if rent_by_price[s["price"]] is not None
    )
    monthly_sightings = group_by(
        priced_sightings,
        lambda s: (s["neighbourhood"], s["run_ts"].date().replace(day=1)),
    )
    estimates = market.approx_rent_quantiles(spark, folders[tables]).collect()
    assert len(estimates) == len(monthly_sightings)
    for neighbourhood, month, count, *quantiles in estimates:
        rents = sorted(
            rent_by_price[sighting["price"]]
            for sighting in monthly_sightings[neighbourhood, month]
        )
        assert count == len(rents)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            assert value in rents
            assert bisect_left(rents, value) <= (probability + 0.01) * count
            assert bisect_right(rents, value) >= (probability - 0.01) * count


def test_approx_busiest_routes_finds_all_heavy_hitters(spark, large):
    legs = run_reference_sql("routed_legs", large)
    total_listings = len({leg["url"] for leg in legs})
    legs_by_route = group_by(legs, lambda leg: leg["route"])
    exact_counts = {
        route: len({leg["url"] for leg in route_legs})
        for route, route_legs in legs_by_route.items()
    }
    estimates = dict(routes.approx_busiest_routes(spark, large).collect())
    assert {
        route
        for route in exact_counts
        if route and exact_counts[route] >= 0.01 * total_listings
    } <= set(estimates)
    assert all(exact_counts[route] >= 0.008 * total_listings for route in estimates)
    assert estimates == pytest.approx(
        {route: exact_counts[route] for route in estimates}, rel=0.03
    )
