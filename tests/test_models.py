"""Tests for model accuracy on held-out data, determinism, and edge-case handling."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import make_dataframe, inputs, make_rows
from tests.comparing import assert_same_rows, to_sorted_tuples
from tranchebook.models import anomalies, peers, queries, securities
from tranchebook.plans.book import Book


def test_tranche_classifier_beats_majority_class_baseline(
    spark, medium_dir, output_dir
):
    predictions = queries.shadow_rating_model(spark, medium_dir, output_dir).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    accuracy = (test.predicted_tranche == test.tranche_rating).mean()
    assert len(test) >= 100 and predictions.cusip.is_unique
    assert (
        set(test.cusip.str[-1]) == {"0", "1"}
        and not train.cusip.str[-1].isin(["0", "1"]).any()
    )
    assert accuracy >= test.tranche_rating.value_counts(normalize=True).max() + 0.3
    assert set(predictions.predicted_tranche) <= set(train.tranche_rating) - {"NR"}
    metrics = spark.read.parquet(
        f"{output_dir}/shadow_rating_model/test_metrics"
    ).first()
    assert metrics.accuracy == pytest.approx(accuracy)


def test_margin_regressor_beats_mean_baseline(spark, medium_dir, output_dir):
    predictions = queries.discount_margin_model(
        spark, medium_dir, output_dir
    ).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    mae = (test.predicted_dm - test.implied_dm).abs().mean()
    assert len(test) >= 100 and np.isfinite(predictions.predicted_dm).all()
    assert mae <= (train.implied_dm.mean() - test.implied_dm).abs().mean() / 2
    metrics = spark.read.parquet(
        f"{output_dir}/discount_margin_model/test_metrics"
    ).first()
    assert metrics.mean_absolute_error == pytest.approx(mae)


def test_clusters_have_low_inertia_and_correct_centroid_distances(spark, medium_dir):
    feature_cols = ["wal", "implied_dm", "par_sub", "market_price"]
    clusters = (
        queries.security_peer_clusters(spark, medium_dir).toPandas().set_index("cusip")
    )
    attributes = spark.read.parquet(f"{medium_dir}/bond_attributes.parquet").toPandas()
    features = (
        attributes.groupby("attribute_cusip")[feature_cols]
        .first()
        .loc[clusters.index]
        .astype(float)
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroid_offsets = scaled - scaled.groupby(clusters.cluster_id).transform("mean")
    assert len(clusters) >= 500 and set(clusters.cluster_id) == set(range(8))
    assert np.allclose(clusters.distance, np.linalg.norm(centroid_offsets, axis=1))
    assert (clusters.distance**2).sum() <= 0.22 * (scaled.to_numpy() ** 2).sum()


@pytest.mark.parametrize(
    "learn",
    [
        lambda rated_df: securities.train_tranche_classifier(rated_df).predictions,
        lambda rated_df: securities.train_margin_regressor(rated_df).predictions,
        peers.peer_clusters,
    ],
    ids=["tranches", "margins", "clusters"],
)
def test_results_do_not_depend_on_row_order_or_partitions(
    spark, medium_dir, configure, learn
):
    rated_df = Book.open(spark, medium_dir).rated
    expected = learn(rated_df).toArrow()
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(learn(rated_df.union(rated_df).repartition(5, "wal")), expected)


def test_edge_case_attributes_produce_valid_predictions(spark):
    rated_df = Book(inputs(spark, **generate_edge_case_tables(seed=6))).rated
    assert (
        securities.train_tranche_classifier(rated_df)
        .predictions.toPandas()
        .predicted_tranche.notna()
        .all()
    )
    assert np.isfinite(
        securities.train_margin_regressor(rated_df).predictions.toPandas().predicted_dm
    ).all()
    assert np.isfinite(peers.peer_clusters(rated_df).toPandas().distance).all()


@pytest.mark.parametrize(
    ("cusips", "tranche", "margin"), [("01", None, None), ("02", "BB", 300)]
)
def test_models_handle_zero_or_one_training_row(spark, cusips, tranche, margin):
    rows = [
        {"attribute_cusip": cusip, "sp_rating": "BB", "implied_dm": 300.0}
        for cusip in cusips
    ]
    rated_df = Book(inputs(spark, bond_attributes=rows)).rated
    tranches_df = securities.train_tranche_classifier(rated_df).predictions
    assert [row.predicted_tranche for row in tranches_df.collect()] == [tranche] * 2
    margins_df = securities.train_margin_regressor(rated_df).predictions
    assert [row.predicted_dm for row in margins_df.collect()] == [
        pytest.approx(margin)
    ] * 2


def test_identical_securities_form_one_cluster(spark):
    features = {"wal": "0.1", "implied_dm": 0.7, "par_sub": 0.3, "market_price": 99.9}
    rows = [features | {"attribute_cusip": str(i)} for i in range(50)]
    clusters_df = peers.peer_clusters(make_dataframe(spark, "bond_attributes", rows))
    assert to_sorted_tuples(clusters_df.drop("cusip")) == [(0, 0.0)] * 50


def test_injected_anomalies_rank_first(spark):
    trade_date = date(2025, 6, 2)
    normal_trades = [
        {
            "portfolio_code": "PF0",
            "cusip": f"S{i % 10}",
            "tran_type": "BUY",
            "trade_date": trade_date,
            "settle_date": trade_date + timedelta(days=1 + i % 3),
            "price": 55 + 5 * (i % 10) + i % 7 / 10,
            "quantity": 100_000 + 10_000 * (i % 11),
        }
        for i in range(300)
    ]
    injected_anomalies = [
        ("price", normal_trades[9] | {"price": 1_000.0}),
        ("price", normal_trades[0] | {"price": 100.0}),
        ("price", normal_trades[0] | {"cusip": "never traded", "price": 0.0}),
        ("size", normal_trades[1] | {"quantity": 150_000_000}),
        ("lag", normal_trades[2] | {"settle_date": trade_date + timedelta(days=365)}),
        ("lag", normal_trades[3] | {"settle_date": trade_date - timedelta(days=1)}),
    ]
    incomplete_trade = {"portfolio_code": "PF0", "tran_type": "SELL", "price": math.nan}
    rows = [*[row for _, row in injected_anomalies], *normal_trades, incomplete_trade]
    transactions = [row | {"source_order": i} for i, row in enumerate(rows)]
    book = Book(inputs(spark, bond_transactions=transactions, bond_attributes=[]))
    scored_df = anomalies.score_trades(
        book.transactions, book.inputs["bond_attributes"]
    )
    flagged_df = scored_df.where("needs_review")
    expected_reasons = list(enumerate(reason for reason, _ in injected_anomalies))
    assert (
        to_sorted_tuples(flagged_df.select("source_order", "main_reason"))
        == expected_reasons
    )
    assert max(to_sorted_tuples(flagged_df.select("review_rank"))) == (
        len(injected_anomalies),
    )
    assert to_sorted_tuples(scored_df.select("review_rank")) == [
        (rank + 1,) for rank in range(len(rows))
    ]


@pytest.mark.parametrize("ordinary_trades", [0, 2, 7])
def test_100x_price_outlier_is_flagged_with_little_or_no_history(
    spark, ordinary_trades
):
    trade = {"portfolio_code": "PF0", "cusip": "X", "tran_type": "BUY", "quantity": 100}
    prices = [10_000.0, *[100 + i / 10 for i in range(ordinary_trades)]]
    rows = [
        trade | {"source_order": n, "price": price} for n, price in enumerate(prices)
    ]
    quotes = [{"attribute_cusip": "X", "market_price": 100.0}]
    book = Book(inputs(spark, bond_transactions=rows, bond_attributes=quotes))
    scored_df = anomalies.score_trades(
        book.transactions, book.inputs["bond_attributes"]
    )
    assert to_sorted_tuples(scored_df.where("needs_review").select("source_order")) == [
        (0,)
    ]


def test_margin_regressor_handles_high_cardinality_collateral_type(spark):
    noise = np.random.default_rng(0).random
    rows = make_rows(
        "attribute_cusip collateral_type implied_dm wal par_sub market_price",
        *[
            (
                f"{type_id}-{n}",
                f"T{type_id}",
                100.0 + type_id,
                str(noise()),
                noise(),
                noise(),
            )
            for type_id in range(200)
            for n in range(10)
        ],
    )
    result = securities.train_margin_regressor(
        Book(inputs(spark, bond_attributes=rows)).rated
    )
    test = result.predictions.where("split = 'test'").toPandas()
    assert test.predicted_dm.corr(test.implied_dm) > 0.99


def test_peers_exclude_securities_whose_wal_overflows_double(spark):
    features = {
        "collateral_type": "CLO",
        "implied_dm": 1.0,
        "par_sub": 1.0,
        "market_price": 1.0,
    }
    rows = [
        features | {"attribute_cusip": wal, "wal": wal}
        for wal in ("1", "2", "1e999", "-1e999")
    ]
    rated_df = Book(inputs(spark, bond_attributes=rows)).rated
    assert to_sorted_tuples(peers.find_comparables(rated_df)) == [
        ("1", 1, "2", 1.0),
        ("2", 1, "1", 1.0),
    ]
    assert to_sorted_tuples(peers.peer_clusters(rated_df).select("cusip")) == [
        ("1",),
        ("2",),
    ]
