"""Tests that evaluate the ML models on held-out data."""

import numpy as np
import pytest

from ledgerloom.crosscheck import crosscheck_sql
from ledgerloom.inputs import read_silver
from ledgerloom.learning import categories, queries, registry, segments, transfer_scores
from ledgerloom.models.tables import MODEL_QUALITY, SEGMENT_CENTRES
from ledgerloom.sources.tables import read_table
from tests.support import (
    LOAD_TIME,
    assert_results_equal,
    group_by_table,
    make_raw_row,
    collect_sorted_rows,
    run_sql,
    write_raw,
    write_tables,
)


def make_description_labels(training, held_out=()):
    """Build the ``description_labels`` table from synthetic (description, category) pairs."""
    label_rows = [(*pair, LOAD_TIME) for pair in training]
    label_rows += [(*pair, queries.HELD_OUT_FROM) for pair in held_out]
    columns = ("label_id", "description", "category", "reviewed_at")
    return {
        "description_labels": [
            dict(zip(columns, (n, *row))) for n, row in enumerate(label_rows)
        ]
    }


def test_category_model_meets_holdout_accuracy_threshold(spark, medium_dir, warehouse):
    predictions_df = queries.description_category_model(
        spark, medium_dir, warehouse_dir=warehouse.root
    )
    category_by_description = dict(
        collect_sorted_rows(predictions_df, "description", "predicted_category")
    )
    labels_df = read_table(spark, medium_dir, "description_labels").dropna()
    held_out = collect_sorted_rows(
        labels_df.where("year(reviewed_at) >= 2025"), "description", "category"
    )
    accuracy = np.mean(
        [category_by_description[text] == category for text, category in held_out]
    )
    assert accuracy >= 0.8
    assert collect_sorted_rows(warehouse.read(MODEL_QUALITY), "value") == [
        (pytest.approx(accuracy),)
    ]

    saved_model = registry.load_model(warehouse, categories.MODEL_NAME)
    assert_results_equal(
        categories.predict(saved_model, predictions_df.drop("predicted_category")),
        predictions_df,
    )


def test_category_model_ignores_case_and_holdout_labels_and_handles_unseen_text(
    spark, tmp_path
):
    training = [
        ("SUELDO", "salary"),
        ("TAXI", "transport"),
        ("TAXI", None),
        (None, "cash"),
    ]
    tables = group_by_table(
        [make_raw_row("itau", text=text) for text in (" taxi ", "", "🙂", None)]
    )
    tables |= make_description_labels(training, held_out=[("TAXI", "cash")] * 5)
    predictions = collect_sorted_rows(
        queries.description_category_model(spark, write_tables(tmp_path, tables))
    )
    assert predictions[1:4] == [
        (" taxi ", 1, "transport"),
        ("SUELDO", 0, "salary"),
        ("TAXI", 0, "transport"),
    ]
    assert len(predictions) == 5 and {row[2] for row in predictions} == {
        "salary",
        "transport",
    }


def test_spending_is_grouped_by_category_and_excludes_transfers(spark, tmp_path):
    payments = [
        (1, 30, "TAXI 1"),
        (2, 12, "taxi 2"),
        (3, 500, "ALQUILER"),
        (4, 7, None),
    ]
    rows = [
        make_raw_row("itau", day, amount, None, text) for day, amount, text in payments
    ]
    rows += [
        make_raw_row("itau", 5, 99, None, "TAXI"),
        make_raw_row("bbva", 5, None, 99),
    ]
    tables = group_by_table(rows) | make_description_labels(
        [("TAXI", "transport"), ("ALQUILER", "housing")]
    )
    assert collect_sorted_rows(
        queries.spending_by_category(spark, write_tables(tmp_path, tables))
    ) == [
        (1, "2024-01", None, 1, 7.0),
        (1, "2024-01", "housing", 1, 500.0),
        (1, "2024-01", "transport", 2, 42.0),
    ]


def test_predicted_category_is_null_without_labels(spark, awkward_dir):
    predictions_df = queries.description_category_model(spark, awkward_dir)
    assert set(collect_sorted_rows(predictions_df, "predicted_category")) == {(None,)}


def test_transfer_model_meets_auc_threshold(spark, medium_dir, warehouse):
    scores_df = queries.transfer_likelihood_model(
        spark, medium_dir, warehouse_dir=warehouse.root
    )
    scores_pdf = scores_df.toArrow().to_pandas()
    positive_scores, negative_scores = (
        scores_pdf.score[scores_pdf.is_transfer == label].values
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    assert auc >= 0.9 and scores_pdf.score.between(0, 1).all()
    reported_metrics = collect_sorted_rows(warehouse.read(MODEL_QUALITY), "value")
    assert reported_metrics == [(pytest.approx(auc, abs=0.005),)]

    saved_model = registry.load_model(warehouse, transfer_scores.MODEL_NAME)
    held_out_df = read_silver(spark, medium_dir).where("year(transaction_date) >= 2025")
    columns = ["holder_id", "row_hash", "score"]
    assert collect_sorted_rows(
        transfer_scores.score(saved_model, held_out_df), *columns
    ) == collect_sorted_rows(scores_df, *columns)


def test_transfer_model_handles_missing_training_data_and_edge_cases(
    spark, awkward_dir, tmp_path
):
    for data_dir in (
        awkward_dir,
        write_raw(tmp_path, make_raw_row("itau", "2025-02-01", text=None)),
    ):
        scores = collect_sorted_rows(
            queries.transfer_likelihood_model(spark, data_dir), "score"
        )
        assert scores and all(0 <= score <= 1 for (score,) in scores)


def test_forecast_beats_naive_baseline(spark, data_root):
    forecast_pdf = (
        queries.expense_forecast(spark, str(data_root / "sf0.1"))
        .toArrow()
        .to_pandas()
        .dropna()
    )
    forecast_error, naive_error = (
        (forecast_pdf[column] - forecast_pdf.actual_expense).abs().median()
        for column in ("forecast_expense", "last_expense")
    )
    assert len(forecast_pdf) >= 500 and forecast_error <= 0.9 * naive_error


def test_forecast_requires_six_months_and_has_no_target_leakage(spark, tmp_path):
    def make_monthly_expenses(holder_id, *expenses):
        return [
            make_raw_row("itau", f"2024-0{month}-15", expense, holder_id=holder_id)
            for month, expense in enumerate(expenses, start=1)
        ]

    history = (100, 100, 9000, 100, 100, 70)
    rows = [
        *make_monthly_expenses(1, *history, 5000),
        *make_monthly_expenses(2, *history),
        *make_monthly_expenses(3, *history[:5]),
    ]
    assert collect_sorted_rows(
        queries.expense_forecast(spark, write_raw(tmp_path, *rows))
    ) == [
        (1, "2024-07", 6, 70.0, 5000.0, 100.0),
        (2, "2024-07", 6, 70.0, None, 100.0),
    ]


def test_segmentation_converges_to_compact_clusters(spark, medium_dir, warehouse):
    segments_df = queries.holder_segments(spark, medium_dir, warehouse.root)
    features_sql = f"""
        SELECT holder_id, ln(1 + avg(income)) AS log_income, ln(1 + avg(expense)) AS log_expense,
               sum(transfers) / sum(n) AS transfer_share
        FROM ({crosscheck_sql("holder_months")}) GROUP BY holder_id
    """
    assert_results_equal(segments_df.drop("segment"), run_sql(features_sql, medium_dir))

    holders_pdf = segments_df.toArrow().to_pandas()
    features = holders_pdf[list(segments.FEATURE_COLUMNS)].to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(holders_pdf.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [features[holders_pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == holders_pdf.segment).mean() >= 0.98
    assert ((features - centroids[holders_pdf.segment]) ** 2).sum() <= (
        features**2
    ).sum() / 2
    assert warehouse.read(SEGMENT_CENTRES).count() == 4


def test_segmentation_handles_identical_holders_and_empty_input(
    spark, tmp_path, empty_dir
):
    data_dir = write_raw(
        tmp_path, *[make_raw_row("itau", 0, 5, holder_id=n) for n in range(3)]
    )
    assert (
        collect_sorted_rows(queries.holder_segments(spark, data_dir), "segment")
        == [(0,)] * 3
    )
    assert queries.holder_segments(spark, empty_dir).isEmpty()


def test_injected_anomalies_rank_first_per_month_and_cycles_are_excluded(
    spark, tmp_path
):
    rows = [
        make_raw_row("itau", f"2024-{month:02}-{day:02}", *amounts, text)
        for month in range(1, 13)
        for day, *amounts, text in [
            (1, None, 30_000, "SUELDO"),
            (5, 25_000, None, "ALQUILER"),
        ]
    ]
    rows += [
        make_raw_row("itau", day, 300 + day, None, f"SUPER {day}")
        for day in range(0, 360, 4)
    ]
    rows += [
        make_raw_row("itau", "2024-02-10", 20_000, None, "SUPER 1"),
        make_raw_row("itau", "2024-04-20", 25_000, None, "ALQUILER"),
        make_raw_row("itau", "2024-05-10", 90_000, None, "LETRA"),
        make_raw_row("itau", "2024-08-01", None, 30_000, "HERENCIA"),
        make_raw_row("itau", "2024-11-10", None, 92_000, "LETRA"),
    ]
    top_ranked_df = queries.unusual_movements(spark, write_raw(tmp_path, *rows)).where(
        "review_rank = 1"
    )
    actual = collect_sorted_rows(top_ranked_df, "transaction_date", "main_reason")
    assert [(str(day), reason) for day, reason in actual] == [
        ("2024-02-10", "amount"),
        ("2024-04-20", "timing"),
        ("2024-08-01", "description"),
    ]


def test_anomaly_scores_are_finite_for_edge_cases(spark, awkward_dir):
    scores = collect_sorted_rows(
        queries.unusual_movements(spark, awkward_dir), "score", "share_of_imbalance"
    )
    assert scores and np.isfinite(scores).all() and np.min(scores) >= 0


def test_all_movements_are_ranked_in_month_with_unexplained_imbalance(spark, tmp_path):
    rows = [
        make_raw_row("itau", n % 20, 1000 + 500 * (n % 4), ref=str(n))
        for n in range(60)
    ]
    ranked_df = queries.unusual_movements(spark, write_raw(tmp_path, *rows))
    actual = collect_sorted_rows(ranked_df, "review_rank", "priority", "row_hash")
    assert [rank for rank, *_ in actual] == list(range(1, 61))
    assert actual == sorted(actual, key=lambda row: (-row[1], row[2]))
