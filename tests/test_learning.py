"""Test exact models against Python reference implementations, and predictive ones for holdout accuracy and leakage."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from subtide.catalog import QUERIES
from subtide.defaults import DEFAULT_END_DATE, TRAINING_END_DATE
from subtide.errors import ModelFitError
from subtide.functions.dates import month_end
from subtide.learning import churn, hazard, queries, segments
from subtide.sources import tables
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_rows_equal, create_df, run_sql, write_tables

MONTH_ENDS = [
    month_end(DEFAULT_END_DATE, -months_ago) for months_ago in range(30, -1, -1)
]
AFTER_TRAINING = datetime(2024, 10, 1)


@pytest.fixture(params=["sample", "odd"])
def folder(request, samples, odd_dir):
    return odd_dir if request.param == "odd" else str(samples / "sf0.01")


@pytest.fixture
def large(samples):
    return str(samples / "sf0.1")


def select(sql, data_dir):
    return run_sql(sql, data_dir)[1]


def roc_auc(rows) -> float:
    pos_scores, neg_scores = (
        np.sort([score for _, score, label in rows if label == target_label])
        for target_label in (1, 0)
    )
    return (
        (
            np.searchsorted(neg_scores, pos_scores, "left")
            + np.searchsorted(neg_scores, pos_scores, "right")
        ).mean()
        / 2
        / len(neg_scores)
    )


def read_quality_metrics(model_dir) -> dict:
    return json.loads((model_dir / "quality.json").read_text())


def write_modified_tables(tmp_path, transforms) -> str:
    """Write the edge-case tables after applying per-table transforms, which may modify or drop each row dict."""
    rows_by_table = generate_edge_case_tables()
    for table, transform in transforms.items():
        records = (
            transform(dict(zip(table.columns, row, strict=True)))
            for row in rows_by_table[table]
        )
        rows_by_table[table] = [tuple(record.values()) for record in records if record]
    return write_tables(tmp_path / "altered", rows_by_table)


def test_lifetime_value_matches_value_iteration(spark, folder):
    prices = dict(
        select("SELECT plan_id, CAST(price_usd AS DOUBLE) FROM raw_plans", folder)
    )
    active_plans = defaultdict(lambda: defaultdict(list))
    for user_id, plan, start, end in select(
        "SELECT user_id, plan_id, start_at, end_at FROM raw_subscriptions", folder
    ):
        for day in MONTH_ENDS:
            if plan in prices and start <= day < (end or date.max):
                active_plans[user_id][day].append(plan)
    transitions = defaultdict(Counter)
    for plans_by_date in active_plans.values():
        plan_history = [
            min(
                plans_by_date[day], key=lambda plan: (-prices[plan], plan), default=None
            )
            for day in MONTH_ENDS
        ]
        for plan, next_plan in pairwise(plan_history):
            transitions[plan][next_plan] += 1
    ltv = {}
    for _ in range(4000):
        ltv = {
            plan: price
            + 0.99
            * sum(
                ltv.get(next_plan, 0) * n / transitions[plan].total()
                for next_plan, n in transitions[plan].items()
            )
            for plan, price in prices.items()
        }
    observed_months = {plan: transitions[plan].total() for plan in prices}
    expected = [
        (plan, count, transitions[plan][None] / count if count else None, ltv[plan])
        for plan, count in observed_months.items()
    ]
    assert_rows_equal(queries.plan_lifetime_value(spark, folder), expected)


def test_steady_state_matches_transition_matrix_power(spark, folder):
    event_counts = Counter(
        select("SELECT user_id, last_day(event_time) FROM raw_events", folder)
    )
    transitions = defaultdict(lambda: np.zeros((4, 4), int))
    for user_id, region, signup_date in select(
        "SELECT user_id, region, created_at FROM raw_users", folder
    ):
        states = np.digitize(
            [event_counts[user_id, day] for day in MONTH_ENDS if day >= signup_date],
            [1, 5, 20],
        )
        np.add.at(transitions[region], (states[:-1], states[1:]), 1)
    expected = []
    for region, counts in transitions.items():
        transition_matrix = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
        steady_state = np.linalg.matrix_power(transition_matrix, 4096)[0]
        for i, state in enumerate(["idle", "light", "regular", "heavy"]):
            expected.append(
                (
                    region,
                    state,
                    int(counts[i].sum()),
                    transition_matrix[i, i],
                    steady_state[i],
                )
            )
    assert_rows_equal(queries.engagement_steady_state(spark, folder), expected)


class TestHazard:
    def test_penalised_likelihood_gradient_is_zero_at_fitted_coefficients(
        self, spark, folder
    ):
        sql = """SELECT least(end_at, DATE '2024-12-31') - start_at AS duration,
                status = 'canceled' AND end_at <= DATE '2024-12-31',
                if(usage_score BETWEEN 0 AND 100, usage_score / 100, 0.5),
                if(nps_score BETWEEN 0 AND 10, nps_score / 10, 0.7), ln(1 + greatest(0, price_usd))
            FROM raw_subscriptions JOIN raw_plans USING (plan_id) LEFT JOIN raw_user_attributes USING (user_id)
            WHERE duration >= 0 AND (status <> 'canceled' OR end_at IS NOT NULL)"""
        rows = np.array(select(sql, folder), dtype=float)
        durations = rows[:, 0]
        churned = rows[:, 1]
        covariates = rows[:, 2:]
        estimates = {
            row.covariate: row
            for row in queries.churn_hazard_model(spark, folder).collect()
        }
        beta = np.array(
            [estimates[name].coefficient for name in ("usage", "nps", "log_price")]
        )
        gradient = -beta
        for i in np.flatnonzero(churned):
            at_risk = covariates[durations >= durations[i]]
            gradient = (
                gradient
                + covariates[i]
                - np.average(at_risk, axis=0, weights=np.exp(at_risk @ beta))
            )
        assert np.abs(gradient).max() < 1e-8
        assert all(
            row.hazard_ratio == pytest.approx(np.exp(row.coefficient))
            for row in estimates.values()
        )

    def test_coefficients_are_zero_without_churn_events(self, spark):
        lifetimes_df = create_df(
            spark,
            "duration_days int, churned boolean, x double",
            [(3, False, 1.0), (5, False, 2.0)],
        )
        assert hazard.fit_cox(lifetimes_df, ["x"]) == {"x": 0.0}

    def test_raises_when_fit_does_not_converge(self, spark):
        lifetimes_df = create_df(
            spark,
            "duration_days int, churned boolean, x double",
            [(n, True, -n / 9) for n in range(9)],
        )
        with pytest.raises(ModelFitError, match="not converged"):
            hazard.fit_cox(lifetimes_df, ["x"], max_passes=2)


class TestChurn:
    def test_meets_quality_thresholds_on_holdout_quarter(self, spark, large, tmp_path):
        rows = queries.churn_prediction(spark, large, model_dir=str(tmp_path)).collect()
        sql = """SELECT user_id,
                1 - max(CAST(start_at <= '2024-12-31' AND ifnull(end_at, 'infinity') > '2024-12-31' AS INT))
            FROM raw_subscriptions SEMI JOIN raw_users USING (user_id) GROUP BY user_id
            HAVING bool_or(start_at <= '2024-09-30' AND ifnull(end_at, 'infinity') > '2024-09-30')"""
        assert_rows_equal(
            [(user_id, churned) for user_id, _, churned in rows], select(sql, large)
        )
        assert roc_auc(rows) >= 0.66
        assert (
            abs(np.mean([probability - churned for _, probability, churned in rows]))
            <= 0.05
        )
        assert read_quality_metrics(tmp_path)["model"]["roc_auc"] == pytest.approx(
            roc_auc(rows), abs=1e-12
        )
        assert LogisticRegressionModel.load(str(tmp_path / "model")).numClasses == 2

    def test_training_dates_cover_all_complete_quarters_up_to_limit(self, spark):
        subscriptions_df = create_df(
            spark, tables.SUBSCRIPTIONS, "s,u,p,2023-01-01,,active"
        )
        training_dates = churn.get_training_dates(
            subscriptions_df, TRAINING_END_DATE, churn.MAX_TRAINING_QUARTERS
        )
        assert (len(training_dates), training_dates[0], training_dates[-1]) == (
            6,
            date(2024, 6, 30),
            date(2023, 3, 31),
        )
        assert (
            churn.get_training_dates(subscriptions_df, TRAINING_END_DATE, 2)
            == training_dates[:2]
        )

    def test_future_data_does_not_leak_into_predictions(self, spark, odd_dir, tmp_path):
        def mask_future(timestamp):
            return timestamp if timestamp and timestamp < AFTER_TRAINING else None

        def censor_subscription(row):
            end = (
                row["end_at"]
                if row["end_at"] and row["end_at"] <= TRAINING_END_DATE
                else None
            )
            return row["start_at"] <= TRAINING_END_DATE and row | {
                "end_at": end,
                "status": "active",
            }

        def censor_invoice(row):
            return mask_future(row["issued_at"]) and row | {
                column: mask_future(row[column]) for column in ("paid_at", "failed_at")
            }

        def censor_ticket(row):
            overrides = (
                {}
                if mask_future(row["resolved_at"])
                else {"resolved_at": None, "csat": None}
            )
            return mask_future(row["created_at"]) and row | overrides

        transforms = {
            tables.SUBSCRIPTIONS: censor_subscription,
            tables.INVOICES: censor_invoice,
            tables.TICKETS: censor_ticket,
            tables.EVENTS: lambda row: mask_future(row["event_time"]) and row,
            tables.NPS: lambda row: row["survey_at"] <= TRAINING_END_DATE and row,
        }
        original_df, censored_df = (
            queries.churn_prediction(spark, path)
            for path in (odd_dir, write_modified_tables(tmp_path, transforms))
        )
        assert_rows_equal(original_df.drop("churned"), censored_df.drop("churned"))

    def test_risk_reasons_are_ranked_and_match_customer_data(self, spark, samples):
        data_dir = str(samples / "sf0.01")
        reasons_by_user = defaultdict(list)
        for row in sorted(
            queries.churn_risk_reasons(spark, data_dir).collect(),
            key=lambda row: row.reason_rank,
        ):
            reasons_by_user[row.user_id].append(row)
        for reasons in reasons_by_user.values():
            assert [row.reason_rank for row in reasons] == [1, 2, 3][: len(reasons)]
            assert all(
                first.odds_multiplier >= second.odds_multiplier > 1
                for first, second in pairwise(reasons)
            )
        source_by_reason = {
            "failed_payments": "raw_invoices JOIN raw_subscriptions USING (subscription_id) WHERE failed_at NOTNULL",
            "low_nps": "raw_nps WHERE nps_score <= 7",
        }
        for reason, source in source_by_reason.items():
            flagged_users = {
                (user_id,)
                for user_id, reasons in reasons_by_user.items()
                if reasons[0].reason == reason
            }
            assert flagged_users and flagged_users <= set(
                select(f"SELECT user_id FROM {source}", data_dir)
            )


class TestPaymentFailure:
    def test_outperforms_rule_baseline_on_holdout_quarter(self, spark, large, tmp_path):
        rows = queries.payment_failure_prediction(
            spark, large, model_dir=str(tmp_path)
        ).collect()
        sql = "SELECT invoice_id, CAST(failed_at IS NOT NULL AS INT) FROM raw_invoices WHERE issued_at >= '2024-10-01'"
        assert_rows_equal(
            [(invoice_id, failed) for invoice_id, _, failed in rows], select(sql, large)
        )
        assert roc_auc(rows) >= max(
            0.67, read_quality_metrics(tmp_path)["rule"]["roc_auc"]
        )
        assert (
            abs(np.mean([probability - failed for _, probability, failed in rows]))
            <= 0.03
        )

    @pytest.mark.usefixtures("no_broadcast")
    def test_holdout_outcomes_do_not_leak_into_predictions(
        self, spark, odd_dir, tmp_path
    ):
        def mask_holdout_outcome(row):
            return (
                row
                if row["issued_at"] < AFTER_TRAINING
                else row | dict.fromkeys(["paid_at", "failed_at"])
            )

        data_dirs = odd_dir, write_modified_tables(
            tmp_path, {tables.INVOICES: mask_holdout_outcome}
        )
        original_df, masked_df = (
            queries.payment_failure_prediction(spark, path).drop("failed")
            for path in data_dirs
        )
        assert_rows_equal(original_df, masked_df)
        assert all(0 <= probability <= 1 for _, probability in original_df.collect())


class TestSatisfaction:
    def test_outperforms_mean_and_rule_baselines_on_holdout_quarter(
        self, spark, large, tmp_path
    ):
        rows = queries.csat_prediction(spark, large, model_dir=str(tmp_path)).collect()
        resolved_sql = """(SELECT *, if(csat BETWEEN 1 AND 5, csat, NULL) AS valid
            FROM raw_tickets WHERE resolved_at IS NOT NULL)"""
        expected = select(
            f"SELECT ticket_id, valid FROM {resolved_sql} WHERE created_at >= '2024-10-01'",
            large,
        )
        assert_rows_equal([(ticket_id, csat) for ticket_id, _, csat in rows], expected)
        [(train_mean,)] = select(
            f"SELECT avg(valid) FROM {resolved_sql} WHERE created_at < '2024-10-01'",
            large,
        )
        errors = np.array(
            [
                (predicted - csat, train_mean - csat)
                for _, predicted, csat in rows
                if csat
            ]
        )
        model_rmse, baseline_rmse = np.sqrt((errors**2).mean(axis=0))
        assert model_rmse <= min(
            0.8 * baseline_rmse, read_quality_metrics(tmp_path)["rule"]["rmse"]
        )
        assert read_quality_metrics(tmp_path)["model"]["rmse"] == pytest.approx(
            model_rmse
        )

    def test_holdout_ratings_do_not_leak_into_predictions(
        self, spark, odd_dir, tmp_path
    ):
        transforms = {
            tables.TICKETS: lambda row: (
                row if row["created_at"] < AFTER_TRAINING else row | {"csat": 1}
            )
        }
        data_dirs = odd_dir, write_modified_tables(tmp_path, transforms)
        original_df, low_csat_df = (
            queries.csat_prediction(spark, path).drop("csat") for path in data_dirs
        )
        assert_rows_equal(original_df, low_csat_df)
        assert all(1 <= predicted <= 5 for _, predicted in original_df.collect())


class TestSegments:
    def test_explains_most_variance_and_assigns_new_customers(
        self, spark, large, tmp_path
    ):
        result_df = queries.customer_segments(spark, large, model_dir=str(tmp_path))
        share_exprs = ", ".join(
            f"count(*) FILTER (event_name = '{column[:-6]}') / count(*)"
            for column in segments.SHARE_COLUMNS
        )
        expected_profiles = select(
            f"SELECT user_id, count(*), {share_exprs} FROM raw_events GROUP BY user_id",
            large,
        )
        assert_rows_equal(result_df.drop("segment"), expected_profiles)
        rows = np.array(result_df.select("segment", *segments.SHARE_COLUMNS).collect())
        clusters = [rows[rows[:, 0] == segment, 1:] for segment in range(4)]
        within_cluster_sse = sum(
            len(cluster) * cluster.var(axis=0).sum() for cluster in clusters
        )
        assert within_cluster_sse <= 0.45 * len(rows) * rows[:, 1:].var(axis=0).sum()

        summary = [
            (segment, len(cluster), *cluster.mean(axis=0).tolist())
            for segment, cluster in enumerate(clusters)
        ]
        assert_rows_equal(spark.read.parquet(str(tmp_path / "segments")), summary)
        new_profile_df = segments.build_usage_profiles(
            create_df(spark, tables.EVENTS, "e,new,2025-01-01,feature_used")
        )
        assert (
            segments.assign_segments(new_profile_df, str(tmp_path)).first().segment
            == max(summary, key=lambda row: row[3])[0]
        )

    @pytest.mark.parametrize("profiles", [1, 4, 5])
    def test_segment_count_is_capped_by_distinct_profiles(
        self, spark, tmp_path, profiles
    ):
        event_names = [
            "login",
            "other",
            "feature_used",
            "export_report",
            "dashboard_view",
        ][:profiles]
        rows = [
            (f"e{i}", f"u{i}", datetime(2024, 1, 1), name, None)
            for i, name in enumerate(event_names + ["login"] * 50)
        ]
        result_df = segments.customer_segments(
            create_df(spark, tables.EVENTS, rows), 4, str(tmp_path)
        )
        assert (
            result_df.select(*segments.SHARE_COLUMNS, "segment").distinct().count()
            == profiles
        )
        assert {row.segment for row in result_df.collect()} == set(
            range(min(profiles, 4))
        )


class TestForecast:
    def test_outperforms_trailing_mean_baseline(self, spark, large, tmp_path):
        rows = queries.dau_forecast(spark, large, model_dir=str(tmp_path)).collect()
        sql = "SELECT DISTINCT region, CAST(event_time AS DATE), user_id FROM raw_events JOIN raw_users USING (user_id)"
        dau = Counter((region, day) for region, day, _ in select(sql, large))
        trailing_totals = Counter(
            region
            for region, day in dau.elements()
            if date(2024, 11, 6) <= day <= date(2024, 12, 3)
        )
        assert len(rows) == 28 * len(trailing_totals) and all(
            actual == dau[region, day] for region, day, _, actual in rows
        )
        baseline_mae = np.mean(
            [
                abs(trailing_totals[region] / 28 - actual)
                for region, _, _, actual in rows
            ]
        )
        assert (
            np.mean([abs(forecast - actual) for _, _, forecast, actual in rows])
            <= 0.7 * baseline_mae
        )
        assert read_quality_metrics(tmp_path)["yardstick"]["mae"] == pytest.approx(
            baseline_mae
        )

    def test_future_events_do_not_leak_into_forecast(self, spark, samples, tmp_path):
        data_dir = str(samples / "sf0.01")
        censored_tables = {
            tables.USERS: select("FROM raw_users", data_dir),
            tables.EVENTS: select(
                "FROM raw_events WHERE event_time < '2024-12-04'", data_dir
            ),
        }
        original_df, censored_df = (
            queries.dau_forecast(spark, path)
            for path in (data_dir, write_tables(tmp_path, censored_tables))
        )
        assert_rows_equal(
            original_df.drop("actual_dau"), censored_df.drop("actual_dau")
        )

    def test_older_history_affects_forecast(self, spark, samples, tmp_path):
        data_dir = str(samples / "sf0.01")
        downsampled_tables = {
            tables.USERS: select("FROM raw_users", data_dir),
            tables.EVENTS: select(
                "FROM raw_events WHERE event_time >= '2024-06-01' OR hash(user_id) % 2 = 0",
                data_dir,
            ),
        }
        original_rows = queries.dau_forecast(
            spark, data_dir, model_dir=str(tmp_path / "model")
        ).collect()
        downsampled_rows = queries.dau_forecast(
            spark, write_tables(tmp_path, downsampled_tables)
        ).collect()
        assert sum(row.forecast_dau for row in original_rows) != pytest.approx(
            sum(row.forecast_dau for row in downsampled_rows)
        )
        metrics = read_quality_metrics(tmp_path / "model")
        assert metrics["model"]["mae"] <= 1.1 * metrics["yardstick"]["mae"]

    def test_sparse_history_produces_no_null_or_negative_forecasts(
        self, spark, odd_dir
    ):
        assert all(
            row.forecast_dau >= 0
            for row in queries.dau_forecast(spark, odd_dir).collect()
        )


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__ == queries.__name__],
)
def test_models_handle_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).count() == (
        3 if name == "churn_hazard_model" else 0
    )
