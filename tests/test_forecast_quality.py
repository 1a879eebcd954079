"""Test row coverage, invariants and accuracy, since models have no fixed expected output."""

import pytest

from slotcast.domain import HOLDOUT_MONTH
from slotcast.plans import forecasting
from slotcast.plans.shared_sql import DAYS_CTE, HAS_VOLUME_KEY, TREND_CTE
from slotcast.plans.steps import modelling
from tests.support import assert_no_rows, assert_same_query_results, fetch_one_row

NOVEMBER = "DATE '2020-11-01'"
DECEMBER = "DATE '2020-12-01'"
JANUARY = "DATE '2021-01-01'"
SLOT_KEY = "work_date, post_id, periods"


@pytest.fixture
def db(db):
    """Extend the job's result and input tables with the derived tables these tests need."""
    for name in ["slots", "calendar", "history_rows", "trend"]:
        db.sql(f"CREATE TABLE {name} AS WITH {TREND_CTE} FROM {name}")
    db.sql(f"CREATE TABLE days AS WITH {DAYS_CTE} FROM days")
    return db


def build_template_query(start: str, end: str) -> str:
    return f"""SELECT {SLOT_KEY} FROM slot_template JOIN calendar USING (work_date)
               WHERE work_date >= {start} AND work_date < {end}"""


def assert_one_value_per(db, value_col: str, *extra_keys: str) -> None:
    group_keys = ", ".join(["post_id", "periods", "wkd", *extra_keys])
    join_sql = "result JOIN calendar USING (work_date)"
    assert_no_rows(
        db,
        f"SELECT {group_keys} FROM {join_sql} GROUP BY ALL HAVING count(DISTINCT {value_col}) <> 1",
    )
    assert_no_rows(
        db, f"SELECT * FROM {join_sql} WHERE isfinite({value_col}::DOUBLE) IS NOT TRUE"
    )


def compute_holdout_error_ratio(
    db, predictions: str = "result", value_col: str = "amount"
) -> float:
    """Return the squared error on actuals from November onward, relative to a baseline of each post's earlier mean."""
    return fetch_one_row(
        db,
        f"""SELECT sum((s.amount - p.{value_col}) ** 2) / sum((s.amount - mean) ** 2)
            FROM {predictions} p JOIN slots s USING ({SLOT_KEY})
            JOIN (SELECT post_id, avg(amount) AS mean FROM slots WHERE work_date < {NOVEMBER} GROUP BY ALL)
                USING (post_id)""",
    )[0]


def compute_profile_distance_ratio(
    db, value_col: str = "amount", predictions: str = "result"
) -> float:
    """Return the squared distance from the historical profile, relative to a per-post mean baseline.

    December has no actuals, so historical means by post, slot and day type serve as a proxy.
    """
    return fetch_one_row(
        db,
        f"""WITH past AS (SELECT * FROM slots LEFT JOIN calendar USING (work_date) WHERE work_date < {DECEMBER})
            SELECT sum((usual - {value_col}) ** 2) / sum((usual - mean) ** 2)
            FROM {predictions} JOIN calendar USING (work_date)
            JOIN (SELECT post_id, periods, day_type, avg(amount) AS usual FROM past GROUP BY ALL)
                USING (post_id, periods, day_type)
            JOIN (SELECT post_id, avg(amount) AS mean FROM past GROUP BY ALL) USING (post_id)""",
    )[0]


@pytest.mark.job("slot_forecast")
def test_slot_forecast_covers_all_template_rows(db):
    assert_same_query_results(
        db,
        f"SELECT {SLOT_KEY}, amount IS NULL FROM result",
        f"""SELECT {SLOT_KEY}, work_date NOT IN (SELECT work_date FROM calendar) FROM slot_template
            WHERE work_date >= {DECEMBER}""",
    )
    assert_one_value_per(db, "amount")
    assert compute_profile_distance_ratio(db) <= 0.8


@pytest.mark.parametrize(
    "value",
    [
        pytest.param(
            "amount",
            id="forecast_next_month",
            marks=pytest.mark.job("forecast_next_month"),
        ),
        pytest.param(
            "amount",
            id="stream_score_slots",
            marks=pytest.mark.job("stream_score_slots"),
        ),
        pytest.param(
            "amount",
            id="stream_update_model",
            marks=pytest.mark.job("stream_update_model"),
        ),
        pytest.param(
            "prediction", id="predict_horizon", marks=pytest.mark.job("predict_horizon")
        ),
    ],
)
def test_december_forecast_tracks_historical_profiles(db, value):
    assert_same_query_results(
        db, f"SELECT {SLOT_KEY} FROM result", build_template_query(DECEMBER, JANUARY)
    )
    assert_one_value_per(db, value)
    assert compute_profile_distance_ratio(db, value) <= 0.8


@pytest.mark.job("network_slot_forecast")
def test_network_forecast_tracks_historical_profiles(db):
    assert_same_query_results(
        db, f"SELECT {SLOT_KEY} FROM result", build_template_query(DECEMBER, JANUARY)
    )
    assert_one_value_per(db, "amount")
    assert compute_profile_distance_ratio(db) <= 0.8


@pytest.mark.job("forecast_next_month")
def test_final_amounts_match_postprocessed_raw_predictions(db):
    assert_same_query_results(
        db,
        f"SELECT {SLOT_KEY}, amount, day_amount FROM result",
        f"""SELECT {SLOT_KEY}, trunc(greatest(raw_amount, 0))::BIGINT AS whole,
                   CASE WHEN day_template.post_id IS NOT NULL THEN sum(whole) OVER (PARTITION BY work_date, post_id) END
            FROM result LEFT JOIN day_template USING (work_date, post_id)""",
    )


@pytest.mark.job("forecast_next_month")
def test_final_model_is_trained_on_all_rows(spark, folders, db, tables):
    db.register("unsplit", modelling.predict_horizon(spark, folders[tables]).toArrow())
    assert_same_query_results(
        db, f"SELECT {SLOT_KEY}, raw_amount FROM result", "FROM unsplit"
    )


@pytest.mark.job("baseline_slot_forecast")
def test_calendar_only_model_beats_mean_baseline_on_holdout(db):
    assert_same_query_results(
        db, f"SELECT {SLOT_KEY} FROM result", build_template_query(NOVEMBER, DECEMBER)
    )
    assert_one_value_per(db, "amount")
    assert compute_holdout_error_ratio(db) <= 0.8


@pytest.mark.parametrize("tables", ["sample"])
@pytest.mark.job("baseline_slot_forecast")
def test_trend_model_beats_calendar_only_model_on_holdout(spark, folders, db, tables):
    db.register(
        "with_trend",
        forecasting.slot_forecast(
            spark, folders[tables], month=HOLDOUT_MONTH
        ).toArrow(),
    )
    assert compute_holdout_error_ratio(
        db, "(FROM with_trend WHERE amount IS NOT NULL)"
    ) < compute_holdout_error_ratio(db)


@pytest.mark.job("recursive_month_forecast")
def test_second_month_uses_first_month_forecast_as_lag_feature(db):
    assert_same_query_results(
        db, f"SELECT {SLOT_KEY} FROM result", build_template_query(NOVEMBER, JANUARY)
    )
    assert_same_query_results(
        db,
        "SELECT DISTINCT month(work_date), month_1 FROM result",
        f"""SELECT 11, month_1 FROM trend WHERE month_start = {NOVEMBER}
            UNION ALL SELECT 12, sum(amount) // count(*) FROM result WHERE work_date < {DECEMBER}""",
    )
    assert_one_value_per(db, "amount", "month(work_date)")
    assert_no_rows(db, "FROM result WHERE amount < 0")
    assert compute_holdout_error_ratio(db) <= 0.8


@pytest.mark.job("tune_slot_regressor")
def test_tuning_selects_candidate_with_lowest_holdout_error(db):
    valid_slots_sql = (
        "(SELECT * FROM slots JOIN calendar USING (work_date) WHERE wkd IS NOT NULL)"
    )
    assert_same_query_results(
        db,
        f"SELECT candidate, {SLOT_KEY}, amount FROM result",
        f"""SELECT unnest([1, 2, 3]), {SLOT_KEY}, amount FROM {valid_slots_sql}
            WHERE month_start = {NOVEMBER} AND post_id IN (SELECT post_id FROM {valid_slots_sql} WHERE work_date < {NOVEMBER})""",
    )
    assert_same_query_results(
        db,
        "SELECT DISTINCT candidate, chosen FROM result",
        """SELECT candidate, row_number() OVER (ORDER BY avg((amount - prediction) ** 2), candidate) = 1
           FROM result GROUP BY candidate""",
    )
    assert_one_value_per(db, "prediction", "candidate")
    assert (
        compute_holdout_error_ratio(db, "(FROM result WHERE chosen)", "prediction")
        <= 0.8
    )


@pytest.mark.job("biz_type_forecast")
def test_biz_type_forecasts_sum_to_slot_totals_and_beat_mean_baseline(db):
    db.sql(
        f"""CREATE TABLE sums AS SELECT {SLOT_KEY}, biz_type, coalesce(sum(amount), 0) AS actual
            FROM volume_history WHERE {HAS_VOLUME_KEY} GROUP BY ALL"""
    )
    assert_same_query_results(
        db,
        f"SELECT {SLOT_KEY}, biz_type FROM result",
        f"""SELECT {SLOT_KEY}, biz_type FROM ({build_template_query(NOVEMBER, DECEMBER)})
            JOIN (SELECT DISTINCT post_id, periods, biz_type FROM sums WHERE strftime(work_date, '%Y-%m') = '2020-10')
                USING (post_id, periods)""",
    )
    assert_no_rows(
        db,
        f"FROM result QUALIFY amount < 0 OR slot_amount <> sum(amount) OVER (PARTITION BY {SLOT_KEY})",
    )
    assert_one_value_per(db, "amount", "biz_type")
    (error_ratio,) = fetch_one_row(
        db,
        f"""SELECT sum((actual - amount) ** 2) / sum((actual - mean) ** 2)
            FROM result JOIN sums USING ({SLOT_KEY}, biz_type)
            JOIN (SELECT post_id, biz_type, avg(actual) AS mean FROM sums WHERE work_date < {NOVEMBER} GROUP BY ALL)
                USING (post_id, biz_type)""",
    )
    assert error_ratio <= 0.8


@pytest.mark.job("quantile_slot_forecast")
def test_quantiles_cover_holdout_totals(db):
    assert_same_query_results(
        db, f"SELECT {SLOT_KEY} FROM result", build_template_query(NOVEMBER, DECEMBER)
    )
    assert_no_rows(db, "FROM result WHERE NOT (0 <= p10 AND p10 <= p50 AND p50 <= p90)")
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    for name in quantiles:
        assert_one_value_per(db, name)
    (pooled_quantiles,) = fetch_one_row(
        db,
        f"SELECT quantile_cont(amount, [0.1, 0.5, 0.9]) FROM slots WHERE work_date < {NOVEMBER}",
    )

    def build_pinball_loss_sql(forecasts) -> str:
        pairs = zip(forecasts, quantiles.values())
        losses = (
            f"greatest({q} * (amount - {p}), {q - 1} * (amount - {p}))"
            for p, q in pairs
        )
        return f"sum({' + '.join(losses)})"

    fraction_below, fraction_above, loss_ratio = fetch_one_row(
        db,
        f"""SELECT avg((amount < p10)::INT), avg((amount > p90)::INT),
                   {build_pinball_loss_sql(quantiles)} / {build_pinball_loss_sql(f"{value}::DOUBLE" for value in pooled_quantiles)}
            FROM result JOIN slots USING ({SLOT_KEY})
            WHERE post_id IN (SELECT post_id FROM slots WHERE work_date < {NOVEMBER})""",
    )
    assert fraction_below <= 0.25
    assert fraction_above <= 0.3
    assert loss_ratio <= 0.6


@pytest.mark.job("post_daily_forecast")
def test_daily_models_beat_mean_baseline_on_holdout(db):
    db.sql(
        f"SELECT post_id, avg(amount) AS mean FROM days WHERE work_date < {NOVEMBER} GROUP BY 1"
    ).create("means")
    assert_same_query_results(
        db,
        "SELECT work_date, post_id, amount >= 0 FROM result",
        """SELECT work_date, post_id, isfinite(mean) FROM day_template LEFT JOIN means USING (post_id)
           WHERE month(work_date) = 11""",
    )
    (error_ratio,) = fetch_one_row(
        db,
        """SELECT sum(abs(days.amount - result.amount)) / sum(abs(days.amount - mean))
           FROM result JOIN days USING (work_date, post_id) JOIN means USING (post_id)""",
    )
    assert error_ratio <= 0.6


@pytest.mark.job("fit_slot_regressor")
def test_trend_model_beats_mean_baseline_on_validation_split(db):
    assert_same_query_results(
        db,
        f"SELECT {SLOT_KEY}, amount FROM result",
        f"SELECT {SLOT_KEY}, amount FROM history_rows",
    )
    assert_one_value_per(db, "prediction", "date_trunc('month', work_date)")
    (error_ratio,) = fetch_one_row(
        db,
        """SELECT sum((amount - prediction) ** 2) / sum((amount - mean) ** 2) FROM result
           JOIN (SELECT post_id, avg(amount) AS mean FROM result WHERE split = 'train' GROUP BY ALL) USING (post_id)
           WHERE split = 'validation'""",
    )
    assert error_ratio <= 0.8


@pytest.mark.job("fit_regressor")
def test_both_splits_are_scored(db):
    history_sql = f"slots JOIN calendar USING (work_date) WHERE work_date < {DECEMBER}"
    row_count, variance = fetch_one_row(
        db, f"SELECT count(*), var_pop(amount) FROM {history_sql}"
    )
    assert fetch_one_row(db, "SELECT count(*), sum(row_count) FROM result") == (
        2,
        row_count,
    )
    assert_no_rows(db, f"FROM result WHERE mse >= 0.6 * {variance}")


@pytest.mark.job("learning_curve")
def test_learning_curve_mse_decreases_in_both_splits(db):
    """All checkpoints use the final post encoding, so any error reduction comes from boosting."""
    assert_same_query_results(
        db,
        "SELECT checkpoint, split, row_count FROM result",
        """WITH posts AS (SELECT count(*) AS n, round(n / 5)::BIGINT AS held_out FROM history_rows GROUP BY post_id)
           SELECT unnest(range(1, 51)), 'validation', sum(held_out) FROM posts
           UNION ALL SELECT unnest(range(1, 51)), 'train', sum(n - held_out) FROM posts""",
    )
    (variance,) = fetch_one_row(db, "SELECT var_pop(amount) FROM history_rows")
    mse_by_split = db.sql(
        "SELECT arg_min(mse, checkpoint), arg_max(mse, checkpoint) FROM result GROUP BY split"
    )
    for initial_mse, final_mse in mse_by_split.fetchall():
        assert final_mse < initial_mse
        assert final_mse < 0.6 * variance


@pytest.mark.job("feature_importance")
def test_post_slot_and_day_type_outrank_lag_features(db):
    ranking = [
        feature
        for (feature,) in db.sql(
            "SELECT feature FROM result ORDER BY position"
        ).fetchall()
    ]
    assert set(ranking[:3]) == {"post_id", "periods", "wkd"}
    assert sorted(ranking[3:]) == [f"month_{lag}" for lag in range(1, 7)]
    assert fetch_one_row(db, "SELECT sum(share) FROM result") == (pytest.approx(1),)
