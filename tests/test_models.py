"""Tests for model accuracy on held-out data and model behavior on edge-case input."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, when

from tallyboard import WORKITEM_SCHEMA, read_table
from tallyboard.models import activity, finish, outcomes, portfolio, suggestions
from tallyboard.periods import FORECAST_FROM, SCORE_FROM
from tests.helpers import assert_rows, log, moment, save, settings, stages_run, table


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, samples):
    return samples / request.param


@pytest.fixture(params=["awkward", "empty"])
def odd_folder(request):
    return request.getfixturevalue(request.param)


def read_pandas_table(folder, name: str) -> pd.DataFrame:
    return pd.read_parquet(folder / f"{name}.parquet")


def test_predicted_time_beats_median_baseline(spark, folder):
    train_pdf = read_pandas_table(folder, "workitem").query(
        "stage == 'Done' and createddate < @SCORE_FROM"
    )
    scored = (
        outcomes.predict_logged_time(spark, folder).toPandas().query("stage == 'Done'")
    )
    mae = (scored.predicted_time - scored.logged_time).abs().mean()
    assert (
        mae <= 0.75 * (train_pdf.logged_time.median() - scored.logged_time).abs().mean()
    )


def test_overdue_risk_meets_auc_threshold(spark, folder):
    scored = outcomes.predict_overdue(spark, folder).toPandas()
    num_overdue = scored.overdue.sum()
    num_on_time = (~scored.overdue).sum()
    auc = (
        scored.risk.rank()[scored.overdue].mean() - (num_overdue + 1) / 2
    ) / num_on_time
    assert auc >= 0.72


@pytest.mark.parametrize(
    ("model", "answer"),
    [(outcomes.predict_time, "predicted_time"), (outcomes.score_lateness, "risk")],
)
def test_predictions_have_no_target_leakage(spark, samples, model, answer):
    items = read_table(spark, samples / "sf0.001", "workitem")
    is_scored = col("createddate") >= SCORE_FROM
    outcome = {"stage": "Done", "status": "Done", "logged_time": 77.0, "overdue": True}
    overrides = {
        name: when(is_scored, value).otherwise(items[name])
        for name, value in outcome.items()
    }
    expected = model(items, SCORE_FROM).select("id", answer)
    assert_rows(
        model(items.withColumns(overrides), SCORE_FROM).select("id", answer), expected
    )


def test_every_scoring_row_gets_valid_time_and_risk(spark, odd_folder):
    expected_ids = Counter(
        read_pandas_table(odd_folder, "workitem").query("createddate >= @SCORE_FROM").id
    )
    times = outcomes.predict_logged_time(spark, odd_folder).collect()
    risks = outcomes.predict_overdue(spark, odd_folder).collect()
    assert (
        Counter(row.id for row in times if 0 <= row.predicted_time < math.inf)
        == expected_ids
    )
    assert Counter(row.id for row in risks if 0 <= row.risk <= 1) == expected_ids


def test_models_return_defaults_without_training_data(spark):
    items = table(
        spark, WORKITEM_SCHEMA, [{"id": "a", "createddate": moment(SCORE_FROM)}]
    )
    assert outcomes.predict_time(items, SCORE_FROM).first().predicted_time == 0
    assert outcomes.score_lateness(items, SCORE_FROM).first().risk == 0.5
    assert suggestions.suggest_types(items, SCORE_FROM).first().suggested_type is None
    updates = log(spark, save(1, "a", None, createddate=moment(SCORE_FROM)))
    assert suggestions.suggest_assignees(updates, SCORE_FROM).isEmpty()


def test_models_handle_constant_features(spark):
    base_row = {
        "id": "a",
        "createddate": moment("2023-01-01"),
        "stage": "Done",
        "workitemtypeid": "bug",
    }
    rows = [
        base_row | {"logged_time": 1.0 + overdue, "overdue": overdue}
        for overdue in (True, False)
    ]
    items = table(
        spark, WORKITEM_SCHEMA, [*rows, {"id": "b", "createddate": moment(SCORE_FROM)}]
    )
    assert 1 <= outcomes.predict_time(items, SCORE_FROM).first().predicted_time <= 2
    assert outcomes.score_lateness(items, SCORE_FROM).first().risk == pytest.approx(0.5)
    assert suggestions.suggest_types(items, SCORE_FROM).first().suggested_type == "bug"


def test_suggested_types_beat_majority_class_baseline(spark, folder):
    labeled = (
        suggestions.suggest_item_type(spark, folder)
        .toPandas()
        .dropna(subset="workitemtypeid")
    )
    baseline_accuracy = labeled.workitemtypeid.value_counts(normalize=True).max()
    assert (
        labeled.suggested_type == labeled.workitemtypeid
    ).mean() >= baseline_accuracy + 0.25


def test_type_suggestion_uses_full_text_and_ignores_case(spark):
    base_row = {"id": "old", "createddate": moment("2023-01-01")}
    train_rows = [base_row | {"description": "crash", "workitemtypeid": "bug"}]
    train_rows += [base_row | {"description": "wish", "workitemtypeid": "story"}] * 2
    scoring_rows = [
        {"id": "long", "description": ". " * 30_000 + "CRASH"},
        {"id": "blank"},
    ]
    suggested = suggestions.suggest_types(
        table(spark, WORKITEM_SCHEMA, train_rows + scoring_rows), SCORE_FROM
    )
    assert_rows(suggested, [("long", None, "bug"), ("blank", None, "story")])


def test_assignee_hit_rate_is_on_par_with_project_top_three_baseline(spark, folder):
    updates = read_pandas_table(folder, "workitem_updates")
    sorted_updates = updates.sort_values(
        ["updateddate", "update_id"], na_position="first"
    )
    items = sorted_updates.drop_duplicates("id", keep="last").dropna(subset="assignee")
    item_counts = (
        items.query("createddate < @SCORE_FROM")
        .groupby(["projectid", "assignee"])
        .size()
    )
    top_assignees = set(
        item_counts.sort_values(ascending=False).groupby("projectid").head(3).index
    )
    holdout = items.query("createddate >= @SCORE_FROM")

    rows = suggestions.suggest_assignee(spark, folder).collect()
    hits = {(row.id, row.suggested_assignee) for row in rows} & set(
        zip(holdout.id, holdout.assignee)
    )
    assert len(hits) >= 0.95 * sum(
        pair in top_assignees for pair in zip(holdout.projectid, holdout.assignee)
    )


def test_assignee_suggestions_fall_back_to_tenant_then_global(spark):
    assignments = [
        ("p", "t", "ann"),
        ("q", "t", "bo"),
        *[("r", "u", "cy")] * 3,
        ("r", "u", "al"),
    ]
    base_row = {"createddate": moment("2023-01-01")}
    history = [
        save(
            n,
            str(n),
            None,
            projectid=project,
            tenantid=tenant,
            assignee=name,
            **base_row,
        )
        for n, (project, tenant, name) in enumerate(assignments)
    ]
    updates = log(spark, *history, save(9, "new", None, createddate=moment(SCORE_FROM)))
    expected = [("new", 1, "ann"), ("new", 2, "bo"), ("new", 3, "cy")]
    assert_rows(suggestions.suggest_assignees(updates, SCORE_FROM), expected)


def test_activity_forecast_halves_mean_baseline_error(spark, samples):
    updates = read_pandas_table(samples / "sf0.1", "workitem_updates")
    recent_counts = updates.query(
        "'2023-09-12' <= updateddate < @FORECAST_FROM"
    ).status.value_counts()
    forecast = activity.forecast_daily_status_counts(
        spark, samples / "sf0.1"
    ).toPandas()
    baseline = forecast.status.map(recent_counts / 28).fillna(0)
    assert (
        len(forecast)
        == 14 * updates.query("updateddate < @FORECAST_FROM").status.nunique()
    )
    error = (forecast.forecast_count - forecast.actual_count).abs().sum()
    assert error <= 0.5 * (baseline - forecast.actual_count).abs().sum()


def test_activity_forecast_has_no_lookahead_leakage(spark, awkward):
    updates = read_table(spark, awkward, "workitem_updates")
    with_future_data, without_future_data = (
        activity.forecast_counts(df, FORECAST_FROM, 14).drop("actual_count")
        for df in (updates, updates.where(col("updateddate") < FORECAST_FROM))
    )
    assert_rows(with_future_data, without_future_data)


def test_project_clusters_meet_explained_variance_threshold(spark, folder):
    projects = (
        portfolio.cluster_projects(spark, folder).toPandas().set_index("projectid")
    )
    items = (
        read_pandas_table(folder, "workitem")
        .eval("done = stage == 'Done'")
        .groupby("projectid")
    )
    expected = pd.concat(
        [items.size(), items.done.mean(), items.overdue.mean()], axis=1
    )
    assert np.allclose(
        projects.drop(columns="cluster_no").loc[expected.index], expected
    )

    features = projects.drop(columns="cluster_no").assign(
        item_count=np.log(projects.item_count)
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(projects.cluster_no).transform("mean")
    assert set(projects.cluster_no) == {0, 1, 2, 3}
    assert (residuals**2).sum().sum() <= 0.55 * (scaled**2).sum().sum()


@pytest.mark.parametrize("abandoned_share", [0, 0.3])
def test_finish_prediction_interval_has_about_80_percent_coverage(
    spark, abandoned_share
):
    rng = random.Random(0)
    today = datetime(2023, 10, 1)
    updates, finish_dates = [], defaultdict(list)
    for item_id in range(24_000):
        project = f"p{item_id % 200}"
        start = today - timedelta(rng.uniform(0, 400))
        transitions = {"Doing": start}
        if rng.random() >= abandoned_share:
            transitions["Done"] = start + timedelta(rng.weibullvariate(10, 1.5))
        for stage, updated_at in transitions.items():
            values = {"projectid": project, "status": "In-Progress", "stage": stage}
            updates.append(
                save(len(updates), str(item_id), updated_at.isoformat(), **values)
            )
            if updated_at >= today:
                finish_dates[project].append(updated_at.date())

    empty_items = table(spark, WORKITEM_SCHEMA)
    rows = finish.forecast_completion(
        log(spark, *updates), empty_items, today.date()
    ).collect()
    actual_done = sum(map(len, finish_dates.values()))
    assert sum(row.expected_done for row in rows) == pytest.approx(actual_done, rel=0.1)
    with_actuals = [
        (row, max(finish_dates[row.projectid]))
        for row in rows
        if row.projectid in finish_dates
    ]
    assert len(with_actuals) == len(finish_dates)
    covered = [
        row.earliest_finish <= actual <= row.latest_finish
        for row, actual in with_actuals
    ]
    on_time = [actual <= row.likely_finish for row, actual in with_actuals]
    assert 0.72 <= np.mean(covered) <= 0.92 and 0.4 <= np.mean(on_time) <= 0.65


@pytest.mark.parametrize(
    ("report", "answer"),
    [
        (suggestions.suggest_item_type, "suggested_type"),
        (suggestions.suggest_assignee, "suggested_assignee"),
        (activity.forecast_daily_status_counts, "forecast_count"),
        (portfolio.cluster_projects, "cluster_no"),
        (finish.forecast_project_finish, "likely_finish"),
    ],
)
def test_edge_case_rows_get_non_null_predictions(
    spark, odd_folder, empty, report, answer
):
    predictions = [row[answer] for row in report(spark, odd_folder).collect()]
    assert None not in predictions and bool(predictions) == (odd_folder != empty)


TRAINING_ITEM = {"id": "old", "createddate": moment("2023-01-01"), "stage": "Done"}
SCORING_ITEM = {"createddate": moment(SCORE_FROM)}


def test_type_suggestion_supports_600_classes(spark):
    labeled_rows = [
        {"name": f"fix word{n}", "workitemtypeid": f"type{n}"} for n in range(600)
    ]
    items = table(
        spark,
        WORKITEM_SCHEMA,
        [base | row for base in (TRAINING_ITEM, SCORING_ITEM) for row in labeled_rows],
    )
    suggested = suggestions.suggest_types(items, SCORE_FROM)
    assert suggested.where("suggested_type = workitemtypeid").count() == 600


def test_predicted_time_reflects_every_category_and_large_estimates(spark):
    estimates = [
        {
            "id": f"{n:02}",
            "workflowid": str(n),
            "hours": hours,
            "logged_time": hours * (1 + n / 9),
        }
        for n in range(40)
        for hours in (2.0, 8.0, 30.0)
    ]
    outliers = [{"id": "huge", "hours": 6000.0}, {"id": "unknown", "hours": 9999.0}]
    rows = [
        *(TRAINING_ITEM | row for row in estimates),
        *(SCORING_ITEM | row for row in estimates[::3] + outliers),
    ]
    predicted = outcomes.predict_time(table(spark, WORKITEM_SCHEMA, rows), SCORE_FROM)
    *category_preds, huge_pred, unknown_pred = (
        predicted.orderBy("id").toPandas().predicted_time
    )
    assert (
        np.all(np.diff(category_preds) > 0) and huge_pred > 6000 and unknown_pred < 100
    )


def test_overdue_risk_distinguishes_one_and_two_year_planned_durations(spark):
    def make_item(base: dict, days: int) -> dict:
        return base | {
            "due_date": base["createddate"] + timedelta(days),
            "overdue": days < 500,
        }

    rows = [
        make_item(base, days)
        for base in (*[TRAINING_ITEM] * 10, SCORING_ITEM)
        for days in (400, 730)
    ]
    risks = outcomes.score_lateness(
        table(spark, WORKITEM_SCHEMA, rows), SCORE_FROM
    ).collect()
    assert [round(row.risk) for row in risks] == [row.overdue for row in risks]


def test_activity_forecast_uses_thirteen_week_old_history(spark):
    updates = log(spark, save(1, "a", "2023-07-10", status="Open"))
    forecast = activity.forecast_counts(updates, FORECAST_FROM, 7)
    assert forecast.orderBy(desc("forecast_count")).first().report_day.weekday() == 0
    assert forecast.where("forecast_count > 0").count() == 7


def test_finish_forecast_handles_slow_reopened_and_stale_items(spark):
    today = datetime(2023, 10, 1)
    transitions = [
        *((f"slow{n}", 1600, "Doing") for n in range(9)),
        *((f"slow{n}", 100, "Done") for n in range(9)),
        *(
            ("reopened", days_ago, stage)
            for days_ago, stage in ((400, "Doing"), (399, "Done"), (9, "Doing"))
        ),
        ("young", 33, "Doing"),
        ("hopeless", 2000, "Doing"),
    ]
    updates = [
        save(
            n,
            item,
            (today - timedelta(days_ago)).isoformat(),
            projectid=item,
            stage=stage,
        )
        for n, (item, days_ago, stage) in enumerate(transitions)
    ]
    forecast = finish.forecast_completion(
        log(spark, *updates), table(spark, WORKITEM_SCHEMA), today.date()
    )
    days = {
        row[0]: [(day - today.date()).days for day in row[-3:]]
        for row in forecast.collect()
    }
    assert days["young"][:2] == [1467, 1467] and days["reopened"][:2] == [1100, 1100]
    assert 0 < days["hopeless"][0] < days["hopeless"][1] < days["hopeless"][2]


def test_finish_forecast_memory_per_project_is_bounded(spark):
    def measure_peak_memory(num_projects: int) -> int:
        id_col = col("id").cast("string")
        ids_df = spark.range(0, num_projects, 1, 1).select(
            id_col.alias("id"), id_col.alias("projectid")
        )
        started_df = log(spark, save(1, "", "2023-06-01", stage="Doing")).drop(
            *ids_df.columns
        )
        updates = ids_df.crossJoin(started_df)
        empty_items = table(spark, WORKITEM_SCHEMA)
        with settings(spark, {"spark.sql.shuffle.partitions": "1"}), stages_run(
            spark
        ) as stages:
            assert (
                len(
                    finish.forecast_completion(
                        updates, empty_items, "2023-10-01"
                    ).collect()
                )
                == num_projects
            )
        return max(stage.peakExecutionMemory() for stage in stages)

    assert measure_peak_memory(10_000) - measure_peak_memory(10) < 10_000 * 1024


def test_long_running_item_determines_project_earliest_finish(spark):
    today = datetime(2023, 10, 1)
    items = [
        *[("fast", {50: "Doing", 49: "Done"})] * 400,
        *[("slow", {200: "Doing", 100: "Done"})] * 8000,
        ("fast", {10: "Doing"}),
        ("fast", {300: "Doing"}),
    ]
    updates = [
        save(
            n,
            str(n),
            (today - timedelta(days_ago)).isoformat(),
            projectid=project,
            stage=stage,
        )
        for n, (project, transitions) in enumerate(items)
        for days_ago, stage in transitions.items()
    ]
    forecast = finish.forecast_completion(
        log(spark, *updates), table(spark, WORKITEM_SCHEMA), today.date()
    )
    assert (forecast.first().earliest_finish - today.date()).days == 90
