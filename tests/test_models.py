"""Tests for model accuracy on held-out data and for approximation error against exact values."""

import math
import random
from datetime import date

import numpy as np
import pytest

from pitchlog.analytics import queries as analytics
from pitchlog.events.queries import pass_preview
from pitchlog.functions.football import BALL_ACTIONS
from pitchlog.models import action_values, chances, forecast, scouting
from pitchlog.models import queries as models
from pitchlog.plain_sql import load_sql
from pitchlog.sources.reports import REPORT_FOLDER_SETTING, read_reports
from pitchlog.sources.tables import read_table
from tests.support.brute_force import group_rows
from tests.support.compare import assert_rows, collect_rows, query_duckdb
from tests.support.made_up_tables import create_events_df, create_input_df

TRAINING_DAY = date(2024, 6, 30)
TEST_DAY = date(2024, 7, 1)


def log_loss(labels: np.ndarray, predicted: np.ndarray | float) -> float:
    return -np.log(np.where(labels, predicted, 1 - predicted)).mean()


@pytest.mark.parametrize(
    ("model", "label", "chance", "gain"),
    [
        (chances.expected_goals, "is_goal", "xg", 0.04),
        (chances.pass_completion, "completed", "chance", 0.03),
    ],
)
def test_probability_models_beat_base_rate_on_held_out_seasons(
    spark, large_dir, model, label, chance, gain
):
    scored = model(read_table(spark, large_dir, "match_events"))
    pdf = scored.rows.select("is_test", label, chance).toArrow().to_pandas()
    test = pdf[pdf.is_test]
    loss = log_loss(test[label], test[chance])
    baseline = log_loss(test[label], pdf[~pdf.is_test][label].mean())
    assert pdf[chance].between(0, 1, inclusive="neither").all()
    assert loss <= (1 - gain) * baseline
    assert (scored.evaluation.loss, scored.evaluation.baseline_loss) == pytest.approx(
        (loss, baseline)
    )


def shot(event_type: str, x: float | None, match_date: date | None) -> dict:
    return {
        "event_type": event_type,
        "start_x": x,
        "start_y": 50.0,
        "match_date": match_date,
        "player_id": 9.0,
    }


def test_held_out_labels_do_not_leak_into_training(spark):
    training = [shot("Goal", 100.0, TRAINING_DAY), shot("Shot", 0.0, TRAINING_DAY)] * 10
    invalid_shots = [
        shot("Goal", None, TEST_DAY),
        shot("Goal", 100.1, TEST_DAY),
        shot("Goal", 90.0, None),
    ]

    def predict_xg(test_event_type: str) -> list[float]:
        events = create_events_df(
            spark, [*training, shot(test_event_type, 90.0, TEST_DAY), *invalid_shots]
        )
        return [
            row.xg
            for row in chances.expected_goals(events).rows.orderBy("id").collect()
        ]

    predictions = predict_xg("Goal")
    assert predictions == pytest.approx(predict_xg("Shot"))
    assert len(predictions) == 21
    assert 0 < predictions[1] < predictions[20] < predictions[0] < 1


def test_single_class_training_rates_players_against_probability_of_one_half(spark):
    events = create_events_df(
        spark, [shot("Shot", 9.0, TRAINING_DAY), *[shot("Goal", 9.0, TEST_DAY)] * 4]
    )
    rated = chances.compare_actual_to_expected(
        chances.expected_goals(events).rows, "is_goal", "xg"
    )
    assert sorted(map(tuple, rated.collect())) == [
        (2023, 9.0, 1, 0, 0.5, -0.5, -1.0),
        (2024, 9.0, 4, 4, 2.0, 2.0, 2.0),
    ]


@pytest.mark.parametrize("query", [models.finishing_ratings, models.passing_ratings])
def test_expected_and_actual_totals_match_on_training_seasons(spark, data_dir, query):
    training = [
        row for row in query(spark, data_dir).collect() if row.season < TEST_DAY.year
    ]
    assert sum(row.expected for row in training) == pytest.approx(
        sum(row.successes for row in training), rel=0.05
    )


def test_forecast_is_not_materially_worse_than_baseline(spark, large_dir):
    events, headers = (
        read_table(spark, large_dir, name) for name in ("match_events", "match_headers")
    )
    scored = forecast.forecast_outcomes(events, headers)
    rows = collect_rows(scored.rows)
    assert all(
        math.isclose(row["p_home"] + row["p_draw"] + row["p_away"], 1) for row in rows
    )
    assert scored.evaluation.loss == pytest.approx(
        np.mean([-math.log(row[f"p_{row['winner']}"]) for row in rows])
    )
    assert scored.evaluation.loss <= 1.05 * scored.evaluation.baseline_loss


def test_forecast_learns_team_strength_from_prior_dates_only(spark):
    rng, events, headers = random.Random(2), [], []
    for match_id in range(400):
        home, away = rng.sample(range(1, 9), 2)
        headers.append(
            {
                "header_id": match_id,
                "match_id": match_id,
                "home_team_id": home,
                "away_team_id": away,
            }
        )
        match = {
            "match_id": match_id,
            "match_date": date.fromordinal(TEST_DAY.toordinal() + match_id // 4 - 70),
        }
        goals = [
            team for team in (home, away) for _ in range(4) if rng.random() < team / 10
        ]
        events += [
            match,
            *({**match, "event_type": "Goal", "team_id": team} for team in goals),
        ]

    def run_forecast(rows: list[dict]):
        events_df = create_events_df(spark, rows)
        return forecast.forecast_outcomes(
            events_df, create_input_df(spark, "match_headers", headers)
        )

    scored = run_forecast(events)
    assert scored.evaluation.loss < 0.9 * scored.evaluation.baseline_loss
    last_day_goals = [{**match, "event_type": "Goal", "team_id": away}] * 30
    assert_rows(
        run_forecast(events + last_day_goals).rows.drop("winner"),
        collect_rows(scored.rows.drop("winner")),
    )


def test_action_values_reward_goals_and_interceptions(spark, large_dir):
    scored = action_values.value_actions(read_table(spark, large_dir, "match_events"))
    assert scored.evaluation.loss < 0.95 * scored.evaluation.baseline_loss
    pdf = scored.rows.toArrow().to_pandas()
    pdf["value"] = pdf.offensive_value + pdf.defensive_value
    means = pdf.groupby("event_type").value.mean()
    assert means["Goal"] > 0.5 > means["Interception"] > 0 > means["Shot"]
    rated = collect_rows(action_values.rate_players(scored.rows))
    assert sum(row["total_value"] for row in rated) == pytest.approx(
        pdf.dropna(subset="player_id").value.sum()
    )


def test_similar_players_has_high_recall(spark, large_dir):
    cells_sql = f"""SELECT player_id, least(floor(start_x / 20), 4)::INT * 5 + least(floor(start_y / 20), 4)::INT AS cell
        FROM match_events WHERE player_id IS NOT NULL AND event_type IN {BALL_ACTIONS}
        AND start_x BETWEEN 0 AND 100 AND start_y BETWEEN 0 AND 100"""
    players = query_duckdb(
        large_dir,
        f"SELECT player_id, list(cell) AS cells FROM ({cells_sql}) GROUP BY 1 HAVING count(*) >= 20",
    )
    player_index = {player["player_id"]: index for index, player in enumerate(players)}
    profiles = np.array(
        [np.bincount(player["cells"], minlength=25) for player in players]
    )
    unit_vectors = profiles / np.linalg.norm(profiles, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
    actual = models.similar_players(spark, large_dir).toArrow().to_pandas()
    query_indices = actual.player_id.map(player_index)
    neighbour_indices = actual.neighbour_id.map(player_index)
    assert len(actual) == 5 * len(players)
    assert np.allclose(actual.similarity, cosines[query_indices, neighbour_indices])
    assert (
        np.mean(actual.similarity >= np.sort(cosines)[query_indices, -5] - 1e-9) >= 0.95
    )


def test_role_clusters_explain_most_of_the_variance(spark, large_dir):
    players = models.player_role_clusters(spark, large_dir).toArrow().to_pandas()
    features = players[["mean_x", "mean_y", "shot_share", "defence_share"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(players.role_no).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert (
        squared_distances[np.arange(len(scaled)), players.role_no].sum()
        <= 0.35 * (scaled**2).sum().sum()
    )
    assert np.mean(squared_distances.argmin(axis=1) == players.role_no) >= 0.95


@pytest.mark.parametrize("places", [[50.0], [50.0] * 8, [10.0, 90.0]])
def test_clustering_handles_fewer_distinct_profiles_than_roles(spark, places):
    shots = [
        {**shot("Shot", x, TEST_DAY), "player_id": float(player)}
        for player, x in enumerate(places)
    ]
    roles = [
        row.role_no
        for row in scouting.cluster_player_roles(
            create_events_df(spark, shots * scouting.MIN_ACTIONS)
        ).collect()
    ]
    assert (len(roles), len(set(roles))) == (len(places), len(set(places)))


def test_models_and_previews_report_metrics(spark, data_dir, tmp_path):
    session = spark.newSession()
    session.conf.set(REPORT_FOLDER_SETTING, str(tmp_path))
    shots = (
        models.expected_goals_model(session, data_dir)
        .where("is_test")
        .toArrow()
        .to_pandas()
    )
    pass_preview(session, data_dir)
    metrics = dict(read_reports(session).select("subject", "figures").collect())
    assert metrics["preview of Pass"] == {"rows": 1000, "columns": 17}
    assert metrics["model of is_goal"]["loss"] == pytest.approx(
        log_loss(shots.is_goal, shots.xg)
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_plus_minus_solves_the_normal_equations(request, spark, tables):
    tables = request.getfixturevalue(tables)
    results = query_duckdb(tables, load_sql("analytics", "match_results"))
    minutes_by_match = group_rows(
        query_duckdb(tables, load_sql("analytics", "player_minutes")), "match_id"
    )
    stints = [
        {**stint, "row": row_index, "sign": sign}
        for row_index, result in enumerate(results)
        for stint in minutes_by_match.get(result["match_id"], [])
        for side, sign in (("home", 1), ("away", -1))
        if stint["team_id"] == result[f"{side}_team_id"] and stint["minutes_played"]
    ]
    players = sorted(group_rows(stints, "player_id").items())
    design = np.column_stack(
        [np.zeros((len(results), len(players))), np.ones(len(results))]
    )
    for column_index, (_, player_stints) in enumerate(players):
        for stint in player_stints:
            design[stint["row"], column_index] += (
                stint["sign"] * min(stint["minutes_played"], 90) / 90
            )
    margins = np.array(
        [result["home_goals"] - result["away_goals"] for result in results]
    )
    *ratings, intercept = np.linalg.solve(
        design.T @ design + np.diag([10] * len(players) + [1e-12]), design.T @ margins
    )

    actual = sorted(models.player_plus_minus(spark, tables).collect())
    expected = [
        (player, len(group_rows(rows, "row")), sum(s["minutes_played"] for s in rows))
        for player, rows in players
    ]
    assert [row[:3] for row in actual] == expected
    assert [row.rating for row in actual] == pytest.approx(ratings, abs=1e-3)
    assert [row.home_edge for row in actual] == pytest.approx(
        [intercept] * len(actual), abs=1e-3
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_finish_probabilities_sum_to_one_per_team_and_position(request, spark, tables):
    tables = request.getfixturevalue(tables)
    odds = models.season_finish_odds(spark, tables).toArrow().to_pandas()
    num_teams = len(query_duckdb(tables, load_sql("analytics", "league_standings")))
    for key in ("team_id", "place"):
        assert odds.groupby(
            ["competition_id", "season", key]
        ).chance.sum().tolist() == pytest.approx([1] * num_teams)


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir"])
def test_approx_distinct_players_is_within_tolerance(request, spark, tables):
    tables = request.getfixturevalue(tables)
    exact_rows = query_duckdb(
        tables,
        """SELECT event_type, year(match_date - INTERVAL 6 MONTH) AS season, count(*) AS events,
                  count(DISTINCT player_id) AS players
           FROM match_events WHERE player_id IS NOT NULL AND event_type IS NOT NULL AND match_date IS NOT NULL
           GROUP BY GROUPING SETS ((event_type, season), (event_type))""",
    )
    approx_rows = analytics.approx_distinct_players(spark, tables).collect()
    estimates = {(row.event_type, row.season): row for row in approx_rows}
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        estimate = estimates[row["event_type"], row["season"]]
        assert (estimate.events, estimate.players) == (
            row["events"],
            pytest.approx(row["players"], rel=0.03),
        )


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir"])
def test_pass_length_quantiles_are_within_rank_tolerance(request, spark, tables):
    tables = request.getfixturevalue(tables)
    lengths_sql = f"""SELECT team_id, qualifier_value::DOUBLE AS length
        FROM ({load_sql("events", "qualifier_entries")}) JOIN match_events USING (id)
        WHERE event_type = 'Pass' AND team_id IS NOT NULL AND qualifier_key = 'Length'
        AND regexp_full_match(qualifier_value, '-?[0-9]+([.][0-9]+)?')"""
    teams = group_rows(query_duckdb(tables, lengths_sql), "team_id")
    estimates = collect_rows(analytics.approx_pass_length_quantiles(spark, tables))
    assert {row["team_id"]: row["passes"] for row in estimates} == {
        team: len(rows) for team, rows in teams.items()
    }
    for row in estimates:
        lengths = np.array([pass_row["length"] for pass_row in teams[row["team_id"]]])
        for percentile in (25, 50, 90, 99):
            estimate = row[f"p{percentile}"]
            rank = percentile / 100 * len(lengths)
            tolerance = 0.005 * len(lengths) + 1
            assert estimate in lengths
            assert (
                (lengths < estimate).sum() - tolerance
                <= rank
                <= (lengths <= estimate).sum() + tolerance
            )


@pytest.mark.parametrize(
    "query",
    [
        models.expected_goals_model,
        models.pass_completion_model,
        models.match_outcome_forecast,
        models.action_value_model,
        models.similar_players,
        models.player_role_clusters,
    ],
)
def test_models_handle_edge_case_tiny_and_empty_tables(
    spark, odd_dir, data_root, empty_dir, query
):
    rows = query(spark, odd_dir).collect()
    assert rows
    rows += query(spark, str(data_root / "sf0.001")).collect()
    assert all(value is not None and value == value for row in rows for value in row)
    assert query(spark, empty_dir).collect() == []
