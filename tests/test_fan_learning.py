import math
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest

from siloscope.errors import MissingInputError
from siloscope.jobs.fans import evaluate_controllers, optimise_fans, train_controllers
from siloscope.operators import fan_backtest, fan_policies
from siloscope.operators.fan_policies import WEIGHTS
from siloscope.plans import fans, fans_sql, ingest_sql
from siloscope.session import checkpoint
from siloscope.sources.tables import SCHEMAS, read_readings
from tests.awkward import silo
from tests.comparing import assert_same_rows, to_pandas, run_sql


def comfort(h):
    return (1 if h < 50 else -0.5 if h < 60 else -2) + max(0, 1 - abs(h - 45) / 20)


def replay(history, weights):
    """Simulate a linear controller step by step and return its total reward and toggle count."""
    h = history[0].humidity
    is_on = False
    steps_since_toggle = 0
    reward = 0
    toggles = 0
    for previous, current in zip(history, history[1:]):
        features = [
            1,
            h,
            previous.temperature,
            previous.gas_value,
            is_on,
            steps_since_toggle,
        ]
        features = np.clip(features, 0, [1, 100, 60, 1023, 1, 500])
        was_on = is_on
        is_on = bool(features @ weights > 0)
        steps_since_toggle = 0 if is_on != was_on else steps_since_toggle + 1
        h = h - (0.3 + 0.5 * (h / 100)) if is_on else h + (current.humidity - h) * 0.1
        h = min(100, max(10, h))
        toggles += is_on != was_on
        reward += comfort(h) - 0.15 * is_on - 0.5 * (is_on != was_on)
    return reward, toggles


@pytest.mark.parametrize("name", ["small_fleet", "awkward_fleet"])
def test_trained_controller_rewards_match_reference(spark, request, name):
    fleet = request.getfixturevalue(name)
    readings_pdf = to_pandas(run_sql(ingest_sql.READINGS_SNAPSHOT_EXPORT, fleet))
    valid_pdf = (
        readings_pdf.sort_values(["ts", "entry_id"]).fillna({"gas_value": 0}).dropna()
    )
    silos = valid_pdf.groupby("silo_id")
    rows = fans.fan_controller_training(spark, fleet).collect()
    assert len(rows) == (silos.size() > 1).sum()
    improved = []
    for row in rows:
        history = list(silos.get_group(row.silo_id).itertuples())
        reward, _ = replay(history, [row[weight] for weight in WEIGHTS])
        baseline, toggles = replay(history, [-50, 1, 0, 0, 0, 0])
        assert row[-3:] == pytest.approx((len(history) - 1, reward, baseline))
        assert row.reward >= row.baseline_reward
        improved += [row.reward > row.baseline_reward] if toggles >= 10 else []
    assert np.mean(improved) > 0.9


def test_training_ignores_row_order_and_segment_size(
    spark, awkward_fleet, workspace, segment_rows
):
    readings_df = read_readings(spark, awkward_fleet)
    expected_df = train_controllers(
        readings_df, workspace.child("whole"), generations=2
    )
    segment_rows(180)
    shuffled_df = readings_df.repartition(3, "ts")
    assert_same_rows(
        train_controllers(shuffled_df, workspace, generations=2), expected_df
    )
    schema_ddl = ", ".join(map(" ".join, workspace.read("controllers").dtypes))
    assert schema_ddl == SCHEMAS["fan_controllers"]


def test_search_ranks_by_reward_over_full_history(rows_of, workspace):
    humidity = [
        round(52 + 9 * math.sin(n / 300) + 2 * math.sin(n), 1) for n in range(7000)
    ]
    readings_df = rows_of("readings", silo(humidity=humidity))
    (row,) = train_controllers(readings_df, workspace, generations=2).collect()
    reward, _ = replay(
        list(to_pandas(readings_df).itertuples()), [row[weight] for weight in WEIGHTS]
    )
    backtested = evaluate_controllers(
        readings_df, workspace.read("controllers"), workspace
    ).first()
    assert row.reward == backtested.reward == pytest.approx(reward)


def test_training_one_silo_preserves_other_controllers(rows_of, workspace):
    for silo_id in (1, 2, 1):
        readings_df = rows_of("readings", silo(silo_id, humidity=[55.0] * 9))
        train_controllers(readings_df, workspace, generations=1)
    version_counts_df = workspace.read("controllers").groupBy("silo_id").count()
    assert dict(version_counts_df.collect()) == {1: 2, 2: 1}


@pytest.mark.parametrize("length", [900, 6000])
def test_path_dependent_backtest_is_exact_in_constant_passes(
    rows_of, workspace, segment_rows, monkeypatch, length
):
    readings_df = rows_of("readings", silo(humidity=[70.0] * length))
    policies_df = rows_of("fan_policies", [("band", 55, 45)])
    expected_df = optimise_fans(readings_df, policies_df, workspace.child("whole"))
    segment_rows(140)
    checkpoint_spy = Mock(wraps=checkpoint)
    monkeypatch.setattr(fan_backtest, "checkpoint", checkpoint_spy)
    assert_same_rows(
        optimise_fans(readings_df, policies_df, workspace), expected_df, tolerance=0
    )
    assert checkpoint_spy.call_count == 3


def test_action_values_satisfy_bellman_equation(spark, awkward_fleet):
    outcomes = defaultdict(list)
    for step in to_pandas(
        run_sql(fans_sql.FAN_RESPONSE_STEP, awkward_fleet)
    ).itertuples():
        outcomes[math.floor(step.humidity)].append(
            (step.humidity_if_off, step.humidity_if_on)
        )
    rows = fans.fan_action_values(spark, awkward_fleet).collect()
    state_values = {(row.level, row.fan_on): max(row.q_off, row.q_on) for row in rows}
    assert len(state_values) == len(rows) == 2 * len(outcomes)
    for row in rows:
        assert (row.n_steps, row.turn_on) == (
            len(outcomes[row.level]),
            row.q_on > row.q_off,
        )
        for is_on, q in {False: row.q_off, True: row.q_on}.items():
            next_humidity = [pair[is_on] for pair in outcomes[row.level]]
            mean_return = np.mean(
                [
                    comfort(h) + 0.99 * state_values.get((math.floor(h), is_on), 0)
                    for h in next_humidity
                ]
            )
            assert q == pytest.approx(
                mean_return - 0.15 * is_on - 0.5 * (is_on != row.fan_on), abs=1e-7
            )


def test_policy_replay_in_multiple_passes_matches_reference(
    spark, small_fleet, monkeypatch
):
    monkeypatch.setattr(fan_policies, "POLICIES_PER_PASS", 5)
    expected = run_sql(fans_sql.FAN_POLICY_COMPARISON, small_fleet)
    assert_same_rows(fans.fan_policy_comparison(spark, small_fleet), expected)


def test_invalid_policies_are_rejected_with_reason(rows_of, workspace):
    policies_df = rows_of("fan_policies", [("draft", 53, None), ("swapped", 45, 55)])
    readings_df = rows_of("readings", silo(humidity=[55.0] * 5))
    assert optimise_fans(readings_df, policies_df, workspace).isEmpty()
    reasons = dict(
        workspace.read("rejected_policies").select("policy", "reason").collect()
    )
    assert reasons == {"draft": "missing_bound", "swapped": "swapped_bounds"}


def test_evaluation_requires_saved_controller(rows_of, workspace):
    with pytest.raises(MissingInputError, match="No fan controller"):
        evaluate_controllers(
            rows_of("readings", []), rows_of("fan_controllers", []), workspace
        )


def test_hysteresis_backtest_serialises_one_value_per_step(
    rows_of, workspace, monkeypatch
):
    original_run = fan_backtest._run_side_by_side
    n_steps = 5000

    def run_with_size_check(batches):
        batches = list(batches)
        assert sum(batch.nbytes for batch in batches) < 10 * n_steps
        return original_run(batches)

    monkeypatch.setattr(fan_backtest, "_run_side_by_side", run_with_size_check)
    readings_df = rows_of("readings", silo(humidity=[55.0] * (n_steps + 1)))
    policies_df = rows_of("fan_policies", [("band", 55, 45)])
    assert optimise_fans(readings_df, policies_df, workspace).first().n_steps == n_steps
