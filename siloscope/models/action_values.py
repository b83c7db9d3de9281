"""Learn Q-values for the fan's on and off actions from the fleet's logged steps.

Spark aggregates the steps into counts and rewards per humidity level, action and next level. Steps
always end within the modelled range, so the Bellman recursion covers at most 91 levels and the
cost of value iteration is independent of fleet size.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siloscope.functions import ventilation
from siloscope.session import checkpoint

DISCOUNT = 0.99

_HUMIDITY_LEVELS = range(
    int(ventilation.MIN_HUMIDITY), int(ventilation.MAX_HUMIDITY) + 1
)
_TOLERANCE = 1e-10


def estimate_transitions(steps: DataFrame) -> DataFrame:
    """Estimate the probability (``chance``) and mean ``reward`` per level, action and next level.

    The reward excludes the toggle cost.
    """
    outcomes = [
        F.struct(
            F.lit(action).alias("action"),
            ventilation.humidity_after_action(action).alias("after"),
        )
        for action in (0, 1)
    ]
    reward = ventilation.comfort("after") - ventilation.RUNNING_COST * F.col("action")
    return (
        steps.select(F.floor("humidity").alias("level"), F.inline(F.array(*outcomes)))
        .groupBy("level", "action", F.floor("after").cast("int").alias("reached"))
        .agg(F.count("*").alias("count"), F.avg(reward).alias("reward"))
        .withColumn(
            "n_steps", F.sum("count").over(Window.partitionBy("level", "action"))
        )
        .withColumn("chance", F.col("count") / F.col("n_steps"))
    )


def _state_values(transitions: DataFrame, discount: float) -> np.ndarray:
    """Run value iteration over reachable levels and fan states. Unobserved levels get 0."""
    in_range = transitions.where(
        F.col("level").between(_HUMIDITY_LEVELS[0], _HUMIDITY_LEVELS[-1])
    ).toArrow()
    level, action, next_level, probability, reward = (
        in_range[name].to_numpy()
        for name in ("level", "action", "reached", "chance", "reward")
    )
    values = np.zeros((_HUMIDITY_LEVELS.stop, 2))
    while True:
        q_values = np.zeros_like(values)
        np.add.at(
            q_values,
            (level, action),
            probability * (reward + discount * values[next_level, action]),
        )
        previous = values
        values = np.maximum(q_values, q_values[:, ::-1] - ventilation.TOGGLE_COST)
        if np.abs(values - previous).max() < _TOLERANCE:
            return values


def learn_action_values(steps: DataFrame, discount: float = DISCOUNT) -> DataFrame:
    """Return ``q_off``, ``q_on`` and the greedy action for each humidity level and fan state."""
    if not 0 <= discount < 1:
        raise ValueError("The discount must be at least 0 and below 1.")
    transitions = checkpoint(estimate_transitions(steps))
    values = F.lit(_state_values(transitions, discount).ravel())
    action, fan_on = F.col("action"), F.col("fan_on")
    discounted_return = F.col("reward") + discount * F.get(
        values, 2 * F.col("reached") + action
    )
    discounted_return -= ventilation.TOGGLE_COST * F.abs(action - fan_on.cast("int"))

    def q_value(chosen_action: int) -> Column:
        return F.sum(
            F.when(action == chosen_action, F.col("chance") * discounted_return)
        )

    return (
        transitions.withColumn("fan_on", F.explode(F.lit([False, True])))
        .groupBy("level", "fan_on", "n_steps")
        .agg(q_value(0).alias("q_off"), q_value(1).alias("q_on"))
        .withColumn("turn_on", F.col("q_on") > F.col("q_off"))
    )
