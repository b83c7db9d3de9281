"""Train a linear fan controller per silo with an elitist evolution strategy.

Each generation backtests perturbations of every silo's best controller on that silo's full,
continuous history and keeps the best. The search therefore optimises the same reward it reports.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siloscope.errors import JobError
from siloscope.functions.ventilation import BASELINE_WEIGHTS
from siloscope.operators.fan_backtest import backtest, with_silo_settings
from siloscope.operators.fan_policies import WEIGHTS
from siloscope.series import Series
from siloscope.session import checkpoint
from siloscope.settings import SEED

GENERATIONS = 5
POPULATION = 48

# Search directions: raise the threshold, widen the hysteresis band, and increase the weights on
# temperature above 25, gas above 40 and time since the last toggle. Each is scaled to about one
# point of humidity.
_DIRECTIONS = np.array(
    [
        [-1.0, 0.0, 0.0, 0.0, 0.0, 0.0],
        [0.0, 0.0, 0.0, 0.0, 1.0, 0.0],
        [-2.5, 0.0, 0.1, 0.0, 0.0, 0.0],
        [-0.4, 0.0, 0.0, 0.01, 0.0, 0.0],
        [0.0, 0.0, 0.0, 0.0, 0.0, 0.01],
    ]
)


def _generate_perturbations(generation: int, seed: int) -> np.ndarray:
    """Return weight offsets: a grid of hysteresis bands first, then decaying Gaussian noise."""
    if generation == 0:
        steps = np.array(
            [
                (shift, band, 0, 0, 0)
                for shift in range(-6, 2)
                for band in range(1, 13, 2)
            ]
        )
    else:
        rng = np.random.default_rng([seed, generation])
        steps = rng.normal(size=(POPULATION, len(_DIRECTIONS))) / (generation + 0.5)
    return np.vstack([np.zeros(len(WEIGHTS)), steps @ _DIRECTIONS])


def _perturb_weights(weights: Column, perturbations: np.ndarray) -> Column:
    offsets = F.from_json(
        F.lit(json.dumps(perturbations.tolist())), "array<array<double>>"
    )
    return F.transform(
        offsets,
        lambda offset: F.zip_with(
            weights, offset, lambda weight, delta: weight + delta
        ),
    )


def _winners(candidates: Series) -> DataFrame:
    """Return totals for each silo's best candidate. Ties go to the first, i.e. the incumbent."""
    totals = backtest(candidates)
    rank_key = F.struct("reward", -F.col("candidate"))
    winner = F.max_by(F.struct(*totals.drop("silo_id").columns), rank_key).alias(
        "winner"
    )
    return checkpoint(
        totals.groupBy("silo_id").agg(winner).select("silo_id", "winner.*")
    )


def train(
    series: Series, generations: int = GENERATIONS, seed: int = SEED
) -> DataFrame:
    """Return each silo's trained controller, its reward and the baseline reward.

    The search starts from the baseline threshold policy, which is kept unless a candidate beats it.
    """
    if generations < 1:
        raise JobError(f"Training takes at least one generation, not {generations}.")
    initial_population = _perturb_weights(
        F.lit(BASELINE_WEIGHTS), _generate_perturbations(0, seed)
    )
    initial_best = best = _winners(series.with_columns(settings=initial_population))
    for generation in range(1, generations):
        population = _perturb_weights(
            F.col("settings"), _generate_perturbations(generation, seed)
        )
        best = _winners(with_silo_settings(series, best, population))
    weights = [
        F.col("settings")[index].alias(name) for index, name in enumerate(WEIGHTS)
    ]
    controllers = best.select("silo_id", *weights, "n_steps", "reward")
    return controllers.join(
        initial_best.select("silo_id", "baseline_reward"), "silo_id"
    )
