"""L1 logistic regression with an effect of its own for every group, however many groups there are.

    |b| + sum_g |e_g| + C * sum_i log(1 + exp(-y_i * (b . x_i + e_g(i))))

An indicator column per group would need a coefficient vector as long as the list of groups. But
each row has one group, so for given coefficients b every effect is a problem of its own with
one unknown. Solving those inside leaves a convex function of b alone, which takes a few Newton
steps. The features must be categories or small numbers: rows are counted by their features and
label first, and groups with equal counts share one effect, so each step passes over the
distinct counts and not over the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerage.models.logistic import solve_l1_quadratic
from steerage.session import materialized

MOST_PATTERNS = 10_000
MOST_STEPS = 60
_TOLERANCE = 1e-10


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _dense(counts: pa.Array, width: int) -> np.ndarray:
    """One row of counts by pattern for each group."""
    cells = counts.flatten()
    table = np.zeros((len(counts), width))
    sizes = np.diff(counts.offsets.to_numpy())
    table[np.repeat(np.arange(len(counts)), sizes), cells.field("pattern").to_numpy()] = cells.field("n").to_numpy()
    return table


def best_effects(counts: np.ndarray, margin: np.ndarray, sign: np.ndarray, C: float) -> np.ndarray:
    """The effect of each group, from its counts by pattern and the patterns' margins without it."""

    def slope(effect: np.ndarray) -> np.ndarray:
        return -C * (counts * sign * _sigmoid(-sign * (margin + effect[:, None]))).sum(axis=1)

    start = slope(np.zeros(len(counts)))
    toward = np.where(np.abs(start) > 1, -np.sign(start), 0)
    # At the best effect the loss has fallen by at least its size, which bounds it.
    low, high = np.zeros(len(counts)), C * (counts * np.logaddexp(0, -sign * margin)).sum(axis=1)
    size = np.minimum(1.0, high)
    for _ in range(100):
        pull = toward * slope(toward * size) + 1
        low, high = np.where(pull < 0, size, low), np.where(pull < 0, high, size)
        p = _sigmoid(margin + (toward * size)[:, None])
        bend = C * (counts * p * (1 - p)).sum(axis=1)
        newton = size - pull / np.maximum(bend, 1e-300)
        following = np.where((newton > low) & (newton < high), newton, (low + high) / 2)
        if np.abs(following - size)[toward != 0].max(initial=0) < _TOLERANCE:
            break
        size = following
    return toward * size


class GroupEffects(NamedTuple):
    """Fitted coefficients, and the table of (group, ``effect``)."""

    coefficients: np.ndarray
    effects: DataFrame


def fit_group_effects(df: DataFrame, names: list[str], label: str, group: str, C: float = 1.0) -> GroupEffects:
    """Fit ``names`` (a constant must be one of them to count) and one effect for each value of ``group``."""
    features = [F.col(name).cast("double").alias(name) for name in names]
    counted = materialized(df.select(*features, F.col(label), group).groupBy(*names, label, group).agg(F.count(F.lit(1)).alias("n")))
    patterns = sorted(map(tuple, counted.select(*names, label).distinct().limit(MOST_PATTERNS + 1).collect()))
    if len(patterns) > MOST_PATTERNS:
        raise ValueError(f"{', '.join(names)} have more than {MOST_PATTERNS} combinations")
    x = np.array(patterns, float).reshape(-1, len(names) + 1)[:, :-1]
    sign = np.where(np.array([row[-1] for row in patterns]) > 0, 1.0, -1.0)
    numbers = df.sparkSession.createDataFrame(
        [(*row, k) for k, row in enumerate(patterns)], ", ".join([*(f"`{n}` double" for n in names), f"`{label}` long", "pattern int"])
    )
    cells = F.sort_array(F.collect_list(F.struct("pattern", "n"))).alias("counts")
    groups = materialized(counted.join(F.broadcast(numbers), [*names, label]).groupBy(group).agg(cells))
    alike = materialized(groups.groupBy("counts").agg(F.count(F.lit(1)).alias("groups")))
    width = len(names)

    def sums(b: np.ndarray):
        margin = x @ b

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + width + width**2)
            for batch in batches:
                counts = _dense(batch["counts"], len(x))
                effect = best_effects(counts, margin, sign, C)
                at = margin + effect[:, None]
                p = _sigmoid(at)
                bend = counts * p * (1 - p)
                loss = C * (counts * np.logaddexp(0, -sign * at)).sum(axis=1) + np.abs(effect)
                share = -counts * sign * _sigmoid(-sign * at)
                groups = batch["groups"].to_numpy()
                # An effect that is not held at 0 gives way when b changes, which flattens the curve.
                crossed = np.where((effect != 0)[:, None], bend @ x, 0)
                flatter = crossed.T * (groups / np.maximum(bend.sum(axis=1), 1e-300)) @ crossed
                curve = (x.T * (groups @ bend)) @ x - flatter
                total += np.concatenate([[groups @ loss], groups @ share @ x, curve.ravel()])
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

        found = alike.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
        total = np.zeros(1 + width + width**2)
        for place, value in found:
            total[place] = value
        return total[0] + np.abs(b).sum(), total[1 : 1 + width], total[1 + width :].reshape(width, width)

    b = np.zeros(width)
    value, gradient, curve = sums(b)
    for _ in range(MOST_STEPS):
        direction = solve_l1_quadratic(b, gradient, curve + 1e-9 * np.eye(width), C)
        step = 1.0
        while step > 1e-6:
            new = sums(b + step * direction)
            if new[0] < value:
                break
            step /= 2
        else:
            break
        gained, b = value - new[0], b + step * direction
        value, gradient, curve = new
        if gained < _TOLERANCE * max(1.0, value):
            break

    @F.arrow_udf("double")
    def effect(counts: pa.Array) -> pa.Array:
        return pa.array(best_effects(_dense(counts, len(x)), x @ b, sign, C), pa.float64())

    return GroupEffects(b, groups.select(group, effect("counts").alias("effect")))
