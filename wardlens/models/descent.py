"""Full-batch gradient descent on the SVM objective, exposing every iteration.

Spark ML's solver neither exposes its iterations nor supports a warm start. Both are needed: to reproduce a
study's exact sequence of weights, and to train a model incrementally as new patients arrive.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.rules import ModelSettings


class LinearSvm(NamedTuple):
    """Weights without an intercept, and their objective: mean hinge loss plus ``regularization / 2 * |w|^2``."""

    weights: np.ndarray
    objective: float


def _build_signed_blocks(examples: DataFrame) -> RDD:
    """Convert the examples to one matrix per Arrow batch, with each row multiplied by its label as +1 or -1.

    An RDD can cache these matrices directly. Each step then costs two matrix products per block and no query
    planning, which matters over a hundred steps.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["point"].flatten().to_numpy().reshape(batch.num_rows, -1)
            signed = points * (2.0 * batch["label"].to_numpy() - 1.0)[:, None]
            yield pa.record_batch(
                {"height": [batch.num_rows], "cells": [signed.tobytes()]}
            )

    points = examples.select("label", vector_to_array(F.col("features")).alias("point"))
    serialized = points.mapInArrow(serialize_batches, "height bigint, cells binary")
    return serialized.rdd.map(
        lambda row: np.frombuffer(row.cells).reshape(row.height, -1)
    )


def _aggregate_margin_violations(
    blocks: RDD, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the fraction of examples with a margin below 1, and the sum of their rows divided by the total count."""

    def add_block(acc: np.ndarray, block: np.ndarray) -> np.ndarray:
        violates_margin = block @ weights < 1
        return acc + np.concatenate(
            [[len(block), violates_margin.sum()], violates_margin @ block]
        )

    sums = blocks.treeAggregate(np.zeros(len(weights) + 2), add_block, np.add)
    return sums[1] / max(sums[0], 1), sums[2:] / max(sums[0], 1)


def compute_step_sizes(settings: ModelSettings, first_step: int = 1) -> list[float]:
    """Return ``step_size / sqrt(t)`` for ``settings.iterations`` steps, starting at ``t = first_step``."""
    return [
        settings.step_size / math.sqrt(step)
        for step in range(first_step, first_step + settings.iterations)
    ]


def run_gradient_descent(
    examples: DataFrame,
    initial_weights: np.ndarray,
    step_sizes: Sequence[float],
    regularization: float,
) -> list[LinearSvm]:
    """Take one gradient step per value in ``step_sizes``. Entry ``t`` of the result is the state after ``t`` steps."""
    blocks = _build_signed_blocks(examples).persist(StorageLevel.MEMORY_AND_DISK)
    weights, history = initial_weights, []
    try:
        for step_size in (*step_sizes, 0.0):
            violation_rate, neg_hinge_grad = _aggregate_margin_violations(
                blocks, weights
            )
            history.append(
                LinearSvm(
                    weights,
                    float(
                        violation_rate
                        - neg_hinge_grad @ weights
                        + regularization / 2 * weights @ weights
                    ),
                )
            )
            weights = (
                1 - regularization * step_size
            ) * weights + step_size * neg_hinge_grad
    finally:
        blocks.unpersist()
    return history
