"""Run the optimiser behind Spark's ``LogisticRegression`` on a caller-supplied loss function.

The Breeze optimiser runs in the driver JVM with the estimator's settings, so it takes the same
steps. It calls back for the loss over the calling thread's own Py4J connection, which requires
PySpark's pinned thread mode (enabled by default).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from queue import SimpleQueue
from typing import NamedTuple

import numpy as np
from py4j.java_gateway import JavaGateway, JavaObject
from pyspark.sql import SparkSession

from oddsmith.kernels.search import MAX_ITERATIONS

NUM_CORRECTIONS = 10
TOLERANCE = 1e-6
# Number of doubles the JVM sends in one write. Longer responses stall waiting for a TCP ACK.
TRANSFER_CHUNK_SIZE = 750

# Maps a point to an array holding its loss followed by its gradient.
LossFunction = Callable[[np.ndarray], np.ndarray]


class Problem(NamedTuple):
    """The initial point, and the L1 penalty applied to every coordinate except the last."""

    start: np.ndarray
    penalty: float


class Solution(NamedTuple):
    point: np.ndarray
    losses: list[float]


class _JvmLossAdapter:
    """Expose a Python loss function to the JVM.

    Vectors are transferred as bytes because Py4J sends lists one element at a time.

    Java cannot proxy Breeze's ``DiffFunction``, but it can proxy a lens (``Isomorphism``). The
    optimiser is therefore given f(t) = t through a lens that maps a point to its loss, and f's
    derivative to the loss gradient.
    """

    class Java:
        implements = ("breeze.util.Isomorphism",)

    def __init__(self, gateway: JavaGateway, loss: LossFunction):
        self.gateway = gateway
        self.loss = loss
        jvm = gateway.jvm
        self.vectors = getattr(getattr(jvm.breeze.linalg, "DenseVector$"), "MODULE$")
        self.buffers = jvm.java.nio.ByteBuffer
        self.double = jvm.double
        self.terms = None

    def function(self) -> JavaObject:
        quadratic = self.gateway.jvm.breeze.optimize.proximal.QuadraticMinimizer.Cost
        identity = quadratic(
            self.vector(np.zeros(1)).asDenseMatrix(), self.vector(np.ones(1))
        )
        return identity.throughLens(self)

    def backward(self, point: JavaObject) -> JavaObject:
        self.terms = self.loss(self.values(point))
        return self.vector(self.terms[:1])

    def forward(self, _: JavaObject) -> JavaObject:
        terms, self.terms = self.terms, None
        return self.vector(terms[1:])

    def vector(self, values: np.ndarray) -> JavaObject:
        doubles = self.gateway.new_array(self.double, len(values))
        self.buffers.wrap(values.astype(">f8").tobytes()).asDoubleBuffer().get(doubles)
        return self.vectors.apply(doubles)

    def values(self, vector: JavaObject) -> np.ndarray:
        doubles = vector.data()
        length = vector.length()
        buffer = self.buffers.allocate(8 * TRANSFER_CHUNK_SIZE)
        double_view, chunks = buffer.asDoubleBuffer(), []
        for start in range(0, length, TRANSFER_CHUNK_SIZE):
            double_view.put(0, doubles, start, min(TRANSFER_CHUNK_SIZE, length - start))
            chunks.append(buffer.array())
        return np.frombuffer(b"".join(chunks), ">f8", length).astype(float)


def minimise(spark: SparkSession, problem: Problem, loss: LossFunction) -> Solution:
    gateway = spark.sparkContext._gateway
    jvm = gateway.jvm
    adapter = _JvmLossAdapter(gateway, loss)
    optimize = jvm.breeze.optimize
    vector_space = adapter.vectors.space_Double()
    if problem.penalty:
        penalties = np.append(np.full(len(problem.start) - 1, problem.penalty), 0)
        penalty_by_index = jvm.scala.Predef.wrapDoubleArray(
            adapter.vector(penalties).data()
        )
        optimizer = optimize.OWLQN(
            MAX_ITERATIONS, NUM_CORRECTIONS, penalty_by_index, TOLERANCE, vector_space
        )
    else:
        optimizer = optimize.LBFGS(
            MAX_ITERATIONS, NUM_CORRECTIONS, TOLERANCE, vector_space
        )
    cached_loss = optimize.CachedDiffFunction(adapter.function(), vector_space.copy())
    states = optimizer.iterations(cached_loss, adapter.vector(problem.start))
    losses = []
    while states.hasNext():
        state = states.next()
        losses.append(state.adjustedValue())
    return Solution(adapter.values(state.x()), losses)


def minimise_in_lockstep(
    spark: SparkSession,
    problems: Mapping[str, Problem],
    measure: Callable[[dict[str, np.ndarray]], Mapping[str, np.ndarray]],
    on_solved: Callable[[str, Solution], None],
) -> None:
    """Solve problems in lockstep, so one ``measure`` call evaluates the next point of each.

    Each problem runs on its own thread, which enqueues a point and blocks for the response. When
    it finishes, its future is put on the same request queue.
    """
    request_queues = {key: SimpleQueue() for key in problems}
    response_queues = {key: SimpleQueue() for key in problems}

    def request_loss(key: str, point: np.ndarray) -> np.ndarray:
        request_queues[key].put(point)
        if (terms := response_queues[key].get()) is None:
            raise InterruptedError("The fits have been given up")
        return terms

    with ThreadPoolExecutor(len(problems)) as pool:
        try:
            for key, problem in problems.items():
                future = pool.submit(
                    minimise, spark, problem, partial(request_loss, key)
                )
                future.add_done_callback(request_queues[key].put)
            points = dict.fromkeys(problems)
            while points:
                for key in list(points):
                    points[key] = request_queues[key].get()
                    if not isinstance(points[key], np.ndarray):
                        on_solved(key, points.pop(key).result())
                if points:
                    for key, terms in measure(points).items():
                        response_queues[key].put(terms)
        finally:
            for response_queue in response_queues.values():
                response_queue.put(None)
