"""Partition sets so that candidate pairs are compared in tasks of bounded size.

Sets are assigned to logical partitions called cells. A family of near duplicates stays in one cell
unless it is too large. Each family probes the cells that contain one of its prefix tokens and pass
the position and size filters. A task indexes one cell (``host``) and probes it with one batch of
sets (``party``). It returns each set's link count and one spanning forest edge, never the pairs.

A family with a negative id is known to be connected. It gets dedicated cells and never probes them.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.frames import group_without_coalescing
from oddsmith.llm.arrays import RaggedArray
from oddsmith.llm.set_skipping import BlockIndex
from oddsmith.operators.joins import lookup
from oddsmith.session import get_shuffle_partitions
from oddsmith.sources.folders import materialize_summary, stage

# Cell capacity is total tokens per task, clamped to these limits. A probe batch holds twice that.
MIN_CELL_TOKENS, MAX_CELL_TOKENS = 5_000, 250_000
SIGN_BIT = -(1 << 63)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(ancestors := parents[nodes], nodes):
        nodes = ancestors
    return nodes


def _link_partition(table: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked set in a task with its linked document count and union-find ``root``."""
    table = table.sort_by(
        [(name, "ascending") for name in ("is_guest", "family", "size")]
    )
    is_probe, copies, sizes = (
        table[name].to_numpy() for name in ("is_guest", "copies", "size")
    )
    is_same_cell = table["cell"].to_numpy() == table["host"].to_numpy()
    ids, nodes = np.unique(table["set_id"].to_numpy(), return_inverse=True)
    n_indexed = np.count_nonzero(~is_probe)
    index = BlockIndex(
        RaggedArray.of_lists(table["tokens"][:n_indexed]), sizes[:n_indexed], threshold
    )
    probes = RaggedArray.of_lists(table["tokens"][n_indexed:])

    parents = np.arange(len(ids))
    links = np.zeros(len(ids), np.int64)
    for probe, matches in enumerate(
        index.partners(probes, sizes[n_indexed:]), n_indexed
    ):
        if is_same_cell[probe]:
            matches = matches[nodes[matches] < nodes[probe]]
        if len(matches):
            links[nodes[probe]] += copies[matches].sum()
            links[nodes[matches]] += copies[probe]
            merged_nodes = nodes[np.append(matches, probe)]
            roots = _find_roots(parents, merged_nodes)
            parents[roots] = parents[merged_nodes] = roots.min()
    linked = np.flatnonzero(links)
    roots = _find_roots(parents, linked)
    return pa.table({"set_id": ids[linked], "root": ids[roots], "links": links[linked]})


class SetPartitioning:
    """An assignment of materialized ``linkable_sets`` to cells."""

    def __init__(self, sets: DataFrame, threshold: Fraction):
        self._threshold = threshold
        num_tasks = get_shuffle_partitions(sets.sparkSession)
        total_tokens = sets.agg(F.sum("weight")).first()[0] or 0
        self._capacity = min(
            max(total_tokens // num_tasks, MIN_CELL_TOKENS), MAX_CELL_TOKENS
        )
        num_cells = total_tokens // self._capacity + 1
        parts = sets.groupBy("family").agg(
            F.ceil(F.sum("weight") / self._capacity).alias("parts")
        )
        split_families, num_split = materialize_summary(
            parts.filter("parts > 1"), "families"
        )
        salt = F.zeroifnull(F.pmod("set_id", "parts"))
        dedicated_cell = F.when(
            F.col("family") < 0, F.xxhash64("family", salt).bitwiseOR(SIGN_BIT)
        )
        self._sets = (
            lookup(sets, split_families, ["family"], num_split)
            .withColumn("first_cell", F.pmod("family", F.lit(num_cells)))
            .withColumn(
                "cell",
                F.coalesce(dedicated_cell, (F.col("first_cell") + salt) % num_cells),
            )
            .withColumn("home", F.expr("IF(family < 0, family, cell)"))
        )

    def link_to_first_cells(self) -> DataFrame:
        """Return the spanning forests found when each family probes only its own first cell."""
        loads = self._sets.groupBy("family", "cell", F.col("first_cell").alias("host"))
        return self._meet(loads.agg(F.sum("weight").alias("load")))

    def link_all(self) -> DataFrame:
        """Return spanning forests of all links except those within an already connected family."""
        loads = self._sets.groupBy("family", "home", "cell").agg(
            F.sum("weight").alias("load")
        )
        index_cells = loads.selectExpr("home AS visited", "cell AS host").distinct()
        probes = (
            self._visits().join(loads, ["family", "home"]).join(index_cells, "visited")
        )
        return self._meet(
            stage(probes.select("family", "cell", "host", "load"), "visits")
        )

    def _visits(self) -> DataFrame:
        """Return the candidate partitions (``visited``) to probe for each ``family`` and ``home``.

        A ``home`` is one cell, or all cells of a connected family. Sets never probe a ``home`` with
        a higher id, so each pair is compared only once.
        """
        numerator = self._threshold.numerator
        ratio_sum = sum(self._threshold.as_integer_ratio())
        prefix = F.posexplode(F.slice("tokens", 1, F.col("prefix").cast("int")))
        # Position filter: the suffix starting at the first shared token bounds the size of a match.
        postings = self._sets.select("*", prefix.alias("at", "token")).withColumn(
            "largest_partner",
            F.expr(f"{ratio_sum} * (weight - at) DIV {numerator} - size"),
        )
        bounds = (
            F.min("size").alias("size"),
            F.max("largest_partner").alias("largest_partner"),
        )
        probes = postings.groupBy("token", "family", "home").agg(*bounds)
        index = probes.groupBy("token", "home").agg(*bounds)
        return (
            probes.join(
                index.toDF("token", "visited", "host_size", "largest_guest"), "token"
            )
            .filter("visited < home OR visited = home AND home >= 0")
            .filter("host_size <= largest_partner AND size <= largest_guest")
            .select("family", "home", "visited")
            .distinct()
        )

    def _meet(self, probes: DataFrame) -> DataFrame:
        """Batch the probes of each ``host`` cell, replicate the cell per batch, and find links."""
        num_batches = F.ceil(F.sum("load") / (2 * self._capacity)).alias("parties")
        cells, num_cells = materialize_summary(
            probes.groupBy("host").agg(num_batches), "hosts"
        )
        batch = F.pmod(F.xxhash64("family", "cell"), "parties").alias("party")
        batched = lookup(probes, cells, ["host"], num_cells).select(
            "family", "cell", "host", batch
        )
        columns = (
            "host",
            "party",
            "cell",
            "family",
            "set_id",
            "size",
            "copies",
            "tokens",
        )
        probe_sets = self._sets.join(batched, ["family", "cell"])
        task_rows = (
            lookup(
                self._sets.withColumn("host", F.col("cell")), cells, ["host"], num_cells
            )
            .withColumn("party", F.expr("explode(sequence(0L, parties - 1))"))
            .selectExpr(*columns, "false AS is_guest")
            .union(probe_sets.selectExpr(*columns, "true AS is_guest"))
        )
        threshold = self._threshold
        forests = group_without_coalescing(task_rows, "host", "party").applyInArrow(
            lambda table: _link_partition(table, threshold),
            "set_id long, root long, links long",
        )
        return stage(forests, "forests")
