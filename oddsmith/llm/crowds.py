"""Link very large groups of near duplicates without an all-pairs comparison.

A heavy family's core is the set of tokens shared by most of its members. Its dense cluster
(``crowd``) is the family plus the families that split off because they lack its key token. Two
optimizations avoid pairwise comparisons within a cluster, and neither changes the result:

- Members that contain enough of the core are guaranteed to meet the overlap threshold. They form a
  clique, whose link counts follow from its size.
- If only components are needed, one round against a single cell connects most of a cluster, and
  further links among those members are redundant.

All pairs that these optimizations do not resolve go through the regular search.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.cells import SIGN_BIT, SetPartitioning
from oddsmith.llm.components import connected_components, materialize
from oddsmith.operators.joins import lookup
from oddsmith.sources.folders import materialize_summary, stage

# Above this many tokens in a group, the optimizations are cheaper than the regular search.
HEAVY_TOKENS = 250_000


def label_set_components(forests: DataFrame) -> tuple[DataFrame, int]:
    """Return the component ``label`` of each ``set_id`` in the forests, and the set count."""
    labels, count = connected_components(forests.selectExpr("set_id AS a", "root AS b"))
    return labels.toDF("set_id", "label"), count


def _mark_heavy_groups(sets: DataFrame, by: str) -> tuple[DataFrame, int]:
    """Add group ``load`` and ``members`` to the sets in heavy groups, and count those groups."""
    groups = sets.dropna(subset=by).groupBy(by)
    sizes = groups.agg(F.sum("weight").alias("load"), F.count("*").alias("members"))
    heavy, count = materialize_summary(
        sizes.filter(F.col("load") > HEAVY_TOKENS), "heavy-groups"
    )
    return lookup(sets, heavy, [by], count), count


def _assign_dense_clusters(
    sets: DataFrame, marked_sets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the sets with their dense cluster (``crowd``), if any, and each cluster's ``core``.

    A core is less than twice the length of an average member, regardless of the member count.
    """
    core_tokens, count = materialize(
        marked_sets.dropna(subset="load")
        .selectExpr("family AS crowd", "load", "members", "explode(tokens) AS token")
        .groupBy("crowd", "load", "members", "token")
        .count()
        .filter("2 * count > members"),
        "cores",
    )
    heaviest_cluster = F.max(F.struct("load", "crowd"))["crowd"].alias("crowd")
    family_clusters = core_tokens.groupBy(F.col("token").alias("family")).agg(
        heaviest_cluster
    )
    cores = core_tokens.groupBy("crowd").agg(F.collect_list("token").alias("core"))
    return lookup(sets, family_clusters, ["family"], count), cores


def _find_cliques(
    clustered: DataFrame, cores: DataFrame, count: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the sets with their clique id (``joined``), if any, and the cliques' spanning forests.

    Two sets with ``a`` and ``b`` tokens from a core of size ``c`` share at least ``a + b - c``. So
    they link if each set's part of that bound, ``a - c / 2``, covers its part of the required
    overlap.
    """
    numerator = threshold.numerator
    ratio_sum = sum(threshold.as_integer_ratio())
    min_overlap = "2L * size(array_intersect(tokens, core)) - size(core)"
    clique_id = F.expr(
        f"IF({ratio_sum} * ({min_overlap}) >= {2 * numerator} * size, crowd, NULL)"
    )
    with_cliques = lookup(clustered, cores, ["crowd"], count).withColumn(
        "joined", clique_id
    )
    sets = stage(with_cliques.drop("crowd", "core"), "linkable-sets")
    members = sets.dropna(subset="joined").select("set_id", "copies", "joined")
    totals = members.groupBy("joined").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("documents")
    )
    with_totals = lookup(members, totals, ["joined"], count)
    forests = with_totals.selectExpr("set_id", "root", "documents - copies AS links")
    return sets, stage(forests.filter("links > 0"), "forests")


def _link_first_round(
    clustered: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Link for one round; return the sets with their heavy component (``joined``), and forests."""
    sets = clustered.drop("crowd")
    members = clustered.dropna(subset="crowd").withColumn("family", F.col("crowd"))
    forests = SetPartitioning(members, threshold).link_to_first_cells()
    labels, count = label_set_components(forests)
    marked_sets, _ = _mark_heavy_groups(
        lookup(sets, labels, ["set_id"], count), "label"
    )
    heavy_label = F.expr("IF(load IS NULL, NULL, label) AS joined")
    return (
        stage(marked_sets.select(*sets.columns, heavy_label), "linkable-sets"),
        forests,
    )


def link_sets(sets: DataFrame, threshold: Fraction, count_links: bool) -> DataFrame:
    """Return forests that span the connected components of materialized ``linkable_sets``.

    With ``count_links``, a set's ``links`` sum to the number of documents it matches in other sets.
    """
    marked_sets, num_heavy_families = _mark_heavy_groups(sets, "family")
    if not num_heavy_families:
        return SetPartitioning(sets, threshold).link_all()
    clustered, cores = _assign_dense_clusters(sets, marked_sets)
    if count_links:
        sets, forests = _find_cliques(clustered, cores, num_heavy_families, threshold)
    else:
        sets, forests = _link_first_round(clustered, threshold)
    family = F.coalesce(F.col("joined").bitwiseOR(SIGN_BIT), "family")
    return forests.union(
        SetPartitioning(sets.withColumn("family", family), threshold).link_all()
    )
