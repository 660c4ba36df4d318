"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. ``shingles``: deduplicate identical sets and prune those that overlap too little with all others.
2. ``crowds``: resolve guaranteed links in very large near-duplicate groups without a search.
3. ``cells``: partition the sets with their remaining candidates into tasks of bounded size.
4. ``set_skipping``: find each task's links by set-relation skipping and return a spanning forest.
5. ``components``: contract the forests into connected components.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.literals import column
from oddsmith.llm.columns import temp_column_name, clean_text_column
from oddsmith.llm.components import materialize
from oddsmith.llm.crowds import label_set_components, link_sets
from oddsmith.llm.shingles import summarize_shingle_sets, linkable_sets
from oddsmith.operators.joins import lookup
from oddsmith.session import shuffle_cleanup
from oddsmith.sources.folders import stage

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75


def _build_duplicate_groups(
    sets: DataFrame, forests: DataFrame
) -> tuple[DataFrame, int]:
    """Return the ``least`` key and ``n_links`` of each duplicated or linked set, and the count."""
    labels, count = label_set_components(forests)
    linked_sets, linked_count = materialize(
        sets.join(labels, "set_id", "left")
        .join(
            forests.groupBy("set_id").agg(F.sum("links").alias("links")),
            "set_id",
            "left",
        )
        .withColumn("n_links", F.zeroifnull("links") + F.col("copies") - 1)
        .filter("n_links > 0"),
        "related-sets",
    )
    min_keys = (
        linked_sets.dropna(subset="label")
        .groupBy("label")
        .agg(F.min("first").alias("least"))
    )
    groups = lookup(linked_sets, min_keys, ["label"], count)
    return (
        groups.selectExpr("set_id", "coalesce(least, first) AS least", "n_links"),
        linked_count,
    )


def jaccard_join(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    width: int = SHINGLE_WORDS,
    key: str = "doc_id",
    text: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``component_id`` and, if requested, ``n_links``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text of fewer than ``width``
    words is a single shingle. Rows link if intersection / union is at least ``similarity``, and a
    component's id is its smallest key. A null text or a text without words links to nothing.

    Keys may be of any orderable type. Rows with the same key are separate documents; a null key
    links like any other but is ignored when choosing the component id. Other columns are ignored,
    and an empty table yields no rows. Exact duplicates are never compared, nor are highly similar
    members of a very large group. Counting links compares each less similar member with its whole
    group; computing only components takes far fewer comparisons.
    """
    threshold = Fraction(similarity).limit_denominator(10_000)
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The similarity must be above 0 and at most 1, and the width at least 1"
        )
    texts = docs.select(column(key).alias("key"), clean_text_column(text).alias("text"))
    texts = texts.withColumn("row_hash", F.xxhash64("key", "text"))
    with shuffle_cleanup(docs.sparkSession):
        summaries = stage(
            summarize_shingle_sets(texts, width, threshold), "shingle-sets"
        )
        by_set = summaries.dropna(subset="set_id").groupBy(
            "set_id", F.expr("n_shingles AS size")
        )
        sets = by_set.agg(
            F.count("*").alias("copies"),
            F.min("key").alias("first"),
            *(F.min(name).alias(name) for name in ("screened", "row_hash")),
        )
        candidate_sets = linkable_sets(
            texts, summaries, sets.drop("first"), width, threshold
        )
        forests = link_sets(candidate_sets, threshold, count_links)
        groups, count = _build_duplicate_groups(
            sets.select("set_id", "copies", "first"), forests
        )
    doc_sets = summaries.select("key", "set_id", "n_shingles")
    return lookup(doc_sets, groups, ["set_id"], count).select(
        F.col("key").alias(key),
        "n_shingles",
        F.coalesce("least", "key").alias("component_id"),
        *[F.zeroifnull("n_links").alias("n_links")] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    width: int = SHINGLE_WORDS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key (nulls last) in each component, with all its columns.

    Ties are broken by the text's hash. If both key and hash are equal, one of the rows is kept.
    """
    rank_col = temp_column_name()
    order = {
        "keyless": column(key).isNull(),
        "key": column(key),
        "hash": F.xxhash64(column(text)),
    }
    ranked = docs.withColumn(
        rank_col, F.struct(*(expr.alias(name) for name, expr in order.items()))
    )
    components = jaccard_join(
        ranked, similarity, width, rank_col, text, count_links=False
    )
    representatives = (
        components.filter(F.col(rank_col) == F.col("component_id"))
        .select(rank_col)
        .distinct()
    )
    return (
        ranked.dropDuplicates([rank_col]).join(representatives, rank_col).drop(rank_col)
    )
