"""Weighted source mixing with hierarchical token budgets, in plain Spark SQL.

The hierarchy is corpus > domain > language > source. Each node's budget is split among its children
by weight. A child's shortfall is redistributed to its siblings first, and to the parent's siblings
only when all of them are at capacity. Each leaf then contributes as many full epochs as its budget
allows, and fills the remainder with a partial epoch sampled in seeded random order.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    expr,
    floor,
    lit,
    regexp_count,
    try_element_at,
    xxhash64,
)

from buycast.functions.columns import to_aliased_columns
from buycast.llm.frames import (
    checkpoint_and_free_shuffles,
    select_texts,
    pack_row_struct,
)
from buycast.operators.skew import lookup_join

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class Mixture:
    """Target composition of a training set. Weights are relative among siblings; 0 excludes a node.

    Attributes:
        domains: Mapping from source to domain. Unlisted and null sources map to ``other_domain``.
        other_weight: Default weight for an unlisted or null domain, language or source.
        tokens: Total token budget; defaults to the corpus size. The mix is smaller only if the
            budget exceeds the capacity of the whole corpus.
        max_epochs: Maximum number of passes over a leaf's text; 1.5 allows half to be used twice.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    other_domain: str = "other"
    other_weight: float = 1.0
    tokens: int | None = None
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = chain.from_iterable(level.values() for level in self.weights)
        if min(self.other_weight, self.max_epochs, self.tokens or 0, *weights) < 0:
            raise ValueError("weights, epochs and tokens must not be negative")

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        return self.domain_weights, self.lang_weights, self.source_weights


def count_words(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``lang``, ``source`` and word count (``n_tokens``)."""
    word_count = regexp_count("text", lit(r"\S+")).cast("long").alias("n_tokens")
    return checkpoint_and_free_shuffles(
        select_texts(docs, "lang", "source").select(
            "doc_id", "lang", "source", word_count
        )
    )


def plan_mix(token_counts: DataFrame, mixture: Mixture) -> DataFrame:
    """Build a per-leaf sampling plan from rows with the ``count_words`` schema, in any token unit.

    Returns ``path`` (domain, language, source), the available ``tokens``, the ``budget``, the
    number of full ``epochs`` and ``last_draw``, the partial epoch's inclusive sampling threshold
    (null if there is none). This is the lowest threshold that meets the budget, so the overshoot is
    less than one document.
    """
    docs_with_path = token_counts.select("doc_id", "n_tokens", _path(mixture))
    leaves = docs_with_path.groupBy("path").agg(
        *to_aliased_columns(tokens="sum(n_tokens)", n_docs="count(*)")
    )
    leaves = checkpoint_and_free_shuffles(
        _allocate_budgets(checkpoint_and_free_shuffles(leaves), mixture).withColumn(
            "epochs", expr("if(budget > 0, budget div tokens, 0)")
        )
    )
    plan = leaves.join(
        _find_sampling_thresholds(docs_with_path, leaves, mixture), "path", "left"
    )
    return plan.select("path", "tokens", "budget", "epochs", "last_draw")


def sample_documents(docs: DataFrame, plan: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each sampled copy as a ``row`` struct with its ``domain`` and zero-based ``epoch``.

    Sampling depends only on a row's ``doc_id``, ``lang`` and ``source`` and on its leaf's plan, so
    texts are not sorted, and are shuffled only if the plan is too large to broadcast.
    """
    docs_with_path = docs.filter("doc_id IS NOT NULL").select(
        pack_row_struct(), "doc_id", _path(mixture)
    )
    docs_with_plan = lookup_join(
        docs_with_path, plan.select("path", "epochs", "last_draw"), ["path"], "doc_id"
    )
    in_partial_epoch = coalesce(_sampling_key(mixture) <= col("last_draw"), lit(False))
    return (
        docs_with_plan.withColumn(
            "copies", col("epochs") + in_partial_epoch.cast("long")
        )
        .filter("copies > 0")
        .selectExpr(
            "row", "path[0] AS domain", "explode(sequence(0L, copies - 1)) AS epoch"
        )
    )


def mix_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample ``docs`` to match ``mixture``, preserving all columns.

    Tokens are counted as words. Null and empty texts have zero tokens, and a leaf with only such
    texts produces no rows. A null language or source is treated as a regular node. Rows with a null
    id are dropped. Duplicate rows all count and are sampled together. The result is independent of
    row order.
    """
    return sample_documents(docs, plan_mix(count_words(docs), mixture), mixture).select(
        "row.*"
    )


def _look_up(mapping: Mapping[str, object], key: Column, default: object) -> Column:
    if not mapping:
        return lit(default)
    map_col = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return coalesce(try_element_at(map_col, key), lit(default))


def _path(mixture: Mixture) -> Column:
    lang = col("lang").cast("string")
    source = col("source").cast("string")
    domain = _look_up(mixture.domains, source, mixture.other_domain)
    return array(domain, lang, source).alias("path")


def _sampling_key(mixture: Mixture) -> Column:
    """Return the seeded hash that orders documents within their leaf's partial epoch."""
    return xxhash64(lit(mixture.seed), "epochs", col("doc_id").cast("long"))


def _allocate_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Aggregate capacities bottom-up and allocate budgets top-down, one level at a time."""
    weights = [
        _look_up(level_weights, col("path")[depth], mixture.other_weight).cast("double")
        for depth, level_weights in enumerate(mixture.weights)
    ]
    eligible_leaves = leaves.select(
        "path",
        array(*weights).alias("weights"),
        floor(col("tokens") * float(mixture.max_epochs)).alias("capacity"),
    ).filter("capacity > 0 AND array_min(weights) > 0")

    total_budget_sql = (
        "sum(tokens)" if mixture.tokens is None else f"max({mixture.tokens}L)"
    )
    budgets = leaves.groupBy(F.slice("path", 1, 0).alias("node")).agg(
        *to_aliased_columns(budget=total_budget_sql)
    )
    for depth in range(len(LEVELS)):
        children = eligible_leaves.groupBy(
            F.slice("path", 1, depth + 1).alias("child")
        ).agg(
            *to_aliased_columns(
                capacity="sum(capacity)", weight=f"max(weights[{depth}])"
            )
        )
        children_with_parent = children.withColumn("node", F.slice("child", 1, depth))
        budgets = _split_parent_budgets(
            children_with_parent.join(budgets.hint("merge"), "node")
        )
    return leaves.join(budgets.toDF("path", "budget"), "path", "left").fillna(
        0, ["budget"]
    )


def _split_parent_budgets(children: DataFrame) -> DataFrame:
    """Split each ``node``'s budget among its children by water-filling.

    Children saturate in order of capacity per unit weight. Each child's candidate ``level`` is the
    remaining budget per unit of remaining weight, assuming all earlier children are saturated. The
    actual level is the highest candidate. Rounding the running totals keeps the sum of the integer
    budgets exact.
    """
    window_prefix = "PARTITION BY node ORDER BY capacity / weight, child ROWS BETWEEN"
    cumulative_window = f"OVER ({window_prefix} UNBOUNDED PRECEDING AND CURRENT ROW)"
    remaining_window = (
        "OVER (PARTITION BY node ORDER BY capacity / weight DESC, child DESC)"
    )
    level_sql = f"(budget - sum(capacity) {cumulative_window} + capacity) / sum(weight) {remaining_window}"
    share_sql = "least(capacity, weight * max(level) OVER (PARTITION BY node))"
    previous_total_sql = (
        "lag(total, 1, 0L) OVER (PARTITION BY node ORDER BY capacity / weight, child)"
    )
    return (
        children.withColumn("level", expr(level_sql))
        .withColumn("share", expr(share_sql))
        .withColumn("total", expr(f"bigint(round(sum(share) {cumulative_window}))"))
        .selectExpr(
            "child AS node", f"least(capacity, total - {previous_total_sql}) AS budget"
        )
    )


def _find_sampling_thresholds(
    docs_with_path: DataFrame, leaves: DataFrame, mixture: Mixture
) -> DataFrame:
    """Find the sampling key at which each leaf's partial epoch meets its budget.

    To avoid sorting all n documents in a leaf, tokens are summed into about sqrt(n) buckets by key
    range. Only the roughly sqrt(n) documents in the bucket that reaches the budget are sorted.
    """
    partial_epoch_leaves = leaves.selectExpr(
        "path",
        "epochs",
        "budget - epochs * tokens AS missing",
        "63 - int(log2(n_docs) / 2) AS shift",
    ).filter("missing > 0")
    keyed_docs = (
        lookup_join(docs_with_path, partial_epoch_leaves, ["path"], "doc_id", "inner")
        .withColumn("draw", _sampling_key(mixture))
        .withColumn("span", expr("shiftright(draw, shift)"))
    )
    boundary_buckets = _find_budget_boundary(keyed_docs, "span")
    boundary_docs = lookup_join(
        keyed_docs.drop("missing"), boundary_buckets, ["path", "span"], None, "inner"
    )
    return _find_budget_boundary(boundary_docs, "draw").selectExpr(
        "path", "draw AS last_draw"
    )


def _find_budget_boundary(keyed_docs: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's running token total reaches ``missing``.

    In the result, ``missing`` is the budget remaining just before that value.
    """
    return (
        keyed_docs.groupBy("path", "missing", order_col)
        .agg(F.sum("n_tokens").alias("here"))
        .withColumn(
            "before",
            expr(f"sum(here) OVER (PARTITION BY path ORDER BY {order_col}) - here"),
        )
        .filter("before < missing AND missing <= before + here")
        .selectExpr("path", order_col, "missing - before AS missing")
    )
