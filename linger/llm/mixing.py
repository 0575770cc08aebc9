"""Mixing sources to target weights by hierarchical budgets.

A token budget flows down a tree, for instance domain, language, source, in
proportion to weights. What a leaf cannot use goes to its siblings first and to
its ancestors' siblings only when they are exhausted. A leaf reads its documents
in seeded epochs: whole ones as far as its budget goes, then a prefix.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linger.llm.ranges import HASH_SPAN, KEY, find_cuts, hashed
from linger.llm.tables import written
from linger.sources.tables import read_table

Path = tuple[str | None, ...]

# Bytes of UTF-8 text for each token, to size documents without a tokenizer.
BYTES_PER_TOKEN = 4


def estimated_tokens(text: Column) -> Column:
    """At least one, so that an empty document costs its separator."""
    return F.ceil((F.coalesce(F.octet_length(text), F.lit(0)) + 1) / BYTES_PER_TOKEN).cast("long")


@dataclass
class Node:
    """A node of the tree; ``capacity`` is the most that its leaves can deliver."""

    capacity: float = 0
    weight: float = 0
    children: dict[str | None, Node] = field(default_factory=dict)


def shared_out(budget: float, children: dict[str | None, Node]) -> dict[str | None, float]:
    """``budget`` by weight; what exceeds a child's capacity goes to its siblings by weight."""
    shares: dict[str | None, float] = {}
    left = dict(children)
    while left:
        weight = sum(n.weight for n in left.values())
        wanted = {k: budget * n.weight / weight if weight else 0.0 for k, n in left.items()}
        full = {k for k, n in left.items() if wanted[k] >= n.capacity}
        if not full:
            return shares | wanted
        for k in full:
            shares[k] = left.pop(k).capacity
            budget -= shares[k]
    return shares


def leaf_budgets(tokens: dict[Path, int], weight_of: Callable[[Path, int], float], budget: float, epochs: float) -> dict[Path, float]:
    """Tokens that each leaf contributes. ``weight_of(path, tokens below it)`` weighs a node among its siblings."""
    root = Node()
    below: dict[Path, int] = {}
    for path, n in tokens.items():
        for depth in range(len(path) + 1):
            below[path[:depth]] = below.get(path[:depth], 0) + n
    for path, n in below.items():
        node = root
        for name in path:
            node = node.children.setdefault(name, Node())
        node.capacity, node.weight = epochs * n, weight_of(path, n) if path else 1.0
    budgets: dict[Path, float] = {}

    def visit(node: Node, path: Path, amount: float) -> None:
        if not node.children:
            budgets[path] = amount
        for name, share in shared_out(amount, node.children).items():
            visit(node.children[name], (*path, name), share)

    visit(root, (), min(budget, root.capacity))
    return budgets


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    levels: dict[str, Column],
    weight_of: Callable[[Path, int], float],
    budget: Callable[[dict[Path, int]], float],
    epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """``docs(doc_id, text, ...)`` chosen to the target weights, with the ``epoch`` that each row belongs to, from 0.

    ``levels`` names the tree's levels from the top; a null value is a branch of
    its own. ``budget`` gets the tokens of every leaf and returns the mixture's
    total. Each leaf's amount is met to within one document. The number of leaves
    is that of the configured sources; one leaf may hold any share of the rows,
    since its prefix is found by counting, not by sorting it. Rows that repeat
    both id and text share one place in an epoch's order.
    """
    docs = docs.drop("epoch")
    path = F.to_json(F.array(*(c.cast("string") for c in levels.values())))
    sized = docs.select(path.alias("leaf"), "doc_id", hashed("text").alias("text_hash"), estimated_tokens(F.col("text")).alias("size"))
    sized = written(spark, sized, "mixture-sizes")
    found = sized.groupBy("leaf").agg(F.sum("size").alias("size"), F.first(F.from_json("leaf", "array<string>")).alias("path")).collect()
    if not found:
        return docs.withColumn("epoch", F.lit(0))
    found.sort(key=lambda r: r.leaf)
    tokens = {tuple(r.path): r.size for r in found}
    budgets = leaf_budgets(tokens, weight_of, budget(tokens), epochs)
    targets, whole, start = [], [], 0
    for r in found:
        amount = round(budgets[tuple(r.path)])
        whole.append(amount // r.size)
        targets.append(start + amount % r.size)
        start += r.size
    number = F.element_at(F.create_map(*(F.lit(x) for i, r in enumerate(found) for x in (r.leaf, i))), F.col("leaf"))
    full = F.element_at(F.array(*map(F.lit, whole)), F.col("number") + 1)

    def keyed(df: DataFrame, text_hash: Column) -> DataFrame:
        order = hashed(F.lit(seed), full, F.col("doc_id"), text_hash)
        return df.withColumn("number", number).withColumn("key", (F.col("number") * F.lit(HASH_SPAN).cast(KEY) + order).cast(KEY))

    cuts = find_cuts(keyed(sized, F.col("text_hash")).select("key", "size"), targets)
    rows = docs.select(F.struct("*").alias("row"), path.alias("leaf"), "doc_id", hashed("text").alias("text_hash"))
    limit = F.element_at(F.array(*(F.lit(str(c.key)).cast(KEY) for c in cuts)), F.col("number") + 1)
    times = full + F.when(F.col("key") < limit, 1).otherwise(0)
    return (
        keyed(rows, F.col("text_hash"))
        .select("row", times.cast("int").alias("times"))
        .where("times > 0")
        .select("row.*", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch"))
    )


def smoothed(power: float) -> Callable[[Path, int], float]:
    """Weights that lean towards small branches: tokens to a power below one."""
    return lambda path, tokens: tokens**power


def without_loss(weight_of: Callable[[Path, int], float], epochs: int) -> Callable[[dict[Path, int]], float]:
    """The least total at which every leaf is read at least once."""

    def total(tokens: dict[Path, int]) -> float:
        low, high = float(sum(tokens.values())), float(epochs * sum(tokens.values()))
        for _ in range(60):
            middle = (low + high) / 2
            budgets = leaf_budgets(tokens, weight_of, middle, epochs)
            if all(budgets[p] >= n for p, n in tokens.items()):
                high = middle
            else:
                low = middle
        return high

    return total


def mix_corpus(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The corpus mixture: small sources are repeated, up to twice, and nothing is left out."""
    family = F.regexp_extract(F.coalesce("source", F.lit("")), "^[^0-9]*", 0)
    levels = {"domain": family, "language": F.col("lang"), "source": F.col("source")}
    weights = smoothed(0.9)
    return mix_sources(spark, docs, levels, weights, without_loss(weights, 2), epochs=2)


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the mixture reads, in which epoch, with the branch each belongs to."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_corpus(spark, docs).select("doc_id", "lang", "source", "epoch", estimated_tokens(F.col("text")).alias("tokens"))
