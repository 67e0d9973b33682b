"""Mixing a corpus to target weights over a domain - language - source tree.

The token budget flows from the root down.  Children share their parent's
budget by weight; a child that cannot use its share leaves the rest to its
siblings, and only when a whole branch is exhausted does its parent's sibling
get more.  Each leaf then yields its budget from seeded epochs: whole passes
over its documents first, then a prefix of one more pass in random order.

The tree is a table and every level is shared out by window functions, so
nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.llm.rows import packed
from jobmarket.session import new_run_dir
from jobmarket.sources.tables import write_table

LEVELS = ["domain", "lang", "source"]
# Documents per slot; only one slot of a leaf is ever put in order.
SLOT_DOCS = 10_000
MISSING = "unknown"


def count_tokens(text: Column) -> Column:
    """Tokens of a text, taken as runs between white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _share(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``budget``: the parent's ``parent_budget`` shared by weight, nobody
    getting more than ``capacity``.

    Taken in order of capacity per weight, the siblings that fill up form a
    prefix.  The level that the others reach is the largest quotient of what is
    left of the budget and the weight still open.
    """
    filling = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "node")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("parent_budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    level = F.max(F.col("left") / F.col("open")).over(Window.partitionBy(*parent))
    return (
        nodes.where("weight > 0")
        .withColumn("left", left).withColumn("open", F.sum("weight").over(onward))
        .withColumn("level", level)
        .withColumn("budget", F.least("capacity", F.col("weight") * F.col("level")))
    )


def leaf_budgets(
    leaves: DataFrame, weights: dict[str, float], budget_share: float, max_epochs: float,
) -> DataFrame:
    """Token budget of every leaf of ``leaves(domain, lang, source, tokens)``.

    ``weights`` names nodes by path, such as ``"web"`` or ``"web/en"``; others
    weigh 1, and weight 0 leaves a branch out.  The whole budget is
    ``budget_share`` of all tokens.  No leaf gives more than ``max_epochs``
    times its tokens.
    """
    known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
    budgets = leaves.agg((F.sum("tokens") * F.lit(budget_share)).alias("budget"))
    for depth in range(1, len(LEVELS) + 1):
        path = LEVELS[:depth]
        node = F.concat_ws("/", *path)
        weight = F.coalesce(known[node], F.lit(1.0)) if weights else F.lit(1.0)
        nodes = leaves.groupBy(*path).agg(
            (F.sum("tokens") * F.lit(float(max_epochs))).alias("capacity"),
        ).withColumns({"node": node, "weight": weight, "root": F.lit(0)})
        above = budgets.withColumnRenamed("budget", "parent_budget").withColumn("root", F.lit(0))
        joined = nodes.join(above, ["root", *path[:-1]])
        budgets = _share(joined, ["root", *path[:-1]]).select(*path, "budget")
    return budgets


def mix_sources(
    docs: DataFrame, domain: Column, weights: dict[str, float],
    budget_share: float = 0.5, max_epochs: float = 2.0, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """The documents of a weighted mix, each with the number of times to use it.

    ``domain`` gives a document's domain; a missing domain, language or source
    is a branch of its own, ``unknown``.  Documents without tokens are never
    chosen.  A leaf's last pass takes the documents whose middle token lies
    within what is left of its budget, so leaves are off by less than one
    document.  Repeats of a row are chosen together, and so are equal texts without
    an id.

    Returns the columns of ``docs`` and epochs, which replaces a column of that
    name.
    """
    run_dir = new_run_dir(docs.sparkSession, "mixing")
    text_without_id = F.when(F.col(id_col).isNull(), F.col(text_col))
    place = {
        "domain": F.coalesce(domain, F.lit(MISSING)),
        "lang": F.coalesce(F.col(lang_col), F.lit(MISSING)),
        "source": F.coalesce(F.col(source_col), F.lit(MISSING)),
        # Position in the seeded random order, evenly spread over [0, 1).
        "position": F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), F.col(id_col), text_without_id), 11) * F.lit(2.0**-53),
        "tokens": count_tokens(F.col(text_col)),
    }
    counted = write_table(
        docs.select(*[c.alias(name) for name, c in place.items()]).where("tokens > 0"),
        f"{run_dir}/tokens.parquet")
    leaves = write_table(
        counted.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")),
        f"{run_dir}/leaves.parquet")
    plan = write_table(
        leaves.join(leaf_budgets(leaves, weights, budget_share, max_epochs), LEVELS).select(
            *LEVELS, F.floor(F.col("budget") / F.col("tokens")).alias("passes"),
            (F.col("budget") % F.col("tokens")).alias("rest"),
            F.ceil(F.col("n") / SLOT_DOCS).alias("slots")),
        f"{run_dir}/plan.parquet")

    # Slots before the one where the budget ends are taken whole.
    slotted = counted.join(plan, LEVELS).withColumn(
        "slot", F.floor(F.col("position") * F.col("slots")))
    in_order = Window.partitionBy(*LEVELS).orderBy("slot")
    ending = (
        slotted.groupBy(*LEVELS, "slot", "rest").agg(F.sum("tokens").alias("tokens"))
        .withColumn("before", F.sum("tokens").over(in_order) - F.col("tokens"))
        .where("before <= rest and rest < before + tokens").select(*LEVELS, "slot", "before")
    )
    one_by_one = Window.partitionBy(*LEVELS).orderBy("position")
    cuts = (
        slotted.join(ending, [*LEVELS, "slot"])
        .withColumn("middle", F.col("before") + F.sum("tokens").over(one_by_one)
                    - F.col("tokens") / 2)
        .groupBy(*LEVELS, "slot", "slots")
        .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("position"))).alias("cut"))
        .select(*LEVELS, F.coalesce(
            "cut", F.col("slot") / F.col("slots") - F.lit(2.0**-53)).alias("cut"))
    )
    chosen = write_table(plan.join(cuts, LEVELS).select(
        F.struct(*LEVELS).alias("leaf"), "passes", "cut"), f"{run_dir}/chosen.parquet")

    leaf = F.struct(*[place[level].alias(level) for level in LEVELS])
    return (
        packed(docs.drop("epochs"), leaf=leaf, position=place["position"],
               filled=F.coalesce(F.col(text_col).rlike(r"\S"), F.lit(False)))
        .where("filled").join(chosen, "leaf")
        .withColumn("epochs", F.col("passes") + (F.col("position") <= F.col("cut")).cast("long"))
        .where("epochs > 0").select("row.*", "epochs")
    )
