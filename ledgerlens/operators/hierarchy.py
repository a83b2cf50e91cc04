"""Org-chart traversal over an employee -> manager edge table.

Reachability is found level by level: each level is one join of the current
frontier with the edges, and each frontier is checkpointed to the session's
checkpoint directory so the plan does not grow with the depth.  Each reached
employee carries the ids above it, which
turns subtree sizes into a single aggregate.  Upward
chains use pointer doubling: every round joins each unfinished chain with
the chain of its last manager, so the number of rounds grows with the log
of the depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.scratch import checkpointed


def _reach(org: DataFrame, root: int, with_above: bool = False) -> DataFrame:
    """Employees reachable below ``root`` with level and name path.

    With ``with_above`` each row also carries ``above``: the ids of its
    managers from the root down.
    """
    edges = org.select("employee_id", "manager_id", "name").where(
        (F.col("employee_id") != F.lit(root)) & (F.col("employee_id") != F.col("manager_id"))
    )
    frontier = (
        edges.where(F.col("manager_id") == F.lit(root))
        .select(
            "employee_id",
            "manager_id",
            "name",
            F.lit(1).alias("level"),
            F.col("name").alias("hierarchy_path"),
            *([F.array(F.lit(root).cast("long")).alias("above")] if with_above else []),
        )
        .transform(checkpointed)
    )
    levels = [frontier]
    while not frontier.isEmpty():
        parents = frontier.select(
            F.col("employee_id").alias("_parent"),
            F.col("hierarchy_path").alias("_path"),
            *([F.col("above").alias("_above")] if with_above else []),
            "level",
        )
        frontier = (
            edges.join(parents, F.col("manager_id") == F.col("_parent"))
            .select(
                "employee_id",
                "manager_id",
                "name",
                (F.col("level") + 1).alias("level"),
                F.concat(F.col("_path"), F.lit(" > "), F.col("name")).alias("hierarchy_path"),
                *([F.concat(F.col("_above"), F.array(F.col("_parent"))).alias("above")] if with_above else []),
            )
            .transform(checkpointed)
        )
        levels.append(frontier)
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out


def descendants(org: DataFrame, root: int = 1) -> DataFrame:
    """All direct and indirect reports of ``root`` with level (from 1) and the name path.

    A self-managed employee is never its own report, so the root is never
    re-entered; an employee is reached at most once because it has one
    manager.  For the same reason the search ends by itself at any depth.
    """
    return _reach(org, root).select(
        "employee_id", "manager_id", "name", F.col("level").cast("int").alias("level"), "hierarchy_path"
    )


def org_levels_and_span(org: DataFrame, root: int = 1) -> DataFrame:
    """Depth, direct reports and whole-tree size of the root and of everyone under it.

    Every reached employee carries the ids of its managers up to the root, so
    the size of each reporting tree is one aggregate over those ids: each
    employee counts once for every manager above it.
    """
    reached = _reach(org, root, with_above=True)
    totals = reached.select(F.explode("above").alias("employee_id")).groupBy("employee_id").agg(
        F.count("*").alias("total_reports")
    )
    direct = (
        org.where(F.col("employee_id") != F.col("manager_id"))
        .groupBy(F.col("manager_id").alias("employee_id"))
        .agg(F.count("*").alias("direct_reports"))
    )
    root_row = org.sparkSession.range(1).select(F.lit(root).cast("long").alias("employee_id"), F.lit(0).alias("level"))
    nodes = reached.select("employee_id", "level").unionByName(root_row)
    return (
        nodes.join(direct, "employee_id", "left")
        .join(totals, "employee_id", "left")
        .select(
            "employee_id",
            F.col("level").cast("int").alias("level"),
            F.coalesce("direct_reports", F.lit(0)).cast("long").alias("direct_reports"),
            F.coalesce("total_reports", F.lit(0)).cast("long").alias("total_reports"),
        )
    )


def manager_chain(org: DataFrame) -> DataFrame:
    """For each employee, the manager ids up to the top and why the chain ends.

    ``chain_end`` is ``'root'`` (a self-managed employee is reached),
    ``'no_manager'`` (NULL manager), ``'unknown_manager'`` (an id naming no
    employee) or ``'cycle'`` (a manager repeats).  Chains grow by pointer
    doubling: an unfinished chain is extended with the whole chain of its last
    element, so ``k`` rounds follow up to ``2**k`` links.
    """
    known = org.select(F.col("employee_id").alias("_id"), F.col("manager_id").alias("_mgr"))
    # Initial state: the direct manager, and whether the chain already ends.
    first = org.select("employee_id", "manager_id").join(
        known.select(F.col("_id").alias("manager_id"), F.lit(True).alias("_exists")), "manager_id", "left"
    )
    self_managed = F.col("manager_id") == F.col("employee_id")
    state = first.select(
        "employee_id",
        F.when(self_managed | F.col("manager_id").isNull() | F.col("_exists").isNull(), F.array().cast("array<bigint>"))
        .otherwise(F.array("manager_id"))
        .alias("chain"),
        F.when(self_managed, F.lit("root"))
        .when(F.col("manager_id").isNull(), F.lit("no_manager"))
        .when(F.col("_exists").isNull(), F.lit("unknown_manager"))
        .alias("chain_end"),
    ).transform(checkpointed)
    while not state.where(F.col("chain_end").isNull()).isEmpty():
        last = state.select(
            F.col("employee_id").alias("_last"), F.col("chain").alias("_more"), F.col("chain_end").alias("_end")
        )
        open_ = state.where(F.col("chain_end").isNull()).withColumn("_last", F.element_at("chain", -1))
        extended = open_.join(last, "_last", "left")
        combined = F.concat("chain", "_more")
        # The first repeated id marks a cycle; keep the chain up to just before it.
        dedup = F.array_distinct(combined)
        repeats = F.size(dedup) < F.size(combined)
        grown = extended.select(
            "employee_id",
            F.when(repeats, _before_first_repeat(combined)).otherwise(combined).alias("chain"),
            F.when(repeats, F.lit("cycle"))
            .when(F.col("_end") == "root", F.lit("root"))
            .when(F.col("_end").isNotNull(), F.col("_end"))
            .alias("chain_end"),
        )
        state = state.where(F.col("chain_end").isNotNull()).unionByName(grown).transform(checkpointed)
    return state.select(
        "employee_id", "chain", F.size("chain").cast("int").alias("depth"), "chain_end"
    )


def _before_first_repeat(chain):
    """The prefix of ``chain`` up to (excluding) the first element already seen earlier in it."""
    idx = F.sequence(F.lit(1), F.size(chain))
    seen_before = F.transform(idx, lambda i: F.array_contains(F.slice(chain, 1, i - 1), F.element_at(chain, i)))
    first_dup = F.array_position(seen_before, True)
    return F.slice(chain, 1, first_dup - 1)
