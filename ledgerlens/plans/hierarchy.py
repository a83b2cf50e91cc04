"""Org-chart reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import hierarchy
from ledgerlens.plans.common import tables

ROOT_EMPLOYEE = 1


def descendants(spark: SparkSession, root: str) -> DataFrame:
    """All reports under the top of the org chart."""
    (org,) = tables(spark, root, "org_members")
    return hierarchy.descendants(org, ROOT_EMPLOYEE)


def org_levels_and_span(spark: SparkSession, root: str) -> DataFrame:
    """Depth and reporting-tree size of everyone under the top."""
    (org,) = tables(spark, root, "org_members")
    return hierarchy.org_levels_and_span(org, ROOT_EMPLOYEE)


def manager_chain(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's chain of managers and why it ends."""
    (org,) = tables(spark, root, "org_members")
    return hierarchy.manager_chain(org)


# The same results stated in DuckDB SQL over the raw tables, used by the tests.

DESCENDANTS_SQL = """
WITH RECURSIVE t(employee_id, manager_id, name, level, hierarchy_path) AS (
    SELECT employee_id, manager_id, name, 1, name FROM org_members WHERE manager_id = 1 AND employee_id <> 1
    UNION ALL
    SELECT o.employee_id, o.manager_id, o.name, t.level + 1, t.hierarchy_path || ' > ' || o.name
    FROM org_members o JOIN t ON o.manager_id = t.employee_id
    WHERE o.employee_id <> 1 AND o.employee_id <> o.manager_id)
SELECT employee_id, manager_id, name, level::INT AS level, hierarchy_path FROM t
"""

ORG_LEVELS_AND_SPAN_SQL = """
WITH RECURSIVE t(employee_id, level) AS (
    SELECT 1::BIGINT, 0
    UNION ALL
    SELECT o.employee_id, t.level + 1 FROM org_members o JOIN t ON o.manager_id = t.employee_id
    WHERE o.employee_id <> 1 AND o.employee_id <> o.manager_id),
anc(a, d) AS (
    SELECT o.manager_id, o.employee_id FROM org_members o JOIN t USING (employee_id) WHERE o.employee_id <> 1
    UNION ALL
    SELECT o.manager_id, anc.d FROM anc JOIN org_members o ON o.employee_id = anc.a WHERE anc.a <> 1),
tot AS (SELECT a AS employee_id, count(*) AS n FROM anc GROUP BY a),
dr AS (SELECT manager_id AS employee_id, count(*) AS n FROM org_members WHERE employee_id <> manager_id GROUP BY 1)
SELECT t.employee_id, t.level::INT AS level, coalesce(dr.n, 0)::BIGINT AS direct_reports,
       coalesce(tot.n, 0)::BIGINT AS total_reports
FROM t LEFT JOIN dr USING (employee_id) LEFT JOIN tot USING (employee_id)
"""

MANAGER_CHAIN_SQL = """
WITH RECURSIVE w(employee_id, cur, chain, chain_end) AS (
    SELECT employee_id, employee_id, []::BIGINT[], NULL::VARCHAR FROM org_members
    UNION ALL
    SELECT w.employee_id, o.manager_id,
           CASE WHEN o.manager_id IS NULL OR o.manager_id = o.employee_id OR x.employee_id IS NULL
                     OR list_contains(w.chain, o.manager_id) THEN w.chain
                ELSE list_append(w.chain, o.manager_id) END,
           CASE WHEN o.manager_id IS NULL THEN 'no_manager'
                WHEN o.manager_id = o.employee_id THEN 'root'
                WHEN x.employee_id IS NULL THEN 'unknown_manager'
                WHEN list_contains(w.chain, o.manager_id) THEN 'cycle' END
    FROM w JOIN org_members o ON o.employee_id = w.cur
    LEFT JOIN org_members x ON x.employee_id = o.manager_id
    WHERE w.chain_end IS NULL)
SELECT employee_id, chain, len(chain)::INT AS depth, chain_end FROM w WHERE chain_end IS NOT NULL
"""
