"""DuckDB statements over views named after the tables, stating what the store jobs return."""

LOAD_NODES_STORE_SQL = """
SELECT DISTINCT id, name, kind FROM bio_nodes
WHERE id IN (SELECT id FROM (SELECT DISTINCT id, name, kind FROM bio_nodes) GROUP BY id HAVING count(*) = 1)
"""

LOAD_EDGES_STORE_SQL = """
SELECT source, metaedge, target FROM bio_edges
"""

IMPORT_GRAPH_SQL = """
SELECT CASE WHEN metaedge = 'DaG' THEN target ELSE source END AS source, metaedge,
       CASE WHEN metaedge = 'DaG' THEN source ELSE target END AS target
FROM bio_edges
WHERE metaedge IS NOT NULL
  AND source IN (SELECT id FROM bio_nodes) AND target IN (SELECT id FROM bio_nodes)
"""

UPSERT_EDGES_FROM_FEED_SQL = """
WITH base AS (SELECT DISTINCT source, metaedge, target FROM bio_edges WHERE metaedge IS NOT NULL)
SELECT source, metaedge, target, 'base' AS origin, CAST(NULL AS TIMESTAMPTZ) AS added_at FROM base
UNION ALL
SELECT f.source, f.metaedge, f.target, 'feed', min(f.observed_at)
FROM edge_feed f
WHERE f.metaedge IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM base b WHERE b.source = f.source AND b.metaedge = f.metaedge AND b.target = f.target)
GROUP BY f.source, f.metaedge, f.target
"""
