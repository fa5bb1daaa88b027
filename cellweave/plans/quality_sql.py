"""DuckDB reference queries for the jobs in ``quality``, using their default settings."""

ENTRY_METRICS_CTES = """
entries AS (SELECT cell_id, gene_id, umis FROM gene_counts WHERE umis > 0),
entry_metrics AS (
    SELECT cell_id, count(*) AS n_genes, sum(umis)::BIGINT AS total,
           sum(if(symbol[:3] = 'MT-', umis, 0))::BIGINT AS total_mt,
           sum(if(symbol[:3] IN ('RPS', 'RPL'), umis, 0))::BIGINT AS total_ribo,
           100 * total_mt / total AS pct_mt, 100 * total_ribo / total AS pct_ribo
    FROM entries LEFT JOIN genes USING (gene_id) GROUP BY cell_id
)"""

_METRICS_CTES = f"""{ENTRY_METRICS_CTES},
metrics AS (
    SELECT * REPLACE (coalesce(n_genes, 0) AS n_genes, coalesce(total, 0) AS total,
                      coalesce(total_mt, 0) AS total_mt, coalesce(total_ribo, 0) AS total_ribo)
    FROM cells LEFT JOIN entry_metrics USING (cell_id)
)"""

_FENCES_CTES = f"""{_METRICS_CTES},
melted AS (
    SELECT cell_id, sample_id, unnest(['n_genes', 'total', 'pct_mt', 'pct_ribo']) AS metric,
           unnest([n_genes, total, pct_mt, pct_ribo]) AS value
    FROM metrics WHERE sample_id IS NOT NULL
),
fences AS (
    SELECT sample_id, metric, count(value) AS n_values, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM melted GROUP BY sample_id, metric
),
outliers AS (
    SELECT cell_id, metric FROM melted JOIN fences USING (sample_id, metric)
    WHERE value > upper_fence OR (metric = 'pct_ribo' AND value < lower_fence)
),
passing AS (
    SELECT * FROM metrics ANTI JOIN outliers USING (cell_id)
    WHERE n_genes >= 500 AND hashing_type = 'singlet' AND crispr_type = 'singlet'
)"""

_SUPPORTED_GENE_TOTALS_CTE = """
supported AS (
    SELECT cell_id, count(*) AS kept_genes, sum(umis)::BIGINT AS kept_total FROM entries
    WHERE gene_id IN (SELECT gene_id FROM entries JOIN cells USING (cell_id) GROUP BY gene_id HAVING count(*) >= 3)
    GROUP BY cell_id
)"""

CELL_QC_METRICS_SQL = f"WITH {_METRICS_CTES} SELECT cell_id, n_genes, total, total_mt, total_ribo, pct_mt, pct_ribo FROM metrics"

GENE_QC_METRICS_SQL = """
SELECT gene_id, symbol, count(umis) AS n_cells, coalesce(sum(umis), 0)::BIGINT AS total,
       coalesce(sum(umis), 0) / (SELECT nullif(count(*), 0) FROM cells) AS mean_umis,
       100 - 100 * count(umis) / (SELECT nullif(count(*), 0) FROM cells) AS pct_dropout,
       symbol[:3] = 'MT-' AS human_mt, symbol[:3] IN ('RPS', 'RPL') AS human_ribo,
       symbol[:3] = 'mt-' AS mouse_mt, symbol[:3] IN ('Rps', 'Rpl') AS mouse_ribo
FROM genes LEFT JOIN (SELECT * FROM gene_counts SEMI JOIN cells USING (cell_id) WHERE umis > 0) USING (gene_id)
GROUP BY gene_id, symbol
"""

QC_OUTLIER_FENCES_SQL = f"WITH {_FENCES_CTES} SELECT * FROM fences"

QC_FILTER_CELLS_FIRST_SQL = f"""
WITH {_FENCES_CTES},
supported AS (
    SELECT * FROM entries WHERE gene_id IN (
        SELECT gene_id FROM entries JOIN metrics USING (cell_id) WHERE n_genes >= 500
        GROUP BY gene_id HAVING count(*) >= 3)
)
SELECT cell_id, sample_id, n_genes, total, count(umis) AS kept_genes, coalesce(sum(umis), 0)::BIGINT AS kept_total
FROM passing LEFT JOIN supported USING (cell_id) GROUP BY ALL
"""

QC_FILTER_GENES_FIRST_SQL = f"""
WITH {_FENCES_CTES}, {_SUPPORTED_GENE_TOTALS_CTE}
SELECT cell_id, sample_id, n_genes, total, kept_genes, kept_total
FROM metrics JOIN supported USING (cell_id) ANTI JOIN outliers USING (cell_id) WHERE kept_genes >= 500
"""

QC_FILTER_FIXED_LIMITS_SQL = f"""
WITH {_METRICS_CTES}, {_SUPPORTED_GENE_TOTALS_CTE}
SELECT cell_id, n_genes, total, pct_mt,
       CASE WHEN coalesce(kept_genes, 0) < 200 THEN 'min_genes' WHEN n_genes > 6000 THEN 'max_genes'
            WHEN (pct_mt < 10) IS NOT TRUE THEN 'pct_mt' WHEN total > 2500 THEN 'total'
            WHEN hashing_type IS DISTINCT FROM 'singlet' THEN 'not_singlet' ELSE 'kept' END AS verdict
FROM metrics LEFT JOIN supported USING (cell_id)
"""

QC_FUNNEL_SQL = f"""
WITH {_FENCES_CTES},
steps(step_no, step) AS (
    VALUES (0, 'start'), (1, 'min_genes'), (2, 'n_genes'), (3, 'pct_mt'), (4, 'total'), (5, 'pct_ribo'),
           (6, 'hashing'), (7, 'crispr')
),
failures AS (
    SELECT cell_id, metric AS step FROM outliers
    UNION ALL SELECT cell_id, 'min_genes' FROM metrics WHERE n_genes < 500
    UNION ALL SELECT cell_id, 'hashing' FROM cells WHERE hashing_type IS DISTINCT FROM 'singlet'
    UNION ALL SELECT cell_id, 'crispr' FROM cells WHERE crispr_type IS DISTINCT FROM 'singlet'
),
first_failures AS (SELECT cell_id, min(step_no) AS step_no FROM failures JOIN steps USING (step) GROUP BY cell_id)
SELECT step_no, step,
       ((SELECT count(*) FROM cells) - sum(count(cell_id)) OVER (ORDER BY step_no))::BIGINT AS cells_left,
       count(cell_id) AS removed
FROM steps LEFT JOIN first_failures USING (step_no) GROUP BY step_no, step
"""

QC_CELLS_LEFT_SQL = f"""
WITH {_FENCES_CTES}
SELECT cells.sample_id, count(*) AS n_before, count(n_genes) AS n_after,
       round_even(1000 * n_after / n_before, 0) / 10 AS pct_left
FROM cells LEFT JOIN passing USING (cell_id) WHERE cells.sample_id IS NOT NULL GROUP BY cells.sample_id
"""

QC_DISTRIBUTIONS_SQL = f"""
WITH {_FENCES_CTES}
SELECT sample_id, step, metric, count(*) AS n_values, min(value) AS lowest, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3, max(value) AS highest
FROM (SELECT *, 'before' AS step FROM melted UNION ALL SELECT *, 'after' FROM melted SEMI JOIN passing USING (cell_id))
WHERE value IS NOT NULL GROUP BY ALL
"""

_COMPOSITION_TEMPLATE = """
SELECT sample_id, {label}, count(*) AS n_cells,
       round_even(1000 * count(*) / sum(count(*)) OVER (PARTITION BY sample_id), 0) / 10 AS pct
FROM cells WHERE sample_id IS NOT NULL AND {label} IS NOT NULL GROUP BY sample_id, {label} HAVING count(*) > 3
"""

GROUP_COMPOSITION_SQL = _COMPOSITION_TEMPLATE.format(label="cell_type")

GROUP_COMPOSITION_PIVOT_SQL = f"""
SELECT sample_id, max(pct) FILTER (crispr_type = 'singlet') AS pct_singlet,
       max(pct) FILTER (crispr_type = 'doublet') AS pct_doublet,
       max(pct) FILTER (crispr_type = 'unknown') AS pct_unknown
FROM ({_COMPOSITION_TEMPLATE.format(label="crispr_type")}) GROUP BY sample_id
"""
