"""DuckDB reference queries for the jobs in ``expression``, using their default settings."""

_NORMALIZED_CTES = """
normalized AS (
    SELECT cell_id, gene_id, 1e4 * umis / sum(umis) OVER (PARTITION BY cell_id) AS y, ln(1 + y) AS x
    FROM gene_counts WHERE umis > 0
),
n AS (SELECT count(DISTINCT cell_id) AS n FROM normalized)"""

_ROBUST_SCORES_CTES = """
deep AS (SELECT * FROM gene_counts WHERE umis > 0 QUALIFY count(*) OVER (PARTITION BY cell_id) >= 500),
n AS (SELECT count(DISTINCT cell_id) AS n FROM deep),
logged AS (
    SELECT cell_id, gene_id, ln(1 + 1e4 * umis / sum(umis) OVER (PARTITION BY cell_id)) AS x
    FROM (SELECT * FROM deep QUALIFY count(*) OVER (PARTITION BY gene_id) >= 3)
),
moments AS (
    SELECT gene_id, sum(x) / n AS mean_x, sum(x * x) / n - mean_x ^ 2 AS variance FROM logged, n GROUP BY gene_id, n
),
edges AS (
    SELECT quantile_cont(mean_x, [0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55,
                                  0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 1]) AS edges
    FROM moments
),
binned AS (
    SELECT moments.*, variance / mean_x AS d, len([edge FOR edge IN edges IF edge < mean_x])::INT AS bin_no
    FROM moments, edges
),
centred AS (SELECT *, d - median(d) OVER (PARTITION BY bin_no) AS excess FROM binned),
scores AS (
    SELECT *,
           0.6744897501960817 * nullif(excess / median(abs(excess)) OVER (PARTITION BY bin_no), 'nan'::DOUBLE) AS score
    FROM centred
)"""

_SELECTED_GENES_CTES = f"""{_ROBUST_SCORES_CTES},
selected AS (
    SELECT * FROM scores
    WHERE coalesce(score, 0)
       >= coalesce((SELECT score FROM scores ORDER BY score DESC NULLS LAST LIMIT 1 OFFSET 1999), '-inf')
)"""

_Z_SCORES_CTES = f"""{_NORMALIZED_CTES},
moments AS (
    SELECT gene_id, sum(y) / n AS mean, (sum(y * y) - n * mean ^ 2) / nullif(n - 1, 0) AS variance
    FROM normalized, n GROUP BY gene_id, n
),
logs AS (
    SELECT gene_id, ln(1 + mean) AS log_mean, ln(if(variance > 0, variance, NULL) / mean) AS log_dispersion FROM moments
),
binned AS (
    SELECT *, greatest(1, ceil(20 * ((log_mean - lowest) / (highest - lowest)))) AS bin_no
    FROM (SELECT *, min(log_mean) OVER () AS lowest, max(log_mean) OVER () AS highest FROM logs)
),
scores AS (
    SELECT gene_id, log_mean, log_dispersion,
           if(count(log_dispersion) OVER bin = 1, 1 + 0 * log_dispersion,
              (log_dispersion - avg(log_dispersion) OVER bin) / nullif(stddev_samp(log_dispersion) OVER bin, 0)) AS z
    FROM binned WINDOW bin AS (PARTITION BY bin_no)
)"""

NORMALIZE_LOG_COUNTS_SQL = f"WITH {_NORMALIZED_CTES} SELECT cell_id, gene_id, y AS normalized, x FROM normalized"

MATRIX_MARGIN_SUMS_SQL = """
SELECT if(gene_id IS NULL, 'cell', 'gene') AS axis, coalesce(gene_id, cell_id) AS item_id,
       count(*) FILTER (umis > 0) AS n_positive, sum(umis)::BIGINT AS total,
       sum(umis::BIGINT * umis)::BIGINT AS total_squares
FROM gene_counts GROUP BY GROUPING SETS (gene_id, cell_id)
"""

MEAN_EXPRESSION_BY_TYPE_SQL = f"""
WITH {_NORMALIZED_CTES},
types AS (SELECT cell_type, count(*) AS n_cells FROM cells WHERE cell_type IS NOT NULL GROUP BY cell_type),
grid AS (SELECT *, unnest((SELECT list(gene_id) FROM genes)) AS gene_id FROM types)
SELECT cell_type, gene_id, n_cells, coalesce(sum(x), 0) / n_cells AS mean_x
FROM grid LEFT JOIN (SELECT * FROM normalized JOIN cells USING (cell_id)) USING (cell_type, gene_id)
GROUP BY cell_type, gene_id, n_cells
"""

PSEUDOBULK_COUNTS_SQL = """
WITH grouped AS (
    SELECT cell_id, sample_id, cell_type, count(*) OVER (PARTITION BY sample_id, cell_type) AS n_cells
    FROM cells WHERE sample_id IS NOT NULL AND cell_type IS NOT NULL QUALIFY n_cells >= 5
),
sums AS (
    SELECT grouped.sample_id, cell_type, gene_id, n_cells, count(*) AS n_expressing, sum(umis)::BIGINT AS umis
    FROM grouped JOIN gene_counts USING (cell_id) WHERE gene_counts.umis > 0 GROUP BY ALL
)
SELECT *, 1e6 * umis / sum(umis) OVER (PARTITION BY sample_id, cell_type) AS cpm FROM sums
"""

VARIABLE_GENES_ROBUST_SQL = f"""
WITH {_ROBUST_SCORES_CTES}
SELECT gene_id, mean_x, bin_no, score,
       coalesce(coalesce(score, 0) >= (SELECT list(score ORDER BY score DESC NULLS LAST)[count(*) // 10] FROM scores),
                true) AS selected
FROM scores
"""

VARIABLE_GENES_CUTOFFS_SQL = f"""
WITH {_Z_SCORES_CTES} SELECT *, coalesce(log_mean > 0.0125 AND log_mean < 3 AND z > 0.5, false) AS selected FROM scores
"""

VARIABLE_GENES_TOP_Z_SQL = f"""
WITH {_Z_SCORES_CTES}
SELECT *,
       coalesce(z >= (SELECT min(z) FROM (SELECT z FROM scores ORDER BY z DESC NULLS LAST LIMIT 2000)),
                false) AS selected
FROM scores
"""

PREPROCESS_COUNTS_SQL = f"WITH {_SELECTED_GENES_CTES} SELECT * FROM logged SEMI JOIN selected USING (gene_id)"

CELL_CYCLE_SCORES_SQL = f"""
WITH {_NORMALIZED_CTES},
tiers AS (
    SELECT gene_id, 25 * (row_number() OVER (ORDER BY sum(x), gene_id) - 1) // count(*) OVER () AS tier
    FROM normalized GROUP BY gene_id
),
members AS (
    SELECT DISTINCT phase, gene_id, tier FROM tiers JOIN genes USING (gene_id) JOIN cycle_genes USING (symbol)
    WHERE phase IN ('S', 'G2/M')
),
controls AS (
    SELECT phase, tiers.gene_id FROM tiers JOIN members USING (tier) EXCEPT SELECT phase, gene_id FROM members
),
roles AS (SELECT phase, gene_id, 1 AS sign FROM members UNION ALL SELECT *, -1 FROM controls),
weights AS (
    SELECT phase, gene_id, sign / count(*) OVER (PARTITION BY phase, sign) AS weight
    FROM roles WHERE phase IN (SELECT phase FROM controls)
),
scores AS (
    SELECT cell_id, sum(if(phase = 'S', x * weight, 0)) + (SELECT min(0) FROM weights WHERE phase = 'S') AS s_score,
           sum(if(phase = 'G2/M', x * weight, 0)) + (SELECT min(0) FROM weights WHERE phase = 'G2/M') AS g2m_score
    FROM normalized LEFT JOIN weights USING (gene_id) GROUP BY cell_id
)
SELECT *, CASE WHEN s_score + g2m_score IS NULL THEN NULL WHEN s_score < 0 AND g2m_score < 0 THEN 'G1'
               WHEN g2m_score > s_score THEN 'G2M' ELSE 'S' END AS phase
FROM scores
"""
