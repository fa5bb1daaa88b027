"""DuckDB reference queries for the jobs in ``containers`` with their default settings."""

from cellweave.plans.quality_sql import CELL_QC_METRICS_SQL

LOAD_CELL_CONTAINER_SQL = """
WITH entries AS (
    SELECT *, CASE WHEN cell_id NOT IN (SELECT cell_id FROM cells) THEN 'unknown_cell'
                   WHEN gene_id NOT IN (SELECT gene_id FROM genes) THEN 'unknown_gene'
                   WHEN umis <= 0 THEN 'stored_zero' ELSE 'loaded' END AS status
    FROM gene_counts
)
SELECT sample_id, count(*) AS entries, count(*) FILTER (status = 'unknown_cell') AS unknown_cell,
       count(*) FILTER (status = 'unknown_gene') AS unknown_gene,
       count(*) FILTER (status = 'stored_zero') AS stored_zero,
       count(*) FILTER (status = 'loaded') AS loaded, count(DISTINCT cell_id) FILTER (status = 'loaded') AS n_cells,
       count(DISTINCT gene_id) FILTER (status = 'loaded') AS n_genes,
       sum(if(status = 'loaded', umis, 0))::BIGINT AS total
FROM entries GROUP BY sample_id
"""

READ_MATRIX_WITH_FILTER_SQL = """
SELECT gene_id, (row_number() OVER (ORDER BY gene_id) - 1)::INT AS column_no, count(*) AS entries,
       sum(umis)::BIGINT AS total
FROM gene_counts
WHERE cell_id IN (SELECT cell_id FROM gene_counts GROUP BY cell_id HAVING count(*) BETWEEN 200 AND 6000)
GROUP BY gene_id HAVING sum(umis) > 1
"""

FIRST_CELLS_TRIAL_SQL = """
WITH entries AS (
    SELECT * FROM gene_counts WHERE umis > 0 AND cell_id IN (SELECT cell_id FROM cells ORDER BY cell_id LIMIT 300)
    QUALIFY count(*) OVER (PARTITION BY cell_id) BETWEEN 200 AND 6000
)
SELECT gene_id, count(cell_id) AS n_cells, (SELECT count(DISTINCT cell_id) FROM entries) AS kept_cells
FROM genes LEFT JOIN entries USING (gene_id) GROUP BY gene_id
"""

FILTER_GENES_BY_TOTAL_SQL = """
SELECT cell_id, count(*) AS n_genes, sum(umis)::BIGINT AS total, count(*) FILTER (kept) AS kept_genes,
       sum(if(kept, umis, 0))::BIGINT AS kept_total
FROM (SELECT *, sum(umis) OVER (PARTITION BY gene_id) >= 3 AS kept FROM gene_counts WHERE umis > 0) GROUP BY cell_id
"""

SPLIT_CELLS_SQL = """
SELECT cell_id, row_number() OVER (ORDER BY cell_id) - 1 AS row_no,
       floor(row_no / ceil(count(*) OVER () / 8))::INT AS split_no, count(umis) AS entries
FROM cells LEFT JOIN gene_counts USING (cell_id) GROUP BY cell_id
"""

BUCKET_CELL_CONTAINER_SQL = f"""
WITH levels AS (
    SELECT cell_id, ln(1 + 10000.0::DOUBLE * umis / sum(umis) OVER (PARTITION BY cell_id)) AS x
    FROM gene_counts WHERE umis > 0
)
SELECT cell_id, n_genes, total, pct_mt, pct_ribo, mean_level, top_level
FROM ({CELL_QC_METRICS_SQL})
LEFT JOIN (SELECT cell_id, avg(x) AS mean_level, max(x) AS top_level FROM levels GROUP BY cell_id) USING (cell_id)
"""
