"""DuckDB reference queries for the jobs in ``example_study``."""

from cellweave.plans.replicates_sql import MATCHED_LINES_CTES

SELECT_CELLS_SQL = """
SELECT cell_id, cell_name, cells.sample_id, guide, count(*) FILTER (umis > 0) AS n_genes,
       coalesce(sum(umis), 0)::BIGINT AS total
FROM cells LEFT JOIN gene_counts USING (cell_id)
WHERE cells.sample_id IN ('DQ00000_rep1', 'DQ00000_rep2', 'DQ00001_rep1', 'DQ00001_rep2', 'DQ00001_rep3')
  AND target_gene = 'NTC'
GROUP BY ALL
"""

ANNOTATE_CELLS_WITH_FEATURES_SQL = f"""
WITH {MATCHED_LINES_CTES}
SELECT cell_id, file_id, line_no, hashtag, target_gene,
       max(molecules) FILTER (feature = 'ValkA') AS te_a, max(molecules) FILTER (feature = 'ValkB') AS te_b,
       max(molecules) FILTER (feature = 'RPLQ1') AS gene_a, max(molecules) FILTER (feature = 'RPSQ1') AS gene_b
FROM cells LEFT JOIN kept USING (sample_id, cell_name) LEFT JOIN counts USING (file_id, line_no) GROUP BY ALL
"""
