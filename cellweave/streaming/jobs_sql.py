"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from cellweave.plans.counting_sql import ASSIGNED_ALIGNMENTS_CTES
from cellweave.plans.quality_sql import ENTRY_METRICS_CTES

STREAM_CLEAN_SAM_SQL = """
SELECT file_id, count(*) AS lines_seen, count(*) FILTER (kept) AS lines_kept,
       count(*) FILTER (starts_with(line, '@')) AS header_lines,
       count(*) FILTER (kept AND contains(line, 'GRCh38-2020-A_chr')) AS lines_renamed
FROM (SELECT *, starts_with(line, '@') OR contains(line, 'CB:') AS kept FROM sam_lines) GROUP BY file_id
"""

STREAM_MOLECULE_COUNTS_SQL = f"""
WITH {ASSIGNED_ALIGNMENTS_CTES}
SELECT sample_id, barcode, feature, count(DISTINCT umi) AS molecules
FROM tagged JOIN assigned USING (contig, pos, cigar) GROUP BY ALL
"""

STREAM_DAILY_YIELD_SQL = """
SELECT sample_id, run_ts::DATE AS run_day, count(*) AS records, count(DISTINCT read_id) AS n_reads,
       count(DISTINCT read_id) FILTER (barcode IS NOT NULL) AS barcoded_reads,
       count(DISTINCT read_id) FILTER (barcode IS NOT NULL AND umi IS NOT NULL AND contig IS NOT NULL) AS usable_reads
FROM alignments GROUP BY ALL
"""

STREAM_CELL_QC_SQL = f"""
WITH {ENTRY_METRICS_CTES} SELECT cell_id, n_genes, total, pct_mt, pct_ribo, n_genes >= 500 AS deep_enough FROM entry_metrics
"""
