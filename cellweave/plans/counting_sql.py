"""DuckDB reference queries for the jobs in ``counting`` with their default settings."""

from cellweave.plans.alignments_sql import FEATURES_CTE, SAM_RECORDS_CTE

_RECORDS_CTE = """
records AS (SELECT * REPLACE (replace(contig, 'GRCh38-2020-A_chr', 'chr') AS contig) FROM alignments)"""

# Assign each distinct (contig, pos, cigar) in "records" to annotation intervals.
_ASSIGNMENT_CTES = f"""{FEATURES_CTE},
placements AS (
    SELECT DISTINCT contig, pos, cigar, regexp_extract_all(cigar, '[0-9]+[MDN=X]') AS runs
    FROM records WHERE regexp_full_match(cigar, '([0-9]+[MIDNSHP=X])+')
),
runs AS (SELECT contig, pos, cigar, unnest(runs) AS run, generate_subscripts(runs, 1) AS run_no FROM placements),
blocks AS (
    SELECT *, run[:-2]::BIGINT AS length,
           (pos - 1 + sum(run[:-2]::BIGINT) OVER (PARTITION BY contig, pos, cigar ORDER BY run_no))::BIGINT AS block_end
    FROM runs QUALIFY run[-1] != 'N' AND length > 0
),
assigned AS (
    SELECT DISTINCT b.contig, pos, cigar, kind, feature, start_pos, end_pos
    FROM (SELECT *, unnest(range((block_end - length) // 100000, block_end // 100000 + 1)) AS zone FROM blocks) b
    JOIN (SELECT *, unnest(range(start_pos // 100000, end_pos // 100000 + 1)) AS zone FROM features) f
      ON b.contig = f.contig AND b.zone = f.zone AND start_pos < block_end AND block_end - length < end_pos
    QUALIFY kind = min(kind) OVER (PARTITION BY b.contig, pos, cigar)
),
tagged AS (SELECT * FROM records WHERE barcode IS NOT NULL AND umi IS NOT NULL)"""

ASSIGNED_ALIGNMENTS_CTES = f"{_RECORDS_CTE}, {_ASSIGNMENT_CTES}"

RANK_BARCODES_SQL = """
SELECT *, row_number() OVER deepest_first AS rank_no,
       sum(molecules) OVER deepest_first / sum(molecules) OVER (PARTITION BY sample_id) AS cumulative_share,
       row_number() OVER deepest_first <= 25000 AS kept
FROM (SELECT sample_id, barcode, count(DISTINCT umi) AS molecules
      FROM alignments WHERE barcode IS NOT NULL AND umi IS NOT NULL GROUP BY ALL)
WINDOW deepest_first AS (PARTITION BY sample_id ORDER BY molecules DESC, barcode)
"""

_COUNTS_CTES = f"""{ASSIGNED_ALIGNMENTS_CTES},
counts AS (
    SELECT sample_id, barcode, feature, count(DISTINCT umi) AS molecules
    FROM tagged JOIN assigned USING (contig, pos, cigar)
    SEMI JOIN (SELECT * FROM ({RANK_BARCODES_SQL}) WHERE kept) USING (sample_id, barcode)
    GROUP BY ALL
)"""

COUNT_MOLECULES_SQL = f"WITH {_COUNTS_CTES} SELECT * FROM counts"

EXPORT_COUNT_CSV_SQL = f"""
WITH {_COUNTS_CTES},
counted_features AS (SELECT DISTINCT sample_id, feature FROM counts)
SELECT sample_id, 0::BIGINT AS line_no, 'barcodes,' || string_agg(feature, ',' ORDER BY feature) AS line
FROM counted_features GROUP BY sample_id
UNION ALL
SELECT sample_id, row_number() OVER (PARTITION BY sample_id ORDER BY barcode),
       barcode || ',' || string_agg(coalesce(molecules, 0), ',' ORDER BY feature)
FROM (SELECT DISTINCT sample_id, barcode FROM counts) JOIN counted_features USING (sample_id)
LEFT JOIN counts USING (sample_id, barcode, feature)
GROUP BY sample_id, barcode
"""

READS_TO_MARKED_MATRIX_SQL = f"""
WITH {_COUNTS_CTES},
profiles AS (
    SELECT sample_id, barcode, sample_id || '-' || split_part(barcode, '-', 1) AS cell_name,
           list((feature, molecules) ORDER BY feature) AS profile, count(*) AS n_features,
           sum(molecules)::BIGINT AS total,
           sum(if(feature IN (SELECT te_name FROM named_repeats), molecules, 0))::BIGINT AS te_molecules
    FROM counts GROUP BY sample_id, barcode
),
unrepeated AS (SELECT * FROM profiles QUALIFY barcode = min(barcode) OVER (PARTITION BY sample_id, cell_name, profile))
SELECT cell_id, barcode, n_features, total AS molecules, te_molecules
FROM cells LEFT JOIN unrepeated USING (sample_id, cell_name) WHERE sample_id IN (SELECT sample_id FROM alignments)
"""

MERGE_TOPUP_READS_SQL = f"""
WITH {SAM_RECORDS_CTE},
records AS (
    SELECT * REPLACE (replace(contig, 'GRCh38-2020-A_chr', 'chr') AS contig)
    FROM (SELECT *, true AS earlier FROM alignments UNION ALL BY NAME SELECT * FROM sam_records)
),
{_ASSIGNMENT_CTES}
SELECT sample_id, barcode, feature, count(DISTINCT umi) FILTER (earlier) AS molecules_before,
       count(DISTINCT umi) AS molecules_after
FROM tagged JOIN assigned USING (contig, pos, cigar) GROUP BY ALL
"""

ASSIGN_READS_TO_FEATURES_SQL = f"""
WITH {ASSIGNED_ALIGNMENTS_CTES}
SELECT read_id, kind, feature, count(*) AS records
FROM records JOIN (SELECT DISTINCT contig, pos, cigar, kind, feature FROM assigned) USING (contig, pos, cigar)
GROUP BY ALL
"""

READ_FATE_SUMMARY_SQL = f"""
WITH {ASSIGNED_ALIGNMENTS_CTES},
fates AS (
    SELECT sample_id, CASE WHEN barcode IS NULL THEN 'no_barcode' WHEN umi IS NULL THEN 'no_umi'
                           WHEN contig IS NULL OR pos IS NULL OR cigar IS NULL THEN 'unmapped'
                           ELSE coalesce(kind, 'unannotated') END AS fate
    FROM records LEFT JOIN (SELECT DISTINCT contig, pos, cigar, kind FROM assigned) USING (contig, pos, cigar)
)
SELECT sample_id, fate, count(*) AS records, 100 * count(*) / sum(count(*)) OVER (PARTITION BY sample_id) AS pct
FROM fates GROUP BY sample_id, fate
"""

COUNT_TE_LOCI_SQL = f"""
WITH {ASSIGNED_ALIGNMENTS_CTES}
SELECT contig, start_pos, end_pos, feature AS te_name, count(DISTINCT (sample_id, barcode, umi)) AS molecules,
       count(DISTINCT (sample_id, barcode)) AS n_barcodes
FROM tagged JOIN assigned USING (contig, pos, cigar) WHERE kind = 'te' GROUP BY ALL
"""

COUNT_MOLECULES_FROM_BUCKETS_SQL = COUNT_MOLECULES_SQL
