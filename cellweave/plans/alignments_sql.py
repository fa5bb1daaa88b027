"""DuckDB reference queries for the jobs in ``alignments``, using their default settings."""

NAMED_REPEATS_CTE = """
named_repeats AS (
    SELECT contig, start_pos, end_pos, split_part(string_split(label, '|')[4], ':', 1) AS te_name
    FROM repeat_bed WHERE len(string_split(label, '|')) >= 4
)"""

FEATURES_CTE = f"""{NAMED_REPEATS_CTE},
features AS (
    SELECT contig, 'gene' AS kind, symbol AS feature, start_pos, end_pos FROM gene_exons WHERE end_pos > start_pos
    UNION
    SELECT contig, 'te', te_name, start_pos, end_pos FROM named_repeats WHERE end_pos > start_pos
)"""

SAM_RECORDS_CTE = """
sam_fields AS (SELECT *, string_split(line, chr(9)) AS f FROM sam_lines),
sam_records AS (
    SELECT file_id, line_no, sample_id, f[1] AS read_name, TRY_CAST(f[2] AS INT) AS flag, nullif(f[3], '*') AS contig,
           nullif(TRY_CAST(f[4] AS BIGINT), 0) AS pos, TRY_CAST(f[5] AS INT) AS mapq, nullif(f[6], '*') AS cigar,
           [substr(tag, 6) FOR tag IN f[12:] IF starts_with(tag, 'CB:Z:')][1] AS barcode,
           [substr(tag, 6) FOR tag IN f[12:] IF starts_with(tag, 'UB:Z:')][1] AS umi
    FROM sam_fields
    WHERE NOT starts_with(line, '@') AND len(f) >= 11 AND regexp_full_match(f[2], '[0-9]{1,9}')
      AND regexp_full_match(f[4], '[0-9]{1,9}') AND regexp_full_match(f[5], '[0-9]{1,9}')
)"""

CLEAN_SAM_FILES_SQL = """
SELECT file_id, line_no, sample_id, replace(line, 'GRCh38-2020-A_chr', 'chr') AS line
FROM sam_lines WHERE starts_with(line, '@') OR contains(line, 'CB:')
"""

PARSE_SAM_RECORDS_SQL = f"WITH {SAM_RECORDS_CTE} SELECT * FROM sam_records"

CHECK_SAM_CONTIGS_SQL = f"""
WITH {SAM_RECORDS_CTE},
declarations AS (
    SELECT file_id, [substr(x, 4) FOR x IN f IF starts_with(x, 'SN:')][1] AS name,
           [substr(x, 4) FOR x IN f IF starts_with(x, 'LN:')][1] AS length
    FROM sam_fields WHERE f[1] = '@SQ'
),
declared AS (
    SELECT file_id, replace(name, 'GRCh38-2020-A_chr', 'chr') AS contig, max(length::BIGINT) AS declared_length
    FROM declarations WHERE name IS NOT NULL AND regexp_full_match(length, '[0-9]{{1,10}}') GROUP BY ALL
),
used AS (SELECT file_id, replace(contig, 'GRCh38-2020-A_chr', 'chr') AS contig, pos, line_no
         FROM sam_records WHERE contig IS NOT NULL),
counted AS (
    SELECT file_id, contig, declared_length, count(line_no) AS records,
           count(*) FILTER (pos > declared_length) AS past_end
    FROM declared FULL JOIN used USING (file_id, contig) GROUP BY ALL
)
SELECT *, contig IN (SELECT contig FROM gene_exons UNION SELECT contig FROM repeat_bed) AS annotated FROM counted
"""

CLEAN_AND_INDEX_ALIGNMENTS_SQL = """
SELECT sample_id, coalesce(replace(contig, 'GRCh38-2020-A_chr', 'chr'), '*') AS contig, count(*) AS records,
       count(DISTINCT read_id) AS n_reads, min(pos) AS first_pos, max(pos) AS last_pos
FROM alignments WHERE barcode IS NOT NULL GROUP BY 1, 2
"""

BUILD_FEATURE_INDEX_SQL = f"""
WITH {FEATURES_CTE},
tracks AS (
    SELECT * FROM features
    UNION ALL
    SELECT contig, 'any exon', '', start_pos, end_pos FROM features WHERE kind = 'gene'
),
borders AS (
    SELECT contig, kind, feature, place, sum(step) AS step
    FROM (SELECT *, unnest([start_pos, end_pos]) AS place, unnest([1, -1]) AS step FROM tracks) GROUP BY ALL
),
depths AS (SELECT *, sum(step) OVER (PARTITION BY contig, kind, feature ORDER BY place) AS depth FROM borders),
merged AS (
    SELECT contig, kind, feature, place AS start_pos,
           lead(place) OVER (PARTITION BY contig, kind, feature ORDER BY place) AS end_pos
    FROM depths WHERE depth = 0 OR depth = step QUALIFY depth > 0
),
exonic AS (
    SELECT contig, start_pos, end_pos, sum(end_pos - start_pos) OVER (PARTITION BY contig ORDER BY start_pos) AS so_far
    FROM merged WHERE kind = 'any exon'
)
SELECT m.*, (coalesce(b.so_far - greatest(b.end_pos - m.end_pos, 0), 0)
             - coalesce(a.so_far - greatest(a.end_pos - m.start_pos, 0), 0))::BIGINT AS exonic_bases
FROM merged m
ASOF LEFT JOIN exonic a ON m.contig = a.contig AND m.start_pos >= a.start_pos
ASOF LEFT JOIN exonic b ON m.contig = b.contig AND m.end_pos >= b.start_pos
WHERE m.kind != 'any exon'
"""

EXTRACT_TE_NAMES_SQL = (
    f"WITH {NAMED_REPEATS_CTE} SELECT DISTINCT te_name FROM named_repeats"
)

FETCH_REGION_READS_SQL = """
WITH records AS (
    SELECT replace(contig, 'GRCh38-2020-A_chr', 'chr') AS contig, sample_id, read_id, flag, pos, cigar,
           regexp_extract_all(cigar, '[0-9]+[MDN=X]') AS runs, count(*) AS records
    FROM alignments WHERE barcode IS NOT NULL AND regexp_full_match(cigar, '([0-9]+[MIDNSHP=X])+') GROUP BY ALL
),
runs AS (
    SELECT *, run[:-2]::BIGINT AS length, pos - 1 + sum(run[:-2]::BIGINT) OVER so_far AS run_end
    FROM (SELECT *, unnest(runs) AS run, generate_subscripts(runs, 1) AS run_no FROM records)
    WINDOW so_far AS (PARTITION BY contig, sample_id, read_id, flag, pos, cigar ORDER BY run_no)
),
regions AS (
    SELECT DISTINCT contig, start_pos, end_pos FROM gene_exons WHERE symbol IN (SELECT target_gene FROM tag_library)
),
shared AS (
    SELECT *, least(run_end, end_pos) - greatest(run_end - length, start_pos) AS bases
    FROM regions JOIN runs USING (contig) WHERE pos IS NOT NULL
)
SELECT contig, start_pos, end_pos, sample_id, read_id, flag, pos, cigar,
       sum(if(run[-1] = 'N', 0, bases))::BIGINT AS covered_bases, records
FROM shared WHERE bases > 0 GROUP BY ALL
"""
