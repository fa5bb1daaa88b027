"""DuckDB reference queries for the jobs in ``replicates``, using their default settings."""

from cellweave.plans.alignments_sql import NAMED_REPEATS_CTE

_HEADERS_CTES = """
split_lines AS (SELECT *, string_split(line, ',')[1] AS barcode, string_split(line, ',')[2:] AS fields FROM count_csv),
headers AS (SELECT file_id, dataset, fields AS names FROM split_lines WHERE line_no = 0),
header_entries AS (
    SELECT file_id, dataset, unnest(names) AS feature, generate_subscripts(names, 1) AS place FROM headers
),
dataset_features AS (
    SELECT dataset, feature,
           (row_number() OVER (PARTITION BY dataset ORDER BY min((file_id, place))) - 1)::INT AS column_no,
           count(*) AS n_files
    FROM header_entries GROUP BY dataset, feature
)"""

# The "counts" CTE holds every non-null value from the valid lines, including zeros.
_COUNTS_CTES = f"""{_HEADERS_CTES},
sound AS (
    SELECT * FROM split_lines JOIN headers USING (file_id, dataset)
    WHERE line_no > 0 AND len(fields) = len(names)
      AND len([x FOR x IN fields IF NOT regexp_full_match(x, '[0-9]{{0,9}}')]) = 0
),
counts AS (
    SELECT *
    FROM (SELECT file_id, line_no, unnest(names) AS feature, TRY_CAST(unnest(fields) AS BIGINT) AS molecules FROM sound)
    WHERE molecules IS NOT NULL
)"""

MATCHED_LINES_CTES = f"""{_COUNTS_CTES},
kept AS (
    SELECT file_id, line_no, dataset, sample_id, sample_id || '-' || split_part(barcode, '-', 1) AS cell_name
    FROM sound LEFT JOIN (SELECT file_id, line_no, list((feature, molecules) ORDER BY feature) AS profile
                          FROM counts GROUP BY ALL) USING (file_id, line_no)
    QUALIFY row_number() OVER (PARTITION BY dataset, split_part(barcode, '-', 1), profile ORDER BY file_id, line_no) = 1
),
matched AS (SELECT * FROM kept JOIN cells USING (sample_id, cell_name)),
counted_cells AS (SELECT * FROM cells JOIN (SELECT DISTINCT sample_id, dataset FROM count_csv) USING (sample_id))"""

_TE_COUNTS_CTES = f"""{MATCHED_LINES_CTES}, {NAMED_REPEATS_CTE},
totals AS (
    SELECT cell_id, cell_type, target_gene, coalesce(sum(molecules), 0)::BIGINT AS total
    FROM matched LEFT JOIN counts USING (file_id, line_no) GROUP BY ALL
),
elements AS (
    SELECT cell_id, feature AS te_name, sum(molecules)::BIGINT AS molecules
    FROM matched JOIN counts USING (file_id, line_no)
    WHERE counts.molecules > 0 AND feature IN (SELECT te_name FROM named_repeats) GROUP BY ALL
)"""

READ_COUNT_CSV_SQL = f"""
WITH {_COUNTS_CTES}
SELECT file_id, line_no, sample_id, barcode, feature, molecules FROM sound JOIN counts USING (file_id, line_no)
WHERE molecules > 0
"""

ASSEMBLE_REPLICATES_SQL = f"""
WITH {MATCHED_LINES_CTES}, {NAMED_REPEATS_CTE},
entries AS (
    SELECT cell_id, file_id, line_no, feature, molecules, feature IN (SELECT te_name FROM named_repeats) AS is_te
    FROM matched JOIN counts USING (file_id, line_no) WHERE molecules > 0
)
SELECT cell_id, file_id, line_no, feature, molecules, is_te FROM counted_cells LEFT JOIN entries USING (cell_id)
"""

EXPORT_ASSEMBLED_CSV_SQL = f"""
WITH {MATCHED_LINES_CTES}
SELECT dataset, 0::BIGINT AS line_no, coalesce(string_agg(',' || feature, '' ORDER BY column_no), '') AS line
FROM (SELECT DISTINCT dataset FROM count_csv) LEFT JOIN dataset_features USING (dataset) GROUP BY dataset
UNION ALL
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY cell_id, file_id, line_no),
       concat(cell_name, string_agg(concat(',', molecules), '' ORDER BY column_no) FILTER (column_no IS NOT NULL))
FROM counted_cells LEFT JOIN kept USING (dataset, sample_id, cell_name) LEFT JOIN dataset_features USING (dataset)
LEFT JOIN counts USING (file_id, line_no, feature)
GROUP BY dataset, cell_id, cell_name, file_id, line_no
"""

ATTACH_COUNTS_TO_CELLS_SQL = f"""
WITH {MATCHED_LINES_CTES},
known AS (
    SELECT dataset, feature, place FROM header_entries
    WHERE file_id IN (SELECT min(file_id) FROM headers GROUP BY dataset) AND feature IN (SELECT symbol FROM genes)
),
lines AS (
    SELECT cell_id, file_id, line_no, coalesce(list(molecules ORDER BY place) FILTER (place IS NOT NULL), []) AS counts
    FROM matched LEFT JOIN known USING (dataset) LEFT JOIN counts USING (file_id, line_no, feature) GROUP BY ALL
)
SELECT cell_id, file_id, line_no, counts FROM counted_cells LEFT JOIN lines USING (cell_id)
"""

TOP_TEN_FEATURES_SQL = f"""
WITH {MATCHED_LINES_CTES}
SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY sum(molecules) DESC, feature))::INT AS rank_no,
       feature, sum(molecules)::BIGINT AS total
FROM matched JOIN counts USING (file_id, line_no) WHERE molecules > 0 GROUP BY dataset, feature QUALIFY rank_no <= 10
"""

MARK_TE_FEATURES_SQL = f"""
WITH {_HEADERS_CTES}, {NAMED_REPEATS_CTE}
SELECT *, feature IN (SELECT te_name FROM named_repeats) AS is_te, feature IN (SELECT symbol FROM genes) AS is_gene
FROM dataset_features
"""

RECONCILE_REPLICATES_SQL = f"""
WITH {MATCHED_LINES_CTES},
line_fates AS (
    SELECT l.sample_id, count(*) FILTER (line_no > 0) AS data_lines,
           count(*) FILTER (line_no > 0 AND s.dataset IS NULL) AS skipped,
           count(s.dataset) FILTER (k.dataset IS NULL) AS repeated,
           count(k.dataset) FILTER (m.cell_id IS NULL) AS unmatched, count(m.cell_id) AS matched
    FROM count_csv l LEFT JOIN sound s USING (file_id, line_no) LEFT JOIN kept k USING (file_id, line_no)
    LEFT JOIN matched m USING (file_id, line_no) GROUP BY l.sample_id
),
cell_lines AS (SELECT cells.sample_id, cell_id, count(line_no) AS n FROM cells LEFT JOIN matched USING (cell_id)
               GROUP BY ALL)
SELECT line_fates.*, count(cell_id) AS n_cells, count(*) FILTER (n = 0) AS cells_without_line,
       count(*) FILTER (n > 1) AS cells_with_several
FROM line_fates LEFT JOIN cell_lines USING (sample_id) GROUP BY ALL
"""

UPSERT_REPLICATE_COUNTS_SQL = f"""
WITH {_COUNTS_CTES},
winners AS (
    SELECT sample_id, barcode, file_id, line_no,
           count(DISTINCT file_id) OVER (PARTITION BY sample_id, barcode) AS n_files
    FROM sound QUALIFY row_number() OVER (PARTITION BY sample_id, barcode ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT sample_id, barcode, file_id, line_no, count(*) FILTER (counts.molecules > 0) AS n_features,
       coalesce(sum(counts.molecules), 0)::BIGINT AS molecules, n_files
FROM winners LEFT JOIN counts USING (file_id, line_no) GROUP BY ALL
"""

DOMINANT_TE_PER_CELL_SQL = f"""
WITH {_TE_COUNTS_CTES}
SELECT *, count(*) OVER (PARTITION BY cell_id, molecules) AS n_tied
FROM elements QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY molecules DESC, te_name) = 1
"""

TE_SHARE_PER_CELL_SQL = f"""
WITH {_TE_COUNTS_CTES}
SELECT cell_id, total AS molecules, coalesce(sum(elements.molecules), 0)::BIGINT AS te_molecules,
       count(te_name) AS n_tes,
       100 * te_molecules / nullif(total, 0) AS pct_te
FROM totals LEFT JOIN elements USING (cell_id) GROUP BY cell_id, total
"""

MEAN_TE_BY_CELL_TYPE_SQL = f"""
WITH {_TE_COUNTS_CTES},
typed AS (SELECT *, count(*) OVER (PARTITION BY cell_type) AS n_cells FROM totals WHERE cell_type IS NOT NULL)
SELECT cell_type, te_name, n_cells, sum(molecules) / n_cells AS mean_molecules,
       100 * count(*) / n_cells AS pct_expressing
FROM typed JOIN elements USING (cell_id) GROUP BY cell_type, te_name, n_cells
"""

TE_RESPONSE_TO_TARGETS_SQL = f"""
WITH {_TE_COUNTS_CTES},
used AS (SELECT *, count(*) OVER (PARTITION BY target_gene) AS n_cells FROM totals WHERE total > 0),
levels AS (
    SELECT target_gene, te_name, n_cells, sum(10000 * molecules / total) / n_cells AS mean_level
    FROM used JOIN elements USING (cell_id) GROUP BY target_gene, te_name, n_cells
),
compared AS (
    SELECT t.*, coalesce(c.mean_level, (SELECT min(0) FROM used WHERE target_gene = 'NTC')) AS control_level
    FROM levels t LEFT JOIN levels c ON c.te_name = t.te_name AND c.target_gene = 'NTC' WHERE t.target_gene != 'NTC'
)
SELECT *, log2(mean_level / nullif(control_level, 0)) AS log2_ratio FROM compared
"""
