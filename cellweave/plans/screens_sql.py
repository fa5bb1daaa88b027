"""DuckDB SQL reference queries for the jobs in ``screens``, using their default settings."""

_TAG_CALLS_CTES = """
grid AS (SELECT cell_id, unnest((SELECT list(tag_id) FROM tag_library)) AS tag_id FROM cells),
full_counts AS (
    SELECT cell_id, assay, tag_id, tag_name, coalesce(umis, 0)::BIGINT AS umis
    FROM grid JOIN tag_library USING (tag_id) LEFT JOIN tag_counts USING (cell_id, tag_id)
),
best AS (
    SELECT cell_id, assay, first(tag_name ORDER BY umis DESC, tag_id) AS best_tag, max(umis) AS best_umis,
           coalesce(list(umis ORDER BY umis DESC)[2], 0) AS second_umis
    FROM full_counts GROUP BY ALL
),
calls AS (
    SELECT *, log2(nullif(best_umis, 0) / second_umis) AS log2_margin,
           CASE WHEN best_umis > 2 * second_umis THEN 'singlet' WHEN best_umis <= 5 THEN 'unknown'
                ELSE 'doublet' END AS margin_call
    FROM best
)"""

BEST_TWO_TAGS_SQL = f"WITH {_TAG_CALLS_CTES} SELECT * FROM best"

CALL_TAGS_BY_MARGIN_SQL = f"WITH {_TAG_CALLS_CTES} SELECT * FROM calls"

TAG_CALL_AGREEMENT_SQL = f"""
WITH {_TAG_CALLS_CTES}
SELECT assay, coalesce(if(assay = 'hashing', hashing_type, crispr_type), 'missing') AS upstream_call, margin_call,
       count(*) AS n_cells, count(*) FILTER (best_tag = if(assay = 'hashing', hashtag, guide)) AS same_tag
FROM calls JOIN cells USING (cell_id) WHERE assay IN ('hashing', 'crispr') GROUP BY ALL
"""

GUIDE_KNOCKDOWN_SQL = """
WITH guide_counts AS (SELECT * FROM tag_counts JOIN tag_library USING (tag_id) WHERE assay = 'crispr' AND umis > 0),
carriers AS (
    SELECT cell_id, tag_id, tag_name, target_gene, total
    FROM guide_counts g JOIN (SELECT cell_id, sum(umis) AS total FROM gene_counts GROUP BY cell_id) USING (cell_id)
    WHERE total > 0 AND NOT EXISTS (
        SELECT * FROM guide_counts o
        WHERE o.cell_id = g.cell_id AND o.tag_id != g.tag_id AND g.umis <= 2::BIGINT * o.umis)
),
levels AS (
    SELECT tag_id, target_gene, symbol, sum(1e4 * umis / total) AS level
    FROM carriers JOIN gene_counts USING (cell_id) JOIN genes USING (gene_id) GROUP BY ALL
),
means AS (
    SELECT *, coalesce((SELECT level FROM levels l WHERE l.tag_id = g.tag_id AND l.symbol = g.target_gene), 0)
               / n_cells AS mean_level,
           (SELECT coalesce(sum(level), 0) FROM levels l WHERE l.target_gene = 'NTC' AND l.symbol = g.target_gene)
               / (SELECT nullif(count(*), 0) FROM carriers c WHERE c.target_gene = 'NTC') AS control_level
    FROM (SELECT tag_id, tag_name, target_gene, count(*) AS n_cells FROM carriers WHERE target_gene != 'NTC'
          GROUP BY ALL) g
)
SELECT *, mean_level / nullif(control_level, 0) AS remaining FROM means
"""

_CONTROL_VALUES_CTES = """
vector_values AS (
    SELECT cell_id, (generate_subscripts(vec, 1) - 1)::INT AS dim, unnest(vec)::DOUBLE AS value FROM cell_vectors
),
control_values AS (SELECT * FROM vector_values JOIN cells USING (cell_id) WHERE target_gene = 'NTC')"""

_CENTERED_SELECT = """
SELECT cell_id, list(value - mean ORDER BY dim) AS centered FROM vector_values JOIN centre USING (dim) GROUP BY cell_id
"""

CENTER_ON_POOLED_CONTROLS_SQL = f"""
WITH {_CONTROL_VALUES_CTES},
centre AS (SELECT dim, avg(value) AS mean FROM control_values GROUP BY dim)
{_CENTERED_SELECT}
"""

CENTER_ON_CONTROL_GUIDES_SQL = f"""
WITH {_CONTROL_VALUES_CTES},
guides AS (SELECT guide, dim, avg(value) AS value FROM control_values WHERE guide IS NOT NULL GROUP BY guide, dim),
centre AS (SELECT dim, avg(value) AS mean FROM guides GROUP BY dim)
{_CENTERED_SELECT}
"""

NEAREST_CONTROL_CELLS_SQL = """
WITH points AS (SELECT cell_id, vec[1:30]::DOUBLE[] AS vec FROM cell_vectors),
controls AS (SELECT cell_id, vec FROM points JOIN cells USING (cell_id) WHERE target_gene = 'NTC'),
pairs AS (
    SELECT p.cell_id, c.cell_id AS neighbor_id, list_distance(p.vec, c.vec) AS distance
    FROM points p JOIN controls c ON p.cell_id != c.cell_id
)
SELECT cell_id, (row_number() OVER (PARTITION BY cell_id ORDER BY distance, neighbor_id))::INT AS rank_no,
       neighbor_id, distance
FROM pairs QUALIFY rank_no <= 20
"""

CENTER_ON_NEAREST_CONTROLS_SQL = f"""
WITH {_CONTROL_VALUES_CTES},
centres AS (
    SELECT n.cell_id, dim, avg(value) AS mean, count(*)::INT AS n_controls
    FROM ({NEAREST_CONTROL_CELLS_SQL}) n JOIN control_values c ON c.cell_id = n.neighbor_id GROUP BY n.cell_id, dim
)
SELECT cell_id, n_controls, list(value - mean ORDER BY dim) AS centered
FROM vector_values JOIN centres USING (cell_id, dim) GROUP BY cell_id, n_controls
"""

CONTROL_COVARIANCE_SQL = f"""
WITH {_CONTROL_VALUES_CTES}
SELECT i.dim AS dim_i, j.dim AS dim_j, count(*) AS n_controls, avg(i.value) AS mean_i,
       covar_samp(i.value, j.value) AS covariance
FROM control_values i JOIN control_values j USING (cell_id) GROUP BY ALL HAVING count(*) >= 2
"""

CONTROL_COVARIANCE_SHRUNK_SQL = f"""
WITH summed AS (
    SELECT *, max(dim_i) OVER () + 1 AS p, sum(if(dim_i = dim_j, covariance, 0)) OVER () AS t,
           sum(covariance ^ 2) OVER () AS f
    FROM ({CONTROL_COVARIANCE_SQL})
),
weighted AS (
    SELECT *, least(1, ((1 - 2 / p) * f + t ^ 2) / nullif((n_controls + 1 - 2 / p) * (f - t ^ 2 / p), 0)) AS r
    FROM summed
)
SELECT dim_i, dim_j, r AS shrinkage, (1 - r) * covariance + if(dim_i = dim_j, r * t / p, 0) AS covariance,
       (1 - r) * weighted.covariance + r * t / p AS covariance_flat
FROM weighted
"""
