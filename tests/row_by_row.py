"""Reference implementations written from the job specs with loops and pandas, sharing no code or SQL with the jobs.

Each function named after a job takes a ``Tables`` instance and yields that job's expected rows.
"""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, product
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from cellweave.sources.tables import table_path
from tests import brute_force

METRICS = ["n_genes", "total", "pct_mt", "pct_ribo"]


class Tables:
    """Lazily load a folder's tables as lists of rows and cache intermediate results shared by several jobs."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(table_path(self.folder, name)).to_pylist()
        ]
        return vars(self).setdefault(name, rows)

    @cached_property
    def counts(self):
        """Cell-by-gene count matrix, limited to cells and genes with a positive count."""
        return brute_force.pivot_counts(pd.DataFrame(map(vars, self.gene_counts)))

    @cached_property
    def loci(self):
        labelled = [(row, (row.label or "").split("|")) for row in self.repeat_bed]
        return {
            (r.contig, r.start_pos, r.end_pos, fields[3].split(":")[0])
            for r, fields in labelled
            if fields[3:]
        }

    @cached_property
    def line_fates(self):
        """One (row, status, matched cell, parsed values) tuple per data line of the count files."""
        cells = {(cell.sample_id, cell.cell_name): cell for cell in self.cells}
        seen = set()
        results = []
        for row in sorted(self.count_csv, key=lambda row: (row.file_id, row.line_no)):
            barcode, *fields = row.line.split(",")
            if row.line_no == 0:
                header = fields
            elif len(fields) != len(header) or not all(
                re.fullmatch("[0-9]{0,9}", field) for field in fields
            ):
                results.append((row, "skipped", None, {}))
            else:
                values = {name: int(text) for name, text in zip(header, fields) if text}
                base_barcode = barcode.split("-")[0]
                cell, values_key = cells.get(
                    (row.sample_id, f"{row.sample_id}-{base_barcode}")
                ), frozenset(values.items())
                status = (
                    "repeated"
                    if (row.dataset, base_barcode, values_key) in seen
                    else "matched" if cell else "unmatched"
                )
                results.append((row, status, cell, values))
                seen.add((row.dataset, base_barcode, values_key))
        return results

    @cached_property
    def assembled(self):
        """One (cell, total count, positive transposable element counts) tuple per cell with a matched line."""
        sums = defaultdict(Counter)
        te_names = {locus[3] for locus in self.loci}
        for _, status, cell, values in self.line_fates:
            if status == "matched":
                sums[cell.cell_id].update(values)
        return [
            (
                cell,
                counts.total(),
                {name: n for name, n in counts.items() if n and name in te_names},
            )
            for cell in self.cells
            if (counts := sums.get(cell.cell_id)) is not None
        ]

    @cached_property
    def quality(self):
        """Cells with their QC metrics and a flag for passing the default filter."""
        cells = pd.DataFrame(map(vars, self.cells)).set_index("cell_id")
        symbols = {gene.gene_id: gene.symbol for gene in self.genes}
        cells = with_qc_metrics(
            cells, self.counts.reindex(cells.index, fill_value=0), symbols
        )
        is_singlet = (cells.hashing_type == "singlet") & (
            cells.crispr_type == "singlet"
        )
        return cells.assign(passes=(cells.n_genes >= 500) & ~cells.outlier & is_singlet)

    @cached_property
    def controls(self):
        ids = {cell.cell_id for cell in self.cells if cell.target_gene == "NTC"}
        return np.array([row.vec for row in self.cell_vectors if row.cell_id in ids])


def with_qc_metrics(cells, counts, symbols):
    """Add QC metrics to each cell and flag outliers within each sample."""
    cells = cells.assign(n_genes=(counts > 0).sum(axis=1), total=counts.sum(axis=1))
    for metric, prefixes in (("pct_mt", "MT-"), ("pct_ribo", ("RPS", "RPL"))):
        gene_mask = [symbols.get(gene, "").startswith(prefixes) for gene in counts]
        cells[metric] = 100 * counts.loc[:, gene_mask].sum(axis=1) / cells.total
    q1, q3 = (
        cells.groupby("sample_id")[METRICS].transform("quantile", q)
        for q in (0.25, 0.75)
    )
    above = cells[METRICS] > q3 + 1.5 * (q3 - q1)
    below = cells[METRICS] < q1 - 1.5 * (q3 - q1)
    return cells.assign(outlier=above.any(axis=1) | below.pct_ribo)


def _group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def _strip_contig_prefix(text):
    return text.replace("GRCh38-2020-A_chr", "chr")


def check_sam_contigs(tables):
    lengths = defaultdict(list)
    positions = defaultdict(list)
    for row in tables.sam_lines:
        fields = _strip_contig_prefix(row.line).split("\t")
        name, length = (
            next((field[3:] for field in fields if field[:3] == tag), None)
            for tag in ("SN:", "LN:")
        )
        if (
            fields[0] == "@SQ"
            and name is not None
            and re.fullmatch("[0-9]{1,10}", length or "")
        ):
            lengths[row.file_id, name].append(int(length))
        elif row.line[:1] != "@" and len(fields) >= 11 and fields[2] != "*":
            if all(re.fullmatch("[0-9]{1,9}", fields[i]) for i in (1, 3, 4)):
                positions[row.file_id, fields[2]].append(int(fields[3]))
    annotated = {row.contig for row in tables.gene_exons + tables.repeat_bed}
    for key in {*lengths, *positions}:
        n_out_of_bounds = sum(
            position > max(lengths[key], default=math.inf)
            for position in positions[key]
        )
        yield *key, max(lengths[key], default=None), len(
            positions[key]
        ), n_out_of_bounds, key[1] in annotated


def _find_overlaps(tables, record):
    """Return whether a mapped record overlaps an exon, and the repeat loci it overlaps."""
    blocks, ref_pos = [], record.pos - 1
    if re.fullmatch("([0-9]+[MIDNSHP=X])+", record.cigar):
        for length, op in re.findall("([0-9]+)([MDN=X])", record.cigar):
            blocks += [(ref_pos, ref_pos + int(length))] * (op != "N")
            ref_pos += int(length)

    def overlaps(contig, start, end, *_):
        return contig == _strip_contig_prefix(record.contig) and any(
            max(start, lo) < min(end, hi) for lo, hi in blocks
        )

    in_gene = any(
        overlaps(exon.contig, exon.start_pos, exon.end_pos)
        for exon in tables.gene_exons
    )
    return in_gene, [locus for locus in tables.loci if overlaps(*locus)]


def _classify_record(tables, record):
    if record.barcode is None or record.umi is None:
        return "no_barcode" if record.barcode is None else "no_umi"
    if None in (record.contig, record.pos, record.cigar):
        return "unmapped"
    in_gene, loci = _find_overlaps(tables, record)
    return "gene" if in_gene else "te" if loci else "unannotated"


def read_fate_summary(tables):
    for sample, fates in _group_by_key(
        (record.sample_id, _classify_record(tables, record))
        for record in tables.alignments
    ).items():
        yield from (
            (sample, fate, n, 100 * n / len(fates))
            for fate, n in Counter(fates).items()
        )


def count_te_loci(tables):
    te_records = [
        record
        for record in tables.alignments
        if _classify_record(tables, record) == "te"
    ]
    by_locus = _group_by_key(
        (locus, (r.sample_id, r.barcode, r.umi))
        for r in te_records
        for locus in _find_overlaps(tables, r)[1]
    )
    for locus, molecules in by_locus.items():
        yield *locus, len(set(molecules)), len({molecule[:2] for molecule in molecules})


def rank_barcodes(tables):
    molecules = {
        (r.sample_id, r.barcode, r.umi)
        for r in tables.alignments
        if None not in (r.barcode, r.umi)
    }
    for sample, barcodes in _group_by_key(
        molecule[:2] for molecule in molecules
    ).items():
        ranked = sorted(
            Counter(barcodes).items(), key=lambda entry: (-entry[1], entry[0])
        )
        for rank_no, (entry, running_total) in enumerate(
            zip(ranked, accumulate(depth for _, depth in ranked)), 1
        ):
            yield sample, *entry, rank_no, running_total / len(
                barcodes
            ), rank_no <= 25_000


def reconcile_replicates(tables):
    n_lines = Counter(
        cell.cell_id for _, status, cell, _ in tables.line_fates if status == "matched"
    )
    for sample in {row.sample_id for row in tables.count_csv}:
        statuses = Counter(
            status for row, status, _, _ in tables.line_fates if row.sample_id == sample
        )
        per_cell = [
            n_lines[cell.cell_id] for cell in tables.cells if cell.sample_id == sample
        ]
        by_status = [
            statuses[status]
            for status in ("skipped", "repeated", "unmatched", "matched")
        ]
        yield sample, statuses.total(), *by_status, len(per_cell), per_cell.count(
            0
        ), sum(n > 1 for n in per_cell)


def feature_totals(tables):
    totals = defaultdict(Counter)
    for row, status, _, values in tables.line_fates:
        totals[row.dataset].update(values if status == "matched" else {})
    return [
        (dataset, *entry)
        for dataset, counts in totals.items()
        for entry in (+counts).items()
    ]


def top_ten_features(tables):
    for dataset, totals in _group_by_key(
        (dataset, (-n, feature)) for dataset, feature, n in feature_totals(tables)
    ).items():
        yield from (
            (dataset, rank_no, feature, -n)
            for rank_no, (n, feature) in enumerate(sorted(totals)[:10], 1)
        )


def dominant_te_per_cell(tables):
    for cell, _, te_counts in tables.assembled:
        if tied := [
            name for name, n in te_counts.items() if n == max(te_counts.values())
        ]:
            yield cell.cell_id, min(tied), te_counts[tied[0]], len(tied)


def te_share_per_cell(tables):
    for cell, total, te_counts in tables.assembled:
        te_total = sum(te_counts.values())
        yield cell.cell_id, total, te_total, len(te_counts), (
            100 * te_total / total if total else None
        )


def mean_te_by_cell_type(tables):
    by_type = _group_by_key(
        (cell.cell_type, counts)
        for cell, _, counts in tables.assembled
        if cell.cell_type is not None
    )
    for cell_type, cells in by_type.items():
        for name in set().union(*cells):
            counts = np.array([te_counts.get(name, 0) for te_counts in cells])
            yield cell_type, name, len(cells), counts.mean(), 100 * np.mean(counts > 0)


def te_response_to_targets(tables):
    expression_by_target = _group_by_key(
        (cell.target_gene, {name: 1e4 * n / total for name, n in te_counts.items()})
        for cell, total, te_counts in tables.assembled
        if total and cell.target_gene is not None
    )
    controls = expression_by_target.pop("NTC")
    for target, cells in expression_by_target.items():
        for name in set().union(*cells):
            mean, control_mean = (
                np.mean([cell.get(name, 0) for cell in group])
                for group in (cells, controls)
            )
            yield target, name, len(cells), mean, control_mean, (
                math.log2(mean / control_mean) if control_mean else None
            )


def first_cells_trial(tables):
    detected = (
        tables.counts.reindex(sorted(cell.cell_id for cell in tables.cells)[:300]) > 0
    )
    filtered = detected[detected.sum(axis=1).between(200, 6000)]
    n_cells = filtered.sum()
    return [
        (gene.gene_id, n_cells.get(gene.gene_id, 0), len(filtered))
        for gene in tables.genes
    ]


def gene_qc_metrics(tables):
    ids = [cell.cell_id for cell in tables.cells]
    counts = tables.counts.reindex(
        index=ids, columns=[gene.gene_id for gene in tables.genes], fill_value=0
    )
    for gene in tables.genes:
        umis = counts[gene.gene_id]
        flags = map(
            gene.symbol.startswith, ["MT-", ("RPS", "RPL"), "mt-", ("Rps", "Rpl")]
        )
        yield gene.gene_id, gene.symbol, sum(umis > 0), int(
            umis.sum()
        ), umis.mean(), 100 * np.mean(umis == 0), *flags


def qc_cells_left(tables):
    for sample, cells in tables.quality.groupby("sample_id"):
        yield sample, len(cells), sum(cells.passes), float(
            round(Fraction(100 * sum(cells.passes), len(cells)), 1)
        )


def qc_distributions(tables):
    steps = {"before": tables.quality, "after": tables.quality.query("passes")}
    for step, metric in product(steps, METRICS):
        for sample, values in (
            steps[step].dropna(subset=metric).groupby("sample_id")[metric]
        ):
            yield sample, step, metric, len(values), *np.quantile(
                values, [0, 0.25, 0.5, 0.75, 1]
            )


def group_composition_pivot(tables):
    sizes = Counter((cell.sample_id, cell.crispr_type) for cell in tables.cells)
    groups_by_sample = _group_by_key(
        (key[0], (key[1], n)) for key, n in sizes.items() if n > 3 and None not in key
    )
    for sample, groups in groups_by_sample.items():
        percentages = {
            call: float(round(Fraction(100 * n, sum(size for _, size in groups)), 1))
            for call, n in groups
        }
        yield sample, *map(percentages.get, ["singlet", "doublet", "unknown"])


def matrix_margin_sums(tables):
    for axis in ("gene", "cell"):
        for item_id, umis in _group_by_key(
            (vars(row)[f"{axis}_id"], row.umis) for row in tables.gene_counts
        ).items():
            yield axis, item_id, sum(n > 0 for n in umis), sum(umis), sum(
                n * n for n in umis
            )


def _normalize_counts(tables):
    return 1e4 * tables.counts.div(tables.counts.sum(axis=1), axis=0)


def normalize_log_counts(tables):
    return [
        (*pair, value, math.log1p(value))
        for pair, value in _normalize_counts(tables).stack().items()
        if value
    ]


def mean_expression_by_type(tables):
    x = np.log1p(_normalize_counts(tables)).reindex(
        columns=[gene.gene_id for gene in tables.genes], fill_value=0
    )
    for cell_type, ids in _group_by_key(
        (c.cell_type, c.cell_id) for c in tables.cells if c.cell_type is not None
    ).items():
        yield from (
            (cell_type, gene, len(ids), mean)
            for gene, mean in x.reindex(ids, fill_value=0).mean().items()
        )


def preprocess_counts(tables):
    result = brute_force.preprocess(pd.DataFrame(map(vars, tables.gene_counts)))
    return [
        (result.cell_ids[row], result.gene_ids[column], x)
        for (row, column), x in np.ndenumerate(result.x)
        if x
    ]


def variable_genes_robust(tables):
    result = brute_force.preprocess(pd.DataFrame(map(vars, tables.gene_counts)))
    mean = result.kept_x.mean(axis=0)
    bins = (np.percentile(mean, range(10, 101, 5)) < mean[:, None]).sum(axis=1)
    deviation = (
        pd.Series(result.kept_x.var(axis=0) / mean)
        .groupby(bins)
        .transform(lambda group: group - group.median())
    )
    score = (
        0.6744897501960817
        * deviation
        / deviation.abs().groupby(bins).transform("median")
    )
    return zip(
        result.kept_gene_ids,
        mean,
        bins,
        score,
        score.fillna(0) >= score.nlargest(len(mean) // 10).min(),
    )


def _standardized_dispersions(tables):
    y = _normalize_counts(tables)
    genes = pd.DataFrame(
        {"log_mean": np.log1p(y.mean()), "log_dispersion": np.log(y.var() / y.mean())}
    )
    by_bin = genes.log_dispersion.groupby(pd.cut(genes.log_mean, 20), observed=True)
    return genes.assign(
        z=by_bin.transform(
            lambda d: 1.0 if d.count() == 1 else (d - d.mean()) / d.std()
        )
    )


def variable_genes_cutoffs(tables):
    return (
        _standardized_dispersions(tables)
        .eval("selected = 0.0125 < log_mean < 3 and z > 0.5")
        .itertuples()
    )


def variable_genes_top_z(tables):
    genes = _standardized_dispersions(tables)
    return genes.assign(selected=genes.z >= genes.z.nlargest(2000).min()).itertuples()


def _get_top_tags(tables, cell_ids):
    """Yield the top tag and the two highest UMI counts for each cell and assay."""
    umis = {(row.cell_id, row.tag_id): row.umis for row in tables.tag_counts}
    for cell_id, tags in product(
        cell_ids, _group_by_key((tag.assay, tag) for tag in tables.tag_library).values()
    ):
        ranked = sorted(
            tags, key=lambda tag: (-umis.get((cell_id, tag.tag_id), 0), tag.tag_id)
        )
        yield cell_id, ranked[0], *[
            *(umis.get((cell_id, tag.tag_id), 0) for tag in ranked),
            0,
        ][:2]


def best_two_tags(tables):
    for cell_id, tag, best, second in _get_top_tags(
        tables, [cell.cell_id for cell in tables.cells]
    ):
        yield cell_id, tag.assay, tag.tag_name, best, second


def call_tags_by_margin(tables):
    for *row, best, second in best_two_tags(tables):
        margin = math.log2(best / second) if second else math.inf if best else None
        yield *row, best, second, margin, (
            "singlet" if best > 2 * second else "unknown" if best <= 5 else "doublet"
        )


def tag_call_agreement(tables):
    cells = {cell.cell_id: cell for cell in tables.cells}
    tag_matches = defaultdict(list)
    for cell_id, assay, best_tag, *_, call in call_tags_by_margin(tables):
        cell = cells[cell_id]
        upstream = {
            "hashing": (cell.hashing_type, cell.hashtag),
            "crispr": (cell.crispr_type, cell.guide),
        }
        if assay in upstream:
            upstream_call, tag = upstream[assay]
            tag_matches[
                assay, "missing" if upstream_call is None else upstream_call, call
            ].append(tag == best_tag)
    return [(*key, len(matches), sum(matches)) for key, matches in tag_matches.items()]


def guide_knockdown(tables):
    expression = _normalize_counts(tables)
    tags = {tag.tag_id: tag for tag in tables.tag_library}
    singlets = [
        (cell, tag)
        for cell, tag, best, second in _get_top_tags(tables, expression.index)
        if best > 2 * second
    ]
    cells_by_guide = _group_by_key(
        (tag.tag_id, cell) for cell, tag in singlets if tag.assay == "crispr"
    )
    controls = [
        cell
        for tag_id, cells in cells_by_guide.items()
        if tags[tag_id].target_gene == "NTC"
        for cell in cells
    ]
    for tag_id, cells in cells_by_guide.items():
        if (target := tags[tag_id].target_gene) not in (None, "NTC"):
            gene_mask = expression.columns.isin(
                [gene.gene_id for gene in tables.genes if gene.symbol == target]
            )
            mean, control_mean = (
                expression.loc[group, gene_mask].sum(axis=1).mean()
                for group in (cells, controls)
            )
            yield tag_id, tags[tag_id].tag_name, target, len(
                cells
            ), mean, control_mean, (mean / control_mean if control_mean > 0 else None)


def center_on_pooled_controls(tables):
    return [
        (row.cell_id, row.vec - tables.controls.mean(axis=0))
        for row in tables.cell_vectors
    ]


def control_covariance(tables):
    mean = tables.controls.mean(axis=0)
    return [
        (i, j, len(tables.controls), mean[i], value)
        for (i, j), value in np.ndenumerate(np.cov(tables.controls.T))
    ]


def control_covariance_shrunk(tables):
    sample_cov, (n, p) = np.cov(tables.controls.T), tables.controls.shape
    trace = np.trace(sample_cov)
    frobenius_sq = np.sum(sample_cov**2)
    shrinkage = min(
        1,
        ((1 - 2 / p) * frobenius_sq + trace**2)
        / ((n + 1 - 2 / p) * (frobenius_sq - trace**2 / p)),
    )
    for (i, j), value in np.ndenumerate((1 - shrinkage) * sample_cov):
        yield i, j, shrinkage, value + shrinkage * trace / p * (
            i == j
        ), value + shrinkage * trace / p


def pseudobulk_counts(tables):
    labelled = (
        ((c.sample_id, c.cell_type), c.cell_id)
        for c in tables.cells
        if None not in (c.sample_id, c.cell_type)
    )
    for key, ids in _group_by_key(labelled).items():
        counts = tables.counts.reindex(ids, fill_value=0)
        sums = counts.sum()
        n_expressing = (counts > 0).sum()
        for gene in sums.index[sums > 0] if len(ids) >= 5 else []:
            yield *key, gene, len(ids), n_expressing[gene], int(sums[gene]), 1e6 * sums[
                gene
            ] / sums.sum()


def fetch_region_reads(tables):
    targets = {tag.target_gene for tag in tables.tag_library}
    regions = {
        (exon.contig, exon.start_pos, exon.end_pos)
        for exon in tables.gene_exons
        if exon.symbol in targets
    }
    records = Counter(
        (
            row.contig.replace("GRCh38-2020-A_chr", "chr"),
            row.sample_id,
            row.read_id,
            row.flag,
            row.pos,
            row.cigar,
        )
        for row in tables.alignments
        if None not in (row.barcode, row.contig, row.pos)
        and re.fullmatch("([0-9]+[MIDNSHP=X])+", row.cigar or "")
    )
    for (contig, *read_key, pos, cigar), n_records in records.items():
        ref_ops = "".join(
            op * int(length) for length, op in re.findall("([0-9]+)([MDN=X])", cigar)
        )
        for region in regions:
            overlap = ref_ops[max(region[1] - pos + 1, 0) : max(region[2] - pos + 1, 0)]
            if overlap and region[0] == contig:
                yield *region, *read_key, pos, cigar, len(overlap) - overlap.count(
                    "N"
                ), n_records
