"""Column expressions for contigs, alignments, barcodes and gene symbols."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    lit,
    replace,
    split,
    substring_index,
    when,
)

# Prefix added to human contig names when aligning to a combined genome.
CONTIG_PREFIX = "GRCh38-2020-A_"

# Symbol prefixes of mitochondrial and ribosomal genes, by organism.
GENE_CLASS_PREFIXES = {
    "human": {"mt": ("MT-",), "ribo": ("RPS", "RPL")},
    "mouse": {"mt": ("mt-",), "ribo": ("Rps", "Rpl")},
}

_VALID_CIGAR_PATTERN = r"^(?:0*[0-9]{1,9}[MIDNSHP=X])++\z"


def strip_contig_prefix(column: str, prefix: str = CONTIG_PREFIX) -> Column:
    """Replace every occurrence of ``<prefix>chr`` with ``chr``."""
    return replace(col(column), lit(f"{prefix}chr"), lit("chr"))


def te_name(label: str) -> Column:
    """Extract the TE name from a ``contig|start|end|name:family:class|...`` label, or null if it has too few fields."""
    return substring_index(get(split(label, r"\|"), 3), ":", 1)


def strip_barcode_suffix(barcode: str) -> Column:
    """Remove the barcode suffix, e.g. ``AAAC-1`` becomes ``AAAC``."""
    return substring_index(barcode, "-", 1)


def cell_name(sample_id: str, barcode: str) -> Column:
    """Build the name used in the cell table: ``<sample_id>-<barcode without suffix>``."""
    return concat(col(sample_id), lit("-"), strip_barcode_suffix(barcode))


def in_gene_class(symbol: str, organism: str, gene_class: str) -> Column:
    """Check whether the symbol denotes a mitochondrial (``mt``) or ribosomal (``ribo``) gene, per ``gene_class``."""
    if organism not in GENE_CLASS_PREFIXES:
        raise ValueError(
            f"organism must be one of {sorted(GENE_CLASS_PREFIXES)}, not {organism!r}"
        )
    return reduce(
        or_,
        (
            col(symbol).startswith(prefix)
            for prefix in GENE_CLASS_PREFIXES[organism][gene_class]
        ),
    )


def single_match_length(cigar: str) -> Column:
    """Return the match length if the CIGAR is a single ``M`` operation with optional clipping, otherwise 0.

    Fast paths for the two most common CIGAR patterns skip the regex, which is more expensive than the join.
    """
    clip_pattern = "(?:[0-9]{1,9}[SH])*+"
    return expr(rf"""
        CAST(CASE
            WHEN octet_length({cigar}) BETWEEN 2 AND 10 AND trim(LEADING '0123456789' FROM {cigar}) = 'M'
                THEN substring_index({cigar}, 'M', 1)
            WHEN contains({cigar}, 'N') THEN '0'
            ELSE '0' || regexp_extract({cigar}, r'^{clip_pattern}([0-9]{{1,9}})M{clip_pattern}\z', 1)
        END AS BIGINT)""")


def reference_span_length(cigar: str) -> Column:
    """Return the number of reference bases spanned, including skipped regions, or null for a malformed CIGAR."""
    match_length = single_match_length(cigar)
    op_lengths = f"regexp_extract_all({cigar}, '([0-9]+)[MDN=X]')"
    total_length = expr(
        f"aggregate({op_lengths}, 0L, (length, run) -> length + bigint(run))"
    )
    return when(match_length > 0, match_length).when(
        col(cigar).rlike(_VALID_CIGAR_PATTERN), total_length
    )


def covered_blocks(pos: str, cigar: str) -> Column:
    """Return the 0-based, half-open reference intervals covered by an alignment starting at 1-based ``pos``.

    ``M``, ``D``, ``=`` and ``X`` cover reference bases, ``N`` skips them and other operations consume none.
    Returns null for a malformed CIGAR.
    """
    op_end = "walk.reached + CAST(left(run, length(run) - 1) AS BIGINT)"
    return expr(rf"""
        CASE WHEN {cigar} RLIKE r'{_VALID_CIGAR_PATTERN}' THEN aggregate(
            regexp_extract_all({cigar}, '[0-9]+[MDN=X]', 0),
            named_struct(
                'reached', CAST({pos} - 1 AS BIGINT),
                'blocks', CAST(array() AS ARRAY<STRUCT<block_start: BIGINT, block_end: BIGINT>>)),
            (walk, run) -> named_struct(
                'reached', {op_end},
                'blocks', if(endswith(run, 'N'), walk.blocks, array_append(
                    walk.blocks, named_struct('block_start', walk.reached, 'block_end', {op_end})))),
            walk -> walk.blocks)
        END""")
