"""Aggregation of alignment records into molecule counts per barcode and feature.

A molecule is a distinct UMI within a barcode. A record is assigned to every gene with an exon that
overlaps it by at least one base. If there is none, it falls back to overlapping transposable elements
(TEs). Strand, flags and mapping quality are ignored.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_distinct, expr, inline, lit

from cellweave.functions.genomics import (
    CONTIG_PREFIX,
    covered_blocks,
    single_match_length,
    strip_contig_prefix,
)
from cellweave.operators.annotation import (
    BIN_BITS,
    MAX_SHORT_READ_LENGTH,
    FeatureBins,
    explode_genome_bins,
)
from cellweave.operators.skew import SaltBuckets

ALIGNMENT_COLUMNS = ("pos", "contig", "cigar")
MOLECULE_KEY = ("sample_id", "barcode", "umi")
COUNT_KEY = ("sample_id", "barcode", "feature")
BIN_KEY = ("contig", "bin")
INTERVAL_COLUMNS = ("kind", "feature", "start_pos", "end_pos")
UNMAPPED_CONTIG = "*"

# Target maximum number of records per salt bucket of a genome bin in a shuffle join.
LANE_RECORDS = 2_000_000


def normalize_contig_names(
    records: DataFrame, contig_prefix: str = CONTIG_PREFIX
) -> DataFrame:
    """Strip the prefix from contig names to match the annotation."""
    return records.withColumn("contig", strip_contig_prefix("contig", contig_prefix))


def filter_tagged_records(records: DataFrame) -> DataFrame:
    """Keep records that have both a barcode and a UMI."""
    return records.where("barcode IS NOT NULL AND umi IS NOT NULL")


def clean_records(records: DataFrame, contig_prefix: str = CONTIG_PREFIX) -> DataFrame:
    """Drop records without a barcode, normalise contig names and mark null contigs as unmapped."""
    barcoded = normalize_contig_names(
        records.where("barcode IS NOT NULL"), contig_prefix
    )
    return barcoded.fillna({"contig": UNMAPPED_CONTIG})


def build_record_index(records: DataFrame) -> DataFrame:
    """Compute the record count, distinct read count and position range per sample and contig."""
    return records.groupBy("sample_id", "contig").agg(
        count("*").alias("records"),
        count_distinct("read_id").alias("n_reads"),
        F.min("pos").alias("first_pos"),
        F.max("pos").alias("last_pos"),
    )


def assign(
    records: DataFrame, bins: FeatureBins, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Assign records to annotation intervals, retaining the alignment columns and ``passthrough_cols``.

    The result may contain duplicate rows and should be treated as a set.
    """
    return DataFrame.union(*_assign_by_cigar(records, bins, passthrough_cols))


def _assign_by_cigar(
    records: DataFrame, bins: FeatureBins, passthrough_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return separate assignments for short single-match alignments and all other alignments.

    A short match is resolved by two lookups without a shuffle. For the others, an exon overlap in any
    block excludes TE overlaps in all blocks. These records are deduplicated first, so each window
    partition holds only the few intervals of one read.
    """
    record_key = [*ALIGNMENT_COLUMNS, *passthrough_cols]
    short_hits, other_hits = (
        _find_block_overlaps(blocks, bins, record_key)
        for blocks in split_alignment_blocks(records, record_key)
    )
    return short_hits, genes_first(other_hits, record_key)


def split_alignment_blocks(
    records: DataFrame, record_key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the short single-match alignments and the blocks of the remaining, deduplicated records.

    Both DataFrames include ``block_start``, ``block_end`` and ``bin``.
    """
    mapped = records.dropna(subset=list(ALIGNMENT_COLUMNS)).select(
        *record_key, single_match_length("cigar").alias("length")
    )
    # Test 1 <= length <= MAX_SHORT_READ_LENGTH with one reference to length, as the filter re-evaluates each one.
    is_short = expr(f"floor((length - 1) / {MAX_SHORT_READ_LENGTH}) = 0")

    short_blocks = mapped.where(is_short).selectExpr(
        *record_key,
        "pos - 1 AS block_start",
        "pos - 1 + length AS block_end",
        f"shiftright(pos - 1, {BIN_BITS}) AS bin",
    )
    other_blocks = (
        mapped.where(~is_short)
        .select(*record_key)
        .distinct()
        .select("*", inline(covered_blocks("pos", "cigar")))
        .where("block_end > block_start")
        .withColumn("bin", explode_genome_bins("block_start", "block_end"))
    )
    return short_blocks, other_blocks


def genes_first(hits: DataFrame, record_key: Sequence[str]) -> DataFrame:
    """Drop TE hits for records that overlap an exon in any block."""
    in_gene = bool_or(expr("kind = 'gene'")).over(Window.partitionBy(*record_key))
    return (
        hits.withColumn("in_gene", in_gene)
        .where("kind = 'gene' OR NOT in_gene")
        .drop("in_gene")
    )


def _find_block_overlaps(
    blocks: DataFrame, bins: FeatureBins, record_key: Sequence[str]
) -> DataFrame:
    """Find the exons overlapping each block within its bin, falling back to TEs if there are none.

    An annotation too large to broadcast requires a shuffle join. That join is salted because reads are
    heavily skewed towards a few bins, especially mitochondrial ones. Reads that are counted against
    such an annotation more than once are better stored as ``GenomeBuckets``.
    """
    annotations = {"exon": bins.exons, "element": bins.elements}
    if not all(table.broadcastable for table in annotations.values()):
        salt_buckets = SaltBuckets.for_rows(blocks, BIN_KEY, LANE_RECORDS)
        blocks = salt_buckets.deal(blocks)
    feature_tables = {
        name: (
            table.for_join() if table.broadcastable else salt_buckets.copy(table.frame)
        )
        for name, table in annotations.items()
    }
    return join_blocks_to_features(blocks, feature_tables, record_key)


def join_blocks_to_features(
    blocks: DataFrame,
    feature_tables: Mapping[str, DataFrame],
    record_key: Sequence[str],
) -> DataFrame:
    """Join blocks to the binned ``exon`` table, then the ``element`` table. Salted tables also join on ``lane``."""
    hits = blocks.alias("block")
    for name, table in feature_tables.items():
        conditions = [
            f"{name}.{key} = block.{key}"
            for key in (*BIN_KEY, "lane")
            if key in table.columns
        ]
        conditions += [f"{name}.start_pos < block_end", f"block_start < {name}.end_pos"]
        if name == "element":
            conditions.append("exon.feature IS NULL")
        hits = hits.join(table.alias(name), expr(" AND ".join(conditions)), "left")

    interval_exprs = [
        f"coalesce(exon.{column}, element.{column}) AS {column}"
        for column in INTERVAL_COLUMNS
    ]
    return hits.selectExpr(
        *(f"block.{column}" for column in record_key), *interval_exprs
    ).where("feature IS NOT NULL")


def _assign_and_count(
    records: DataFrame, bins: FeatureBins, key: str, outcome_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct ``outcome_cols`` values per ``key`` and alignment, with their count in ``records``."""
    alignment_counts = records.groupBy(*ALIGNMENT_COLUMNS, key).agg(
        count("*").alias("records")
    )
    # Deduplicate before the union, while each part is still partitioned by record, to avoid a shuffle.
    parts = _assign_by_cigar(alignment_counts, bins, [key, "records"])
    return DataFrame.union(
        *(
            part.select(*alignment_counts.columns, *outcome_cols).distinct()
            for part in parts
        )
    )


def count_read_features(records: DataFrame, bins: FeatureBins) -> DataFrame:
    """Count assigned records per read, kind and feature."""
    alignment_counts = _assign_and_count(records, bins, "read_id", ["kind", "feature"])
    return alignment_counts.groupBy("read_id", "kind", "feature").agg(
        F.sum("records").alias("records")
    )


def get_feature_molecules(records: DataFrame, bins: FeatureBins) -> DataFrame:
    """Return the distinct molecules assigned to each feature."""
    return (
        assign(filter_tagged_records(records), bins, MOLECULE_KEY)
        .select(*COUNT_KEY, "umi")
        .distinct()
    )


def molecule_counts(molecules: DataFrame) -> DataFrame:
    """Count distinct molecules per sample, barcode and feature."""
    return molecules.groupBy(*COUNT_KEY).agg(count("*").alias("molecules"))


def count_by_locus(records: DataFrame, bins: FeatureBins) -> DataFrame:
    """Count molecules and barcodes per TE locus."""
    locus_key = ["contig", "start_pos", "end_pos", "te_name"]
    te_hits = (
        assign(filter_tagged_records(records), bins, MOLECULE_KEY)
        .where("kind = 'te'")
        .withColumnRenamed("feature", "te_name")
    )
    per_barcode = te_hits.groupBy(*locus_key, "sample_id", "barcode").agg(
        count_distinct("umi").alias("molecules")
    )
    return per_barcode.groupBy(*locus_key).agg(
        F.sum("molecules").alias("molecules"), count("*").alias("n_barcodes")
    )


def count_record_outcomes(records: DataFrame, bins: FeatureBins) -> DataFrame:
    """Count the records per sample that are dropped at each stage or assigned to genes or TEs."""
    # Count mapped records as unannotated first, then transfer the assigned counts to their feature kind.
    initial_outcome = expr("""CASE WHEN barcode IS NULL THEN 'no_barcode'
                WHEN umi IS NULL THEN 'no_umi'
                WHEN contig IS NULL OR pos IS NULL OR cigar IS NULL THEN 'unmapped'
                ELSE 'unannotated' END AS fate""")
    assigned = _assign_and_count(
        filter_tagged_records(records), bins, "sample_id", ["kind"]
    )
    adjustments = assigned.selectExpr(
        "sample_id",
        "stack(2, kind, records, 'unannotated', -records) AS (fate, records)",
    )
    return (
        records.select("sample_id", initial_outcome, lit(1).alias("records"))
        .union(adjustments)
        .groupBy("sample_id", "fate")
        .agg(F.sum("records").alias("records"))
        .where("records > 0")
        .withColumn(
            "pct", expr("100D * records / sum(records) OVER (PARTITION BY sample_id)")
        )
    )
