"""Builders for test input tables. All reads, barcodes and malformed lines are synthetic."""

import random
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from cellweave.sources.tables import table_path

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
_INTERVAL_COLUMNS = {"contig": TEXT, "start_pos": LONG, "end_pos": LONG}
_CELL_LABELS = (
    "sample_id",
    "hashing_type",
    "hashtag",
    "crispr_type",
    "guide",
    "target_gene",
    "cell_type",
)
COLUMNS = {
    "alignments": {
        **{
            "read_id": LONG,
            "sample_id": TEXT,
            "flag": INT,
            "contig": TEXT,
            "pos": LONG,
            "mapq": INT,
        },
        **{"cigar": TEXT, "barcode": TEXT, "umi": TEXT, "run_ts": pa.timestamp("us")},
    },
    "sam_lines": {"file_id": LONG, "line_no": LONG, "sample_id": TEXT, "line": TEXT},
    "repeat_bed": {**_INTERVAL_COLUMNS, "label": TEXT, "score": INT, "strand": TEXT},
    "gene_exons": {
        **_INTERVAL_COLUMNS,
        "strand": TEXT,
        "symbol": TEXT,
        "transcript": TEXT,
    },
    "count_csv": {
        "file_id": LONG,
        "line_no": LONG,
        "dataset": TEXT,
        "sample_id": TEXT,
        "line": TEXT,
    },
    "cells": {"cell_id": LONG, "cell_name": TEXT, **dict.fromkeys(_CELL_LABELS, TEXT)},
    "genes": {"gene_id": LONG, "symbol": TEXT, "accession": TEXT, "gene_type": TEXT},
    "gene_counts": {"cell_id": LONG, "gene_id": LONG, "umis": INT, "sample_id": TEXT},
    "cell_vectors": {"cell_id": LONG, "vec": pa.list_(pa.float32())},
    "tag_counts": {"cell_id": LONG, "tag_id": LONG, "umis": INT},
    "tag_library": {
        "tag_id": LONG,
        "assay": TEXT,
        "tag_name": TEXT,
        "target_gene": TEXT,
    },
    "cycle_genes": {"phase": TEXT, "symbol": TEXT},
}

SAMPLES = ["DQ00000_rep1", "DQ00000_rep2", "007", "a b/β=1"]
BARCODES = ["AAAC", "AAAG", "CCCT", "GGTA", "TTAG", "TTTT", "aaac", ""] + [
    f"BC{i}" for i in range(8)
]


def table(name, rows):
    """Build an Arrow table from tuples, filling missing trailing values with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(COLUMNS[name], row)) for row in rows], pa.schema(COLUMNS[name])
    )


def write(folder, **tables):
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(table(name, rows), table_path(folder, name))
    return str(folder)


def make_vector_df(spark, vectors):
    """Build a DataFrame with one vector per matrix row, using the row index as the cell ID."""
    return spark.createDataFrame(
        pa.table({"cell_id": np.arange(len(vectors)), "vec": vectors.tolist()})
    )


def make_sam_record(name, contig, pos, cigar, *tags, flag="0", mapq="255"):
    return "\t".join(
        [
            name,
            flag,
            contig,
            str(pos),
            mapq,
            cigar,
            "*",
            "0",
            "0",
            "ACGT",
            "FFFF",
            *tags,
        ]
    )


def number_lines(file_id, labels, lines):
    return [(file_id, line_no, *labels, line) for line_no, line in enumerate(lines)]


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    tables = {
        **_make_genome_tables(rng),
        "sam_lines": _make_sam_lines(),
        "count_csv": _make_count_csv_lines(),
        **_make_container_tables(rng, seed),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_genome_tables(rng):
    def random_interval():
        start = rng.choice([rng.randrange(20_000), 2048 * rng.randrange(9)])
        return (
            rng.choice(["chr1", "chr2"]),
            start,
            start + rng.choice([-5, 0, 1, 40, 90, 300, 2048]),
        )

    exons = [
        (*random_interval(), "+", rng.choice(["G1", "G2", "g1", "Twin", "Ωmega"]))
        for _ in range(40)
    ]
    exons += [("chrM", 100, 200, None, "MT-A")] * 2 + [
        ("chrM", 200, 300, "-", "MT-A"),
        ("chrM", 301, 310, "-", "MT-A"),
    ]
    labels = [
        None,
        "a|b|c",
        "a|b|c|ValkA:f:c|0|+",
        "a|b|c|valka",
        "|||ValkB:",
        "a|b|c|Twin:f",
        "a|b|c|:f",
        "a|b|c| X",
    ]
    repeats = [(*random_interval(), rng.choice(labels)) for _ in range(90)]
    repeats += repeats[:9] + [
        ("chr2", 9_000, 409_000, "a|b|c|Long:f:c"),
        ("chrM", 150, 320, "a|b|c|ValkA:f:c"),
    ]

    contigs = ["chr1", "GRCh38-2020-A_chr1", "GRCh38-2020-A_chr2"] * 4 + [
        "chrM",
        "GRCh38-2020-A_KI1",
        "CHR1",
        None,
    ]
    cigars = ["90M"] * 6 + [
        "1M",
        "5S40M3000N45M",
        "9H10M20N10M5000N10M",
        "30M2I5D30M",
        "20=1X2P20=",
        "0M",
        "0M9N5M",
    ]
    cigars += ["5000M", "90S", "007M", "M", "90", "90m", "10M5", "90M\n", "", None]
    timestamps = [
        datetime(2024, 3, 4, 23, 59, 59),
        datetime(2024, 3, 5),
        datetime(2024, 3, 10, 2, 30),
        None,
    ]
    records = [
        (
            2**40 + rng.randrange(1200),
            rng.choice(SAMPLES),
            rng.choice([0, 4, 16, 256]),
            rng.choice(contigs),
            rng.choice(
                [rng.randrange(22_000)] * 4
                + [rng.choice(exons)[2] + rng.randrange(2), 250, None]
            ),
            rng.choice([0, 255]),
            rng.choice(cigars),
            rng.choice(
                [rng.choice(BARCODES) + rng.choice(["-1", "-1", "-2", ""])] * 9 + [None]
            ),
            rng.choice(["U1", "U2", "U3", "u1", "U4", "", None]),
            rng.choice(timestamps),
        )
        for _ in range(1500)
    ]
    suffix_variants = [
        (1, "twins", 0, "chrM", 150, 0, "9M", barcode, "U1")
        for barcode in ("AAAC-2", "AAAC-1")
    ]
    untagged = [(2, "untagged", 4, None, None, 0)]
    return {
        "gene_exons": exons,
        "repeat_bed": repeats,
        "alignments": records + records[:200] + suffix_variants + untagged,
    }


def _make_sam_lines():
    main_lines = [
        "@HD\tVN:1.6",
        "@SQ\tSN:GRCh38-2020-A_chr1\tLN:1000",
        "@SQ\tLN:5000\tSN:chr1\tSN:other",
        "@SQ\tSN:chrM\tLN:12345678901",
        "@SQ\tSN:unused\tLN:9999999999",
        "@SQ\tSN:chr2",
        "@SQX\tSN:chr2\tLN:5",
        "@CO\tGRCh38-2020-A_chr1 GRCh38-2020-A_chr2  β ",
        make_sam_record("@read", "chrM", 150, "9M", "CB:Z:AAAC-1", "UB:Z:U9"),
        make_sam_record(
            "r1", "GRCh38-2020-A_chrM", 150, "9M", "CB:Z:AAAC-1", "UB:Z:U1"
        ),
        make_sam_record(
            "r1", "GRCh38-2020-A_chrM", 150, "9M", "CB:Z:AAAC-1", "UB:Z:U1"
        ),
        make_sam_record(
            "r2", "chrM", 315, "2M", "UB:Z:NEW", "XX:i:1", "CB:Z:AAAC-1", "CB:Z:SECOND"
        ),
        make_sam_record("r3", "chr1", 5000, "90M", "cb:Z:AAAC-1", "UB:Z:U1"),
        make_sam_record("CB:Z:name", "chr1", 5001, "90M"),
        make_sam_record("r5", "*", "000", "*", "CB:Z:", "UB:Z: U1 ", flag="4"),
        make_sam_record("r6", "chr2", "12x", "90M", "CB:Z:AAAC-1"),
        make_sam_record("r7", "chr2", 1234567890, "90M", "CB:Z:AAAC-1"),
        make_sam_record("r8", "chr2", 10, "90M", "CB:Z:AAAC-1", mapq="٣"),
        make_sam_record("", "chrUn", 0, "90M", "CB:Z:AAAC-1", "UB:Z:U1"),
        "r9\t0\tchr1\t5\t0\t9M\t*\t0\t0\tCB:",
        "r10\t0\tchr1\t5\t0\t9M\t*\t0\t0\t\t",
        "",
    ]
    top_up_lines = [
        make_sam_record("r1", "chrM", 120, "9M", "CB:Z:AAAC-1", f"UB:Z:{umi}")
        for umi in ("U1", "U2")
    ]
    return (
        number_lines(2**35, [SAMPLES[0]], main_lines)
        + number_lines(3, ["twins"], top_up_lines)
        + number_lines(4, ["new"], ["no tag"])
    )


def _make_count_csv_lines():
    rep1_lines = [
        "barcodes,ValkA,RPLQ1,valka,Twin,β.x-1,ValkB",
        "AAAC-1,1,2,3,0,0,3",
        "AAAC-1,1,2,3,0,0,3",
        "AAAC-2,01,002,3,00,0,3",
        "AAAC-3,1,2,3,,0,3",
        "AAAG,0,0,0,0,0,0",
        "CCCT-1,,,,,,",
        "GGTA-1,999999999,999999999,999999999,0,0,",
        "TTAG-1,1234567890,0,0,0,0,0",
        "TTAG-1,n/a,0,0,0,0,0",
        "TTAG-1, 1,0,0,0,0,0",
        "TTAG-1,-1,0,0,0,0,٣",
        "TTAG-1,1,2",
        "TTAG-1,1,2,3,4,5,6,",
        "TTTT-1,5,0,0,,,",
        "STRAY-1,9,9,9,9,9,9",
        ",4,0,0,0,0,0",
        "",
    ] + [f"BC{i}-1,{i},{i % 3},{i % 2},1,0,2" for i in range(8)]
    rep2_lines = [
        "barcodes,valka,RPSQ1,RPLQ1,ValkA",
        "TTTT-1,0,,0,5",
        "AAAC-1,3,0,2,1",
        "CCCT-1,,,,",
        "aaac-1,7,7,7,7",
    ] + [f"BC{i}-1,{i % 2},4,1,{i // 2}" for i in range(8)]
    recount_lines = [
        "barcodes,ValkA,G3",
        "AAAG-1,2,1",
        "AAAC-1,8,0",
        "GGTA-1,x,1",
        "BC1-1,0,0",
    ]
    return [
        *number_lines(5, ["DQ00000", SAMPLES[0]], rep1_lines),
        *number_lines(9, ["DQ00000", SAMPLES[1]], rep2_lines),
        *number_lines(2**33, ["DQ00000", SAMPLES[0]], recount_lines),
        *number_lines(
            1, ["no genes", SAMPLES[2]], [",ValkA, X,", "AAAC-1,1,2,3", "AAAG-1,0,2,0"]
        ),
        *number_lines(
            2, ["no features", SAMPLES[3]], ["barcodes", "AAAC-1", "AAAG-1,1"]
        ),
        *number_lines(3, ["no lines", "twins"], ["barcodes,ValkA,RPLQ1"]),
    ]


def _make_container_tables(rng, seed):
    np_rng = np.random.default_rng(seed)
    edge_symbols = [
        "MT-A",
        "MT-B",
        " MT-C",
        "MT–D",
        "mt-e",
        "RPLQ1",
        "RPSQ1",
        "Rps2",
        "KOQ1",
        "KOQ1",
        "KOQ2",
        "Twin",
    ]
    genes = [
        (7 * i - 7, symbol)
        for i, symbol in enumerate(edge_symbols + [f"G{n}" for n in range(791)])
    ]
    calls = ["singlet"] * 12 + ["doublet", "unknown", "Singlet", "singlet ", None]
    cells = [
        (
            2**40 * (i % 3 - 1) + 11 * i,
            f"{sample}-{barcode}",
            sample,
            rng.choice(calls),
            rng.choice(["H1", "H2", None]),
            rng.choice(calls),
            rng.choice(["ntc1", "ntc1", "ntc2", "ko1", None]),
            rng.choice(["NTC", "NTC", "KOQ1", "KOQ2", "ntc", None]),
            rng.choice(["stem", "stem", "stem", "Stem", "goblet", None]),
        )
        for i, (sample, barcode) in enumerate(
            (s, b) for s in [*SAMPLES, None] for b in BARCODES
        )
    ]
    measured_cell_ids = [cell[0] for cell in cells[2:]] + [-5]
    cells += [(2**50, "twins-AAAC", "twins"), (2**50 + 1, "untagged-AAAC", "untagged")]

    gene_ids = [gene[0] for gene in genes[:-3]] + [2**41, 2**41 + 1]
    rates = np.concatenate(
        [np.full(12, 20.0), np_rng.gamma(4, 0.5, 700), np.full(88, 0.03), [2, 0.02]]
    )
    counts = []
    for cell_id in measured_cell_ids:
        depth = rng.choice([0.001, 0.3, 4.0] + [rng.uniform(0.7, 1.5)] * 20)
        umis = np_rng.poisson(rates * depth * np_rng.gamma(6, 1 / 6, len(rates)))
        umis[0] *= rng.choice([1] * 9 + [30])
        sample_id = rng.choice(SAMPLES)
        counts += [
            (cell_id, gene, int(n), sample_id)
            for gene, n in zip(gene_ids, umis)
            if n or rng.random() < 0.02
        ]
    counts += [
        (cells[0][0], gene_ids[0], 0, "only zeros"),
        (-6, gene_ids[1], 2_000_000_000, SAMPLES[0]),
    ]

    library = [
        (9, "hashing", "H1"),
        (4, "hashing", "H2"),
        (30, "Hashing", "odd"),
        (20, "crispr", "ntc1", "NTC"),
    ]
    library += [
        (21, "crispr", "ko1", "KOQ1"),
        (22, "crispr", "lost", "NOGENE"),
        (23, "crispr", "aimless", None),
    ]
    library += [
        (24, "crispr", "unseen", "G1"),
        (25, "crispr", "unseen too", "G1"),
        (26, "crispr", "twin", "Twin"),
    ]
    tag_counts = [
        (cell_id, tag_id, rng.choice([0, 1, 2, 3, 4, 5, 6, 8, 40]))
        for cell_id in measured_cell_ids
        for tag_id in [4, 9, 20, 21, 22, 23, 30, 99]
        if rng.random() < 0.5
    ]
    vectors = 100 + np_rng.normal(size=(len(measured_cell_ids), 50)) @ np_rng.normal(
        size=(50, 50)
    )
    vectors[:5] = vectors[0]
    cycle_genes = [
        ("S", "G1"),
        ("S", "G1"),
        ("S", "KOQ1"),
        ("G2/M", "G1"),
        ("G2/M", "G7"),
        ("G2/M", "G300"),
        ("S", "g2"),
    ]
    return {
        "genes": genes,
        "cells": cells,
        "gene_counts": counts,
        "tag_library": library,
        "tag_counts": tag_counts,
        "cell_vectors": list(zip(measured_cell_ids, vectors.tolist())),
        "cycle_genes": cycle_genes
        + [("G2M", "G9"), (None, "G10"), ("S", None), ("S", "G11 ")],
    }
