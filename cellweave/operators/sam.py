"""Cleaning, parsing and validation of SAM alignment text, with one row per line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, split

from cellweave.functions.genomics import CONTIG_PREFIX, strip_contig_prefix
from cellweave.runtime import checkpoint_with_size

LINE_KEY = ("file_id", "line_no", "sample_id")
MANDATORY_FIELDS = 11

IS_HEADER = "startswith(line, '@')"
IS_KEPT = f"({IS_HEADER} OR contains(line, 'CB:'))"
_HAS_MANDATORY_FIELDS = rf"line RLIKE r'^(?:[^\t]*+\t){{{MANDATORY_FIELDS - 1}}}'"
_HAS_NUMERIC_FIELDS = (
    r"line RLIKE r'^[^\t]*+\t[0-9]{1,9}\t[^\t]*+\t[0-9]{1,9}\t[0-9]{1,9}\t'"
)
_IS_RECORD = f"(NOT {IS_HEADER} AND {_HAS_NUMERIC_FIELDS} AND {_HAS_MANDATORY_FIELDS})"


def clean_lines(lines: DataFrame, contig_prefix: str = CONTIG_PREFIX) -> DataFrame:
    """Keep headers and lines containing a cell barcode tag, and strip the prefix from contig names."""
    return lines.where(IS_KEPT).select(
        *LINE_KEY, strip_contig_prefix("line", contig_prefix).alias("line")
    )


def build_cleaning_report(
    lines: DataFrame, contig_prefix: str = CONTIG_PREFIX
) -> DataFrame:
    """Count the lines that :func:`clean_lines` reads, keeps and modifies in each file."""
    is_kept = expr(IS_KEPT)
    return lines.groupBy("file_id").agg(
        count("*").alias("lines_seen"),
        count_if(is_kept).alias("lines_kept"),
        count_if(expr(IS_HEADER)).alias("header_lines"),
        count_if(
            is_kept & (strip_contig_prefix("line", contig_prefix) != col("line"))
        ).alias("lines_renamed"),
    )


def header_lines(lines: DataFrame) -> DataFrame:
    return lines.where(IS_HEADER)


def damaged_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines (neither headers nor valid records), each with a ``reason``."""
    return lines.where(f"NOT {IS_HEADER} AND NOT {_IS_RECORD}").selectExpr(
        *LINE_KEY,
        f"""CASE WHEN line = '' THEN 'empty line'
                 WHEN NOT {_HAS_MANDATORY_FIELDS} THEN 'too few fields'
                 ELSE 'flag, position or quality is not a number' END AS reason""",
        "line",
    )


def parse_records(
    lines: DataFrame, barcode_tag: str = "CB", umi_tag: str = "UB"
) -> DataFrame:
    """Parse lines into typed alignment records. The placeholders ``*`` and position 0 become null."""
    for tag in (barcode_tag, umi_tag):
        if len(tag) != 2 or not tag.isalnum():
            raise ValueError(f"a tag is two letters or digits, not {tag!r}")
    tags_sql = f"slice(fields, {MANDATORY_FIELDS + 1}, size(fields))"
    return _with_fields(lines.where(_IS_RECORD)).selectExpr(
        *LINE_KEY,
        "get(fields, 0) AS read_name",
        "try_cast(get(fields, 1) AS INT) AS flag",
        "nullif(get(fields, 2), '*') AS contig",
        "nullif(try_cast(get(fields, 3) AS BIGINT), 0) AS pos",
        "try_cast(get(fields, 4) AS INT) AS mapq",
        "nullif(get(fields, 5), '*') AS cigar",
        f"{_extract_prefixed_field_sql(tags_sql, f'{barcode_tag}:Z:')} AS barcode",
        f"{_extract_prefixed_field_sql(tags_sql, f'{umi_tag}:Z:')} AS umi",
    )


def build_contig_report(
    lines: DataFrame, annotated_contigs: DataFrame, contig_prefix: str = CONTIG_PREFIX
) -> DataFrame:
    """Report the declared length, record count and count of out-of-bounds start positions per file and contig."""
    normalized_lines = lines.withColumn(
        "line", strip_contig_prefix("line", contig_prefix)
    )
    contig_lengths = (
        _with_fields(normalized_lines.where(r"startswith(line, '@SQ\t')"))
        .selectExpr(
            "file_id",
            f"{_extract_prefixed_field_sql('fields', 'SN:')} AS contig",
            f"{_extract_prefixed_field_sql('fields', 'LN:')} AS length",
        )
        .where(r"contig IS NOT NULL AND length RLIKE r'^[0-9]{1,10}\z'")
        .groupBy("file_id", "contig")
        .agg(expr("max(CAST(length AS BIGINT)) AS declared_length"))
    )
    contig_lengths = checkpoint_with_size(contig_lengths)
    contig_records = (
        parse_records(normalized_lines)
        .where("contig IS NOT NULL")
        .selectExpr("file_id", "contig", "pos", "1 AS record")
    )
    return (
        contig_records.join(contig_lengths.for_join(), ["file_id", "contig"], "left")
        .unionByName(contig_lengths.frame, allowMissingColumns=True)
        .groupBy("file_id", "contig")
        .agg(
            F.max("declared_length").alias("declared_length"),
            count("record").alias("records"),
            expr("count_if(pos > declared_length) AS past_end"),
        )
        .join(
            annotated_contigs.distinct().withColumn("known", lit(True)),
            "contig",
            "left",
        )
        .selectExpr(
            "file_id",
            "contig",
            "declared_length",
            "records",
            "past_end",
            "known IS NOT NULL AS annotated",
        )
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", split("line", "\t"))


def _extract_prefixed_field_sql(fields_sql: str, prefix: str) -> str:
    """Build a SQL expression that returns the first field starting with ``prefix``, with the prefix removed."""
    return f"substr(get(filter({fields_sql}, field -> startswith(field, '{prefix}')), 0), {len(prefix) + 1})"
