"""Parsing, validation and deduplication of wide count files stored as text lines.

Line 0 of a file is the header: a barcode column followed by feature names. Each data line has a barcode
and one count per feature. Files have tens of thousands of columns that vary between files, so the columns
are never mapped to a Spark schema. Each line stays a compact string until its values are needed.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    concat,
    count,
    expr,
    isnull,
    lit,
    posexplode_outer,
    sha2,
    sort_array,
    struct,
    substring_index,
    when,
    zip_with,
)

from cellweave.functions.genomics import strip_barcode_suffix
from cellweave.runtime import Measured, broadcast_if_small, checkpoint_with_size, spread

HAS_POSITIVE_VALUE = "line RLIKE ',0*+[1-9]'"


def parse_count_sql(field_sql: str) -> str:
    """Return SQL that casts a validated field to BIGINT, treating an empty field as null."""
    return f"if({field_sql} = '', NULL, CAST({field_sql} AS BIGINT))"


@dataclass(frozen=True)
class CountFiles:
    """Count files split into ``headers`` (each file's ``features``) and data ``lines`` (with their ``barcode``)."""

    headers: Measured
    lines: DataFrame

    @classmethod
    def from_lines(cls, raw_lines: DataFrame) -> Self:
        """Build from a DataFrame with columns ``file_id, line_no, dataset, sample_id, line``."""
        headers = raw_lines.where("line_no = 0").select(
            "file_id", "dataset", "sample_id", _split_value_fields().alias("features")
        )
        lines = spread(raw_lines.where("line_no > 0")).withColumn(
            "barcode", substring_index("line", ",", 1)
        )
        return cls(checkpoint_with_size(headers), lines)

    def samples(self) -> DataFrame:
        """Return the distinct ``(sample_id, dataset)`` pairs that have a count file."""
        return self.headers.frame.select("sample_id", "dataset").distinct()

    def header_entries(self) -> DataFrame:
        """Return one row per file and feature, where ``place`` is the feature's index among the value fields."""
        return self.headers.frame.selectExpr(
            "file_id", "dataset", "posexplode(features) AS (place, feature)"
        )

    def checked_lines(self) -> DataFrame:
        """Validate all data lines, adding a ``reason`` column that is non-null for malformed lines."""
        widths = self.headers.for_join("file_id", "size(features) AS width")
        reason_sql = r"""
            CASE WHEN octet_length(line) - octet_length(replace(line, ',')) != width THEN 'wrong number of fields'
                 WHEN NOT line RLIKE r'^[^,]*+(?:,[0-9]{0,9}+)*+\z' THEN 'value is not a count' END"""
        return (
            self.lines.join(widths, "file_id")
            .withColumn("reason", expr(reason_sql))
            .drop("width")
        )

    def damaged_lines(self) -> DataFrame:
        malformed = self.checked_lines().where("reason IS NOT NULL")
        return malformed.select("file_id", "line_no", "sample_id", "reason", "line")

    def sound_lines(self) -> DataFrame:
        return self.checked_lines().where("reason IS NULL").drop("reason")

    def distinct_lines(self, scope_col: str = "dataset") -> DataFrame:
        """Deduplicate valid lines by suffix-stripped barcode and feature values, keeping the first occurrence.

        ``scope_col`` limits the comparison to the same ``dataset`` or ``sample_id``. Values are matched by
        feature name, so column order doesn't matter and an absent feature equals a missing value.
        Lines with a unique barcode are flagged ``alone`` and skip the comparison. The rest are compared
        by a hash of their values to avoid shuffling the wide lines.
        """
        barcode_key = [scope_col, "bare"]
        line_key = ["file_id", "line_no"]
        stripped_barcode = strip_barcode_suffix("barcode").alias("bare")
        duplicate_keys = (
            self.lines.groupBy(scope_col, stripped_barcode)
            .agg(count("*").alias("sharing"))
            .where("sharing > 1")
        )
        candidates = replace(
            self,
            lines=self.lines.select("*", stripped_barcode).join(
                broadcast_if_small(duplicate_keys), barcode_key, "semi"
            ),
        ).checked_lines()
        pairs = zip_with(
            "features",
            _split_value_fields(),
            lambda name, text: concat(
                name, lit(","), when(text != "", text.cast("int"))
            ),
        )
        digest = when(
            isnull("reason"), sha2(array_join(sort_array(pairs), ","), 256)
        ).alias("digest")
        with_features = candidates.join(
            self.headers.for_join("file_id", "features"), "file_id"
        )
        digests = checkpoint_with_size(
            with_features.select(*line_key, *barcode_key, digest)
        )
        first_lines = digests.frame.groupBy(*barcode_key, "digest").agg(
            F.min(struct(*line_key)).alias("first")
        )
        flagged = digests.frame.join(
            first_lines.selectExpr("first.*", "true AS is_first"), line_key, "left"
        )
        duplicate_flags = digests.narrowed(
            flagged.selectExpr(*line_key, "is_first IS NULL AS repeated")
        ).for_join()
        deduplicated = (
            self.sound_lines()
            .join(duplicate_flags, line_key, "left")
            .where("repeated IS NOT TRUE")
        )
        return deduplicated.selectExpr(*self.lines.columns, "repeated IS NULL AS alone")

    def with_values(self, lines: DataFrame) -> DataFrame:
        """Add the parallel arrays ``features`` and ``texts`` to valid lines, with nulls for missing lines."""
        headers = self.headers.for_join("file_id", "features")
        return lines.withColumn("texts", _split_value_fields()).join(
            headers, "file_id", "left"
        )

    def entries(self, lines: DataFrame) -> DataFrame:
        """Explode lines into one ``feature, molecules`` row per positive count. Null lines are kept with nulls."""
        passthrough_cols = [column for column in lines.columns if column != "line"]
        return (
            self.with_values(lines)
            .select(
                *passthrough_cols,
                "features",
                isnull("texts").alias("no_line"),
                posexplode_outer("texts").alias("place", "text"),
            )
            .where(f"no_line OR (text != '0' AND {parse_count_sql('text')} > 0)")
            .select(
                *passthrough_cols,
                expr("features[place] AS feature"),
                expr(f"{parse_count_sql('text')} AS molecules"),
            )
        )

    def chosen_counts(self, lines: DataFrame, features: Mapping[str, str]) -> DataFrame:
        """Add a count column per ``column name -> feature`` entry, null if the value or feature is missing."""
        positions = array(
            *(
                array_position("features", feature).cast("int") - 1
                for feature in features.values()
            )
        )
        file_positions = broadcast_if_small(
            self.headers.frame.select("file_id", positions.alias("places"))
        )
        counts = [
            expr(parse_count_sql(f"get(texts, places[{i}])")).alias(column)
            for i, column in enumerate(features)
        ]
        return (
            lines.withColumn("texts", _split_value_fields())
            .join(file_positions, "file_id")
            .select(*lines.columns, *counts)
        )

    def aligned_counts(self, lines: DataFrame, columns: DataFrame) -> DataFrame:
        """Add a ``counts`` array aligned to the dataset's ``columns``, with nulls for missing values.

        ``columns`` has ``dataset, feature, column_no``. Names are matched once per file, not per line.
        """
        sparse_positions = (
            self.header_entries()
            .join(columns, ["dataset", "feature"])
            .groupBy("file_id")
            .agg(expr("sort_array(collect_list(struct(column_no, place))) AS present"))
        )
        file_positions = (
            self.headers.frame.select("file_id", "dataset")
            .join(
                columns.groupBy("dataset").agg(count("*").alias("width")),
                "dataset",
                "left",
            )
            .join(sparse_positions, "file_id", "left")
            .select(
                "file_id",
                _densify_positions("present", "coalesce(width, 0)").alias("places"),
            )
        )
        counts_sql = f"transform(places, place -> {parse_count_sql('texts[place]')})"
        # Splitting before the join keeps the optimiser from moving the split into the lambda.
        joined = lines.withColumn("texts", _split_value_fields()).join(
            broadcast_if_small(file_positions), "file_id", "left"
        )
        return joined.withColumn("counts", expr(counts_sql)).drop("texts", "places")

    def dataset_features(self) -> DataFrame:
        """Return each dataset's features, numbered in order of first appearance, with their file counts."""
        # Each window partition is bounded by the number of features in the genome.
        return (
            self.header_entries()
            .groupBy("dataset", "feature")
            .agg(
                expr("min(struct(file_id, place)) AS first_seen"),
                count("*").alias("n_files"),
            )
            .selectExpr(
                "dataset",
                "feature",
                "row_number() OVER (PARTITION BY dataset ORDER BY first_seen) - 1 AS column_no",
                "n_files",
            )
        )


def _densify_positions(pairs_col: str, width: str) -> Column:
    """Expand sorted ``(column_no, place)`` pairs into an array of length ``width``, filling gaps with null."""

    def build_padding(after: str, before: str) -> str:
        return f"array_repeat(int(NULL), int({before} - coalesce({after}, -1) - 1))"

    segment_sql = f"array_append({build_padding(f'get({pairs_col}, i - 1).column_no', 'pair.column_no')}, pair.place)"
    prefix_sql = f"coalesce(flatten(transform({pairs_col}, (pair, i) -> {segment_sql})), array())"
    return expr(
        f"concat({prefix_sql}, {build_padding(f'array_max({pairs_col}.column_no)', width)})"
    )


def _split_value_fields() -> Column:
    """Split ``line`` on commas and drop the leading barcode field."""
    return expr("slice(split(line, ','), 2, octet_length(line))")
