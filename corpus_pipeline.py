"""Convert raw documents to training tokens: language filtering, exact and near dedup, decontamination, encoding.

Each stage takes a session, the previous stage's output and the folder of input tables. All stages except the
last return a subset of their input rows unchanged, preserving every column regardless of its name. Texts are
never truncated, any column may be null, and every stage accepts an empty table.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from cellweave.llm import bpe
from cellweave.llm.decontamination import decontaminate
from cellweave.llm.exact_duplicates import drop_exact_duplicates
from cellweave.llm.language import (
    MIN_LANGUAGE_SHARE,
    fit_language_model,
    keep_languages,
)
from cellweave.llm.near_duplicates import drop_near_duplicates
from cellweave.llm.reports import BYTE_LEVEL_TOKENIZER
from cellweave.llm.tables import read_text_table
from cellweave.llm.vocabularies import load_vocabulary
from cellweave.sources.folders import run_stage_if_needed
from cellweave.sources.sinks import resolve_output_folder
from cellweave.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    min_share: float = MIN_LANGUAGE_SHARE,
) -> DataFrame:
    """Fit a model on the ``lang`` labels and keep texts with at least ``min_share`` of their words in those languages.

    Any mix of those languages is accepted. Null texts and texts without letters are dropped; if ``lang`` is missing or
    no row has a label, nothing else is. The filter depends only on the text, so a document with a null or wrong label
    can pass, and duplicate rows are all kept or all dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    return keep_languages(docs, model, min_share=min_share)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical except for whitespace, keeping the row with the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by 75% overlap of five-word shingles and keep the smallest id per cluster (nulls last).

    Texts without words never match and are kept. Duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full.

    Null and empty texts are kept, and duplicate rows are all kept or all dropped.
    """
    return decontaminate(docs, read_text_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, overwriting any existing columns with those names.

    A null or empty text has no tokens. Use ``cellweave.llm.bpe.decode`` to recover the texts.
    """
    tokens = bpe.encode(docs, load_vocabulary(BYTE_LEVEL_TOKENIZER))
    return tokens.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    **settings: Mapping[str, object],
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the tokenized documents.

    ``settings`` maps stage names to extra keyword arguments, e.g. ``language_id={"min_share": 0.8}``.
    Each stage's result is written as Parquet under ``output`` (by default a new folder under
    ``spark.checkpoint.dir``) and read back. A rerun with the same ``output`` skips completed stages.
    """
    if unknown_stages := set(settings) - set(dict(STAGES)):
        raise ValueError(f"there are no stages {sorted(unknown_stages)}")
    docs, output = read_text_table(spark, sf_dir, "documents"), resolve_output_folder(
        spark, output
    )
    for name, stage_fn in STAGES:

        def write_stage(folder: str, name=name, stage_fn=stage_fn, docs=docs) -> None:
            stage_fn(spark, docs, sf_dir, **settings.get(name, {})).write.parquet(
                table_path(folder, "documents")
            )

        docs = spark.read.parquet(
            table_path(
                run_stage_if_needed(spark, f"{output}/{name}", write_stage), "documents"
            )
        )
    return docs
