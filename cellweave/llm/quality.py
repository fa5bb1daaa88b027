"""A compression-based text quality classifier that uses two zstandard dictionaries.

One dictionary is trained on good texts and one on bad texts. The difference between the two compressed sizes,
per byte of text, is mapped to a probability by a logistic curve fitted on a held-out calibration set.
"""

from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, lit, struct

from cellweave.functions.minimize import minimize
from cellweave.llm import sampling
from cellweave.llm.frames import annotate, sliced_udf
from cellweave.runtime import stage_with_metrics

# Compress texts in blocks. Otherwise back-references within a long text would soon outweigh either dictionary.
BLOCK_BYTES = 1024
DICTIONARY_BYTES = 1 << 18
LEVEL = 9

# Very short texts barely compress, so smooth every text's advantage with a prior of this many bytes of typical text.
PRIOR_BYTES = 128

# Hold out every third sampled text from dictionary training, for calibration.
_CALIBRATION_STEP = 3
_TRAINER_MIN_BLOCKS = 64


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries, the prior compression advantage (``typical``), and the calibration parameters."""

    good: bytes = field(repr=False)
    bad: bytes = field(repr=False)
    typical: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def advantage(self, text: bytes) -> float:
        """Return the smoothed number of bytes the good dictionary saves over the bad one, per byte of text."""
        good, bad = self._compressors
        bytes_saved = sum(
            len(bad.compress(block)) - len(good.compress(block))
            for block in _split_into_blocks(text)
        )
        return (bytes_saved + PRIOR_BYTES * self.typical) / (len(text) + PRIOR_BYTES)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is good, or 0 for an empty text."""
        probabilities = _sigmoid(
            self.slope * np.array([self.advantage(text) for text in texts])
            + self.intercept
        )
        return np.where([bool(text) for text in texts], probabilities, 0.0)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        dictionaries = (
            zstandard.ZstdCompressionDict(content) for content in (self.good, self.bad)
        )
        return [
            zstandard.ZstdCompressor(LEVEL, dictionary, write_dict_id=False)
            for dictionary in dictionaries
        ]

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_compressors"
        }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 3000,
    sample_bytes: int = 12 << 20,
) -> QualityModel:
    """Fit a model on the documents that ``labels`` (``doc_id``, ``quality``) marks as good (1) or bad (0).

    At most ``sample_rows`` whole texts and ``sample_bytes`` bytes are sampled per class; class priors are
    computed over all labelled rows. Multiple labels for an id are resolved by majority vote. Ties, other
    label values, null ids and empty texts are ignored. If either class is missing, every text gets the same
    score: the smoothed fraction of good labels.
    """
    votes = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("share"))
    )
    majority_labels = votes.where("share != 0.5").select(
        "doc_id", expr("share > 0.5 AS is_good")
    )
    labelled, class_counts = stage_with_metrics(
        sampling.build_sampling_frame(docs).join(majority_labels, "doc_id"),
        good="count_if(is_good)",
        bad="count_if(NOT is_good)",
    )
    good_keys, bad_keys = (
        sampling.draw(
            labelled.where(col("is_good") == is_good), sample_rows, sample_bytes
        ).withColumn("is_good", lit(is_good))
        for is_good in (True, False)
    )
    sample = sampling.collect_sampled_rows(docs, good_keys.union(bad_keys))
    good, bad = (
        [row["text"].encode() for row in sample if row["is_good"] == is_good]
        for is_good in (True, False)
    )
    return _fit_from_samples(
        good,
        bad,
        good_share=(class_counts["good"] + 1)
        / (class_counts["good"] + class_counts["bad"] + 2),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the whole text is good, and ``predicted``: 1 if ``score >= 0.5``, else 0.

    The score depends only on the text, so ids may be null and identical texts score the same. Null and empty
    texts score 0. Other columns are preserved unless they share an output column's name. Empty input gives
    empty output.
    """
    score_udf = sliced_udf(
        lambda texts: model.scores(texts.cast(pa.binary()).to_pylist()), "double"
    )

    def predict(text: Column) -> Column:
        score = score_udf(text)
        return struct(
            score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
        )

    return annotate(docs, predict)


def _fit_from_samples(
    good: list[bytes], bad: list[bytes], good_share: float
) -> QualityModel:
    if not good or not bad:
        return QualityModel(
            b"", b"", intercept=float(np.log(good_share / (1 - good_share)))
        )
    (good_train, good_held_out), (bad_train, bad_held_out) = _split_calibration_set(
        good
    ), _split_calibration_set(bad)
    model = QualityModel(_train_dictionary(good_train), _train_dictionary(bad_train))

    def compute_advantages() -> list[list[float]]:
        return [
            [model.advantage(text) for text in texts]
            for texts in (good_held_out, bad_held_out)
        ]

    good_advantages, bad_advantages = compute_advantages()
    model = replace(
        model,
        typical=float(
            np.median(good_advantages if good_share >= 0.5 else bad_advantages)
        ),
    )
    slope, intercept = _calibrate(*compute_advantages(), good_share)
    return replace(model, slope=slope, intercept=intercept)


def _split_calibration_set(texts: list[bytes]) -> tuple[list[bytes], list[bytes]]:
    """Split texts into training and calibration sets. If there is only one text, it is used for both."""
    train_texts = [
        text for index, text in enumerate(texts) if index % _CALIBRATION_STEP
    ]
    return train_texts or texts, texts[::_CALIBRATION_STEP]


def _train_dictionary(texts: list[bytes]) -> bytes:
    """Train a zstandard dictionary, falling back to a raw-content dictionary if there is too little data."""
    blocks = [block for text in texts for block in _split_into_blocks(text)]
    if (
        len(blocks) < _TRAINER_MIN_BLOCKS
        or sum(map(len, blocks)) < _TRAINER_MIN_BLOCKS * 16
    ):
        return b"".join(blocks)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, blocks, k=200, d=6, level=LEVEL
    ).as_bytes()


def _calibrate(
    good: list[float], bad: list[float], good_share: float
) -> tuple[float, float]:
    """Fit the slope and intercept by Platt scaling, weighting each class by its fraction of all labels."""
    class_counts = [len(good), len(bad)]
    targets = np.repeat(
        [(len(good) + 1) / (len(good) + 2), 1 / (len(bad) + 2)], class_counts
    )
    weights = np.repeat(
        [good_share / len(good), (1 - good_share) / len(bad)], class_counts
    )
    scale = np.std(good + bad) or 1.0
    features = np.column_stack(
        [np.array(good + bad) / scale, np.ones(sum(class_counts))]
    )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits),
            weights * (_sigmoid(logits) - targets) @ features,
        )

    slope, intercept = minimize(
        compute_loss_and_gradient,
        np.zeros(2),
        lambda _, gradient_norm: gradient_norm < 1e-6,
    )
    return float(slope / scale), float(intercept)


def _split_into_blocks(text: bytes) -> list[bytes]:
    """Split a text into evenly sized blocks of at most ``BLOCK_BYTES``."""
    n_blocks = max(1, -(-len(text) // BLOCK_BYTES))
    return [
        text[start:end]
        for start, end in pairwise(
            len(text) * i // n_blocks for i in range(n_blocks + 1)
        )
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
