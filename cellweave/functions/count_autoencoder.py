"""Minibatch forward and backward passes of a variational autoencoder for counts (Lopez et al. 2018).

The encoder maps a cell's counts and batch to a Gaussian over latent vectors. The decoder maps a
latent vector and the batch to gene frequencies; counts are negative binomial with mean equal to
frequency times library size. The decoder is conditioned on batch and library size, so the latent
vector does not need to encode them.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    mean_counts: np.ndarray, n_batches: int, n_hidden: int, n_latent: int, seed: int
) -> Weights:
    """Initialise small random weights, with output biases set to predict the mean expression profile."""
    rng = np.random.default_rng(seed)
    n_genes = len(mean_counts)

    def init_layer(n_in: int, n_out: int, gain: float = 1.0) -> np.ndarray:
        return rng.normal(0, gain / np.sqrt(n_in), (n_in, n_out))

    weights = {
        "encode": init_layer(n_genes, n_hidden, 0.5),
        "encode_batch": np.zeros((n_batches, n_hidden)),
        "posterior": init_layer(n_hidden, 2 * n_latent, 0.5),
        "posterior_bias": np.repeat([0.0, -2.0], n_latent),
        "decode": init_layer(n_latent, n_hidden),
        "decode_batch": np.zeros((n_batches, n_hidden)),
        "genes": init_layer(n_hidden, n_genes, 0.1),
        "genes_batch": np.tile(np.log(mean_counts + 1e-3), (n_batches, 1)),
        "log_shape": np.ones(n_genes),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def encode(
    weights: Weights, inputs: np.ndarray, batches: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hidden activations and the mean and log variance of each cell's latent vector."""
    hidden = np.maximum(
        inputs @ weights["encode"] + weights["encode_batch"][batches], 0
    )
    mean, log_variance = np.hsplit(
        hidden @ weights["posterior"] + weights["posterior_bias"], 2
    )
    return hidden, mean, np.minimum(log_variance, 8)


def decode(
    weights: Weights, latent: np.ndarray, batches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hidden activations and each cell's expected gene frequencies."""
    hidden = np.maximum(
        latent @ weights["decode"] + weights["decode_batch"][batches], 0
    )
    logits = hidden @ weights["genes"] + weights["genes_batch"][batches]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def gradients(
    weights: Weights,
    counts: np.ndarray,
    inputs: np.ndarray,
    batches: np.ndarray,
    noise: np.ndarray,
    kl_weight: float,
) -> Weights:
    """Compute the gradient of the negative evidence lower bound, summed over cells, for one sample of ``noise``."""
    encoded, mean, log_variance = encode(weights, inputs, batches)
    scaled_noise = np.exp(log_variance / 2) * noise
    decoded, frequencies = decode(weights, mean + scaled_noise, batches)
    expected = frequencies * counts.sum(axis=1, keepdims=True)
    shape = np.exp(weights["log_shape"])

    scaled_residuals = (expected - counts) / (expected + shape)
    d_logits = shape * scaled_residuals
    d_logits -= frequencies * d_logits.sum(axis=1, keepdims=True)
    d_decoded = (d_logits @ weights["genes"].T) * (decoded > 0)
    d_latent = d_decoded @ weights["decode"].T
    d_posterior = np.hstack(
        [
            d_latent + kl_weight * mean,
            (d_latent * scaled_noise + kl_weight * np.expm1(log_variance)) / 2,
        ]
    )
    d_encoded = (d_posterior @ weights["posterior"].T) * (encoded > 0)

    nonzero = np.flatnonzero(counts > 0)
    genes = nonzero % len(shape)
    digamma_sums = np.bincount(
        genes,
        _digamma(counts.ravel()[nonzero] + shape[genes]) - _digamma(shape)[genes],
        len(shape),
    )
    batch_one_hot = (np.arange(len(weights["genes_batch"]))[:, None] == batches).astype(
        counts.dtype
    )
    return {
        "encode": inputs.T @ d_encoded,
        "encode_batch": batch_one_hot @ d_encoded,
        "posterior": encoded.T @ d_posterior,
        "posterior_bias": d_posterior.sum(axis=0),
        "decode": (mean + scaled_noise).T @ d_decoded,
        "decode_batch": batch_one_hot @ d_decoded,
        "genes": decoded.T @ d_logits,
        "genes_batch": batch_one_hot @ d_logits,
        "log_shape": shape
        * (
            (np.log1p(expected / shape) - scaled_residuals).sum(axis=0)
            - digamma_sums.astype(counts.dtype)
        ),
    }


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate the digamma function using four recurrence steps and its asymptotic series."""
    y = x + 4
    return (
        np.log(y)
        - 1 / (2 * y)
        - (1 - 1 / (10 * y * y)) / (12 * y * y)
        - sum(1 / (x + step) for step in range(4))
    )
