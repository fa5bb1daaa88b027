"""Naive single-machine reference implementations of the numeric operators, used to verify Spark results."""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd


def vectors(df, column="vec"):
    """Return the cell IDs and vectors of a Spark or pandas DataFrame, sorted by cell ID."""
    pdf = (
        df if isinstance(df, pd.DataFrame) else df.toArrow().to_pandas()
    ).sort_values("cell_id")
    return pdf.cell_id.to_numpy(), np.stack(pdf[column].to_numpy()).astype(float)


@dataclass
class Preprocessed:
    cell_ids: np.ndarray
    kept_gene_ids: np.ndarray
    kept_x: np.ndarray
    selected: np.ndarray

    @property
    def gene_ids(self):
        return self.kept_gene_ids[self.selected]

    @property
    def x(self):
        return self.kept_x[:, self.selected]


def pivot_counts(gene_counts):
    return (
        gene_counts[gene_counts.umis > 0]
        .pivot(index="cell_id", columns="gene_id", values="umis")
        .fillna(0)
    )


def preprocess(gene_counts, min_genes=500, min_cells=3, n_top=2000):
    counts = pivot_counts(gene_counts)
    counts = counts[(counts > 0).sum(axis=1) >= min_genes]
    return normalize_and_select(counts.loc[:, (counts > 0).sum() >= min_cells], n_top)


def normalize_and_select(counts, n_top=2000):
    x = np.log1p(1e4 * counts.to_numpy() / counts.to_numpy().sum(axis=1, keepdims=True))
    mean = x.mean(axis=0)
    dispersion = pd.Series(
        np.divide(x.var(axis=0), mean, out=np.zeros_like(mean), where=mean > 0)
    )
    bins = np.searchsorted(np.percentile(mean, range(10, 101, 5)), mean)
    deviation = dispersion - dispersion.groupby(bins).transform("median")
    score = deviation / deviation.abs().groupby(bins).transform("median")
    ranked = score.dropna().sort_values(ascending=False)
    selected = score.fillna(0) >= (
        ranked.iloc[n_top - 1] if len(ranked) >= n_top else -np.inf
    )
    return Preprocessed(
        counts.index.to_numpy(), counts.columns.to_numpy(), x, selected.to_numpy()
    )


def cycle_scores(preprocessed, cycle_genes):
    """Compute S and G2/M scores for preprocessed cells, given a table of ``gene_id`` and ``phase``."""
    bins = (
        25
        * np.argsort(np.argsort(preprocessed.kept_x.mean(axis=0), kind="stable"))
        // len(preprocessed.kept_gene_ids)
    )
    scores = []
    for phase in ("S", "G2/M"):
        is_marker = np.isin(
            preprocessed.kept_gene_ids, cycle_genes[cycle_genes.phase == phase].gene_id
        )
        is_control = np.isin(bins, bins[is_marker]) & ~is_marker
        scores.append(
            preprocessed.kept_x[:, is_marker].mean(axis=1)
            - preprocessed.kept_x[:, is_control].mean(axis=1)
        )
    return scores


def scale_and_clip(x):
    std = x.std(axis=0)
    return np.clip((x - x.mean(axis=0)) / np.where(std > 1e-12, std, 1), -10, 10)


def residuals(x, *covariates):
    design = np.column_stack([np.ones(len(x)), *covariates])
    return x - design @ np.linalg.lstsq(design, x, rcond=None)[0]


def pca(x, n_components=50):
    """Compute PCA scores, principal axes and eigenvalues by singular value decomposition."""
    centered = x - x.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centered, full_matrices=False)
    n_axes = min(n_components, len(x) - 1, x.shape[1])
    axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:n_axes]]
    ).T
    return centered @ axes, axes, singular_values[:n_axes] ** 2 / (len(x) - 1)


def exact_neighbors(points, k):
    """Return the indices and distances of each point's k nearest neighbors, excluding itself. Break ties by lowest index."""
    k = min(k, len(points) - 1)
    indices = np.empty((len(points), k), int)
    distances = np.empty((len(points), k))
    for i, point in enumerate(points):
        point_distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        point_distances[i] = np.inf
        indices[i] = np.argsort(point_distances, kind="stable")[:k]
        distances[i] = point_distances[indices[i]]
    return indices, distances


def links(neighbor_indices):
    return sorted(
        {
            (min(a, b), max(a, b))
            for a, neighbors in enumerate(neighbor_indices.tolist())
            for b in neighbors
        }
    )


def modularity(edges, labels, resolution=1.0):
    endpoints = np.unique(labels, return_inverse=True)[1][np.array(edges)]
    return np.mean(endpoints[:, 0] == endpoints[:, 1]) - resolution * np.sum(
        (np.bincount(endpoints.ravel()) / endpoints.size) ** 2
    )


def sequential_louvain(edges, n_nodes):
    """Run standard Louvain: move nodes in order until convergence, contract the communities, and repeat."""
    graph, labels, total_degree = (
        defaultdict(lambda: defaultdict(float)),
        list(range(n_nodes)),
        2 * len(edges),
    )
    for a, b in edges:
        graph[a][b] = graph[b][a] = 1.0
    while True:
        degree = {node: sum(graph[node].values()) for node in graph}
        community, volume, changed = {node: node for node in graph}, dict(degree), True
        while changed:
            changed = False
            for node in sorted(graph):
                current = community[node]
                volume[current] -= degree[node]
                community_weights = defaultdict(float, {current: 1e-9})
                for neighbor, weight in graph[node].items():
                    community_weights[community[neighbor]] += weight * (
                        neighbor != node
                    )
                community[node] = max(
                    community_weights,
                    key=lambda c: community_weights[c]
                    - degree[node] * volume[c] / total_degree,
                )
                volume[community[node]] += degree[node]
                changed |= community[node] != current
        if len(set(community.values())) == len(graph):
            return np.array(labels)
        labels, contracted = [community[label] for label in labels], defaultdict(
            lambda: defaultdict(float)
        )
        for node, neighbors in graph.items():
            for neighbor, weight in neighbors.items():
                contracted[community[node]][community[neighbor]] += weight
        graph = contracted


def component_labels(edges, n_nodes):
    parent = list(range(n_nodes))

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        parent[find_root(a)] = find_root(b)
    return np.array([find_root(node) for node in range(n_nodes)])


def clusters_are_connected(edges, labels):
    internal_edges = [(a, b) for a, b in edges if labels[a] == labels[b]]
    return len(set(component_labels(internal_edges, len(labels)))) == len(set(labels))


def best_merge_gain(edges, labels):
    clusters, codes = np.unique(labels, return_inverse=True)
    mixing_matrix = np.zeros((len(clusters), len(clusters)))
    np.add.at(mixing_matrix, tuple(codes[np.array(edges)].T), 1 / (2 * len(edges)))
    mixing_matrix += mixing_matrix.T
    gains = 2 * (
        mixing_matrix - np.outer(mixing_matrix.sum(axis=0), mixing_matrix.sum(axis=0))
    )
    return gains[~np.eye(len(clusters), dtype=bool)].max(initial=0.0)


def best_split_gain(edges, labels):
    """Return the largest modularity gain from splitting off a single cell or one side of an intra-cluster bridge."""
    internal_edges = [(a, b) for a, b in edges if labels[a] == labels[b]]
    split_masks = list(np.eye(len(labels), dtype=bool))
    for a, b in internal_edges:
        if not {x + y - a for x, y in internal_edges if a in (x, y)} & {
            x + y - b for x, y in internal_edges if b in (x, y)
        }:
            components = component_labels(
                [edge for edge in internal_edges if edge != (a, b)], len(labels)
            )
            split_masks.append(components == components[a])
    return max(
        modularity(edges, np.where(mask, -1, labels)) for mask in split_masks
    ) - modularity(edges, labels)


def assert_spectral_embedding(embedding, edges, tolerance=1e-5):
    """Assert that each connected component uses the two lowest non-trivial eigenpairs of its normalized Laplacian."""
    embedding = embedding.sort_values("cell_id")
    ids = embedding.cell_id.to_numpy()
    a = np.searchsorted(ids, edges.cell_a)
    b = np.searchsorted(ids, edges.cell_b)
    adjacency = np.zeros((len(ids), len(ids)))
    components = component_labels(zip(a, b), len(ids))
    adjacency[a, b] = adjacency[b, a] = edges.weight
    for mask in (components == label for label in set(components)):
        component = embedding[mask]
        sqrt_degrees = np.sqrt(adjacency[mask].sum(axis=1))
        n_axes = min(2, len(component) - 1)
        eigenvectors = component[["map_x", "map_y"]].to_numpy()
        eigenvalues = component[["eigen_x", "eigen_y"]].to_numpy()
        assert set(component.part_id) == {component.cell_id.min()}
        assert (
            not eigenvectors[:, n_axes:].any()
            and np.isnan(eigenvalues[:, n_axes:]).all()
        )
        if n_axes:
            eigenvectors = eigenvectors[:, :n_axes]
            eigenvalues = eigenvalues[:, :n_axes]
            laplacian = np.eye(len(component)) - adjacency[mask][:, mask] / np.outer(
                sqrt_degrees, sqrt_degrees
            )
            basis = np.column_stack(
                [sqrt_degrees / np.linalg.norm(sqrt_degrees), eigenvectors]
            )
            assert (
                np.abs(
                    eigenvalues - np.linalg.eigvalsh(laplacian)[1 : 1 + n_axes]
                ).max()
                <= tolerance
            )
            assert np.abs(basis.T @ basis - np.eye(n_axes + 1)).max() <= tolerance
            assert (
                np.linalg.norm(
                    laplacian @ eigenvectors - eigenvalues * eigenvectors, axis=0
                ).max()
                <= tolerance
            )


def neighbor_preservation(neighbor_indices, positions):
    """Return the mean fraction of a cell's neighbors that are among its 30 nearest in the embedding."""
    embedded_neighbors = exact_neighbors(positions, 30)[0]
    return np.mean(
        [
            np.isin(original, embedded).mean()
            for original, embedded in zip(neighbor_indices, embedded_neighbors)
        ]
    )


def same_batch_excess(neighbor_indices, batches):
    """Return the same-batch neighbor rate minus the rate expected by chance. Nulls count as a single batch."""
    codes = pd.factorize(pd.Series(batches), use_na_sentinel=False)[0]
    return np.mean(codes[neighbor_indices] == codes[:, None]) - np.sum(
        (np.bincount(codes) / len(codes)) ** 2
    )


def label_agreement(neighbor_indices, labels):
    """Return the fraction of labeled neighbor pairs that have the same label."""
    codes = pd.factorize(pd.Series(labels))[0]
    both_labeled = (codes[neighbor_indices] >= 0) & (codes[:, None] >= 0)
    return np.mean((codes[neighbor_indices] == codes[:, None])[both_labeled])


def fit_logistic_regression(x, classes, n_outputs):
    """Return the weights that minimize summed log loss plus half their squared L2 norm, using Newton-CG.

    ``n_outputs=1`` fits a binary model.
    """
    design = np.column_stack([x - x.mean(axis=0), np.ones(len(x))])
    penalty_mask = np.r_[np.ones(x.shape[1]), 0.0][:, None]
    targets = classes[:, None] == (np.arange(n_outputs) if n_outputs > 1 else 1)

    def evaluate(weights):
        logits = design @ weights
        log_norm = (
            np.logaddexp.reduce(logits, axis=1, keepdims=True)
            if n_outputs > 1
            else np.logaddexp(logits, 0)
        )
        return log_norm.sum() - logits[targets].sum() + (
            penalty_mask * weights**2
        ).sum() / 2, np.exp(logits - log_norm)

    weights = np.zeros((design.shape[1], n_outputs))
    for _ in range(100):
        loss, probs = evaluate(weights)
        gradient = design.T @ (probs - targets) + penalty_mask * weights
        if np.linalg.norm(gradient) < 1e-5:
            return weights[:-1].T
        step = np.zeros_like(weights)
        residual = -gradient
        direction = -gradient
        while np.linalg.norm(residual) > 0.05 * np.linalg.norm(gradient):
            weighted_delta = probs * (design @ direction)
            hessian_product = (
                design.T
                @ (weighted_delta - probs * weighted_delta.sum(axis=1, keepdims=True))
                + penalty_mask * direction
            )
            step_size = np.vdot(residual, residual) / np.vdot(
                direction, hessian_product
            )
            step = step + step_size * direction
            new_residual = residual - step_size * hessian_product
            residual, direction = (
                new_residual,
                new_residual
                + np.vdot(new_residual, new_residual)
                / np.vdot(residual, residual)
                * direction,
            )
        while evaluate(weights + step)[0] > loss + 1e-10:
            step /= 2
        weights += step
    raise AssertionError("Newton's method did not converge")


def matrix_power(symmetric, exponent):
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric)
    return eigenvectors * eigenvalues**exponent @ eigenvectors.T


def sphered(points, controls):
    """Whiten the points using a shrinkage estimate of the controls' covariance."""
    sample_cov, (n, p) = np.cov(controls.T), controls.shape
    t, f = np.trace(sample_cov), np.sum(sample_cov**2)
    shrinkage = min(1, ((1 - 2 / p) * f + t**2) / ((n + 1 - 2 / p) * (f - t**2 / p)))
    shrunk_cov = 0.999 * (
        (1 - shrinkage) * sample_cov + shrinkage * t / p * np.eye(p)
    ) + 0.001 * t / p * np.eye(p)
    return (points - controls.mean(axis=0)) @ matrix_power(shrunk_cov, -0.5)


def assert_good_clusters(points, labels, k, require_connected=True):
    """Assert that modularity is near or above sequential Louvain's and merge gains are negligible. Return the modularity."""
    edges = links(exact_neighbors(points, k)[0])
    assert (
        modularity(edges, labels)
        >= modularity(edges, sequential_louvain(edges, len(points))) - 0.03
    )
    assert best_merge_gain(edges, labels) <= 0.001
    assert not require_connected or clusters_are_connected(edges, labels)
    return modularity(edges, labels)


def assert_preserves_neighbors(points, embedding, k, baseline=None):
    """Assert that neighbor preservation exceeds that of ``baseline`` (2D PCA by default) by at least 20%."""
    neighbor_indices = exact_neighbors(points, k)[0]
    baseline = pca(points, 2)[0] if baseline is None else baseline
    assert neighbor_preservation(
        neighbor_indices, embedding[["map_x", "map_y"]].to_numpy()
    ) >= 1.2 * neighbor_preservation(neighbor_indices, baseline)


def assert_batches_mixed(before, after, cells):
    """Assert that correction at least halves the excess of same-hashtag neighbors and preserves cell type agreement."""
    knn_before = exact_neighbors(before, 29)[0]
    knn_after = exact_neighbors(after, 29)[0]
    assert same_batch_excess(knn_after, cells.hashtag) <= max(
        0.01, same_batch_excess(knn_before, cells.hashtag) / 2
    )
    assert (
        label_agreement(knn_after, cells.cell_type)
        >= label_agreement(knn_before, cells.cell_type) - 0.02
    )
