"""Ball tree (Omohundro 1989) over the tiles, used to prune whole subtrees in radius queries."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from cellweave.functions.geometry import (
    ROUNDING_TOLERANCE,
    argsort_by_locality,
    squared_norms,
)

FAN_OUT = 8


@dataclass(frozen=True)
class BallTree:
    """Ball tree with centres and radii in ``levels``, leaves first. ``FAN_OUT`` consecutive nodes share a parent."""

    numbers: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ball_ids: np.ndarray, centers: np.ndarray, reaches: np.ndarray) -> Self:
        order = argsort_by_locality(centers)
        levels = [(centers[order], reaches[order])]
        while len(levels[-1][0]) > FAN_OUT:
            centers, reaches = levels[-1]
            parents = np.arange(len(reaches)) // FAN_OUT
            offsets = np.arange(0, len(reaches), FAN_OUT)
            parent_centers = (
                np.add.reduceat(centers, offsets) / np.bincount(parents)[:, None]
            )
            enclosing_radii = (
                np.sqrt(squared_norms(centers - parent_centers[parents])) + reaches
            )
            levels.append(
                (parent_centers, np.maximum.reduceat(enclosing_radii, offsets))
            )
        return cls(ball_ids[order], levels)

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the id of each leaf ball within any point's search radius, with the row indices of those points."""
        stack = [(len(self.levels) - 1, 0, np.arange(len(points)))]
        while stack:
            level, offset, rows = stack.pop()
            centers, ball_radii = (
                values[offset : offset + FAN_OUT] for values in self.levels[level]
            )
            overlaps = ball_gaps(points[rows], centers, ball_radii) <= radii[rows, None]
            for child in np.flatnonzero(overlaps.any(axis=0)):
                if level:
                    stack.append(
                        (
                            level - 1,
                            (offset + child) * FAN_OUT,
                            rows[overlaps[:, child]],
                        )
                    )
                else:
                    yield int(self.numbers[offset + child]), rows[overlaps[:, child]]


def ball_gaps(
    points: np.ndarray, centers: np.ndarray, reaches: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the distance from each point to each ball. ``reaches`` holds the ball radii."""
    points = points - centers[0]
    centers = centers - centers[0]
    norms = squared_norms(points)[:, None] + squared_norms(centers)
    return (
        np.sqrt(
            np.maximum((1 - ROUNDING_TOLERANCE) * norms - 2 * points @ centers.T, 0)
        )
        - (1 + ROUNDING_TOLERANCE) * reaches
    )
