"""LSH band hashes from improved consistent weighted sampling (ICWS; Ioffe, 2010).

Two weighted sets produce the same sample with a probability equal to their weighted Jaccard
similarity, so similar sets are likely to match on all samples of at least one band.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from hearthline.llm.shingles import chain, mix64

# Disjoint bit ranges of a shingle's hash index into each of three tables of random values.
TABLE_BITS = 12
SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class WeightedSampler:
    """Weighted MinHash LSH. Sets of similarity s collide with probability 1 - (1 - s^rows)^bands.

    With the defaults, the false negative rate is 7 in 100,000 at similarity 0.8 and lower above it.
    """

    bands: int = 24
    rows: int = 5
    seed: int = 0

    @cached_property
    def _draws(self) -> np.ndarray:
        """The ICWS random variables r, ln c and beta, with one column per sample."""
        rng = np.random.RandomState(self.seed)
        shape = (1 << TABLE_BITS, self.bands * self.rows)
        r, c = rng.gamma(2, size=(2, *shape))
        return np.array([r, np.log(c), rng.uniform(size=shape)], np.float32)

    def samples(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Hash each sample's shingle and level. The set must be non-empty with positive weights."""
        columns = np.arange(self.bands * self.rows)
        min_log_rank = np.full(len(columns), np.inf, np.float32)
        signature = np.zeros(len(columns), np.int64)
        for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
            batch = slice(start, start + SHINGLE_BATCH_SIZE)
            r, log_c, beta = (
                table[(shingles[batch] >> TABLE_BITS * table_idx) & (len(table) - 1)]
                for table_idx, table in enumerate(self._draws)
            )
            level = np.floor(
                np.log(weights[batch], dtype=np.float32)[:, None] / r + beta
            )
            log_rank = log_c - r * (level - beta + 1)
            min_idx = log_rank.argmin(axis=0)
            is_lower = log_rank[min_idx, columns] < min_log_rank
            min_log_rank[is_lower] = log_rank[min_idx, columns][is_lower]
            signature[is_lower] = (
                shingles[batch][min_idx] + level[min_idx, columns].astype(np.int64)
            )[is_lower]
        return mix64(signature.view(np.uint64))

    def band_hashes(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per band, seeded with the band index."""
        hashes = np.arange(self.bands, dtype=np.uint64)
        for row in self.samples(shingles, weights).reshape(self.rows, self.bands):
            hashes = chain(hashes, row)
        return hashes.view(np.int64)
