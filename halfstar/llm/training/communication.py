"""Communication matrix of a random shuffle: row counts from each input block to each output part.

Under a uniform shuffle these counts form a hypergeometric matrix whose margins are the block and
part sizes (Gustedt, "Efficient sampling of random permutations", 2008). It is sampled by recursive
bisection: the first half of the blocks gets a random share of every part, and so on within each
half. Each split has its own seed, so a task can compute a block's matrix row independently and the
full matrix is never materialized.
"""

from dataclasses import dataclass

import numpy as np


def sample_hypergeometric(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample `sample_size` items from `counts` without replacement and return counts per category.

    Bernoulli sampling gives a uniform subset of about the right size, and adding or removing random
    items keeps it uniform. Unlike NumPy's built-in sampler, this supports over a billion items.
    """
    sampled = rng.binomial(counts, sample_size / counts.sum())
    excess = sampled.sum() - sample_size
    cumulative_counts = np.cumsum(sampled if excess > 0 else counts - sampled)
    items = rng.choice(cumulative_counts[-1], abs(excess), replace=False, shuffle=False)
    correction = np.bincount(
        np.searchsorted(cumulative_counts, items, "right"), minlength=len(counts)
    )
    return sampled - np.sign(excess) * correction


@dataclass(frozen=True)
class CommunicationMatrix:
    """Routing of `n_rows` rows from input blocks to the output parts of `n_shards` shards.

    Blocks and parts hold up to `part_rows` rows each, and parts are numbered globally across
    shards. If the rows do not divide evenly, the first shards get one extra row.
    """

    n_rows: int
    n_shards: int
    part_rows: int
    seed: int

    @property
    def n_blocks(self) -> int:
        return -(-self.n_rows // self.part_rows)

    @property
    def parts_per_shard(self) -> int:
        return max(-(-self.n_blocks // self.n_shards), 1)

    def part_sizes(self) -> np.ndarray:
        base_size, remainder = divmod(self.n_rows, self.n_shards)
        shard_sizes = base_size + (np.arange(self.n_shards) < remainder)
        part_offsets = self.part_rows * np.arange(self.parts_per_shard)
        return np.clip(shard_sizes[:, None] - part_offsets, 0, self.part_rows).ravel()

    def row(self, block: int) -> np.ndarray:
        """Return the number of rows that `block` sends to each part."""
        counts = self.part_sizes()
        start = 0
        end = self.n_blocks
        while end - start > 1:
            middle = (start + end) // 2
            left_counts = sample_hypergeometric(
                counts, (middle - start) * self.part_rows, self._rng(start, end)
            )
            if block < middle:
                counts, end = left_counts, middle
            else:
                counts, start = counts - left_counts, middle
        return counts

    def destinations(self, block: int) -> np.ndarray:
        """Return the destination part of each row in `block` by expanding and permuting `row`."""
        counts = self.row(block)
        return self._rng(block, block + 1).permutation(
            np.repeat(np.arange(len(counts)), counts)
        )

    def _rng(self, start: int, end: int) -> np.random.Generator:
        return np.random.default_rng([start, end, self.seed % 2**64])
