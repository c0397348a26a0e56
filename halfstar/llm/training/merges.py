"""Apply BPE merges greedily: the lowest-rank pair first, breaking ties by leftmost position."""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from halfstar.llm.support.arrays import (
    lengths_to_offsets,
    element_row_indices,
    find_runs,
    to_list_array,
)

# Vectorized merging is quadratic in fragment length, so longer fragments use a heap instead.
MAX_LENGTH_IN_STEP = 64


class Merges:
    """BPE merge rules, given as `(left id, right id, merged id)` rows in rank order."""

    def __init__(self, merges: np.ndarray) -> None:
        self._pairs = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        self._merged = merges[:, 2].astype(np.int32)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return each fragment's token ids. `symbols` holds all fragments' single-byte ids."""
        fragment_ids = element_row_indices(lengths)
        offsets = lengths_to_offsets(lengths)
        is_short = (lengths <= MAX_LENGTH_IN_STEP)[fragment_ids]
        results = [(symbols[:0], fragment_ids[:0])]
        results += self._in_step(symbols[is_short], fragment_ids[is_short])

        if len(long_fragments := np.flatnonzero(lengths > MAX_LENGTH_IN_STEP)):
            ranks = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
            for i in long_fragments:
                ids = self._by_heap(
                    symbols[offsets[i] : offsets[i + 1]].tolist(), ranks
                )
                results.append((np.array(ids, np.int32), np.full(len(ids), i)))

        ids, token_fragment_ids = map(np.concatenate, zip(*results, strict=True))
        ordered_ids = ids[np.argsort(token_fragment_ids, kind="stable")]
        return to_list_array(
            ordered_ids, np.bincount(token_fragment_ids, minlength=len(lengths))
        )

    def _in_step(self, symbols: np.ndarray, fragment_ids: np.ndarray) -> list[tuple]:
        """Apply one merge per fragment in each pass. Return `(token ids, fragment ids)` pairs."""
        results, no_rank = [], len(self._pairs)
        while len(symbols):
            starts, lengths = find_runs(fragment_ids)
            ranks = self._pairs.get_indexer(
                symbols.astype(np.int64) << 32 | np.roll(symbols, -1)
            )
            ranks[ranks < 0] = no_rank
            ranks[starts + lengths - 1] = no_rank
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts)
            best_rank = best >> 32
            best_pos = best & 0xFFFFFFFF

            can_merge = best_rank < no_rank
            is_active = np.repeat(can_merge, lengths)
            results.append((symbols[~is_active], fragment_ids[~is_active]))
            symbols[best_pos[can_merge]] = self._merged[best_rank[can_merge]]
            is_active[best_pos[can_merge] + 1] = False
            symbols = symbols[is_active]
            fragment_ids = fragment_ids[is_active]
        return results

    def _by_heap(self, symbols: list[int | None], ranks: dict[int, int]) -> list[int]:
        """Merge one fragment as a linked list, skipping stale heap entries whose pair changed."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_rank(pos: int) -> int | None:
            if pos < 0 or symbols[pos] is None or next_pos[pos] == end:
                return None
            return ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        heap = [
            (rank, pos) for pos in range(end) if (rank := get_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = int(self._merged[rank]), None
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_rank(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return [symbol for symbol in symbols if symbol is not None]
