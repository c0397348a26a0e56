"""Batched Viterbi decoding of character lattices.

A path's state packs its character model context with two low bits that record whether each of the
last two characters was deleted. After a few single-arc positions all paths converge to one state,
so the lattice splits there into independent fragments. These are decoded together, one position at
a time.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from halfstar.llm.filters.characters import (
    BOUNDARY,
    N_CONTEXTS,
    N_SYMBOLS,
    NGRAM_ORDER,
    CharacterModel,
)
from halfstar.llm.support.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    find_runs,
    batch_slices,
)

# Epsilon symbol, for an arc that deletes its character.
NOTHING = -1
# Longer fragments are too rare to amortise the cost of a vectorised step, so they are decoded individually.
MAX_LENGTH_IN_STEP = 256
_FRAGMENTS_AT_ONCE = 8192


@dataclass(frozen=True)
class Lattices:
    """A batch of lattices: positions per lattice, arcs per position, and each arc's symbol and two costs.

    The second cost applies to paths that deleted the character two positions earlier.
    """

    n_places: np.ndarray
    n_arcs: np.ndarray
    symbols: np.ndarray
    costs: np.ndarray

    def cheapest_paths(self, model: CharacterModel) -> np.ndarray:
        """Return the arc index at each position on the paths that minimise arc plus model cost."""
        best_arcs = self._first_arcs[:-1].copy()
        ngram_costs = model.costs.astype(np.float64)
        # Consecutive boundaries do not form a word, so they have no cost.
        ngram_costs[BOUNDARY] = 0
        fragments = self._fragments()
        is_long = fragments[1] > MAX_LENGTH_IN_STEP
        short_fragments = fragments[:, ~is_long]
        for batch in batch_slices(short_fragments.shape[1], _FRAGMENTS_AT_ONCE):
            self._follow_in_step(ngram_costs, *short_fragments[:, batch], best_arcs)
        for start, length, state, is_last in fragments[:, is_long].T.tolist():
            best_arcs[start : start + length] = self._follow(
                ngram_costs, start, length, state, is_last
            )
        return best_arcs

    @cached_property
    def _first_arcs(self) -> np.ndarray:
        return lengths_to_offsets(self.n_arcs)

    def _fragments(self) -> np.ndarray:
        """Return the start, length, initial state and end-of-lattice flag of each ambiguous fragment."""
        position = concat_ranges(0, self.n_places)
        is_ambiguous = self.n_arcs > 1
        is_converged = np.ones(len(position), bool)
        context = np.zeros(len(position), np.int64)
        for lag in reversed(range(1, NGRAM_ORDER)):
            in_bounds = position >= lag
            is_converged &= ~(np.roll(is_ambiguous, lag) & in_bounds)
            symbol = np.roll(self.symbols[self._first_arcs[:-1]], lag) * in_bounds
            context = (context * N_SYMBOLS + symbol) * (symbol != BOUNDARY)
        starts = np.flatnonzero(is_converged)
        lengths = np.diff(starts, append=len(position))
        is_last = np.append(position, 0)[starts + lengths] == 0
        return np.array([starts, lengths, 4 * context[starts], is_last])[
            :, is_ambiguous[starts]
        ]

    def _follow_in_step(
        self,
        ngram_costs: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        state: np.ndarray,
        is_last: np.ndarray,
        best_arcs: np.ndarray,
    ) -> None:
        fragment = active = np.arange(len(starts))
        cost, backpointers = np.zeros(len(starts)), []
        while len(active):
            position = starts[fragment[active]] + len(backpointers)
            n_arcs = self.n_arcs[position]
            arc = concat_ranges(self._first_arcs[position], n_arcs)
            parent = np.repeat(active, n_arcs)
            position = np.repeat(position, n_arcs)
            fragment = fragment[parent]
            state = state[parent]
            symbol = self.symbols[arc]

            is_deleted = symbol == NOTHING
            ngram = np.where(is_deleted, BOUNDARY, (state >> 2) * N_SYMBOLS + symbol)
            cost = cost[parent] + self.costs[arc, state >> 1 & 1] + ngram_costs[ngram]
            context = np.where(
                is_deleted, state >> 2, ngram % N_CONTEXTS * (symbol != BOUNDARY)
            )
            is_done = lengths[fragment] == len(backpointers) + 1
            cost += ngram_costs[context * N_SYMBOLS * (is_done & is_last[fragment])]
            state = (4 * context + 2 * (state & 1) + is_deleted) * ~is_done

            best = _argmin_by_key(fragment * 4 * N_CONTEXTS + state, cost)
            fragment = fragment[best]
            state = state[best]
            cost = cost[best]
            is_done = is_done[best]
            backpointers.append(
                (position[best], arc[best], parent[best], np.flatnonzero(is_done))
            )
            active = np.flatnonzero(~is_done)

        for position, arc, parent, finished in reversed(backpointers):
            on_path = np.append(active, finished)
            best_arcs[position[on_path]], active = arc[on_path], parent[on_path]

    def _follow(
        self,
        ngram_costs: np.ndarray,
        start: int,
        length: int,
        initial_state: int,
        is_last: bool,
    ) -> list[int]:
        model_costs, symbols, arc_costs = map(
            memoryview, (ngram_costs, self.symbols, self.costs)
        )
        paths = {initial_state: (0.0, None)}
        for arc_start, arc_end in pairwise(
            self._first_arcs[start : start + length + 1].tolist()
        ):
            next_paths = {}
            for state, (path_cost, backpointer) in paths.items():
                for arc in range(arc_start, arc_end):
                    context = state >> 2
                    cost = path_cost + arc_costs[arc, state >> 1 & 1]
                    if (symbol := symbols[arc]) != NOTHING:
                        ngram = context * N_SYMBOLS + symbol
                        context = ngram % N_CONTEXTS * (symbol != BOUNDARY)
                        cost += model_costs[ngram]
                    next_state = 4 * context + 2 * (state & 1) + (symbol == NOTHING)
                    if next_state not in next_paths or cost < next_paths[next_state][0]:
                        next_paths[next_state] = cost, (arc, backpointer)
            paths = next_paths

        final_state = min(
            paths,
            key=lambda s: paths[s][0] + model_costs[(s >> 2) * N_SYMBOLS * is_last],
        )
        reversed_arcs = []
        backpointer = paths[final_state][1]
        while backpointer:
            arc, backpointer = backpointer
            reversed_arcs.append(arc)
        return reversed_arcs[::-1]


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each distinct key, breaking ties by lowest index."""
    order = np.argsort(keys, kind="stable")
    starts, sizes = find_runs(keys[order])
    min_indices = order[
        costs[order] == np.repeat(np.minimum.reduceat(costs[order], starts), sizes)
    ]
    return min_indices[run_start_mask(keys[min_indices])]
