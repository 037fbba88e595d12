"""A BM25 index with batched query evaluation using block-max WAND (Ding and Suel, 2011).

A query is a set of terms. Its score against a unit (an indexed document) is normalized by the
unit's self-score, so one threshold works for any length. All units that reach it are returned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from ledgerloom.llm.batches import (
    expand_ranges,
    sizes_to_offsets,
    offsets_to_run_ids,
    run_offsets,
)

K1, B = 1.2, 0.75
BLOCK_UNITS = 8

# A unit's lowest-scoring terms, totalling at most this fraction of the threshold, get no postings.
# They are assumed to match until final scoring, which avoids scanning long stop-word posting lists.
_ASSUMED_FRACTION = 0.35
_MOST_CURSORS = 2**19
_ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Bm25Index:
    """An inverted index split into blocks of adjacent units, plus a forward index of unit terms.

    Impacts are scaled so that a unit can reach the threshold only if its matched impacts sum to at
    least 1.
    """

    threshold: float
    terms: np.ndarray
    unit_offsets: np.ndarray
    unit_terms: np.ndarray
    unit_shares: np.ndarray
    postings: np.ndarray
    impacts: np.ndarray
    term_blocks: np.ndarray
    block_offsets: np.ndarray
    block_max: np.ndarray

    @classmethod
    def build(
        cls, hashes: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> "Bm25Index":
        """Build an index from term hashes split into units by ``offsets``. No unit may be empty."""
        terms, term = np.unique(hashes, return_inverse=True)
        lengths = np.diff(offsets)
        n_units = len(offsets) - 1
        pairs, term_freq = np.unique(
            offsets_to_run_ids(offsets) * len(terms) + term, return_counts=True
        )
        unit, term = np.divmod(pairs, len(terms))
        doc_freq = np.bincount(term)
        idf = np.log(1 + (n_units - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (1 - B + B * lengths / lengths.mean())
        score = idf[term] * term_freq * (K1 + 1) / (term_freq + length_norm[unit])
        share = score / np.bincount(unit, score)[unit]

        share_order = np.lexsort((share, unit))
        term = term[share_order]
        share = share[share_order]
        is_pruned = np.cumsum(share) - unit <= _ASSUMED_FRACTION * threshold
        required_score = threshold - np.bincount(unit, share * is_pruned)
        postings = (term * n_units + unit)[~is_pruned]
        impacts = (share / required_score[unit])[~is_pruned]
        order = np.argsort(postings)
        postings = postings[order]
        impacts = impacts[order]
        block_offsets = run_offsets(
            postings // n_units, postings % n_units // BLOCK_UNITS
        )
        return cls(
            threshold,
            terms,
            run_offsets(unit),
            term,
            share,
            postings,
            impacts,
            (postings[block_offsets[:-1]] // n_units).searchsorted(
                np.arange(len(terms) + 1)
            ),
            block_offsets,
            np.maximum.reduceat(impacts, block_offsets[:-1]),
        )

    @property
    def n_units(self) -> int:
        return len(self.unit_offsets) - 1

    def search(
        self, query: np.ndarray, term: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query, unit, score)`` at or above the threshold. ``term`` indexes ``terms``."""
        query_terms = np.sort(query << 32 | term)
        query_terms = query_terms[run_offsets(query_terms)[:-1]]
        query_offsets = run_offsets(query_terms >> 32)
        cursor_offsets = sizes_to_offsets(
            np.diff(self.term_blocks)[query_terms & 0xFFFFFFFF]
        )[query_offsets[:-1]]
        for start, end in pairwise(
            query_offsets[run_offsets(cursor_offsets // _MOST_CURSORS)]
        ):
            for candidate_query, unit in self._wand(
                *self._live_blocks(query_terms[start:end])
            ):
                yield from self._score(query_terms[start:end], candidate_query, unit)

    def _live_blocks(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's posting blocks in unit ranges whose block maxima sum to at least 1.

        ``asked`` holds query and term IDs packed as ``query << 32 | term``.
        """
        term = asked & 0xFFFFFFFF
        pair_idx, block = expand_ranges(
            self.term_blocks[term], self.term_blocks[term + 1]
        )
        query = asked[pair_idx] >> 32
        unit_range = (
            self.postings[self.block_offsets[block]] % self.n_units // BLOCK_UNITS
        )
        _, group = np.unique(query << 32 | unit_range, return_inverse=True)
        is_live = (
            np.bincount(group, self.block_max[block]) >= 1 - _ROUNDING_TOLERANCE
        )[group]
        return query[is_live], block[is_live]

    def _wand(
        self, query: np.ndarray, block: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidates by WAND pivoting, vectorized across all (query, unit range) groups."""
        cursor = self.block_offsets[block]
        while len(cursor):
            order = np.argsort(query << 32 | self.postings[cursor] % self.n_units)
            query = query[order]
            block = block[order]
            cursor = cursor[order]
            term, unit = np.divmod(self.postings[cursor], self.n_units)
            group_offsets = run_offsets(query, unit // BLOCK_UNITS)
            group = offsets_to_run_ids(group_offsets)
            starts = group_offsets[:-1]

            # The pivot is the first unit at which the cumulative upper bound reaches 1.
            upper_bound = np.cumsum(self.block_max[block])
            upper_bound -= np.append(0, upper_bound)[starts][group]
            eligible_units = np.where(
                upper_bound >= 1 - _ROUNDING_TOLERANCE, unit, self.n_units
            )
            pivot = np.minimum.reduceat(eligible_units, starts)

            target = term * self.n_units + pivot[group]
            end = self.block_offsets[block + 1]
            cursor = np.maximum(cursor, self.postings.searchsorted(target))
            on_pivot = (cursor < end) & (
                self.postings.take(cursor, mode="clip") == target
            )
            matched_impact = np.bincount(
                group, self.impacts.take(cursor, mode="clip") * on_pivot
            )
            is_candidate = matched_impact >= 1 - _ROUNDING_TOLERANCE
            yield query[starts[is_candidate]], pivot[is_candidate]

            cursor += on_pivot
            query = query[cursor < end]
            block = block[cursor < end]
            cursor = cursor[cursor < end]

    def _score(
        self, asked: np.ndarray, query: np.ndarray, unit: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        candidate, entry = expand_ranges(
            self.unit_offsets[unit], self.unit_offsets[unit + 1]
        )
        lookup_keys = query[candidate] << 32 | self.unit_terms[entry]
        in_query = (
            asked.take(asked.searchsorted(lookup_keys), mode="clip") == lookup_keys
        )
        score = np.bincount(candidate, self.unit_shares[entry] * in_query, len(unit))
        is_hit = score >= self.threshold - _ROUNDING_TOLERANCE**2
        return zip(
            query[is_hit].tolist(), unit[is_hit].tolist(), score[is_hit].tolist()
        )
