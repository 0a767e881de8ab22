"""Inverted index with block-max WAND search (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from roadpulse.llm import texts as tx

BLOCK_POSTINGS = 16


class InvertedIndex:
    """Posting lists with per-list and per-block maximum impact scores.

    Postings are encoded as ``list_id * span + doc_id``, so one binary search can advance any cursor.
    Each list ends with a sentinel greater than all document ids, where exhausted cursors stop.

    Args:
        terms, doc_ids, impacts: the postings, as parallel arrays. Document ids are zero-based;
            impacts are integers.
    """

    def __init__(
        self,
        terms: np.ndarray,
        doc_ids: np.ndarray,
        impacts: np.ndarray,
        block_size: int = BLOCK_POSTINGS,
    ) -> None:
        self.terms, list_ids, sizes = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        self.beyond = int(doc_ids.max(initial=0)) + 1
        self.span = self.beyond + 1
        sentinels = np.arange(len(self.terms)) * self.span + self.beyond
        postings = np.append(list_ids * self.span + doc_ids, sentinels)
        order = np.argsort(postings)
        self.postings = postings[order]
        self.impacts = np.append(impacts, 0 * sentinels)[order]
        self.list_starts = tx.bounds_from_sizes(sizes + 1)[:-1]
        self.list_max = np.maximum.reduceat(self.impacts, self.list_starts)
        block_starts = np.flatnonzero(
            tx.concat_ranges(0 * sizes, sizes + 1) % block_size == 0
        )
        self.block_max = np.maximum.reduceat(self.impacts, block_starts)
        self.block_last = np.maximum.reduceat(self.postings, block_starts)

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return the posting list id of each term, or -1 if the term is not indexed."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        indices = np.searchsorted(self.terms[:-1], terms)
        return np.where(self.terms[indices] == terms, indices, -1)

    def search(
        self, query_ids: np.ndarray, list_ids: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return every (query, document, score) with a score of at least ``threshold``.

        The threshold must be positive. A score is the sum of the document's impacts over the
        query's distinct posting lists. All queries advance in lockstep, with one cursor per list.
        """
        results = [np.zeros((0, 3), np.int64)]
        distinct_pairs, _ = tx.tally(query_ids * len(self.terms) + list_ids)
        query, term = np.divmod(distinct_pairs, len(self.terms) or 1)
        cursor = self.list_starts[term]
        while len(cursor):
            term, doc = np.divmod(self.postings[cursor], self.span)
            order = np.argsort(query * self.span + doc)
            query, term, doc, cursor = (
                values[order] for values in (query, term, doc, cursor)
            )
            query_starts = tx.run_starts(query)
            query_idx = tx.run_ids_from_bounds(np.append(query_starts, len(query)))

            # The pivot is the first document where the cumulative list maxima reach the threshold.
            cumulative_bounds = tx.bounds_from_sizes(self.list_max[term])
            meets_threshold = (
                cumulative_bounds[1:] - cumulative_bounds[query_starts][query_idx]
                >= threshold
            )
            pivot = np.minimum.reduceat(
                np.where(meets_threshold, doc, self.beyond), query_starts
            )
            up_to_pivot = doc <= pivot[query_idx]
            pivot_key = term * self.span + pivot[query_idx]

            # Score the pivot only if its block-max upper bound also reaches the threshold.
            block = np.searchsorted(self.block_last, pivot_key)
            is_candidate = (
                np.add.reduceat(self.block_max[block] * up_to_pivot, query_starts)
                >= threshold
            )
            scoring_idx = np.flatnonzero(up_to_pivot & is_candidate[query_idx])
            posting_idx = np.searchsorted(self.postings, pivot_key[scoring_idx])
            impacts = self.impacts[posting_idx] * (
                self.postings[posting_idx] == pivot_key[scoring_idx]
            )
            scores = np.bincount(
                query_idx[scoring_idx], impacts, len(query_starts)
            ).astype(np.int64)
            results.append(
                np.column_stack([query[query_starts], pivot, scores])[
                    scores >= threshold
                ]
            )

            # Otherwise skip ahead: nothing can match until a current block ends or another list starts.
            skip_to = np.where(up_to_pivot, self.block_last[block] % self.span + 1, doc)
            target = np.where(
                is_candidate, pivot + 1, np.minimum.reduceat(skip_to, query_starts)
            )[query_idx]
            cursor[up_to_pivot] = np.searchsorted(
                self.postings, (term * self.span + target)[up_to_pivot]
            )
            is_active = (target < self.beyond) & (doc < self.beyond)
            query, cursor = query[is_active], cursor[is_active]
        return np.concatenate(results)
