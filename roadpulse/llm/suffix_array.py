"""Suffix array construction with the DC3 algorithm (Kärkkäinen and Sanders, 2003)."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of ``symbols`` (positive integers) in lexicographic order.

    Suffixes at positions 1 and 2 modulo 3 form the difference-cover sample. They are ranked by
    their leading triples; if there are ties, the sequence of ranks is sorted recursively. Every
    other suffix is one or two symbols away from sample suffixes, so the sample ranks are enough to
    merge it in.
    """
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    radix = max(int(text.max()), size) + 2
    pairs = text[:-1] * radix + text[1:]
    if radix**3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # The mod-1 half may end with an empty suffix, a sentinel that separates it from the mod-2 half.
    num_mod0 = (size + 2) // 3
    sample = np.concatenate([np.arange(1, 3 * num_mod0, 3), np.arange(2, size, 3)])
    order = _sort_sample(pairs[sample] * radix + text[sample + 2])
    sample, is_mod1 = sample[order], order < num_mod0
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    mod0_keys = np.sort(text[0:size:3] * radix + rank[1 : size + 1 : 3])
    mod0 = sample[mod0_keys % radix - 1] - 1
    num_empty_suffixes = int(size % 3 == 1)
    mod1 = sample[is_mod1][num_empty_suffixes:]
    mod2 = sample[~is_mod1]
    num_smaller_mod1 = np.searchsorted(text[mod1] * radix + rank[mod1 + 1], mod0_keys)
    num_smaller_mod2 = np.searchsorted(
        pairs[mod2] * radix + rank[mod2 + 2], pairs[mod0] * radix + rank[mod0 + 2]
    )
    merged = np.full(size, -1)
    merged[np.arange(num_mod0) + num_smaller_mod1 + num_smaller_mod2] = mod0
    merged[merged < 0] = sample[num_empty_suffixes:]
    return merged


def _sort_sample(triples: np.ndarray) -> np.ndarray:
    order = np.argsort(triples)
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) > 0)
    return order if ranks[order[-1]] == len(ranks) else suffix_array(ranks)
