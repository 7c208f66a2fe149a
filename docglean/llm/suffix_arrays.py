"""Per-shard suffix and LCP arrays, with helpers to deduplicate windows within and across shards."""

import numpy as np

# Two ranks and a position must fit in one 64-bit sort key.
_BITS = 21
_INITIAL_PREFIX_BYTES = 5
MAX_SHARD_BYTES = 2**_BITS - _INITIAL_PREFIX_BYTES
_LANE_BYTES = 128


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text`` by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes are first grouped by their leading bytes. Each pass then sorts only the groups that are
    still tied, by the rank of the suffix ``depth`` bytes ahead, which doubles the sorted depth.
    """
    size = len(text)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes.")
    sa = np.empty(size, np.int64)
    # Sentinels past the end rank below all suffixes, descending so shorter suffixes sort first.
    rank = np.empty(size + _INITIAL_PREFIX_BYTES, np.int64)
    rank[size:] = np.arange(_INITIAL_PREFIX_BYTES)[::-1]
    slots = suffixes = np.arange(size)
    keys = (
        _uint64_windows(text, ">u8")[:size] >> 8 * (8 - _INITIAL_PREFIX_BYTES)
    ).view(np.int64)
    depth = _INITIAL_PREFIX_BYTES
    while len(slots):
        keys = keys << _BITS | suffixes
        keys.sort()
        suffixes = keys & (2**_BITS - 1)
        keys = keys >> _BITS
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        groups = np.maximum.accumulate(slots * is_boundary[:-1]) + _INITIAL_PREFIX_BYTES
        sa[slots], rank[suffixes] = suffixes, groups
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = groups[tied] << _BITS | rank[suffixes + depth]
        depth *= 2
    return sa


def lcp_array(text: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Build the longest common prefix (LCP) array for suffix array ``sa`` (Kasai et al., 2001).

    Each entry is the number of leading bytes a suffix shares with its predecessor in ``sa``. In
    text order, the LCP drops by at most one per position, so bytes known to match are skipped. The
    text is split into lanes that advance together in vectorized steps.
    """
    size = len(text)
    words = _uint64_windows(text, "<u8")
    predecessors = np.empty_like(sa)
    plcp = np.empty_like(sa)
    predecessors[sa] = np.concatenate(([size], sa))[:-1]
    pos = np.arange(0, size, _LANE_BYTES)
    lane_end = np.minimum(pos + _LANE_BYTES, size)
    match_len = np.zeros_like(pos)
    while len(pos):
        pred_pos = predecessors[pos]
        max_len = size - np.maximum(pos, pred_pos)
        diff_bits = words[pos + match_len] ^ words[pred_pos + match_len]
        equal_bytes = np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        plcp[pos] = match_len = np.minimum(match_len + equal_bytes, max_len)
        done = (equal_bytes < 8) | (match_len == max_len)
        pos = pos + done
        match_len = np.maximum(match_len - done, 0)
        if not (active := pos < lane_end).all():
            pos = pos[active]
            lane_end = lane_end[active]
            match_len = match_len[active]
    return plcp[sa]


def group_windows(
    text: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Sort the ``width``-byte windows at ``starts`` and group duplicates.

    Returns one representative per group, in sorted order, and a mapping from each window to its
    representative. Windows are identified by their index in ``starts``.
    """
    sa = suffix_array(text)
    groups = np.cumsum(lcp_array(text, sa) < width)
    offset_to_window = np.full(len(text), -1)
    offset_to_window[starts] = np.arange(len(starts))
    sorted_ids = offset_to_window[sa]
    sorted_ids, groups = sorted_ids[sorted_ids >= 0], groups[sorted_ids >= 0]
    is_first = np.diff(groups, prepend=-1) > 0
    distinct = sorted_ids[is_first]
    representatives = np.empty_like(sorted_ids)
    representatives[sorted_ids] = distinct[np.cumsum(is_first) - 1]
    return distinct, representatives


def merge_windows(
    text: np.ndarray,
    starts: np.ndarray,
    width: int,
    existing_ids: np.ndarray,
    new_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sorted lists of distinct windows, using binary search on ``existing_ids``.

    Returns the merged list and the representative in that list of each window in ``new_ids``.
    """
    windows = np.ndarray(len(text) - width + 1, f"S{width}", text, strides=1)
    targets = windows[starts[new_ids]]
    last_idx = len(existing_ids) - 1
    insert_pos = np.zeros_like(new_ids)
    for power in reversed(range(len(existing_ids).bit_length())):
        probes = insert_pos + 2**power - 1
        is_below = (probes <= last_idx) & (
            windows[starts[existing_ids[np.minimum(probes, last_idx)]]] < targets
        )
        insert_pos += 2**power * is_below
    candidates = existing_ids[np.minimum(insert_pos, last_idx)]
    is_new = windows[starts[candidates]] != targets
    return np.insert(existing_ids, insert_pos[is_new], new_ids[is_new]), np.where(
        is_new, new_ids, candidates
    )


def _uint64_windows(text: np.ndarray, dtype: str) -> np.ndarray:
    """Read the eight bytes at each offset as a uint64, zero-padding past the end of ``text``."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    return np.ndarray(len(text) + 1, dtype, padded, strides=1).astype(np.uint64)
