"""Front coding and k-way merging of sorted byte-string runs, using a longest common prefix (LCP) loser tree.

Strings are stored as the rows of a zero-padded byte matrix, with their lengths in a separate array.
"""

import numpy as np

from affinity.llm.spans import sizes_to_offsets


def argsort_by_keys(*keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort rows by `keys`, each a byte matrix or an array of integers in [0, 2**32)."""
    composite_keys = np.hstack(
        [
            key if key.ndim == 2 else key.astype(">u4")[:, None].view(np.uint8)
            for key in keys
        ]
    )
    return np.argsort(
        composite_keys.view(f"S{composite_keys.shape[1]}").ravel(), kind="stable"
    )


def common_prefix_lengths(strings: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the number of leading bytes each string shares with the previous string."""
    is_mismatch = np.ones((len(strings), strings.shape[1] + 1), bool)
    is_mismatch[1:, :-1] = strings[1:] != strings[:-1]
    return np.minimum(is_mismatch.argmax(axis=1), np.minimum(sizes, np.roll(sizes, 1)))


def _suffix_mask(
    prefix_lengths: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    columns = np.arange(width, dtype=sizes.dtype)
    return (columns >= prefix_lengths[:, None]) & (columns < sizes[:, None])


def front_encode(
    strings: np.ndarray, sizes: np.ndarray, run_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's LCP length with the previous string in its run, and the concatenated remaining suffixes."""
    prefix_lengths = common_prefix_lengths(strings, sizes).astype(sizes.dtype)
    prefix_lengths[run_starts] = 0
    return (
        prefix_lengths,
        strings[_suffix_mask(prefix_lengths, sizes, strings.shape[1])],
    )


def front_decode(
    prefix_lengths: np.ndarray, sizes: np.ndarray, suffixes: np.ndarray, width: int
) -> np.ndarray:
    """Reconstruct the strings encoded by :func:`front_encode`."""
    strings = np.zeros((len(sizes), width), np.uint8)
    strings[_suffix_mask(prefix_lengths, sizes, width)] = suffixes
    rows = np.arange(len(sizes))
    for column in range(prefix_lengths.max(initial=0)):
        strings[:, column] = strings[
            np.maximum.accumulate(rows * (prefix_lengths <= column)), column
        ]
    return strings


def merge_runs(
    prefix_lengths: np.ndarray,
    sizes: np.ndarray,
    suffixes: np.ndarray,
    run_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded sorted runs of non-empty strings; return the merged order and its LCP array.

    Each tree node stores the loser of its comparison and the loser's LCP length with the winner. On the path from
    the last output to the root, all LCPs are relative to that output, as is the front-coded prefix length of the next
    string in its run. The longer LCP therefore wins without a byte comparison. Bytes are compared only on a tie,
    starting after the common prefix.
    """
    n_runs = len(run_offsets) - 1
    suffix_offsets = sizes_to_offsets(sizes - prefix_lengths).tolist()
    suffix_bytes = suffixes.tobytes()
    prefix_lengths = prefix_lengths.tolist()
    # Every run starts with an empty-string sentinel, so any initial tournament tree is valid.
    heads = [b""] * n_runs
    cursors = (run_offsets[:-1] - 1).tolist()
    ends = run_offsets[1:].tolist()
    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    loser_lcps = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = winners[2 * node], winners[2 * node + 1]

    order, merged_lcps = [], []
    run, lcp, exhausted = winners[1], 0, -1
    for _ in range(n_runs + len(prefix_lengths)):
        order.append(cursors[run])
        merged_lcps.append(lcp)
        index = cursors[run] = cursors[run] + 1
        if index < ends[run]:
            lcp = prefix_lengths[index]
            heads[run] = (
                heads[run][:lcp]
                + suffix_bytes[suffix_offsets[index] : suffix_offsets[index + 1]]
            )
        else:
            lcp = exhausted
        node = (n_runs + run) >> 1
        while node:
            if loser_lcps[node] > lcp:
                run, lcp, losers[node], loser_lcps[node] = (
                    losers[node],
                    loser_lcps[node],
                    run,
                    lcp,
                )
            elif loser_lcps[node] == lcp != exhausted:
                winner_suffix = heads[run][lcp:]
                loser_suffix = heads[losers[node]][lcp:]
                if loser_suffix < winner_suffix:
                    run, losers[node], winner_suffix, loser_suffix = (
                        losers[node],
                        run,
                        loser_suffix,
                        winner_suffix,
                    )
                if loser_suffix.startswith(winner_suffix):
                    loser_lcps[node] += len(winner_suffix)
                else:
                    n_matched = 0
                    while winner_suffix[n_matched] == loser_suffix[n_matched]:
                        n_matched += 1
                    loser_lcps[node] += n_matched
            node >>= 1
    return np.array(order[n_runs:], np.int64), np.array(merged_lcps[n_runs:], np.int64)
