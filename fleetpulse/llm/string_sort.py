"""Deep-shallow string sorting: multikey quicksort first, blind tries for long common prefixes."""

from __future__ import annotations

import numpy as np

# Bytes compared at once by the quicksort, and how many such letters it reads.
LETTER_BYTES = 8
SHALLOW_LETTERS = 3


def multikey_quicksort(letters: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of ``letters`` within each group (equal, adjacent numbers in ``groups``).

    All groups are split at once: each takes its middle row's letter as pivot
    and falls into less, equal and greater parts, of which only the equal part
    moves on to the next letter. Returns the order and, for each place in it,
    the number of its part; rows in one part agree in every letter.
    """
    n, width = letters.shape
    order, part = np.arange(n), np.unique(groups, return_inverse=True)[1]
    depth = np.zeros(n, np.int64)
    while n:
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        sizes = np.diff(np.r_[starts, n])
        open_ = np.repeat(sizes > 1, sizes) & (depth < width)
        if not open_.any():
            break
        letter = letters[order, np.minimum(depth, width - 1)]
        pivot = np.repeat(letter[starts + sizes // 2], sizes)
        side = np.where(open_, 1 + (letter > pivot).astype(np.int64) - (letter < pivot), 1)
        depth = depth + (open_ & (side == 1))
        key = part * 3 + side
        moved = np.argsort(key, kind="stable")
        order, depth, key = order[moved], depth[moved], key[moved]
        part = np.r_[0, np.cumsum(key[1:] != key[:-1])]
    return order, part


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by bisection."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def blind_trie_order(strings: list[bytes]) -> list[int]:
    """Order of equally long strings, by insertion into a blind trie.

    A node holds only the place at which its strings first differ. A string
    goes down by the letters at those places to any leaf; one comparison with
    that leaf shows where it really branches off. Leaves are lists of row
    numbers of equal strings, nodes are ``[place, {letter: below}]``.
    """
    top: list = [0]
    for row in range(1, len(strings)):
        string, at = strings[row], top
        while isinstance(at[-1], dict):
            at = at[1].get(string[at[0]]) or next(iter(at[1].values()))
        other = strings[at[0]]
        place = common_prefix(string, other)
        if place == len(string):
            at.append(row)
            continue
        above, at = None, top
        while isinstance(at[-1], dict) and at[0] < place:
            above, at = at, at[1][string[at[0]]]
        if isinstance(at[-1], dict) and at[0] == place:
            at[1][string[place]] = [row]
            continue
        node = [place, {other[place]: at, string[place]: [row]}]
        if above is None:
            top = node
        else:
            above[1][string[above[0]]] = node
    order, waiting = [], [top]
    while waiting:
        at = waiting.pop()
        if isinstance(at[-1], dict):
            waiting.extend(at[1][letter] for letter in sorted(at[1], reverse=True))
        else:
            order.extend(at)
    return order


def sort_strings(strings: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of equally long byte strings within their groups, and common prefixes of neighbours.

    ``strings`` is a matrix of bytes. The second result holds, for each place
    in the order, the length shared with the string before it, or -1 at the
    start of a group.
    """
    n, width = strings.shape
    shallow = np.zeros((n, SHALLOW_LETTERS * LETTER_BYTES), np.uint8)
    shallow[:, : min(width, shallow.shape[1])] = strings[:, : shallow.shape[1]]
    order, part = multikey_quicksort(shallow.view(f">u{LETTER_BYTES}").astype(np.uint64), groups)
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])[:n]
    sizes = np.diff(np.r_[starts, n])
    for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
        rows = order[start : start + size]
        order[start : start + size] = rows[blind_trie_order([row.tobytes() for row in strings[rows]])]
    differ = strings[order[1:]] != strings[order[:-1]]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return order, np.r_[-1, np.where(groups[order[1:]] == groups[order[:-1]], shared, -1)][:n]
