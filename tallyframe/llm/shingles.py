"""Hashes of words and shingles, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import xxhash


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _factors(n: int, seed: int) -> np.ndarray:
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


AT_ONCE = 1 << 19  # characters of text that are hashed together
_INNER = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG = 64  # bytes; longer words are hashed one by one


def word_hashes(raw: bytes, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, ends) of the words of UTF-8 text, parted by ASCII white space; A-Z count as a-z if ``lower``."""
    raw = (raw.lower() if lower else raw) + bytes(8)
    inner = np.zeros(len(raw) - 6, bool)
    inner[1:-1] = _INNER[np.frombuffer(raw, np.uint8)[:-8]]
    edges = np.flatnonzero(inner[1:] != inner[:-1])
    starts, ends = edges[::2], edges[1::2]
    sizes = ends - starts
    eights = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))  # the eight bytes from each place on
    hashes = mixed((eights[starts] & _MASKS[np.minimum(sizes, 8)]) + sizes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    more = np.flatnonzero(sizes > 8)
    for done in range(8, _LONG, 8):
        if not len(more):
            break
        hashes[more] = mixed(hashes[more] * np.uint64(3) + (eights[starts[more] + done] & _MASKS[np.minimum(sizes[more] - done, 8)]))
        more = more[sizes[more] > done + 8]
    for i in more:
        hashes[i] = xxhash.xxh64_intdigest(raw[starts[i] : ends[i]])
    return hashes, starts, ends


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, texts, starts, ends) of the words of all texts; each word has the number of its text and its place there in bytes."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    words, starts, ends = word_hashes(b"\n".join(raw))
    after = np.cumsum([len(r) + 1 for r in raw])
    owner = np.searchsorted(after, starts, "right")
    begin = np.concatenate([[0], after[:-1]]).astype(np.int64)[owner] if len(owner) else owner
    return words, owner, starts - begin, ends - begin


def shingle_sets(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of all runs of ``width`` words of each text, and how many each text has.

    The texts' hashes follow each other, sorted within each text. Of fewer words, the whole run is the only one.
    """
    words, owner, _, _ = words_of(texts)
    if not len(words):
        return words, np.zeros(len(texts), np.int64)
    number = np.bincount(owner, minlength=len(texts))
    size = np.minimum(number, width)[owner]
    left = np.cumsum(number)[owner] - np.arange(len(words))  # words from here to the end of the text
    at = np.flatnonzero(left >= size)
    owner, size = owner[at], size[at]
    runs = size.astype(np.uint64)
    for i, f in enumerate(_factors(width, 2)):
        runs += np.where(i < size, words[np.minimum(at + i, len(words) - 1)] * f, np.uint64(0))
    runs = mixed(runs)
    order = np.argsort(runs)
    order = order[np.argsort(owner[order], kind="stable")]
    runs, owner = runs[order], owner[order]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    return runs[fresh], np.bincount(owner[fresh], minlength=len(texts))


def set_ids(items: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit id for each set of hashes, given one after another; 0 for empty sets."""
    ids = np.zeros(len(sizes), np.int64)
    full = np.flatnonzero(sizes)
    if len(full):
        totals = np.add.reduceat(mixed(items + np.uint64(0x1F)), (np.cumsum(sizes) - sizes)[full])
        ids[full] = mixed(totals + sizes[full].astype(np.uint64)).view(np.int64)
    return ids
