"""The N likeliest segmentations of many words at once, with the piece lattices of a block as numpy arrays.

The method is that of a single word: a forward Viterbi pass gives the best score of every
prefix, and a backward A* search takes these scores as exact costs to go.  Here every step of
either is taken by all words of a block together.  A bit per character position marks where a
segmentation has its borders, so words are limited to ``LONGEST`` characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np

LONGEST = 63
WORDS_PER_BLOCK = 2048
CODE_BITS = 21
# Fills up short words; no text holds it, as it is above the last character.
PADDING = (1 << CODE_BITS) - 1


@dataclass
class PieceTrie:
    """Every beginning of a piece as a node; ``slots`` is a hash table of (node, next character) to child node."""

    slot_keys: np.ndarray
    slot_nodes: np.ndarray
    scores: np.ndarray
    ids: np.ndarray
    depth: int

    @classmethod
    def of(cls, edges: dict[str, tuple[float, list[int]] | None]) -> PieceTrie:
        nodes = {"": 0} | {edge: number for number, edge in enumerate(edges, 1)}
        scores, ids = np.full(len(nodes), -np.inf), np.zeros(len(nodes), np.int32)
        for edge, piece in edges.items():
            if piece:
                scores[nodes[edge]], ids[nodes[edge]] = piece[0], piece[1][0]
        keys = np.array([nodes[edge[:-1]] << CODE_BITS | ord(edge[-1]) for edge in edges], np.int64)
        size = 1 << (8 * len(keys)).bit_length()
        trie = cls(np.full(size, -1, np.int64), np.zeros(size, np.int32), scores, ids, max(map(len, edges)))
        waiting, slots = np.arange(len(keys)), trie._slots(keys)
        while len(waiting):
            free = waiting[trie.slot_keys[slots[waiting]] < 0]
            trie.slot_keys[slots[free]] = keys[free]
            placed = trie.slot_keys[slots[waiting]] == keys[waiting]
            trie.slot_nodes[slots[waiting[placed]]] = waiting[placed] + 1
            waiting = waiting[~placed]
            slots[waiting] = (slots[waiting] + 1) % size
        return trie

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(65 - len(self.slot_keys).bit_length())).astype(np.int64)

    def children(self, nodes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """The node that each character leads to; 0 where no piece goes on like that."""
        keys = nodes.astype(np.int64) << CODE_BITS | characters
        slots = self._slots(keys)
        held = self.slot_keys[slots]
        found = np.where(held == keys, self.slot_nodes[slots], 0)
        searching = np.flatnonzero((held != keys) & (held >= 0))
        while len(searching):
            slots[searching] = (slots[searching] + 1) % len(self.slot_keys)
            held = self.slot_keys[slots[searching]]
            hit = held == keys[searching]
            found[searching[hit]] = self.slot_nodes[slots[searching[hit]]]
            searching = searching[~hit & (held >= 0)]
        return found


@dataclass
class Lattices:
    """The pieces of every word: scores and lengths in any order by end position, ids by end position and length less one."""

    scores: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray

    def of_words(self, chosen: np.ndarray) -> Lattices:
        return Lattices(self.scores[chosen], self.lengths[chosen], self.ids[chosen])


def _lattices(trie: PieceTrie, words: list[str], sizes: np.ndarray) -> Lattices:
    width = int(sizes.max())
    characters = np.full((len(words), width), PADDING, np.int64)
    characters[np.arange(width) < sizes[:, None]] = np.frombuffer(
        "".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    characters, places = characters.ravel(), len(words) * (width + 1)
    reach = min(trie.depth, width)
    scores, lengths = np.full((places, reach), -np.inf), np.zeros((places, reach), np.int64)
    ids, used = np.zeros((places, reach), np.int32), np.zeros(places, np.int64)
    rows, starts = np.divmod(np.flatnonzero(characters != PADDING), width)
    nodes = np.zeros(len(rows), np.int32)
    for length in range(1, reach + 1):
        nodes = trie.children(nodes, characters[rows * width + starts + length - 1])
        found = trie.scores[nodes]
        pieces = np.flatnonzero(found > -np.inf)
        ends = rows[pieces] * (width + 1) + starts[pieces] + length
        column = used[ends]
        scores[ends, column], lengths[ends, column], ids[ends, length - 1] = found[pieces], length, trie.ids[nodes[pieces]]
        used[ends] += 1
        going = np.flatnonzero((nodes > 0) & (starts + length < width))
        rows, starts, nodes = rows[going], starts[going], nodes[going]
    most, shape = max(1, int(used.max())), (len(words), width + 1, -1)
    return Lattices(scores[:, :most].reshape(shape), lengths[:, :most].reshape(shape), ids.reshape(shape))


def _prefix_scores(lattices: Lattices) -> np.ndarray:
    """The forward pass: the best score of every prefix of every word."""
    scores, lengths = lattices.scores, lattices.lengths
    best, rows = np.full(scores.shape[:2], -np.inf), np.arange(len(scores))[:, None]
    best[:, 0] = 0
    for end in range(1, best.shape[1]):
        best[:, end] = (scores[:, end] + best[rows, end - lengths[:, end]]).max(axis=1)
    return best


def _search(lattices: Lattices, best: np.ndarray, sizes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The backward search: (score, border bits) of the ``count`` likeliest segmentations, best first.

    Every entry can be completed at exactly its bound, so each word needs no more than its best ``count``.
    """
    shape = len(sizes), count
    bound, behind, place, borders = np.full(shape, -np.inf), np.zeros(shape), np.zeros(shape, np.int64), np.zeros(shape, np.uint64)
    bound[:, 0], place[:, 0] = best[np.arange(len(sizes)), sizes], sizes
    borders[:, 0] = np.uint64(1) << sizes.astype(np.uint64)
    rows = np.arange(len(sizes))
    while True:
        unfinished = (place[rows] > 0) & (bound[rows] > -np.inf)
        going = unfinished.any(axis=1)
        rows, taken = rows[going], unfinished[going].argmax(axis=1)
        if not len(rows):
            return bound, borders
        end = place[rows, taken]
        starts = end[:, None] - lattices.lengths[rows, end]
        so_far = behind[rows, taken][:, None] + lattices.scores[rows, end]
        bound_now = np.concatenate([bound[rows], so_far + best[rows[:, None], starts]], axis=1)
        behind_now = np.concatenate([behind[rows], so_far], axis=1)
        place_now = np.concatenate([place[rows], starts], axis=1)
        borders_now = np.concatenate(
            [borders[rows], borders[rows, taken][:, None] | np.uint64(1) << starts.astype(np.uint64)], axis=1)
        each = np.arange(len(rows))
        bound_now[each, taken] = -np.inf
        for rank in range(count):
            chosen = bound_now.argmax(axis=1)
            bound[rows, rank], behind[rows, rank] = bound_now[each, chosen], behind_now[each, chosen]
            place[rows, rank], borders[rows, rank] = place_now[each, chosen], borders_now[each, chosen]
            bound_now[each, chosen] = -np.inf


def _trace(lattices: Lattices, best: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The likeliest segmentation alone: its score, what the next likeliest loses, and the length of its piece by end position.

    The next likeliest leaves the best one at some border, by the second best piece that ends there.
    """
    pieces = np.zeros(best.shape, np.int64)
    total, loss, behind = np.zeros(len(sizes)), np.full(len(sizes), np.inf), np.zeros(len(sizes))
    rows, end, width = np.arange(len(sizes)), sizes, best.shape[1]
    each_score, each_length = (part.reshape(-1, part.shape[2]) for part in (lattices.scores, lattices.lengths))
    while len(rows):
        at = rows * width + end
        lengths, so_far = each_length[at], behind[:, None] + each_score[at]
        bounds, each = so_far + best.ravel()[at[:, None] - lengths], np.arange(len(rows))
        chosen = bounds.argmax(axis=1)
        bound, length = bounds[each, chosen], lengths[each, chosen]
        bounds[each, chosen] = -np.inf
        total[rows], loss[rows] = bound, np.minimum(loss[rows], bound - bounds.max(axis=1))
        pieces.ravel()[at] = length
        going = np.flatnonzero(end > length)
        rows, end, behind = rows[going], (end - length)[going], so_far[each, chosen][going]
    return total, loss, pieces


def _complete_blocks(trie: PieceTrie, words: Iterable[str]) -> Iterator[tuple[list[str], np.ndarray, Lattices]]:
    """Words of similar length with their sizes and lattices, without those that have a character that is no piece."""
    words = sorted(words, key=len)
    for first in range(0, len(words), WORDS_PER_BLOCK):
        block = words[first:first + WORDS_PER_BLOCK]
        sizes = np.fromiter(map(len, block), np.int64, len(block))
        lattices = _lattices(trie, block, sizes)
        single = lattices.lengths[:, 1:, 0] == 1
        complete = (single | (np.arange(1, single.shape[1] + 1) > sizes[:, None])).all(axis=1)
        if not complete.all():
            block, sizes, lattices = list(compress(block, complete)), sizes[complete], lattices.of_words(complete)
        yield block, sizes, lattices


def likeliest_of_words(trie: PieceTrie, words: Iterable[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of words with the score of each one's likeliest segmentation, what its next likeliest loses, its number of pieces,
    and the ids of all these pieces in a row.

    A word with one segmentation loses infinity.  Words are limited as in ``segment_words``.
    """
    for block, sizes, lattices in _complete_blocks(trie, words):
        total, loss, pieces = _trace(lattices, _prefix_scores(lattices), sizes)
        found, ends = np.nonzero(pieces)
        yield block, total, loss, np.bincount(found, minlength=len(block)), lattices.ids[found, ends, pieces[found, ends] - 1]


def segment_words(trie: PieceTrie, words: list[str], count: int) -> Iterator[tuple[str, tuple]]:
    """Each word with a tuple: best score, its packed 32-bit ids, loss of the next segmentation, its ids, ... for all ``count``.

    A segmentation that a word does not have loses infinity.  Words must have 1 to LONGEST characters;
    one with a character that is no piece is left out.  Flat tuples are cheap to keep in large numbers,
    as Python's garbage collector passes them over.
    """
    for block, sizes, lattices in _complete_blocks(trie, words):
        total, borders = _search(lattices, _prefix_scores(lattices), sizes, count)
        borders[total == -np.inf] = 0
        bits = np.unpackbits(borders.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        found, position = np.divmod(np.flatnonzero(bits), 64)
        same = found[1:] == found[:-1]
        found, ends, lengths = found[1:][same], position[1:][same], np.diff(position)[same]
        packed = lattices.ids[found // count, ends, lengths - 1].tobytes()
        until = [0, *(4 * np.cumsum(np.bincount(found, minlength=borders.size))).tolist()]
        pieces = [packed[a:b] for a, b in pairwise(until)]
        total[:, 1:] = total[:, :1] - total[:, 1:]
        columns = [column for rank in range(count) for column in (total[:, rank].tolist(), pieces[rank::count])]
        yield from zip(block, zip(*columns, strict=True), strict=True)
