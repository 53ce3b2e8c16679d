"""Encoding texts into SentencePiece vocabularies by the likeliest segmentations, and decoding them.

A piece never reaches over the start of a word, so every word has its own lattice of
pieces.  A forward Viterbi pass finds the best score of every prefix.  These scores are
the exact cost still to go for a search that starts at the word's end, so a backward A*
search meets complete segmentations in the order of their scores and yields the N best
without exploring others.  Segmentations of whole texts combine those of their words: the N
best of a text differ from its best one only in the N - 1 words whose second best segmentation
loses least, so only these words are searched for more than their best.

Byte-pair vocabularies rank their pieces instead of giving probabilities; a Zipf
distribution over the ranks supplies them.  Characters without a piece are spelt in
byte pieces, so decoding returns every text exactly.
"""

from __future__ import annotations

import heapq
import math
import re
from array import array
from dataclasses import dataclass, field
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestat.llm.arrow_text import append_columns
from spokestat.llm.word_lattices import LONGEST, PieceTrie, likeliest_of_words, segment_words

# Pieces write a space as this character.  Where a text holds the character itself, the
# lattice holds a surrogate, which no text or piece has, and the character's bytes are spelt.
SPACE = "▁"
LITERAL_MARK = "\ud800"
# How much less likely than the rarest piece a byte is, as a log probability.
BYTE_PENALTY = 5.0
REMEMBERED_WORDS = 400_000
# Marks a string that no piece begins with.
NO_PIECE = ()
# Partial segmentations that a search holds before it keeps only those it can still need.
HELD_ENTRIES = 64
# Longer runs without blanks have their pieces looked up again when needed instead of kept.
KEPT_LATTICE = 256


def list_array(lengths: np.ndarray | list[int], values: pa.Array, missing: pa.BooleanArray | None = None) -> pa.ListArray:
    """Consecutive ``values`` as lists of the given lengths; null where ``missing``."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), values, mask=missing)


def id_lists(found: list[np.ndarray]) -> pa.ListArray:
    return list_array([len(ids) for ids in found], pa.array(np.concatenate([np.zeros(0, np.int32), *found])))


@dataclass
class KnownWords:
    """The likeliest segmentation of every word met: its score, what the next likeliest loses, and its pieces."""

    numbers: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0))
    losses: np.ndarray = field(default_factory=lambda: np.zeros(0))
    pieces: pa.ListArray = field(default_factory=lambda: pa.array([], pa.list_(pa.int32())))

    def add(self, words: list[str], scores: list[np.ndarray], losses: list[np.ndarray], pieces: list[pa.ListArray]) -> None:
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words)), strict=True))
        self.scores, self.losses = np.concatenate([self.scores, *scores]), np.concatenate([self.losses, *losses])
        self.pieces = pa.concat_arrays([self.pieces, *pieces])

    def only(self, words: set[str]) -> KnownWords:
        """Those of ``words`` that are known."""
        kept = [word for word in words if word in self.numbers]
        chosen, found = np.array([self.numbers[word] for word in kept], np.int64), KnownWords()
        found.add(kept, [self.scores[chosen]], [self.losses[chosen]], [self.pieces.take(pa.array(chosen))])
        return found


@dataclass
class PieceModel:
    """Piece scores (log probabilities), ids and texts of one vocabulary.

    ``edges`` has every piece and every beginning of one; a beginning that is no piece has None.
    ``words`` finds the parts of a text that no piece reaches over.
    """

    edges: dict[str, tuple[float, list[int]] | None]
    texts: pa.BinaryArray
    byte_ids: list[int]
    byte_score: float
    words: re.Pattern
    longest_piece: int
    trie: PieceTrie
    known: KnownWords = field(default_factory=KnownWords)

    def words_of(self, text: str) -> list[str]:
        """The words with the spaces before them marked; a literal mark is set apart, to be spelt in bytes."""
        return self.words.findall(text.replace(SPACE, LITERAL_MARK).replace(" ", SPACE))

    def _lattice(self, word: str) -> tuple[list[float], list[list[tuple[int, tuple[float, list[int]]]]] | None]:
        """The forward pass: the best score of every prefix, and (start, (score, ids)) of the pieces by their end."""
        look_up, size = self.edges.get, len(word)
        best, ending = [0.0] + [-math.inf] * size, [[] for _ in range(size + 1)] if size <= KEPT_LATTICE else None
        for start in range(size):
            here, end = best[start], start + 1
            piece = look_up(word[start:end]) or self._spelt(word[start])
            while piece is not NO_PIECE:
                if piece:
                    if ending:
                        ending[end].append((start, piece))
                    total = here + piece[0]
                    if total > best[end]:
                        best[end] = total
                end += 1
                if end > size:
                    break
                piece = look_up(word[start:end], NO_PIECE)
        return best, ending

    def _pieces_ending(self, word: str, end: int) -> list[tuple[int, tuple[float, list[int]]]]:
        """(start, (score, ids)) of the pieces that end at one position."""
        found = [(start, self.edges.get(word[start:end])) for start in range(max(0, end - self.longest_piece), end)]
        return [(start, piece or self._spelt(word[start])) for start, piece in found if piece or start == end - 1]

    def _spelt(self, character: str) -> tuple[float, list[int]]:
        ids = [self.byte_ids[b] for b in (SPACE if character == LITERAL_MARK else character).encode()]
        return self.byte_score * len(ids), ids

    def segmentations(self, word: str, count: int) -> list[tuple[float, list[int]]]:
        """Up to ``count`` (score, ids) of a word of ``words_of``, best first.

        The backward search follows only the positions that a segmentation in demand passes.
        Every entry of its heap can be completed at exactly its bound, so no more than the
        best ``count`` entries are ever needed, however long the word is.
        """
        best, ending = self._lattice(word)
        # (negated score of the best completion, order of entry, position, score so far, pieces after the position)
        heap, entered, found = [(-best[-1], 0, len(word), 0.0, None)], 0, []
        while heap and len(found) < count:
            _, _, position, behind, after = heapq.heappop(heap)
            if position == 0:
                ids: list[int] = []
                while after:
                    piece, after = after
                    ids += piece
                found.append((behind, ids))
                continue
            for start, (score, piece) in ending[position] if ending else self._pieces_ending(word, position):
                entered += 1
                heapq.heappush(heap, (-(best[start] + score + behind), entered, start, score + behind, (piece, after)))
            if len(heap) > HELD_ENTRIES:
                heap = heapq.nsmallest(count, heap)
        return found

    def _options(self, word: str, count: int) -> tuple:
        """The segmentations of one word, in the form of ``segment_words``."""
        (best, ids), *others = self.segmentations(word, count)
        others += [(-math.inf, [])] * (count - 1 - len(others))
        pairs = [(best, ids), *[(best - score, other) for score, other in others]]
        return tuple(part for value, numbers in pairs for part in (value, array("i", numbers).tobytes()))

    def _learn(self, words: set[str]) -> KnownWords:
        """What is known of words, with the likeliest segmentations of at least the given ones."""
        new = words.difference(self.known.numbers)
        if len(self.known.numbers) + len(new) > REMEMBERED_WORDS:
            self.known = self.known.only(words)
        names, scores, losses, pieces = [], [], [], []
        for block, best, loss, counts, ids in likeliest_of_words(self.trie, [word for word in new if len(word) <= LONGEST]):
            names += block
            scores.append(best)
            losses.append(loss)
            pieces.append(list_array(counts, pa.array(ids)))
        for word in new.difference(names):
            (best, ids), *others = self.segmentations(word, 2)
            names.append(word)
            scores.append(np.array([best]))
            losses.append(np.array([best - others[0][0] if others else math.inf]))
            pieces.append(pa.array([ids], pa.list_(pa.int32())))
        self.known.add(names, scores, losses, pieces)
        return self.known

    def encode_nbest(self, texts: list[str], count: int) -> list[list[tuple[float, np.ndarray]]]:
        """For each text its ``count`` likeliest segmentations as (score, ids), best first."""
        split = [self.words_of(text) for text in texts]
        words = list(chain.from_iterable(split))
        distinct = set(words)
        known = self._learn(distinct)
        number_of = {word: known.numbers[word] for word in distinct}
        numbers = np.fromiter(map(number_of.__getitem__, words), np.int64, len(words))
        scores, losses, pieces = known.scores[numbers], known.losses[numbers], known.pieces.take(pa.array(numbers))
        ids, starts = pieces.values.to_numpy(), pieces.offsets.to_numpy()
        borders = list(pairwise(np.cumsum([0, *map(len, split)]).tolist()))
        if count == 1:
            return [[(float(scores[first:end].sum()), ids[starts[first]:starts[end]])] for first, end in borders]
        # A combination with a change that count - 1 single changes beat is beaten by them and by the best one,
        # so only the count - 1 words with the cheapest changes can differ from the best.
        cheapest = [first + (np.argpartition(losses[first:end], count - 2)[:count - 1] if end - first >= count
                             else np.arange(end - first)) for first, end in borders]
        cheapest = [np.sort(places[losses[places] < math.inf]).tolist() for places in cheapest]
        options = self._all_options({words[at] for places in cheapest for at in places}, count)
        found = []
        for (first, end), places in zip(borders, cheapest, strict=True):
            kept = [ids[a:b] for a, b in zip(starts[[first, *(at + 1 for at in places)]], starts[[*places, end]], strict=True)]
            found.append(self._combined(float(scores[first:end].sum()), kept, [options[words[at]] for at in places], count))
        return found

    def _all_options(self, words: set[str], count: int) -> dict[str, tuple]:
        """The ``count`` likeliest segmentations of each word, in the form of ``segment_words``."""
        found = dict(segment_words(self.trie, [word for word in words if len(word) <= LONGEST], count))
        return found | {word: self._options(word, count) for word in words if word not in found}

    @staticmethod
    def _combined(best: float, kept: list[np.ndarray], words: list[tuple], count: int) -> list[tuple[float, np.ndarray]]:
        """The likeliest segmentations of a text from those of the words that may change, and the pieces kept around these."""
        changes = sorted((words[at][i], at, words[at][i + 1]) for at in range(len(words))
                         for i in range(2, 2 * count, 2) if words[at][i] < math.inf)[:count - 1]
        beams: list[tuple[float, dict[int, bytes]]] = [(0.0, {})]
        for loss, at, ids in changes:
            beams += [(lost + loss, chosen | {at: ids}) for lost, chosen in beams if at not in chosen]
            beams = heapq.nsmallest(count, beams, key=lambda beam: beam[0])
        found = []
        for lost, chosen in beams:
            parts = [kept[0]]
            for at, options in enumerate(words):
                parts += [np.frombuffer(chosen.get(at, options[1]), np.int32), kept[at + 1]]
            found.append((best - lost, np.concatenate(parts)))
        return found

    def decode(self, ids: list[int]) -> str:
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0].as_py()

    def decode_all(self, pieces: pa.ListArray) -> pa.StringArray:
        """The text of every list of ids; null for a null list."""
        parts = list_array(pieces.value_lengths().fill_null(0).to_numpy(), self.texts.take(pieces.flatten()), pieces.is_null())
        return pc.binary_join(parts, b"").cast(pa.string())


@cache
def load_pieces(content: bytes) -> PieceModel:
    """Read the content of a SentencePiece model file."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    size = processor.get_piece_size()
    ranks = math.log(sum(1 / (rank + 1) for rank in range(size)))
    edges, texts, byte_ids = {}, [], [0] * 256
    ranked = all(processor.get_score(i) == round(processor.get_score(i)) for i in range(size))
    for number in range(size):
        piece = processor.id_to_piece(number)
        if processor.is_byte(number):
            byte_ids[int(piece[3:5], 16)] = number
            texts.append(bytes([int(piece[3:5], 16)]))
        elif processor.is_control(number) or processor.is_unknown(number) or processor.is_unused(number):
            texts.append(b"")
        else:
            score = processor.get_score(number)
            edges[piece] = (-math.log(1 - score) - ranks if ranked else score), [number]
            texts.append(piece.replace(SPACE, " ").encode())
    byte_score = min(score for score, _ in edges.values()) - BYTE_PENALTY
    joined = {character for piece in edges if len(piece) > 1 for character in piece}
    for piece in list(edges):
        for end in range(1, len(piece)):
            edges.setdefault(piece[:end])
    return PieceModel(edges, pa.array(texts, pa.binary()), byte_ids, byte_score, word_pattern(joined), max(map(len, edges)),
                      PieceTrie.of(edges))


def word_pattern(joined: set[str]) -> re.Pattern:
    """Splits a marked text before words, and around ASCII characters that are in no longer piece (``joined``)."""
    alone = "".join(re.escape(chr(code)) for code in range(128) if chr(code) not in joined)
    return re.compile(rf"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else ""))


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``pieces``, the ids of the likeliest segmentation of ``text``; none for null or "".

    The model file is read once here and sent to the executors.
    """
    with open(model_file, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def compute(texts: list[bytes]) -> dict[str, list]:
        encoded = load_pieces(content.value).encode_nbest([text.decode() for text in texts], 1)
        return {"pieces": id_lists([ids for (_, ids), in encoded])}

    return append_columns(docs, "pieces array<int>", compute)


def encode_texts_nbest(docs: DataFrame, model_file: str, count: int) -> DataFrame:
    """``docs`` with ``segmentations``, the (score, pieces) of the ``count`` likeliest of ``text``, best first.

    A text that has fewer gives all it has; null and "" have one without pieces.
    """
    with open(model_file, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def compute(texts: list[bytes]) -> dict[str, list]:
        encoded = load_pieces(content.value).encode_nbest([text.decode() for text in texts], count)
        scores, pieces = zip(*chain.from_iterable(encoded), strict=True)
        each = pa.StructArray.from_arrays([pa.array(scores, pa.float64()), id_lists(pieces)], ["score", "pieces"])
        return {"segmentations": list_array(list(map(len, encoded)), each)}

    return append_columns(docs, "segmentations array<struct<score: double, pieces: array<int>>>", compute)


def decode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``text`` put together from its ``pieces``; null pieces give a null text."""
    with open(model_file, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("string")
    def decode(pieces: pa.Array) -> pa.Array:
        return load_pieces(content.value).decode_all(pieces)

    return docs.withColumn("text", decode("pieces"))
