"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary, and decoding.

The piece lattice of a word is searched in two passes. A forward Viterbi pass
finds the best score of every prefix. A backward A* search then extends
suffixes from the end; the prefix scores are its exact heuristic, so complete
segmentations come out best first and no path is extended in vain.

No piece reaches from a letter across a blank, so the lattice of a text falls
apart into words. Its best segmentations combine those of its words: the forward
pass also tells what a word's second choice loses, and only the words that lose
least are searched backward.
"""

from __future__ import annotations

import gc
import heapq
import math
import os
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickwatch.llm.text import map_texts

BLANK = "▁"
# Blanks and the word behind them; a text begins with an added blank.
UNIT = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
BYTE = re.compile(r"<0x([0-9A-F]{2})>")
# A worker that has met this many words forgets those that did not occur among them.
REMEMBERED_WORDS = 250_000
# A character outside the vocabulary costs this much for each of its bytes.
BYTE_SCORE = -25.0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.append(np.uint64(1), np.full(256, _BASE)), dtype=np.uint64)


def _hash(piece: str) -> int:
    value = 0
    for character in piece:
        value = (value * int(_BASE) + ord(character)) & 0xFFFFFFFFFFFFFFFF
    return value


class Segmenter:
    """Segments with the vocabulary ``pieces``: ``piece -> (id, log probability)`` and the ids of the 256 bytes."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], n_best: int):
        self.pieces, self.byte_ids, self.n_best = pieces, byte_ids, n_best
        self.longest = max(map(len, pieces), default=1)
        # Which characters follow each other in a piece, by the kinds of characters; kind 0 is in no such pair.
        pairs = {(ord(a), ord(b)) for piece in pieces for a, b in pairwise(piece)}
        members = sorted(set(chain.from_iterable(pairs)))
        self.kinds = np.zeros(max(members, default=0) + 2, dtype=np.int16)
        self.kinds[members] = np.arange(1, len(members) + 1)
        self.joined = np.zeros((len(members) + 1,) * 2, dtype=bool)
        for a, b in pairs:
            self.joined[self.kinds[a], self.kinds[b]] = True
        bytes_of = ({i: p.encode("utf-8", "surrogatepass") for p, (i, _) in pieces.items()}
                    | {i: bytes((b,)) for b, i in enumerate(byte_ids)})
        self.bytes_of = pa.array([bytes_of.get(i, b"") for i in range(max(bytes_of) + 1)], pa.large_binary())
        self.byte_numbers = np.array(byte_ids, dtype=np.int32)
        # By word: its ids as the bytes of an int32 array, which take a tenth of the memory of numbers.
        self.words: dict[str, tuple[bytes, float, float]] = {}
        self.earlier = self.words
        self.split: dict[str, list[str]] = {}
        self.searched: dict[str, list[tuple[float, tuple[int, ...]]]] = {}  # by word: its choices
        table = sorted((_hash(p), i, score) for p, (i, score) in pieces.items())
        # One more entry than there are pieces, so that every search lands inside.
        self.hashes = np.array([h for h, _, _ in table] + [2**64 - 1], dtype=np.uint64)
        self.filled = np.zeros(1 << 20, dtype=bool)
        self.filled[(self.hashes >> np.uint64(44)).astype(np.int64)] = True
        self.ids = np.array([i for _, i, _ in table] + [-1], dtype=np.int32)
        self.scores = np.array([s for _, _, s in table] + [-np.inf])

    def _edges(self, word: str, end: int) -> list[tuple[int, tuple[int, ...], float]]:
        """``start, ids, score`` of all pieces of ``word`` that end at ``end``; a lone unknown character as bytes."""
        found, pieces = [], self.pieces
        for start in range(max(0, end - self.longest), end):
            piece = pieces.get(word[start:end])
            if piece:
                found.append((start, (piece[0],), piece[1]))
        if word[end - 1] not in pieces:
            ids = self._bytes(word[end - 1])
            found.append((end - 1, ids, BYTE_SCORE * len(ids)))
        return found

    def _bytes(self, character: str) -> tuple[int, ...]:
        return tuple(self.byte_ids[b] for b in character.encode("utf-8", "surrogatepass"))

    def forward(self, words: list[str]) -> None:
        """Viterbi over many words at once: remember ``ids, score, gap`` of each, the gap being what the second
        best segmentation loses. Pieces are looked up by a polynomial hash of their characters."""
        size = max(map(len, words))
        codes = np.frombuffer("".join([w.ljust(size, "\0") for w in words]).encode("utf-32-le", "surrogatepass"),
                              dtype=np.uint32).reshape(len(words), size)
        hashes = np.zeros((len(words), size + 1), dtype=np.uint64)
        for i in range(size):
            hashes[:, i + 1] = hashes[:, i] * _BASE + codes[:, i]
        best = np.full((len(words), size + 1), -np.inf)
        second, back, piece = best.copy(), np.zeros(best.shape, np.int32), np.zeros(best.shape, np.int32)
        best[:, 0], row = 0.0, np.arange(len(words))
        bytes_of = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
        for end in range(1, size + 1):
            lengths = np.arange(1, min(end, self.longest) + 1)
            wanted = hashes[:, end, None] - hashes[:, end - lengths] * _POWERS[lengths]
            # Few substrings are pieces; most others are ruled out by the first bits of their hash.
            likely = self.filled[(wanted >> np.uint64(44)).astype(np.int64)]
            at, known = np.full(wanted.shape, -1), np.zeros(wanted.shape, dtype=bool)
            at[likely] = np.searchsorted(self.hashes, wanted[likely])
            known[likely] = self.hashes[at[likely]] == wanted[likely]
            score = np.where(known, self.scores[at], -np.inf)
            score[:, 0] = np.where(known[:, 0], score[:, 0], BYTE_SCORE * bytes_of[:, end - 1])
            first = best[:, end - lengths] + score
            choice = first.argmax(axis=1)
            best[:, end], back[:, end] = first[row, choice], choice + 1
            piece[:, end] = np.where(known[row, choice], self.ids[at[row, choice]], -1)
            first[row, choice] = -np.inf
            second[:, end] = np.maximum(first.max(axis=1), (second[:, end - lengths] + score).max(axis=1))
        # All words are followed back from their ends together; the pieces on their paths then lie in order.
        lengths = np.array([len(w) for w in words])
        path, left, at = np.zeros(codes.shape, dtype=bool), row, lengths
        while len(left):
            path[left, at - 1] = True
            at = at - back[left, at]
            left, at = left[at > 0], at[at > 0]
        ids, owner, unknown = piece[:, 1:][path], np.nonzero(path)[0], piece[:, 1:][path] < 0
        if unknown.any():
            characters = codes[path][unknown].tobytes().decode("utf-32-le", "surrogatepass")
            count = np.where(unknown, bytes_of[path], 1)
            ids, owner, unknown = np.repeat(ids, count), np.repeat(owner, count), np.repeat(unknown, count)
            ids[unknown] = self.byte_numbers[np.frombuffer(characters.encode("utf-8", "surrogatepass"), dtype=np.uint8)]
        data, ends = ids.tobytes(), (np.searchsorted(owner, row, side="right") * ids.itemsize).tolist()
        top = best[row, lengths]
        for word, start, end, score, gap in zip(words, [0, *ends], ends, top.tolist(), (top - second[row, lengths]).tolist()):
            self.words[word] = data[start:end], score, gap

    def learn(self, texts: list[str]) -> None:
        """Search the words of ``texts`` that are not remembered, those of alike length together."""
        if len(self.words) >= REMEMBERED_WORDS:
            self.words, self.earlier = {}, self.words
            self.searched.clear()
        self.split = {text: self.units(text) for text in texts}
        unknown = self._unknown(set(chain.from_iterable(self.split.values())))
        parts = self.parts(unknown) if unknown else []
        new = sorted(self._unknown(set(chain.from_iterable(parts))), key=len)
        while new:
            # Padded to the longest word of a batch, which bounds its memory.
            count = max(1, min(len(new), 4096, 200_000 // len(new[min(len(new), 4096) - 1])))
            self.forward(new[:count])
            new = new[count:]
        for word, own in zip(unknown, parts):
            if len(own) > 1:
                ids, scores, gaps = zip(*[self.words[p] for p in own])
                self.words[word] = b"".join(ids), math.fsum(scores), min(gaps)
        # What is remembered has no reference cycles; the collector need not visit it again and again.
        gc.freeze()

    def _unknown(self, words: set[str]) -> list[str]:
        """Those of ``words`` that are not remembered. What occurs again stays remembered."""
        found = []
        for word in words.difference(self.words):
            if word in self.earlier:
                self.words[word] = self.earlier[word]
            else:
                found.append(word)
        return found

    def parts(self, words: list[str]) -> list[list[str]]:
        """Each word cut wherever no piece reaches across. Words share such parts, each of which is searched once."""
        text = "".join(words)
        kinds = self.kinds[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32),
                                      len(self.kinds) - 1)]
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        cut = np.append(~self.joined[kinds[:-1], kinds[1:]], True)
        cut[ends - 1] = True
        cuts = np.flatnonzero(cut) + 1
        parts = [text[a:b] for a, b in pairwise([0, *cuts.tolist()])]
        return [parts[a:b] for a, b in pairwise([0, *(np.searchsorted(cuts, ends) + 1).tolist()])]

    @staticmethod
    def units(text: str) -> list[str]:
        return UNIT.findall(BLANK + text.replace(" ", BLANK)) if text else []

    def search(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """Up to ``n_best`` segmentations of one word as ``score, ids``, the best first."""
        size = len(word)
        best, edges = [0.0], [[]]
        for end in range(1, size + 1):
            edges.append(self._edges(word, end))
            best.append(max(best[start] + score for start, _, score in edges[end]))
        # Entries: what is lost against the best, suffix score, position, number; the latter names the piece and what is behind it.
        found, queue, behind = [], [(0.0, 0.0, size, 0)], [((), -1)]
        while queue and len(found) < self.n_best:
            _, suffix, at, number = heapq.heappop(queue)
            if at == 0:
                ids = []
                while number >= 0:
                    piece, number = behind[number]
                    ids.extend(piece)
                found.append((suffix, tuple(ids)))
                continue
            for start, piece, score in edges[at]:
                heapq.heappush(queue, (best[size] - best[start] - score - suffix, suffix + score, start, len(behind)))
                behind.append((piece, number))
        return found

    def choices(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """The best segmentation of a word as remembered, then the next best, each with what it loses.

        Of equally good ones the remembered one comes first.
        """
        ids, top, _ = self.words[word]
        best = tuple(np.frombuffer(ids, dtype=np.int32).tolist())
        others = [(max(0.0, top - score), ids) for score, ids in self.search(word) if ids != best]
        return [(0.0, best)] + others[:self.n_best - 1]

    def encode(self, text: str) -> tuple[np.ndarray, list[dict]]:
        """The ids of the best segmentation and all ``n_best`` ones, each as its score and changes to the best.

        A change names the number of a word and its other ids. An empty text
        has no pieces and one segmentation of score 0.
        """
        if not text:
            return np.zeros(0, dtype=np.int32), [{"score": 0.0, "changes": []}]
        words = self.split[text]
        units = [self.words[w] for w in words]
        ids = np.frombuffer(b"".join([u[0] for u in units]), dtype=np.int32)
        # Only the words with the cheapest second choice can differ in the best segmentations of the whole text.
        choices = [(0.0, ())]
        for gap, i in heapq.nsmallest(self.n_best - 1, zip([u[2] for u in units], range(len(units)))):
            if gap == math.inf:
                break
            other = self.searched.get(words[i]) or self.searched.setdefault(words[i], self.choices(words[i]))
            choices = heapq.nsmallest(self.n_best, (
                (lost + own_lost, changes + ((i, own),) * (k > 0))
                for lost, changes in choices for k, (own_lost, own) in enumerate(other)))
        total = math.fsum([u[1] for u in units])
        return ids, [{"score": total - lost, "changes": [{"word": i, "ids": list(own)} for i, own in changes]}
                     for lost, changes in choices]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation."""
        if not len(ids):
            return ""
        # The bytes of the taken pieces lie one behind the other.
        data = self.bytes_of.take(pa.array(ids)).buffers()[2]
        return str(data, "utf-8", "surrogatepass").replace(BLANK, " ")[1:]


def load_pieces(model_file: str) -> tuple[dict[str, tuple[int, float]], list[int]]:
    """The vocabulary of a SentencePiece model and the ids of its byte pieces.

    A unigram model has log probabilities. A merge (BPE) model only has the
    order of its merges, so its pieces get the log probability of their place
    in a frequency list by Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    merges = all(model.get_score(i) == int(model.get_score(i)) for i in plain)
    total = math.log(math.fsum(1 / (k + 1) for k in range(len(plain))))
    pieces = {model.id_to_piece(i): (i, -math.log(k + 1) - total if merges else model.get_score(i))
              for k, i in enumerate(plain)}
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    return pieces, byte_ids


_SEGMENTERS: dict[tuple, Segmenter] = {}


def segment_texts(docs: DataFrame, model_file: str | None = None, n_best: int = 4) -> DataFrame:
    """``docs`` without ``text``, with its pieces and its best segmentations.

    ``ids`` is the best segmentation, ``n_pieces`` its length, and
    ``segmentations`` has up to ``n_best`` of them with scores, best first.
    ``restored`` tells whether decoding ``ids`` gives the text back; only a
    text that has the vocabulary's blank sign in it is not restored. A null
    text counts as empty. ``model_file`` defaults to the file
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces, byte_ids = load_pieces(path)
    key = (path, os.path.getmtime(path), n_best)

    def segmenter() -> Segmenter:
        # Workers serve many tasks; what one has learned about words serves the next.
        if key not in _SEGMENTERS:
            _SEGMENTERS.clear()
            _SEGMENTERS[key] = Segmenter(pieces, byte_ids, n_best)
        return _SEGMENTERS[key]

    def compute(text: str) -> tuple:
        ids, segmentations = segmenter().encode(text)
        return len(ids), ids, segmentations, segmenter().decode(ids) == text

    return map_texts(docs, compute, (
        "n_pieces int, ids array<int>, segmentations array<struct<score: double, "
        "changes: array<struct<word: int, ids: array<int>>>>>, restored boolean"), prepare=lambda texts: segmenter().learn(texts))
