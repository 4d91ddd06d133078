"""Encoding and decoding with SentencePiece models, many words at a time.

Distinct words of equal length form a matrix.  Hashes of all their substrings
are looked up in the sorted hashes of the model's pieces; then the words advance
together.  For a unigram model that is a Viterbi search whose maxima keep the
way back.  The pieces of a merge (BPE) model are not those of highest total
score, so there the best pair of every word is joined, turn by turn.
"""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from keyline.llm.tables import tidy
from keyline.llm.wordhash import mix

SPACE = "▁"
UNIGRAM, MERGES = 1, 2
_NORMAL, _UNKNOWN, _USER, _BYTE = 1, 2, 4, 6
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Distinct words that a task remembers, and cells of a table of substrings.
_REMEMBERED = 200_000
_CELLS = 1 << 20
# Characters from which on a word's pairs are joined through a heap, in linear steps.
_LONG_WORD = 128


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or varint()
            yield tag >> 3, data[at : at + size]
            at += size


class Model:
    """A SentencePiece model read from the bytes of its file."""

    def __init__(self, data: bytes) -> None:
        self.pieces, scores, kinds, self.kind, self.prefix, self.trim = [], [], [], UNIGRAM, True, True
        charsmap = b""
        for field, value in _fields(data):
            if field == 1:
                part = dict(_fields(value))
                self.pieces.append(part.get(1, b"").decode())
                scores.append(struct.unpack("<f", part.get(2, bytes(4)))[0])
                kinds.append(part.get(3, _NORMAL))
            elif field == 2:
                self.kind = dict(_fields(value)).get(3, UNIGRAM)
            elif field == 3:
                spec = dict(_fields(value))
                self.prefix, self.trim, charsmap = bool(spec.get(3, 1)), bool(spec.get(4, 1)), spec.get(2, b"")
        if self.kind not in (UNIGRAM, MERGES) or charsmap:
            raise ValueError("only unigram and merge models without character normalisation are supported")
        self.unknown = kinds.index(_UNKNOWN)
        self.bytes = {int(p[3:5], 16): i for i, (p, k) in enumerate(zip(self.pieces, kinds, strict=True)) if k == _BYTE}
        usable = [i for i, k in enumerate(kinds) if k in (_NORMAL, _USER)]
        self.longest = max(len(self.pieces[i]) for i in usable)
        hashes = np.array([self.hash_text(self.pieces[i]) for i in usable], dtype=np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(usable, dtype=np.int32)[order]
        self.scores = np.array(scores, dtype=np.float64)
        # The library's penalty for characters outside the vocabulary.
        self.unknown_score = min((scores[i] for i in usable), default=0.0) - 10.0
        # Words can be encoded apart if no piece goes on after a word's end.
        self.by_word = not any(SPACE in self.pieces[i].lstrip(SPACE) for i in usable)
        self.surface = [
            bytes([int(p[3:5], 16)]) if k == _BYTE else p.replace(SPACE, " ").encode() if k in (_NORMAL, _USER) else " ⁇ ".encode() if k == _UNKNOWN else b""
            for p, k in zip(self.pieces, kinds, strict=True)
        ]

    @staticmethod
    def hash_text(text: str) -> int:
        value = np.zeros(1, np.uint64)
        for char in text:
            value = value * _STEP + np.uint64(ord(char) + 1)
        return int(mix(value)[0])

    def substrings(self, chars: np.ndarray) -> np.ndarray:
        """Piece id of every substring by start and length - 1, or -1."""
        rows, length = chars.shape
        width = min(length, self.longest)
        found = np.full((rows, length, width), -1, dtype=np.int32)
        value = np.zeros((rows, length), dtype=np.uint64)
        for size in range(width):
            value = value[:, : length - size] * _STEP + chars[:, size:] + np.uint64(1)
            key = mix(value)
            at = np.minimum(np.searchsorted(self.hashes, key), len(self.hashes) - 1)
            found[:, : length - size, size] = np.where(self.hashes[at] == key, self.ids[at], -1)
        return found

    def best_paths(self, found: np.ndarray) -> np.ndarray:
        """Viterbi over all words at once: whether a piece starts at each character."""
        rows, length, width = found.shape
        best = np.full((rows, length + 1), -np.inf)
        best[:, 0] = 0
        back = np.zeros((rows, length + 1), dtype=np.int64)
        for end in range(1, length + 1):
            for size in range(min(end, width), 0, -1):
                piece = found[:, end - size, size - 1]
                score = np.where(piece >= 0, self.scores[piece], self.unknown_score if size == 1 else -np.inf)
                total = best[:, end - size] + score
                better = total > best[:, end]
                best[better, end], back[better, end] = total[better], end - size
        starts = np.zeros((rows, length), dtype=bool)
        at = np.full(rows, length)
        while (at > 0).any():
            at = np.where(at > 0, back[np.arange(rows), at], 0)
            starts[np.arange(rows), at] = True
        return starts

    def merged(self, found: np.ndarray) -> np.ndarray:
        """Joins of the best neighbouring pair in every word, until no pair is a piece."""
        rows, length, width = found.shape
        if length >= _LONG_WORD:
            return np.stack([self._merged_long(word) for word in found])
        starts = np.ones((rows, length), dtype=bool)
        cuts = np.tile(np.arange(length + 1), (rows, 1))
        active = np.arange(rows)
        while len(active) and cuts.shape[1] > 2:
            first, size = cuts[:, :-2], cuts[:, 2:] - cuts[:, :-2]
            fits = (size > 0) & (size <= width) & (cuts[:, 1:-1] < length)
            piece = np.where(fits, found[active[:, None], np.minimum(first, length - 1), np.clip(size, 1, width) - 1], -1)
            score = np.where(piece >= 0, self.scores[piece], -np.inf)
            pair = score.argmax(axis=1)
            going = score[np.arange(len(active)), pair] > -np.inf
            active, cuts, pair = active[going], cuts[going], pair[going] + 1
            if not len(active):
                break
            starts[active, cuts[np.arange(len(active)), pair]] = False
            keep = np.arange(cuts.shape[1]) != pair[:, None]
            cuts = cuts[keep].reshape(len(active), -1)
        return starts

    def _merged_long(self, found: np.ndarray) -> np.ndarray:
        """The same joins in one long word, whose pairs wait in a heap, best and leftmost first."""
        length, width = found.shape
        starts = np.ones(length, dtype=bool)
        before, after = list(range(-1, length)), [*range(1, length + 1), length]
        first = np.flatnonzero(found[:-1, 1] >= 0) if width > 1 else np.empty(0, np.int64)
        pairs = [(-s, at, at + 1, at + 2) for s, at in zip(self.scores[found[first, 1]].tolist(), first.tolist(), strict=True)]
        heapify(pairs)
        while pairs:
            _, begin, middle, end = heappop(pairs)
            # Skip pairs of which a part has been joined to something else.
            if not (starts[begin] and starts[middle] and after[begin] == middle and after[middle] == end):
                continue
            starts[middle] = False
            after[begin], before[end] = end, begin
            for left, right in ((before[begin], begin), (begin, end)):
                if left >= 0 and right < length and after[right] - left <= width:
                    piece = int(found[left, after[right] - left - 1])
                    if piece >= 0:
                        heappush(pairs, (-float(self.scores[piece]), left, right, after[right]))
        return starts

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Piece ids, as 32-bit integers, of words of any lengths."""
        by_length = defaultdict(list)
        for word in words:
            by_length[len(word)].append(word)
        out = {}
        for length, same in by_length.items():
            step = max(1, _CELLS // (length * min(length, self.longest)))
            for low in range(0, len(same), step):
                part = same[low : low + step]
                text = "".join(part).encode("utf-32-le", "surrogatepass")
                chars = np.frombuffer(text, np.uint32).reshape(len(part), length).astype(np.uint64)
                found = self.substrings(chars)
                starts = self.best_paths(found) if self.kind == UNIGRAM else self.merged(found)
                row, begin = np.nonzero(starts)
                end = np.r_[begin[1:], length]
                end[np.r_[row[1:] != row[:-1], True]] = length
                ids = found[row, begin, end - begin - 1]
                bounds = np.searchsorted(row, np.arange(len(part) + 1)).tolist()
                strange = set(row[ids < 0].tolist())
                for i, word in enumerate(part):
                    low_i, high_i = bounds[i], bounds[i + 1]
                    if i in strange:
                        out[word] = self._with_fallback(word, begin[low_i:high_i], ids[low_i:high_i])
                    else:
                        out[word] = ids[low_i:high_i].tobytes()
        return out

    def _with_fallback(self, word: str, begin: np.ndarray, ids: np.ndarray) -> bytes:
        """Characters outside the vocabulary become their UTF-8 bytes, or the unknown piece."""
        out: list[int] = []
        for at, piece in zip(begin.tolist(), ids.tolist(), strict=True):
            if piece >= 0:
                out.append(piece)
            elif self.bytes:
                out += [self.bytes[b] for b in word[at].encode("utf-8", "replace")]
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
        return np.array(out, dtype=np.int32).tobytes()

    def split(self, text: str) -> list[str]:
        """The text's words as they are encoded, each with the spaces before it."""
        if self.trim:
            text = re.sub(" +", " ", text.strip(" "))
        if not text:
            return []
        text = (" " if self.prefix else "") + text
        if not self.by_word:
            return [text.replace(" ", SPACE)]
        if text[0] == " " and "  " not in text and text[-1] != " " and SPACE not in text:
            return [SPACE + w for w in text[1:].split(" ")]
        return re.findall(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", text.replace(" ", SPACE))

    def encode(self, texts: list[str | None], known: dict[str, bytes]) -> list[np.ndarray]:
        """Piece ids of each text; ``known`` remembers the words met so far."""
        split = [self.split(t or "") for t in texts]
        new = {w for words in split for w in words if w not in known}
        if len(known) + len(new) > _REMEMBERED:
            known.clear()
            new = {w for words in split for w in words}
        known.update(self.encode_words(list(new)))
        return [np.frombuffer(b"".join([known[w] for w in words]), dtype=np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join([self.surface[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def read_model(path: str) -> bytes:
    """The bytes of a model file on the machine that plans the job."""
    with open(path, "rb") as file:
        return file.read()


def tokenize(documents: DataFrame, model: bytes) -> DataFrame:
    """Piece ids of every whole text: (doc_id, token_ids, n_tokens, restored).

    ``restored`` tells whether decoding gives the text again, which fails only
    for characters that the model rewrites.  Null and empty texts give no ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, known = Model(shared.value), {}
        for rows in batches:
            for low in range(0, len(rows), 512):
                part = rows.iloc[low : low + 512]
                ids = pieces.encode(part["text"].tolist(), known)
                same = [pieces.decode(i) == (t or "") for i, t in zip(ids, part["text"], strict=True)]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "token_ids": ids, "n_tokens": [len(i) for i in ids], "restored": same})

    return documents.select("doc_id", "text").mapInPandas(
        tidy(run), "doc_id long, token_ids array<int>, n_tokens long, restored boolean"
    )
