"""Token ids of whole texts, encoding each distinct piece of text once."""

from __future__ import annotations

import os
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rentwise.llm.arrays import WHITE_SPACE, ranges, spans, utf8

_BLOCK_BYTES = 2_000_000
_PLAIN_WORD = re.compile(" ?([a-z]+)")
_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _piece_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Offsets at which texts can be cut without changing their token ids.

    Tokenizers never join what stands before such a place with what follows: the
    white space before a word belongs to the word, other white space stands
    alone, and a letter never shares a token with ASCII punctuation after it.
    Texts with white space outside ASCII are left whole.  ``texts`` holds the
    texts' first offsets and the end.
    """
    n = len(data)
    first = np.zeros(n + 1, dtype=bool)
    first[texts] = True
    space = WHITE_SPACE[data]
    edge = np.concatenate([[True], space[1:] & ~space[:-1]])
    before_word = np.concatenate([~space[1:] & ~first[1:-1], [False]])
    letter = _ASCII_LETTER[data]
    latin = np.zeros(n, dtype=bool)  # two-byte letters from U+00C0 to U+00FF
    latin[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    after_letter = np.concatenate([[False], (letter | latin)[:-1]]) & (data < 0x80) & ~letter & ~space
    cut = (space & (edge | before_word)) | after_letter
    pad = np.concatenate([data, [0, 0]])
    a, b, c = pad[:-2], pad[1:-1], pad[2:]
    odd = (((a == 0xC2) & ((b == 0x85) | (b == 0xA0))) | ((a == 0xE1) & (b == 0x9A) & (c == 0x80)) | ((a == 0xE3) & (b == 0x80) & (c == 0x80))
           | ((a == 0xE2) & (((b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))) | ((b == 0x81) & (c == 0x9F)))))
    for k in np.unique(np.searchsorted(texts, np.flatnonzero(odd), side="right") - 1):
        cut[texts[k]:texts[k + 1]] = False
    return np.flatnonzero(cut | first[:-1])


class PieceEncoder:
    """Encodes texts with a tokenizer file, remembering the ids of the pieces it has seen in this process."""

    MOST_PIECES = 1_200_000  # remembered at once; beyond it, the memory starts anew
    _made: dict[str, PieceEncoder] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Tokens named in a text, such as "<|endoftext|>", have an id of their own and end what stands before them.
        self.named = {t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.names = re.compile(b"|".join(map(re.escape, sorted(self.named, key=len, reverse=True))) or b"(?!)")
        self.model = self.tokenizer.model
        # How the model is given " a": tokenizers either drop the space or write it as a sign of its own.
        self.space = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(" a") if self.tokenizer.normalizer else " a")[-1][0][:-1]
        self._clear()

    @classmethod
    def of(cls, path: str) -> PieceEncoder:
        if path not in cls._made:
            cls._made[path] = cls(path)
        return cls._made[path]

    def _clear(self) -> None:
        self.places: dict[bytes, int] = {}
        self.at, self.sizes, self.ids, self.used = np.zeros(1024, np.int64), np.zeros(1024, np.int32), np.zeros(4096, np.uint32), 0

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece.  A plain word goes straight to the model, as no other step of the tokenizer changes it."""
        plain = [None if p.encode() in self.named else _PLAIN_WORD.fullmatch(p) for p in pieces]
        rest = iter(self.tokenizer.encode_batch_fast([p for p, m in zip(pieces, plain, strict=True) if not m], add_special_tokens=False))
        return [[t.id for t in self.model.tokenize(self.space + m[1] if m[0][0] == " " else m[1])] if m else next(rest).ids for m in plain]

    def _learn(self, pieces: list[bytes]) -> None:
        for k in range(0, len(pieces), 5000):
            found = self._encode([p.decode() for p in pieces[k:k + 5000]])
            n, sizes = len(self.places), np.fromiter(map(len, found), np.int32, len(found))
            total = int(sizes.sum())
            if n + len(found) > len(self.at):
                self.at, self.sizes = np.resize(self.at, 2 * (n + len(found))), np.resize(self.sizes, 2 * (n + len(found)))
            if self.used + total > len(self.ids):
                self.ids = np.resize(self.ids, 2 * (self.used + total))
            self.at[n:n + len(found)] = self.used + np.cumsum(sizes) - sizes
            self.sizes[n:n + len(found)] = sizes
            self.ids[self.used:self.used + total] = np.fromiter((i for ids in found for i in ids), np.uint32, total)
            self.used += total
            self.places.update(zip(pieces[k:k + 5000], range(n, n + len(found)), strict=True))

    def _starts(self, data: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Offsets of the pieces of all texts; a named token is one piece, and what surrounds it is cut like texts of their own."""
        raw = data.tobytes()
        named = np.array([m.span() for i, j in pairwise(texts.tolist()) for m in self.names.finditer(raw, i, j)], np.int64).reshape(-1, 2)
        starts = _piece_starts(data, np.union1d(texts, named))
        inside = np.searchsorted(named[:, 0], starts) > np.searchsorted(named[:, 1], starts, side="right")
        return starts[~inside]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and the offset of each text's ids; null counts as empty."""
        data, offsets = utf8(texts)
        parts, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for i, j in spans(offsets, _BLOCK_BYTES):
            if len(self.places) > self.MOST_PIECES:
                self._clear()
            block, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
            starts = self._starts(block, at) if len(block) else np.zeros(0, np.int64)
            cuts = pa.py_buffer(np.append(starts, len(block)).astype(np.int32))
            pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, cuts, pa.py_buffer(np.ascontiguousarray(block))]).dictionary_encode()
            names = pieces.dictionary.to_pylist()
            self._learn([p for p in names if p not in self.places])
            places = np.fromiter(map(self.places.__getitem__, names), np.int64, len(names))[pieces.indices.to_numpy()] if names else starts
            sizes = self.sizes[places].astype(np.int64)
            upto = np.concatenate([[0], np.cumsum(sizes)])
            ends = upto[np.searchsorted(starts, at)]
            parts.append(np.insert(self.ids[ranges(self.at[places], sizes)], ends[1:], np.uint32(end_id)))
            counts.append(np.diff(ends) + 1)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
