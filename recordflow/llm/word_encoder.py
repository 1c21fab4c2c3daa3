"""Encoding of whole texts with a tokenizer whose words end at white space.

Such a tokenizer drops white space and never joins across it, so a text's ids are its words'
ids in order.  Each worker therefore encodes a word once and looks it up afterwards.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_KNOWN_WORDS = 500_000
_TAIL = frozenset(",.;:!?")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_JOINED = 400
_encoders: dict[str, WordEncoder] = {}


def encoder_for(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def default_tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def small_batches(batches: Iterator[pa.RecordBatch], most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows (id, text) in batches of about so many bytes of text, to bound a worker's memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


@functools.cache
def _stays_letter(char: str) -> bool:
    return unicodedata.normalize("NFC", char).lower().isalpha()


class WordEncoder:
    """Encodes texts as tokenizers does with add_special_tokens=False."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        suffix = spec["model"].get("end_of_word_suffix")
        if not suffix or any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError(f"{path}: words of this tokenizer don't end at white space")
        self.tokenizer = Tokenizer.from_file(path)
        vocab = spec["model"]["vocab"]
        self.n_ids = 1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])])
        self.ends_word = np.zeros(self.n_ids, bool)
        self.ends_word[[i for token, i in vocab.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        # A word's code holds where its ids start in the pool and how many they are.
        self.codes: dict[str, int] = {}
        self.pool = np.zeros(1 << 20, np.uint32)
        self.used = 0

    def _store(self, words: list[str], ids: np.ndarray, bounds: np.ndarray) -> None:
        """Keep the ids of words, given one after another with where each word's start."""
        end = self.used + len(ids)
        if end > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(max(len(self.pool), len(ids)), np.uint32)])
        self.pool[self.used : end] = ids
        codes = (self.used + bounds[:-1]) << 28 | np.diff(bounds)
        self.codes.update(zip(words, codes.tolist(), strict=True))
        self.used = end

    def _ids(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words one after another, and where each word's start."""
        lengths = codes & 0xFFFFFFF
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        return self.pool[np.repeat((codes >> 28) - bounds[:-1], lengths) + np.arange(bounds[-1])], bounds

    def _learn_each(self, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        bounds = np.cumsum([0, *map(len, found)])
        self._store(words, np.fromiter(itertools.chain.from_iterable(found), np.uint32, bounds[-1]), bounds)

    def _learn(self, words: list[str]) -> None:
        """Encode new words; those of letters alone are encoded many at a time."""
        plain = [w for w in words if w.isalpha()]
        self._learn_each([w for w in words if not w.isalpha()])
        groups = [plain[i : i + _JOINED] for i in range(0, len(plain), _JOINED)]
        joined = self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for group, e in zip(groups, joined, strict=True):
            ids = np.array(e.ids, np.uint32)
            bounds = np.concatenate([[0], np.flatnonzero(self.ends_word[ids]) + 1])
            if len(bounds) != len(group) + 1:  # a letter that lower-casing takes apart
                self._learn_each(group)
            else:
                self._store(group, ids, bounds)

    def _codes(self, words: list[str]) -> np.ndarray:
        if len(self.codes) > MAX_KNOWN_WORDS:
            self._forget()
        known = self.codes
        # A mark after a letter is a token of its own, so "word," needs only "word" and ",".  The
        # letter must stay one in composed form and lower case, where some get a combining mark.
        needed, same, marked = set(), {}, {}
        for w in words:
            if w in known:
                continue
            core = w[:-1] if w[-1:] in _TAIL and _stays_letter(w[-2:-1]) else w
            low = core if core.islower() or not core.isalpha() else core.translate(_LOWER)
            needed.add(low)
            if core is not w:
                needed.add(w[-1])
                marked[w] = low
            elif low != w:
                same[w] = low
        self._learn([x for x in needed if x not in known])
        for w, low in same.items():
            known[w] = known[low]
        parts = np.array([known[x] for w, low in marked.items() for x in (low, w[-1])], np.int64)
        ids, bounds = self._ids(parts)
        self._store(list(marked), ids, bounds[::2])
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and where each text's ids start (one more at the end).

        A NULL text counts as empty and has no ids.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        if isinstance(words, pa.ChunkedArray):
            words = words.combine_chunks()
        flat = words.flatten().dictionary_encode()
        codes = self._codes(flat.dictionary.to_pylist())[flat.indices.to_numpy()]
        ids, ends = self._ids(codes)
        offsets = words.offsets.to_numpy()
        return ids, ends[offsets - offsets[0]]
