"""Encode texts to token ids, calling the tokenizer once for each new word.

Training corpora repeat their words, and a byte-pair encoder that drops white
space never merges across it. So a text's ids are its words' ids in a row, and
a task only needs to encode words that it has not met before. Trailing ASCII
punctuation is a piece of its own to such an encoder and is looked up apart.
This holds for the lower-casing word encoders whose pieces end in ``</w>``.
"""

from __future__ import annotations

import os
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopflow.llm.words import split_words, take_runs

# Latin letters, then ASCII punctuation without the apostrophe, which can open a contraction.
_TAIL = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_PLAIN = r'^[A-Za-zÀ-ÖØ-öø-ÿ]+[!-&(-/:-@\[-`{-~]*$'
_CACHED_BYTES = 128 << 20
_WORD_BYTES = 128  # what a kept word takes beside its letters and ids
_JOINED = 1000


class Pieces(NamedTuple):
    """Distinct words as stems, of which ``plain`` ones hold lower-case letters only, and the tails of the words ``tailed``."""

    stems: pa.DictionaryArray
    plain: pa.Array
    tails: pa.DictionaryArray
    tailed: np.ndarray


def split_pieces(vocabulary: pa.Array) -> Pieces:
    """Part words of Latin letters from the punctuation behind them; other words stay whole."""
    plain = pc.match_substring_regex(vocabulary, _PLAIN)
    stem = pc.if_else(plain, pc.utf8_rtrim(vocabulary, characters=_TAIL), vocabulary)
    tail_bytes = pc.subtract(pc.binary_length(vocabulary), pc.binary_length(stem)).to_numpy(zero_copy_only=False)
    stems = pc.if_else(plain, pc.utf8_lower(stem), stem).dictionary_encode()
    runs = [np.flatnonzero(tail_bytes == n) for n in np.unique(tail_bytes[tail_bytes > 0])]
    cut = [pc.utf8_slice_codeunits(vocabulary.take(pa.array(run)), -int(tail_bytes[run[0]])) for run in runs]
    tails = pa.chunked_array(cut, vocabulary.type).combine_chunks().dictionary_encode()
    tailed = np.concatenate([*runs, np.empty(0, np.int64)]).astype(np.int64)
    return Pieces(stems, pc.match_substring_regex(stems.dictionary, _PLAIN), tails, tailed)


class WordEncoder:
    """Texts to ids; keeps the ids of words up to some 128 MB and then starts afresh."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the tasks already run side by side
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self.size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        names = (self._tokenizer.id_to_token(i) or "" for i in range(self.size))
        self._ends_word = np.fromiter((name.endswith("</w>") for name in names), bool, self.size)
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[str, int] = {}
        self._held = 0
        self._ids, self._used = np.empty(1 << 18, np.int32), 0
        self._starts, self._lengths = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and for each text where its ids start (one entry more than texts)."""
        words = split_words(texts)
        starts, lengths, ids = self._vocabulary_ids(words.vocabulary)
        sizes = lengths[words.codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return take_runs(ids, starts[words.codes], sizes), ends[words.starts]

    def _vocabulary_ids(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of each distinct word, as runs of one array."""
        pieces = split_pieces(vocabulary)
        stems, tails = pieces.stems, pieces.tails
        if self._held > _CACHED_BYTES:
            self._forget()
        stem_slots = self._find(stems.dictionary, pieces.plain)
        tail_slots = self._find(tails.dictionary, pa.array(np.zeros(len(tails.dictionary), bool)))

        slots = np.zeros((len(vocabulary), 2), np.int64)
        slots[:, 0] = stem_slots[stems.indices.to_numpy()]
        slots[pieces.tailed, 1] = tail_slots[tails.indices.to_numpy()]
        lengths = self._lengths[slots]
        untailed = np.ones(len(vocabulary), bool)
        untailed[pieces.tailed] = False
        lengths[untailed, 1] = 0
        ids = take_runs(self._ids, self._starts[slots].ravel(), lengths.ravel())
        sizes = lengths.sum(axis=1)
        return np.cumsum(sizes) - sizes, sizes, ids

    def _find(self, pieces: pa.Array, plain: pa.Array) -> np.ndarray:
        """Where the ids of these distinct pieces are kept, after encoding those that are new."""
        names = pieces.to_pylist()
        slots = np.fromiter(map(self._slots.get, names, repeat(-1)), np.int64, len(names))
        new = np.flatnonzero(slots < 0)
        if len(new):
            letters = plain.to_numpy(zero_copy_only=False)[new]
            self._learn([names[i] for i in new[letters]], joined=True)
            self._learn([names[i] for i in new[~letters]])
            slots[new] = [self._slots[names[i]] for i in new]
        return slots

    def _learn(self, words: list[str], joined: bool = False) -> None:
        """Encode new words; words of letters only go in long lines, cut again after each word's last piece."""
        if joined:
            groups = [words[i : i + _JOINED] for i in range(0, len(words), _JOINED)]
            lines = self._tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
            for group, line in zip(groups, lines):
                ids = np.array(line.ids, np.int32)
                ends = np.flatnonzero(self._ends_word[ids]) + 1
                if len(ends) == len(group):
                    self._keep(group, ids, ends)
                else:
                    self._learn(group)
        elif words:
            runs = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            self._keep(words, np.array([i for run in runs for i in run], np.int32), np.cumsum([len(run) for run in runs]))

    def _keep(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        first, last = len(self._slots), len(self._slots) + len(words)
        while self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.empty_like(self._ids)])
        while last > len(self._starts):
            self._starts = np.concatenate([self._starts, np.zeros_like(self._starts)])
            self._lengths = np.concatenate([self._lengths, np.zeros_like(self._lengths)])
        self._ids[self._used : self._used + len(ids)] = ids
        starts = np.concatenate([[0], ends[:-1]])
        self._starts[first:last], self._lengths[first:last] = self._used + starts, ends - starts
        self._slots.update(zip(words, range(first, last)))
        self._held += sum(map(len, words)) + _WORD_BYTES * len(words) + ids.nbytes
        self._used += len(ids)


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this file, shared by the tasks that one Python worker runs."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = WordEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]
