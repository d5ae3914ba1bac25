"""Count word pieces by greedy longest match, without building the pieces.

The vocabulary is a trie. Each node knows how many whole pieces are finished
when no longer match exists there, and the node for what is then left over. A
word is read once from left to right, adding finished pieces as it goes.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopflow.llm.encoding import split_pieces
from shopflow.llm.words import split_words, text_slices

_WORD_END = 256
_CACHED_PIECES = 1_000_000


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes.

    Printable Latin-1 characters stand for themselves, and the other bytes take
    the characters from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PieceCounter:
    """The number of vocabulary pieces that greedy longest match cuts a word into.

    ``pieces`` are sequences of symbols. A word that can't be cut into pieces
    counts as one.
    """

    def __init__(self, pieces: list[tuple[int, ...]]):
        self._next: list[dict[int, int]] = [{}]
        whole = {0: False}
        for piece in pieces:
            node = 0
            for symbol in piece:
                if symbol not in self._next[node]:
                    self._next[node][symbol] = len(self._next)
                    self._next.append({})
                node = self._next[node][symbol]
            whole[node] = True
        self._rest, self._finished = [-1] * len(self._next), [0] * len(self._next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol, node in self._next[parent].items():
                queue.append(node)
                if whole.get(node):
                    self._rest[node], self._finished[node] = 0, 1
                else:
                    self._rest[node], self._finished[node] = self._step(self._rest[parent], symbol, self._finished[parent])

    def _step(self, node: int, symbol: int, finished: int) -> tuple[int, int]:
        """Read a symbol, leaving nodes without a way on by what they know; -1 if there is no cut."""
        while node >= 0 and symbol not in self._next[node]:
            finished += self._finished[node]
            node = self._rest[node]
        return (self._next[node][symbol] if node >= 0 else -1), finished

    def count(self, symbols: tuple[int, ...]) -> int:
        node = finished = 0
        for symbol in symbols:
            node, finished = self._step(node, symbol, finished)
        while node > 0:
            finished += self._finished[node]
            node = self._rest[node]
        return finished if node == 0 else 1


class WordPieceCounts:
    """Piece counts of texts by a tokenizer file's vocabulary; keeps the counts of words it has met."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        alphabet = byte_alphabet()
        pieces = []
        for name in self._tokenizer.get_vocab(with_added_tokens=False):
            stem = name.removesuffix("</w>")
            if stem and all(c in alphabet for c in stem):
                pieces.append((*(alphabet[c] for c in stem), *[_WORD_END] * (stem != name)))
        self._counter = PieceCounter(pieces)
        self._alphabet, self._known = alphabet, {}

    def _count(self, text: str, plain: bool) -> int:
        if plain:
            return self._counter.count((*text.encode(), _WORD_END))
        text = self._tokenizer.normalizer.normalize_str(text)
        words = self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return sum(self._counter.count((*(self._alphabet[c] for c in word), _WORD_END)) for word, _ in words)

    def _counts(self, names: pa.Array, plain: pa.Array) -> np.ndarray:
        names = names.to_pylist()
        if len(self._known) + len(names) > _CACHED_PIECES:
            self._known = {}
        for name, letters in zip(names, plain.to_pylist()):
            if name not in self._known:
                self._known[name] = self._count(name, letters)
        return np.fromiter(map(self._known.__getitem__, names), np.int64, len(names))

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words and pieces of each text."""
        words = split_words(texts)
        pieces = split_pieces(words.vocabulary)
        counts = self._counts(pieces.stems.dictionary, pieces.plain)[pieces.stems.indices.to_numpy()]
        tails = pieces.tails.dictionary
        counts[pieces.tailed] += self._counts(tails, pa.array(np.zeros(len(tails), bool)))[pieces.tails.indices.to_numpy()]
        sums = np.concatenate([[0], np.cumsum(counts[words.codes])])
        return np.diff(words.starts), np.diff(sums[words.starts])


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per document: doc_id, n_words and n_tokens, the pieces of its whole text.

    Null and empty texts have none. Repeated rows are each counted, an empty
    table gives an empty result, and columns other than doc_id and text are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WordPieceCounts(tokenizer_file)
        for batch in batches:
            for part in text_slices(batch):
                words, tokens = counter.count(part.column("text"))
                yield pa.record_batch([part.column("doc_id"), pa.array(words), pa.array(tokens)], ["doc_id", "n_words", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_words long, n_tokens long")
