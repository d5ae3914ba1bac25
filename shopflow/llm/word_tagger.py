"""A linear-chain conditional random field that tags words by their shapes.

A word is a run of letters and digits, or any single other character that is not
white space. Its shape tells how long it is, which kinds of letters it has, how
many digits, and how often the two alternate. The score of a tag depends on the
shapes of the word and its two neighbours on each side in the same line, and on
the tag before.

Most words can't be anything but plain text, whatever is next to them. They part
a text into short runs, and only these need the Viterbi search, which goes
through all runs of a batch side by side. The result is the best tagging of the
whole text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

REACH = 2
_CHAIN = 1024
_LENGTHS = np.array([1, 2, 3, 4, 5, 6, 8, 12, 16, 20, 30])
_NONE, _PADDING = 0, 1
_SYMBOLS = 2  # one shape for each ASCII character that is neither letter, digit nor space
_WORDS = _SYMBOLS + 128
SHAPES = _WORDS + (len(_LENGTHS) + 1) * 3 * 4 * 2

_SPACE, _SYMBOL, _DIGIT, _LOWER, _UPPER = range(5)
_CLASSES = np.full(129, _SYMBOL, np.uint8)
_CLASSES[list(b"\t\n\v\f\r\x1c\x1d\x1e\x1f ")] = _SPACE
_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
_CLASSES[ord("a") : ord("z") + 1] = _LOWER
_CLASSES[ord("A") : ord("Z") + 1] = _UPPER
_CLASSES[128] = _LOWER  # all characters beyond ASCII


class ShapedWords(NamedTuple):
    """Where each word starts and ends, its shape, and the number of its line."""

    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    lines: np.ndarray


def shape_words(text: str) -> ShapedWords:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds = _CLASSES[np.minimum(codes, 128)]
    inside = kinds >= _DIGIT
    begins = kinds != _SPACE
    begins[1:] &= ~(inside[1:] & inside[:-1])
    starts = np.flatnonzero(begins)
    if not len(starts):
        return ShapedWords(*(np.empty(0, np.int64) for _ in range(4)))
    last = kinds != _SPACE
    last[:-1] &= ~(inside[1:] & inside[:-1])
    ends = np.flatnonzero(last) + 1

    def amount(flags: np.ndarray) -> np.ndarray:
        """How many of each word's characters are flagged."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int32)])
        return total[ends] - total[starts]

    length, digits, upper = ends - starts, amount(kinds == _DIGIT), amount(kinds == _UPPER)
    letters = length - digits
    turns = amount(np.concatenate([[False], (kinds[1:] == _DIGIT) != (kinds[:-1] == _DIGIT)]))
    numeric = np.where(digits == 0, 0, np.where(letters == 0, 2, 1))
    case = np.where(letters == 0, 0, np.where(upper == 0, 1, np.where(upper == letters, 2, 3)))
    size = np.searchsorted(_LENGTHS, length, side="right")
    words = _WORDS + ((size * 3 + numeric) * 4 + case) * 2 + (turns > 3)
    shapes = np.where(inside[starts], words, _SYMBOLS + np.minimum(codes[starts], 127))
    breaks = np.concatenate([[0], np.cumsum(codes == ord("\n"), dtype=np.int32)])
    return ShapedWords(starts, ends, shapes, breaks[starts])


def contexts(words: ShapedWords) -> np.ndarray:
    """The shapes around each word, one column for each place from ``-REACH`` to ``REACH``; padding beyond the line."""
    count = len(words.shapes)
    found = np.full((count, 2 * REACH + 1), _PADDING, np.int64)
    for place in range(-REACH, REACH + 1):
        to, source = slice(max(0, -place), count - max(0, place)), slice(max(0, place), count - max(0, -place))
        if abs(place) < count:
            same = words.lines[to] == words.lines[source]
            found[to, place + REACH] = np.where(same, words.shapes[source], _PADDING)
    return found


class Tagger(NamedTuple):
    """Weights of tags: by the shape at each place, of their own, and from one tag to the next. Tag 0 is plain text."""

    kinds: list[str]
    by_shape: np.ndarray
    own: np.ndarray
    moves: np.ndarray

    def scores(self, around: np.ndarray) -> np.ndarray:
        return self.own + sum(self.by_shape[place][around[:, place]] for place in range(around.shape[1]))

    def tags(self, words: ShapedWords) -> np.ndarray:
        """The best tags of all words. Chains of tags end with their line, and after 1,024 words in a row that may all be tagged."""
        tags = np.zeros(len(words.shapes), np.int64)
        if not len(tags) or len(self.own) == 1:
            return tags
        scores = self.scores(contexts(words))
        # The most that tagging a row of words can gain over plain text is a sum over its words and its two edges.
        # Only words within a row whose sum isn't negative need the search.
        moves = self.moves - self.moves[0, 0]
        stay = moves[1:, 1:].max()
        edges = moves[0, 1:].max() + moves[1:, 0].max() - stay
        gain = np.cumsum(np.append(0.0, scores[:, 1:].max(axis=1) - scores[:, 0] + stay))
        row = np.maximum.accumulate(gain[:0:-1])[::-1] - np.minimum.accumulate(gain[:-1])
        open_ = np.flatnonzero(row + edges >= -1e-6)
        if not len(open_):
            return tags
        first = np.concatenate([[True], (np.diff(open_) > 1) | (np.diff(words.lines[open_]) > 0)])
        run = np.flatnonzero(first)
        place = np.arange(len(open_)) - np.repeat(run, np.diff(np.append(run, len(open_))))
        run = np.flatnonzero(first | (place % _CHAIN == 0))
        tags[open_] = self._search(scores[open_], run, np.diff(np.append(run, len(open_))))
        return tags

    def _search(self, scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The Viterbi search through all runs at once; before and after each lies plain text."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # runs longer than each step
        best = self.moves[0] + scores[starts]
        back = np.zeros(scores.shape, np.int8)
        tags = np.zeros(len(scores), np.int64)
        for step in range(1, lengths[0]):
            rows = starts[: active[step]] + step
            ways = best[: active[step], :, None] + self.moves
            back[rows] = ways.argmax(axis=1)
            best[: active[step]] = ways.max(axis=1) + scores[rows]
        tag = (best + self.moves[:, 0]).argmax(axis=1)
        for step in range(lengths[0] - 1, -1, -1):
            rows = starts[: active[step]] + step
            tags[rows] = tag[: active[step]]
            tag[: active[step]] = back[rows, tag[: active[step]]]
        return tags


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def fit_tagger(sentences: list[tuple[str, list[tuple[str, int, int]]]], steps: int = 300, rate: float = 0.1, decay: float = 0.003) -> Tagger:
    """Learn from sentences whose spans (kind, start, end) are marked, by the gradient of the tags' likelihood.

    All sentences are padded to the longest, which suits a small table.
    """
    kinds = sorted({kind for _, spans in sentences for kind, _, _ in spans})
    shaped = [shape_words(text) for text, _ in sentences]
    longest, count = max((len(words.shapes) for words in shaped), default=0), len(kinds) + 1
    around = np.full((len(sentences), longest, 2 * REACH + 1), _PADDING)
    tags, real = np.zeros((len(sentences), longest), np.int64), np.zeros((len(sentences), longest), bool)
    for i, (words, (_, spans)) in enumerate(zip(shaped, sentences)):
        around[i, : len(words.shapes)], real[i, : len(words.shapes)] = contexts(words), True
        for kind, start, end in spans:
            tags[i, : len(words.shapes)][(words.starts >= start) & (words.ends <= end)] = kinds.index(kind) + 1
    weights = [np.zeros((2 * REACH + 1, SHAPES, count)), np.zeros(count), np.zeros((count, count))]
    speed = [np.zeros_like(w) for w in weights]
    scale = [np.zeros_like(w) for w in weights]
    onehot = np.eye(count)
    for step in range(1, steps + 1 if longest else 1):
        tagger = Tagger(kinds, *weights)
        scores = tagger.scores(around.reshape(-1, around.shape[2])).reshape(*real.shape, count)
        # Padding is plain text that scores nothing, so that each chain ends in plain text.
        scores = np.where(real[..., None], scores, np.where(np.arange(count) == 0, 0.0, -1e9))
        moves = weights[2]
        forward, backward = np.empty_like(scores), np.empty_like(scores)
        forward[:, 0], backward[:, -1] = moves[0] + scores[:, 0], moves[:, 0]
        for t in range(1, longest):
            forward[:, t] = _log_sum(forward[:, t - 1, :, None] + moves, 1) + scores[:, t]
            backward[:, -1 - t] = _log_sum(moves + (scores[:, -t] + backward[:, -t])[:, None, :], 2)
        whole = _log_sum(forward[:, -1] + moves[:, 0], 1)
        wrong = (np.exp(forward + backward - whole[:, None, None]) - onehot[tags]) * real[..., None]
        pairs = np.exp(forward[:, :-1, :, None] + moves + (scores[:, 1:] + backward[:, 1:])[:, :, None, :] - whole[:, None, None, None])
        gradient = [np.zeros_like(w) for w in weights]
        for place in range(2 * REACH + 1):
            np.add.at(gradient[0][place], around[..., place].ravel(), wrong.reshape(-1, count))
        gradient[1] = wrong.sum(axis=(0, 1))
        gradient[2] = pairs.sum(axis=(0, 1))
        np.add.at(gradient[2], (tags[:, :-1].ravel(), tags[:, 1:].ravel()), -1)
        gradient[2][0] += wrong[:, 0].sum(axis=0)
        gradient[2][:, 0] += wrong[:, -1].sum(axis=0)
        for i, g in enumerate(gradient):  # steps of even size for rare and frequent features
            g = g / len(sentences) + (decay if i == 0 else 5 * decay) * weights[i]
            speed[i] = 0.9 * speed[i] + 0.1 * g
            scale[i] = 0.99 * scale[i] + 0.01 * g * g
            weights[i] -= rate * (speed[i] / (1 - 0.9**step)) / (np.sqrt(scale[i] / (1 - 0.99**step)) + 1e-8)
    return Tagger(kinds, *weights)
