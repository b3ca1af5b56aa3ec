"""A linear-chain conditional random field that labels the words of a text.

A word's score for a label is the sum of learned weights of its features: the
word, its prefixes and suffixes, its letter n-grams, and the label that a lexicon
of the training words lists it under. Learned transitions join neighbouring
labels, and forward-backward gives each word's label probabilities. Texts are read
whole, as consecutive sequences of at most SEQUENCE words.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np

SEQUENCE = 128
FEATURES = 24
WEIGHT_ROWS = 1 << 17
CACHED_WORDS = 400_000
LEXICON_COUNT = 5
LEXICON_SHARE = 0.9


def core(word: str) -> str:
    """The word in lower case without anything before its first and after its last letter."""
    word = word.lower()
    if word.isalpha():
        return word
    places = [i for i, c in enumerate(word) if c.isalpha()]
    return word[places[0]:places[-1] + 1] if places else ""


def features(word: str, lexicon: dict[str, int]) -> list[bytes]:
    """Names of a word's features."""
    if not word:
        return []
    size = len(word)
    text = word.encode("utf-8", "surrogatepass")
    # Where characters begin; in plain ASCII that is at every byte.
    at = range(size + 1) if len(text) == size else [0, *accumulate(len(c.encode("utf-8", "surrogatepass")) for c in word)]
    return [b"=" + text, b"?%d" % lexicon.get(word, -1),
            *[b"<" + text[:at[k]] for k in range(1, min(size, 5) + 1)],
            *[b">" + text[at[size - k]:] for k in range(1, min(size, 4) + 1)],
            *[text[i:j] for i, j in zip(at, at[3:])]]


def feature_rows(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the weights that belong to each word, and the first line of each word.

    They come in lines of FEATURES, as many lines as a word needs. Row 0 fills lines up.
    """
    found = [features(word, lexicon) for word in words]
    sizes = np.array([len(own) for own in found], np.int64)
    lines = np.maximum(1, -(-sizes // FEATURES))
    first = np.cumsum(lines) - lines
    hashes = np.fromiter(map(zlib.crc32, chain.from_iterable(found)), np.int64, int(sizes.sum()))
    rows = np.zeros((int(lines.sum()), FEATURES), np.int32)
    places = np.arange(len(hashes)) + np.repeat(first * FEATURES - (np.cumsum(sizes) - sizes), sizes)
    rows.reshape(-1)[places] = 1 + hashes % (WEIGHT_ROWS - 1)
    return rows, first


def forward_backward(scores: np.ndarray, inside: np.ndarray, start: np.ndarray, moves: np.ndarray,
                     count_moves: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities [place, sequence, label], and expected transitions summed over all places if they are to be counted.

    inside marks the places that hold a word; they come first in each sequence.
    """
    places, count, labels = scores.shape
    factors = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves)
    ahead = np.empty_like(factors)
    ahead[0] = factors[0] * np.exp(start)
    ahead[0] /= ahead[0].sum(axis=1, keepdims=True)
    for t in range(1, places):
        now = (ahead[t - 1] @ step) * factors[t]
        ahead[t] = now / now.sum(axis=1, keepdims=True)
    behind = np.ones((count, labels), factors.dtype)
    expected = np.zeros((labels, labels))
    result = np.empty_like(factors)
    result[-1] = ahead[-1]
    for t in range(places - 2, -1, -1):
        following = factors[t + 1] * behind
        behind = following @ step.T
        valid = inside[t + 1]
        if count_moves:
            whole = (ahead[t] * behind).sum(axis=1)
            expected += step * ((ahead[t] * (valid / whole)[:, None]).T @ following)
        behind = np.where(valid[:, None], behind / behind.sum(axis=1, keepdims=True), 1)
        now = ahead[t] * behind
        result[t] = now / now.sum(axis=1, keepdims=True)
    return result, expected


@dataclass
class Tagger:
    labels: list
    lexicon: dict[str, int]
    weights: np.ndarray
    start: np.ndarray
    moves: np.ndarray


def learned_lexicon(sequences: list[tuple[list[str], list[int]]]) -> dict[str, int]:
    """Words that nearly always carry one label."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for words, labels in sequences:
        for word, label in zip(words, labels):
            counts[word][label] += 1
    listed = {}
    for word, by_label in counts.items():
        (label, most), = by_label.most_common(1)
        if word and most >= LEXICON_COUNT and most >= LEXICON_SHARE * by_label.total():
            listed[word] = label
    return listed


def fit(labels: list, sequences: list[tuple[list[str], list[int]]], rounds: int = 40, rate: float = 0.15,
        decay: float = 1e-4) -> Tagger:
    """Fit all weights to labelled sequences of words by gradient steps on their likelihood."""
    lexicon = learned_lexicon(sequences)
    numbers: dict[str, int] = {"": 0}
    width, count = max(len(words) for words, _ in sequences), len(sequences)
    at, truth = np.zeros((width, count), np.int64), np.full((width, count), -1)
    for k, (words, own) in enumerate(sequences):
        at[:len(words), k] = [numbers.setdefault(w, len(numbers)) for w in words]
        truth[:len(words), k] = own
    inside = truth >= 0
    rows, first = feature_rows(list(numbers), lexicon)
    owners = np.repeat(np.arange(len(numbers)), np.diff(first, append=len(rows)))
    kinds = len(labels)
    observed_words = np.zeros((len(numbers), kinds))
    np.add.at(observed_words, (at[inside], truth[inside]), 1)
    both = inside[1:] & inside[:-1]
    observed_moves = np.zeros((kinds, kinds))
    np.add.at(observed_moves, (truth[:-1][both], truth[1:][both]), 1)
    observed_start = np.bincount(truth[0], minlength=kinds)
    used, where = np.unique(rows, return_inverse=True)
    where = where.reshape(-1)
    values = [np.zeros((len(used), kinds)), np.zeros(kinds), np.zeros((kinds, kinds))]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for turn in range(1, rounds + 1):
        scores = np.add.reduceat(values[0][where].reshape(*rows.shape, kinds).sum(axis=1), first, axis=0)
        chances, expected_moves = forward_backward(scores[at], inside, values[1], values[2])
        flat, probable = at[inside], chances[inside]
        rest = observed_words - np.stack([np.bincount(flat, probable[:, k], len(numbers)) for k in range(kinds)], axis=1)
        per_feature = np.repeat(rest[owners], rows.shape[1], axis=0)
        slopes = [np.stack([np.bincount(where, per_feature[:, k], len(used)) for k in range(kinds)], axis=1),
                  observed_start - chances[0].sum(axis=0), observed_moves - expected_moves]
        slopes[0][used == 0] = 0
        for value, slope, mean, square in zip(values, slopes, means, squares):
            slope = slope / inside.sum() - decay * value / len(used)
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            value += rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-9)
    weights = np.zeros((WEIGHT_ROWS, kinds), np.float32)
    weights[used] = values[0]
    return Tagger(labels, lexicon, weights, values[1].astype(np.float32), values[2].astype(np.float32))


class Reader:
    """Applies a tagger to texts, and keeps the scores of words it has met."""

    def __init__(self, tagger: Tagger):
        self.tagger = tagger
        self.forget()

    def forget(self) -> None:
        reader = self

        class Numbers(dict):
            def __missing__(self, word: str) -> int:
                number = self[word] = len(self)
                reader.new.append(word)
                return number

        self.numbers, self.new = Numbers(), []
        self.scores = np.empty((0, len(self.tagger.labels)), np.float32)
        self.letters = np.empty(0, bool)

    def learn(self) -> None:
        """Scores of the words met since the last call."""
        words = [core(word) for word in self.new]
        known = [self.scores]
        for k in range(0, len(words), 10_000):
            rows, first = feature_rows(words[k:k + 10_000], self.tagger.lexicon)
            known.append(np.add.reduceat(self.tagger.weights[rows].sum(axis=1), first, axis=0))
        self.scores = np.concatenate(known)
        self.letters = np.concatenate([self.letters, np.array([bool(w) for w in words], bool)])
        self.new = []

    def read(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its words' label probabilities, and which words have a letter.

        Words are what str.split() gives.
        """
        if len(self.numbers) > CACHED_WORDS:
            self.forget()
        found = [np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
                 for words in ((text or "").split() for text in texts)]
        self.learn()
        sizes = np.array([len(x) for x in found], np.int64)
        every = np.concatenate(found) if found else np.empty(0, np.int64)
        chances = self.tag(every, sizes)
        ends = np.cumsum(sizes)
        for end, size in zip(ends.tolist(), sizes.tolist()):
            yield chances[end - size:end], self.letters[every[end - size:end]]

    def tag(self, every: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Probabilities of all words, read as sequences that do not cross texts."""
        result = np.empty((len(every), len(self.tagger.labels)), np.float32)
        per_text = -(-sizes // SEQUENCE)
        starts = np.repeat(np.cumsum(sizes) - sizes, per_text)
        turn = np.arange(len(starts)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        starts = starts + turn * SEQUENCE
        lengths = np.minimum(np.repeat(sizes, per_text) - turn * SEQUENCE, SEQUENCE)
        order = np.argsort(lengths, kind="stable")
        for group in np.array_split(order, max(1, len(order) // 1000)):
            if not len(group):
                continue
            places = np.arange(lengths[group].max())[:, None]
            inside = places < lengths[group]
            at = np.where(inside, starts[group] + places, 0)
            scores = self.scores[every[at]]
            chances, _ = forward_backward(scores, inside, self.tagger.start, self.tagger.moves, count_moves=False)
            result[at[inside]] = chances[inside]
        return result
