"""Log-probabilities of texts under a log-bilinear neural language model.

Texts are words, with A-Z in lower case and split at ASCII white space, and one end
token each. The words before a token predict a vector, and its product with the vector
of each symbol gives the symbol's chance. A symbol is one of the most frequent words, or
a class of all other words with the same ending. Within its class a word has the chance
of its smoothed count; words never learned from share one more place in each class, so
that all chances add up to 1.

Words are counted over all texts to learn from. Frequent words are known to every task;
the others are looked up through a join, so a vocabulary of any size is counted in full.
The network is trained by noise-contrastive estimation in rounds: each task trains on its
own texts, from the weighted mean of what all tasks had after the round before. Every text to
learn from takes part in one of the rounds.

Null and empty texts consist of the end token. Repeated rows are scored each. Without any
text to learn from, every word is a new one. Other columns are passed by.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentpulse.llm.sums import VECTOR, most_frequent, total, vector_row
from contentpulse.llm.words import sliced, small_batches, stored

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
END = b""
# Longer words are told apart by a 128-bit checksum.
LONGEST_WORD = 24
COUNTED_TOGETHER = 300_000
# Words that every task holds with their counts, and those of them that are symbols of their own.
FREQUENT_WORDS = 200_000
OWN_SYMBOLS = 128
CLASSES = 128
ENDING = 3

CONTEXT = 6
WIDTH = 12
NOISE = 64
BATCH = 512
# Step size of each training round; the rounds share all texts among them.
ROUNDS = (0.01, 0.01, 0.005, 0.002)
SCORED_TOGETHER = 2048
READ_TOGETHER = 500_000


def key(word: bytes) -> bytes:
    return word if len(word) <= LONGEST_WORD else xxhash.xxh3_128_digest(word)


def words_of(texts: pa.Array) -> Iterator[list[bytes]]:
    for text in texts.cast(pa.binary()).to_pylist():
        words = text.translate(LOWER).split() if text else []
        words.append(END)
        yield words


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(map(key, seen), pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

        for batch in small_batches(batches):
            for words in words_of(batch.column(0)):
                seen.update(words)
            if len(seen) > COUNTED_TOGETHER:
                yield counted()
                seen.clear()
        yield counted()

    return texts.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Counts of the frequent words, most frequent first, and of all words by class."""

    tokens: int
    size: int
    words: list[bytes]
    counts: np.ndarray
    class_tokens: np.ndarray
    class_size: np.ndarray

    @property
    def own(self) -> int:
        return min(OWN_SYMBOLS, len(self.words))

    def symbols(self) -> np.ndarray:
        """Symbol of each code: the place of a frequent word, or the class of another word after those."""
        classes = [zlib.crc32(word[-ENDING:]) % CLASSES for word in self.words[self.own:]]
        return self.own + np.concatenate([np.arange(-self.own, 0), np.array(classes, np.int64), np.arange(CLASSES)]).astype(np.int32)

    def symbol_chances(self) -> np.ndarray:
        counts = np.concatenate([self.counts[:self.own], self.class_tokens]) + 0.5
        return counts / counts.sum()


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The vocabulary of a table (word, n)."""
    frequent = most_frequent(counts, FREQUENT_WORDS).collect()
    frequent = sorted(((bytes(r["word"]), r["n"]) for r in frequent), key=lambda r: (-r[1], r[0]))
    ending = F.crc32(F.expr(f"substring(word, -{ENDING}, {ENDING})")) % CLASSES
    tokens, size = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for row in counts.groupBy(ending.alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        tokens[row["class"]], size[row["class"]] = row["n"], row["words"]
    found = Vocabulary(int(tokens.sum()), int(size.sum()), [w for w, _ in frequent], np.array([n for _, n in frequent], np.int64),
                       tokens, size)
    for word, n in frequent[:found.own]:
        tokens[zlib.crc32(word[-ENDING:]) % CLASSES] -= n
        size[zlib.crc32(word[-ENDING:]) % CLASSES] -= 1
    return found


def encoded(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """(doc_id, learn, codes, rare): a code for each token, and the words without a code of their own."""
    shared = docs.sparkSession.sparkContext.broadcast(known.words)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rare = len(shared.value), []

        class Codes(dict):
            def __missing__(self, word: bytes) -> int:
                name = key(word)
                if name is not word and name in self:
                    return self[name]
                rare.append(name)
                return held + zlib.crc32(name[-ENDING:]) % CLASSES

        codes = Codes((word, code) for code, word in enumerate(shared.value))
        for batch in small_batches(batches):
            every, ends, others, other_ends = [], [0], [], [0]
            for words in words_of(batch.column(2)):
                every.append(np.fromiter(map(codes.__getitem__, words), np.int32, len(words)))
                ends.append(ends[-1] + len(words))
                others += rare
                other_ends.append(len(others))
                rare.clear()
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(every))),
                pa.ListArray.from_arrays(pa.array(other_ends, pa.int32()), pa.array(others, pa.binary()))],
                names=["doc_id", "learn", "codes", "rare"])

    return docs.select("doc_id", "learn", "text").mapInArrow(
        encode, "doc_id bigint, learn boolean, codes array<int>, rare array<binary>")


def contexts(symbols: np.ndarray, sizes: np.ndarray, none: int) -> np.ndarray:
    """The symbols before each token of its text, the nearest first; `none` where the text has not begun."""
    places = np.arange(len(symbols))
    begun = places - np.repeat(np.cumsum(sizes) - sizes, sizes)
    before = np.full((len(symbols), CONTEXT), none, np.int32)
    for k in range(CONTEXT):
        there = begun > k
        before[there, k] = symbols[places[there] - k - 1]
    return before


class Network:
    """Vectors of symbols as context and as prediction, a weight for each place of the context, and a bias."""

    def __init__(self, chances: np.ndarray):
        self.chances, count, chance = chances, len(chances), np.random.default_rng(1)
        self.shapes = [(count + 1, WIDTH), (CONTEXT, WIDTH), (count, WIDTH), (count,)]
        self.values = [chance.normal(0, 0.1, self.shapes[0]), np.ones(self.shapes[1]), chance.normal(0, 0.1, self.shapes[2]),
                       np.log(chances)]
        self.values = [v.astype(np.float32) for v in self.values]

    def flat(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.values]).astype(np.float64)

    def take(self, flat: np.ndarray) -> None:
        for k, shape in enumerate(self.shapes):
            size = int(np.prod(shape))
            self.values[k], flat = flat[:size].reshape(shape).astype(np.float32), flat[size:]

    def log_chances(self, symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Natural logarithm of each symbol's chance among all symbols."""
        context, places, vectors, bias = self.values
        tables, result = context[None] * places[:, None], np.empty(len(symbols))
        for at in range(0, len(symbols), SCORED_TOGETHER):
            own = symbols[at:at + SCORED_TOGETHER]
            predicted = sum(tables[k][before[at:at + SCORED_TOGETHER, k]] for k in range(CONTEXT))
            scores = predicted @ vectors.T
            scores += bias
            scores -= scores.max(axis=1, keepdims=True)
            chosen = scores[np.arange(len(own)), own]
            result[at:at + SCORED_TOGETHER] = chosen - np.log(np.exp(scores, out=scores).sum(axis=1))
        return result

    def train(self, parts: Iterator[tuple[np.ndarray, np.ndarray]], rate: float) -> int:
        """Steps of noise-contrastive estimation over (symbols, contexts); returns the number of tokens seen."""
        chance, bounds = np.random.default_rng(2), np.cumsum(self.chances)
        odds = np.log(NOISE * self.chances).astype(np.float32)
        means, squares = [np.zeros(s) for s in self.shapes], [np.zeros(s) for s in self.shapes]
        steps = seen = 0
        for symbols, before in parts:
            order = chance.permutation(len(symbols))
            for at in range(0, len(order), BATCH):
                chosen = order[at:at + BATCH]
                noise = np.minimum(np.searchsorted(bounds, chance.random(NOISE)), len(bounds) - 1)
                slopes = self.slopes(symbols[chosen], before[chosen], noise, odds)
                steps, seen = steps + 1, seen + len(chosen)
                for value, slope, mean, square in zip(self.values, slopes, means, squares):
                    slope = slope / BATCH
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope * slope - square)
                    value -= rate * (mean / (1 - 0.9 ** steps)) / (np.sqrt(square / (1 - 0.99 ** steps)) + 1e-6)
        return seen

    def slopes(self, own: np.ndarray, before: np.ndarray, noise: np.ndarray, odds: np.ndarray) -> list[np.ndarray]:
        """Gradients of telling the true symbols from noise symbols that the whole batch shares."""
        context, places, vectors, bias = self.values
        read = context[before]
        predicted = np.einsum("nkw,kw->nw", read, places)
        true = 1 / (1 + np.exp(odds[own] - bias[own] - (predicted * vectors[own]).sum(axis=1))) - 1
        false = 1 / (1 + np.exp(odds[noise] - bias[noise] - predicted @ vectors[noise].T))
        back = true[:, None] * vectors[own] + false @ vectors[noise]
        for_places = np.einsum("nkw,nw->kw", read, back)
        for_context = (back[:, None] * places).reshape(-1, WIDTH)
        pulled = true[:, None] * predicted
        flat, count = before.reshape(-1), len(bias)
        context_slope = np.stack([np.bincount(flat, for_context[:, k], count + 1) for k in range(WIDTH)], axis=1)
        vector_slope = np.stack([np.bincount(own, pulled[:, k], count) for k in range(WIDTH)], axis=1)
        np.add.at(vector_slope, noise, false.T @ predicted)
        bias_slope = np.bincount(own, true, count)
        np.add.at(bias_slope, noise, false.sum(axis=0))
        return [context_slope, for_places, vector_slope, bias_slope]


def sequences(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The rows in batches of limited length, each with the codes of all its texts in a row and their numbers."""
    for whole in batches:
        for batch in sliced(whole, whole.column(column).value_lengths(), READ_TOGETHER):
            codes = batch.column(column)
            yield batch, codes.flatten().to_numpy(zero_copy_only=False), codes.value_lengths().to_numpy(zero_copy_only=False)


def train(codes: DataFrame, known: Vocabulary) -> Network:
    """The network after all rounds over a table of `row` and `codes`; each row is read in one of them."""
    symbols, network = known.symbols(), Network(known.symbol_chances())
    for number, rate in enumerate(ROUNDS):
        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = network.train(((symbols[own], contexts(symbols[own], sizes, len(network.chances)))
                                  for _, own, sizes in sequences(batches, 0)), rate)
            yield vector_row(np.append(network.flat(), 1) * seen)

        texts = codes.where(F.pmod(F.xxhash64("row"), F.lit(len(ROUNDS))) == number).select("codes")
        summed = total(texts.mapInArrow(learn, VECTOR), len(network.flat()) + 1)
        if summed[-1]:
            network.take(summed[:-1] / summed[-1])
    return network


def scored(codes: DataFrame, known: Vocabulary, network: Network) -> DataFrame:
    """Both scores of each row without the counts of its rare words."""
    own = known.own
    symbols = known.symbols()
    in_class = np.log10(known.class_tokens + 0.5 * (known.class_size + 1))
    counts = np.log10(known.counts + 0.5)
    # What each code adds to the scores: the logarithm of its count, as far as it is known here, less that of all.
    plain = np.concatenate([counts, np.zeros(CLASSES)]) - np.log10(known.tokens + 0.5 * (known.size + 1))
    within = np.concatenate([np.zeros(own), counts[own:], np.zeros(CLASSES)])
    within[own:] -= in_class[symbols[own:] - own]
    held = len(counts)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found, sizes in sequences(batches, 1):
            starts = np.cumsum(sizes) - sizes
            chances = network.log_chances(symbols[found], contexts(symbols[found], sizes, len(network.chances))) / np.log(10)
            sums = [np.add.reduceat(x, starts) for x in (plain[found], chances + within[found], (found < held).astype(np.int64))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes.astype(np.int64)), *map(pa.array, sums)],
                                             names=["row", "n_tokens", "plain", "model", "frequent"])

    return codes.select("row", "codes").mapInArrow(read, "row bigint, n_tokens bigint, plain double, model double, frequent bigint")


def score_texts(spark: SparkSession, docs: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, learn, n_tokens, n_known, train_tokens, base_score, score) of every text of docs (doc_id, text).

    The model learns from the rows where `learn` holds. Scores are base-10 logarithms of the
    chance of the whole text: base_score by smoothed word counts alone, score by the model.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), "text")
    counts = stored(spark, word_counts(docs.where("learn")), "word_counts")
    known = vocabulary(counts)
    texts = stored(spark, encoded(docs, known).withColumn("row", F.monotonically_increasing_id()), "codes")
    network = train(texts.where("learn"), known)
    rare = texts.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    looked_up = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("known"))
    added = F.coalesce("rare", F.lit(0.0))
    return texts.select("row", "doc_id", "learn").join(scored(texts, known, network), "row").join(looked_up, "row", "left").select(
        "doc_id", "learn", "n_tokens", (F.col("frequent") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"), (F.col("plain") + added).alias("base_score"),
        (F.col("model") + added).alias("score"))
