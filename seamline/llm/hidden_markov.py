"""A hidden Markov language model over words, trained and applied by Spark tasks.

Latent states emit symbols: the most frequent words are symbols of their own, all other words share the symbol of
their last letters. Within such a class a word has its smoothed share of the class's count, so that the model gives
any text an exact probability while its parameters stay small. Baum-Welch counts are summed over all training
documents and partitions; the scaled forward recursion gives the likelihood of each whole text.

Every count of every training word is kept in a table. The frequent part of it goes to each task; all other words of
all texts meet their counts in a join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.llm.common import stored, text_of

STATES = 6
#: At most so many words are symbols of their own, and so many are looked up in tasks rather than joined.
OWN_SYMBOLS, LOOKED_UP = 8192, 200_000
CLASSES, CLASS_BYTES = 1024, 3
#: The end of a text counts as a word; no word is empty.
END = b""
#: All training documents count in each. More don't raise the held-out score.
ITERATIONS = 6
#: For training, texts are cut into sequences of so many tokens.
SEQUENCE, SEQUENCES_AT_ONCE = 256, 2048
COUNTED_AT_ONCE = 300_000
#: Weight of a symbol's overall share in each state's emissions.
PRIOR = 100.0


def word_counts(docs: DataFrame) -> DataFrame:
    """Columns word (binary) and count over the column text; tasks add up their own words first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        as_batch = lambda: pa.record_batch({"word": pa.array(list(counts), pa.binary()), "count": pa.array(list(counts.values()), pa.int64())})
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                counts.update(text.as_py().lower().split())
                counts[END] += 1
                if len(counts) > COUNTED_AT_ONCE:
                    yield as_batch()
                    counts.clear()
        yield as_batch()

    return docs.select("text").mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


class Vocabulary:
    """What tasks know of words: the symbol and count of frequent ones, the class and its normaliser of others."""

    def __init__(self, counts: DataFrame) -> None:
        self.tokens, self.types = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
        levels = counts.groupBy("count").agg(F.count("*").alias("words")).orderBy(F.desc("count")).limit(LOOKED_UP).collect()
        least, words = 0, 0
        for level in levels:
            words += level["words"]
            if words > LOOKED_UP:
                break
            least = level["count"]
        frequent = counts.where(F.col("count") >= least).collect() if least else []
        frequent.sort(key=lambda r: (-r["count"], r["word"]))
        self.words = [bytes(r["word"]) for r in frequent]
        self.counts = np.array([r["count"] for r in frequent], dtype=np.int64)
        self.own = min(OWN_SYMBOLS, len(frequent))
        own = set(self.words[:self.own])
        self.symbols = np.array([i if i < self.own else self.own + self.word_class(w) for i, w in enumerate(self.words)], dtype=np.int64)
        # Classes hold the words that are no symbols of their own: the total less those.
        ending = F.substring(F.col("word"), -CLASS_BYTES, CLASS_BYTES)
        held = np.zeros((CLASSES, 2))
        for r in counts.groupBy((F.crc32(ending) % CLASSES).alias("class")).agg(F.sum("count").alias("n"), F.count("*").alias("v")).collect():
            held[r["class"]] = r["n"], r["v"]
        for word, count in zip(self.words[:self.own], self.counts, strict=False):
            held[self.word_class(word)] -= count, 1
        self.class_size = np.log10(held.sum(1) + 1)
        self.share = np.r_[self.counts[:self.own], held[:, 0]] + 1.0
        self.share /= self.share.sum()
        assert len(own) == self.own

    @staticmethod
    def word_class(word: bytes) -> int:
        return zlib.crc32(word[-CLASS_BYTES:]) % CLASSES


def encoded(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as symbols, with sums over the words that tasks know, and the other words as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = ["symbols", "n_tokens", "n_frequent", "log_counts", "own_log_counts", "log_classes", "others"]
    types = [pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        place = {word: i for i, word in enumerate(known.words)}
        log_count = np.log10(known.counts + 1.0)
        for batch in (b.slice(at, 512) for b in batches for at in range(0, len(b), 512)):
            rows = []
            for text in batch["text"].cast(pa.binary()):
                words = [*text.as_py().lower().split(), END]
                at = np.fromiter((place.get(w, -1) for w in words), np.int64, len(words))
                others = [words[i] for i in np.flatnonzero(at < 0)]
                symbols = np.empty(len(words), "<u2")
                symbols[at >= 0] = known.symbols[at[at >= 0]]
                symbols[at < 0] = [known.own + known.word_class(w) for w in others]
                own, frequent = at[(at >= 0) & (at < known.own)], at[at >= 0]
                rows.append((symbols.tobytes(), len(words), len(frequent), log_count[frequent].sum(), log_count[own].sum(),
                             known.class_size[symbols[symbols >= known.own] - known.own].sum(), others))
            columns = zip(*rows, strict=True)
            yield pa.record_batch([batch["id"], batch["held_out"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                                  ["id", "held_out", *names])

    schema = docs.select("id", "held_out", F.lit(b"").alias("symbols"), *(F.lit(0).cast("long").alias(n) for n in names[1:3]),
                         *(F.lit(0.0).alias(n) for n in names[3:6]), F.array(F.lit(b"")).alias("others")).schema
    return docs.select("id", "held_out", "text").mapInArrow(encode, schema)


class Model:
    """Start, transition and emission probabilities; emissions have a row for each symbol."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, emissions: np.ndarray) -> None:
        self.start, self.moves, self.emissions = start, moves, emissions

    @classmethod
    def first(cls, share: np.ndarray) -> Model:
        """States that tend to stay and differ a little at random (with a fixed seed)."""
        emissions = share[:, None] * np.random.default_rng(7).uniform(0.5, 1.5, (len(share), STATES))
        moves = np.full((STATES, STATES), 0.05 / (STATES - 1))
        np.fill_diagonal(moves, 0.95)
        return cls(np.full(STATES, 1 / STATES), moves, emissions / emissions.sum(0))

    @classmethod
    def of_counts(cls, counts: np.ndarray, share: np.ndarray) -> Model:
        """From Baum-Welch counts: a row for each symbol, then for each state moved from, then for starts."""
        emissions = counts[:len(share)] + PRIOR * share[:, None]
        moves, start = counts[len(share):-1] + 0.1, counts[-1] + 0.1
        return cls(start / start.sum(), moves / moves.sum(1, keepdims=True), emissions / emissions.sum(0))


def by_length(symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """The symbols at each step of all sequences that last so long; ``sizes`` descend."""
    lasting = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
    return (symbols[starts[:n] + t] for t, n in enumerate(lasting))


def log_likelihoods(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """The log10 probability of each symbol sequence, by the forward recursion scaled to one at every step."""
    sizes = np.array([len(t) for t in texts])
    order = np.argsort(-sizes, kind="stable")
    starts, total, ahead = (np.cumsum(sizes) - sizes)[order], np.zeros(len(texts)), None
    for at in by_length(np.concatenate(texts), starts, sizes[order]):
        ahead = (model.start if ahead is None else ahead[:len(at)] @ model.moves) * model.emissions[at]
        scale = ahead.sum(1)
        total[:len(at)] += np.log10(scale)
        ahead /= scale[:, None]
    result = np.empty(len(texts))
    result[order] = total
    return result


def expected_counts(model: Model, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Baum-Welch counts of the given sequences, laid out as ``Model.of_counts`` reads them."""
    order = np.argsort(-sizes, kind="stable")
    steps, ahead, scales = list(by_length(symbols, starts[order], sizes[order])), [], []
    for at in steps:
        now = (model.start if not ahead else ahead[-1][:len(at)] @ model.moves) * model.emissions[at]
        scales.append(now.sum(1, keepdims=True))
        ahead.append(now / scales[-1])
    moves, shares, behind = np.zeros((STATES, STATES)), [None] * len(steps), np.ones((len(steps[-1]), STATES))
    for t in reversed(range(len(steps))):
        shares[t] = ahead[t] * behind
        if t:
            later = model.emissions[steps[t]] * behind / scales[t]
            moves += ahead[t - 1][:len(later)].T @ later
            behind = np.ones((len(steps[t - 1]), STATES))
            behind[:len(later)] = later @ model.moves.T
    seen, share = np.concatenate(steps), np.concatenate(shares)
    emitted = np.stack([np.bincount(seen, share[:, k], len(model.emissions)) for k in range(STATES)], 1)
    return np.vstack([emitted, moves * model.moves, shares[0].sum(0)])


def baum_welch(texts: DataFrame, model: Model, share: np.ndarray) -> Model:
    """One iteration over the column symbols of all rows."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = shared.value
        total = np.zeros((len(now.emissions) + STATES + 1, STATES))
        for batch in (b.slice(at, 1024) for b in batches for at in range(0, len(b), 1024)):
            sequences = [np.frombuffer(s.as_py(), "<u2") for s in batch["symbols"]]
            sizes = np.array([len(s) for s in sequences])
            pieces = -(-sizes // SEQUENCE)
            nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts = np.repeat(np.cumsum(sizes) - sizes, pieces) + nth * SEQUENCE
            lengths = np.minimum(np.repeat(sizes, pieces) - nth * SEQUENCE, SEQUENCE)
            flat = np.concatenate(sequences)
            for i in range(0, len(starts), SEQUENCES_AT_ONCE):
                total += expected_counts(now, flat, starts[i:i + SEQUENCES_AT_ONCE], lengths[i:i + SEQUENCES_AT_ONCE])
        rows = np.flatnonzero(total.any(1))
        yield pa.record_batch([pa.array(rows), *map(pa.array, total[rows].T)], ["row", *(f"s{k}" for k in range(STATES))])

    sums = texts.select("symbols").mapInArrow(count, "row long, " + ", ".join(f"s{k} double" for k in range(STATES)))
    counts = np.zeros((len(share) + STATES + 1, STATES))
    for row in sums.groupBy("row").agg(*(F.sum(f"s{k}") for k in range(STATES))).collect():
        counts[row[0]] = row[1:]
    return Model.of_counts(counts, share)


def language_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the rows where ``held_out`` is false and score every whole text.

    Words are split at ASCII white space, A to Z in lower case; the end of a text counts as a token. Null text counts
    as empty: its end is scored. Repeated rows are scored alike, and a null id is carried along. A null ``held_out``
    counts as true. Other columns are not read. Without training rows every word is unknown. Columns: the id,
    held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 probability by smoothed
    word frequency) and score (log10 probability by the model).
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(True)).alias("held_out"), text_of(text_col).alias("text"))
    counts = stored(word_counts(rows.where(~F.col("held_out"))), "word-counts")
    words = Vocabulary(counts)
    # A row's number joins the counts of its rarer words back to it.
    texts = stored(encoded(rows, words).withColumn("row", F.monotonically_increasing_id()), "symbols")
    training = texts.where(~F.col("held_out"))
    model = reduce(lambda m, _: baum_welch(training, m, words.share), range(ITERATIONS), Model.first(words.share))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                likelihood = log_likelihoods(shared.value, [np.frombuffer(s.as_py(), "<u2") for s in batch["symbols"]])
                columns = [c for c in batch.schema.names if c != "symbols"]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(likelihood)], [*columns, "likelihood"])

    rarer = texts.select("row", F.explode("others").alias("word")).join(counts, "word").groupBy("row").agg(
        F.sum(F.log10(F.col("count") + 1)).alias("log_others"), F.count("*").alias("n_others"))
    scored = texts.drop("others").mapInArrow(score, texts.drop("others", "symbols").withColumn("likelihood", F.lit(0.0)).schema)
    rest, known = F.coalesce("log_others", F.lit(0.0)), F.coalesce("n_others", F.lit(0))
    return scored.join(rarer, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_frequent") + known).alias("n_known"),
        F.lit(int(words.tokens)).cast("long").alias("train_tokens"),
        (F.col("log_counts") + rest - F.col("n_tokens") * F.log10(F.lit(float(words.tokens + words.types + 1)))).alias("base_score"),
        (F.col("likelihood") + F.col("log_counts") - F.col("own_log_counts") + rest - F.col("log_classes")).alias("score"))
