"""Document scores from a gated recurrent language model.

The words of all training documents are counted first.  A small gated recurrent network then learns
from each of these documents once by truncated backpropagation: in each round every task goes on from the
same weights over its own share of the texts, and the mean of all tasks' weights begins the next round.  The
softmax is factored: first the class of the next word, then the word within its class.  The most frequent words have classes of their own,
sorted by frequency; all others share one class, in which the counts give the chances.  Scoring reads
each text in windows and carries the state from one to the next, so the result is the log
probability of the whole text.

The most frequent words travel to all tasks.  Counts of the rest, whose number grows with the
corpus, are joined by a hash of the word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from copy import copy

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telmart.llm.text import in_pieces, stored, utf8

FREQUENT_WORDS = 100_000
CLASSES = CLASS_WORDS = 32
HIDDEN = 16
# Rounds of training; each reads its own share of the training texts.
ROUNDS = 4
# Fewer tokens are not worth a task of their own.
TASK_TOKENS = 250_000
STREAMS, WINDOW, LEAST_STEPS = 512, 32, 64
PIECE_BYTES = 2_000_000
SCORE_WINDOW = 64
COUNTED_WORDS = 500_000
# A text ends with a token that no word can be.
END = b"\n"
# Rare words enter the network by their last byte.
ENDINGS = 256


def held_out_rows() -> Column:
    """A seventh of all document ids, never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 7 == 2


def _count_words(docs: DataFrame) -> DataFrame:
    """``word, c`` over all texts, with one ``END`` for each."""
    def count(batches):
        counts = Counter()

        def part():
            return pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "c"])

        for batch in in_pieces(batches):
            for text in utf8(batch.column(0)):
                counts.update(text.lower().split())
            counts[END] += batch.num_rows
            if len(counts) > COUNTED_WORDS:
                yield part()
                counts.clear()
        yield part()

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class GatedModel:
    """Recurrent network over word numbers; ``CLASSES * CLASS_WORDS`` words have chances of their own."""

    def __init__(self, counts: np.ndarray, rare: int, seed: int = 5):
        """``counts`` of the words with chances of their own, and of all other tokens together."""
        draw, size = np.random.default_rng(seed), CLASSES * CLASS_WORDS
        full = np.full(size, 0.01)
        full[:len(counts)] = counts[:size]
        by_class = full.reshape(CLASSES, CLASS_WORDS)
        self.p = {
            "inputs": draw.normal(0, 0.1, (size + ENDINGS, 3 * HIDDEN)),
            "state": draw.normal(0, 0.2, (HIDDEN, 3 * HIDDEN)),
            "class": np.zeros((HIDDEN, CLASSES + 1)),
            "class_bias": np.log(np.append(by_class.sum(1), rare + 0.01) / (full.sum() + rare + 0.01)),
            "word": np.zeros((CLASSES, HIDDEN, CLASS_WORDS)),
            "word_bias": np.log(by_class / by_class.sum(1, keepdims=True)),
        }
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}
        self.p["inputs"][:, :HIDDEN] -= 1  # remember for a while from the start

    def step(self, state: np.ndarray, x: np.ndarray) -> tuple:
        """New state, and what backpropagation needs; each text is a column, ``x`` holds its word's inputs."""
        u = self.p["state"].T @ state
        gates = _sigmoid(x[:2 * HIDDEN] + u[:2 * HIDDEN])
        update, reset = gates[:HIDDEN], gates[HIDDEN:]
        new = np.tanh(x[2 * HIDDEN:] + reset * u[2 * HIDDEN:])
        return state + update * (new - state), (state, update, reset, new, u[2 * HIDDEN:])

    def outputs(self, states: np.ndarray, targets: np.ndarray, grads: dict | None = None):
        """Log chance of each target word, or of the class of rare words for targets beyond the own words.

        ``states`` has a column for each target.  With ``grads`` it also adds to the gradients and
        returns that of the states.
        """
        classes = np.minimum(targets // CLASS_WORDS, CLASSES).astype(np.int16)
        order = np.argsort(classes, kind="stable")
        classes, words, states = classes[order], targets[order] % CLASS_WORDS, states[:, order]
        ends = np.searchsorted(classes, np.arange(CLASSES + 1))
        back = np.zeros_like(states)

        def part(columns, weight, bias, chosen, grad_weight, grad_bias):
            x = states[:, columns]
            logits = weight.T @ x + bias[:, None]
            logits -= logits.max(0)
            every = np.arange(x.shape[1])
            logs = logits[chosen, every]
            chances = np.exp(logits, out=logits)
            total = chances.sum(0)
            if grads is not None:
                chances /= -total
                chances[chosen, every] += 1
                grad_weight += x @ chances.T
                grad_bias += chances.sum(1)
                back[:, columns] += weight @ chances
            return logs - np.log(total)

        g = grads or self.p
        logs = part(slice(None), self.p["class"], self.p["class_bias"], classes, g["class"], g["class_bias"])
        for c in range(CLASSES):
            own = slice(ends[c], ends[c + 1])
            if ends[c] < ends[c + 1]:
                logs[own] += part(own, self.p["word"][c], self.p["word_bias"][c], words[own], g["word"][c], g["word_bias"][c])
        placed = np.empty_like(logs), np.empty_like(back)
        placed[0][order], placed[1][:, order] = logs, back
        return placed

    def weights(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.p.values()])

    def with_weights(self, weights: np.ndarray) -> GatedModel:
        """The same network with other weights, in the order of :meth:`weights`."""
        model, ends = copy(self), np.cumsum([v.size for v in self.p.values()])
        model.p = {k: w.reshape(v.shape).astype(np.float32) for (k, v), w in zip(self.p.items(), np.split(weights, ends[:-1]))}
        return model

    def fit(self, pieces: Iterable[np.ndarray], end: int, before: float = 0, rate: float = 0.01) -> tuple[int, int]:
        """Truncated backpropagation over pieces of text, in which each text is closed by ``end``.

        Every token is predicted once: a piece is cut into parallel streams, each of which begins with
        the last token of the one before.  The learning rate falls with the steps, of which
        ``before`` came earlier.  Returns the number of tokens and steps.
        """
        moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        learned = done = 0
        for piece in pieces:
            if not len(piece):
                continue
            learned += len(piece)
            streams = int(np.clip(len(piece) // (WINDOW * LEAST_STEPS), 1, STREAMS))
            tokens = np.resize(piece, -(-len(piece) // streams) * streams).reshape(streams, -1).T
            tokens = np.concatenate([np.append(end, tokens[-1, :-1])[None], tokens])
            state = np.zeros((HIDDEN, streams), np.float32)
            for start in range(0, len(tokens) - 1, WINDOW):
                window = tokens[start:start + WINDOW + 1]
                grads, state = self._gradients(window, state, end)
                done += 1
                for k, g in grads.items():
                    g /= window[1:].size
                    first, second = moment[k]
                    first += 0.1 * (g - first)
                    second += 0.01 * (g * g - second)
                    self.p[k] += (rate / (1 + (before + done) / 400) * (first / (1 - 0.9 ** done))
                                  / (np.sqrt(second / (1 - 0.99 ** done)) + 1e-6)).astype(np.float32)
        return learned, done

    def _inputs(self, words: np.ndarray) -> np.ndarray:
        """What each row of words brings to :meth:`step`."""
        return np.ascontiguousarray(self.p["inputs"][words].transpose(0, 2, 1))

    def _gradients(self, window: np.ndarray, state: np.ndarray, end: int) -> tuple[dict, np.ndarray]:
        """Gradients of a window of parallel streams, and the state after it."""
        kept, states = [], []
        inputs, goes_on = self._inputs(window[:-1]), (window != end).astype(np.float32)
        for x, same in zip(inputs, goes_on):
            state, memory = self.step(state * same, x)
            kept.append(memory)
            states.append(state)
        grads = {k: np.zeros_like(v) for k, v in self.p.items()}
        _, back = self.outputs(np.concatenate(states, 1), window[1:].ravel(), grads)
        later, to_inputs = np.zeros_like(state), np.empty_like(inputs)
        for t in range(len(kept) - 1, -1, -1):
            old, update, reset, new, u = kept[t]
            later = later + back[:, t * state.shape[1]:(t + 1) * state.shape[1]]
            changed = later * update
            d_new = changed * (1 - new * new)
            to_inputs[t] = np.concatenate([changed * (new - old) * (1 - update), d_new * u * reset * (1 - reset), d_new])
            inner = np.concatenate([to_inputs[t, :2 * HIDDEN], d_new * reset])
            grads["state"] += old @ inner.T
            later = (later - changed + self.p["state"] @ inner) * goes_on[t]
        order = np.argsort(window[:-1].ravel().astype(np.int16), kind="stable")
        words, starts = np.unique(window[:-1].ravel()[order], return_index=True)
        grads["inputs"][words] = np.add.reduceat(to_inputs.transpose(0, 2, 1).reshape(-1, 3 * HIDDEN)[order], starts)
        return grads, state

    def score(self, texts: list[np.ndarray], end: int) -> np.ndarray:
        """Log probability of each text of word numbers; the state goes on from window to window."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[k]) for k in order])
        total = np.zeros(len(texts))
        state, last = np.zeros((HIDDEN, len(texts)), np.float32), np.full(len(texts), end)
        for start in range(0, lengths.max(initial=0), SCORE_WINDOW):
            live = int(np.searchsorted(-lengths, -start, "left"))
            size = min(SCORE_WINDOW, int(lengths[0]) - start)
            window = np.full((size, live), end, np.int64)
            for column, k in enumerate(order[:live]):
                piece = texts[k][start:start + size]
                window[:len(piece), column] = piece
            state, last = state[:, :live], last[:live]
            inputs = self._inputs(np.concatenate([last[None], window[:-1]]))
            states, rows = [], []
            for t in range(size):
                n = int(np.searchsorted(-lengths, -(start + t), "left"))
                new, _ = self.step(state[:, :n], inputs[t, :, :n])
                state[:, :n], last[:n] = new, window[t, :n]
                states.append(new)
                rows.append(np.arange(n))
            rows = np.concatenate(rows)
            targets = np.concatenate([window[t, :s.shape[1]] for t, s in enumerate(states)])
            logs, _ = self.outputs(np.concatenate(states, 1), targets)
            total[:live] += np.bincount(rows, logs, live)
        out = np.zeros(len(texts))
        out[order] = total
        return out


class Numbered:
    """Word numbers: own words first, then the other frequent words, then all others as -1."""

    def __init__(self, frequent: list[tuple[bytes, int]]):
        self.number = {w: k for k, (w, _) in enumerate(frequent)}
        self.logs = np.log10(np.array([c for _, c in frequent] + [0.0]) + 1)
        own = CLASSES * CLASS_WORDS
        self.inputs = np.array([k if k < own else own + w[-1] for k, (w, _) in enumerate(frequent)] + [0], np.int64)

    def read(self, text: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Numbers of a text's words and its end, the network's inputs, and the words without a number."""
        words = text.lower().split()
        words.append(END)
        number = self.number.get
        numbers = np.array([number(w, -1) for w in words], np.int64)
        inputs, unknown = self.inputs[numbers], np.flatnonzero(numbers < 0)
        rare = [words[k] for k in unknown]
        inputs[unknown] = [CLASSES * CLASS_WORDS + w[-1] for w in rare]
        return numbers, inputs, rare


def _frequent(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """At most ``most`` words, the most frequent first.

    A histogram of the counts in fine steps tells how frequent a word has to be, so only the
    chosen words leave the tasks.
    """
    step = F.floor(16 * F.log2("c"))
    sizes, lowest, total = counts.groupBy(step.alias("step")).count().collect(), None, 0
    for size in sorted(sizes, reverse=True):
        total += size["count"]
        if total > most:
            break
        lowest = size["step"]
    if lowest is None:
        return []
    chosen = counts.filter(step >= lowest).collect()
    return sorted(((bytes(r.word), r.c) for r in chosen), key=lambda x: (-x[1], x[0]))


def _numbers(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(b, np.int16).astype(np.int64) for b in batch["inputs"].to_pylist()]


def learn(encoded: DataFrame, model: GatedModel, tokens: int, end: int) -> tuple[GatedModel, int]:
    """The network after learning once from each text of ``encoded``, in ``ROUNDS`` shares, and the tokens learned from.

    Only weights reach the driver, as one mean for each group of tasks.
    """
    def mean(found: list[tuple[int, int, np.ndarray]]) -> tuple[int, int, np.ndarray]:
        total = sum(n for n, _, _ in found)
        return total, max(steps for _, steps, _ in found), sum(w * np.float32(n / total) for n, _, w in found)

    def row(n: int, steps: int, weights: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([n]), pa.array([steps]), pa.array([weights.astype(np.float32).tobytes()], pa.binary())],
                                          ["tokens", "steps", "weights"])

    def read(n: int, steps: int, weights: bytes) -> tuple[int, int, np.ndarray]:
        return n, steps, np.frombuffer(weights, np.float32)

    def combine(batches):
        found = [read(*r.values()) for batch in batches for r in batch.to_pylist()]
        if found:
            yield row(*mean(found))

    schema, learned, before = "tokens long, steps long, weights binary", 0, 0
    tasks = max(1, min(encoded.rdd.getNumPartitions(), tokens // ROUNDS // TASK_TOKENS))
    for r in range(ROUNDS):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def train(batches, shared=shared, before=before):
            own = shared.value.with_weights(shared.value.weights())
            n, steps = own.fit((np.concatenate(_numbers(piece)) for batch in batches if batch.num_rows for piece in in_pieces([batch], PIECE_BYTES)), end, before)
            if n:
                yield row(n, steps, own.weights())

        share = encoded.filter(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == r).select("inputs")
        trained = share.coalesce(tasks).mapInArrow(train, schema)
        found = [read(*x) for x in trained.repartition(math.isqrt(tasks)).mapInArrow(combine, schema).collect()]
        if found:
            n, steps, weights = mean(found)
            model, learned, before = model.with_weights(weights), learned + n, before + steps
    return model, learned


def score_documents(docs: DataFrame, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Log probabilities (base 10) of every whole text.

    Counts and network cover all documents outside :func:`held_out_rows`.  Tokens are words between
    white space, A-Z in lower case, and one end.  Returns ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score`` (each token by its count plus one) and ``score`` (the model's).  Null
    and empty texts are an end alone.  Rows that share a ``doc_id`` are scored as one document of
    several texts; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    held_out = F.coalesce(held_out_rows(), F.lit(False))
    counts = stored(spark, _count_words(rows.filter(~held_out)), "word_counts")
    n, v = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    frequent = _frequent(counts, frequent_words)
    ends = counts.filter(F.col("word") == F.lit(END)).agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0]
    frequent, end = [(END, ends)] + [x for x in frequent if x[0] != END], 0
    own = np.array([c for _, c in frequent[:CLASSES * CLASS_WORDS]], float)
    rare, rare_words = n - own.sum(), max(0, v - len(own))
    numbering = spark.sparkContext.broadcast(Numbered(frequent))

    def encode(batches):
        numbered = numbering.value
        own, log_rare = CLASSES * CLASS_WORDS, np.log10(rare + rare_words + 1)
        for batch in in_pieces(batches):
            read = [numbered.read(t) for t in utf8(batch.column(1))]
            others = [numbers[(numbers < 0) | (numbers >= own)] for numbers, _, _ in read]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([inputs.astype(np.int16).tobytes() for _, inputs, _ in read], pa.binary()),
                pa.array([len(r[0]) for r in read], pa.int64()), pa.array([len(r[0]) - len(r[2]) for r in read], pa.int64()),
                pa.array([float(numbered.logs[r[0]].sum()) for r in read]),
                # Rare words have their chance within their class by count; counts of unnumbered words come by join.
                pa.array([float(numbered.logs[o].sum() - len(o) * log_rare) for o in others]),
                pa.array([[xxhash.xxh64_intdigest(w, 42) - (1 << 64) * (xxhash.xxh64_intdigest(w, 42) >> 63) for w in r[2]]
                          for r in read], pa.list_(pa.int64()))], ["doc_id", "inputs", "n_tokens", "n_known", "logs", "score", "rare"])

    encoded = stored(spark, rows.mapInArrow(
        encode, "doc_id long, inputs binary, n_tokens long, n_known long, logs double, score double, rare array<long>"), "encoded")
    model, _ = learn(encoded.filter(~held_out), GatedModel(own, int(rare)), n, end)
    network = spark.sparkContext.broadcast(model)

    def score(batches):
        for batch in in_pieces(batches, PIECE_BYTES):
            logs = network.value.score(_numbers(batch), end) / np.log(10)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "n_tokens", "n_known", "logs")), pa.array(logs + batch["score"].to_numpy())],
                                             ["doc_id", "n_tokens", "n_known", "logs", "score"])

    read = encoded.drop("rare").mapInArrow(score, "doc_id long, n_tokens long, n_known long, logs double, score double")
    seen = encoded.select("doc_id", F.explode("rare").alias("hash")).join(counts.select(F.xxhash64("word").alias("hash"), "c"), "hash")
    found = seen.groupBy("doc_id").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("c") + 1)).alias("more_logs"))
    texts = read.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "logs", "score")])
    more = F.coalesce("more_logs", F.lit(0.0))
    return texts.join(found, "doc_id", "left").select(
        "doc_id", held_out.alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * F.log10(F.lit(float(n + v + 1)))).alias("base_score"),
        (F.col("score") + more).alias("score"))
