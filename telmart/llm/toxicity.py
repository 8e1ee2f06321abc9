"""Toxic spans by a linear-chain conditional random field.

Labels exist for documents, not for tokens.  Words and word beginnings that occur mostly in
documents labelled toxic mark the tokens to learn from; each token becomes a symbol for how
strong that association is.  A two-state conditional random field learns from these
sequences how toxic tokens look and follow each other.  Its forward-backward marginals give the
offending spans and, summed up and calibrated on the labelled documents, a score.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telmart.llm.decontaminate import words
from telmart.llm.text import in_pieces, stored, utf8

# Labelled documents that the lexicon and the field learn from, at most.
LABELLED_ROWS = 20_000
FIELD_ROWS = 2_000
LEXICON_WORDS = 50_000
START_BYTES = 6
# Steps of log odds that tell symbols 1, 2, ... apart; weaker words are symbol 0.
STEPS = np.array([1.0, 2.0, 3.0, 4.0, 5.0])
TOXIC_SYMBOL = 3
CUT = 0.3
SPAN_MARGINAL = 0.5
CACHED_WORDS = 500_000
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPANS = "array<struct<start:int,end:int>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def word_forms(word: bytes) -> list[bytes]:
    """What the lexicon knows of a word: itself and how it begins."""
    return [word, b"^" + word[:START_BYTES]] if len(word) > START_BYTES else [word]


class Lexicon(dict):
    """The symbol of each word, from how many documents and toxic ones hold its forms."""

    def __init__(self, counts: dict[bytes, tuple[int, int]], n_docs: int, n_toxic: int):
        super().__init__()
        self.counts, self.base = counts, (n_toxic + 1) / (n_docs + 2)

    def symbol(self, word: bytes, own: int | None = None) -> int:
        """``own``: the label of the document that asks, if it was counted; it is left out."""
        for form in word_forms(word):
            if form in self.counts:
                n, toxic = self.counts[form]
                if own is not None:
                    n, toxic = n - 1, toxic - own
                odds = (toxic + self.base) / (n - toxic + 1 - self.base) * (1 - self.base) / self.base
                return int(np.searchsorted(STEPS, np.log(odds), "right"))
        return 0

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        symbol = self[word] = self.symbol(word)
        return symbol


class ToxicField:
    """A chain of clean and toxic tokens; symbol 0 is the background."""

    def __init__(self):
        self.emit = np.linspace(-6.0, 2.0, len(STEPS) + 1)
        self.move = np.zeros((2, 2))

    def fit(self, sequences: list[np.ndarray], tokens: list[np.ndarray], rounds: int = 40, size: int = 32):
        """Maximise the likelihood of ``tokens`` (0 or 1) given ``sequences`` of symbols."""
        # Most pieces are plain background; equal ones are learned from once, with their count.
        pieces = Counter((s[k:k + size].tobytes(), t[k:k + size].tobytes())
                         for s, t in zip(sequences, tokens) for k in range(0, len(s), size))
        if not pieces:
            return self
        x = np.zeros((size, len(pieces)), np.int64)
        y, real, times = np.zeros_like(x), np.zeros(x.shape, bool), np.array(list(pieces.values()), float)
        for k, (s, t) in enumerate(pieces):
            x[:len(s), k], y[:len(t), k], real[:len(s), k] = np.frombuffer(s, np.int8), np.frombuffer(t, bool), True
        times = np.broadcast_to(times, x.shape)
        follow = real[1:]
        seen = np.bincount(x[real], times[real], len(self.emit))
        emit_seen = np.bincount(x[real], (y * times)[real], len(self.emit))
        move_seen = np.array([[times[1:][(y[:-1] == a) & (y[1:] == b) & follow].sum() for b in (0, 1)] for a in (0, 1)])
        for _ in range(rounds):
            potential = np.stack([np.zeros(x.shape), self.emit[x]], -1)
            potential = np.exp(potential - potential.max(-1, keepdims=True))
            potential[~real] = 1
            step = np.exp(self.move)
            ahead, back = np.empty_like(potential), np.ones_like(potential)
            ahead[0] = step[0] * potential[0]
            for t in range(1, size):
                a = ahead[t - 1] @ step * potential[t]
                ahead[t] = a / a.sum(-1, keepdims=True)
            for t in range(size - 2, -1, -1):
                b = (back[t + 1] * potential[t + 1]) @ step.T
                back[t] = np.where(follow[t, :, None], b / b.sum(-1, keepdims=True), 1)
            marginal = ahead * back
            marginal /= marginal.sum(-1, keepdims=True)
            pair = ahead[:-1, :, :, None] * step * (potential[1:] * back[1:])[:, :, None, :]
            pair = np.einsum("nij,n->ij", (pair / pair.sum((-2, -1), keepdims=True))[follow], times[1:][follow])
            expected = np.bincount(x[real], (marginal[..., 1] * times)[real], len(self.emit))
            spread = np.bincount(x[real], (marginal[..., 1] * marginal[..., 0] * times)[real], len(self.emit))
            # Newton steps by symbol, held back where there is little to learn from.
            self.emit += np.clip((emit_seen - expected - 0.02 * self.emit) / (spread + 0.02 + 0.01 * np.sqrt(seen)), -1, 1)
            self.move += np.clip((move_seen - pair - 0.1 * self.move) / (np.minimum(move_seen, pair) + 10), -0.3, 0.3) * 0.5
        return self

    def marginals(self, places: list[np.ndarray], symbols: list[np.ndarray], lengths: np.ndarray) -> list[np.ndarray]:
        """Chance that each token at ``places`` is toxic; all other tokens are background.

        A stretch of background tokens is one power of the same 2 x 2 matrix, so a text costs
        as many steps as it has tokens that stand out.
        """
        step = np.exp(self.move)
        values, vectors = np.linalg.eig(step * np.exp([0, self.emit[0]]))
        inverse, ratio = np.linalg.inv(vectors), values / np.abs(values).max()

        def background(n: np.ndarray) -> np.ndarray:
            return np.einsum("ij,nj,jk->nik", vectors, ratio ** n[:, None], inverse).clip(1e-300)

        out: list[np.ndarray] = [np.zeros(0)] * len(places)
        order = sorted(range(len(places)), key=lambda k: len(places[k]))
        order = order[next((k for k, d in enumerate(order) if len(places[d])), len(order)):]
        for block in (order[k:k + 512] for k in range(0, len(order), 512)):
            n = np.array([len(places[d]) for d in block])
            most = n.max()
            at, x = np.zeros((most + 2, len(block)), np.int64), np.zeros((most + 1, len(block)), np.int64)
            for k, d in enumerate(block):
                at[1:n[k] + 1, k], at[n[k] + 1:, k], x[:n[k], k] = places[d] + 1, lengths[d] + 1, symbols[d]
            gaps = np.maximum(at[1:] - at[:-1] - 1, 0)
            potential = np.stack([np.ones(x.shape), np.exp(self.emit[x])], -1)
            ahead, back = np.empty((most, len(block), 2)), np.empty((most, len(block), 2))
            state = np.tile([1.0, 0.0], (len(block), 1))  # a text starts clean
            for t in range(most):
                state = np.einsum("ni,nij->nj", state, background(gaps[t])) @ step * potential[t]
                state = ahead[t] = state / np.abs(state).sum(-1, keepdims=True)
            state = np.ones((len(block), 2))
            for t in range(most - 1, -1, -1):
                inside = t < n - 1
                after = np.where(inside[:, None], (state * potential[t + 1]) @ step.T, 1.0)
                state = np.einsum("nij,nj->ni", background(np.where(t < n, gaps[t + 1], 0)), after)
                state = back[t] = state / state.sum(-1, keepdims=True)
            both = ahead * back
            toxic = both[..., 1] / both.sum(-1)
            for k, d in enumerate(block):
                out[d] = toxic[:n[k], k]
        return out


def evidence(marginals: list[np.ndarray]) -> np.ndarray:
    """What the score sees of each document: constant, summed and strongest evidence."""
    total = [-np.log1p(-m.clip(0, 1 - 1e-9)).sum() for m in marginals]
    return np.stack([np.ones(len(total)), np.log1p(total), [m.max(initial=0) for m in marginals]], 1)


def fit_scale(seen: np.ndarray, toxic: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression of the labels on the evidence, slightly held back."""
    weights, keep = np.zeros(seen.shape[1]), np.eye(seen.shape[1]) * 0.1
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-seen @ weights))
        slope = seen.T @ (toxic - chance) - keep @ weights
        weights += np.linalg.solve((seen.T * (chance * (1 - chance))) @ seen + keep, slope).clip(-2, 2)
    return weights


def _count_forms(labelled: DataFrame) -> dict[bytes, tuple[int, int]]:
    """Documents and toxic documents with each word form that matters."""
    def count(batches):
        for batch in in_pieces(batches):
            n, toxic = Counter(), Counter()
            for text, label in zip(utf8(batch["text"]), batch["toxic"].to_pylist()):
                forms = {f for w in set(words(text)) for f in word_forms(w)}
                n.update(forms)
                if label:
                    toxic.update(forms)
            yield pa.RecordBatch.from_arrays(
                [pa.array(n, pa.binary()), pa.array(n.values(), pa.int64()), pa.array([toxic[f] for f in n], pa.int64())],
                ["form", "n", "toxic"])

    counts = labelled.mapInArrow(count, "form binary, n long, toxic long").groupBy("form").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).filter("n > 1")
    top = counts.orderBy((2 * F.col("toxic") < F.col("n")), F.desc("n"), "form").limit(LEXICON_WORDS)
    return {bytes(f): (n, t) for f, n, t in top.collect()}


def learn(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS,
          field_rows: int = FIELD_ROWS) -> tuple[Lexicon, ToxicField, np.ndarray]:
    """Lexicon, field and score weights from at most ``labelled_rows`` labelled documents."""
    known = labels.filter("toxic is not null and doc_id is not null").groupBy(
        F.col("doc_id").cast("long").alias("_id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    known = known.orderBy(F.xxhash64("_id"), "_id").limit(labelled_rows)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    labelled = stored(docs.sparkSession, texts.join(F.broadcast(known), F.col("doc_id") == F.col("_id")).drop("_id"), "labelled")
    n, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    lexicon = Lexicon(_count_forms(labelled), n, toxic)

    def read(batches):
        for batch in in_pieces(batches):
            rows = []
            for text, label in zip(utf8(batch["text"]), batch["toxic"].to_pylist()):
                own: dict[bytes, int] = {}
                symbols = [own[w] if w in own else own.setdefault(w, lexicon.symbol(w, label)) for w in words(text)]
                rows.append(np.array(symbols, np.int8).tobytes())
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(rows, pa.binary())], ["toxic", "symbols"])

    drawn = labelled.orderBy(F.xxhash64("doc_id"), "text").limit(field_rows)
    rows = drawn.select("text", "toxic").mapInArrow(read, "toxic int, symbols binary").collect()
    sequences, truth = [np.frombuffer(r.symbols, np.int8) for r in rows], np.array([r.toxic for r in rows], float)
    field = ToxicField().fit(sequences, [(s >= TOXIC_SYMBOL) & bool(t) for s, t in zip(sequences, truth)])
    places = [np.flatnonzero(s) for s in sequences]
    found = field.marginals(places, [s[p] for s, p in zip(sequences, places)], np.array([len(s) for s in sequences]))
    return lexicon, field, fit_scale(evidence(found), truth) if len(truth) else np.zeros(3)


def _spans(text: bytes, toxic: np.ndarray) -> list[dict]:
    """Code point ranges of the words numbered in ``toxic``."""
    chosen = set(toxic.tolist())
    return [{"start": m.start(), "end": m.end()} for k, m in enumerate(_WORD.finditer(text.decode("utf-8", "replace"))) if k in chosen]


def _score(docs: DataFrame, model: tuple[Lexicon, ToxicField, np.ndarray], keep: list[str]) -> DataFrame:
    """The columns ``keep`` with ``_score`` and ``_spans``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        lexicon, field, weights = shared.value
        for batch in in_pieces(batches):
            texts = utf8(batch["text"].cast(pa.string()))
            places, symbols, lengths = [], [], []
            for text in texts:
                row = np.array([lexicon[w] for w in words(text)], np.int8)
                places.append(np.flatnonzero(row))
                symbols.append(row[places[-1]])
                lengths.append(len(row))
            found = field.marginals(places, symbols, np.array(lengths, np.int64))
            scores = 1 / (1 + np.exp(-evidence(found) @ weights))
            spans = [_spans(t, p[m >= SPAN_MARGINAL]) if (m >= SPAN_MARGINAL).any() else []
                     for t, p, m in zip(texts, places, found)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(scores), pa.array(spans, _SPANS)],
                                             [*keep, "_score", "_spans"])

    added = StructType.fromDDL(f"_score double, _spans {SPANS}").fields
    return docs.mapInArrow(score, StructType([docs.schema[c] for c in keep] + added))


def _learnable(held_out: Column, labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", "toxic").filter(~F.coalesce(held_out, F.lit(False)))


def held_out_rows() -> Column:
    """A quarter of all document ids, never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def score_toxicity(docs: DataFrame, labels: DataFrame, cut: float = CUT) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted, spans``.

    ``labels`` has ``doc_id, toxic`` (1 or 0); rows of :func:`held_out_rows` are not learned from, the
    highest label of a repeated id counts.  ``score`` is the chance of label 1, ``predicted`` is 1 from
    ``cut`` on and ``spans`` are the code point ranges of offending words.  Null and empty
    texts get the score of a text without evidence; without labels every score is one half.
    Rows are scored one by one, repeated or not; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    model = learn(rows, _learnable(held_out_rows(), labels))
    return _score(rows, model, ["doc_id"]).select(
        "doc_id", F.coalesce(held_out_rows(), F.lit(False)).alias("held_out"), F.col("_score").alias("score"),
        (F.col("_score") >= cut).cast("int").alias("predicted"), F.col("_spans").alias("spans"))


def remove_toxic(docs: DataFrame, labels: DataFrame, cut: float = CUT) -> DataFrame:
    """The documents that score below ``cut``, with all their columns; without labels, all."""
    model = learn(docs, _learnable(held_out_rows(), labels))
    if not model[2].any():
        return docs
    return _score(docs, model, docs.columns).filter(F.col("_score") < cut).select(docs.columns)
