"""Document quality by attention over passages.

A document is a bag of passages, of which only the bag has a label. Every
passage is described by its words, each of which stands for a fixed random direction,
and by how its words, signs and repeats look; gated attention learns which passages
matter, and the attention-weighted description is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.learning import adam, fold, labelled_texts, sigmoid
from shoplens.llm.storage import returns_memory
from shoplens.llm.words import NOT_SPACE, Piece, pieces, shingles, words

PASSAGE_WORDS = 64
#: Dimensions of a word's direction, a multiple of 8, and of a passage's description.
WORD_UNITS = 16
FEATURES = 12 + WORD_UNITS
ATTENTION_UNITS = 16
#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 8000

_UPPER, _DIGIT, _SENTENCE, _SIGN, _WIDE = (np.zeros(256, bool) for _ in range(5))
_UPPER[65:91] = True
_DIGIT[48:58] = True
_SENTENCE[[ord(c) for c in ".,;:!?'\"-()"]] = True
_SIGN[33:127] = True
_SIGN[48:58] = _SIGN[65:91] = _SIGN[97:123] = False
_SIGN &= ~_SENTENCE
_WIDE[128:] = True


def passages(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Row and description of every passage of at most PASSAGE_WORDS words.

    Rows without words get one passage of zeros.
    """
    found = words(piece, NOT_SPACE)
    count = np.bincount(found.row, minlength=len(piece))
    empty = np.flatnonzero(count == 0)
    out_rows, out = empty, np.zeros((len(empty), FEATURES))
    if len(found.row):
        within = np.arange(len(found.row)) - np.repeat(np.cumsum(count) - count, count)
        opens = np.flatnonzero(within % PASSAGE_WORDS == 0)
        n = np.diff(np.append(opens, len(found.row))).astype(float)
        first, last = found.start[opens], found.end[np.append(opens[1:], len(found.row)) - 1]
        size = (last - first).astype(float)

        def share(marked: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(marked[piece.text])])
            return (total[last] - total[first]) / size

        def mean(of_words: np.ndarray) -> np.ndarray:
            return np.add.reduceat(of_words.astype(float), opens) / n

        again = np.zeros(len(found.row), bool)
        again[1:] = (found.value[1:] == found.value[:-1]) & (found.row[1:] == found.row[:-1])
        _, value, at = shingles(found, 3)
        repeat = np.ones(len(found.row), bool)
        repeat[at[np.unique(value ^ found.row[at].astype(np.uint64), return_index=True)[1]]] = False
        known = np.zeros(len(found.row), bool)
        known[at] = True
        length = (found.end - found.start).astype(float)
        space = ~NOT_SPACE
        signs = np.unpackbits(found.value.view(np.uint8).reshape(-1, 8)[:, :WORD_UNITS // 8], axis=1)
        words_mean = np.add.reduceat(signs, opens, axis=0, dtype=np.int32) / n[:, None] - 0.5
        out = np.concatenate([out, np.column_stack([
            share(_UPPER), share(_DIGIT), share(_SENTENCE), share(_SIGN), share(_WIDE), share(space),
            mean(again), mean(repeat & known), mean(length) / 10, np.sqrt(mean(length ** 2)) / 10,
            mean(length <= 3), np.log1p(n) / 5, words_mean])])
        out_rows = np.concatenate([out_rows, found.row[opens]])
    order = np.argsort(out_rows, kind="stable")
    return out_rows[order], out[order]


@dataclass
class BagModel:
    """Gated attention: weight of a passage h ~ exp(w . (tanh(V h) * sigmoid(U h)))."""

    mean: np.ndarray
    spread: np.ndarray
    v: np.ndarray
    u: np.ndarray
    w: np.ndarray
    out: np.ndarray

    def scores(self, rows: np.ndarray, described: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score of every bag, and every passage's attention; ``rows`` ascend from 0 without gaps."""
        h = _encode((described - self.mean) / self.spread)
        weight, bag = _attend(rows, h, self.v, self.u, self.w)[:2]
        return sigmoid(bag @ self.out[:-1] + self.out[-1]), weight


def _encode(x: np.ndarray) -> np.ndarray:
    x = np.clip(x, -6, 6)
    return np.concatenate([x, np.abs(x), x * x / 6], axis=1)


def _attend(rows, h, v, u, w):
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    a, b = np.tanh(h @ v), sigmoid(h @ u)
    power = (a * b) @ w
    power = np.exp(power - np.maximum.reduceat(power, first)[rows])
    weight = power / np.add.reduceat(power, first)[rows]
    return weight, np.add.reduceat(weight[:, None] * h, first, axis=0), a, b, first


def fit(rows: np.ndarray, described: np.ndarray, label: np.ndarray, rounds: int = 150) -> BagModel:
    """Learn attention and score together from the bags' labels."""
    mean, spread = described.mean(0), described.std(0) + 1e-3
    h = _encode((described - mean) / spread)
    start = np.random.default_rng(0)
    v, u = (start.normal(0, 0.2, (h.shape[1], ATTENTION_UNITS)) for _ in range(2))
    w, out = start.normal(0, 0.2, ATTENTION_UNITS), np.zeros(h.shape[1] + 1)

    def gradient(v, u, w, out):
        weight, bag, a, b, first = _attend(rows, h, v, u, w)
        miss = (sigmoid(bag @ out[:-1] + out[-1]) - label) / len(label)
        pull = h @ out[:-1]
        power = miss[rows] * weight * (pull - np.add.reduceat(weight * pull, first)[rows])
        gate = power[:, None] * w
        return [h.T @ (gate * b * (1 - a * a)) + 1e-4 * v, h.T @ (gate * a * b * (1 - b)) + 1e-4 * u,
                (a * b).T @ power + 1e-4 * w, np.append(bag.T @ miss, miss.sum()) + 1e-4 * out]

    adam([v, u, w, out], gradient, rounds)
    return BagModel(mean, spread, v, u, w, out)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch.column(0)):
            rows, described = passages(piece)
            borders = np.searchsorted(rows, np.arange(len(piece)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.tobytes() for x in np.split(described, borders[1:])], pa.binary()),
                 batch.column(1).slice(piece.first, len(piece))], ["passages", "label"])


def learn_quality(documents: DataFrame, labels: DataFrame, label: str = "quality",
                  most: int = TRAINING_DOCUMENTS) -> BagModel | None:
    """Fit on at most ``most`` rows of ``labels``; None if they don't hold both classes."""
    bags = labelled_texts(documents, labels, label, most).selectExpr("text", "double(label) label") \
        .mapInArrow(_describe, "passages binary, label double").toPandas()
    if bags["label"].nunique() < 2:
        return None
    described = [np.frombuffer(x).reshape(-1, FEATURES) for x in bags["passages"]]
    rows = np.repeat(np.arange(len(described)), [len(x) for x in described])
    return fit(rows, np.concatenate(described), bags["label"].to_numpy())


def _scores(texts: pa.Array, model: BagModel | None) -> tuple[np.ndarray, np.ndarray]:
    """Every text's score and the largest attention that one of its passages gets."""
    score, top = [np.zeros(0)], [np.zeros(0)]
    for piece in pieces(texts):
        if model is None:
            score.append(np.full(len(piece), 0.5))
            top.append(np.zeros(len(piece)))
            continue
        rows, described = passages(piece)
        bags, weight = model.scores(rows, described)
        score.append(bags)
        top.append(np.maximum.reduceat(weight, np.flatnonzero(np.diff(rows, prepend=-1))))
    return np.concatenate(score), np.concatenate(top)


def _score(batches: Iterator[pa.RecordBatch], model: BagModel | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        score, top = _scores(batch.column("text"), model)
        yield pa.RecordBatch.from_arrays([*batch.drop_columns(["text"]).columns, pa.array(score), pa.array(top)],
                                         ["doc_id", "held_out", "score", "top_attention"])


@returns_memory
def _keep(batches: Iterator[pa.RecordBatch], model: BagModel | None, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(_scores(batch.column("text"), model)[0] >= threshold))


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document (doc_id, text) for quality as ``labels`` (doc_id, quality) mark it.

    A fifth of the documents, by the CRC-32 of their ids, is never learned from.
    Returns doc_id, held_out, score (0 to 1), predicted (1 from ``threshold``
    on) and top_attention, the largest share of one passage in the score. Null
    texts count as empty and are scored as such; without labels of both classes
    every score is 0.5. Repeated rows give repeated results.
    """
    model = learn_quality(documents, labels.where(~fold(5, 0)))
    return (documents.select("doc_id", fold(5, 0).alias("held_out"), "text")
            .mapInArrow(partial(_score, model=model),
                        "doc_id long, held_out boolean, score double, top_attention double")
            .selectExpr("doc_id", "held_out", "score", f"int(score >= {threshold}) predicted", "top_attention"))


def good_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents, with all their columns, that ``quality_scores`` gives at least ``threshold``."""
    model = learn_quality(documents, labels.where(~fold(5, 0)))
    return documents.mapInArrow(partial(_keep, model=model, threshold=threshold), documents.schema)
