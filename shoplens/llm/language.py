"""The languages of a document as a mixture.

Every word has a likelihood under each language from its letter n-grams.
Expectation-maximisation finds the shares of the languages that explain a
document's words best; a penalty for each further language decides how many
of them the document is said to be written in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.learning import fold, labelled_texts
from shoplens.llm.storage import returns_memory
from shoplens.llm.words import LETTER, Piece, lower_latin, pieces, words

GRAM_BYTES, TABLE_BITS = 4, 16
#: Documents that the n-gram counts come from, at most, and tasks that count them.
TRAINING_DOCUMENTS, COUNTING_TASKS = 20_000, 8
#: Log-likelihood that a further language must add, times the logarithm of the number of words.
PENALTY = 2.0
UNKNOWN = "und"


def grams(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Table place of the n-gram from each byte, and row, start and end of each word.

    Anything but letters counts as a blank, and rows are set apart by blanks. A
    word's n-grams start with the blank before it.
    """
    row = np.repeat(np.arange(len(piece)), np.diff(piece.offsets))
    spaced = np.full(len(piece.text) + GRAM_BYTES * (len(piece) + 1), 32, np.uint8)
    text = lower_latin(piece.text)
    spaced[np.arange(len(text)) + GRAM_BYTES * (row + 1)] = np.where(LETTER[text], text, 32)
    offsets = piece.offsets + GRAM_BYTES * np.arange(1, len(piece) + 2)
    code = spaced[:-GRAM_BYTES + 1].astype(np.uint32)
    for k in range(1, GRAM_BYTES):
        code |= spaced[k:len(spaced) - GRAM_BYTES + 1 + k].astype(np.uint32) << np.uint32(8 * k)
    place = (code * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS)
    found = words(Piece(piece.first, spaced, offsets), LETTER, _no_hash)
    return place, found.row, found.start, found.end


def _no_hash(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return start


@dataclass
class LanguageModel:
    """Logarithm of each n-gram's probability in each language, one column per language."""

    languages: list[str]
    logs: np.ndarray

    def mixtures(self, piece: Piece) -> tuple[np.ndarray, np.ndarray]:
        """Per row the shares of the languages after selection; zeros for rows without letters."""
        place, row, start, end = grams(piece)
        rows, kinds = len(piece), len(self.languages)
        if not len(row):
            return np.zeros((rows, kinds)), np.zeros(rows, np.int64)
        total = np.zeros((len(place) + 1, kinds))
        np.cumsum(self.logs[place], axis=0, out=total[1:])
        likelihood = total[end] - total[start - 1]
        best = likelihood.max(1, keepdims=True)
        likelihood = np.exp(likelihood - best)
        first = np.flatnonzero(np.diff(row, prepend=-1))
        present = row[first]
        bag = np.searchsorted(present, row)
        count = np.diff(np.append(first, len(row)))[:, None]

        def climb(share: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
            for _ in range(steps):
                part = likelihood * share[bag]
                part /= part.sum(1, keepdims=True) + 1e-300
                share = np.add.reduceat(part, first, axis=0) / count
            return share, np.add.reduceat(np.log((likelihood * share[bag]).sum(1) + 1e-300), first)

        share, _ = climb(np.full((len(present), kinds), 1.0 / kinds), 8)
        rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1, kind="stable")
        chosen, value = np.zeros_like(share), np.full(len(present), -np.inf)
        for size in range(1, kinds + 1):
            penalty = PENALTY * size * np.log(count[:, 0] + 1)
            if (value >= -penalty).all():  # no fit is above 0, so further languages can't pay
                break
            some = np.where(rank < size, share + 1e-6, 0.0)
            some, fit = climb(some / some.sum(1, keepdims=True), 2 if size > 1 else 0)
            fit = fit - penalty
            better = fit > value
            chosen[better], value[better] = some[better], fit[better]
        out = np.zeros((rows, kinds))
        out[present] = chosen
        return out, np.bincount(row, minlength=rows)


@returns_memory
def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for piece in pieces(batch.column(0)):
            place, row, start, end = grams(piece)
            inside = np.zeros(len(place) + 1, np.int64)
            np.add.at(inside, start - 1, 1)
            np.add.at(inside, end, -1)
            inside = np.cumsum(inside)[:-1] > 0
            of = np.searchsorted(piece.offsets + GRAM_BYTES * np.arange(1, len(piece) + 2),
                                 np.arange(len(place)) + 1, "right") - 1
            names = batch.column(1).slice(piece.first, len(piece)).to_pylist()
            for name in set(names):
                own = np.array([x == name for x in names])[np.clip(of, 0, len(piece) - 1)] & inside
                counts.setdefault(name, np.zeros(1 << TABLE_BITS, np.int64))
                counts[name] += np.bincount(place[own], minlength=1 << TABLE_BITS)
    if counts:
        yield pa.RecordBatch.from_arrays([pa.array(list(counts)), pa.array([c.tobytes() for c in counts.values()],
                                                                           pa.binary())], ["lang", "counts"])


def learn_languages(documents: DataFrame, most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Count the n-grams of at most ``most`` documents (doc_id, text, lang) per language."""
    texts = labelled_texts(documents, documents.select("doc_id", "lang"), "lang", most)
    counts: dict[str, np.ndarray] = {}
    for r in texts.repartition(COUNTING_TASKS).mapInArrow(_count, "lang string, counts binary").collect():
        counts[r.lang] = counts.get(r.lang, 0) + np.frombuffer(r.counts, np.int64)
    languages = sorted(counts)
    logs = [np.log((counts[x] + 0.1) / (counts[x].sum() + 0.1 * (1 << TABLE_BITS))) for x in languages]
    return LanguageModel(languages, np.stack(logs, axis=1) if logs else np.zeros((1 << TABLE_BITS, 0)))


def _languages(texts: pa.Array, model: LanguageModel) -> tuple[list[str], list[float], list[list[str]]]:
    """Every text's main language, its share, and all languages."""
    names, scores, sets = [], [], []
    for piece in pieces(texts):
        share, n_words = model.mixtures(piece) if model.languages else (None, np.zeros(len(piece)))
        for i in range(len(piece)):
            text = piece.text[piece.offsets[i]:piece.offsets[i + 1]]
            lettered = n_words[i] and (bool((LETTER[text] & (text < 128)).any())
                                       or any(map(str.isalpha, text.tobytes().decode())))
            top = int(share[i].argmax()) if lettered else None
            names.append(UNKNOWN if top is None else model.languages[top])
            scores.append(0.0 if top is None else float(share[i, top]))
            sets.append([] if top is None else [model.languages[k] for k in np.argsort(-share[i], kind="stable")
                                                if share[i, k] > 0])
    return names, scores, sets


@returns_memory
def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, scores, sets = _languages(batch.column("text"), model)
        yield pa.RecordBatch.from_arrays(
            [*batch.drop_columns(["text"]).columns, pa.array(names, pa.string()),
             pa.array(scores, pa.float64()), pa.array(sets, pa.list_(pa.string()))],
            ["doc_id", "held_out", "lang_pred", "score", "languages"])


def document_languages(documents: DataFrame) -> DataFrame:
    """Predict every document's language from texts whose ``lang`` is known.

    Takes doc_id, text and lang. A quarter of the documents, by the CRC-32 of
    their ids, is never learned from. Returns doc_id, held_out, lang_pred (the
    language with the largest share), score (that share), and languages, all
    those the text is written in, largest share first. Texts that are null or
    have no letter, or any text if no language is known, give 'und' and 0.
    """
    model = learn_languages(documents.where(~fold(4, 2)))
    return documents.select("doc_id", fold(4, 2).alias("held_out"), "text").mapInArrow(
        partial(_predict, model=model),
        "doc_id long, held_out boolean, lang_pred string, score double, languages array<string>")


@returns_memory
def _keep(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array([name != UNKNOWN for name in _languages(batch.column("text"), model)[0]], pa.bool_()))


def documents_in_known_languages(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose language ``document_languages`` can tell."""
    model = learn_languages(documents.where(~fold(4, 2)))
    return documents.mapInArrow(partial(_keep, model=model), documents.schema)
