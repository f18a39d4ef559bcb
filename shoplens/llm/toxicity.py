"""Toxic clauses by a weighted finite-state grammar.

Word stems that labelled toxic documents use are insults, or threats if a person
addressed mostly follows them ("... you"). Short word lists give further threats,
the people addressed, negation and reported speech. Five transducers, one per
theme, are composed into a single table that reads a clause's symbols. Its last
state names the clause's patterns, such as "insult, aimed at someone, not
negated", and each pattern weighs as much as its heaviest word. Weights of the
patterns are learned, and a document is scored by its matched clauses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.learning import adam, fold, labelled_texts, sigmoid
from shoplens.llm.words import ALPHANUMERIC, Hasher, Piece, Words, lower_latin, pieces, words

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: What the negation transducer writes for an insult or threat within its reach.
NEGATED_INSULT, NEGATED_THREAT = 6, 7

#: Words in English, German, French and Spanish that set a theme.
THEME_WORDS = {
    THREAT: "kill hurt destroy beat stab shoot töten umbringen schlagen tuer frapper détruire matar golpear destruir",
    TARGET: "you your yours they them people du dich dir ihr euch tu toi vous ils eux tú ti usted ustedes ellos",
    NEGATION: "not never no isn aren nicht kein keine niemals pas jamais aucun nunca jamás ningún",
    REPORT: "said says quoted wrote claimed reported sagte schrieb berichtete dit écrit rapporté dijo escribió",
}
#: Bytes of a word's start that can be an insult's stem; the whole word counts too.
STEM_BYTES = range(4, 9)
#: Labelled documents that stems and weights are learned from, and stems kept, at most.
TRAINING_DOCUMENTS, MOST_STEMS = 12_000, 20_000
NEGATION_REACH = 3

_BORDER = np.zeros(256, bool)
_BORDER[[ord(c) for c in ".,;:!?\n"]] = True


def _negation(state: int, read: int) -> tuple[int, int]:
    """Counts down from a negation, and marks insults and threats until it ends."""
    state = NEGATION_REACH if read == NEGATION else max(0, state - 1)
    return state, {INSULT: NEGATED_INSULT, THREAT: NEGATED_THREAT}.get(read, read) if state else read


def _noted(*symbols: int):
    """A transducer that remembers which of its symbols the clause had, and passes all on."""
    def step(state: int, read: int) -> tuple[int, int]:
        return state | (1 << symbols.index(read) if read in symbols else 0), read
    return range(1 << len(symbols)), step


def compose(*transducers) -> tuple[np.ndarray, np.ndarray, list[tuple[int, ...]]]:
    """One table [state, symbol] -> state and one [state, symbol] -> symbol written, for
    transducers of which each reads what the one before writes."""
    states = list(product(*(own for own, _ in transducers)))
    number = {state: k for k, state in enumerate(states)}
    following, written = np.zeros((2, len(states), 6), np.int64)
    for k, state in enumerate(states):
        for symbol in range(6):
            read, after = symbol, []
            for own, (_, step) in zip(state, transducers):
                own, read = step(own, read)
                after.append(own)
            following[k, symbol], written[k, symbol] = number[tuple(after)], read
    return following, written, states


_NEXT, _WRITTEN, _STATES = compose(
    (range(NEGATION_REACH + 1), _negation), _noted(INSULT, NEGATED_INSULT), _noted(THREAT, NEGATED_THREAT),
    _noted(TARGET), _noted(REPORT))
#: Patterns: threat or insult, aimed, negated, reported.
PATTERNS = 16


def _patterns(insult: int, threat: int, aimed: int, reported: int) -> list[tuple[int, int]]:
    """The patterns that a clause's last state stands for, each with the symbol that weighs it."""
    kinds = [(0, INSULT, insult & 1), (2, NEGATED_INSULT, insult & 2), (8, THREAT, threat & 1),
             (10, NEGATED_THREAT, threat & 2)]
    return [(kind + 4 * aimed + reported, symbol) for kind, symbol, had in kinds if had]


_ENDS = [_patterns(*state[1:]) for state in _STATES]


def match_clause(symbols: list[int], weights: list[float]) -> np.ndarray:
    """Weight of the heaviest match of each pattern in a clause's symbols."""
    state, heaviest = 0, [0.0] * 8
    for symbol, weight in zip(symbols, weights):
        written = _WRITTEN[state, symbol]
        state = _NEXT[state, symbol]
        heaviest[written] = max(heaviest[written], weight)
    out = np.zeros(PATTERNS)
    for pattern, symbol in _ENDS[state]:
        out[pattern] = heaviest[symbol]
    return out


def _stem_hashes(piece: Piece):
    """The words of a piece, and per stem length the words long enough and their stems' hashes."""
    hasher = Hasher(lower_latin(piece.text), fold=False)
    found = words(piece, ALPHANUMERIC, hasher)
    stems = [(np.arange(len(found.row)), found.value + np.uint64(1))]
    for length in STEM_BYTES:
        long = np.flatnonzero(found.end - found.start > length)
        stems.append((long, hasher(found.start[long], found.start[long] + length)))
    return found, stems


def _clauses(piece: Piece, found: Words) -> np.ndarray:
    """A number per word that rises at every border of clauses and every new row."""
    return np.cumsum(_BORDER[piece.text])[found.start] + found.row


def _hashes(text: str) -> np.ndarray:
    piece = next(pieces(pa.array([text])))
    return words(piece, ALPHANUMERIC, Hasher(lower_latin(piece.text), fold=False)).value


_THEMES = {int(h): symbol for symbol, text in THEME_WORDS.items() for h in _hashes(text)}


@dataclass
class Grammar:
    """Learned stems by hash with their weights and symbols, and the weights of the patterns."""

    stems: np.ndarray
    weights: np.ndarray
    symbols: np.ndarray
    patterns: np.ndarray

    def __post_init__(self):
        self.themes = np.array(sorted(_THEMES), np.uint64)
        self.theme = np.array([_THEMES[int(h)] for h in self.themes])
        threats = self.themes[self.theme == THREAT]
        self.seen = np.zeros(1 << 20, bool)  # most words are ruled out here
        self.seen[np.concatenate([self.stems, threats + np.uint64(1)]) >> np.uint64(44)] = True

    def matches(self, piece: Piece) -> tuple[np.ndarray, np.ndarray]:
        """Per row each pattern's weight summed over clauses, its peak, and the sum for every
        hundred words; and the number of clauses that match any."""
        total, clauses = np.zeros((len(piece), 3 * PATTERNS)), np.zeros(len(piece), np.int64)
        found, stems = _stem_hashes(piece)
        heavy, symbol = np.zeros(len(found.row)), np.zeros(len(found.row), np.int64)
        hit = np.zeros(len(found.row), bool)
        for at, value in stems:
            maybe = np.flatnonzero(self.seen[value >> np.uint64(44)])
            hit[at[maybe]] = True
            if len(self.stems):
                place = np.minimum(np.searchsorted(self.stems, value[maybe]), len(self.stems) - 1)
                weight = np.where(self.stems[place] == value[maybe], self.weights[place], 0.0)
                more = weight > heavy[at[maybe]]
                heavy[at[maybe[more]]], symbol[at[maybe[more]]] = weight[more], self.symbols[place[more]]
        theme = np.zeros(len(found.row), np.int64)
        if hit.any():
            clause = _clauses(piece, found)
            of = np.unique(clause[hit])
            near = np.flatnonzero(of[np.minimum(np.searchsorted(of, clause), len(of) - 1)] == clause)
            place = np.minimum(np.searchsorted(self.themes, found.value[near]), len(self.themes) - 1)
            theme[near] = np.where(self.themes[place] == found.value[near], self.theme[place], OTHER)
            theme[near] = np.where(heavy[near] > 0, symbol[near], theme[near])
            for own in np.split(near, np.flatnonzero(np.diff(clause[near])) + 1):
                symbols = theme[own]
                if (symbols == INSULT).any() or (symbols == THREAT).any():
                    row = found.row[own[0]]
                    matched = match_clause(symbols.tolist(), np.maximum(heavy[own], 1.0).tolist())
                    total[row, :PATTERNS] += matched
                    total[row, PATTERNS:-PATTERNS] = np.maximum(total[row, PATTERNS:-PATTERNS], matched)
                    clauses[row] += 1
        hundreds = np.maximum(np.bincount(found.row, minlength=len(piece)) / 100, 1)
        total[:, -PATTERNS:] = total[:, :PATTERNS] / hundreds[:, None]
        return total, clauses

    def scores(self, total: np.ndarray) -> np.ndarray:
        return sigmoid(_saturate(total) @ self.patterns[:-1] + self.patterns[-1])


def _saturate(total: np.ndarray) -> np.ndarray:
    """The more clauses match already, the less one more adds; peaks count as they are."""
    counts = np.log1p(total)
    counts[:, PATTERNS:-PATTERNS] = total[:, PATTERNS:-PATTERNS]
    return counts


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every document's distinct stems, counted by label within the batch; aimed counts the toxic
    documents in which a person addressed follows the stem at once."""
    people = _hashes(THEME_WORDS[TARGET])
    for batch in batches:
        label = batch.column(1).to_numpy(zero_copy_only=False)
        for piece in pieces(batch.column(0)):
            found, stems = _stem_hashes(piece)
            if not len(found.row):
                continue
            clause = _clauses(piece, found)
            followed = np.append(np.isin(found.value[1:], people) & (clause[1:] == clause[:-1]), False)
            value = np.concatenate([v for _, v in stems])
            word = np.concatenate([at for at, _ in stems])
            order = np.lexsort((~followed[word], found.row[word], value))  # the followed one stands for its document
            value, row, followed = value[order], found.row[word[order]], followed[word[order]]
            new = np.ones(len(value), bool)
            new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
            value, followed, toxic = value[new], followed[new], label[piece.first + row[new]] == 1
            first = np.flatnonzero(np.diff(value, prepend=value[:1] + np.uint64(1)))
            bad, aimed = (np.add.reduceat(x.astype(np.int64), first) for x in (toxic, toxic & followed))
            yield pa.RecordBatch.from_arrays(
                [pa.array(value[first].view(np.int64)), pa.array(bad),
                 pa.array(np.diff(np.append(first, len(value))) - bad), pa.array(aimed)],
                ["stem", "toxic", "clean", "aimed"])


def _describe(batches: Iterator[pa.RecordBatch], grammar: Grammar) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch.column(0)):
            total, _ = grammar.matches(piece)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in total], pa.binary()),
                                              batch.column(1).slice(piece.first, len(piece))], ["patterns", "label"])


def learn_grammar(documents: DataFrame, labels: DataFrame, label: str = "toxic",
                  most: int = TRAINING_DOCUMENTS, most_stems: int = MOST_STEMS) -> Grammar:
    """Learn the ``most_stems`` heaviest stems and the pattern weights from at most ``most``
    rows of ``labels``.

    A stem is learned if enough toxic documents hold it, and far more of them than
    clean ones; its weight is the logarithm of that ratio. It is a threat if a person
    addressed follows it in more than half of its toxic documents, else an insult.
    """
    texts = labelled_texts(documents, labels, label, most).selectExpr("text", "bigint(label) label")
    sizes = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sum(n for k, n in sizes.items() if k != 1)
    none = np.zeros(0)
    if not toxic or not clean:
        return Grammar(none.astype(np.uint64), none, none.astype(np.int64), np.zeros(3 * PATTERNS + 1))
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    stems = (texts.mapInArrow(_count_stems, "stem long, toxic long, clean long, aimed long")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
                                F.sum("aimed").alias("aimed"))
             .where(F.col("toxic") >= max(3, 0.01 * toxic)).withColumn("weight", ratio).where("weight > 1.5")
             .orderBy(F.desc("weight"), "stem").limit(most_stems).toPandas())
    value = stems["stem"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(value)
    symbols = np.where(stems["aimed"] * 2 > stems["toxic"], THREAT, INSULT)
    grammar = Grammar(value[order], stems["weight"].to_numpy(float)[order], symbols[order], np.zeros(3 * PATTERNS + 1))
    found = texts.mapInArrow(partial(_describe, grammar=grammar), "patterns binary, label long").toPandas()
    x = _saturate(np.stack([np.frombuffer(p) for p in found["patterns"]]))
    y = (found["label"] == 1).to_numpy(float)

    def gradient(w):
        miss = (sigmoid(x @ w[:-1] + w[-1]) - y) / len(y)
        return [np.append(x.T @ miss + 1e-3 * w[:-1], miss.sum())]

    adam([grammar.patterns], gradient, 600, 0.05)
    return grammar


def _score(batches: Iterator[pa.RecordBatch], grammar: Grammar) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores, clauses = [np.zeros(0)], [np.zeros(0, np.int64)]
        for piece in pieces(batch.column("text")):
            total, matched = grammar.matches(piece)
            scores.append(grammar.scores(total))
            clauses.append(matched)
        yield pa.RecordBatch.from_arrays(
            [*batch.drop_columns(["text"]).columns, pa.array(np.concatenate(scores)),
             pa.array(np.concatenate(clauses))], ["doc_id", "held_out", "score", "clauses"])


def toxicity_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score every document (doc_id, text) for toxicity as ``labels`` (doc_id, toxic) mark it.

    A fifth of the documents, by the CRC-32 of their ids, is never learned from.
    Returns doc_id, held_out, score (0 to 1), predicted (1 from ``threshold``
    on) and clauses, how many clauses match a pattern. Null and empty texts
    match nothing; without labels of both classes every score is 0.5, and
    predicted follows. Repeated rows give repeated results.
    """
    grammar = learn_grammar(documents, labels.where(~fold(5, 0)))
    return (documents.select("doc_id", fold(5, 0).alias("held_out"), "text")
            .mapInArrow(partial(_score, grammar=grammar), "doc_id long, held_out boolean, score double, clauses long")
            .selectExpr("doc_id", "held_out", "score", f"int(score >= {threshold}) predicted", "clauses"))
