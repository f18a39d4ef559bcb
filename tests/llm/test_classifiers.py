"""Held-out accuracy of the learned operators, and their answers on odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import zlib

import pytest

from shoplens.llm import language, quality, toxicity

SYLLABLES = {"aa": "ka lo mi ne ta", "bb": "sch ung ver ich ein", "cc": "eau que ois tre ent"}


def text_of(seed, lang="aa", n=120, noise=False, insults=()):
    pick = random.Random(seed)
    words = ["".join(pick.choices(SYLLABLES[lang].split(), k=pick.randint(1, 4))) for _ in range(n)]
    words = [w + "%%%" for w in words] if noise else words
    for insult in insults:
        words.insert(pick.randrange(n), insult)
    return " ".join(words) + "."


ODD = [(9001, None), (9002, ""), (9003, "123 !?"), (9004, "… — €"), (None, "ka lo"), (9001, None), (9005, "ka " * 50_000)]


def table(spark, rows, extra="score"):
    return spark.createDataFrame([(i, t, lang, 1.0) for i, t, lang in rows],
                                 f"doc_id long, text string, lang string, {extra} double")


@pytest.mark.parametrize("operator,label,threshold", [
    (quality.quality_scores, "quality", 0.3), (toxicity.toxicity_scores, "toxic", 0.5)])
def test_scores_on_held_out_documents(spark, operator, label, threshold):
    marked = {i: int(i % 3 == 0) for i in range(300)}
    rows = [(i, text_of(i, noise=label == "quality" and not y, insults=["vexoid", "vexoids"] if label == "toxic" and y else ()),
             "aa") for i, y in marked.items()]
    labels = spark.createDataFrame([*marked.items(), (None, 1), (5000, None)], f"doc_id long, {label} int")
    got = operator(table(spark, [*rows, *((i, t, None) for i, t in ODD)]), labels).collect()
    assert len(got) == len(rows) + len(ODD)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= threshold) for r in got)
    out = [r for r in got if r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert all(r.held_out for r in out)
    known = [r for r in out if r.doc_id in marked]
    assert sum(r.predicted == marked[r.doc_id] for r in known) >= 0.95 * len(known) > 20
    none = operator(table(spark, rows[:3]), labels.limit(0)).collect()
    assert {r.score for r in none} == {0.5}


def test_quality_by_words_alone(spark):
    """Good and bad texts that differ in no more than one frequent word of the same look."""
    marked = {i: i % 2 for i in range(300)}
    rows = [(i, " ".join(w if k % 4 else ("milo" if y else "nemi") for k, w in enumerate(text_of(i).split())), "aa")
            for i, y in marked.items()]
    got = quality.quality_scores(table(spark, rows), spark.createDataFrame([*marked.items()], "doc_id long, quality int"))
    out = [r for r in got.collect() if r.held_out]
    assert sum((r.score > 0.5) == marked[r.doc_id] for r in out) >= 0.95 * len(out) > 20


def test_languages_on_held_out_documents(spark):
    rows = [(i, text_of(i, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    mixed = text_of(1, "aa", 200) + " " + text_of(2, "cc", 100)
    docs = table(spark, [*rows, *((i, t, None) for i, t in ODD), (9100, mixed, None)])
    got = language.document_languages(docs).collect()
    assert len(got) == len(rows) + len(ODD) + 1
    of = dict((i, lang) for i, _, lang in rows)
    known = [r for r in got if r.doc_id in of and r.held_out]
    assert len(known) > 20 and all(r.lang_pred == of[r.doc_id] for r in known)
    by_id = {r.doc_id: r for r in got}
    assert [by_id[i].lang_pred for i in (9001, 9002, 9003, 9004)] == ["und"] * 4
    assert by_id[9005].lang_pred == "aa"
    assert by_id[9100].languages == ["aa", "cc"] and 0.5 < by_id[9100].score < 0.8
    kept = language.documents_in_known_languages(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) + 3


def test_texts_in_five_languages(spark, monkeypatch):
    monkeypatch.setitem(SYLLABLES, "dd", "zu wix yo xaz")
    monkeypatch.setitem(SYLLABLES, "ee", "gha bhu dhi pph")
    rows = [(i, text_of(i, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 30)]
    mixed = " ".join(text_of(k, lang, 100 + 50 * (lang == "aa")) for k, lang in enumerate(SYLLABLES))
    got = {r.doc_id: r for r in language.document_languages(table(spark, [*rows, (9100, mixed, None)])).collect()}
    assert sorted(got[9100].languages) == sorted(SYLLABLES)
    assert got[9100].lang_pred == "aa" and got[9100].score == pytest.approx(150 / 550, abs=0.03)
    assert all(got[i].languages == [lang] for i, _, lang in rows)


def test_empty_tables(spark):
    docs = table(spark, [])
    for operator, label in ((quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")):
        assert operator(docs, spark.createDataFrame([], f"doc_id long, {label} int")).isEmpty()
    assert language.document_languages(docs).isEmpty()


def test_clauses_tell_negated_and_aimed_insults_apart():
    t = toxicity
    aimed = t.match_clause([t.TARGET, t.OTHER, t.INSULT], [1, 1, 3])
    negated = t.match_clause([t.TARGET, t.NEGATION, t.INSULT], [1, 1, 3])
    late = t.match_clause([t.NEGATION, t.OTHER, t.OTHER, t.OTHER, t.INSULT, t.TARGET], [1, 1, 1, 1, 3, 1])
    assert aimed.argmax() == late.argmax() == 4 and negated.argmax() == 6 and aimed.max() == 3


def test_composed_grammar_equals_reading_clauses_by_hand():
    t, rnd = toxicity, random.Random(4)
    for _ in range(500):
        clause = rnd.choices(range(6), [4, 2, 2, 1, 1, 1], k=rnd.randint(0, 9))
        weights = [rnd.uniform(1, 5) for _ in clause]
        want = [0.0] * t.PATTERNS
        for i, (symbol, weight) in enumerate(zip(clause, weights)):
            if symbol in (t.INSULT, t.THREAT):
                negated = t.NEGATION in clause[max(0, i - t.NEGATION_REACH + 1):i]
                pattern = (8 * (symbol == t.THREAT) + 4 * (t.TARGET in clause) + 2 * negated + (t.REPORT in clause))
                want[pattern] = max(want[pattern], weight)
        assert t.match_clause(clause, weights).tolist() == want


def test_threats_are_learned_by_the_people_after_them(spark):
    """Both words are made up: one is said to people, the other about things."""
    rows = [(i, text_of(i) + (" vexoid. You ka. Zorbit you!" if i % 3 == 0 else " you."), "aa") for i in range(120)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)], "doc_id long, toxic int")
    grammar = toxicity.learn_grammar(table(spark, rows), labels)
    symbol = dict(zip(grammar.stems.tolist(), grammar.symbols.tolist()))
    whole = {w: symbol[int(toxicity._hashes(w)[0]) + 1] for w in ("vexoid", "zorbit")}
    assert whole == {"vexoid": toxicity.INSULT, "zorbit": toxicity.THREAT}
