"""Near copies, fingerprints, components and benchmark leaks against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shoplens.functions import partitions
from shoplens.llm import components, decontamination, filters, fingerprints, ngram_join

SCHEMA = "doc_id long, text string, lang string, tile string, segments int"


def words_of(seed, n):
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdeé", k=pick.randint(1, 6))) for _ in range(n)]


def near_texts():
    """Families of texts at every distance around the thresholds, and odd ones."""
    out = [None, "", " \n\t", "One", "one", "one two", "ONE TWO", "one two three", "x\x0by\x0cz", "É é", "é é"]
    pick = random.Random(1)
    for family, size in enumerate((8, 12, 20, 40, 90, 400)):
        base = words_of(family, size)
        for changes in (0, 0, 1, 1, 2, 3, 5, 8):
            own = list(base)
            for _ in range(changes):
                own[pick.randrange(size)] = "changed"
            out.append(" ".join(own[:size - changes // 3]))
    return out + ["word " * 50_000]


def brute_groups(texts, n, percent):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set())
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            a, b = sorted((group[i], group[j]))
            group = [a if g == b else g for g in group]
    return {i: (len(sets[i]), group[i]) for i in range(len(texts))}


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
@pytest.mark.parametrize("tile_rows", [1024, 5])
def test_ngram_groups_equal_brute_force(spark, monkeypatch, n, percent, tile_rows):
    monkeypatch.setattr(ngram_join, "TILE_ROWS", tile_rows)
    texts = near_texts()
    docs = spark.createDataFrame([(i, t, None, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_groups(docs, n, percent).collect()}
    assert got == brute_groups(texts, n, percent)


def test_more_texts_get_more_tasks_and_no_larger_batches(spark, monkeypatch):
    """Neither the sorted segments of a task nor the texts handed to Python grow with the table."""
    docs = spark.range(3000).selectExpr("id doc_id", "repeat(concat('w', id, ' '), 500) || id % 1500 text").coalesce(1)
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before, sizes, tasks = spark.conf.get(setting), [], []

    def edges(near, real=ngram_join.connected_components):
        sizes.append(docs.mapInArrow(
            lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["size"]) for b in batches),
            "size long").agg({"size": "max"}).first()[0])
        tasks.append(near._jdf.queryExecution().executedPlan().toString())
        return real(near)

    monkeypatch.setattr(ngram_join, "connected_components", edges)
    monkeypatch.setattr(partitions, "TASK_ROWS", 50)
    assert ngram_join.ngram_groups(docs).count() == 3000
    assert max(sizes) < 3 << 20
    assert max(map(int, re.findall(r"hashpartitioning\(segment.*, (\d+)\)", tasks[0]))) >= 20
    assert spark.conf.get(setting) == before


def test_one_of_each_group_stays(spark):
    text = " ".join(words_of(3, 30))
    rows = [(5, text), (3, text), (3, text), (9, None), (None, "a b"), (7, text + " more"), (8, "other words")]
    kept = ngram_join.one_of_each_group(spark.createDataFrame([(i, t, "en", "x", 1) for i, t in rows], SCHEMA))
    assert kept.columns == ["doc_id", "text", "lang", "tile", "segments"]
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 8, 9, None]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert ngram_join.ngram_groups(docs).isEmpty()
    assert fingerprints.edited_fingerprints(docs).isEmpty()
    assert decontamination.benchmark_leaks(docs, spark.createDataFrame([], "item_id long, text string")).isEmpty()


def test_components_of_paths_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 120)] + [(203, 201), (201, 202), (202, 203)]
    edges += [(300, 300), (40, 7)]
    got = {r.node: r.component for r in components.connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 120), 100),
                   **dict.fromkeys((201, 202, 203), 201)}


def test_edited_texts_and_their_fingerprints(spark):
    texts = {2: " ".join(words_of(1, 80)), 5: " ".join(w + "x" for w in words_of(2, 90)), 6: None, 7: "é€😀x", 11: " ".join(words_of(1, 80))}
    docs = spark.createDataFrame([(i, t, None, "x", 1) for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    ids = sorted(texts)
    assert sorted(got) == ids
    for i, following in zip(ids, ids[1:] + ids[:1]):
        own, after = texts[i] or "", texts[following] or ""
        quarter = len(own) // 4
        edited = own[:len(own) - quarter] + after[:quarter]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].n_chars == len(own)
    assert got[2].fingerprint == got[11].fingerprint
    assert got[11].near_next == 1.0 and got[2].near_edited > 0.5 > got[2].near_next


def test_near_fingerprints_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "TILE_ROWS", 4)
    pick = random.Random(5)
    values = []
    for _ in range(12):
        value = pick.getrandbits(128)
        for flips in (0, 0, 3, 6, 7, 9):
            for bit in pick.sample(range(128), flips):
                value ^= 1 << bit
            values.append(value)
    group = list(range(len(values)))
    for i, j in combinations(range(len(values)), 2):
        if (values[i] ^ values[j]).bit_count() <= 6:
            a, b = sorted((group[i], group[j]))
            group = [a if g == b else g for g in group]
    prints = spark.createDataFrame([(i, f"{v:032x}") for i, v in enumerate(values)], "doc_id long, fingerprint string")
    got = {r.fingerprint: r.near_id for r in fingerprints.near_fingerprints(prints).collect()}
    assert got == {f"{v:032x}": group[i] for i, v in reversed(list(enumerate(values)))}


def test_near_copies_get_near_fingerprints(spark):
    """Five in six texts that keep 95% of their five-word runs are linked, others never are."""
    docs = []
    for family in range(60):
        base = [f"{w}{k}" for k, w in enumerate(words_of(family, 400))]
        changed = [f"new{k}" if k in (99, 299) else w for k, w in enumerate(base)]
        docs += [(2 * family, " ".join(base)), (2 * family + 1, " ".join(changed))]
    prints = fingerprints.edited_fingerprints(spark.createDataFrame(docs, "doc_id long, text string"))
    near = {r.fingerprint: r.near_id for r in fingerprints.near_fingerprints(prints).collect()}
    found = [(r.doc_id, near[r.fingerprint]) for r in prints.collect()]
    assert all(n in (i, i - i % 2) for i, n in found)
    assert sum(n == i - 1 for i, n in found) >= 50


def test_votes_on_every_bit():
    """A bit is set if the terms whose hash has it outweigh the others."""
    text = "b a b c a b d"
    column = pa.array([text])
    (piece,) = fingerprints.pieces(column)
    found = fingerprints.words(piece)
    terms = fingerprints.shingles(found, 1)[1]
    weight = {h: 1 + math.log(terms.tolist().count(h)) for h in terms.tolist()}
    want = []
    for half in range(2):
        for byte in range(8):
            for bit in range(7, -1, -1):
                votes = 0.0
                for h, w in weight.items():
                    value = h if half == 0 else int(fingerprints.mix(np.array([h], np.uint64) + np.uint64(1))[0])
                    votes += w if value >> (8 * byte + bit) & 1 else -w
                want.append(votes > 1e-9)
    assert np.unpackbits(fingerprints.simhash(column)[0]).tolist() == want


def test_bitmap_holds_all_its_ids(spark):
    ids = spark.range(0, 3000, 3).selectExpr("id - 1500 as doc_id")
    docs = spark.range(-1500, 1500).selectExpr("id as doc_id", "'x' as text")
    kept = {r.doc_id for r in filters.only_ids(docs, ids).collect()}
    assert kept >= set(range(-1500, 1500, 3)) and len(kept) < 1010
    assert filters.only_ids(docs, ids.where("false")).isEmpty()


def test_equal_texts_have_equal_simhashes():
    a, b, c = fingerprints.simhash(pa.array(["a b c", "A b c", None]))
    assert (a == b).all() and not c.any()


def test_leaks_of_whole_and_slightly_changed_items(spark):
    item, other = words_of(20, 60), words_of(21, 45)
    around = words_of(22, 300)
    changed = list(item)
    changed[1] = "changed"
    docs = {
        1: " ".join(around[:100] + item + around[100:]), 2: " ".join(item).upper(), 3: " ".join(around),
        4: " ".join(around[:7] + changed + around[7:] + other), 5: " ".join(item[:25] + around), 6: None, 7: "",
        8: "... ".join(item),
    }
    rows = spark.createDataFrame([(i, t, None, "x", 1) for i, t in docs.items()], SCHEMA)
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "the"), (5, "")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_leaks(rows, items).collect()}
    assert set(got) == {(1, 1), (2, 1), (4, 1), (4, 2), (8, 1)}
    place = got[1, 1]
    assert docs[1][place.start_char:place.start_char + place.n_chars] == " ".join(item)
    assert {r.doc_id for r in decontamination.without_leaks(rows, items).collect()} == {3, 5, 6, 7}


def test_leaks_of_items_with_other_last_words(spark):
    """Every item of 38 to 59 words is found with as many last words replaced as 80% allows."""
    items = {i: [f"{w}{i}x{k}" for k, w in enumerate(words_of(i, 38 + i % 22))] for i in range(110)}
    docs, expected = [], {}
    for i, item in items.items():
        runs = len(item) - 4
        replaced = runs // 9  # (runs - r) / (runs + r) >= 0.8
        text = item[:-replaced] + [f"other{k}" for k in range(replaced)]
        docs.append((i, " ".join(words_of(500 + i, 60) + text + words_of(700 + i, 60))))
        expected[i, i] = (runs - replaced) / (runs + replaced)
    got = decontamination.benchmark_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(x)) for i, x in items.items()], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in got} == pytest.approx(expected)


def test_blocks_find_all_fingerprints_within_the_radius():
    """Fingerprints at every distance from 0 to 256 bits, some with all changes in few blocks."""
    rng = np.random.default_rng(5)
    one = rng.integers(0, 2, 256, np.uint8)
    changed = [one ^ np.isin(np.arange(256), order[:k]) for k in range(257) for order in (
        rng.permutation(256), np.arange(256), 16 * (np.arange(256) % 16) + np.arange(256) // 16)]
    found = decontamination.near_fingerprints(*(np.packbits(np.atleast_2d(x), axis=1).view(np.uint16)
                                                for x in (changed, one)))
    assert found.tolist() == [k for k, x in enumerate(changed) if (x != one).sum() <= decontamination.RADIUS]


def test_leaks_equal_comparing_every_window(spark):
    """Items with scattered edits, repeated words and a shared template, at similarities around 80%."""
    rnd = random.Random(8)
    items = {i: words_of(900 + i % 7, 12) + words_of(i, rnd.randint(3, 50)) for i in range(40)}
    items[40] = ["again", "and"] * 12
    docs = {}
    for i, item in items.items():
        text = [f"{w}{rnd.random() < rnd.choice([0, 0.02, 0.04])}" for w in item]
        docs[i] = words_of(2000 + i, rnd.randint(0, 30)) + [w.removesuffix("False") for w in text] + words_of(3000 + i, 9)

    def runs(words):
        return [tuple(words[k:k + 5]) for k in range(len(words) - 4)]

    holders = Counter(run for item in items.values() for run in set(runs(item)))
    want = {}
    for i, doc in docs.items():
        for j, item in items.items():
            own, span = Counter(runs(item)), len(runs(item))
            for k in range(max(1, len(runs(doc)) - span + 1)):
                window = Counter(runs(doc)[k:k + span])
                both, either = (sum(n / max(1, holders[run]) for run, n in x.items())
                                for x in (own & window, own | window))
                if both / either >= 0.8:
                    want[i, j] = max(want.get((i, j), 0), both / either)
    got = {}
    for r in decontamination.benchmark_leaks(
            spark.createDataFrame([(i, " ".join(x)) for i, x in docs.items()], "doc_id long, text string"),
            spark.createDataFrame([(i, " ".join(x)) for i, x in items.items()], "item_id long, text string")).collect():
        got[r.doc_id, r.item_id] = max(got.get((r.doc_id, r.item_id), 0), r.similarity)
    assert got == pytest.approx(want) and 20 < len(want)


def test_leaks_in_documents_shorter_than_the_item(spark):
    item = words_of(30, 59)
    docs = [(1, " ".join(item[:-2])), (2, " ".join(item[5:])), (3, " ".join(item[:30])), (4, " ".join(item[:3]))]
    got = decontamination.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        [(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: (r.start_char, r.n_chars, r.similarity) for r in got} == {
        1: (0, len(docs[0][1]), 53 / 55), 2: (0, len(docs[1][1]), 50 / 55)}


def test_weights_count_all_items(spark):
    """A template that 20,001 items share makes no document similar to any of them."""
    template = "concat_ws(' ', '" + " ".join(f"t{k}" for k in range(30)) + "', {})"
    own = [f"concat('{x}', id)" for x in "abcdef"]
    items = spark.range(20_001).selectExpr("id as item_id", template.format(", ".join(own)) + " as text")
    docs = spark.range(20_001).selectExpr("id as doc_id", template.format(", ".join(own[:4] + ["'other', 'end'"])) + " as text")
    assert decontamination.benchmark_leaks(docs, items).isEmpty()
    assert decontamination.benchmark_leaks(items.selectExpr("item_id as doc_id", "text").limit(50), items).count() == 50
