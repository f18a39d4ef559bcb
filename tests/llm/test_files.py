"""Token files, packing, archives and page texts: exact round trips over odd rows.

All texts and pages are made up for the tests.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm import extraction, packing, token_files, warc
from shoplens.llm.tokens import Encoder
from shoplens.session import new_folder

TEXTS = [None, "", " ", "a", " a  b \n c\x1fd", "x\n y", "x \ny", "it's <|endoftext|> Ünï code İ", "a　b́ c",
         "Plain words, twice. Plain words, twice.", "\x01 mark \x01", "long " * 3000, "line\nline\nline", "tab\tend\n",
         "İzmir, été.\n\n\nWe'll  go\xa0 on!!&& 3.5%x\r\n (÷×. ", "  two\n \n"]


def path_of(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(name, text):
    tokenizer = Tokenizer.from_file(path_of(name))
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_whole_texts(name):
    encoder = Encoder(path_of(name))
    for _ in range(2):
        assert [x + b"\x02\0\0\0" for x in encoder.encode([t or "" for t in TEXTS])] == [plain_ids(name, t) for t in TEXTS]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_known_words_are_not_encoded_again(name):
    encoder = Encoder(path_of(name))
    encoder.encode(["Some words,\nand signs. and, words"])
    encoder._learn = None  # fails when called
    text = "Some signs,\nand words. and signs, words."
    assert encoder.encode([text])[0] + b"\x02\0\0\0" == plain_ids(name, text)


def test_token_files_round_trip(spark):
    rows = [(3 * i - 5, t, "x") for i, t in enumerate(TEXTS)]
    folder = new_folder(spark, "test-tokens")
    token_files.write_tokens(spark.createDataFrame(rows[::-1], "doc_id long, text string, part string"), folder,
                             path_of("word_bpe_49k.json"))
    start = 0
    got = {r.doc_id: r for r in token_files.read_tokens(spark, folder).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        ids = plain_ids("word_bpe_49k.json", text)
        assert (got[doc_id].start, got[doc_id].n_tokens, got[doc_id].ids_crc32, bytes(got[doc_id].ids)) == (
            start, len(ids) // 4, zlib.crc32(ids), ids)
        start += len(ids) // 4
    (one,) = token_files.read_tokens(spark, folder, doc_id=4).collect()
    assert one == got[4]


def test_packing_places_every_piece_once(spark):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS * 3)]
    got = packing.packed_sequences(spark.createDataFrame(rows, "doc_id long, text string, piece int"),
                                   path_of("byte_bpe_50k.json"), capacity=64).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append(r)
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    for doc_id, text, _ in rows:
        ids, own = plain_ids("byte_bpe_50k.json", text), sorted(documents[doc_id], key=lambda r: r.piece)
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert all(r.length == 64 for r in own[1:]) and sum(r.length for r in own) == len(ids) // 4
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[4 * r.start:4 * (r.start + r.length)]) for r in own]


def test_local_search_empties_bins():
    lengths = np.random.default_rng(3).integers(1, 1000, 3000)
    bins = packing.Bins(1024)
    bins.place(lengths)
    before = len(bins.items)
    bins.improve()
    used = [items for items in bins.items if items]
    assert sorted(p for items in used for _, p in items) == list(range(3000))
    assert all(sum(n for n, _ in items) <= 1024 for items in used)
    assert -(-lengths.sum() // 1024) <= len(used) <= before


def test_archives_with_magic_in_payloads(spark):
    magic = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 12\r\n\r\nabc"
    pages = {1: "x" * 1200, 2: "x" * 1200, 3: None, 4: "a" + magic + "b" * 40000 + magic, 5: "WARC/1.0\r\n" * 3000,
             6: "é€" * 9000 + "\r\n\r\n", 7: "x" * 1200, 8: "y" * 999, 9: "y" * 999, 10: ""}
    rows = spark.createDataFrame([(i, None if i == 2 else f"http://h/{i}\r\nX: 1", t, "x") for i, t in pages.items()],
                                 "page_id long, url string, html string, digest string").coalesce(1)
    settings = {"spark.sql.files.maxPartitionBytes": "9000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    folder = new_folder(spark, "test-warc")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        warc.write_warc(rows, folder)
        got = {r.page_id: r for r in warc.read_warc(spark, folder).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        i: ("revisit", 7) if i in (1, 2) else ("response", None) for i in pages}
    assert {i: r.payload for i, r in got.items() if i not in (1, 2)} == {
        i: t or "" for i, t in pages.items() if i not in (1, 2)}
    assert got[1].payload_bytes == 1200 and got[1].payload_digest == got[7].payload_digest


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><article>";</script></head>
<body class="home"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="notice-2">We use cookies here, and tell you so at some length.</div>
<div class="wrap"><div class="post-%d"><h2>Tea &amp; more</h2><p>First   <b>bo</b>ld text, long enough to count.<br>
<p class="ad">Buy now!<p>Second&nbsp;one <a href="x">with a link</a>.<form><input name=a>Your mail</form>%s</div>
<div id="comments"><p>I disagree with all of this, at length, at length, at length, at length.</p></div></div>
<aside>More</aside><footer>&copy; us</footer></body></html>"""
TEXT = "Tea & more First bold text, long enough to count. Second one with a link."


def test_main_texts(spark):
    pages = [(i, "http://a.example/x", PAGE % (i, "")) for i in range(5)]
    pages += [(5, None, PAGE % (5, "")), (6, "http://a.example/y", None), (7, "odd url", ""), (8, "http://b/", "no tags"),
              (9, "http://c/", "<p>open <div <<a"), (10, "http://d/", "<div>" * 3000 + "deep"),
              (11, "http://a.example/z", PAGE % (11, "<p>" + "word " * 100_000))]
    got = {r.page_id: r for r in extraction.main_texts(
        spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, host string")).collect()}
    assert len(got) == 12 and all(r.n_chars == len(r.text) for r in got.values())
    assert {got[i].text for i in range(6)} == {TEXT}
    assert [got[i].text for i in (6, 7, 8, 10)] == ["", "", "no tags", "deep"]
    assert got[11].text == TEXT + " word" * 100_000


def test_articles_of_several_containers(spark):
    """A long list or table stays with its paragraphs, and so do sibling containers."""
    said = "Some words come first. " * 8
    inner = {
        1: f"<div class=post><p>{said}</p><ul>{'<li>one of many points' * 60}</ul></div>",
        2: f"<div class=post><p>{said}</p><table>{'<tr><td>cell<td>and value</tr>' * 60}</table></div>",
        3: f"<div class=post><div class=lead>{said}</div><div class=rest>{'The rest is longer. ' * 40}</div></div>",
    }
    pages = [(i, None, x) for i, x in inner.items()] + [(10 + i, "http://a.example/x", inner[3]) for i in range(4)]
    pages = [(i, url, f"<body><nav>Home</nav>{x}<footer>End</footer></body>") for i, url, x in pages]
    got = {r.page_id: r.text for r in extraction.main_texts(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    rest = {1: "one of many points " * 60, 2: "cell and value " * 60, 3: "The rest is longer. " * 40}
    assert got == {i: (said + rest[min(i, 3)]).strip() for i, _, _ in pages}


def test_articles_keep_their_headline_and_topics(spark):
    """A headline beside the text stays, and topics among the class names remove nothing."""
    text = "Long text follows here. " * 40
    pages = [
        (1, f'<div class="post"><h1>Head</h1><p>First.</p><div class="entry"><p>{text}</p></div></div>'),
        (2, f'<div class="text"><h1>Head</h1><p>First.</p><div class="entry"><p>{text}</p></div></div>'),
        (3, f'<div class="post category-social tag-menu"><h1>Head</h1><p>First. {text}</p></div>'),
    ]
    rows = [(i, None, f"<body><nav>Home</nav>{x}<div class=comments><p>Nice</div></body>") for i, x in pages]
    got = extraction.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == dict.fromkeys((1, 2, 3), f"Head First. {text}".strip())
