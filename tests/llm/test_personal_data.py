"""Personal data against plain patterns. All addresses and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from shoplens.llm.personal_data import NO, SILENT, YES, personal_data, reliabilities

SCHEMA = "doc_id long, text string, mentions string"
PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
            r"[0-9](?:[\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 16 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 8 <= len(digits) <= 15):
                out.append((kind, m.start(), m.end()))
    return out


def random_texts():
    pick = random.Random(6)
    pieces = ["a", "@", ".", "12", "7", "255", "256", "-", "+", " ", "(", ")", "é", "😀", "\n", "x@y.zz", "10.0.0.1",
              "4111 1111 1111 1111", "4111111111111112", "+1 (017) 555-7713", "tel ", ":", "4242-4242-4242-4242"]
    for _ in range(3000):
        yield "".join(pick.choices(pieces, k=pick.randint(1, 14)))


def test_usual_forms_equal_plain_patterns_and_nothing_overlaps_them(spark):
    texts = [None, "", *random_texts(), "a" * 20_000, "1" * 200_000, "a@1" + ".1" * 50_000, "1.2.3.4 " * 3000]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(8)
    rows = personal_data(table).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_spans(texts[r.doc_id] or "")
        listed = [f"{('email', 'ip', 'card', 'phone')[k]}:{a}:{b}" for k, a, b in want]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == x for k, _, _ in want) for x in range(4))
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        every = [s for s in r.spans.split(",") if s]
        added = [s for s in every if s not in listed]
        assert [s for s in every if s in listed] == listed
        for span in added:
            start, end = map(int, span.split(":")[1:])
            assert not any(start < b and a < end for _, a, b in want), (texts[r.doc_id], span)


def test_labelled_context_adds_numbers_in_other_forms(spark):
    pick = random.Random(7)

    def number(form):
        return re.sub("9", lambda _: str(pick.randint(0, 9)), form)

    texts = [f"Please call tel. {number('(0999) 999 9999')} today" for _ in range(150)]
    texts += [f"My phone: {number('+49 999 9999999')} or so" for _ in range(150)]
    texts += [f"The order no. {number('1999999999')} came" for _ in range(150)]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.spans for r in personal_data(table).collect()}
    assert all(got[i].startswith("phone:17:") for i in range(150))
    assert all(not got[i] for i in range(300, 450))


def test_reliabilities_find_the_labeler_that_is_often_wrong():
    agree, silent = (YES, YES), (SILENT, SILENT)
    patterns = {(3, *agree, YES, *silent): 400, (3, *agree, NO, *silent): 400,
                (3, NO, NO, YES, *silent): 400, (3, NO, NO, NO, *silent): 400}
    belief = reliabilities(patterns)
    assert belief[3, *agree, NO, *silent] > 0.9 and belief[3, NO, NO, YES, *silent] < 0.1
