"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Spans in their usual form are found by patterns and checks. Others (a number
without country code, an address with "(at)") are weighed: labelers for format,
known prefixes and endings, and neighbouring words each vote yes, no or
nothing; expectation-maximisation estimates from all votes how reliable each
labeler is; and a classifier trained on the resulting labels decides. All work
on texts is done by Spark's own functions.
"""

from __future__ import annotations

from collections import defaultdict
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import saved

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

# A match can only begin where the last one ended or no character of the same kind stands before;
# with that and possessive repeats, a search takes time in proportion to the text.
_EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
USUAL_FORMS = (_EMAIL, _IP, _CARD, _PHONE)

_SPELLED_EMAIL = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[{](?:at|AT|@)[)\]}] ?[A-Za-z0-9-]++"
                  r"(?:(?:\.| ?[(\[{](?:dot|DOT|\.)[)\]}] ?)[A-Za-z0-9-]++)++")
_IPV6 = r"(?<![0-9A-Za-z:.])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![0-9A-Za-z:.])"
_AREA_PHONE = r"\([0-9]{2,5}\) ?" + _CARD
#: Everything that may be personal data; the usual forms are among it, so nothing else starts inside them.
MENTION = "|".join([_EMAIL, _PHONE, _SPELLED_EMAIL, _IPV6, _IP, _AREA_PHONE, _CARD])

#: Endings of e-mail hosts, first digits of card numbers and of international phone numbers.
HOST_ENDINGS = r"(?i)[.)\]} ](com|org|net|edu|gov|info|biz|io|de|fr|es|it|nl|uk|ch|at|eu|us|ca|au)$"
CARD_ISSUERS = r"^(4|5[1-5]|2[2-7]|3[0-8]|6)"
COUNTRY_CODES = r"^(\+|00)(1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"

#: Words before a span that speak for its kind, in English, German, French and Spanish, and against any.
WORDS_FOR = (r"(?i)(mail|contact|kontakt|correo|courriel|write to)\W{0,3}\w*\W*$",
             r"(?i)(\bip\b|host|server|address|adresse|direcci)\W{0,3}\w*\W*$",
             r"(?i)(card|visa|master|amex|karte|carte|tarjeta|credit)\W{0,3}\w*\W*$",
             r"(?i)(phone|tel|call|mobile|fax|handy|ruf|appel|llam|m[oó]vil)\W{0,3}\w*\W*$")
WORDS_AGAINST = (r"(?i)(\bno|\bnr|number|nummer|order|invoice|isbn|issn|version|serial|\bref|\bid|code|token|page"
                 r"|date|time|#|[$€£=])\W{0,3}$")
DATE_OR_TIME = (r"^((19|20)[0-9]{2}[ -][0-9]{1,2}[ -][0-9]{1,2}|[0-9]{1,2}-[0-9]{1,2}-(19|20)[0-9]{2}"
                r"|[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)\b")

NO, YES, SILENT = range(3)
LABELERS = 5
#: A span that isn't in a usual form is taken from this probability on.
LEAST_PROBABILITY = 0.9


def _found(documents: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """For every name in ``patterns``, an array of its matches in the column text, in order: start and
    end in code points, value, and what stands before and after (nothing if another match does).

    Texts are searched with a space on both sides, so a match at a border has one beside it.
    """
    text = F.concat(F.lit(" "), "text", F.lit(" "))
    cut = documents.select("doc_id", *[c for name, pattern in patterns.items() for c in (
        F.split(text, pattern, -1).alias(f"{name}_gaps"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(f"{name}_values"))])

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        return F.struct((start + F.length(x["value"])).alias("at"),
                        F.concat(state["starts"], start.cast("string"), F.lit(" ")).alias("starts"))

    begin = F.struct(F.lit(-1).alias("at"), F.lit("").alias("starts"))
    # starts are joined to a string, which grows much faster than an array does
    placed = cut.select("*", *[F.split(F.aggregate(
        F.arrays_zip(F.slice(f"{n}_gaps", 1, F.size(f"{n}_values")).alias("gap"), F.col(f"{n}_values").alias("value")),
        begin, add, lambda state: state["starts"]), " ").alias(f"{n}_starts") for n in patterns])
    return placed.select("doc_id", *[F.transform(
        F.arrays_zip(F.slice(f"{n}_starts", 1, F.size(f"{n}_values")).cast("array<int>").alias("start"),
                     F.col(f"{n}_values").alias("value"),
                     F.slice(f"{n}_gaps", 1, F.size(f"{n}_values")).alias("gap"),
                     F.slice(f"{n}_gaps", 2, F.size(f"{n}_values")).alias("next")),
        lambda x: F.struct(x["start"].alias("start"), (x["start"] + F.length(x["value"])).alias("end"),
                           x["value"].alias("value"), F.right(x["gap"], F.lit(24)).alias("before"),
                           F.left(x["next"], F.lit(4)).alias("after"))).alias(n) for n in patterns])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _small_parts(value: Column) -> Column:
    """Whether every part of an IP address is at most 255."""
    return value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$")


def _card_number(value: Column) -> Column:
    return F.length(_digits(value)).between(16, 19) & _luhn(_digits(value))


def _phone_number(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


#: What spans in usual form must pass.
CHECKS = (lambda x: F.lit(True), lambda x: _small_parts(x["value"]), lambda x: _card_number(x["value"]),
          lambda x: _phone_number(x["value"]))


def _places(spans: Column) -> Column:
    return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))


def _kind(value: Column) -> Column:
    """What a mention may be; null for short numbers."""
    count = F.length(_digits(value))
    return (F.when(value.rlike(r"@|[(\[{](at|AT)"), EMAIL).when(value.rlike(r":|^[0-9]+(\.[0-9]+){3}$"), IP)
            .when(value.rlike(r"^(\+|\(|00)") & count.between(7, 15), PHONE)
            .when(count.between(13, 19), CARD).when(count.between(7, 12), PHONE))


def _any(kind: Column, choices: dict[int, Column]) -> Column:
    out = F.lit(None).cast("int")
    for k, choice in choices.items():
        out = F.when(kind == k, choice).otherwise(out)
    return F.coalesce(out, F.lit(SILENT))


def _yes(condition: Column, otherwise: int = SILENT) -> Column:
    return F.when(condition, YES).otherwise(otherwise)


def _votes(kind: Column, x: Column) -> Column:
    """The labelers' votes on one mention."""
    value, digits = x["value"], _digits(x["value"])
    form = _any(kind, {
        EMAIL: _yes(value.contains("@") & ~value.rlike(r"[(\[{]")),
        IP: _yes(_small_parts(value) | (F.size(F.split(value, ":")) == 8) | value.contains("::"), NO),
        CARD: _yes(_luhn(digits), NO), PHONE: _yes(value.rlike(r"^(\+|\(|0)"))})
    known = _any(kind, {
        EMAIL: _yes(value.rlike(HOST_ENDINGS), NO), IP: _yes(value.rlike(r"(?i)^(10|127|172|192|2001|fe80|fd..)[.:]")),
        CARD: _yes(digits.rlike(CARD_ISSUERS), NO), PHONE: _yes(value.rlike(COUNTRY_CODES))})
    near = _any(kind, {k: _yes(x["before"].rlike(words)) for k, words in enumerate(WORDS_FOR)})
    against = F.when(x["before"].rlike(WORDS_AGAINST), NO).otherwise(SILENT)
    other = F.when(value.rlike(DATE_OR_TIME) | ((kind == PHONE) & value.rlike("^[1-9][0-9]*$")), NO).otherwise(SILENT)
    return F.array(form, known, near, against, other)


#: Values of the shape features: number of digits (by threes), separator, what stands on both sides.
SHAPE_VALUES = 8


def _shape(x: Column) -> Column:
    value = x["value"]
    separator = (F.when(value.rlike(r"[()\[\]{}]"), 0).when(value.contains("."), 1).when(value.contains("-"), 2)
                 .when(value.contains(" "), 3).when(value.contains(":"), 4).otherwise(5))
    before = F.when(x["before"].rlike(r"\s$"), 0).when(x["before"].rlike("[(\\[{<]$"), 1)
    after = F.when(x["after"].rlike(r"^\s"), 0).when(x["after"].rlike("^[.,;:!?]"), 1)
    return F.array(F.least(F.floor(F.length(_digits(value)) / 3).cast("int"), F.lit(SHAPE_VALUES - 1)), separator,
                   before.otherwise(2), after.otherwise(2))


def _apart(x: Column) -> Column:
    """Whether a mention stands alone: not next to another or running on into a word or an address."""
    return ((x["before"] != "") & (x["after"] != "") & ~x["before"].rlike(r"([\w@%+-]|(^|[0-9A-Za-z])\.)\z")
            & ~x["after"].rlike(r"^([\w@%+]|[.-]([\w@%+-]|\z))"))


def _mentions(found: Column) -> Column:
    """Mentions with their kind, votes and shape."""
    return F.transform(F.filter(found, lambda x: _kind(x["value"]).isNotNull() & _apart(x)), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), _kind(x["value"]).alias("kind"),
        (x["value"].rlike(f"^({_EMAIL}|{_IP}|{_PHONE})$") | _card_number(x["value"])).alias("usual"),
        _votes(_kind(x["value"]), x).alias("votes"), _shape(x).alias("shape")))


def reliabilities(patterns: dict[tuple, int], rounds: int = 30) -> dict[tuple, float]:
    """The probability that mentions with a pattern (kind, vote, vote, ...) are personal data.

    Expectation-maximisation over the patterns' counts, per kind: labelers are
    taken to vote (or stay silent) independently given the truth. They start as
    four times as often right as wrong, which also counts as ten cases seen.
    """
    at_first = {(True, YES): 0.4, (True, NO): 0.1, (False, YES): 0.1, (False, NO): 0.4,
                (True, SILENT): 0.5, (False, SILENT): 0.5}
    share = dict.fromkeys(range(len(KINDS)), 0.5)
    chance = {(k, j, *key): p for k in share for j in range(LABELERS) for key, p in at_first.items()}
    belief: dict[tuple, float] = {}
    for _ in range(rounds):
        total, cases = defaultdict(float), defaultdict(float)
        for pattern, count in patterns.items():
            k = pattern[0]
            odds = log(share[k] / (1 - share[k])) + sum(
                log(chance[k, j, True, vote] / chance[k, j, False, vote]) for j, vote in enumerate(pattern[1:]))
            belief[pattern] = p = 1 / (1 + exp(-max(-500.0, min(500.0, odds))))
            for truth, weight in ((True, count * p), (False, count * (1 - p))):
                total[k, truth] += weight
                for j, vote in enumerate(pattern[1:]):
                    cases[k, j, truth, vote] += weight
        share = {k: (total[k, True] + 1) / (total[k, True] + total[k, False] + 2) for k in share}
        chance = {key: (cases[key] + 10 * at_first[key[2:]]) / (total[key[0], key[2]] + 10) for key in chance}
    return belief


def train_classifier(cells: dict[tuple, int], belief: dict[tuple, float]) -> tuple[list[float], list[list[float]]]:
    """Log odds per kind, and per feature for each (kind, value), from counts per (pattern, feature, value)."""
    seen = {truth: defaultdict(float) for truth in (True, False)}
    for (pattern, feature, value), count in cells.items():
        for truth, weight in ((True, count * belief[pattern]), (False, count * (1 - belief[pattern]))):
            seen[truth][feature, pattern[0], value] += weight
            seen[truth][feature, pattern[0]] += weight
    kinds = range(len(KINDS))

    def odds(*key) -> float:
        true, false = ((seen[t][key] + 0.5) / (seen[t][key[:2]] + 0.5 * SHAPE_VALUES) for t in (True, False))
        return log(true / false)

    features = 1 + max((f for _, f, _ in cells), default=-1)
    return ([log((seen[True][0, k] + 1) / (seen[False][0, k] + 1)) for k in kinds],
            [[odds(f, k, v) for k in kinds for v in range(SHAPE_VALUES)] for f in range(features)])


def _probability(x: Column, kinds: list[float], features: list[list[float]]) -> Column:
    score = F.element_at(F.array(*map(F.lit, kinds)), x["kind"] + 1)
    for f, weights in enumerate(features):
        value = x["votes"][f] if f < LABELERS else x["shape"][f - LABELERS]
        score = score + F.element_at(F.array(*map(F.lit, weights)), x["kind"] * SHAPE_VALUES + value + 1)
    return 1 / (1 + F.exp(-score))


def _of_kind(spans: Column, kind: int) -> Column:
    return F.filter(spans, lambda x: x["kind"] == kind)


def _listed(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda x: F.concat_ws(":", F.lit(kind), x["start"], x["end"]))


def personal_data(documents: DataFrame) -> DataFrame:
    """Find the personal data in every whole text of ``documents`` (doc_id, text).

    Returns doc_id; the number of spans in usual form per kind (n_email, n_ip,
    n_card, n_phone); base_sha256, the SHA-256 of these as ``kind:start:end`` in
    order of kind and start, joined by commas; and spans, all spans written the
    same way, those that the classifier adds included. Places count code points.
    Null and empty texts have no spans; repeated rows give repeated results.
    """
    worth = F.col("text").rlike(r"[0-9@]|[(\[{](at|AT)[)\]}]")
    texts = documents.select("doc_id", F.when(worth, F.col("text")).otherwise("").alias("text"))
    raw = _found(texts, {**dict(zip(KINDS, USUAL_FORMS)), "mentions": MENTION})
    found = saved(raw.select("doc_id", *[_places(F.filter(name, check)).alias(name)
                                         for name, check in zip(KINDS, CHECKS)],
                             _mentions(F.col("mentions")).alias("mentions")), "spans")

    counted = (found.select(F.explode("mentions").alias("m")).select("m.kind", "m.votes", "m.shape")
               .select("kind", "votes", F.posexplode(F.concat("votes", "shape")).alias("feature", "value"))
               .groupBy("kind", "votes", "feature", "value").count())
    cells = {((r.kind, *r.votes), r.feature, r.value): r["count"] for r in counted.collect()}
    patterns: dict[tuple, int] = defaultdict(int)
    for (pattern, feature, _), count in cells.items():
        patterns[pattern] += count * (feature == 0)
    kinds, features = train_classifier(cells, reliabilities(patterns))

    added = F.filter("mentions", lambda x: ~x["usual"] & (_probability(x, kinds, features) >= LEAST_PROBABILITY))
    every = [_listed(name, F.array_sort(F.concat(name, _places(_of_kind(F.col("added"), k)))))
             for k, name in enumerate(KINDS)]
    return found.withColumn("added", added).select(
        "doc_id", *[F.size(name).cast("long").alias(f"n_{name}") for name in KINDS],
        F.sha2(F.concat_ws(",", F.concat(*[_listed(name, F.col(name)) for name in KINDS])), 256).alias("base_sha256"),
        F.concat_ws(",", F.concat(*every)).alias("spans"))
