"""Token ids of whole texts, encoding every distinct word once per task.

The tokenizers never join characters across the start of a word or between a
letter and a sign behind it, so a text has the ids of these parts one after the
other. Parts repeat a lot: their ids are kept, and texts are put together from
these in Arrow, without a Python object for every word.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Split

#: Parts whose ids are kept at most, and their longest length; those seen longest ago go first.
KEPT_PARTS, KEPT_LENGTH = 500_000, 60

#: Kinds of bytes; those of characters beyond ASCII are of no kind.
_LETTER, _SIGN, _SPACE, _BREAK = 1, 2, 3, 4
_KINDS = np.array([_SPACE if c == " " else _BREAK if c in "\t\n\v\f\r" else _LETTER if c.isalpha() else _SIGN
                   for c in map(chr, range(128))] + [0] * 128, np.uint8)
#: White space beyond ASCII beside a space or line break: the tokenizers look at both together.
_MIXED = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000](?:(?<=[\t-\r ].)|(?=[\t-\r ]))")
#: Words of Latin letters up to this one have their form inside the model looked up; a sign is set between them there.
_LAST_LETTER, _MARK = "ɏ", "!"
#: Made-up text with every kind of border between parts.
_SAMPLE = " It's (a) 2nd x2,\n\n\tun caf\xe9-bar...  We'll\r\n go!\n no: 3.5%a\n \n"


def _parts(texts: list[str]) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The parts of all texts in order, and the number of each text's first part, with their count at the end.

    A part begins at a text's start, at white space, after a line break, and at a
    sign behind a letter. White space in a row is one part up to its last
    character, which belongs to the next word if it is a space.
    """
    _, offsets, data = pa.array(texts, pa.large_string()).buffers()
    borders = np.frombuffer(offsets, np.int64)[:len(texts) + 1]
    if not borders[-1]:
        return pa.array([], pa.large_string()), np.zeros(len(borders), np.int64)
    kinds = _KINDS[np.frombuffer(data, np.uint8)[:borders[-1]]]
    white = kinds >= _SPACE
    starts = np.empty(len(kinds), bool)
    before, after = kinds[:-1], kinds[1:]
    starts[1:] = (white[1:] & ~white[:-1]) | (~white[1:] & (before == _BREAK)) | (
        (before == _LETTER) & (after == _SIGN))
    last = white[:-1] & ~white[1:]
    ends = borders[1:-1]
    last[ends[(ends > 0) & (ends < len(kinds))] - 1] = False  # at a text's end no word follows
    starts[:-1] |= last
    starts[borders[borders < len(kinds)]] = True
    starts = np.flatnonzero(starts)
    return pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(np.append(starts, len(kinds))), data), np.searchsorted(starts, borders)


class Encoder:
    """Encodes with one file of the tokenizers library, without adding special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)", re.I)
        parts = _parts([_SAMPLE])[0].to_pylist()
        self.has_parts = self._pieces(_SAMPLE) == [piece for part in parts for piece in self._pieces(part)]
        self.letters = self._letter_forms()
        letters = "".join(filter(str.isalpha, map(chr, self.letters)))
        self.latin = re.compile(f" ?[{letters}]+" if letters else r"(?!)")
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = Split(_MARK, "isolated")
        (self.mark_id,) = self.words.encode(_MARK).ids
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(encoded.ids, "<u4").tobytes()
                for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, text: str) -> list[str]:
        """What the model is given for a text, after normalising and cutting it."""
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def _letter_forms(self) -> dict[int, str]:
        """How each Latin letter, and a space before a word, looks in a model's piece; none if
        letters aren't kept together."""
        forms = {}
        for letter in filter(str.isalpha, map(chr, range(ord(_LAST_LETTER) + 1))):
            if len(pieces := self._pieces(letter)) == 1:
                forms[ord(letter)] = pieces[0]
        a = forms.get(ord("a"), "")
        (spaced, *others) = self._pieces(" aa")
        return {} if not a or others or not spaced.endswith(a + a) else {**forms, ord(" "): spaced[:-len(a + a)]}

    def _learn(self, new: list[str]) -> None:
        """Keep the ids of new parts. The model takes words of Latin letters together, a mark behind
        each, and their ids are cut at the marks."""
        found = {part: ids for part in new if (ids := self.older.get(part)) is not None}
        words = [part for part in new if part not in found and self.latin.fullmatch(part)]
        if words:
            (encoded,) = self.words.encode_batch_fast([_MARK.join([*words, ""]).translate(self.letters)])
            ids = np.array(encoded.ids, "<u4")
            ends, data = np.flatnonzero(ids == self.mark_id).tolist(), ids.tobytes()
            found.update(zip(words, [data[4 * a:4 * b] for a, b in zip([0, *(x + 1 for x in ends)], ends)]))
        rest = [part for part in new if part not in found]
        self.recent.update(found)
        self.recent.update(zip(rest, self._ids(rest)))

    def _known(self, parts: list[str]) -> list[bytes]:
        """The ids of distinct parts."""
        ids = list(map(self.recent.get, parts))
        if None in ids:
            new = [part for part, known in zip(parts, ids) if known is None]
            self._learn(new)
            ids = list(map(self.recent.get, parts))
            for part in new:
                if len(part) > KEPT_LENGTH:
                    del self.recent[part]
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.recent) > KEPT_PARTS // 2:
            self.recent, self.older = {}, self.recent
        whole = [k for k, text in enumerate(texts) if not self.has_parts or self.added.search(text)
                 or not text.isascii() and _MIXED.search(text)]
        apart = dict.fromkeys(whole, "")
        parts, first = _parts([apart.get(k, text) for k, text in enumerate(texts)])
        parts = parts.dictionary_encode()
        known = self._known(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
        _, offsets, data = pa.array([*known, b""], pa.large_binary()).take(
            pa.concat_arrays([parts.indices, pa.array([len(known)], parts.indices.type)])).buffers()
        borders = np.frombuffer(offsets, np.int64)[first].tolist()
        data = memoryview(data or b"")
        out = [bytes(data[a:b]) for a, b in zip(borders, borders[1:])]
        for k, ids in zip(whole, self._ids([texts[k] for k in whole])):
            out[k] = ids
        return out

    def rest(self) -> None:
        """Let go of the parts not seen lately; called when a task ends, since its process lives on."""
        self.older = {}


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a file, made once per process."""
    return Encoder(path)
