"""Byte-level BPE by backtracking over longest matches.

An Aho-Corasick automaton lists every token that occurs in a word. The encoder
walks through the word with the longest token at each place, as long as merging
the two neighbours' bytes would leave both as they are; that is looked up in a
table of pairs, filled as pairs turn up. Where nothing fits it steps back, and
no place is given up twice, so the time is linear. The result equals that of
applying the merges one by one. Decoding copies byte ranges out of one table.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limnos.llm.text import return_memory

# How byte-level vocabularies split a text before merging.
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# Words never reach past these runs, which are quicker to find and mostly known.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUNS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

# Runs and words whose ids a Python worker remembers, the longest of them, and pairs of tokens.
REMEMBERED_RUNS = 250_000
REMEMBERED_LENGTH = 60
REMEMBERED_PAIRS = 500_000


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    """Encoder and decoder for the text of a ``tokenizer.json`` of byte-level BPE."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        to_byte = _printable_bytes()
        ids = data["model"]["vocab"]
        self.spelling = {i: bytes(to_byte[c] for c in token) for token, i in ids.items()}
        # Pairs of tokens are looked up by one number, which is much faster than by a tuple.
        self.width = width = max(self.spelling) + 1
        self.merge_rank: dict[int, int] = {}
        # Per token: the rank of the merge that makes it, and its two parts.
        self.made_by = [-1] * width
        self.left_part, self.right_part = [0] * width, [0] * width
        for rank, merge in enumerate(data["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            made = ids[left + right]
            self.merge_rank[ids[left] * width + ids[right]] = rank
            self.made_by[made] = rank
            self.left_part[made], self.right_part[made] = ids[left], ids[right]
        self.automaton = ahocorasick.Automaton()
        self.ids = {spelling.decode("latin-1"): token for token, spelling in self.spelling.items()}
        # The length of the longest token that starts with two given bytes.
        self.reach: dict[str, int] = {}
        for spelling, token in self.ids.items():
            self.automaton.add_word(spelling, token)
            self.reach[spelling[:2]] = max(len(spelling), self.reach.get(spelling[:2], 1))
        self.automaton.make_automaton()
        # The longest token that a token starts with, or -1.
        known = {spelling: token for token, spelling in self.spelling.items()}
        self.added = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.spelling |= {i: content.encode() for content, i in self.added.items()}
        self.split_added = re.compile("|".join(map(re.escape, self.added)) or r"(?!)")
        self.words = regex.compile(WORDS)
        self.neighbours: dict[int, bool] = {}
        self.known: dict[str, array] = {}
        size = max(self.spelling) + 1
        self.sizes = [len(self.spelling.get(i, b"")) for i in range(size)]
        self.shorter = [
            next((known[s[:n]] for n in range(len(s) - 1, 0, -1) if s[:n] in known), -1)
            for s in (self.spelling.get(i, b"") for i in range(size))
        ]
        self.lengths = np.array(self.sizes, np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(self.spelling.get(i, b"") for i in range(size)), np.uint8)

    def may_meet(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two tokens.

        Undoes the merges next to the border, latest first. A merge across the
        border that ranks before the one undone would have come first.
        """
        known = self.neighbours.get(left * self.width + right)
        if known is not None:
            return known
        a, b, width, made_by = left, right, self.width, self.made_by
        before = len(self.merge_rank) + 1
        while fits := self.merge_rank.get(a * width + b, before) >= before:
            rank_a, rank_b = made_by[a], made_by[b]
            if rank_a < 0 and rank_b < 0:
                break
            if rank_a > rank_b:
                before, a = rank_a, self.right_part[a]
            else:  # of equal merges the left one comes first, so the border's does too
                before, b = rank_b + 1, self.left_part[b]
        if len(self.neighbours) >= REMEMBERED_PAIRS:
            self.neighbours.clear()
        self.neighbours[left * width + right] = fits
        return fits

    def encode_word(self, word: str) -> array:
        raw = word.encode("utf-8", "replace").decode("latin-1")
        longest = [token for _, token in self.automaton.iter_long(raw)]
        if not all(map(self.may_meet, longest, longest[1:])):
            return self.step_back(raw, longest)
        return array("i", longest)

    def step_back(self, raw: str, greedy: list[int]) -> array:
        """Encode where the longest tokens one after the other don't all fit together."""
        size, sizes, shorter = len(raw), self.sizes, self.shorter
        starting, place = {}, 0  # the longest token at a place
        for token in greedy:
            starting[place] = token
            place += sizes[token]
        taken, dead, place, token = array("i"), set(), 0, greedy[0]
        while place < size:
            end = place + sizes[token]
            if end not in dead and (not taken or self.may_meet(taken[-1], token)):
                taken.append(token)
                place = end
                if place < size:
                    token = starting.get(place, -1)
                    if token < 0:
                        token = starting[place] = self.longest_at(raw, place)
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                dead.add(place)
                token = taken.pop()
                place -= sizes[token]
        return taken

    def longest_at(self, raw: str, place: int) -> int:
        """The longest token that starts at a place inside a word; every byte is one."""
        length = min(len(raw) - place, self.reach.get(raw[place : place + 2], 1))
        while (token := self.ids.get(raw[place : place + length])) is None:
            length -= 1
        return token

    def encode_run(self, run: str) -> array:
        """Encode white space, or other characters with at most one space before them."""
        ids = self.known.get(run)
        if ids is None:
            letters = run[1:] if run[0] == " " else run
            if letters.isalpha():
                return self.remember(run, self.encode_word(run))
            ids = array("i")
            for word in self.words.findall(run):
                own = self.known.get(word)
                if own is None:
                    own = self.remember(word, self.encode_word(word))
                ids += own
            self.remember(run, ids)
        return ids

    def remember(self, text: str, ids: array) -> array:
        if len(text) <= REMEMBERED_LENGTH:
            if len(self.known) >= REMEMBERED_RUNS:
                self.known.clear()
            self.known[text] = ids
        return ids

    def forget(self) -> None:
        """Drop what has been learned of words and pairs, so that an idle Python worker stays small."""
        self.known.clear()
        self.neighbours.clear()
        return_memory()

    def encode(self, text: str) -> array:
        ids, known, at = array("i"), self.known, 0
        for found in [*self.split_added.finditer(text), None]:
            for run in RUNS.findall(text, at, found.start() if found else len(text)):
                ids += known.get(run) or self.encode_run(run)
            if found:
                ids.append(self.added[found[0]])
                at = found.end()
        return ids

    def decode(self, ids: np.ndarray) -> str:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ends):
            return ""
        places = np.arange(ends[-1]) + np.repeat(self.offsets[ids] - ends + lengths, lengths)
        return self.bytes[places].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    """One codec per definition and Python process."""
    return Codec(definition)


def read_definition(path: str) -> str:
    """The text of a ``tokenizer.json``, to be sent along with the functions below."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _id_lists(ids: array, ends: array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.frombuffer(ends, np.int32)), pa.array(np.frombuffer(ids, np.int32)))


def encode_text(text: Column, definition: str) -> Column:
    """Token ids of whole texts, without added start or end tokens; none for a NULL or empty text."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encoded(texts: pa.Array) -> pa.Array:
        own, ids, ends = codec(definition), array("i"), array("i", [0])
        for t in texts:
            ids += own.encode(t.as_py() or "")
            ends.append(len(ids))
        own.forget()
        return _id_lists(ids, ends)

    return encoded(text)


def encode_and_check(text: Column, definition: str) -> Column:
    """``ids`` as by `encode_text`, and as ``round_trip`` whether they decode to the text.

    Both happen in the same Python worker, so a task needs one codec instead of two.
    """

    @F.arrow_udf("struct<ids:array<int>,round_trip:boolean>")
    def checked(texts: pa.Array) -> pa.Array:
        own, ids, ends, same = codec(definition), array("i"), array("i", [0]), []
        for t in texts:
            text = t.as_py() or ""
            found = own.encode(text)
            same.append(own.decode(np.frombuffer(found, np.int32)) == text)
            ids += found
            ends.append(len(ids))
        own.forget()
        return pa.StructArray.from_arrays([_id_lists(ids, ends), pa.array(same, pa.bool_())], ["ids", "round_trip"])

    return checked(text)


def decode_ids(ids: Column, definition: str) -> Column:
    """The text of token ids; empty for NULL or no ids. Bytes that are no UTF-8 become U+FFFD."""

    @F.arrow_udf(T.StringType())
    def decoded(rows: pa.Array) -> pa.Array:
        own = codec(definition)
        none = np.empty(0, np.int32)
        return pa.array(
            [own.decode(row.values.to_numpy(zero_copy_only=False) if row.is_valid else none) for row in rows],
            pa.string(),
        )

    # Without an expression in between, Spark would encode again within the call that decodes.
    return decoded(F.coalesce(ids, F.array().cast("array<int>")))
