"""Byte-level BPE by rank, with words found by an associative scan instead of a regex.

Every code point belongs to one of a few classes, and each class moves a small
automaton from state to state. Chaining such moves is associative, and only a
few dozen different chains exist, so the states behind all characters of many
texts come from one prefix scan over table look-ups. States and classes tell
where words start. Equal words are merged once, by the ranks of their pairs,
and every token keeps its byte offset in its text, where decoding puts it back.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Classes of code points. Letters that can end an English contraction are told apart.
END, BLANK, SPACE, NUMBER, OTHER, QUOTE, LETTER, STMD, RV, LL, E = range(11)

# What the automaton has just read. AFTER_QUOTE follows a quote that starts a word,
# AFTER_RV and AFTER_L the next letter of "'re", "'ve" or "'ll", CONTRACTED the last one.
START, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_BLANK, AFTER_SPACE, AFTER_QUOTE, AFTER_RV, AFTER_L, CONTRACTED = range(10)

# Characters with the White_Space property, but for the plain blank.
WHITE_SPACE = "\t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

# Characters that are cut into words at once, and distinct words that a Python worker remembers.
BLOCK_CHARS = 1_000_000
REMEMBERED_WORDS = 100_000

# Words up to these lengths in bytes are merged side by side; longer ones alone.
SHORT_WORDS = (8, 16, 32)

# What encoding a table returns.
FIELDS = ["doc_id", "ids", "offsets", "decoded"]

# Stands for pairs that make no token.
NO_RANK = np.int32(2**31 - 1)


def next_state(state: int, symbol: int) -> int:
    if symbol == QUOTE:
        return IN_OTHERS if state in (IN_OTHERS, AFTER_BLANK, AFTER_QUOTE) else AFTER_QUOTE
    if symbol < QUOTE:
        return {END: START, BLANK: AFTER_BLANK, SPACE: AFTER_SPACE, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS}[symbol]
    contractions = {
        (AFTER_QUOTE, STMD): CONTRACTED,
        (AFTER_QUOTE, RV): AFTER_RV,
        (AFTER_QUOTE, LL): AFTER_L,
        (AFTER_RV, E): CONTRACTED,
        (AFTER_L, LL): CONTRACTED,
    }
    return contractions.get((state, symbol), IN_LETTERS)


def starts_word(state: int, symbol: int) -> bool:
    """Whether a character starts a word after ``state``; contractions and runs of white space need a look ahead."""
    if symbol in (BLANK, SPACE):
        return state not in (AFTER_BLANK, AFTER_SPACE)
    goes_on = {
        END: (),
        NUMBER: (IN_NUMBERS, AFTER_BLANK),
        OTHER: (IN_OTHERS, AFTER_BLANK, AFTER_QUOTE),
        QUOTE: (IN_OTHERS, AFTER_BLANK, AFTER_QUOTE),
    }
    letters = (IN_LETTERS, AFTER_BLANK, AFTER_RV, AFTER_L, *((AFTER_QUOTE,) if symbol == STMD else ()))
    return state not in goes_on.get(symbol, letters)


class WordFinder:
    """Cuts texts into words as the usual pattern of byte-level vocabularies does."""

    def __init__(self):
        kinds = {"L": LETTER, "N": NUMBER}
        self.classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8)
        for characters, symbol in ((WHITE_SPACE, SPACE), (" ", BLANK), ("'", QUOTE), ("stmd", STMD), ("rv", RV), ("l", LL), ("e", E)):
            self.classes[[ord(c) for c in characters]] = symbol
        # Every chain of moves that can occur, as the states it leads to; the first ones are the symbols' own.
        moves = [tuple(next_state(s, symbol) for s in range(10)) for symbol in range(11)]
        number = {move: i for i, move in reversed(list(enumerate(moves)))}
        for move in moves:  # grows while it is read
            for step in moves[:11]:
                chained = tuple(step[s] for s in move)
                if chained not in number:
                    number[chained] = len(moves)
                    moves.append(chained)
        self.bits = (len(moves) - 1).bit_length()
        self.chained = np.zeros(1 << 2 * self.bits, np.uint8)
        for i, first in enumerate(moves):
            for j, second in enumerate(moves):
                self.chained[i << self.bits | j] = number[tuple(second[s] for s in first)]
        self.from_start = np.array([move[START] for move in moves], np.uint8)
        self.starting = np.array([[starts_word(s, symbol) for symbol in range(11)] for s in range(10)]).ravel()

    def chain(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.chained[first.astype(np.uint16) << self.bits | second]

    def scan(self, moves: np.ndarray) -> np.ndarray:
        """For every place, the chain of all moves up to it: pairs first, then the places between them."""
        if len(moves) < 2:
            return moves
        chained = np.empty_like(moves)
        even = len(moves) // 2 * 2
        chained[1::2] = pairs = self.scan(self.chain(moves[:even:2], moves[1::2]))
        chained[0] = moves[0]
        chained[2::2] = self.chain(pairs[: len(moves[2::2])], moves[2::2])
        return chained

    def word_starts(self, codepoints: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        """Places where words start, in texts that each end with one character at ``text_ends``, a word of its own."""
        symbols = self.classes[codepoints]
        symbols[text_ends] = END
        after = self.from_start[self.scan(symbols)]
        before = np.concatenate(([np.uint8(START)], after[:-1]))
        starts = self.starting[before * np.uint8(11) + symbols]
        # The last character of a run of white space goes to the word behind it.
        white = (symbols == BLANK) | (symbols == SPACE)
        starts[:-1] |= white[:-1] & ~white[1:] & (symbols[1:] != END)
        # "'re", "'ve" and "'ll" stay together, which shows at their last letter.
        longer = np.flatnonzero((after == CONTRACTED) & (before != AFTER_QUOTE))
        starts[longer - 1] = False
        return np.flatnonzero(starts)


class PairRanks:
    """The rank of every pair of tokens that makes a token, looked up for many pairs at once in a hash table."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.shift = np.uint64(64 - max(4, (8 * len(pairs)).bit_length()))
        size = 1 << 64 - int(self.shift)
        self.keys, self.ranks = np.full(size, -1), np.full(size, NO_RANK)
        keys, values = np.fromiter(pairs.keys(), np.int64), np.fromiter(pairs.values(), np.int32)
        slots = self.slots(keys)
        while len(keys):  # of pairs that want one slot, one gets it and the others try the next
            free = self.keys[slots] < 0
            self.keys[slots[free]], self.ranks[slots[free]] = keys[free], values[free]
            left = self.keys[slots] != keys
            keys, values, slots = keys[left], values[left], (slots[left] + 1) % size

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = self.slots(keys)
        found = self.keys[slots]
        ranks = np.where(found == keys, self.ranks[slots], NO_RANK)
        other = np.flatnonzero((found != keys) & (found >= 0))
        while len(other):
            slots[other] = (slots[other] + 1) % len(self.keys)
            found = self.keys[slots[other]]
            same = found == keys[other]
            ranks[other[same]] = self.ranks[slots[other[same]]]
            other = other[~same & (found >= 0)]
        return ranks


class RankedCodec:
    """Encoder and decoder for a rank file: one token in base 64 and its rank, which is its id, a line."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.spelling = dict(zip(self.ranks.values(), self.ranks))
        self.finder = WordFinder()
        self.pair_ranks = PairRanks(self.ranks)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[bytes, list[int]] = {}
        spelled = [self.spelling.get(i, b"") for i in range(max(self.spelling) + 1)]
        self.lengths = np.fromiter(map(len, spelled), np.int64)
        self.places = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)

    def merge_long(self, word: bytes) -> list[int]:
        """Merge the pair of lowest rank, the leftmost of equals, until no pair is a token."""
        parts: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
        rank_of, size = self.ranks.get, len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = [(rank, i) for i in range(size - 1) if (rank := rank_of(word[i : i + 2])) is not None]
        heapq.heapify(waiting)
        while waiting:
            rank, left = heapq.heappop(waiting)
            right = after[left]
            if parts[left] is None or right == size or rank_of(parts[left] + parts[right]) != rank:
                continue  # one of the two has been merged since
            parts[left], parts[right] = self.spelling[rank], None
            after[left] = follower = after[right]
            if follower < size:
                before[follower] = left
                if (new := rank_of(parts[left] + parts[follower])) is not None:
                    heapq.heappush(waiting, (new, left))
            if left and (new := rank_of(parts[before[left]] + parts[left])) is not None:
                heapq.heappush(waiting, (new, before[left]))
        return [self.ranks[part] for part in parts if part is not None]

    def merge_short(self, words: list[bytes], width: int) -> list[list[int]]:
        """Merge words of at most ``width`` bytes side by side, one pair of each at a time.

        Every word has a row of places, one a byte and one behind it. A place holds
        the token that starts there and the rank of its pair with the next token.
        """
        count, wide = len(words), width + 2
        letters = np.frombuffer(b"".join(word.ljust(wide, b"\0") for word in words), np.uint8).reshape(count, wide)
        sizes = np.fromiter(map(len, words), np.int64, count)
        tokens = np.where(np.arange(wide) < sizes[:, None], self.of_byte[letters], -1).astype(np.int32)
        ranks = np.full((count, wide), NO_RANK)
        row, place = np.nonzero(tokens[:, 1:] >= 0)
        ranks[row, place] = self.pair_ranks(tokens[row, place], tokens[row, place + 1])
        tokens, at_end = tokens.ravel(), np.arange(count) * wide + sizes
        after = np.arange(1, count * wide + 1)
        before = np.arange(-1, count * wide - 1)  # a first token has the place behind the former word before it
        rows = np.arange(count)
        while len(rows):
            best = ranks[rows].argmin(axis=1)
            left = rows * wide + best
            rank = ranks.ravel()[left]
            going = rank < NO_RANK
            rows, left, rank = rows[going], left[going], rank[going]
            right = after[left]
            follower, former = after[right], before[left]
            tokens[left], tokens[right] = rank, -1
            after[left], before[follower] = follower, left
            flat = ranks.ravel()
            flat[right] = NO_RANK
            more = follower < at_end[rows]
            flat[left] = NO_RANK
            flat[left[more]] = self.pair_ranks(rank[more], tokens[follower[more]])
            inner = left > rows * wide
            flat[former[inner]] = self.pair_ranks(tokens[former[inner]], rank[inner])
        tokens = tokens.reshape(count, wide)
        ends = np.cumsum((tokens >= 0).sum(axis=1)).tolist()
        merged = tokens[tokens >= 0].tolist()
        return [merged[a:b] for a, b in zip([0, *ends], ends)]

    def merged(self, words: list[bytes]) -> list[list[int]]:
        """The tokens of every word; those of short words are remembered."""
        known = self.known
        found = [known.get(word) for word in words]
        for i, word in enumerate(words):
            if found[i] is None and word in self.ranks:
                found[i] = [self.ranks[word]]
        new = [i for i, ids in enumerate(found) if ids is None]
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
        shorter = 0
        for width in SHORT_WORDS:
            group = [i for i in new if shorter < len(words[i]) <= width]
            shorter = width
            for i, ids in zip(group, self.merge_short([words[i] for i in group], width) if group else ()):
                found[i] = known[words[i]] = ids
        for i in new:
            if found[i] is None:
                found[i] = self.merge_long(words[i])
        return found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all texts one after the other, their byte offsets in their text, and ids per text."""
        joined = "\n".join(texts) + "\n"
        codepoints = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        starts = self.finder.word_starts(codepoints, text_ends)
        raw = joined.encode("utf-8", "replace")
        if len(raw) == len(codepoints):
            byte_starts, byte_ends = starts, text_ends
        else:
            sizes = 1 + (codepoints > 0x7F).astype(np.uint8) + (codepoints > 0x7FF) + (codepoints > 0xFFFF)
            behind = np.cumsum(sizes, dtype=np.int64)
            byte_starts, byte_ends = behind[starts] - sizes[starts], behind[text_ends] - 1
        offsets = np.append(byte_starts, len(raw)).astype(np.int32 if len(raw) < 2**31 else np.int64)
        kind = pa.BinaryArray if offsets.dtype == np.int32 else pa.LargeBinaryArray
        words = kind.from_buffers(
            pa.binary() if kind is pa.BinaryArray else pa.large_binary(),
            len(byte_starts),
            [None, pa.py_buffer(offsets), pa.py_buffer(raw)],
        ).dictionary_encode()
        distinct = [*self.merged(words.dictionary.to_pylist()), []]
        number = words.indices.to_numpy().copy()
        last_words = np.searchsorted(starts, text_ends)
        number[last_words] = len(distinct) - 1  # the characters that end the texts have no tokens
        counts = np.fromiter(map(len, distinct), np.int64, len(distinct))
        first = np.cumsum(counts) - counts
        ids = np.fromiter(chain.from_iterable(distinct), np.int32, counts.sum())
        inside = np.cumsum(self.lengths[ids]) - self.lengths[ids]  # bytes before each token, from its word's start on
        inside -= np.repeat(np.append(inside, 0)[first], counts)
        per_word = counts[number]
        behind_word = np.cumsum(per_word)
        picked = np.arange(behind_word[-1]) + np.repeat(first[number] - behind_word + per_word, per_word)
        per_text = np.diff(behind_word[last_words], prepend=0)
        text_starts = np.concatenate(([0], byte_ends[:-1] + 1))
        places = inside[picked] + np.repeat(byte_starts, per_word) - np.repeat(text_starts, per_text)
        return ids[picked], places.astype(np.int32), per_text

    def decode(self, ids: np.ndarray, places: np.ndarray) -> bytes:
        """The bytes of tokens that are to stand at the given places, which leave no gaps."""
        lengths = self.lengths[ids]
        return self.bytes[np.repeat(self.places[ids] - places, lengths) + np.arange(lengths.sum())].tobytes()


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> RankedCodec:
    """One codec per rank file and Python process, with the words it has merged."""
    return RankedCodec(ranks)


def read_ranks(path: str) -> bytes:
    """The content of a rank file, to be sent along with the functions below."""
    with open(path, "rb") as file:
        return file.read()


def blocks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Lists of about ``BLOCK_CHARS`` characters and where they start, longer texts alone; NULL counts as empty."""
    block, size = [], 0
    for place, text in enumerate(texts):
        text = text.as_py() or ""
        if block and size + len(text) > BLOCK_CHARS:
            yield place - len(block), block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield len(texts) - len(block), block


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token ids of whole texts, the byte offset of each token in its text, and the bytes they give back.

    Returns ``doc_id``, ``ids``, ``offsets`` and ``decoded``, one row for each row
    of ``docs``. A NULL text counts as empty and has no tokens. Names of special
    tokens in a text are ordinary text. Results leave a Python worker in blocks of
    about ``BLOCK_CHARS`` characters, which bounds what it holds.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks)
        for batch in batches:
            for start, texts in blocks(batch["text"]):
                ids, offsets, counts = own.encode(texts)
                ends = pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (ids, offsets)]
                by_text = zip(*(np.split(values, ends[1:-1]) for values in (ids, offsets)))
                decoded = pa.array([own.decode(i, o) for i, o in by_text], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, len(texts)), *lists, decoded], FIELDS)

    types = [docs.schema["doc_id"].dataType.simpleString(), "array<int>", "array<int>", "binary"]
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encoded, ", ".join(map(" ".join, zip(FIELDS, types))))


def decode_tokens(ids: Column, offsets: Column, ranks: bytes) -> Column:
    """The bytes of stored tokens, from their ids and offsets; empty for NULL or no ids."""

    @F.arrow_udf(T.BinaryType())
    def decoded(ids: pa.Array, offsets: pa.Array) -> pa.Array:
        own = codec(ranks)
        rows = zip(ids, offsets)
        known = ((i.values.to_numpy(), o.values.to_numpy()) if i.is_valid and len(i) else None for i, o in rows)
        return pa.array([own.decode(*row) if row else b"" for row in known], pa.binary())

    return decoded(ids, offsets)
