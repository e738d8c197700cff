"""Katz backoff language model over words, fitted and applied in one go.

The probability of a word after another is its Good-Turing discounted share of
what followed there in training; where it never followed, the model backs off to
the word's own discounted share, weighted so that all words together, with one
place for unknown words, sum to exactly one.

The vocabulary of a large corpus fits no single machine, so counts live in tables
partitioned by the hash of their key. Documents are packed into blocks. A block
lists each of its distinct words, pairs of words and histories once, sends them
to the partitions that own them, and gets the totals back in the same order. A
frequent word therefore travels once per block and not once per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnos.llm.text import return_memory
from limnos.session import cut_lineage

TOKENS_PER_PARTITION = 2_000_000
DISCOUNTED = 5  # counts up to this are discounted
_MIX = np.uint64(0x9E3779B97F4A7C15)
_END, _START = 0, 1  # local numbers of the end of a text and of the place before its first word


def _pack(values: np.ndarray) -> bytes:
    """Compress values; whole numbers one byte place after the other, as the upper bytes of small ones are alike."""
    if values.dtype.kind == "i":  # the sign goes last
        values = values << 1 ^ values >> 8 * values.itemsize - 1
    if values.dtype.kind in "iu":
        values = values.view("u1").reshape(-1, values.itemsize).T
    return zstandard.compress(values.tobytes(), 1)


def _unpack(packed: bytes, kind: str) -> np.ndarray:
    values, kind = np.frombuffer(zstandard.decompress(packed), "u1"), np.dtype(kind)
    if kind.kind in "iu":
        values = np.ascontiguousarray(values.reshape(kind.itemsize, -1).T).ravel()
    if kind.kind == "i":
        values = values.view(f"u{kind.itemsize}")
        values = values >> 1 ^ -(values & 1)
    return values.view(kind)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Unpack one row after the other: a batch can hold a partition's blocks, which are large."""
    for i in range(batch.num_rows):
        yield {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}
        return_memory()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the words of each batch of documents and pack them into one row."""
    for number, batch in enumerate(batches):
        if not batch.num_rows:
            continue
        ids, trained, texts = batch.columns
        known: dict[bytes, int] = {b"": _END, b" ": _START}
        tokens, sizes = [], []
        for text in texts:
            words = (text.as_py() or "").encode("utf-8", "replace").lower().split()
            tokens.append(np.array([known.setdefault(w, len(known)) for w in words] + [_END], np.int32))
            sizes.append(len(words) + 1)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64)
        row = [
            pa.array([TaskContext.get().partitionId() << 32 | number], pa.int64()),
            pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), trained),
            pa.array([sizes], pa.list_(pa.int32())),
            pa.array([hashes.tobytes()], pa.binary()),
            pa.array([_pack(np.concatenate(tokens))], pa.binary()),
        ]
        del known, tokens, hashes
        return_memory()
        yield pa.RecordBatch.from_arrays(row, ["block", "ids", "trained", "sizes", "words", "tokens"])


class Block:
    """One packed row with what the partitions have answered so far."""

    def __init__(self, row: dict):
        self.row = row
        self.sizes = np.array(row["sizes"])
        self.words = np.frombuffer(row["words"], np.uint64)
        self.tokens = _unpack(row["tokens"], "i4")

    def learned(self, numbers: np.ndarray, kinds: int) -> np.ndarray:
        """How often each of the ``numbers`` given to the tokens occurs in training texts."""
        return np.bincount(numbers[np.repeat(np.array(self.row["trained"], bool), self.sizes)], minlength=kinds)

    def pairs(self) -> None:
        """Number the distinct pairs of a word and the one before."""
        codes = np.empty(len(self.tokens), np.int64)
        codes[1:] = self.tokens[:-1]
        codes[np.cumsum(self.sizes) - self.sizes] = _START
        codes *= len(self.words)
        codes += self.tokens
        # Blocks are large: what `np.unique` does, without its copies.
        order = np.argsort(codes)
        codes = codes[order]
        new = np.concatenate([[True], codes[1:] != codes[:-1]])
        self.pair_of_token = np.empty(len(order), np.int32)
        self.pair_of_token[order] = np.cumsum(new, dtype=np.int32) - 1
        del order
        self.history, self.word = (n.astype(np.int32) for n in np.divmod(codes[new], len(self.words)))
        self.pair_keys = (self.words[self.history] * _MIX ^ self.words[self.word]) * _MIX
        self.pair_keys ^= self.pair_keys >> np.uint64(31)

    def answer(self, name: str, keys: np.ndarray, kind: str) -> np.ndarray:
        """What the partitions answered to `_requests` with the same keys, in their order."""
        got = [_unpack(a["answer"], kind) for a in sorted(self.row[name], key=lambda a: a["part"])]
        out = np.empty(len(keys), kind)
        out[np.argsort(keys)] = np.concatenate(got)
        return out


def _requests(block: int, keys: np.ndarray, values: np.ndarray, partitions: int) -> pa.RecordBatch:
    """Cut sorted keys into the partitions' ranges; their differences take less room than the keys."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    starts = np.arange(partitions + 1, dtype=object) * 2**64 // partitions
    ends = [*np.searchsorted(sorted_keys, starts[:-1].astype(np.uint64)), len(keys)]
    used = [p for p in range(partitions) if ends[p] < ends[p + 1]]
    cut = [slice(ends[p], ends[p + 1]) for p in used]
    values = values[order]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([block] * len(used), pa.int64()),
            pa.array(used, pa.int32()),
            pa.array([_pack(np.diff(sorted_keys[c], prepend=np.uint64(0))) for c in cut], pa.binary()),
            pa.array([_pack(values[c]) for c in cut], pa.binary()),
        ],
        ["block", "part", "keys", "values"],
    )


def _exchange(blocks: DataFrame, ask: Callable, reply: Callable, name: str, kept: bool = True) -> tuple[DataFrame, DataFrame]:
    """Let every block ask, add up per key, and return each block's answers in a column ``name``.

    ``ask`` turns a `Block` into requests. ``reply`` takes the values of all requests of a partition,
    the number of each one's key and the number of keys; it returns an answer per request and a row
    of totals. Also returns the sums of these totals. Answers that are used only once, together with
    ``blocks``, need not be ``kept``: Spark then moves the blocks once for both.
    """

    def asked(batches):
        for batch in batches:
            for row in _rows(batch):
                yield ask(Block(row))

    def replied(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpack(k, "u8"), dtype=np.uint64) for k in table["keys"].to_pylist()]
        key = np.unique(np.concatenate(keys), return_inverse=True)[1]
        answers, totals = reply(table["values"].to_pylist(), key, int(key.max()) + 1)
        cuts = np.split(answers, np.cumsum([len(k) for k in keys])[:-1])
        return_memory()
        return pa.table(
            {
                "block": table["block"],
                "part": table["part"],
                "answer": pa.array([_pack(a) for a in cuts], pa.binary()),
                "totals": pa.array([totals] + [None] * (len(keys) - 1), pa.list_(pa.int64())),
            }
        )

    requests = blocks.mapInArrow(asked, "block long, part int, keys binary, values binary")
    replies = requests.groupBy("part").applyInArrow(replied, "block long, part int, answer binary, totals array<long>")
    replies = cut_lineage(replies) if kept else replies
    sums = replies.select(F.posexplode("totals").alias("place", "total")).groupBy("place").agg(F.sum("total").alias("total"))
    own = replies.groupBy("block").agg(F.collect_list(F.struct("part", "answer")).alias(name))
    return own, sums


def _count(values: list[bytes], key: np.ndarray, keys: int) -> tuple[np.ndarray, list[int]]:
    """Total per key, with the sign of the first request for each key turned; and the counts of counts."""
    total = np.bincount(key, np.concatenate([_unpack(v, "i4") for v in values]), keys).astype(np.int64)
    answers = total[key]
    first = np.unique(key, return_index=True)[1]
    answers[first] *= -1
    low = np.bincount(np.minimum(total, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]
    return answers, [int(total.sum()), int((total > 0).sum()), *map(int, low)]


def _weigh(values: list[bytes], key: np.ndarray, keys: int) -> tuple[np.ndarray, None]:
    """Per history, the summed probabilities of its seen followers, after it and on their own."""
    sums = np.concatenate([_unpack(v, "f8").reshape(-1, 2) for v in values])
    total = np.stack([np.bincount(key, sums[:, i], keys) for i in (0, 1)], axis=1)
    return total[key].view("f8,f8").ravel(), None


def good_turing(counts_of_counts: list[int]) -> np.ndarray:
    """The factor for each count from 0 on that Katz's form of Good-Turing discounting gives.

    Where a small corpus has no usable counts of counts, a count loses a half.
    """
    n = [0, *counts_of_counts]
    factors = np.ones(DISCOUNTED + 2)
    above = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - above) / (1 - above) if n[r] and above < 1 else 0
        factors[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return factors


class Model:
    """The discounts of both orders, and the probability of single words."""

    def __init__(self, partitions: int):
        self.partitions = partitions

    def set_words(self, total: int, distinct: int, *counts: int) -> None:
        self.total, self.distinct = total, distinct
        self.word_factors = good_turing(counts)
        freed = sum(n * r * (1 - f) for r, (n, f) in enumerate(zip([0, *counts], self.word_factors))) / max(1, total)
        self.unknown = max(freed, 1 / (total + 1))
        self.scale = (1 - self.unknown) / (1 - freed) / max(1, total) if total else 0

    def alone(self, count: np.ndarray) -> np.ndarray:
        """Probability of words by their training counts, without regard to the word before."""
        known = self.word_factors[np.minimum(count, DISCOUNTED + 1)] * count * self.scale
        return np.where(count > 0, known, self.unknown)

    def after(self, pair_count: np.ndarray, history_count: np.ndarray) -> np.ndarray:
        """Discounted share of a pair among all that followed its history; 0 if it never did."""
        return self.pair_factors[np.minimum(pair_count, DISCOUNTED + 1)] * pair_count / np.maximum(history_count, 1)


def _ask_words(block: Block, partitions: int) -> pa.RecordBatch:
    counts = block.learned(block.tokens, len(block.words))
    counts[_START] = 0
    return _requests(block.row["block"], block.words, counts.astype(np.int32), partitions)


def _ask_pairs(block: Block, partitions: int) -> pa.RecordBatch:
    block.pairs()
    counts = block.learned(block.pair_of_token, len(block.pair_keys))
    return _requests(block.row["block"], block.pair_keys, counts.astype(np.int32), partitions)


def _counted(block: Block, model: Model, texts: int) -> None:
    """Fill in the training counts of the block's words, histories and pairs."""
    block.pairs()
    block.count = np.abs(block.answer("word_counts", block.words, "i8"))
    block.history_count = block.count.copy()
    block.history_count[_START] = texts
    signed = block.answer("pair_counts", block.pair_keys, "i8")
    block.first, block.pair_count = signed < 0, np.abs(signed)
    block.after = model.after(block.pair_count, block.history_count[block.history])


def _ask_histories(block: Block, model: Model, texts: int) -> pa.RecordBatch:
    _counted(block, model, texts)
    alone = model.alone(block.count)[block.word]
    sums = [np.bincount(block.history, v * block.first, len(block.words)) for v in (block.after, alone)]
    values = np.stack(sums, axis=1).view("f8,f8").ravel()
    return _requests(block.row["block"], block.words, values, model.partitions)


def _score(block: Block, model: Model, texts: int) -> list:
    _counted(block, model, texts)
    sums = block.answer("followers", block.words, "f8,f8")
    seen_after, seen_alone = sums["f0"], sums["f1"]
    # Something is always left for words that never followed.
    left = np.where(seen_after > 0, np.maximum(1 - seen_after, 1 / (block.history_count + 1)), 1)
    scale = np.where(seen_after > 0, (1 - left) / np.where(seen_after > 0, seen_after, 1), 1)
    back_off = left / np.maximum(1 - seen_alone, model.unknown)
    alone = model.alone(block.count)
    pair = np.where(
        block.pair_count > 0, block.after * scale[block.history], back_off[block.history] * alone[block.word]
    )
    base = np.log10((block.count + 1) / (model.total + model.distinct + 1))
    # No text is without a token, as each has its end.
    starts = np.cumsum(block.sizes) - block.sizes
    return [
        np.add.reduceat(of_kind[kind], starts, dtype=dtype)
        for of_kind, kind, dtype in (
            (block.count > 0, block.tokens, np.int64),
            (base, block.tokens, np.float64),
            (np.log10(pair), block.pair_of_token, np.float64),
        )
    ]


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model of those for which ``held_out``, a condition on ``id``, is not true.

    A-Z are lower-cased, words end at ASCII white space, and each text closes with
    an end token. Returns one row per input row: the id (named as in the input),
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` and ``score``: the text's log10 probability
    under single-word counts plus one, and under the backoff model.

    A NULL or empty text is one end token. Rows that repeat are scored, and
    learned from, each. NULL ids are allowed. Without training rows all words are
    unknown. An empty table gives no rows; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    rows = rows.select("id", (~F.coalesce(held_out, F.lit(False))).alias("trained"), "text")
    kind = rows.schema["id"].dataType.simpleString()
    blocks = cut_lineage(
        rows.mapInArrow(
            _blocks, f"block long, ids array<{kind}>, trained array<boolean>, sizes array<int>, words binary, tokens binary"
        )
    )
    extent = blocks.agg(
        F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, s: a + s)).alias("tokens"),
        F.sum(F.size(F.filter("trained", lambda t: t))).alias("texts"),
        F.count(F.lit(1)).alias("blocks"),
    ).first()
    texts = extent.texts or 0
    partitions = 1 + (extent.tokens or 0) // TOKENS_PER_PARTITION
    model = Model(partitions)

    def totals(sums: DataFrame) -> list[int]:
        return [row.total for row in sums.orderBy("place").collect()] or [0] * (DISCOUNTED + 3)

    words, sums = _exchange(blocks, partial(_ask_words, partitions=partitions), _count, "word_counts")
    model.set_words(*totals(sums))
    pairs, sums = _exchange(blocks, partial(_ask_pairs, partitions=partitions), _count, "pair_counts")
    model.pair_factors = good_turing(totals(sums)[2:])
    # Few blocks share a partition, as a task takes all of its own at once.
    counted = blocks.repartition(2 * extent.blocks + 1, "block").join(words, "block").join(pairs, "block")
    followers, _ = _exchange(counted, partial(_ask_histories, model=model, texts=texts), _weigh, "followers", kept=False)

    def scored(batches):
        for batch in batches:
            for i, row in enumerate(_rows(batch)):
                block = Block(row)
                known, base, score = _score(block, model, texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["ids"][i].values,
                        pa.array([not t for t in row["trained"]]),
                        pa.array(block.sizes, pa.int64()),
                        pa.array(known),
                        pa.array(np.full(len(base), model.total), pa.int64()),
                        pa.array(base),
                        pa.array(score),
                    ],
                    ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    columns = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return counted.join(followers, "block").mapInArrow(scored, f"id {kind}, {columns}").withColumnRenamed("id", doc_id)
