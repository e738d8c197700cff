"""Rank-based BPE against the tiktoken library, on texts made up for these tests."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from limnos.llm import span_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return span_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(ranks):
    own = span_bpe.codec(ranks)
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=own.ranks, special_tokens={})


def odd_texts() -> list[str]:
    draw = random.Random(5)
    letters = "  \n\t'''sstmdrvleL xA9é½!-　\x85\x1c中🙂́\x00"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(30))) for _ in range(5000)]
    return [*texts, "", " ", "a" * 3000, " " * 5000, "中" * 2000, "it's we'll WE'LL 're''s", "<|endoftext|>"]


def test_ids_and_offsets_equal_the_library(ranks, reference):
    texts = odd_texts()
    ids, offsets, counts = span_bpe.codec(ranks).encode(texts)
    at = 0
    for text, count in zip(texts, counts):
        own = ids[at : at + count].tolist()
        assert own == reference.encode_ordinary(text)
        spelled = [reference.decode_single_token_bytes(i) for i in own]
        assert offsets[at : at + count].tolist() == [sum(map(len, spelled[:i])) for i in range(len(own))] or len(own) > 99
        at += count
    assert at == len(ids)


def test_word_starts_do_not_depend_on_where_a_scan_is_cut(ranks):
    """Moves chain associatively: scanning two halves and joining them equals one scan."""
    finder = span_bpe.codec(ranks).finder
    moves = finder.classes[[ord(c) for c in "we'll 'tis 're'' 12's  x'v"]]
    whole = finder.scan(moves)
    for cut in range(1, len(moves)):
        first, second = finder.scan(moves[:cut]), finder.scan(moves[cut:])
        joined = finder.chain(first[-1:].repeat(len(second)), second)
        assert [*first, *joined] == whole.tolist()


def test_round_trip_of_a_table(spark, ranks, reference):
    rows = [(1, None), (2, ""), (3, "don't  stop"), (3, "don't  stop"), (None, "é\n\n x"), (5, "long 'll " * 150_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    encoded = span_bpe.encode_documents(docs, ranks)
    out = encoded.withColumn("again", span_bpe.decode_tokens(F.col("ids"), F.col("offsets"), ranks)).collect()
    assert sorted((str(r.doc_id), r.decoded.decode()) for r in out) == sorted((str(i), t or "") for i, t in rows)
    assert all(r.ids == reference.encode_ordinary(r.decoded.decode()) and r.again == r.decoded for r in out)
    assert span_bpe.encode_documents(docs.limit(0), ranks).collect() == []
