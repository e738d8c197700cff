"""Ranked search against scoring every document, on texts made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from limnos.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, count=20):
    held = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    holding = Counter(term for _, c in held for term in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in held:
            size = 75 + 25 * sum(c.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * size))
                for t in terms(text)
                if c[t]
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:count], 1)]
    return sorted(rows)


def test_results_equal_scoring_every_document(spark):
    draw = random.Random(7)
    words = ["É", "é", "Ab", "aB", "x1", "中文", "the", "THE", *(f"w{i}" for i in range(60))]
    text = lambda most: draw.choice([" ", "-", "_\n"]).join(draw.choices(words, range(len(words), 0, -1), k=draw.randrange(most)))
    docs = [(i, text(60)) for i in range(400)] + [(1000 + i, "the same w1 w2") for i in range(50)]  # many ties
    docs += [(None, "w1 w2 w3"), (2000, None), (2001, ""), (2002, "?! "), (7, "w5"), (7, "w5"), (2003, "w1 the " * 40_000)]
    items = [(i, text(12)) for i in range(30)] + [(40, "the w1 w1 W1"), (41, None), (42, ""), (43, "unheard-of"), (44, "w2 same")]
    table = spark.createDataFrame([(*d, "x", 0) for d in docs], "doc_id long, text string, item_id string, rank int")
    asked = spark.createDataFrame([(*i, 5) for i in [*items, (40, "the w1 w1 W1")]], "item_id int, text string, doc_id int")
    expected = brute_force(docs, items)
    for terms_per_pass in (1000, 40):
        found = lexical_search.search_documents(table, asked, terms_per_pass=terms_per_pass)
        assert sorted(map(tuple, found.collect())) == expected
    assert lexical_search.search_documents(table.limit(0), asked).collect() == []
    assert lexical_search.search_documents(table, asked.limit(0)).collect() == []


def test_treap_finds_the_highest_columns_with_ties():
    draw = np.random.default_rng(2)
    for bits in (1, 3, 6):
        side = 1 << bits
        grid = draw.integers(0, 9, (side, side)) * (draw.random((side, side)) < 0.3)
        grid[0, 0] = 5
        rows, columns = np.nonzero(grid)
        treap = lexical_search.Treap(rows, columns, grid[rows, columns], bits)
        asked, weights = draw.permutation(side)[: side // 2], draw.integers(1, 4, side // 2)
        sums = weights @ grid[asked]
        for count in (1, 2, side):
            found, scores = treap.search(asked, weights, 1, count)
            least = max(1, np.sort(sums)[-count])
            assert sorted(found) == np.flatnonzero(sums >= least).tolist() and (scores == sums[found]).all()


def test_results_do_not_depend_on_how_documents_are_cut(monkeypatch):
    draw = random.Random(8)
    texts = [" ".join(draw.choices("abcdef", k=draw.randrange(8))) for _ in range(300)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array(texts)], ["doc_id", "text"])
    schema = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])
    items = [(1, np.array([0, 2]), np.array([3, 1])), (2, np.array([1]), np.array([2]))]
    search = lexical_search.search_grids(pa.array([b"a", b"c", b"e"]), items, 290, 1000, 20, schema)
    whole = pa.Table.from_batches(search(iter([batch]))).to_pylist()
    for limit in ("GRID_DOCUMENTS", "GRID_CELLS", "SPLIT_BYTES"):
        monkeypatch.setattr(lexical_search, limit, 9)
        assert pa.Table.from_batches(search(iter([batch.slice(0, 100), batch.slice(100)]))).to_pylist() == whole
