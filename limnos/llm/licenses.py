"""Licence texts and notices found by patience alignment.

A notice may be reworded a little, so its words are aligned with the text's:
words that occur once in both are anchors, the longest run of anchors in the
same order stays, and the gaps between them are aligned in the same way. The
share of the notice's words that find a partner is its coverage.

Where to align follows from the coverage asked for: if at most m words of a
notice may be missing, at least one of any m + 1 of them is there. So only the
surroundings of its m + 1 words that are rarest in the text are aligned.

Some licences differ in a version number only. The words by which a notice
differs from a similar one of another licence must therefore be among the
aligned ones. They follow from aligning the notices with each other.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limnos.llm.license_texts import LICENSES, NOTICES

WORD = re.compile(r"\w+")

FOUND = T.ArrayType(
    T.StructType(
        [
            T.StructField("license", T.StringType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("coverage", T.DoubleType()),
        ]
    )
)


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, sorted by their first number, whose second numbers rise."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        before.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(b)
            piles.append(i)
        else:
            tops[pile], piles[pile] = b, i
    run, i = [], piles[-1] if piles else -1
    while i >= 0:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def align(text: Sequence[str], notice: Sequence[str]) -> list[tuple[int, int]]:
    """Places of equal words in ``text`` and ``notice``, both rising."""
    matched, gaps = [], [(0, len(text), 0, len(notice))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == notice[b]:
            matched.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == notice[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matched.append((a_end, b_end))
        times, other_times = Counter(text[a:a_end]), Counter(notice[b:b_end])
        at = {notice[j]: j for j in range(b, b_end) if other_times[notice[j]] == 1}
        anchors = _rising([(i, at[text[i]]) for i in range(a, a_end) if times[text[i]] == 1 and text[i] in at])
        matched += anchors
        if anchors:
            for (i, j), (i_end, j_end) in zip([(a - 1, b - 1), *anchors], [*anchors, (a_end, b_end)]):
                gaps.append((i + 1, i_end, j + 1, j_end))
    return sorted(matched)


@lru_cache(maxsize=8)
def telling_words(notices: tuple[tuple[str, str], ...], min_coverage: float) -> list[tuple[str, list[str], list[set[int]]]]:
    """Each notice's licence, its words, and the places of those that tell it from each similar one."""
    split = [(name, WORD.findall(notice.lower())) for name, notice in notices]
    described = []
    for name, words in split:
        telling = []
        for other, other_words in split:
            shared = {j for _, j in align(other_words, words)} if other != name else set()
            if min_coverage * len(words) <= len(shared) < len(words):
                telling.append(set(range(len(words))) - shared)
        described.append((name, words, telling))
    return described


def find_notices(
    text: str, notices: tuple[tuple[str, str], ...] = (*LICENSES, *NOTICES), min_coverage: float = 0.8
) -> list[tuple[str, int, int, float]]:
    """Every notice in a text, as licence, first character, end and coverage.

    Of notices that overlap, the one with the most aligned words stays.
    """
    words = WORD.findall(text.lower())
    present = set(words)
    places, spans = None, []
    found = []
    for name, wanted, telling in telling_words(notices, min_coverage):
        missing = len(wanted) - -int(-min_coverage * len(wanted) // 1)
        if len(set(wanted) - present) > missing:
            continue
        if places is None:
            places = defaultdict(list)
            for i, w in enumerate(words):
                places[w].append(i)
        rarest = sorted(range(len(wanted)), key=lambda j: len(places.get(wanted[j], ())))[: missing + 1]
        for start in sorted({i - j for j in rarest for i in places.get(wanted[j], ())}):
            low = max(0, start - missing)
            matched = align(words[low : start + len(wanted) + missing], wanted)
            aligned = {j for _, j in matched}
            told = all(len(places_apart & aligned) >= min_coverage * len(places_apart) for places_apart in telling)
            if told and len(matched) >= min_coverage * len(wanted):
                found.append((len(matched), -low - matched[0][0], low + matched[-1][0], len(matched) / len(wanted), name))
    if found:
        spans = [m.span() for m in WORD.finditer(text)]
    taken, kept = set(), []
    for _, first, last, coverage, name in sorted(found, reverse=True):
        if taken.isdisjoint(range(-first, last + 1)):
            taken.update(range(-first, last + 1))
            kept.append((name, spans[-first][0], spans[last][1], coverage))
    return sorted(kept, key=lambda k: k[1])


def scan_licenses(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    notices: Sequence[tuple[str, str]] = (*LICENSES, *NOTICES),
    min_coverage: float = 0.8,
) -> DataFrame:
    """List the licence texts and notices in each text.

    Returns one row per notice: the document's id (named as in the input),
    ``license``, ``start`` and ``end`` (characters of the text, from 0) and
    ``coverage``. Letter case and punctuation don't matter.

    NULL and empty texts hold no notice. Repeated rows are reported each, and so
    is a notice that a text repeats. An empty table gives no rows; other columns
    are ignored.
    """

    notices = tuple(notices)

    @F.arrow_udf(FOUND)
    def notices_in(texts: pa.Array) -> pa.Array:
        names = [field.name for field in FOUND.elementType]
        rows = [find_notices(t.as_py() or "", notices, min_coverage) for t in texts]
        kind = pa.list_(
            pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("coverage", pa.float64())])
        )
        return pa.array([[dict(zip(names, found)) for found in row] for row in rows], kind)

    return docs.select(F.col(doc_id), F.explode(notices_in(F.col(text))).alias("found")).select(doc_id, "found.*")
