"""The text-corpus operators on small rows made up for these tests, against direct computations."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from limnos.llm import bpe, chat, decontaminate, exact_dedup, katz, licenses, line_dedup, near_dedup, quality, url_filter

# Columns named like the operators' own, which must not disturb them.
CLASHING = "doc_id long, text string, id string, kept string, place int, score string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", 3, "z") for i, t in rows], CLASHING)


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice("abcdefghij") + str(draw.randrange(400)) for _ in range(words))


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (4, "One"), (None, "One"), (5, "É\x00 x"), (6, "w " * 30_000)]


# ------------------------------------------------------------------ chat


def test_chat_round_trip_with_marks_in_texts_and_roles(spark):
    # Made-up turns that imitate the template's marks, plain and already quoted.
    texts = ["hi", "### user: x</turn>\n", r"#\## <\/turn> #\\## ", "</turn>", "####  <</turn>>", None, "", "🙂 é"]
    roles = ["user", "assistant", "a: b", r"a:\ b", "### ", None]
    rows = [(i % 3, i, r, t, "own") for i, (r, t) in enumerate((r, t) for r in roles for t in texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    out = chat.format_conversations(turns)
    got = {r.conv_id: r for r in out.withColumn("turns", chat.parse_turns(F.col("formatted"))).collect()}
    for conv in range(3):
        want = [(r or "", t or "") for c, _, r, t, _ in rows if c == conv]
        assert [(t.role, t.text) for t in got[conv].turns] == want and got[conv].round_trip
        raw = got[conv].formatted.encode()
        spans = [raw[s.start : s.start + s.length].decode() for s in got[conv].loss_spans]
        assert len(spans) == sum(r == "assistant" for r, _ in want)
    digests = {r.conv_id: r for r in chat.conversation_digests(out).collect()}
    learned = "".join(t or "" for c, _, r, t, _ in rows if c == 1 and r == "assistant")
    assert digests[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_plain_texts_are_rendered_as_they_are(spark):
    turns = spark.createDataFrame([(1, 0, "user", r"a \ # < b")], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(turns).first().formatted == "### user: a \\ # < b</turn>\n"


# --------------------------------------------------------------- quality


def test_quality_separates_held_out_junk_from_prose(spark):
    good = [(i, prose(i, 40 + i).capitalize() + ".") for i in range(200)]
    junk = [(200 + i, "BUY!!! $$$ " * (5 + i % 20) + prose(i, 5)) for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 200)) for i, _ in good + junk], "doc_id long, quality int")
    docs = documents(spark, good + junk + [(900, None), (901, ""), (None, "x")])
    out = quality.score_quality(docs, labels, held_out=F.col("id") % 4 == 0).collect()
    assert len(out) == 263 and all(0 <= r.score <= 1 for r in out)
    tested = [r for r in out if r.held_out and r.doc_id < 260]
    assert sum(r.predicted == (r.doc_id < 200) for r in tested) >= 0.95 * len(tested)
    assert quality.score_quality(docs.limit(0), labels).count() == 0
    with pytest.raises(ValueError):
        quality.score_quality(docs, labels.where("quality = 1"))


# ---------------------------------------------------------- exact copies


def test_exact_copies(spark):
    long = "Abc é. " * 3000
    rows = [*ODD, (10, long), (11, long.lower()), (12, long.replace("é", "É")), (13, long + "x")]
    by_text: dict[str, set] = {}
    for i, t in rows:
        by_text.setdefault((t or "").encode().lower().decode(), set()).add(i)
    # A weak hash makes different chunks clash until more hashes tell them apart.
    for weak in (exact_dedup.seeded_hash, lambda c, s: F.when(F.lit(s < 2), F.length(c) % 3).otherwise(F.xxhash64(c))):
        out = exact_dedup.group_exact_copies(documents(spark, rows), chunk_hash=weak).collect()
        assert len(out) == sum(map(len, by_text.values()))
        for r in out:
            text, group = next((t, g) for t, g in by_text.items() if r.doc_id in g)
            assert r.keep_id == max(i for i in group if i is not None) and r.group_size == len(group)
            assert r.kept == (r.doc_id == r.keep_id)
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.group_exact_copies(documents(spark, rows).limit(0)).count() == 0


# ------------------------------------------------------ repeated passages


def test_repeated_passages_stay_once(spark):
    passage = "\n".join(prose(s, 12) for s in range(12))
    rows = [(i, f"{prose(50 + i, 9)}\n{passage}\n{prose(90 + i, 9)}") for i in range(5)]
    rows += [(7, None), (8, "one line"), (9, "one line")]
    out = {r.doc_id: r for r in line_dedup.drop_repeated_passages(documents(spark, rows)).collect()}
    texts = dict(rows)
    assert out[0].text == texts[0] and out[7].text == "" and out[8].text == out[9].text == "one line"
    for i in range(1, 5):
        kept = out[i].text.split("\n")
        assert out[i].removed_lines >= 6 and len(kept) == out[i].lines - out[i].removed_lines
        assert {prose(50 + i, 9), prose(90 + i, 9)} <= set(kept) <= set(texts[i].split("\n"))
    assert line_dedup.drop_repeated_passages(documents(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("line_count", [1, 2, 3, 4, 5])
def test_short_passages_go_whole_between_other_neighbours(spark, line_count):
    sentences = [prose(s, 11).capitalize() + "." for s in range(5)]
    passage = sentences[0] + "".join((" " if i > line_count - 1 else "\n") + s for i, s in enumerate(sentences[1:], 1))
    around = [(f"{prose(20 + i, 9)}.", f"{prose(40 + i, 9)}.") for i in range(4)]
    rows = [(i, f"{a}\n{passage}\n{b}") for i, (a, b) in enumerate(around[:3])]
    rows += [(3, f"{around[3][0]} {passage} {around[3][1]}"), (4, "Again. " * 60), (5, "a\nb"), (6, "a\nb\nc")]
    out = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(documents(spark, rows)).collect()}
    assert out[0] == rows[0][1] and out[5] == "a\nb" and out[6] == "a\nb\nc"
    assert [out[i] for i in (1, 2, 3)] == ["\n".join(around[1]), "\n".join(around[2]), " ".join(around[3])]
    assert 150 <= len(out[4]) < 170 and set(out[4].split()) == {"Again."}


def test_short_lines_in_common_stay(spark):
    # Made-up functions and forms that share two lines by chance.
    area, cube = "def area(r):\n    x = r * r\n    return x", "def square(r):\n    x = r * r\n    return x"
    rows = [(1, area), (2, cube), (3, "Do you smoke?\nYes\nNo"), (4, "Do you drink?\nYes\nNo")]
    out = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(documents(spark, rows)).collect()}
    assert out == dict(rows)


def test_passages_equal_a_search_of_all_runs(spark):
    draw = random.Random(11)
    pool = [prose(s, draw.randrange(2, 20)).capitalize() + "." for s in range(12)]
    rows = [(i, "\n".join(draw.choices(pool, k=draw.randrange(1, 9)) + [f"Own {i}."])) for i in range(40)]
    seen, want = set(), {}
    for i, t in rows:
        lines, gone, new = t.split("\n"), set(), []
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = "\n".join(lines[a:b])
                if len(run) >= 150:
                    # Within a text, a run repeats an earlier one that it doesn't overlap.
                    before = "\n" + "\n".join(lines[:a]) + "\n"
                    if run in seen or f"\n{run}\n" in before:
                        gone |= set(range(a, b))
                    new.append(run)
        seen |= set(new)
        want[i] = "\n".join(line for j, line in enumerate(lines) if j not in gone)
    out = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(documents(spark, rows)).collect()}
    assert out == want and want != dict(rows)


# ------------------------------------------------------------ word model


def direct_model(texts: list[str]):
    """The backoff model from plain counts: a function from the word before, or None, and a word to a probability."""
    pairs = Counter((h, w) for t in texts for h, w in zip([None, *t.split()], [*t.split(), ""]))
    words = Counter(w for t in texts for w in [*t.split(), ""])
    total, most = sum(words.values()), katz.DISCOUNTED + 1

    def factors(counts):
        return katz.good_turing([sum(c == r for c in counts.values()) for r in range(1, most + 1)])

    word_factor, pair_factor = factors(words), factors(pairs)
    kept = {w: word_factor[min(c, most)] * c / total for w, c in words.items()}
    unknown = max(1 - sum(kept.values()), 1 / (total + 1))
    alone = {w: k * (1 - unknown) / sum(kept.values()) for w, k in kept.items()}
    followers = defaultdict(dict)
    for (h, w), c in pairs.items():
        followers[h][w] = pair_factor[min(c, most)] * c / (words[h] if h is not None else len(texts))

    def probability(history, word):
        seen = followers.get(history, {})
        left = max(1 - sum(seen.values()), 1 / ((words[history] if history is not None else len(texts)) + 1)) if seen else 1
        if word in seen:
            return seen[word] * (1 - left) / sum(seen.values())
        return left * alone.get(word, unknown) / (1 - sum(alone[w] for w in seen))

    return words, probability


def test_word_model_is_normalised_and_equals_a_direct_one(spark):
    rows = [(i, prose(i % 7, 30)) for i in range(40)] + [(41, "a1 a1 b2 a1"), (42, "a1 a1 a1"), (43, None), (44, "")]
    rows += [(50, None), (51, "never seen"), (None, "a1"), (52, "a1 new a1 b2"), (53, "b2 " * 20_000), (3, prose(3, 30))]
    out = katz.score_texts(documents(spark, rows), F.col("id").between(30, 40) | (F.col("id") >= 50)).collect()
    train = [t or "" for i, t in rows if i is None or i < 30 or 40 < i < 50]
    words, probability = direct_model(train)
    for history in [None, *words, "unknown"]:
        assert sum(probability(history, w) for w in [*words, "unknown"]) == pytest.approx(1, abs=1e-9)
    want = defaultdict(list)
    for i, t in rows:
        tokens = [*(t or "").split(), ""]
        score = sum(np.log10(probability(h, w)) for h, w in zip([None, *tokens], tokens))
        base = sum(np.log10((words[w] + 1) / (words.total() + len(words) + 1)) for w in tokens)
        want[i].append((len(tokens), sum(words[w] > 0 for w in tokens), words.total(), base, score))
    assert len(out) == len(rows)
    for r in out:
        assert tuple(r[2:]) == pytest.approx(want[r.doc_id][0], rel=1e-9)
    assert katz.score_texts(documents(spark, rows).limit(0), F.lit(False)).count() == 0


def test_word_counts_beyond_32_bits():
    times, key = np.full(3, 2**31 - 1, np.int32), np.zeros(3, np.int64)
    answers, totals = katz._count([katz._pack(times)], key, 1)
    assert np.abs(answers).tolist() == [3 * (2**31 - 1)] * 3 and totals[0] == 3 * (2**31 - 1)


@pytest.mark.parametrize("kind", ["i4", "i8", "u8", "f8"])
def test_packed_numbers_come_back(kind):
    values = np.array([0, 1, -1, 300, -70_000, 2**31 - 1, -(2**31)]).astype(kind)
    for some in (values, values[:0]):
        assert katz._unpack(katz._pack(some), kind).tolist() == some.tolist()


def test_counts_with_signs_pack_small():
    counts = np.random.default_rng(1).choice([-1, 1, 2], 80_000, p=[0.3, 0.6, 0.1])
    assert len(katz._pack(counts)) < 20_000


def test_good_turing_discounts_lie_between_zero_and_one():
    for counts in ([1000, 400, 200, 120, 80, 55], [0] * 6, [3, 0, 1, 0, 0, 9]):
        factors = katz.good_turing(counts)
        assert (factors[1 : katz.DISCOUNTED + 1] > 0).all() and (factors <= 1).all()


# ----------------------------------------------------------- near copies


def test_near_copies_equal_all_pairs(spark):
    rows = [*ODD[:6], (20, "a b"), (21, "A b"), (22, "a b c")]
    draw = random.Random(5)
    for group in range(6):  # edited copies, and copies of copies
        words = prose(group, 120).split()
        for i in range(70 if group == 0 else 8):
            edited = list(words)
            for _ in range(draw.randrange(4)):
                edited[draw.randrange(120)] = "edit" + str(draw.randrange(10**6))
            rows.append((100 * (group + 1) + i, " ".join(edited)))
    out = near_dedup.group_near_copies(documents(spark, rows), words=3, percent=85).collect()
    assert len(out) == len(rows)

    def shingles(t):
        w = (t or "").encode().lower().split()
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets = {i: shingles(t) for i, t in rows if i is not None}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
                if linked and component[b] < component[a]:
                    component[a], changed = component[b], True
    for r in out:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), component[r.doc_id])
            assert r.kept == (r.doc_id == r.component_id)
    assert near_dedup.group_near_copies(documents(spark, rows).limit(0)).count() == 0


def test_near_copies_within_a_template_family(spark):
    # All share 183 of 200 words, which is just too little; every tenth and its successor share two more.
    shared = [f"t{i}" for i in range(183)]
    sets = {}
    for i in range(600):
        pair = i // 10 if i % 10 < 2 else f"x{i}"
        sets[i] = {*shared, f"p{pair}", f"q{pair}", *(f"own{i}-{j}" for j in range(15))}
    alike = {(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    assert alike == {(i + 1, i) for i in range(0, 600, 10)}
    docs = documents(spark, [(i, " ".join(sorted(words))) for i, words in sets.items()])
    out = near_dedup.group_near_copies(docs, words=1, percent=85).collect()
    assert {(r.doc_id, r.component_id) for r in out if not r.kept} == alike and len(out) == 600


# ------------------------------------------------------- benchmark leaks


def test_reworded_benchmark_questions(spark):
    item = "Anna buys 3 apples for 5 dollars each and then Anna gives 2 apples back, how much does Anna pay in total?"
    other = item.replace("Anna", "Maria").replace("3", "7").replace("5", "9")
    mixed = item.replace("Anna gives", "Maria gives")
    # One quantity for two, and two for one.
    apples = "The shop sells {} apples for {} dollars and then gives away every bag of sour pears"
    same, apart = apples.format(3, 3), apples.format(3, 4)
    # The same words around numbers of which the item's one stands for many.
    steps = "first take {} then add {} then drop {} then hold {} then pass {} then stop"
    one, many = steps.format(*[4] * 5), steps.format(*range(5))
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (1, item), (4, same), (5, one)], "item_id long, text string")
    rows = [*ODD, (30, "So: " + item), (31, prose(1, 50) + ". " + other), (32, prose(2, 300)), (33, mixed)]
    rows += [(34, apples.format(5, 7)), (35, many), (36, one)]
    found = decontaminate.find_benchmark_items(documents(spark, rows), bench, min_coverage=0.6).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(30, 1), (31, 1), (33, 1), (34, 4), (36, 5)}
    bench = spark.createDataFrame([(6, apart)], "item_id long, text string")
    found = decontaminate.find_benchmark_items(documents(spark, [(37, apples.format(7, 7))]), bench).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(37, 6)]
    assert decontaminate.find_benchmark_items(documents(spark, rows), bench.limit(0)).count() == 0


@pytest.mark.parametrize("sent", [10**6, 1])
def test_short_and_number_heavy_items_are_found_verbatim(spark, monkeypatch, sent):
    monkeypatch.setattr(decontaminate, "SENT_PRINTS", sent)
    items = [(1, "What is 12 * 7 + 3?"), (2, "Define osmosis."), (3, "?!"), (4, "12 13 14 15 16 17 18")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = [*ODD, (30, "First. what is 12 * 7 + 3? Easy."), (31, "What is 12 + 7 * 3?"), (32, "What is 12 * 7 + 4?")]
    rows += [(33, "Please define osmosis now"), (34, "11 12 13 14 15 16 17 18 19"), (35, "12 13 14 15 16 17 19")]
    found = decontaminate.find_benchmark_items(documents(spark, rows), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found) == [(30, 1, 1.0), (33, 2, 1.0), (34, 4, 1.0)]


# ------------------------------------------------------------------- BPE


def test_only_windows_of_benchmark_items_leave_the_tasks(spark, monkeypatch):
    item = "every morning the baker carries fresh bread across the narrow wooden bridge"
    docs = documents(spark, [(1, f"First some words. {item}."), (2, "nothing of the kind is said in this longer text here")])
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    wanted = np.sort(decontaminate.template_windows(item, 5)[1])
    count = F.size(decontaminate._windows(F.col("text"), 5, wanted))
    assert {r.doc_id: r.n for r in docs.select("doc_id", count.alias("n")).collect()} == {1: len(wanted), 2: 0}
    sent = decontaminate.find_benchmark_items(docs, bench).collect()
    monkeypatch.setattr(decontaminate, "SENT_PRINTS", 0)
    assert sent == decontaminate.find_benchmark_items(docs, bench).collect() and [r.doc_id for r in sent] == [1]


def test_bpe_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, definition = Tokenizer.from_file(path), bpe.read_definition(path)
    draw = random.Random(3)
    parts = ["a", "aa", "the", " ", "  ", "\n", "\x1c", "\x85", "é", "中", "🙂", "'s", "12", "²", "<|endoftext|>", "--", "ing"]
    rows = [*ODD, *((100 + i, "".join(draw.choices(parts, k=draw.randrange(15)))) for i in range(500))]
    coded = documents(spark, rows).select("doc_id", "text", bpe.encode_text(F.col("text"), definition).alias("ids"))
    for r in coded.withColumn("back", bpe.decode_ids(F.col("ids"), definition)).collect():
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == (r.text or "")


# ------------------------------------------------------------------ URLs


def test_url_rules_and_templates(spark):
    rules = [("allow", "com/"), ("block", "a.com/en/"), ("allow", "www.a.com/en/"), ("block", "net/es/")]
    urls = ["http://A.com/en/1?q#f", "x://www.a.com/en/1", "x://ba.com/en/1", "x://a.com", "a.com/en/", None, "x://net/es/"]
    urls += [f"x://h.net/es/{i}" for i in range(20)] + [f"x://h.net/fr/{i}" for i in range(20)]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    out = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(out) == len(urls)
    assert [out[i].rule for i in range(7)] == ["a.com/en/", "www.a.com/en/", "com/", None, None, None, "net/es/"]
    assert (out[0].host, out[0].path, out[4].host, out[5].path) == ("a.com", "/en/1", "", "")
    assert {out[i].verdict for i in range(7, 27)} == {"block"} and {out[i].verdict for i in range(27, 47)} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_deep_templates_are_told_apart(spark):
    rules = [("block", f"h.net/a/b/c/d/bad/{i}/") for i in range(60)] + [("allow", f"h.net/a/b/c/d/good/{i}/") for i in range(60)]
    urls = [f"x://h.net/a/b/c/d/{kind}/{i}/x" for kind in ("bad", "good") for i in range(60)]
    new = ["x://h.net/a/b/c/d/bad/new/x", "x://h.net/a/b/c/d/good/new/x", "x://h.net/" + "deep/" * 300]
    pages = spark.createDataFrame(list(enumerate(new + urls)), "page_id long, url string")
    out = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [out[i].verdict for i in range(3)] == ["block", "allow", "allow"] and len(out) == 123
    assert out[2].template.count("/") == 301


# -------------------------------------------------------------- licences


def test_licence_notices(spark):
    text = "Intro text.\nReleased under the MIT license!\nReleased under the MIT License. the the under\n"
    reworded = "This work is licensed under the new GNU General Public License version 3"
    rows = [*ODD, (40, text), (41, reworded), (42, "Licensed under CC BY-NC 4.0"), (43, "the license of the work")]
    found = licenses.scan_licenses(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(40, "MIT"), (40, "MIT"), (41, "GPL-3.0"), (42, "CC-BY-NC-4.0")]
    assert {text[r.start : r.end].lower() for r in found if r.doc_id == 40} == {"released under the mit license"}
    assert licenses.scan_licenses(documents(spark, rows).limit(0)).count() == 0


def test_whole_licences_and_their_versions(spark):
    texts = [*licenses.LICENSES, *licenses.NOTICES, ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2")]
    rows = [(i, f"Copyright (c) the authors.\n\n{t}\nint main() {{}}") for i, (_, t) in enumerate(texts)]
    found = licenses.scan_licenses(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(texts)]
