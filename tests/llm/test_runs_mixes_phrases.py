"""Word runs, source mixes and phrase scores against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lendscore.llm import mixing, phrases, repeated_runs

SCHEMA = "doc_id long, text string, lang string, source string, n long, size string, words string"


def table(spark, rows):
    """Documents with three columns whose names clash with results."""
    return spark.createDataFrame([(i, t, lang, source, 7, "x", "y") for i, t, lang, source in rows], SCHEMA)


def all_runs(words, repeats=4, least=6):
    """Every lag over the whole text, smallest period first."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(least, repeats * q):
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def looping(rng, letters):
    words = []
    for _ in range(rng.randrange(1, 6)):
        block = [rng.choice(letters) for _ in range(rng.randrange(1, 9))]
        words += block * rng.randrange(1, 9) if rng.random() < 0.6 else block
    return words


def test_runs_equal_a_scan_of_all_lags():
    rng = random.Random(2)
    for _ in range(5000):
        words = looping(rng, "abcde"[:rng.randrange(1, 6)])
        assert repeated_runs.word_runs(words) == all_runs(words)


def test_long_runs_next_to_long_prose():
    rng = random.Random(3)
    prose = [str(rng.randrange(900)) for _ in range(30_000)]
    loop = [str(i) for i in range(700)] * 5
    assert repeated_runs.word_runs(prose + loop + prose) == [(30_000, 3500, 700)]


def test_run_report(spark):
    rng = random.Random(4)
    texts = ["a b " * 4, None, "", " \n ", "one", "x " * 3000, "é 漢\xa0漢 " * 9 + "\x1c end", "a b " * 4]
    texts += [" ".join(looping(rng, "abc")) for _ in range(60)]
    docs = table(spark, [(i if i else None, t, "en", "s") for i, t in enumerate(texts)])
    got = repeated_runs.run_report(docs).collect()
    assert len(got) == len(texts)
    for row in got:
        words = [w for w in re.split("[ \t-\r]+", texts[row["doc_id"] or 0] or "") if w]
        runs = all_runs(words)
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
        repeated = {i for s, n, q in runs for i in range(s + q, s + n)}
        lines = "".join("%d,%d,%d\n" % r for r in runs)
        rest = " ".join(w for i, w in enumerate(words) if i not in repeated)
        assert tuple(row)[1:] == (len(runs), *best, best[0] is not None and 1000 * best[1] // best[2] or None,
                                  hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(rest.encode()).hexdigest())
    assert repeated_runs.run_report(docs.limit(0)).count() == 0


def shares(sizes, weights, share=1.5, most=2.0):
    """Deal out words by weight, fixing full sources one after another."""
    target, left, open_ = {}, share * sum(sizes.values()), set(sizes)
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weights[s] * level for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


@pytest.mark.parametrize("seed", range(3))
def test_mix_meets_targets(spark, seed):
    rng = random.Random(seed)
    names = ["a", "B", "é", "zz", "big", "empty", None]
    rows = [(i, " ".join("w" * rng.choice([0, 1, 20, 300])), "en", rng.choice(names[:4] + ["big"] * 3 + [None])) for i in range(400)]
    rows += [(900, "x " * 40_000, "en", "zz"), (901, None, "en", "empty"), (902, " \n", "en", "empty"),
             (None, "one two", "en", "a"), (905, "same row", "en", "a"), (905, "same row", "en", "a")]
    docs = table(spark, rows)
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken = Counter(), Counter()
    size_of = Counter((i, len((t or "").split())) for i, t, *_ in rows)
    assert size_of == Counter((r["doc_id"], r["size"]) for r in got)
    for i, t, _, s in rows:
        sizes[s] += len((t or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = shares(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    source = {i: s for i, _, _, s in rows}
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        assert r["source_size"] == sizes[source[r["doc_id"]]]
        assert r["target"] == pytest.approx(want[source[r["doc_id"]]])
        taken[source[r["doc_id"]]] += r["taken"]
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 3
    again = mixing.mix_sources(docs.repartition(5))
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, got))


def test_mix_of_nothing(spark):
    docs = table(spark, [(1, None, "en", "a"), (2, "", "en", None)])
    assert [r["taken"] for r in mixing.mix_sources(docs).collect()] == [0, 0]
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def plain_collocations(rows, longest=5, least=100, top=2000):
    count, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang or "und"] += len(words)
            count[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, found in count.items():
        frequent = {p: a for p, a in found.items() if a >= least}
        inside = {q for p, a in frequent.items() for q in (p[1:], p[:-1]) if frequent.get(q) == a}
        kept = []
        for p, a in frequent.items():
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return out


@pytest.mark.parametrize("least,top", [(5, 2000), (12, 30)])
def test_collocations_equal_plain_counts(spark, least, top):
    rng = random.Random(8)
    vocabulary = ["a", "B", "b", "ca", "New", "york", "\x01", "\x0e", "a\x01", "é", "漢", "😀", "a-b", "#"]
    rows = []
    for i in range(500):
        words = [rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\x0b"]) for _ in range(rng.randrange(30))]
        if i % 3 == 0:
            words.insert(rng.randrange(len(words) + 1), "stock exchange of new york city ")
        rows.append((i, "".join(words), rng.choice(["en", "en", "de", None, "und"]), "s"))
    rows += [(1, None, "en", "s"), (1, "", "fr", "s"), (None, "the " * 5000, "en", "s"), *rows[:9]]
    docs = table(spark, rows).repartition(7)
    got = phrases.collocations(docs, least=least, top=top).collect()
    assert sorted(map(tuple, got)) == sorted(plain_collocations(rows, least=least, top=top))


def test_windows_end_where_phrases_are_rare(spark, monkeypatch):
    """All pairs are frequent and all phrases of three words rare, so only pairs are counted."""
    stored = {}
    store = phrases.store
    monkeypatch.setattr(phrases, "store", lambda spark, df, name: stored.setdefault(name, store(spark, df, name)))
    words = random.Random(4).choices("abcdefghijkl", k=6000)
    counts, _ = phrases.phrase_counts(table(spark, [(1, " ".join(words), "en", "s")]), least=20)
    assert counts.filter("size(words) = 2").count() > 100
    assert stored["phrase-windows"].count() < 200


def test_collocation_scores_are_exact(spark):
    """Products beyond 64 bits are divided without rounding."""
    big = 3_037_000_493
    row = spark.createDataFrame([(big, big + 2, big - 6, big + 9)], "a long, n long, l long, r long")
    counts = row.select(phrases.score(*(F.col(c) for c in "anlr"))).first()[0]
    assert counts == 1000 * big * (big + 2) // ((big - 6) * (big + 9))


def test_collocations_of_nothing(spark):
    docs = table(spark, [(1, None, None, "a"), (2, " . ", "en", None)])
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.limit(0)).count() == 0
