"""Each corpus operator against a plain version, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from lendscore.llm import byte_pair_encoding as bpe
from lendscore.llm import (components, html_text, near_duplicates, packing, quality_classifier, quality_rules, secrets,
                           small_world, token_counts, toxicity, vector_duplicates)

WORDS = [f"{a}{b}{c}" for a in "bdfkl" for b in "aeiou" for c in ("n", "ster", "t", "rum", "lis")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string"


def prose(seed: int, n: int = 120) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) for _ in range(n)]


def rows(texts) -> list[tuple]:
    """Documents with two columns whose names clash with results."""
    return [(i, t, "en", f"s{(i or 0) % 3}", len(t or ""), "x", "y") for i, t in texts]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank and very long texts, copies, a repeated row and a null id; all invented."""
    base = prose(1)
    edited = [*base[:60], "changed", *base[61:]]
    texts = [(1, " ".join(base)), (2, " ".join(base)), (3, " ".join(edited)), (4, None), (5, ""), (6, " \n\t "),
             (7, "one"), (8, "one"), (9, "a b"), (10, " ".join(prose(2, 30_000))), (11, " ".join(prose(3))),
             (11, " ".join(prose(3))), (None, " ".join(prose(4))), (13, "é ß 漢字 😀 <|endoftext|> x  y   z\n\n w"),
             (14, "dup line\ndup line\n\n  \nother # * $ line a b c a b c a b c"), (15, "ODD\x1cword\x85s \xa0 here")]
    return spark.createDataFrame(rows(texts), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups(items, linked):
    """Smallest member reachable from each item, by comparing all pairs."""
    root = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if root[a] != root[b] and linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_components_follow_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    got = dict(components.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(spark, width):
    texts = {}
    for g in range(12):      # groups of near copies, more and less alike
        base, rng = prose(g, 90), random.Random(g)
        for k in range(8):
            words = list(base)
            for _ in range(rng.randrange(0, 12)):
                words[rng.randrange(len(words))] = rng.choice(WORDS).upper()
            texts[g * 10 + k] = " ".join(words)
    sets = {i: shingles(t, width) for i, t in texts.items()}
    want = groups(list(texts), lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows(texts.items()), SCHEMA), width=width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in texts}


def test_unrelated_texts_with_common_shingles_do_not_meet(spark, monkeypatch):
    """In a large corpus every shingle is common, which must not bring all texts together."""
    met, open_pairs = [], near_duplicates._open_pairs
    monkeypatch.setattr(near_duplicates, "_open_pairs", lambda members, *rest: met.append(members.count()) or open_pairs(members, *rest))
    rng = random.Random(3)
    texts = [(i, " ".join(f"w{rng.randrange(25)}" for _ in range(300))) for i in range(100)]    # made up for the test
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows(texts), SCHEMA), width=2).collect()
    assert met == [0] and all(r.kept for r in got)


def test_near_duplicates_odd_rows(odd, empty):
    got = near_duplicates.near_duplicates(odd, width=2).collect()
    group = {r.doc_id: r.component_id for r in got}
    assert len(got) == odd.count() and near_duplicates.near_duplicates(empty).count() == 0
    assert group[1] == group[2] == group[3] == 1 and group[7] == group[8] == 7
    assert [group[i] for i in (4, 5, 6)] == [4, 5, 6] and group[None] is None


def test_statistics_match_plain_counts(odd):
    def plain(t):
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        seen, covered = Counter(zip(words, words[1:], words[2:])), set()
        for i, w in enumerate(zip(words, words[1:], words[2:])):
            covered |= {i, i + 1, i + 2} if seen[w] > 1 else set()
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)),
                len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))
    got = Counter(tuple(r)[:7] for r in quality_rules.quality_rules(odd).collect())
    assert got == Counter((r.doc_id, *plain(r.text)) for r in odd.collect())


def test_rules_adapt_to_their_source(spark, empty):
    """Numbers-heavy symbols are normal in one source and junk in the other."""
    plain = [(i, " ".join(prose(i))) for i in range(0, 900, 3)]
    marked = [(i, " ".join(w + "#" for w in prose(i))) for i in range(1, 900, 3)]
    junk = (3000, " ".join(w + "#" for w in prose(5000)))       # 3000 % 3 == 0: the plain source
    kept = {r.doc_id: r.kept for r in quality_rules.quality_rules(
        spark.createDataFrame(rows([*plain, *marked, junk]), SCHEMA)).collect()}
    assert not kept.pop(3000) and sum(kept.values()) >= 0.99 * len(kept)
    assert quality_rules.quality_rules(empty).count() == 0


def labelled(spark, bad):
    """Documents of which every fourth is ``bad``, with their labels."""
    texts = [(i, bad(prose(i)) if i % 4 == 0 else " ".join(prose(i))) for i in range(600)] + [(1000, None), (None, "")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(1000, None)], "doc_id long, label int")
    return spark.createDataFrame(rows(texts), SCHEMA), labels


def test_quality_on_held_out_texts(spark, empty):
    docs, labels = labelled(spark, lambda w: " ".join(x.upper() + "!!" for x in w))
    got = quality_classifier.quality_scores(docs, labels, F.col("id") >= 200, F.pmod("id", F.lit(5)) % 4, label_col="label").collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    held = [(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in got if r.doc_id is not None and r.doc_id < 200]
    assert np.mean(held) > 0.95
    assert quality_classifier.quality_scores(empty, labels, F.lit(True), F.lit(1), label_col="label").count() == 0


def test_fences_move_evenly_with_the_size_of_a_group(spark):
    """Words of 20 letters in one source, of 5 in the rest of the language."""
    def high(n: int) -> float:
        ratios = {r: F.lit(0.0) for r in quality_rules.RATIOS}
        stats = spark.range(n + 5000).select(
            F.lit("en").alias("lang"), F.when(F.col("id") < n, "own").otherwise("rest").alias("source"),
            *(c.alias(r) for r, c in (ratios | {"word_length": F.when(F.col("id") < n, 20.0).otherwise(5.0)}).items()))
        return quality_rules.adaptive_fences(stats).filter("source = 'own'").first().word_length_high
    before, after, large = high(199), high(200), high(2000)
    assert 0 < after - before < 0.1 and after < large


def test_windows_that_lean_to_toxic_texts():
    ordinary = [["the", "odd"]] * 5 + [["the"]] * 95
    toxic = [["the", "odd", "rude"]] * 8 + [["the", "rare"]] * 2
    # "odd" is in 5% of ordinary and 80% of toxic texts; "rare" is in too few texts to tell.
    assert toxicity.leaning_windows(ordinary, toxic) == {"odd", "rude"}
    assert toxicity.leaning_windows([], []) == set()


def test_toxic_passages_of_long_texts_and_unspaced_scripts():
    """The insults are made up."""
    judge = toxicity.WindowJudge(b"".join(map(toxicity.spread, sorted({w[:4] for w in WORDS}))),
                                 b"".join(map(toxicity.spread, ["grob", "丙丁"])))
    short = " ".join(prose(1, 240) + ["grobnik"] * 10 + prose(2, 250))
    long = " ".join(prose(3, 20_000)) + " " + short + " " + " ".join(prose(4, 20_000))
    assert judge.toxic_windows(short) == (10, 5.0)
    count, density = judge.toxic_windows(long)
    assert count == 10 and density >= 5
    assert judge.toxic_windows("甲乙甲乙甲乙丙丁甲乙")[0] == 1
    assert judge.toxic_windows(None) == (0, 0.0)


def test_toxicity_on_held_out_texts(spark, empty):
    """The insults are made up."""
    insults = ["grobnik", "flurzak", "mizzelpot"]
    docs, labels = labelled(spark, lambda w: " ".join(x if i % 20 else insults[i // 20 % 3] for i, x in enumerate(w)))
    args = (labels, F.col("id") >= 200, F.pmod("id", F.lit(5)) % 4)
    got = toxicity.toxicity_scores(docs, *args, label_col="label").collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    held = [(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in got if r.doc_id is not None and r.doc_id < 200]
    assert np.mean(held) > 0.95
    assert toxicity.toxicity_scores(empty, *args, label_col="label").count() == 0


@pytest.fixture(scope="module")
def byte_level():
    path = bpe.vocabulary("byte_bpe_50k.json")
    return path, tokenizers.Tokenizer.from_file(path)


def test_encoding_equals_the_library(spark, odd, empty, byte_level):
    path, library = byte_level
    parts = ["a", "b", " ", "  ", "\n", "\t", "\xa0", "\x1c", "é", "é", "²", "一", "'s", "'", "!", "=", "aaaa", "the",
             "<|endoftext|>", "😀", "​", "1", "\x00"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)] + ["a" * 3000, "=" * 501, " " * 99, None]
    encoder = bpe.BytePairEncoder(path)
    for t, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode(t or "", add_special_tokens=False).ids
        assert encoder.decode(ids) == (t or "")
    ids = odd.select("text", bpe.encode_text(F.col("text"), path).alias("ids"))
    for r in ids.withColumn("back", bpe.decode_ids(F.col("ids"), path)).collect():
        assert r.back == (r.text or "") and r.ids == library.encode(r.text or "", add_special_tokens=False).ids
    assert empty.select(bpe.encode_text(F.col("text"), path)).count() == 0


def test_ids_used_twice_are_encoded_once(odd, byte_level):
    ids = odd.select(bpe.encode_text(F.col("text"), byte_level[0]).alias("ids"))
    out = ids.select(F.size("ids"), bpe.decode_ids(F.col("ids"), byte_level[0]))
    assert out._jdf.queryExecution().optimizedPlan().toString().count("encode(text") == 1


def test_words_are_merged_once(byte_level, monkeypatch):
    encoder, merged = bpe.BytePairEncoder(byte_level[0]), []
    plain = encoder.encode_words
    monkeypatch.setattr(encoder, "encode_words", lambda words: merged.extend(words) or plain(words))
    for text in ("one word", "one word, word. word!", "one word\nword"):
        encoder.encode([text])
    assert len(merged) == len(set(merged))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_the_library(odd, name):
    library = tokenizers.Tokenizer.from_file(bpe.vocabulary(name))
    for r in odd.select("text", token_counts.count_tokens(F.col("text"), bpe.vocabulary(name)).alias("n")).collect():
        assert r.n == len(library.encode(r.text or "", add_special_tokens=False).ids)


def test_token_batches_cut_long_rows():
    batches = list(token_counts.balanced(iter([(0, ["ab"] * 7), (1, []), (2, ["abc"])]), 6))
    assert [sum(len(p) for _, ps in b for p in ps) for b in batches] == [6, 6, 5]


def test_packing_covers_every_token_once(odd, empty, byte_level):
    path, library = byte_level
    pieces = packing.pack_documents(odd, path, end_id=1, size=64).collect()
    sequences, tokens = defaultdict(list), Counter()
    for p in pieces:
        assert len(p.ids) == 4 * p.length and p.start + p.length <= p.doc_tokens
        sequences[p.sequence_id].append((p.offset, p.length))
        tokens.update(np.frombuffer(p.ids, "<u4").tolist())
    for found in sequences.values():
        ends = [a + n for a, n in sorted(found)]
        assert [a for a, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= 64 and not ends[-1] & (ends[-1] - 1)
    want = Counter(i for r in odd.collect() for i in [*library.encode(r.text or "", add_special_tokens=False).ids, 1])
    assert tokens == want and packing.pack_documents(empty, path, end_id=1).count() == 0


def test_hilbert_curve_visits_neighbours():
    points = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_keys(points, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_main_text_of_pages():
    """The pages are made up."""
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>
        <div class="cookie-notice">We use cookies.</div><article><header><h1>News &amp; more</h1></header>
        <p>The first   paragraph of it all.<br><p>Short<script>var a="</p>";</script> &eacute;nd.</p>
        <aside>See also</aside><section id="comments"><p>I am a reader of this.</p></section></article>
        <footer>&copy; 2020</footer>"""
    assert html_text.main_text(page) == "News & more\nThe first paragraph of it all.\nShort énd."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p") == ""
    prose_page = "<div><p>" + "This is the text of a page that has no article. " * 3 + "</p><p>And so.</p></div>" \
        "<ul><li><a href=a>One</a><li><a href=b>Two</a></ul>"
    assert html_text.main_text(prose_page).endswith("article.\nAnd so.")


PROSE = "This is the text of a page and it has all that is needed for the test. "


@pytest.mark.parametrize("page", [
    "<form id=aspnetForm><div><article><p>{}</p></article></div></form>",
    "<form><div><p>{}</p></div></form>",
    '<div class="layout has-sidebar"><article><p>{}</p></article><div class="sidebar"><p>{other}</p></div></div>',
    '<article class="post comments-open"><p>{}</p></article>',
    '<article><p>{}</p></article><section id="comments"><article><p>{other}</p></article></section>',
    '<article><p>{}</p><div class="comments"><article><p>{other}</p></article></div></article>',
])
def test_wrapped_articles(page):
    """The pages are made up."""
    text = (PROSE * 3).strip()
    assert html_text.main_text(page.format(text, other="I am a reader of this and it was good.")) == text


def test_blocks_inside_the_article_follow_their_neighbours():
    """The page is made up."""
    links = "".join(f"<li><a href={i}>Offer number {i}</a></li>" for i in range(4))
    page = f"<article><h1>Title</h1><p>{PROSE}</p><p>Short.</p><p>{PROSE}</p><h2>Offers</h2><ul>{links}<li>Buy now</li></ul></article>"
    assert html_text.main_text(page) == f"Title\n{PROSE}\nShort.\n{PROSE}".replace(" \n", "\n").strip()


@pytest.mark.parametrize("text", [
    "Сегодня утром жители города собрались возле старого моста, чтобы обсудить планы ремонта, который начнётся весной.",
    "今天早上，城市居民聚集在老桥附近，讨论将于春天开始的维修计划，并向工程师提出了许多问题。",
])
def test_pages_in_other_languages(text):
    """The pages are made up."""
    menu = "".join(f"<li><a href={i}>{text[:8]}</a></li>" for i in range(5))
    assert html_text.main_text(f"<ul>{menu}</ul><div><p>{text}</p><p>{text}</p></div><ul>{menu}</ul>") == f"{text}\n{text}"
    assert html_text.main_text(f"<article><p>{text}</p><ul>{menu}</ul></article>") == text


def test_secrets_match_plain_search(spark, empty):
    """All credentials are made up."""
    own, shared = "AKIA" + "Q7" * 8, "deadbeef" * 5
    texts = [(0, f'x password = "{own}" é {shared}'), (1, f"API_KEY: {shared}"), (2, f"{shared} token=short"),
             (3, "token=token: abcdefghij"), (4, None), (5, "key Zz9" + "Ab1" * 9), (6, "AKIA" * 9), (None, own), (6, "")]
    patterns = [("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 8),
                ("access", r"(AKIA[A-Z0-9]+)", 16), ("hex", r"([0-9a-f]+)", 32)]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    got = secrets.scan_secrets(docs).withColumn("named", F.filter("spans", lambda s: s["order"] < 3)).collect()
    plain = Counter((i, tuple(sorted((m.start(), m.end(), k) for k, p, n in patterns for m in re.finditer(p, t or "")
                                     if len(m[1]) >= n))) for i, t in texts)
    assert Counter((r.doc_id, tuple(sorted((s.start, s.end, s.kind) for s in r.named))) for r in got) == plain
    spans = {r.doc_id: r.spans for r in got if r.spans}
    assert [s.kind for s in spans[5]] == ["key"]                       # one owner's unnamed value
    assert all(s.example == (shared == s.value) for i in (0, 1, 2) for s in spans[i])
    clean = docs.filter("doc_id = 0").join(secrets.scan_secrets(docs), "doc_id").select(
        secrets.redact(F.col("text"), F.col("spans")).alias("t")).first().t
    assert clean == f'x [secret]" é {shared}'
    assert secrets.scan_secrets(empty).count() == 0


def test_unnamed_secrets_of_few_or_unknown_owners(spark):
    """All credentials are made up."""
    unknown, two, three = ("x " + c * 3 + "Ab1" * 9 for c in "QRS")
    texts = [(unknown, None), (unknown, None), (two, "a/x"), (two, "b/x"), (three, "a/x"), (three, "b/x"), (three, None)]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: [(s.kind, s.owners, s.example) for s in r.spans] for r in secrets.scan_secrets(docs).collect()}
    assert got == {0: [("key", 1, False)], 1: [("key", 1, False)], 2: [("key", 2, False)], 3: [("key", 2, False)],
                   4: [], 5: [], 6: []}


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    data = [(i, (centres[i % 40] + rng.normal(scale=0.12, size=16)).tolist(), i % 2) for i in range(600)]
    data += [(1000 + i, data[i][1], data[i][2]) for i in range(5)]                       # equal vectors
    data += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [None] + [1.0] * 15, 1), (2003, [float("nan")] * 16, 1),
             (2004, data[0][1], None), (2005, [1.0], 0), (2006, [], 0)]
    unit = {i: (label, np.array(v) / np.linalg.norm(v)) for i, v, label in data if i < 2000}
    linked = lambda a, b: a != b and unit[a][0] == unit[b][0] and unit[a][1] @ unit[b][1] >= 0.98
    root = groups(list(unit), linked)
    got = vector_duplicates.vector_duplicates(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int"))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()}
    assert got == {i: (sum(linked(i, j) for j in unit), root[i], root[i] == i) for i in unit} | {
        i: (0, i, True) for i, _, _ in data if i >= 2000}


def test_beam_widens_for_large_groups():
    """A group larger than the first beam is found whole."""
    rng = np.random.default_rng(1)
    v = np.vstack([rng.normal(size=(1, 8)) + rng.normal(scale=0.01, size=(300, 8)), rng.normal(size=(500, 8))])
    graph, order = small_world.SmallWorld.build(v / np.linalg.norm(v, axis=1, keepdims=True))
    q, _ = vector_duplicates.find_links(graph, v[order], v, 0.98)
    assert (np.bincount(q, minlength=800)[:300] >= 299).all()


def test_redaction_of_two_texts_under_one_id(spark):
    """All credentials are made up."""
    one, two = "password = Zq8Zq8Zq8Zq8", "a longer text before its token: Yk4Yk4Yk4Yk4"
    docs = spark.createDataFrame(rows([(1, one), (1, two), (None, one), (2, "nothing to hide")]), SCHEMA)
    got = corpus_pipeline.redact_secrets(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(
        [(1, "[secret]"), (1, "a longer text before its [secret]"), (None, "[secret]"), (2, "nothing to hide")])
    assert all(r.n_chars == len(r.text) for r in got)


def test_stages_judge_rows_that_share_or_lack_an_id(spark, tmp_path):
    good = [" ".join(prose(i)) for i in range(40)]
    texts = [*enumerate(good), (0, good[0]), (1, "too short"), (None, " ".join(prose(99))), (None, "short too"), (None, good[2])]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    want = Counter([*enumerate(good), (None, " ".join(prose(99)))])
    spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(40)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    texts_of = lambda d: Counter((r.doc_id, r.text) for r in d.collect())
    passed = corpus_pipeline.drop_rule_breakers(spark, docs, "")
    assert texts_of(passed) == want + Counter([(0, good[0]), (None, good[2])])
    assert texts_of(corpus_pipeline.drop_near_duplicates(spark, passed, "")) == want
    scored = texts_of(corpus_pipeline.drop_poor_quality(spark, passed, str(tmp_path)))
    assert scored[0, good[0]] in (0, 2) and not scored - texts_of(passed)
