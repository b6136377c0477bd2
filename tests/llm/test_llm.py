"""Corpus operators against brute-force versions, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paceline.llm import archive, bitmaps, contamination, language, likelihood, links, mixing, pages, search, sharding, similar, toxicity
from paceline.llm.words import range_hashes, shingles, split_words

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def prose(rng: random.Random, words: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(words)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, blanks, nulls, repeated rows and a very long text; ``shard`` clashes with an added column."""
    rng = random.Random(3)
    texts: list[str | None] = []
    for _ in range(12):
        base = prose(rng, rng.randrange(30, 90))
        for k in range(5):
            edited = list(base)
            for _ in range(k):
                edited[rng.randrange(len(edited))] = "edited"
            texts.append(" ".join(edited))
    texts += [texts[0], "", None, " \t\n", "One two", "one TWO", "　", "é x " * 3, " ".join(prose(rng, 30_000))]
    rows = [(i, t, "en", "big" if i % 3 else None, 0, "x") for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (None, "no id here at all", None, "small", None, None), (5, "an id used twice over", "en", "big", 1, "y")]
    return spark.createDataFrame(rows, DOCS)


def sets_of(text: str | None) -> set:
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(lower))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(1, len(words))))}


def test_words_are_told_apart_exactly():
    found = split_words(pa.array(["The cat", None, "", "cat\tTHE é", "a" * 3_000_000]))
    assert found.offsets.tolist() == [0, 2, 2, 2, 5, 6]
    h = found.hashes
    assert h[0] == h[3] and h[1] == h[2] and len(set(h.tolist())) == 4
    assert len(shingles(h, found.offsets, 5)[0]) == 3


def test_full_bitmaps_let_no_lone_shingle_into_tiles(spark, docs, monkeypatch):
    monkeypatch.setattr(bitmaps, "BITS", 64)
    monkeypatch.setattr(similar, "SLOTS", 64)
    texts = docs.selectExpr("doc_id as key", "text")
    nodes = similar._sketches(texts, 5, 75).where("n > 0").dropDuplicates(["node"]).localCheckpoint()
    alone = spark.createDataFrame([], "node long, component long")
    tiles = similar._tiles(nodes, alone, 75)
    counts = [r["count"] for r in tiles.groupBy("shingle").count().collect()]
    assert counts and min(counts) > 1
    groups = lambda: sorted(map(tuple, similar.similar_groups(docs).collect()), key=repr)
    full = groups()
    monkeypatch.undo()
    assert full == groups()


def test_kept_texts_are_shuffled_once(spark, monkeypatch):
    rows = [(1, "a", 1), (1, "a", 1), (1, "b", 1), (2, "a", 1), (None, "n", None), (None, "n", None), (3, None, 3), (3, None, 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    monkeypatch.setattr(similar, "similar_groups", lambda docs: table.select("doc_id", "component_id"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = similar.keep_one_of_each_group(spark, table.select("doc_id", "text"), "")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        got = sorted(map(tuple, kept.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert got == sorted([(1, "a"), (1, "b"), (None, "n"), (3, None)], key=repr)
    assert plan.count("Exchange hashpartitioning") == 2, plan


def test_near_copies_match_brute_force(spark, docs):
    rows = [(r.doc_id, sets_of(r.text)) for r in docs.collect()]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                parent[root(i)] = root(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            least[root(i)] = min(key, least.get(root(i), key))
    want = sorted(((k, len(s), least.get(root(i)) if s else k) for i, (k, s) in enumerate(rows)), key=repr)
    got = sorted(map(tuple, similar.similar_groups(docs).collect()), key=repr)
    assert got == want
    assert similar.similar_groups(docs.limit(0)).count() == 0


def test_near_copies_take_few_jobs(spark, docs):
    # Each job leaves plans and compiled code in the memory of Spark's driver.
    context = spark.sparkContext
    context.setJobGroup("near copies", "near copies")
    try:
        similar.similar_groups(docs).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(context.statusTracker().getJobIdsForGroup("near copies")) < 140


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 9)] + [(7, 7)]
    got = {r.node: r.component for r in links.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(9)}


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(5)
    items = [prose(rng, 40, 5000) for _ in range(6)] + [["only", "two"]]
    around = lambda words: " ".join(prose(rng, 300, 5000) + words + prose(rng, 300, 5000))
    edited = [w if i % 9 else "changed" for i, w in enumerate(items[1])]
    dropped = [w for i, w in enumerate(items[2]) if i % 8]
    texts = [around(items[0]), around(edited), around(dropped), around([]), None, "", " ".join(items[3]).upper(), around(items[4]) + around(items[5]), around(items[0][:12])]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    bench = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (0, " ".join(items[0])), (99, None), (None, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in contamination.contaminated(docs, bench).collect()}
    assert set(got) == {(0, 0), (1, 1), (2, 2), (6, 3), (7, 4), (7, 5)}
    assert got[0, 0] == 1 and got[1, 1] < 1 and got[2, 2] < 1
    assert contamination.contaminated(docs, bench.limit(0)).count() == 0


def test_edited_copies_are_found_beside_exact_ones(spark):
    rng = random.Random(8)
    item = prose(rng, 20, 5000)
    edited = [w if i not in (5, 10, 15) else "changed" for i, w in enumerate(item)]
    texts = [" ".join(prose(rng, 50, 5000) + x + prose(rng, 50, 5000)) for x in (item, edited, edited)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    assert sorted((r.doc_id, r.score) for r in contamination.contaminated(docs, bench).collect()) == [(0, 1.0), (1, 0.775), (2, 0.775)]


def test_alignment_matches_the_plain_recurrence():
    rng = np.random.default_rng(1)
    for _ in range(20):
        x, y = rng.integers(0, 6, 9).astype(np.uint64), rng.integers(0, 6, 30).astype(np.uint64)
        h = np.zeros((len(x) + 1, len(y) + 1))
        for i in range(len(x)):
            for j in range(len(y)):
                h[i + 1, j + 1] = max(0, h[i, j] + (2 if x[i] == y[j] else -1), h[i, j + 1] - 1, h[i + 1, j] - 1)
        assert contamination.align([x], [y])[0] == h.max() / 18


def test_sources_keep_their_weight_at_every_point(spark, docs):
    rows = spark.createDataFrame([(i, s) for s, n in (("a", 700), ("b", 500), ("c", 90), (None, 40)) for i in range(n)], "doc_id long, source string")
    weights = {"a": 5.0, "b": 3.0, "c": 1.0}
    got = mixing.mix(rows, weights=weights, block_rows=4).toPandas()
    assert len(got) == rows.count() and not got.duplicated(["slot", "place"]).any()
    assert ((got.release <= got.slot) & (got.slot < got.deadline)).all()
    until = min(got[got.source.fillna("") == s].slot.max() for s in ("a", "b", "c", ""))
    for source, weight in (*weights.items(), ("", 1.0)):
        slots = np.sort(got[got.source.fillna("") == source].drop_duplicates("slot").slot.to_numpy())
        for t in range(int(until)):
            assert abs((slots < t).sum() - t * weight / 10) < 1
    assert mixing.mix(docs).count() == docs.count() and mixing.mix(docs.limit(0)).count() == 0


@pytest.mark.parametrize("weights", [(0.9999, 0.0001), (0.9, 0.1), (0.45, 0.44, 0.03, 0.03, 0.02, 0.02, 0.01)])
def test_rounding_of_weights_never_adds_up(spark, weights):
    rows = spark.range(12_000 * len(weights)).selectExpr("id", f"id % {len(weights)} as source")
    got = mixing.mix(rows, weights={str(k): w for k, w in enumerate(weights)}, block_rows=1).select("source", "slot").toPandas()
    assert not got.duplicated("slot").any()
    until = got.groupby("source").slot.max().min()
    for source, weight in enumerate(weights):
        done = np.cumsum(np.bincount(got.slot[got.source == source], minlength=until + 1)[:until])
        assert np.abs(done - np.arange(1, until + 1) * weight).max() < 1


def test_shards_are_equally_full_and_few_rows_move(spark, docs):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    at = {n: sharding.assign(rows, shards=n).toPandas().set_index("doc_id") for n in (8, 9)}
    for n, placed in at.items():
        sizes = placed.groupby("shard").slot.agg(["count", "max", "nunique"])
        assert len(sizes) == n and sizes["count"].max() - sizes["count"].min() <= 1
        assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    assert (at[8].shard != at[9].shard.reindex(at[8].index)).mean() < 0.35
    few = sharding.assign(docs)
    assert few.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"] and few.count() == docs.count()
    assert sharding.assign(docs.limit(0)).count() == 0


def test_shards_keep_the_mixed_order(spark, scratch):
    rows = spark.range(4000).selectExpr("id as doc_id", "if(id % 10 = 0, 'small', 'big') as source")
    mixing.in_mixed_order(spark, rows, "").write.parquet(f"{scratch}/mixed")
    placed = sharding.shard_rows(spark, spark.read.parquet(f"{scratch}/mixed"), "")
    assert placed.columns == ["doc_id", "source", "shard", "slot"]
    order = mixing.mix(rows).select("doc_id", F.col("slot").alias("at"), "place")
    got = placed.join(order, "doc_id").toPandas().sort_values(["shard", "slot"])
    assert len(got) == 4000 and got["shard"].nunique() == sharding.SHARDS
    for _, shard in got.groupby("shard"):
        assert shard.slot.tolist() == list(range(len(shard)))
        assert shard.sort_values(["at", "place"]).doc_id.tolist() == shard.doc_id.tolist()


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults: two stems with many endings.
    rng = random.Random(11)
    texts, toxic = [], []
    for i in range(900):
        words = prose(rng, 40)
        if i % 3 == 0:
            for _ in range(3):
                words[rng.randrange(40)] = rng.choice(["grumf", "blarg"]) + rng.choice("abcdefgh")
        texts.append(" ".join(words))
        toxic.append(int(i % 3 == 0))
    model = toxicity.train(pa.array(texts[:700]), np.array(toxic[:700]), np.array(["en"] * 700))
    said = model.scores(pa.array(texts[700:])) >= toxicity.THRESHOLD
    assert (said == np.array(toxic[700:])).mean() > 0.95
    assert model.scores(pa.array([None, "", "..."])).tolist() == [0, 0, 0]
    rows = spark.createDataFrame([(1, None, "x"), (2, texts[0], "y"), (None, "word " * 50_000, "z")], "doc_id long, text string, score string")
    assert toxicity.score(rows, model).count() == 3


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    parts = {"aa": ["ka", "lo", "mi", "ту"], "bb": ["sch", "ung", "ö", "ie"]}
    text = lambda name: " ".join("".join(rng.choices(parts[name], k=3)) for _ in range(20))
    names = [rng.choice("ab") * 2 for _ in range(200)]
    model = language.train(pa.array([text(n) for n in names]), names)
    rows = spark.createDataFrame([(n, text(n)) for n in names] + [("und", None), ("und", ""), ("und", "123 !"), ("aa", text("aa") * 3000)], "want string, text string")
    assert [r.want for r in language.identify(rows, model).where("want <> lang_pred").collect()] == []


def test_languages_found_only_in_long_texts_are_learned(spark):
    # Made-up languages; every text of "bb" has over 20,000 characters.
    rows = [(i, "kalo mitu " * 5 + f"ka{i}", "aa") for i in range(60)] + [(i, "schung röie " * 2500 + f"ung{i}", "bb") for i in range(60, 100)]
    rows += [(100, None, "aa"), (101, "schung", None), (102, "", "cc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs)
    assert {"aa", "bb"} <= set(model.names)
    said = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()}
    assert said[3] == "aa" and said[70] == "bb" and said[101] == "bb" and said[100] == said[102] == "und"
    assert {r.lang_pred for r in language.identify(docs, language.fit(docs.limit(0))).collect()} == {"und"}


def test_toxicity_is_learned_from_labelled_rows_of_any_length(spark):
    # Made-up insults; toxic texts have over 20,000 characters.
    rng = random.Random(4)
    rows = [(i, " ".join(prose(rng, 6000 if i % 3 == 0 else 40) + ["grumf"] * (i % 3 == 0)), None, int(i % 3 == 0)) for i in range(240)]
    docs = spark.createDataFrame([r[:3] for r in rows] + [(None, "grumf", "en"), (0, None, "en")], "doc_id long, text string, lang string")
    marks = spark.createDataFrame([(r[0], r[3]) for r in rows] + [(None, 1), (1, None), (2, 0)], "doc_id long, toxic int")
    model = toxicity.fit(docs, marks)
    assert (model.scores(pa.array([r[1] for r in rows[:60]])) >= toxicity.THRESHOLD).tolist() == [r[3] == 1 for r in rows[:60]]
    unlearned = toxicity.fit(docs, marks.limit(0))
    alike = set(unlearned.scores(pa.array(["one", "two three"])).tolist())
    assert len(alike) == 1 and max(alike) < toxicity.THRESHOLD


def test_spelling_sums_all_segmentations():
    weights = {b" ": 0.1, b"a": 0.2, b"b": 0.2, b"ab": 0.3, b" a": 0.2}
    names = list(weights)
    hashes = np.array([range_hashes(np.frombuffer(n, np.uint8), np.array([0]), np.array([len(n)]))[0] for n in names])
    order = np.argsort(hashes)
    pieces = likelihood.Pieces(hashes[order], np.log([weights[names[i]] for i in order]), 2)

    def total(text):
        return 1.0 if not text else sum(p * total(text[len(n) :]) for n, p in weights.items() if text.startswith(n))

    words = [b"ab", b"a", b"abab", b"bbbaab"]
    assert np.allclose(np.exp(likelihood.spelling_logs(words, pieces)), [total(b" " + w) for w in words])
    assert np.isclose(likelihood.expected_uses([b"a"], pieces).sum(), (2 * 0.02 + 0.2) / 0.22)


def test_likelihoods_do_not_depend_on_what_tasks_know(docs, monkeypatch):
    letters = [bytes([b]) for b in range(256)]
    hashes = np.array([range_hashes(np.frombuffer(n, np.uint8), np.array([0]), np.array([1]))[0] for n in letters])
    pieces = likelihood.Pieces(np.sort(hashes), np.full(256, -math.log(256)), 1)
    score = lambda: sorted(((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 3), round(r.score, 3)) for r in likelihood.likelihoods(docs, pieces).collect()))
    whole = score()
    monkeypatch.setattr(likelihood, "HEAD", 5)
    assert score() == whole and len(whole) == docs.count()
    assert all(x[1] == x[2] for x in whole)


def test_archives_give_back_pages_that_hold_records(spark, scratch):
    # A made-up record inside a page must not be taken for one.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    html = ["a", f"x{fake}y", fake, None, "WARC/1.1\r\n", fake[:-9], "", "a", "é\r\n\r\n", fake * 2 + "WARC/1.1\r\n", "long " * 50_000]
    archive.write_archives(spark.createDataFrame([(i, "u\r\nx", h) for i, h in enumerate(html)], "page_id long, url string, html string"), f"{scratch}/warc")
    got = {r.page_id: tuple(r)[1:] for r in archive.read_archives(spark, f"{scratch}/warc").collect()}
    same = {0: 7, 3: 6}
    for i, text in enumerate(html):
        data = (text or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i] == (len(data), digest, "revisit" if i in same else "response", same.get(i))


def test_main_text_without_menus_and_templates(spark):
    page = lambda k: (
        f"<html><head><title>t</title></head><body><nav><a>menu</a></nav><div>Welcome to our site</div><div class='cookie-notice'>ok {k}</div>"
        f"<h1>Story &amp; {k}</h1><p>first\n  line<br>next {k}<p>second {k}</p><script>var a='<p>';</script><section id=comments><p>me {k}</p></section></body></html>"
    )
    rows = [(k, "http://Site.example/x", page(k)) for k in range(6)] + [(7, None, None), (8, "", ""), (9, "http://b.example", "<article><p>A &lt;b&gt;</p></article><div>rest")]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"Story & {k}\n\nfirst line next {k}\n\nsecond {k}" for k in range(6)} | {7: "", 8: "", 9: "A <b>"}


def test_recurring_notices_go_and_copied_articles_stay(spark):
    # Made-up pages: a notice on 6 of 60 different articles, and 8 copies of one more article.
    notice = "<div><p>Subscribe now and save</p></div>"
    page = lambda k, text, more="": f"<body><nav>{k}</nav><article><h1>Title {text}</h1>{more}<p>Story of {text}</p><p>End of {text}</p></article></body>"
    rows = [(k, "http://a.example/x", page(k, k, notice if k < 6 else "")) for k in range(60)] + [(k, "http://a.example/x", page(k, "all")) for k in range(60, 68)]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: "Title {0}\n\nStory of {0}\n\nEnd of {0}".format(k if k < 60 else "all") for k in range(68)}


@pytest.mark.parametrize("inner", ["<article>{}</article>", "<main>{}</main>", "{}"])
def test_names_never_drop_the_article(inner):
    story = inner.format("<p>A long story</p><p>with an end</p>")
    html = f"<body><div id=page class=with-sidebar><div class='content has-sidebar'>{story}</div><div class=sidebar><p>Other</p></div></div></body>"
    assert [text for text, _ in pages.read_page(html)] == ["A long story", "with an end"]


def test_nearest_vectors_match_a_full_scan(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.standard_normal(8).round(1).tolist()) for i in range(500)]
    odd = [(100, None), (700, [1.0, None]), (800, [float("nan")] * 8), (None, [1.0] * 8), (3, vectors[3][1])]
    got = search.nearest(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")).collect()
    ids = np.array([i for i, _ in vectors] + [3])
    whole = np.floor(1024 * np.array([v for _, v in vectors] + [vectors[3][1]], np.float32).astype(float))
    for q in range(0, 500, 100):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert mine == [(k + 1, ids[i], score[i]) for k, i in enumerate(order)]


def test_names_that_only_sound_like_furniture_keep_their_text():
    html = "<article><p>Start</p><div class='social-history'><p>Workers and guilds</p></div><div class='site-footer'><p>Imprint</p></div><div class='comment-list'><p>me too</p></div></article>"
    assert [text for text, _ in pages.read_page(html)] == ["Start", "Workers and guilds"]


def test_long_comments_are_not_taken_for_the_article():
    html = f"<body><article><p>A short story</p></article><div class=comments><article><p>{'I disagree. ' * 40}</p></article></div></body>"
    assert [text for text, _ in pages.read_page(html)] == ["A short story"]


def test_text_copied_between_hosts_is_no_template(spark):
    # Made-up pages: one passage quoted on many hosts, and one notice that only the first host shows.
    page = lambda k, more: f"<article><h1>Title {k}</h1><p>A longer story of {k}, told in its own words</p>{more}</article>"
    quoted, notice = "<p>To be or not to be</p>", "<p>We are hiring</p>"
    rows = [(100 * h + k, f"http://h{h}.example/x", page(100 * h + k, quoted + (notice if h == 0 else ""))) for h in range(5) for k in range(8)]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\n\nA longer story of {i}, told in its own words\n\nTo be or not to be" for i, _, _ in rows}
