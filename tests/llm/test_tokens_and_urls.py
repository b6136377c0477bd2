"""Token alignment, periodic runs and URL filters against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from paceline.llm import periods, token_alignment, urls
from paceline.llm.words import mix


def plain_alignment(rows, tools):
    """Tokens as byte ranges, compared pair by pair."""
    counts, docs = Counter(), []
    for key, text in rows:
        ends = []
        for table, encode in zip(tools.bytes, tools.encode):
            at, spans = 0, []
            for i in encode([text or ""])[0]:
                spans.append((at, at + len(table[i]), i))
                at += len(table[i])
            ends.append(spans)
        spelled = all(b"".join(table[i] for _, _, i in spans) == f" {text}".encode() for table, spans in zip(tools.bytes, ends))
        a, b = ends if text and spelled else ([], [])
        links = [(i, j) for lo, hi, i in a for start, stop, j in b if lo < stop and start < hi]
        cuts, last, groups = sorted({hi for _, hi, _ in a} & {hi for _, hi, _ in b}), 0, []
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for _, hi, i in side if last < hi <= cut) for side in (a, b)))
            last = cut
        counts.update(links)
        docs.append((key, len(a), len(b), groups, links))
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(n, most.get(j, 0))
    return sorted(
        (key, a, b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
        for key, a, b, groups, links in docs
    )


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
@pytest.mark.parametrize("common", [token_alignment.COMMON, 20, 0])
def test_token_alignment_matches_byte_ranges(spark, common):
    files = token_alignment.vocabularies()
    texts = [None, "", "Tokenizers disagree about unbelievable words", "Tokenizers disagree", " lead  and trail ", "tab\tnew\n\nline", "é ¼ 日本語 it's", "a▁b", "<|endoftext|> </s>", "x" * 200, "\x00"]
    rows = [(i, t) for i, t in enumerate([*texts, texts[2]])]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, n_a string")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got = token_alignment.alignment_scores(docs, files, common=common).select(*columns).collect()
    assert sorted(map(tuple, got)) == plain_alignment(rows, token_alignment._tokenizers(files))
    assert token_alignment.alignment_scores(docs.limit(0), files).count() == 0


def test_vocabularies_need_a_folder(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        token_alignment.vocabularies()


def plain_runs(words):
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(periods.SHORTEST, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_trying_every_period():
    rng = random.Random(6)
    for _ in range(400):
        words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(1, 90))]
        cut, period = rng.randrange(len(words)), rng.randrange(1, 30)
        words += [words[cut + k % min(period, len(words) - cut)] for k in range(rng.randrange(60))]
        assert [tuple(r) for r in periods.find_runs(mix(np.array(words, np.uint64))).tolist()] == plain_runs(words)


def test_run_report_of_odd_texts(spark):
    phrase = "round and round it goes "
    rows = [(1, None), (2, ""), (3, " \t"), (4, "Start " + phrase * 4 + "end"), (5, "A a " * 6), (6, "same " * 30_000), (4, "Start " + phrase * 4 + "end"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, runs int")
    found = periods.periodic_runs(docs)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found.collect()}
    assert got == {1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([(1, 20, 5)], f"Start {phrase}end"), 5: ([(0, 12, 2)], "A a"), 6: ([(0, 30_000, 1)], "same"), None: ([], "no id")}
    report = {r.doc_id: r for r in periods.run_report(found).collect()}
    assert tuple(report[4])[1:6] == (1, 1, 20, 5, 4000) and tuple(report[1])[1:6] == (0, None, None, None, None)
    assert report[4].runs_sha256 == hashlib.sha256(b"1,20,5\n").hexdigest() and report[5].collapsed_sha256 == hashlib.sha256(b"A a").hexdigest()
    assert found.count() == len(rows) and periods.periodic_runs(docs.limit(0)).count() == 0


def test_url_rules_and_parts(spark):
    cases = {
        "http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://myexample.org/fr/": ("myexample.org", "/fr/", "org/fr/", "allow"),
    }
    unruled = {"http://planet": ("planet", ""), "http://x.net?a=/": ("x.net", ""), "no scheme": ("", ""), "": ("", ""), None: ("", ""), "a?u=http://b.org/c": ("b.org", "/c")}
    rows = spark.createDataFrame([(u, "clash") for u in [*cases, *unruled, None]], "url string, host string")
    found = urls.judge_urls(rows, urls.example_model())
    got = {r.url: r for r in found.collect()}
    assert {u: (got[u].host, got[u].path, got[u].rule, got[u].verdict) for u in cases} == cases
    assert {u: (got[u].host, got[u].path) for u in unruled} == unruled and all(got[u].rule is None and got[u].verdict in ("allow", "block") for u in unruled)
    assert found.count() == rows.count() and urls.judge_urls(rows.limit(0), urls.example_model()).count() == 0


def test_url_classifier_on_unseen_hosts():
    # Made-up hosts: those to block share parts of names, not whole names.
    rng = random.Random(7)
    bad = [f"{rng.choice(['win', 'my', 'top'])}{rng.choice(['casino', 'pills'])}{k}.test" for k in range(60)]
    good = [f"{rng.choice(['city', 'old', 'my'])}{rng.choice(['garden', 'museum'])}{k}.test" for k in range(60)]
    hosts, blocked = [x for pair in zip(bad, good) for x in pair], np.tile([1, 0], 60)
    path = pa.array(["/en/1"] * 60)
    model = urls.train(pa.array(hosts[:60]), path, blocked[:60])
    assert ((urls._margins(model, urls._features(pa.array(hosts[60:]), path), 60) > 0) == blocked[60:]).all()
