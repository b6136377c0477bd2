"""Which web addresses to leave out of a crawl: fixed rules first, a classifier for all others.

The classifier is a logistic regression on hashed character n-grams of host and path, so it
recognises parts of names, such as ``casino``, on hosts that it has never seen.  It learns
from a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.words import range_hashes, text_bytes
from paceline.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
#: Rules as host and path; each covers the host, its subdomains and all that the path begins.
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}
#: Hash buckets for n-grams.
BUCKETS = 1 << 16
#: Lengths of n-grams, in bytes.
GRAMS = (3, 4, 5)

#: Made-up addresses that show what belongs into a text corpus and what does not.
BLOCKED_URLS = """
online-pharmacy.test/buy/tablets  discount-pills.test/order  no-prescription-meds.test/cheap  cheap-watches.test/replica
live-casino.test/bonus  casino-royal.test/slots  poker-bonus.test/signup  sports-bets.test/odds  betting-tips.test/today
free-spins.test/play  win-big-jackpot.test/  lottery-winner.test/claim  adult-videos.test/watch  adult-chat.test/cams  xxx-clips.test/hot
sex-dating.test/tonight  porn-tube.test/video/1  escort-girls.test/city  banner-ads.test/click  ads-server.test/show  ad-tracking.test/pixel
click-tracker.test/redirect  popup-ads.test/frame  spam-links.test/list  link-farm.test/page/77  seo-spam.test/backlinks  content-farm.test/auto
payday-loans.test/apply  fast-cash-loan.test/now  crypto-doubler.test/invest  hacked-accounts.test/buy  warez-cracks.test/download
lucky-casino.test/en/2021/07/win.html  bets-online.test/de/4711  cheap-tablets.test/fr/12.html  adult-shop.test/es/883
spam-mail.test/en/31/  track-ads.test/de/99.html  pills-direct.test/fr/2020  free-poker.test/en/5  farm-clicks.test/es/17.html
free-serials.test/keygen  malware-drop.test/setup.exe  phishing-login.test/bank  free-gift-cards.test/claim  miracle-diet.test/pills
"""
ALLOWED_URLS = """
daily-news.test/politics/2021  city-library.test/catalogue  university.test/research/papers  open-docs.test/guide/install  weather.test/forecast
recipes.test/soup/lentil  gardening-blog.test/roses  history-museum.test/exhibits  football-club.test/fixtures  travel-notes.test/norway
physics-forum.test/thread/812  local-council.test/planning  encyclopedia.test/wiki/river  cinema-review.test/drama  school.test/timetable
bookshop.test/novels  health-service.test/advice/sleep  train-times.test/stations  astronomy.test/planets  parliament.test/debates
painting-course.test/lesson/3  bird-watching.test/species  chess-problems.test/daily  software-project.test/issues/9  music-archive.test/concerts
farm-shop.test/vegetables  cycling-routes.test/alps  science-journal.test/volume/12  theatre.test/tickets  language-school.test/grammar
village-paper.test/en/2021/07/fair.html  region-news.test/de/4711  town-hall.test/fr/12.html  magazine.test/es/883?page=2
photo-journal.test/en/31/  nature-reserve.test/de/99.html  orchestra.test/fr/2020  book-club.test/en/5  cooking-class.test/es/17.html
advice-column.test/letters  map-archive.test/old-towns  hospital.test/visiting  hiking.test/trails/lake  philosophy.test/essays
"""


class UrlModel(NamedTuple):
    """Weight of every n-gram bucket, and what holds without any."""

    weights: np.ndarray
    bias: float


def _features(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, row and weight of every n-gram; those of host and path are told apart."""
    buckets, rows = [], []
    for salt, column in enumerate((hosts, paths)):
        data, bounds = text_bytes(column)
        end = np.repeat(bounds[1:], np.diff(bounds))
        owner = np.repeat(np.arange(len(column)), np.diff(bounds))
        for n in GRAMS:
            start = np.flatnonzero(np.arange(len(data)) + n <= end)
            buckets.append(((range_hashes(data, start, start + n) >> np.uint64(salt * 16)) & np.uint64(BUCKETS - 1)).astype(np.int64))
            rows.append(owner[start])
    bucket, row = np.concatenate(buckets), np.concatenate(rows)
    return bucket, row, 1 / np.sqrt(np.maximum(np.bincount(row, minlength=len(hosts)), 1))[row]


def _margins(model: UrlModel, features: tuple[np.ndarray, np.ndarray, np.ndarray], n: int) -> np.ndarray:
    bucket, row, weight = features
    return np.bincount(row, model.weights[bucket] * weight, minlength=n) + model.bias


def train(hosts: pa.Array, paths: pa.Array, blocked: np.ndarray, steps: int = 1000, rate: float = 4.0, shrink: float = 1e-4) -> UrlModel:
    """Fit the regression by gradient descent; ``shrink`` keeps weights small."""
    features = bucket, row, weight = _features(hosts, paths)
    model = UrlModel(np.zeros(BUCKETS), 0.0)
    for _ in range(steps if len(hosts) else 0):
        error = blocked - 1 / (1 + np.exp(-_margins(model, features, len(hosts))))
        gradient = np.bincount(bucket, error[row] * weight, minlength=BUCKETS) / len(hosts)
        model = UrlModel(model.weights * (1 - rate * shrink) + rate * gradient, model.bias + rate * error.mean())
    return model


def example_model() -> UrlModel:
    """The classifier fitted to the labelled addresses above."""
    labelled = [(*url.split("/", 1), blocked) for text, blocked in ((BLOCKED_URLS, 1), (ALLOWED_URLS, 0)) for url in text.split()]
    hosts, paths, blocked = zip(*labelled)
    return train(pa.array(hosts), pa.array([f"/{p}" for p in paths]), np.array(blocked))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty if it is null or has no ``://``."""
    part = lambda k: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", k)
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that covers an address, else null; of equally long ones that of the longer host."""
    found = []
    for rule in sorted(rules, key=lambda r: (len(r), r.index("/")), reverse=True):
        name, slash, begin = rule.partition("/")
        found.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + begin), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, model: UrlModel, rules: dict[str, str] = RULES, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` to every row.

    ``score`` is the classifier's probability that the address should be blocked.  A rule
    decides where one fits, else a score of at least one half blocks.  Repeated rows each
    keep theirs; columns named like a new one are replaced.
    """
    host, path = host_and_path(F.col(url))
    parts = pages.withColumns({"host": host, "path": path})
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    kept = [c for c in parts.columns if c not in ("score", "verdict")]
    shared = pages.sparkSession.sparkContext.broadcast(model)
    schema = parts.select(*[F.col(f"`{c}`") for c in kept], F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            hosts, paths = (part.column(kept.index(c)) for c in ("host", "path"))
            margin = _margins(shared.value, _features(hosts, paths), part.num_rows)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(1 / (1 + np.exp(-margin)))], [*kept, "score"])

    ruled = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    verdict = F.coalesce(ruled, F.when(F.col("score") >= 0.5, F.lit(BLOCK)).otherwise(F.lit(ALLOW)))
    return parts.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(run, schema).withColumn("verdict", verdict)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, example_model()).select("page_id", "host", "path", "rule", "verdict", "score")
