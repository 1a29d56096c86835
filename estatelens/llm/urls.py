"""URL verdicts from host and path rules, and from a classifier where no rule fits.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained on a small table of labelled URLs. All steps are SQL
expressions and Spark ML transformers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Verdict and the host and start of path that it holds for.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

# Invented URLs of unwanted pages: adverts, tracking, gambling, adult content, fake shops, link farms.
BLOCKED_URLS = (
    "ads-server.test/banner/12", "track-ads.test/click?id=7", "adserver.test/pixel/3", "m.ads-click.test/en/4",
    "tracking-pixel.test/t/9", "click-track.test/en/5", "popup-ads.test/en/8", "blog.ads-network.test/fr/2",
    "casino-royal.test/en/1", "www.online-casino.test/slots", "casino-bonus.test/de/44", "win-casino.test/en/6",
    "m.casino-play.test/es/3", "best-bets.test/odds", "sports-bets.test/en/9", "free-bets-now.test/fr/12",
    "bets-win.test/en/77", "poker-win.test/tables", "jackpot-win.test/en/3", "lottery-win.test/claim",
    "adult-chat.test/en/2", "adult-video.test/watch/8", "www.adult-cams.test/en/5", "xxx-adult.test/fr/7",
    "sex-tube.test/en/1", "m.adult-x-video.test/de/6", "porn-hub.test/en/3", "xxx-free.test/en/9",
    "cheap-meds.test/en/4", "buy-pills.test/order", "cheap-pills-online.test/en/6", "pills-shop.test/fr/8",
    "blog.cheap-viagra.test/en/2", "cheap-watches.test/replica", "cheap-loans.test/apply", "payday-loans.test/en/3",
    "spam-links.test/en/1", "link-farm.test/en/55", "www.spam-blog.test/de/3", "seo-farm.test/backlinks",
    "content-farm.test/en/18", "free-download-crack.test/en/2", "torrent-free.test/get/4", "free-money.test/en/7",
    "free-gifts.test/claim", "free-prizes.test/es/2", "get-rich-fast.test/en/1", "miracle-diet.test/buy",
)

# Invented URLs of ordinary pages: news, reference, blogs, shops, and names without a meaning.
ALLOWED_URLS = (
    "news.test/en/2024/economy", "www.daily-news.test/fr/88", "city-library.test/catalogue", "university.test/physics",
    "www.museum.test/en/exhibits/4", "wiki.test/en/history", "docs.test/guide/install", "blog.gardening.test/en/12",
    "cooking.test/recipes/45.html", "weather.test/de/berlin", "travel.test/es/madrid", "school.test/en/lessons/3",
    "science.test/en/articles/71", "www.health.test/en/nutrition", "music.test/fr/concerts", "m.sports.test/en/results",
    "books.test/en/reviews/9", "forum.test/en/threads/310", "maps.test/en/rivers", "www.art.test/de/malerei",
    "farming.test/en/crops", "winter-sports.test/en/skiing", "better-homes.test/en/5", "free-software.test/en/about",
    "thering.test/en/14", "blog.ershan.test/en/982", "www.onthre.test/de/37", "m.ingnd.test/fr/514",
    "tionhe.test/en/66?page=2", "thester.test/es/203.html", "www.ouniel.test/fr/48", "blog.anthor.test/en/731",
    "kelmar.test/en/20/", "m.rentis.test/de/99", "solvane.test/en/7", "www.brinton.test/en/415",
    "lumora.test/es/61", "blog.hendal.test/fr/305", "thernt.test/en/850.html", "wherin.test/en/128",
    "www.ionest.test/en/642", "m.edblen.test/en/17", "stalyn.test/de/256", "blog.heandor.test/en/33/",
    "enthes.test/en/470", "www.reanti.test/es/89", "orwhed.test/fr/164", "m.shatou.test/en/597",
)

NGRAM_LENGTHS = (3, 4, 5)
FEATURES = 1 << 13
BLOCK_PROBABILITY = 0.5


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add ``host`` (lower case in A-Z) and ``path`` of the ``url`` column; both empty without a ``://``."""
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    return urls.withColumn("host", F.translate(F.regexp_extract(url, shape, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                               "abcdefghijklmnopqrstuvwxyz")).withColumn(
        "path", F.regexp_extract(url, shape, 2))


def _with_characters(urls: DataFrame) -> DataFrame:
    """Add the characters of host and path; the host's ends count as characters of their own."""
    return urls.withColumn("characters", F.split(F.concat(F.lit("^"), "host", F.lit("$"), "path"), ""))


def train_url_model(spark: SparkSession, blocked: Sequence[str] = BLOCKED_URLS,
                    allowed: Sequence[str] = ALLOWED_URLS) -> PipelineModel:
    """Fit the classifier on labelled URLs, given without their scheme."""
    rows = [F.struct(F.lit(f"http://{u}").alias("url"), F.lit(label).alias("label"))
            for label, urls in ((1.0, blocked), (0.0, allowed)) for u in urls]
    labelled = _with_characters(with_host_and_path(spark.range(1).select(F.inline(F.array(*rows)))))
    stages = []
    for n in NGRAM_LENGTHS:
        stages += [NGram(n=n, inputCol="characters", outputCol=f"grams{n}"),
                   HashingTF(numFeatures=FEATURES, binary=True, inputCol=f"grams{n}", outputCol=f"hashed{n}")]
    stages += [VectorAssembler(inputCols=[f"hashed{n}" for n in NGRAM_LENGTHS], outputCol="features"),
               LogisticRegression(maxIter=50, regParam=0.02, standardization=False)]
    return Pipeline(stages=stages).fit(labelled)


def judge_urls(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str]] = RULES,
               block_probability: float = BLOCK_PROBABILITY) -> DataFrame:
    """(page_id, host, path, rule, verdict, probability) for every row of ``pages`` (page_id, url).

    A rule ``host/path`` fits its host and all subdomains when the URL's path
    starts with the rule's; the longest fitting rule decides, and ``rule`` is
    null where none fits. Then the classifier decides by its probability that
    the page is unwanted. A null URL or one without ``://`` has an empty host
    and path, fits no rule and is allowed.
    """
    parsed = _with_characters(with_host_and_path(pages.select("page_id", "url")))
    fits = []
    for verdict, rule in rules:
        host, _, start = rule.partition("/")
        on_host = (F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))
        fits.append(F.when(on_host & F.startswith("path", F.lit(f"/{start}")), F.struct(
            F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    longest = F.array_max(F.array_compact(F.array(*fits))) if fits else F.lit(None).cast(
        "struct<length:int,rule:string,verdict:string>")
    scored = model.transform(parsed.withColumn("fit", longest)).withColumn(
        "probability", vector_to_array("probability")[1])
    learned = F.when((F.col("host") != "") & (F.col("probability") >= block_probability), "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce(F.col("fit.verdict"), learned).alias("verdict"), "probability")
