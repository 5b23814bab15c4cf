"""Judge web addresses by rules, and by a model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled addresses.  Spark's own functions
and its DataFrame-based machine-learning library do all the work.
"""

from __future__ import annotations

from itertools import product

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.fitted import without_summary

#: Words that host names of unwanted sites are made of, and words of ordinary ones.
UNWANTED = [
    "ads", "adserver", "adult", "banner", "bets", "betting", "bingo", "bookmaker", "camgirls", "casino", "cialis", "clickbait",
    "counterfeit", "crack", "diet-pills", "doubleclick", "escort", "gambling", "hookup", "jackpot", "keygen", "linkexchange",
    "lottery", "malware", "nude", "payday", "phishing", "pills", "poker", "popunder", "porn", "replica", "roulette",
    "sexcam", "slots", "spam", "sweepstakes", "tracker", "tracking", "viagra", "warez", "xxx",
]
ORDINARY = [
    "academy", "airline", "almanac", "animals", "architect", "archive", "astronomy", "athletics", "atlas", "author",
    "autumn", "bakery", "bicycle", "bread", "bridge", "calendar", "camera", "cathedral", "children", "choir",
    "cinema", "cityhall", "climate", "clinic", "coffee", "concert", "cooking", "council", "country", "courier",
    "dentist", "doctor", "drawing", "economy", "electric", "engineer", "energy", "family", "farming", "fashion",
    "festival", "fishing", "flowers", "forest", "furniture", "gallery", "garden", "gazette", "geology", "grammar",
    "harbour", "health", "heritage", "highway", "history", "horses", "hospital", "hotel", "island", "journal",
    "justice", "kitchen", "knitting", "language", "lawyer", "letters", "library", "lighthouse", "literature",
    "magazine", "market", "mathematics", "medicine", "meeting", "minister", "mountain", "museum", "music", "nature",
    "northern", "nursery", "observatory", "ocean", "office", "orchestra", "painting", "parents", "people",
    "philosophy", "photo", "physics", "planet", "plumber", "poetry", "recipes", "railway", "research", "river",
    "sailors", "school", "science", "shipping", "society", "software", "southern", "station", "students", "summer",
    "teacher", "theatre", "thinking", "together", "tourism", "traffic", "training", "travel", "university",
    "vegetables", "volunteers", "walking", "weather", "wedding", "window", "winter", "writing",
]
#: Words that stand beside either kind, so that they tell nothing.
NEUTRAL = ["", "best", "city", "club", "daily", "direct", "home", "my", "online", "shop", "the", "top", "world", "zone"]

#: Block and allow rules as (host, path, verdict). The longest that fits decides.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

SIZES = (3, 4, 5)
FEATURES = 2**16


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A small table of addresses with label 1 (unwanted) or 0: each word alone and beside every neutral one."""
    forms = product(["", "www.", "blog.", "m."], ["com", "net", "org"], ["en/12", "de/345.html", "fr/6"])
    shapes = F.array(*[F.struct(F.lit(a).alias("before"), F.lit(f".example.{b}/{c}").alias("after")) for a, b, c in forms])
    words = [F.struct(F.lit(w).alias("word"), F.lit(y).alias("label")) for y, of in ((1.0, UNWANTED), (0.0, ORDINARY)) for w in of]
    names = spark.range(1).select(F.inline(F.array(*words)))
    names = names.select("*", F.explode(F.array(*map(F.lit, NEUTRAL))).alias("neutral"))
    # every name once in each order, each time in one of the shapes
    names = names.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("last"))
    name = F.when(F.col("neutral") == "", F.col("word")).when(F.col("last"), F.concat_ws("-", "neutral", "word"))
    shape = F.get(shapes, F.pmod(F.xxhash64("word", "neutral", "last"), F.size(shapes)).cast("int"))
    named = names.select("label", name.otherwise(F.concat_ws("-", "word", "neutral")).alias("name"), shape.alias("shape"))
    return named.select(F.concat(F.lit("https://"), "shape.before", "name", "shape.after").alias("url"), "label")


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _grams(urls: DataFrame) -> DataFrame:
    """Character n-grams of host and path, digits made alike, as an array of strings."""
    line = F.regexp_replace(F.concat(F.lit("^"), "host", "path", F.lit("$")), "[0-9]+", "0")
    urls = urls.withColumn("line", line)

    def grams_of(n):
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("line") - (n - 1)))
        # a second parameter of the function would be taken for the element's position
        return F.transform(starts, lambda start: F.substring(F.col("line"), start, F.lit(n)))

    return urls.withColumn("grams", F.concat(*map(grams_of, SIZES))).drop("line")


def _features(urls: DataFrame) -> DataFrame:
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True).transform(_grams(urls))


def train(labelled: DataFrame, url: str = "url", label: str = "label") -> LogisticRegressionModel:
    """Fit the model on labelled addresses (1: unwanted)."""
    rows = labelled.select(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), F.col(label).alias("label"))
    model = LogisticRegression(regParam=0.001, maxIter=50, standardization=False).fit(_features(rows))
    return without_summary(labelled.sparkSession, model)


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null.

    A rule fits its host and all subdomains if the path begins with the rule's.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    fits = [
        F.when(
            ((host == F.lit(h)) | host.endswith("." + h)) & path.startswith(p),
            F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for h, p, verdict in ordered
    ]
    return F.coalesce(*fits)


def judge_urls(
    pages: DataFrame,
    model: LogisticRegressionModel,
    url: str = "url",
    keep: list[str] | None = None,
    rules=RULES,
    certainty: float = 2 / 3,
) -> DataFrame:
    """A verdict for every address.

    Returns ``row`` (the page's columns, or those in ``keep``), ``host``,
    ``path``, ``rule`` (null where none fits), ``verdict`` (``block`` or
    ``allow``) and ``unwanted``, the model's probability.  The model blocks what
    is unwanted with at least ``certainty``, since most sites are not.  A missing address, or
    one without ``://``, has an empty host and path and is judged by the model.
    """
    kept = pages.columns if keep is None else keep
    rows = pages.select(F.struct(*kept).alias("row"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rows = rows.withColumn("fit", rule_for(F.col("host"), F.col("path"), rules))
    unwanted = vector_to_array("probability")[1]
    judged = model.transform(_features(rows)).withColumn("unwanted", unwanted)
    by_model = F.when(F.col("unwanted") >= certainty, "block").otherwise("allow")
    return judged.select(
        "row", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", by_model).alias("verdict"), "unwanted",
    )
