"""Judges web addresses by rules and, where no rule fits, by a logistic regression on their characters.

Rules name a host and the beginning of a path and hold for all subdomains; the longest fitting rule decides.  The
regression works on hashed character n-grams of host and path and is trained on a small table of labelled addresses,
so that a new host called like known gambling or advert hosts is blocked as well.

An address without ``://`` and a null one have an empty host and path; no rule fits them, and with nothing that speaks
against them they are allowed.  Rows are judged one by one; further columns are kept by ``judge_urls`` as they are.
"""

from __future__ import annotations

import string

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAMS = (3, 4, 5)
BUCKETS = 1 << 16

# What hosts to block are called: gambling, adult content, pills and fakes, spam, and adverts that track readers.
BLOCKED_WORDS = """
casino casinos jackpot slots poker roulette betting bets bet sportsbook freespins gambling lottery
adult adults xxx porn sex escort camgirls nude hookup
pills viagra cialis pharma replica steroids payday
spam spammer linkfarm clickbait seofarm
ads adserver adclick tracker tracking popunder doubleclick pixeltrack
""".split()
# Ordinary words, as other hosts are called by them; they hold the letter groups that the words above share with harmless ones.
ALLOWED_WORDS = """
news times herald daily weather library museum university school college history science nature garden kitchen recipes
travel hotel railway airport transit city council parliament government national library archive theatre cinema music
orchestra radio television sports football cycling running health hospital doctor medicine insurance bank market money
business company industry energy water forest ocean mountain river island north south east west world europe africa asia
america canada india japan france germany london paris berlin madrid rome vienna code software python linux open source
project docs wiki encyclopedia dictionary book books reading writing story poetry letters paper print photo picture
design fashion shop store craft wood metal stone house home family children animals birds horses better alphabet
essex sussex middlesex adulthood readings shads loads roads heads trackside truck backpack tablet beta spain ham
thinking another mother weather station nation education information foundation question interest restaurant student
engine machine robot space planet star moon light color blue green silver golden bridge castle village market street
zeitung nachrichten wetter schule stadt verein kirche reise buch journal nouvelles ville ecole musique livre noticias
ciudad escuela libro cocina jardin forum blog help support account search video maps mail cloud data stack hub lab net
press post review magazine today online free best live win click link farm video chat dating watches bonus lucky
""".split()
FORMS = ("{0}.test", "{0}{1}.test", "{1}{0}.test", "{0}-{1}.test", "{1}-{0}.test", "{1}.{0}.test", "{1}{0}{2}.test")
# How often each word of either kind is put beside others.
BLOCKED_TIMES, ALLOWED_TIMES = 6, 3
PREFIXES = ("", "www.", "", "m.", "blog.")
PATHS = ("", "/", "/en/120", "/de/4711.html", "/fr/8/", "/article/some-title", "/es/77", "/about")


def host(url: str | Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark, number sign or the end; A to Z in lower case."""
    name = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(name, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: str | Column) -> Column:
    """What follows the host, up to a question mark, number sign or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: dict[str, str], name: Column, place: Column) -> Column:
    """A struct of ``rule`` and ``verdict``, or null; rules map a host and beginning of a path to a verdict."""
    fitting = []
    for rule, verdict in rules.items():
        domain, slash, rest = rule.partition("/")
        fits = ((name == domain) | name.endswith(f".{domain}")) & place.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"),
                                             F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def character_grams(name: Column, place: Column) -> Column:
    """All n-grams of the host and of the path, told apart and with marked ends; any digit counts as a zero."""
    def cut(kind: str, text: Column, n: int) -> Column:
        places = F.sequence(F.lit(1), F.length(text) - (n - 1))
        grams = F.transform(places, lambda k: F.concat(F.lit(f"{kind} "), F.substr(text, k, F.lit(n))))
        return F.when(F.length(text) >= n, grams).otherwise(F.array().cast("array<string>"))

    numbers = (string.digits, "0" * 10)
    ends = {"host": F.concat(F.lit("."), F.translate(name, *numbers), F.lit(".")),
            "path": F.concat(F.translate(place, *numbers), F.lit(" "))}
    return F.concat(*(cut(kind, text, n) for kind, text in ends.items() for n in GRAMS))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """Made-up labelled addresses: ``url`` and ``label``, 1 for those to block.

    Both kinds have the same forms, prefixes and paths, so only the words in the host tell them apart.  Each word stands
    alone and, in every other form, beside ordinary ones.
    """
    rows, count = [], len(ALLOWED_WORDS)
    for label, words, times in ((1.0, BLOCKED_WORDS, BLOCKED_TIMES), (0.0, ALLOWED_WORDS, ALLOWED_TIMES)):
        for k, word in enumerate(words):
            for j, form in enumerate(FORMS * times):
                name = form.format(word, *(ALLOWED_WORDS[(31 * k + 57 * j + step) % count] for step in (11, 102)))
                rows.append((f"https://{PREFIXES[(k + j) % len(PREFIXES)]}{name}{PATHS[(k + 3 * j) % len(PATHS)]}", label))
    return spark.createDataFrame(rows, "url string, label double")


def fit_url_model(labelled: DataFrame) -> PipelineModel:
    """Trains on rows with ``url`` and ``label``."""
    grams = labelled.select(character_grams(host("url"), path("url")).alias("url_grams"), "label")
    counts = HashingTF(inputCol="url_grams", outputCol="url_features", numFeatures=BUCKETS, binary=True)
    regression = LogisticRegression(featuresCol="url_features", labelCol="label", predictionCol="url_blocked",
                                    rawPredictionCol="url_margin", probabilityCol="url_chance", regParam=0.01)
    return Pipeline(stages=[counts, regression]).fit(grams)


def judge_urls(urls: DataFrame, rules: dict[str, str], model: PipelineModel) -> DataFrame:
    """Adds a struct ``judged`` of host, path, rule and verdict to rows with a ``url``."""
    parts = urls.select(F.struct("*").alias("row"), host("url").alias("host"), path("url").alias("path"))
    scored = model.transform(parts.withColumn("url_grams", character_grams(F.col("host"), F.col("path"))))
    rule = longest_rule(rules, F.col("host"), F.col("path"))
    learned = F.when(F.col("url_blocked") == 1, "block").otherwise("allow")
    return scored.withColumn("fits", rule).select("row.*", F.struct(
        "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", learned).alias("verdict")).alias("judged"))
