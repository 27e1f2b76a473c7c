"""URL filters: host and path rules first, then a classifier.

Where no rule fits, a logistic regression on hashed character n-grams of host
and path decides. It is trained from a small labelled URL table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.session import scratch_dir

NGRAM_LENGTHS = (3, 4, 5)
HASHED_FEATURES = 1 << 16
REGULARIZATION = 0.002

# Names of hosts and paths that are typical of unwanted and of ordinary pages.
UNWANTED_NAMES = """
cheap-pills discount-pills pills buy-viagra online-pharmacy spam-farm spam spamlinks link-farm
casino casino-bonus free-casino online-casino win-casino poker-bets sportsbetting lottery-winner
free-money fast-loans payday-loans adult adult-chat adult-video xxx-videos porn-tube hot-singles
escort-girls replica-watches fake-rolex free-iphone crack-serials warez-download keygen-free
torrent-porn malware-update phishing-login ads ads-server click-ads track ad-track tracker popup-ads
miracle-diet weight-loss-pills crypto-doubler seo-backlinks
""".split()
ORDINARY_NAMES = """
news weather library university science history garden recipes travel museum music sports health
government council school research journal archive wiki docs developer community forum photos
mail shop books theatre family cooking village railway football bridge mountain river harbour
station central letter order nature master article about contact index category story topic help
trade address transport winter windows nation education information earth north south mother brother
father leather feather thunder thanks together another thinking reading writing learning teaching
building gardening painting notebook stationery wonder tender islands
""".split()
# Both classes have the same addresses around their names, so only the names tell them apart.
ADDRESSES = ("http://{}.example.org/", "https://www.{}.example.com/en/12", "http://{}.com/de/345/",
             "https://m.{}.example.net/fr/6.html", "https://blog.example.org/{}/78")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty where it has no ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise(F.lit(""))
    pattern = r"^([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(rest, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, pattern, 2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host, path) that fits, as a struct, else null.

    A rule fits its host and all subdomains where the path starts with its
    own. Among equally long ones the first listed wins. The rules are part of
    the query plan, so keep them to some hundreds.
    """
    found = None
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, rule) if found is None else found.when(fits, rule)
    return found


def url_ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, each marked with the part it is from."""
    def grams(text: Column, mark: str, n: int) -> Column:
        # Zipping the text with itself, shifted, takes one pass however long it is.
        letters = F.split(F.concat(F.lit("^"), text, F.lit("$")), "")
        joined = letters
        for shift in range(2, n + 1):
            joined = F.zip_with(joined, F.slice(letters, shift, F.length(text) + 2),
                                lambda left, right: F.concat(left, right))
        return F.transform(F.filter(joined, F.isnotnull), lambda gram: F.concat(F.lit(mark), gram))

    return F.concat(*(grams(text, mark, n) for text, mark in ((host, "h"), (path, "p"))
                      for n in NGRAM_LENGTHS))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The bundled table of labelled URLs: ``url`` and ``label`` (1: unwanted)."""
    rows = [(url.format(name), label)
            for names, label in ((UNWANTED_NAMES, 1.0), (ORDINARY_NAMES, 0.0)) for name in names
            for url in ADDRESSES]
    return spark.createDataFrame(rows, "url string, label double")


def train_url_classifier(labelled: DataFrame):
    """Fit the classifier to ``labelled`` (``url``, ``label`` 1 for unwanted).

    The table is meant to be small: it is trained in one partition. The model is
    written and read again, which parts it from its training data and session.
    """
    features = HashingTF(inputCol="grams", outputCol="features", numFeatures=HASHED_FEATURES,
                         binary=True)
    regression = LogisticRegression(regParam=REGULARIZATION, maxIter=30)
    rows = labelled.select(url_ngrams(*host_and_path(F.col("url"))).alias("grams"), "label")
    path = scratch_dir(labelled.sparkSession, "url-classifier")
    Pipeline(stages=[features, regression]).fit(rows.coalesce(1)).save(path)
    return PipelineModel.load(path)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], classifier) -> DataFrame:
    """Allow or block every row of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the text of the rule
    that decided, else null), ``verdict`` and ``score`` (the classifier's
    probability that the page is unwanted). A null URL, or one without
    ``://``, has an empty host and path, which no rule fits. Repeated rows are
    judged each on their own; an empty table gives no rows.
    """
    host, path = host_and_path(F.coalesce(F.col("url"), F.lit("")))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    graded = classifier.transform(parts.withColumn("grams", url_ngrams(F.col("host"), F.col("path"))))
    score = vector_to_array("probability")[1]
    fitting = matching_rule(F.col("host"), F.col("path"), rules) if rules else F.lit(None).cast(
        "struct<rule:string,verdict:string>")
    return (graded.select("page_id", "host", "path", fitting.alias("_rule"), score.alias("score"))
            .select("page_id", "host", "path", "_rule.rule",
                    F.coalesce("_rule.verdict", F.when(F.col("score") >= 0.5, "block")
                               .otherwise("allow")).alias("verdict"), "score"))
