"""Allow or block web addresses by rules, and by boosted trees where no rule fits.

The trees learn from the addresses that rules decide: length, depth, share of
digits, entropy, number of parameters and how often each host ending is blocked.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.session import fresh_dir

#: Addresses that the trees are fitted on, at most.
TRAINING_ROWS = 20_000
FEATURES = ["url_length", "host_length", "depth", "host_labels", "digit_share", "host_digit_share", "hyphens", "entropy", "parameters", "suffix_blocked"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased and path of an address; both empty if it is null or has no ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def with_rules(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` by (verdict, host and path) rules such as ``("block", "example.com/en/")``.

    A rule fits its host and all subdomains if the path begins with the rule's;
    the longest fitting rule wins.  Both columns are null where none fits.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    if not rules:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(None).cast("string")})
    longest = sorted(rules, key=lambda rule: (-len(rule[1]), rule[1].index("/")))
    known = F.array(*[
        F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"), F.lit(rule[: rule.index("/")]).alias("host"), F.lit(rule[rule.index("/") :]).alias("path"))
        for verdict, rule in longest
    ])
    fits = F.filter(known, lambda rule: ((F.col("host") == rule["host"]) | F.endswith(F.col("host"), F.concat(F.lit("."), rule["host"]))) & F.startswith(F.col("path"), rule["path"]))
    first = F.get(fits, F.lit(0))
    return pages.withColumn("fitting", first).withColumns({"rule": F.col("fitting.rule"), "verdict": F.col("fitting.verdict")}).drop("fitting")


def suffix_of(pages: DataFrame) -> DataFrame:
    """Add ``suffix``, the last label of ``host``."""
    return pages.withColumn("suffix", F.element_at(F.split("host", r"\."), -1))


def lexical_features(pages: DataFrame) -> DataFrame:
    """Add what the spelling of ``url``, ``host`` and ``path`` tells, and ``suffix``, the last label of the host."""
    url, host = F.coalesce("url", F.lit("")), F.col("host")
    digits = lambda text: F.length(F.regexp_replace(text, "[^0-9]", "")) / F.greatest(F.length(text), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / F.length(url)
    characters = F.array_distinct(F.split(url, ""))
    return suffix_of(pages).withColumns({
        "url_length": F.length(url), "host_length": F.length(host), "depth": F.size(F.split(F.col("path"), "/")) - 1, "host_labels": F.size(F.split(host, r"\.")),
        "digit_share": digits(url), "host_digit_share": digits(host), "hyphens": F.length(F.regexp_replace(url, "[^-]", "")),
        "entropy": F.aggregate(F.filter(characters, lambda c: c != ""), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c))),
        "parameters": F.length(F.regexp_replace(F.regexp_extract(url, r"\?([^#]*)", 1), "[^=]", "")),
    })


def judge(pages: DataFrame, rules: list[tuple[str, str]], training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``) and ``score``, the trees' chance of ``block``.

    The trees are fitted on at most ``training_rows`` distinct addresses that the
    rules decide; how often each host ending is blocked is counted over all of them.
    If those all have one verdict, the rest gets it too; if there are none, the rest is
    allowed.  Repeated rows stay repeated, and other columns may have any names.
    """
    known = with_rules(pages, rules)
    decided = known.where("rule is not null").select("url", "host", "path", "verdict", (F.col("verdict") == "block").cast("double").alias("label"))
    sample = lexical_features(decided.distinct().orderBy(F.xxhash64("url"), "url").limit(training_rows)).checkpoint()
    verdicts = [row.verdict for row in sample.select("verdict").distinct().collect()]
    if len(verdicts) < 2:
        rest = verdicts[0] if verdicts else "allow"
        return known.withColumns({"verdict": F.coalesce("verdict", F.lit(rest)), "score": F.lit(float(rest == "block"))})
    # Stored, so that Spark knows their size and broadcasts them only if they are few.
    folder = fresh_dir(pages.sparkSession, "suffixes")
    suffix_of(decided).groupBy("suffix").agg(F.sum("label").alias("blocked"), F.count("*").alias("all")).write.parquet(folder)
    suffixes = pages.sparkSession.read.parquet(folder)
    overall = suffixes.agg(F.sum("blocked") / F.sum("all")).first()[0]
    # A suffix met rarely is drawn towards the overall share.
    suffixes = suffixes.select("suffix", ((F.col("blocked") + 10 * overall) / (F.col("all") + 10)).alias("suffix_blocked"))
    gather = VectorAssembler(inputCols=FEATURES, outputCol="features")
    described = lambda rows: gather.transform(rows.join(suffixes, "suffix", "left").fillna(overall, ["suffix_blocked"]))
    trees = GBTClassifier(maxIter=20, maxDepth=4, seed=1, checkpointInterval=-1).fit(described(sample).select("features", "label").coalesce(2))
    rows = known.drop("score").select(F.struct("*").alias("row"), "url", "host", "path", "verdict")
    scored = trees.transform(described(lexical_features(rows))).withColumn("score", vector_to_array("probability")[1])
    verdict = F.coalesce("verdict", F.when(F.col("score") > 0.5, "block").otherwise("allow"))
    return scored.select(F.col("row").withField("verdict", verdict).withField("score", F.col("score")).alias("row")).select("row.*")
