"""Allow or block URLs: fixed host and path rules first, gradient-boosted trees for the rest.

A rule names a host and the start of a path. It fits that host and all its
subdomains; the longest rule that fits decides. URLs without a rule are judged
by boosted trees over lexical features: lengths, path depth, digit ratio,
character entropy, parameter counts and how often URLs of the same host suffix
were blocked among the labelled ones.

The trees learn from labelled URLs. ``label_by_rules`` gives those when there
are none made by hand: each URL that a rule decides is an example of the
rule's verdict. The fit reads at most ``sample_size`` labelled URLs, chosen by
hash; scoring reads every row. All steps are built-in DataFrame functions and
``pyspark.ml``; nothing runs in Python on the executors.

Defined results: a null URL, or one without ``://``, has an empty host and
path and is judged by its features like any other; equal URLs get equal
verdicts; with one class (or none) among the labelled URLs every unruled URL
gets that class (or ``allow``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ("url_length", "host_length", "host_labels", "path_length", "depth", "digit_ratio", "entropy", "parameters",
            "hyphens", "has_fragment", "longest_part", "suffix_block_rate", "suffix_known")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. Rules are ``host/path`` strings; there are few, so each is tested in place."""
    def fits(rule: str) -> Column:
        rule_host, _, start = rule.partition("/")
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{start}")
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in sorted(rules, key=lambda r: (-len(r), r))])


def _verdict(rule: Column, rules: dict[str, str]) -> Column:
    return reduce(lambda chain, item: chain.when(rule == item[0], item[1]), rules.items(), F.when(F.lit(False), ""))


def apply_rules(urls: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add ``host, path, rule`` and ``ruled``, the rule's verdict or null."""
    host, path = host_and_path(F.col("url"))
    return (urls.withColumns({"host": host, "path": path})
            .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("ruled", _verdict(F.col("rule"), rules)))


def label_by_rules(ruled: DataFrame) -> DataFrame:
    """Labelled URLs, ``url, host, path, label``: 1 where a rule blocks, 0 where one allows."""
    return ruled.where("ruled IS NOT NULL").select("url", "host", "path", (F.col("ruled") == "block").cast("double").alias("label"))


def _entropy(text: Column) -> Column:
    """Bits per character of the text's own character frequencies."""
    length = F.length(text)
    counts = F.transform(F.array_distinct(F.split(text, "")), lambda c: length - F.length(F.replace(text, c, F.lit(""))))
    return F.when(length > 0, F.aggregate(F.filter(counts, lambda n: n > 0), F.lit(0.0),
                                          lambda bits, n: bits - n / length * F.log2(n / length))).otherwise(0.0)


def lexical_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the columns of ``FEATURES``. ``suffixes`` has ``suffix, block_rate``, one row per host suffix."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    parts = F.split(F.col("path"), "/")
    measured = urls.withColumn("_suffix", F.substring_index("host", ".", -2)).withColumns({
        "url_length": F.length(url), "host_length": F.length("host"), "host_labels": F.size(F.split("host", r"\.")),
        "path_length": F.length("path"), "depth": F.size(F.filter(parts, lambda p: p != "")),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]+", "")) / length, "entropy": _entropy(url),
        "parameters": F.when(F.instr(url, "?") > 0, F.regexp_count(url, F.lit("[&?][^&?#=]+"))).otherwise(0),
        "hyphens": F.length(url) - F.length(F.replace(url, F.lit("-"), F.lit(""))), "has_fragment": (F.instr(url, "#") > 0).cast("int"),
        "longest_part": F.coalesce(F.array_max(F.transform(parts, F.length)), F.lit(0))})
    return (measured.join(suffixes.withColumnRenamed("suffix", "_known_suffix"), F.col("_suffix") == F.col("_known_suffix"), "left")
            .withColumn("suffix_known", F.col("_known_suffix").isNotNull().cast("int"))
            .withColumn("suffix_block_rate", F.coalesce("block_rate", F.lit(0.5))).drop("_suffix", "_known_suffix", "block_rate"))


def judge_urls(ruled: DataFrame, labelled: DataFrame, sample_size: int = 20_000, trees: int = 20) -> DataFrame:
    """Add ``block_score`` (0 to 1) and ``verdict`` to the rows of ``apply_rules``.

    ``labelled`` has ``url, host, path, label``; at most about ``sample_size`` of its rows are fitted.
    """
    count = labelled.count()
    kept = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < min(1.0, sample_size / max(count, 1)) * 1_000_000
    sample = labelled.where(kept).withColumn("_suffix", F.substring_index("host", ".", -2)).checkpoint()
    classes = {row.label for row in sample.select("label").distinct().collect()}
    own_verdict = F.col("ruled")
    if len(classes) < 2:
        score = F.lit(1.0 if classes == {1.0} else 0.0)
        return ruled.withColumn("block_score", score).withColumn(
            "verdict", F.coalesce(own_verdict, F.when(score >= 0.5, "block").otherwise("allow")))
    # Rates are smoothed, so that a suffix seen once says little. There are at most as many as sampled rows.
    rates = sample.groupBy(F.col("_suffix").alias("suffix")).agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("block_rate")).checkpoint()
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    # Half of the examples are fitted as if their suffix were unknown, so that the trees also learn to judge new hosts.
    hidden = F.pmod(F.xxhash64(F.lit(1), "url"), F.lit(2)) == 0
    examples = (lexical_features(sample.drop("_suffix"), rates)
                .withColumns({"suffix_known": F.when(hidden, 0).otherwise(F.col("suffix_known")),
                              "suffix_block_rate": F.when(hidden, 0.5).otherwise(F.col("suffix_block_rate"))}))
    model = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=trees, maxDepth=4, seed=20,
                          cacheNodeIds=False).fit(assembler.transform(examples).select("_features", "label"))
    model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_probability")
    scored = model.transform(assembler.transform(lexical_features(ruled, rates)))
    from pyspark.ml.functions import vector_to_array
    return (scored.withColumn("block_score", vector_to_array("_probability")[1])
            .withColumn("verdict", F.coalesce(own_verdict, F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")))
            .drop("_features", "_probability", *FEATURES))
