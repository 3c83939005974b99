"""URL filtering with a large rule list, indexed by each rule's rarest literal token.

A rule is a host with a path prefix (``example.com/en/`` fits the host and all
its subdomains) or a pattern, where ``*`` stands for anything and ``^`` for a
separator or either end (``^casino^``).  Every rule is filed under the one of
its literal tokens that the fewest URLs hold; a URL's tokens fetch candidate
rules, and only those run their regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.llm.decontamination import ascii_lower
from epispark.llm.rows import broadcast_if_small, column, other_columns, row_hash

# Host rules of the crawl: the longest that fits a URL decides.
HOST_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
              ("net/es/", "block"), ("net/fr/", "block")]
# Patterns of spam, gambling and adult sites and of download traps; they decide where no host rule fits.
SPAM_PATTERNS = [("^cheap-pills^", "block"), ("^casino^", "block"), ("^poker^", "block"), ("^viagra^", "block"),
                 ("^porn^", "block"), ("^xxx^", "block"), ("^escort^", "block"), ("^payday-loans^", "block"),
                 ("^free-download^", "block"), ("^torrent^", "block"), ("^warez^", "block")]

RESULTS = ["host", "path", "rule", "pattern", "verdict"]


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(rules, "rule string, action string")


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host (ASCII lower case), path, and the two with the rest of the URL; empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.length(url))).otherwise("")
    raw = F.regexp_extract(rest, "^[^/?#]*", 0)
    after = F.substring(rest, F.length(raw) + 1, F.length(rest))
    return ascii_lower(raw), F.regexp_extract(after, "^[^?#]*", 0), F.concat(ascii_lower(raw), after)


def compiled_rules(rules: DataFrame) -> DataFrame:
    """Add each rule's regular expression and the literal tokens that a fitting URL must hold whole."""
    is_pattern = F.col("rule").rlike(r"[*^]")
    quoted = F.regexp_replace("rule", r"([.+?()\[\]{}|$\\])", r"\\$1")
    anywhere = F.replace(F.replace(quoted, F.lit("^"), F.lit("(?:[^A-Za-z0-9]|^|$)")), F.lit("*"), F.lit(".*"))
    bounded = F.when(is_pattern, F.concat(F.lit("*"), "rule", F.lit("*"))).otherwise(F.concat("rule", F.lit("*")))
    return (rules.where(F.length("rule") > 0).distinct().select(
        "rule", "action", is_pattern.alias("is_pattern"),
        F.when(is_pattern, F.concat(F.lit("(?is)"), anywhere))
        .otherwise(F.concat(F.lit(r"^(?:[^/?#]*\.)?"), quoted)).alias("regex"),
        F.regexp_extract_all(ascii_lower(bounded), F.lit(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])"), F.lit(0))
        .alias("tokens")))


def index_by_rarest_token(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """File every rule under its token that the fewest of all URLs hold; '' for rules without any."""
    wanted = rules.select("rule", F.explode_outer("tokens").alias("token"))
    counted = (urls.select(F.explode("tokens").alias("token"))
               .join(broadcast_if_small(wanted.select("token").where("token is not null").distinct()), "token", "left_semi")
               .groupBy("token").agg(F.count("*").alias("n")))
    rarest = (wanted.join(counted, "token", "left").groupBy("rule")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("token", F.lit("")).alias("token")))
                   ["token"].alias("token")))
    return rules.drop("tokens").join(rarest, "rule")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add to every row its URL's host, path, deciding rule and verdict.

    Among the host rules that fit, the longest decides (``rule``); where none
    fits, the longest fitting pattern does (``pattern``), else ``default``.
    Ties go to the rule that sorts last.  Null URLs and URLs without ``://``
    have an empty host and path, fit no rule and get the default.  Repeated rows
    come back as often as they came; input columns named like a result are
    replaced by it.
    """
    kept = other_columns(pages, RESULTS)
    carried = {name: f"c{i}" for i, name in enumerate(kept)}
    host, path, subject = url_parts(column(url))
    split = pages.select(row_hash(pages).alias("row"), *[column(k).alias(v) for k, v in carried.items()],
                         host.alias("host"), path.alias("path"), subject.alias("subject"))
    tokens = F.array_distinct(F.regexp_extract_all(ascii_lower(F.col("subject")), F.lit("[a-z0-9]+"), F.lit(0)))
    split = split.withColumn("tokens", tokens)
    indexed = index_by_rarest_token(compiled_rules(rules), split.select("tokens"))
    # The null token matches nothing and keeps one row for every page; the empty one fetches rules without literals.
    candidates = (split.withColumn("token", F.explode(F.concat(F.array(F.lit(None), F.lit("")), "tokens")))
                  .drop("tokens").join(broadcast_if_small(indexed), "token", "left"))
    fits = F.expr("subject <> '' and subject rlike regex")
    decided = F.when(fits, F.struct((~F.col("is_pattern")).alias("by_host"), F.length("rule").alias("size"),
                                    "rule", "action"))
    judged = (candidates.withColumn("best", decided)
              .where(F.col("token").isNull() | F.col("best").isNotNull())
              .groupBy("row", "host", "path")
              .agg(F.max("best").alias("best"), F.count(F.when(F.col("token").isNull(), 1)).cast("int").alias("copies"),
                   *[F.first(v, ignorenulls=True).alias(v) for v in carried.values()]))
    by_host = F.col("best")["by_host"]
    return (judged.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*[F.col(v).alias(k) for k, v in carried.items()], "host", "path",
                    F.when(by_host, F.col("best")["rule"]).alias("rule"),
                    F.when(~by_host, F.col("best")["rule"]).alias("pattern"),
                    F.coalesce(F.col("best")["action"], F.lit(default)).alias("verdict")))
