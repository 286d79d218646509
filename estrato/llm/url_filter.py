"""Accept or reject addresses: listed rules first, a character language model for the rest.

Two variable-order Markov models learn how accepted and rejected addresses are spelled. Both smooth
the probability of a character after its longest known context with those after shorter contexts.
The score of an address is the mean over its characters of how much likelier the accepting model
finds them; the cut-off lies where labelled addresses of both kinds are mistaken equally often."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estrato.llm.corpus import Stored, read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Longest run of characters counted: two of context and the next one.
ORDER = 3
#: Characters the models tell apart; all others count as one. With ORDER, this bounds the model to
#: 47 + 47^2 + 47^3 rows, about 5 MB, so it can be broadcast.
ALPHABET = LOWER + "0123456789./_~%+:@-" + "^"
OTHER = "*"
SMOOTHING = 2.0
# Rules as (verdict, host and beginning of the path).
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (with A-Z in lower case) and path of an address; both empty without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as ``(size, rule, verdict)``, or null. A rule fits its host and all
    subdomains if the path starts with the rule's path."""
    fits = [F.lit(None).cast("struct<size: int, rule: string, verdict: string>")]
    for verdict, rule in rules:
        name, slash, rest = rule.partition("/")
        fit = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        value = F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(fit, value))
    return F.array_max(F.array(*fits))


def _grams(texts: DataFrame) -> DataFrame:
    """Every run of 1 to ORDER characters of ``text``, with the other columns."""
    known = F.regexp_replace("text", f"[^{ALPHABET[:-1]}]", OTHER)
    marked = texts.withColumn("marked", F.concat(F.lit("^" * (ORDER - 1)), known)).where("length(text) > 0")
    at = marked.withColumn("end", F.explode(F.sequence(F.lit(ORDER), F.length("marked"))))
    run = lambda k: F.substring("marked", F.col("end") - (k - 1), F.lit(k))
    return at.select(
        *texts.columns, F.explode(F.array(*(run(k) for k in range(1, ORDER + 1)))).alias("gram")
    )


def train_ratio(labelled: DataFrame, stored: Stored) -> DataFrame:
    """``gram, weight`` from addresses (``text``) with a ``verdict``: what a run of characters adds to
    the log-likelihood ratio over its last characters alone.

    Every character is listed after each known context, seen there or not, so an unseen run weighs what
    its context says about it. After an unknown context only the shorter runs count."""
    kinds = ("allow", "block")
    counts = stored.keep(
        _grams(labelled).groupBy("gram").agg(*(F.count_if(F.col("verdict") == k).alias(k) for k in kinds)), "counts"
    ).withColumn("context", F.expr("substring(gram, 1, length(gram) - 1)"))
    totals = counts.groupBy("context", F.length("gram").alias("size")).agg(*(F.sum(k).alias(f"all_{k}") for k in kinds))
    characters = F.array(*map(F.lit, ALPHABET[:-1] + OTHER))
    possible = totals.withColumn("gram", F.explode(F.transform(characters, lambda c: F.concat("context", c))))
    counts = possible.join(counts.select("gram", *kinds), "gram", "left").fillna(0, list(kinds))
    shorter = None
    for size in range(1, ORDER + 1):
        level = counts.where(F.col("size") == size)
        if shorter is None:
            level = level.withColumns({f"less_{k}": F.lit(1 / (len(ALPHABET) + 1)) for k in kinds})
        else:
            below = shorter.select(F.col("gram").alias("ending"), *(F.col(f"p_{k}").alias(f"less_{k}") for k in kinds))
            level = level.join(below, F.expr("substring(gram, 2)") == F.col("ending")).drop("ending")
        p = {f"p_{k}": (F.col(k) + SMOOTHING * F.col(f"less_{k}")) / (F.col(f"all_{k}") + SMOOTHING) for k in kinds}
        level = stored.keep(level.withColumns(p), f"order-{size}")
        shorter = level
        ratio = F.log(F.col("p_allow") / F.col("p_block"))
        less = F.log(F.col("less_allow") / F.col("less_block"))
        weights = level.select("gram", (ratio - less).alias("weight"))
        model = weights if size == 1 else model.unionByName(weights)
    return model


def judge_addresses(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Per page ``page_id, host, path, rule, verdict`` and ``score``, above 0 if the models accept.

    The longest fitting rule decides. Pages that no rule fits get the models' verdict; the models
    learn from the addresses that rules decide, repeated addresses once, and read all that follows
    ``://``. An address with nothing there, or any without labelled addresses of both kinds to learn from, has a null score and is
    allowed. Repeated rows each give a row and other columns are ignored."""
    stored = Stored(pages.sparkSession, "addresses")
    host, path = address_parts(F.col("url"))
    address = F.coalesce(F.regexp_extract("url", "(?s)://(.*)", 1), F.lit(""))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), F.translate(address, UPPER, LOWER).alias("text"))
    judged = judged.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    judged = judged.select(
        "page_id", "host", "path", "text", "fit.rule", F.col("fit.verdict").alias("verdict")
    )
    texts = judged.groupBy("text").agg(F.min("verdict").alias("verdict"))
    model = train_ratio(texts.where("verdict is not null"), stored)
    scores = stored.keep(
        _grams(texts).join(F.broadcast(model), "gram").groupBy("text", "verdict")
        .agg((F.sum("weight") / F.length("text")).alias("score")),
        "scores",
    )
    kinds = {r["verdict"]: r for r in scores.where("verdict is not null").groupBy("verdict").agg(
        F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    if len(kinds) == 2:
        yes, no = kinds["allow"], kinds["block"]
        spread = (yes["spread"] + no["spread"]) or 1.0
        cut = no["mean"] + (yes["mean"] - no["mean"]) * (no["spread"] / spread if yes["spread"] + no["spread"] else 0.5)
        score = F.col("score") - cut
    else:
        score = F.lit(None).cast("double")
    scored = scores.select(F.col("text").alias("of"), score.alias("score"))
    own = F.when(F.col("score") <= 0, F.lit("block")).otherwise(F.lit("allow"))
    return judged.join(scored, F.col("text") == F.col("of"), "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), "score"
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by the listed rules or else by spelling."""
    return judge_addresses(read_table(spark, source_dir, "pages"))
