"""URL filtering by fixed rules and by association rules mined from them.

Fixed rules name a host and the start of a path; they hold for the host and all
its subdomains, and the longest that fits a URL decides. The URLs they decide
serve as labels: FP-growth finds combinations of URL tokens (host labels, path
words, query keys) that go with one verdict, and those with enough support and
confidence judge the URLs that no fixed rule fits. An index from tokens to
mined rules finds the rules whose tokens a URL has all of.

The number of combinations doubles with each token that URLs share, so a labelled
URL offers FP-growth only its ``TOKENS`` most telling ones: those that go with one
verdict most often. That bounds the rules by 2 ** TOKENS / support, however many
URLs there are. A rule is dropped where some of its tokens alone are as sure.

Results for odd rows: a null URL, or one without ``://``, has an empty host and
path and no tokens; a URL that no fixed or mined rule fits is allowed. Among
mined rules that fit, the highest confidence wins, then the highest support,
then ``block``. Repeated URLs get equal results.
"""

from __future__ import annotations

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import free_name

ALLOW, BLOCK = "allow", "block"
#: Verdict, host and start of the path.
RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
MIN_SUPPORT, MIN_CONFIDENCE = 0.005, 0.8
#: Labelled URLs that FP-growth learns from; a larger table gives it a sample of about this many, by a hash.
LEARN_FROM = 200_000
TOKENS = 8


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct words of host, path and query keys, each marked with where it stands; numbers are left out."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    keys = F.regexp_replace(query, "=[^&]*", "")

    def marked(mark: str, part: Column) -> Column:
        return F.transform(F.split(F.lower(part), r"[^\p{L}\p{N}_]+"), lambda word: F.concat(F.lit(mark), word))

    return F.array_distinct(F.filter(F.concat(marked("host ", host), marked("path ", path), marked("query ", keys)), lambda w: w.rlike(r"^[a-z]+ .*\p{L}")))


def _fixed(host: Column, path: Column, rules: tuple) -> Column:
    """The longest rule that fits, as (rule, verdict), or null."""
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for v, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*fits)


def _telling(sample: DataFrame, least: float) -> DataFrame:
    """For each labelled URL, ``items``: its verdict, and those of its tokens that go with one verdict most often."""
    numbered = sample.select(F.monotonically_increasing_id().alias("row"), F.concat(F.lit("= "), "verdict").alias("mark"), "tokens")
    words = numbered.select("row", "mark", F.explode_outer("tokens").alias("token"))
    blocked = F.avg((F.col("mark") == f"= {BLOCK}").cast("int"))
    known = words.groupBy("token").agg(F.greatest(blocked, 1 - blocked).alias("sure"), F.count("*").alias("n")).where(F.col("n") >= least)
    offer = F.when(F.col("sure").isNotNull(), F.struct(-F.col("sure"), -F.col("n"), "token"))
    best = F.slice(F.array_sort(F.collect_list(offer)), 1, TOKENS)["token"]
    return words.join(known, "token", "left").groupBy("row", "mark").agg(best.alias("best")).select(F.array_append("best", F.col("mark")).alias("items"))


def mine(labelled: DataFrame, support: float = MIN_SUPPORT, confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Association rules from ``tokens`` to ``verdict``: one row per rule and token, the inverted index.

    Columns: ``token``, ``rule_id``, ``n_tokens``, ``verdict``, ``confidence``, ``support``.
    """
    spark = labelled.sparkSession
    total = labelled.count()
    share = min(1.0, LEARN_FROM / max(total, 1))
    sample = labelled.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(share * 1_000_000))
    schema = "token string, rule_id int, n_tokens int, verdict string, confidence double, support double"
    if not total:
        return spark.createDataFrame([], schema)
    found = FPGrowth(minSupport=support, minConfidence=confidence).fit(_telling(sample, support * total * share)).associationRules
    mined = found.where(F.col("consequent")[0].startswith("= ") & ~F.exists("antecedent", lambda t: t.startswith("= "))).collect()
    sure = {(frozenset(r.antecedent), r.consequent[0]): r.confidence for r in mined}

    def needed(tokens: frozenset, verdict: str) -> bool:
        parts = (frozenset(part) for n in range(1, len(tokens)) for part in combinations(tokens, n))
        return all(sure.get((part, verdict), 0) < sure[tokens, verdict] for part in parts)

    rules = [r for r in mined if needed(frozenset(r.antecedent), r.consequent[0])]
    rows = [(token, i, len(r.antecedent), r.consequent[0][2:], r.confidence, r.support)
            for i, r in enumerate(sorted(rules, key=lambda r: sorted(r.antecedent))) for token in r.antecedent]
    return spark.createDataFrame(rows, schema)


def judge(pages: DataFrame, *, url: str = "url", rules: tuple = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page; columns of these names are replaced."""
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    tokens, fixed, held = (free_name(pages, name) for name in ("_tokens", "_fixed", "_held"))
    host, path = host_of(F.col(url)), path_of(F.col(url))
    read = pages.select(*kept, host.alias("host"), path.alias("path"), _tokens(F.col(url), host, path).alias(tokens), _fixed(host, path, rules).alias(fixed))
    labelled = pages.select(F.col(url).alias("url"), _tokens(F.col(url), host, path).alias("tokens"), _fixed(host, path, rules)["verdict"].alias("verdict"))
    index = mine(labelled.where("verdict is not null"))
    known = sorted(r.token for r in index.select("token").distinct().collect())
    # URLs differ mostly in tokens that no rule has: what is left of them are few combinations, judged once each.
    some = F.when(F.col(fixed).isNull(), F.array_sort(F.array_intersect(tokens, F.array(*map(F.lit, known)).cast("array<string>"))))
    read = read.withColumn(held, F.array_join(some, "\n"))
    best = F.max(F.struct("confidence", "support", "verdict"))
    judged = (read.select(F.col(held).alias("held")).where("held != ''").distinct().select("held", F.explode(F.split("held", "\n")).alias("token"))
              .join(index, "token").groupBy("held", "rule_id", "n_tokens", "verdict", "confidence", "support").count()
              .where(F.col("count") == F.col("n_tokens")).groupBy(F.col("held").alias(held)).agg(best["verdict"].alias("verdict")))
    return read.join(judged, held, "left").select(
        *kept, "host", "path", F.col(fixed)["rule"].alias("rule"), F.coalesce(F.col(fixed)["verdict"], "verdict", F.lit(ALLOW)).alias("verdict"))


def url_report(pages: DataFrame) -> DataFrame:
    """One row per page: host, path, the fixed rule that decided (if any) and the verdict."""
    return judge(pages.select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
