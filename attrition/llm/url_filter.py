"""URL filter rules, indexed by their rarest literal token.

A rule names a host, which stands for its subdomains too, and a path prefix; ``*`` matches
anything.  Every rule is filed under the one of its literal tokens that the URLs at hand
hold least often.  The tokens of a URL fetch the rules filed under them, and only those run
their regular expressions.  The longest rule that fits decides.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.sources.tables import read_table

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Verdict on a URL that no rule fits.
OTHERWISE = "allow"

LOCATION = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Between tokens: ASCII characters other than letters and digits.
BETWEEN = r"[\x00-/:-@\[-`{-\x7f]+"


def rule_pattern(rule: str) -> str:
    """Regular expression for host and path together."""
    return r"^(?:[^/]*\.)?" + ".*".join(re.sub(r"([^\w/])", r"\\\1", part) for part in rule.split("*"))


def rule_tokens(rule: str) -> list[str]:
    """Tokens that every URL which fits holds whole: those that neither ``*`` nor the open end of the path can lengthen."""
    whole = re.findall(r"(?<![^\x00-/:-@\[-`{-\x7f*])[^\x00-/:-@\[-`{-\x7f]+(?=[\x00-/:-@\[-`{-\x7f])", rule)
    return [t for t in whole if f"*{t}" not in rule and f"{t}*" not in rule]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A to Z) and path; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, LOCATION, 1), CAPITALS, CAPITALS.lower()), F.regexp_extract(url, LOCATION, 2)


def filter_urls(rows: DataFrame, rules: Mapping[str, str], otherwise: str = OTHERWISE, url: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` (the longest that fits, else null) and ``verdict``.

    Rules live in the plan, so they may be thousands, not millions.  A rule without a literal
    token of its own is tried on every URL.  Columns of ``rows`` with the new names are replaced.
    """
    host, path = host_and_path(F.col(url))
    located = rows.withColumns({"host": host, "path": path})
    place = F.concat("host", "path")
    tokens = F.array_distinct(F.split(place, BETWEEN))

    wanted = {t for rule in rules for t in rule_tokens(rule)}
    seen = located.select(F.explode(tokens).alias("token")).filter(F.col("token").isin(*wanted)).groupBy("token").count() if wanted else None
    times = {r["token"]: r["count"] for r in seen.collect()} if seen is not None else {}
    index: dict[str, list[str]] = {}
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        index.setdefault(min(rule_tokens(rule), key=lambda t: (times.get(t, 0), t), default=""), []).append(rule)

    def entry(rule: str) -> Column:
        return F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"), F.lit(rule_pattern(rule)).alias("pattern"))

    none = F.struct(F.lit(-1).alias("size"), F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"), F.lit("").alias("pattern"))
    if not index:
        return located.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    filed = F.create_map(*[x for token, named in index.items() for x in (F.lit(token), F.array(*map(entry, named)))])
    keys = F.filter(F.array_union(tokens, F.array(F.lit(""))), lambda t: t.isin(*index))
    fitting = F.filter(F.flatten(F.transform(keys, lambda t: F.element_at(filed, t))), lambda r: F.rlike(place, r["pattern"]))
    best = F.array_max(F.array_append(fitting, none))
    return located.withColumn("_best", best).withColumns({"rule": F.col("_best.rule"), "verdict": F.col("_best.verdict")}).drop("_best")


#: The verdicts by trying every rule on every page.
PAGE_VERDICTS_SQL = r"""
WITH located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)', 1, 's'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '^.*?://[^/?#]*([^?#]*)', 1, 's') AS path
    FROM pages
), rules(site, start, rule, verdict) AS (
    VALUES ('net', '/', 'net/', 'block'), ('example.net', '/en/', 'example.net/en/', 'allow'),
           ('example.com', '/de/', 'example.com/de/', 'block'), ('org', '/fr/', 'org/fr/', 'allow')
)
SELECT l.page_id, l.host, l.path,
       (SELECT max_by(r.rule, length(r.rule)) FROM rules r WHERE (l.host = r.site OR ends_with(l.host, '.' || r.site)) AND starts_with(l.path, r.start)) AS rule,
       coalesce((SELECT max_by(r.verdict, length(r.rule)) FROM rules r WHERE (l.host = r.site OR ends_with(l.host, '.' || r.site)) AND starts_with(l.path, r.start)), 'allow') AS verdict
FROM located l
"""


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
