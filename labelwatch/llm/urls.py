"""Allow or block web addresses by pattern rules, without trying every rule on every address.

A rule's pattern describes the beginning of an address's host and path, such as ``example.org/en/``.
It fits the host and all its subdomains; ``*`` stands for any characters, and whatever follows the
pattern may follow in the address. An address can only fit a rule if it has all the rule's literal
tokens (runs of ASCII letters and digits), so each rule is filed under that one of its tokens that the
fewest addresses have. The tokens of an address fetch the rules filed under them, and only those
rules' regular expressions are run on it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Site names and their parts that advertising, gambling, adult and pill-selling sites use.
SPAM_SITES = (
    "ads.", "ads-", "adserver.", "tracker.", "*-track.", "casino.", "casino-", "*-casino.", "poker-", "betting-", "*-bets.",
    "adult-", "porn-", "*-porn.", "xxx-", "*-pills.", "pharmacy-", "viagra-", "spam-", "*-spam.",
)
#: Up to this many characters of patterns are sent to every executor. More rules are joined by token instead.
SMALL_RULES = 16 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both are empty for null and without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _tokens(place: Column) -> Column:
    """The distinct tokens of an address."""
    return F.array_remove(F.array_distinct(F.split(place, "[^0-9A-Za-z]+")), "")


def _literal_tokens(pattern: Column) -> Column:
    """Tokens that an address must have to fit: those that neither ``*`` nor the pattern's end can lengthen."""
    return F.regexp_extract_all(pattern, F.lit(r"(?<![*0-9A-Za-z])[0-9A-Za-z]+(?=[^*0-9A-Za-z])"), F.lit(0))


def _expression(pattern: Column) -> Column:
    """The pattern as a regular expression over host and path."""
    escaped = F.regexp_replace(pattern, r"([\x20-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E])", r"\\$1")
    return F.concat(F.lit(r"(?s)^([^/]*\.)?"), F.replace(escaped, F.lit(r"\*"), F.lit(".*")))


def file_rules(rules: DataFrame, places: DataFrame, sent: Callable[[DataFrame], DataFrame] = lambda table: table) -> DataFrame:
    """Add to each rule the ``token`` it is filed under, by counting tokens in all of ``places``. Rules without a
    literal token are filed under the empty one. ``sent`` may mark tables no larger than the rules for broadcast."""
    wanted = rules.select("pattern", F.explode_outer(F.array_distinct(_literal_tokens(F.col("pattern")))).alias("token"))
    counts = (
        places.select(F.explode(_tokens(F.col("place"))).alias("token"))
        .join(sent(wanted.select("token").distinct()), "token", "left_semi")
        .groupBy("token")
        .agg(F.count("*").alias("addresses"))
    )
    rarest = F.coalesce(F.min_by("token", F.struct(F.coalesce("addresses", F.lit(0)), "token")), F.lit(""))
    return rules.join(wanted.join(counts, "token", "left").groupBy("pattern").agg(rarest.alias("token")), "pattern")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Give every row of ``pages`` the verdict of the rule that fits its address best.

    ``rules`` has the columns ``pattern``, ``verdict`` and ``rank``. Among the rules that fit, the one of the highest
    rank wins, then the longest pattern, then the later verdict and pattern in alphabetical order. Returns all
    columns and ``host``, ``path``, ``rule`` and ``rank`` of the winner, and ``verdict`` (columns of these names are
    replaced). Addresses that no rule fits, null and malformed ones among them, get ``default`` and no
    rule. Rules with a null or empty pattern fit nothing. Equal addresses are judged once, however many rows
    share one.
    """
    added = ["host", "path", "rule", "rank", "verdict"]
    kept = [c for c in pages.columns if c not in added]
    host, path = host_and_path(F.col(url))
    # All given columns travel in one, so that none can clash with those used here.
    rows = pages.select(F.struct(*kept).alias("record"), host.alias("host"), path.alias("path")).withColumn("place", F.concat("host", "path"))
    rules = rules.select("pattern", "verdict", "rank").where("pattern != ''").distinct()
    places = rows.select("place").distinct()
    small = (rules.agg(F.sum(F.length("pattern"))).first()[0] or 0) <= SMALL_RULES
    sent = F.broadcast if small else lambda table: table
    filed = file_rules(rules, places, sent).withColumn("expression", _expression(F.col("pattern")))
    best = F.max(F.struct("rank", F.length("pattern").alias("size"), "verdict", "pattern"))
    judged = (
        places.select("place", F.explode(F.array_append(_tokens(F.col("place")), F.lit(""))).alias("token"))
        .join(sent(filed), "token")
        .where(F.rlike("place", F.col("expression")))
        .groupBy("place")
        .agg(best.alias("best"))
    )
    return rows.join(judged, "place", "left").select(
        "record.*", "host", "path", F.col("best.pattern").alias("rule"), F.col("best.rank").alias("rank"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
