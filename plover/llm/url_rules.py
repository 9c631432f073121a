"""Allow and block rules for page addresses.

A rule fires on addresses that match its regular expression.  Running every
expression on every address would cost their product, so each rule is filed under
one literal token that any matching address must contain whole.  Of a rule's tokens
the one rarest in the addresses at hand is taken.  An address's own tokens then
fetch the few candidate rules, and only those run.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.sources.files import read_table


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for addresses that ``text`` fits.

    A site rule such as ``example.org/en/`` fits that host and its subdomains where
    the path starts with what follows the host.  A pattern rule, ``site=False``, fits
    anywhere in the address, in either case; ``*`` stands for any characters and ``^``
    for a separator (neither letter nor digit), the start or the end.
    """
    text: str
    verdict: str
    site: bool = True

    def regex(self) -> str:
        if self.site:
            return r"^(?:[^/?#]*\.)?" + re.escape(self.text)
        pieces = {"*": ".*", "^": "(?:^|[^a-z0-9]|$)"}
        return "(?is)" + "".join(pieces.get(c) or re.escape(c) for c in self.text)

    def tokens(self) -> list[str]:
        """Runs of letters and digits that a matching address holds between separators."""
        bounded = ("/" if self.site else "*") + self.text.lower() + "*"
        return [m[1] for m in re.finditer(r"(?<=[^a-z0-9*])([a-z0-9]+)(?=[^a-z0-9*])", bounded)]


def file_rules(rules: list[UrlRule], counts: dict[str, int]) -> dict[str | None, list[UrlRule]]:
    """Rules by their rarest token; those without a token under None."""
    filed: dict[str | None, list[UrlRule]] = {}
    for rule in rules:
        token = min(rule.tokens(), key=lambda t: (counts.get(t, 0), t), default=None)
        filed.setdefault(token, []).append(rule)
    return filed


def _literal(rules: list[UrlRule]) -> Column:
    return F.array(*[F.struct(F.lit(r.site).alias("site"), F.lit(len(r.text)).alias("length"), F.lit(r.text).alias("text"),
                              F.lit(r.verdict).alias("verdict"), F.lit(r.regex()).alias("regex")) for r in rules])


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` to ``pages``, replacing such columns.

    ``url`` is the address.  Of the site rules that fit, the longest decides; where none
    fits, the longest pattern rule; else ``default``.  ``rule`` and ``pattern`` name the
    two kinds.  Host and path are empty for a null address or one without ``://``, and
    no rule fits it.

    The rules become part of the plan, which suits up to some thousands of them.  Pages
    are judged row by row without a shuffle, so popular hosts do no harm.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$"
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    subject = F.concat(host, F.regexp_extract(url, parts, 2), F.regexp_extract(url, parts, 3))
    tokens = F.split(F.translate(subject, string.ascii_uppercase, string.ascii_lowercase), "[^a-z0-9]+")

    wanted = sorted({t for r in rules for t in r.tokens()})
    counts = {}
    if wanted:
        seen = pages.select(F.explode(F.filter(tokens, lambda t: t.isin(wanted))).alias("token"))
        counts = {r["token"]: r["count"] for r in seen.groupBy("token").count().collect()}
    filed = file_rules(rules, counts)

    judged = (pages.withColumn("host", host).withColumn("path", F.regexp_extract(url, parts, 2))
              .withColumn("_subject", subject))
    always = _literal(filed.pop(None, [])) if None in filed else None
    found = []
    if filed:
        index = F.create_map(*[x for token, own in filed.items() for x in (F.lit(token), _literal(own))])
        hits = F.array_distinct(F.filter(tokens, lambda t: t.isin(list(filed))))
        found.append(F.flatten(F.transform(hits, lambda t: F.element_at(index, t))))
    if always is not None:
        found.append(always)
    if not found:
        none = F.lit(None).cast("string")
        return judged.drop("_subject").withColumns({"rule": none, "pattern": none, "verdict": F.lit(default)})
    fits = F.filter(F.concat(*found), lambda r: (F.col("host") != "") & F.regexp_like(F.col("_subject"), r["regex"]))
    best = F.array_max(F.transform(fits, lambda r: F.struct(r["site"], r["length"], r["text"], r["verdict"])))
    return (judged.withColumn("_best", best)
            .withColumn("rule", F.when(F.col("_best.site"), F.col("_best.text")))
            .withColumn("pattern", F.when(~F.col("_best.site"), F.col("_best.text")))
            .withColumn("verdict", F.coalesce("_best.verdict", F.lit(default)))
            .drop("_subject", "_best"))


#: Sections to crawl or to leave out, by site.
SITE_RULES = [UrlRule("org/", "allow"), UrlRule("example.org/es/", "block"), UrlRule("example.org/en/1", "block"),
              UrlRule("com/fr/", "allow"), UrlRule("com/de/", "block")]

#: Addresses that rarely lead to prose, on any site.
PATTERN_RULES = [UrlRule(text, "block", site=False) for text in (
    "^ads^", "^adserver^", "^banner^", "^tracker^", "^pixel^", "^login^", "^signin^", "^signup^", "^logout^", "^cart^",
    "^checkout^", "^casino^", "^poker^", "^xxx^", "^wp-admin^", "^cgi-bin^", "^session^id^", "^print^preview^",
    ".exe^", ".zip^", ".iso^", ".apk^", ".css^", ".js^")]


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the address of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES + PATTERN_RULES).select("page_id", "host", "path", "rule", "verdict", "pattern")
