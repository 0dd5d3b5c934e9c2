"""Allow and block rules for URLs, found through their rarest literal token.

A rule's pattern can only match a URL that holds all of the rule's literal tokens, so each rule is
indexed under the one that the fewest URLs have. The tokens of a URL fetch the rules indexed under
them, and only those patterns run. Everything is DataFrame expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN_BREAK = "[^0-9a-z]+"


class Rule(NamedTuple):
    """``pattern`` is searched in host and path joined; ``tokens`` are whole words it cannot do without."""

    name: str
    verdict: str
    pattern: str
    tokens: list[str]
    kind: str


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """Fits a host with all its subdomains where the path starts with ``path``."""
    whole = re.sub(r"[^/]*$", "", path)  # what follows the last slash may go on in the URL
    tokens = [t for t in re.split(TOKEN_BREAK, f"{host}{whole}") if t]
    return Rule(f"{host}{path}", verdict, rf"^(?:[^/]*\.)?{re.escape(host + path)}", tokens, "site")


def phrase_rule(verdict: str, phrase: str) -> Rule:
    """Fits where the words of ``phrase``, in small letters, stand together anywhere in host or path, whatever their case there."""
    tokens = re.split(TOKEN_BREAK, phrase)
    return Rule(phrase, verdict, f"(?<![0-9a-z]){'[^0-9a-z/]'.join(tokens)}(?![0-9a-z])", tokens, "phrase")


# Words of hosts and paths that carry no text worth keeping.
UNWANTED_PHRASES = ["spam farm", "cheap pills", "online casino", "free casino", "adult videos", "porn", "xxx",
                    "payday loans", "buy followers", "replica watches", "torrent download", "wp login"]


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict`` and ``phrase``.

    Of the site rules that fit, the longest wins (equally long: the last by name). Where none
    fits, ``rule`` is null and the longest fitting phrase rule decides, else ``default``. A null
    URL or one without ``://`` has an empty host and path and fits no rule. Repeated rows are all
    judged; other columns are ignored.
    """
    host = F.translate(F.regexp_extract("url", "://([^/?#]*)", 1), UPPER, LOWER)
    urls = (pages.select(F.col(id_col).alias("page_id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"))
                 .select("page_id", host.alias("host"), F.regexp_extract("url", "://[^/?#]*([^?#]*)", 1).alias("path"),
                         F.monotonically_increasing_id().alias("row"))
                 .withColumn("target", F.concat("host", "path")))
    tokens = F.array_distinct(F.split(F.translate("target", UPPER, LOWER), TOKEN_BREAK))
    tokens = F.array_union(tokens, F.array(F.lit("")))  # finds rules without any literal token

    # The rules come from a list in the driver, so their table is small by construction.
    listed = pages.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"), F.lit(r.pattern).alias("pattern"),
                 F.lit(r.kind == "site").alias("site"),
                 F.array(*[F.lit(t.lower()) for t in (r.tokens or [""])]).alias("tokens")) for r in rules])))
    words = listed.select(F.explode("tokens").alias("token")).distinct()
    counts = (urls.select(F.explode(tokens).alias("token")).join(F.broadcast(words), "token")
                  .groupBy("token").count())
    index = (listed.withColumn("token", F.explode("tokens")).join(F.broadcast(counts), "token", "left")
                   .groupBy("name", "verdict", "pattern", "site")
                   .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")))

    # Paths of sites are case-sensitive, phrases are not.
    fits = {True: F.expr("site and target rlike pattern"),
            False: F.expr(f"not site and translate(target, '{UPPER}', '{LOWER}') rlike pattern")}
    best = lambda site: F.max(F.when(fits[site], F.struct(F.length("name").alias("n"), "name", "verdict")))
    judged = (urls.withColumn("token", F.explode(tokens)).join(F.broadcast(index), "token", "left")
                  .groupBy("row", "page_id", "host", "path").agg(best(True).alias("s"), best(False).alias("p")))
    return judged.select("page_id", "host", "path", F.col("s.name").alias("rule"),
                         F.coalesce("s.verdict", "p.verdict", F.lit(default)).alias("verdict"), F.col("p.name").alias("phrase"))
