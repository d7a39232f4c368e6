"""Allow or block URLs by host and path rules.

A rule names a host, which covers its subdomains, and the beginning of a path.
It is filed under its rarest literal token, counted over the URLs at hand. A URL
fetches only the rules filed under its own tokens, and only those run their
regular expression. Very common tokens such as ``com`` therefore fetch a rule
only when it has no other token.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = r"[0-9A-Za-z]+"


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        """Matches host and path joined: the host or a subdomain of it, then the path's beginning."""
        literal = re.sub(r"([^0-9A-Za-z/])", r"\\\1", self.name)
        return r"^(?:[^/]*\.)?" + literal + ("" if self.path else "(?![^/])")

    @property
    def tokens(self) -> list[str]:
        """Tokens that every matching URL holds as whole tokens; the path's last one may go on."""
        return re.findall(_TOKEN, self.host) + re.findall(_TOKEN + r"(?=[^0-9A-Za-z])", self.path)


# A URL that several rules fit follows the longest one.
RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(urls: DataFrame, id_column: str, url: str = "url", rules: tuple[Rule, ...] = RULES, default: str = "allow") -> DataFrame:
    """Id, ``host``, ``path``, the ``rule`` that decided (NULL if none fits) and the ``verdict`` of every row.

    NULL URLs and texts without ``://`` have an empty host and path and get the
    default verdict. Repeated rows are judged alike.
    """
    rows = urls.select(urls[id_column], url_host(urls[url]).alias("host"), url_path(urls[url]).alias("path"))
    target = F.concat("host", "path")
    tokens = F.array_distinct(F.regexp_extract_all(target, F.lit(f"({_TOKEN})")))
    # Only the rules' own tokens are counted, so what the driver gets is as small as its argument.
    own = sorted({t for r in rules for t in r.tokens})
    seen = rows.select(F.explode(tokens).alias("token")).where(F.col("token").isin(own)).groupBy("token").count()
    frequency = {r["token"]: r["count"] for r in seen.collect()}
    index: dict[str, list[dict]] = {}
    for rule in rules:
        rarest = min(rule.tokens, key=lambda t: (frequency.get(t, 0), t))
        filed = {"length": len(rule.name), "rule": rule.name, "verdict": rule.verdict, "pattern": rule.pattern}
        index.setdefault(rarest, []).append(filed)
    kind = "map<string,array<struct<length:int,rule:string,verdict:string,pattern:string>>>"
    index = F.from_json(F.lit(json.dumps(index)), kind)

    fetched = F.flatten(F.transform(tokens, lambda t: F.coalesce(F.try_element_at(index, t), F.array())))
    best = F.array_max(F.filter(fetched, lambda r: F.regexp(target, r["pattern"])))
    return rows.withColumn("best", best).select(
        id_column, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
