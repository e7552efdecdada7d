"""Judging web addresses by a weighted vocabulary and by host rules.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass. A term
counts where it stands alone: the characters next to it are no letters or digits.
One strict term rejects an address, soft terms only together.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.session import ship_package

SOFT_LIMIT = 2       # so many different soft terms reject an address


class Terms(NamedTuple):
    strict: list[str]
    soft: list[str]


def read_terms(path: str | Path = Path(__file__).parent / "url_terms.txt") -> Terms:
    """The vocabulary in a text file: words below headings that begin with ``[strict]`` or ``[soft]``."""
    terms, kind = Terms([], []), "strict"
    for line in Path(path).read_text(encoding="utf-8").splitlines():
        if line.startswith("["):
            kind = line[1:line.index("]")]
        elif not line.startswith("#"):
            getattr(terms, kind).extend(line.split())
    return terms


class Rule(NamedTuple):
    verdict: str     # allow or block
    host: str        # with all its subdomains
    path: str = "/"  # what the path starts with


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z in lower case) and path; empty for null and for text without ``://``."""
    rest = F.when(url.contains("://"), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: str, path: str, rules: dict[str, list[Rule]]) -> Rule | None:
    """The longest rule for the host or a domain above it; at equal length the longer host's."""
    best, labels = None, host.split(".")
    for i in range(len(labels)):
        for rule in rules.get(".".join(labels[i:]), ()):
            if path.startswith(rule.path) and (
                    best is None or len(rule.host + rule.path) > len(best.host + best.path)):
                best = rule
    return best


def url_verdicts(pages: DataFrame, rules: list[Rule], vocabulary: Terms | None = None,
                 soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """(page_id, host, path, rule, verdict, strict_hits, soft_hits), one row per page.

    A rule that fits decides; else one strict term or ``soft_limit`` different
    soft terms anywhere in the address block it. Without a ``vocabulary`` the one
    that comes with the library is taken. ``rule`` is the host and path of
    the rule, or null. A null or empty address has no terms and is allowed.
    Repeated pages are judged alike; other columns are not looked at.
    """
    ship_package(pages.sparkSession)
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)
    strict, soft = vocabulary or read_terms()
    terms = {**{t: False for t in soft}, **{t: True for t in strict}}

    @F.pandas_udf("rule string, rule_verdict string, strict_hits int, soft_hits int")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        import ahocorasick
        automaton = ahocorasick.Automaton()
        for term, is_strict in terms.items():
            automaton.add_word(term, (term, is_strict))
        automaton.make_automaton()
        for urls, hosts, paths in batches:
            rows = []
            for url, host, path in zip(urls, hosts, paths):
                rule = matching_rule(host, path, by_host)
                text, found = (url or "").lower(), set()
                for end, (term, is_strict) in automaton.iter(text) if terms else ():
                    start = end - len(term) + 1
                    if not (text[start - 1:start].isalnum() or text[end + 1:end + 2].isalnum()):
                        found.add((term, is_strict))
                hits = sum(s for _, s in found)
                rows.append((rule and rule.host + rule.path, rule and rule.verdict, hits, len(found) - hits))
            yield pd.DataFrame(rows, columns=["rule", "rule_verdict", "strict_hits", "soft_hits"])

    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn(
        "j", judge("url", "host", "path"))
    by_terms = F.when((F.col("j.strict_hits") > 0) | (F.col("j.soft_hits") >= soft_limit), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "j.rule",
                         F.coalesce("j.rule_verdict", by_terms).alias("verdict"), "j.strict_hits", "j.soft_hits")
