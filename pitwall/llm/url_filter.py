"""Allow and block rules for web addresses, looked up in a trie.

The trie first follows a host's labels from the last to the first, then the
path's segments. One walk finds every rule that fits an address, and the most
specific one decides: allow entries can open parts of a blocked domain, and
block entries close parts of an allowed one.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


REGION_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


class _Node:
    """One host label or path segment: what follows it, and the rules that end in it."""

    __slots__ = ("labels", "segments", "endings")

    def __init__(self) -> None:
        self.labels: dict[str, _Node] = {}
        self.segments: dict[str, _Node] = {}
        self.endings: dict[str, Rule] = {}


class RuleTrie:
    """Rules by reversed host labels and path segments.

    Of the rules that fit, one with more host labels beats one with fewer, and
    then the longer path wins. If two rules name the same host and path, the
    later one holds.
    """

    def __init__(self, rules: Iterable[Rule]) -> None:
        self.root = _Node()
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.split(".")):
                node = node.labels.setdefault(label, _Node())
            *whole, ending = rule.path.split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, _Node())
            node.endings[ending] = rule

    def match(self, host: str, path: str) -> Rule | None:
        node, best = self.root, None
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            best = self._by_path(node, path) or best
        return best

    @staticmethod
    def _by_path(node: _Node, path: str) -> Rule | None:
        best = None
        for segment in path.split("/"):
            fits = [e for e in node.endings if segment.startswith(e)]
            if fits:
                best = node.endings[max(fits, key=len)]
            node = node.segments.get(segment)
            if node is None:
                break
        return best


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, letters, letters.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """The deciding rule and verdict of every address.

    Returns ``page_id, host, path, rule, verdict`` for every row; ``rule`` is
    the rule's host and path, or null where none fits and ``default`` holds. A
    null address or one without ``://`` has an empty host and path and fits no
    rule. Hosts are taken literally, port included. The trie travels to each
    task with the function: its size is that of the caller's list of rules,
    not of the data.
    """
    trie = RuleTrie(rules)

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [trie.match(host, path) for host, path in zip(hosts, paths, strict=True)]
        return pd.DataFrame({"rule": [r.host + r.path if r else None for r in found],
                             "verdict": [r.verdict if r else default for r in found]}, dtype=object)

    return (pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
                         url_path(F.col(url_col)).alias("path"))
            .withColumn("judged", judge("host", "path"))
            .select("page_id", "host", "path", "judged.rule", "judged.verdict"))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every crawled page's address under the regional rules."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), REGION_RULES)
