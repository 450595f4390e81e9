"""Allow and block rules for URLs, found by a trie over reversed host labels, then path segments.

A rule fits its host and all subdomains if the URL's path starts with the rule's path.  Of the rules that
fit, the one with the longest host wins, then the one with the longest path.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules in one broadcast trie, some 100 MB; longer lists are spread over several tries.
RULES_PER_TRIE = 200_000


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str


class Trie:
    """Host labels lead from the top-level domain down; from a host's node, whole path segments lead on.

    What follows a rule path's last slash may end inside a segment, so a node keeps such remainders apart.
    """

    def __init__(self, rules: Iterable[Rule]) -> None:
        self.hosts: dict = {}
        for rule in rules:
            node = self.hosts
            for label in reversed(rule.host.lower().split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault(None, {})  # no label: the paths of this host
            *segments, rest = rule.path.split("/")
            for segment in segments:
                node = node.setdefault(segment, {})
            ends = node.setdefault(None, {})
            # of rules for the same host and path, block wins
            if rest not in ends or rule.verdict == "block":
                ends[rest] = rule

    def longest(self, host: str, path: str) -> Rule | None:
        node, found = self.hosts, None
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if None in node:
                found = _longest_path(node[None], path) or found
        return found


def _longest_path(node: dict, path: str) -> Rule | None:
    found = None
    segments = path.split("/")
    for k, segment in enumerate(segments):
        ends = node.get(None, {})
        rest = [r for r in ends if segment.startswith(r)]
        if rest:
            found = ends[max(rest, key=len)]
        node = node.get(segment) if k < len(segments) - 1 else None
        if node is None:
            break
    return found


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty if it is null or has no `://`."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule (host and path of the winning rule, or null) and verdict, one row per page.

    Pages that no rule fits, null URLs among them, get the verdict `otherwise`.
    """
    host, path = split_url(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    hits = [_matcher(judged, part)("host", "path") for part in batched(rules, RULES_PER_TRIE)]
    # depth first: the longest host, then the longest path, among the tries' winners
    hit = F.array_max(F.array(*hits)) if hits else F.lit(None).cast("struct<rule: string, verdict: string>")
    return judged.withColumn("hit", hit).select(
        "page_id", "host", "path", F.col("hit")["rule"].alias("rule"), F.coalesce(F.col("hit")["verdict"], F.lit(otherwise)).alias("verdict"))


def _matcher(judged: DataFrame, rules: Iterable[Rule]):
    trie = judged.sparkSession.sparkContext.broadcast(Trie(rules))

    @F.pandas_udf("struct<host_length: int, path_length: int, verdict: string, rule: string>")
    def match(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [trie.value.longest(h, p) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(
                [(len(r.host), len(r.path), r.verdict, r.host + r.path) if r else (-1, -1, None, None) for r in found],
                columns=["host_length", "path_length", "verdict", "rule"])

    return match
