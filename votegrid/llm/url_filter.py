"""URL filtering by wildcard rules, all matched at once.

Every rule's letters are packed into the bits of a few machine words. One
shift, one mask and one addition of the wildcards' bits a letter advance all
rules together, for many URLs at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votegrid.llm.common import ascii_lower

# Stands between host and path; no character of a URL has this code.
BORDER = 0x110000
ANYTHING = -1
RESULTS = ("host", "path", "rule", "verdict")


class Rule(NamedTuple):
    """A verdict on a host and its subdomains, for paths that start with ``path``.

    In both, ``*`` stands for any characters or none.
    """

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def patterns(self) -> list[list[int]]:
        """The rule as wildcard patterns over a URL's host, border and path."""
        host, path = ([ANYTHING if c == "*" else ord(c) for c in part] for part in (self.host, self.path))
        rest = [*host, BORDER, *path]
        return [rest, [ANYTHING, ord("."), *rest]]


class WildcardAutomaton:
    """Shift-And over several patterns, each matching from the start of a text.

    Bit i of the state tells that its pattern matches up to letter i. A
    wildcard keeps the bit before it set, whatever letter comes; one before
    the border does so only up to it. A pattern that has matched once stays matched.
    """

    def __init__(self, patterns: Sequence[Sequence[int]]):
        letters: dict[int, list[int]] = {}
        starts, loops, path_loops, self.ends, at = [], [], [], [], 0
        for pattern in patterns:
            starts.append(at)  # set before the first letter
            here = loops
            for code in pattern:
                if code == ANYTHING:
                    here.append(at)
                else:
                    here = path_loops if code == BORDER else here
                    at += 1
                    letters.setdefault(code, []).append(at)
            self.ends.append(at)
            at += 1
        self.words = at // 64 + 1
        self.start, self.loop, self.path_loop, self.end = map(
            self._mask, (starts, loops, path_loops, self.ends))
        self.codes = np.array(sorted(letters))
        self.masks = np.stack([*(self._mask(letters[c]) for c in self.codes.tolist()), self._mask([])])

    def _mask(self, bits: Sequence[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for bit in bits:
            mask[bit // 64] |= np.uint64(1 << bit % 64)
        return mask

    def match(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """For each text of letter codes, whether each pattern matches its beginning."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        state = np.tile(self.start, (len(texts), 1))
        inside = np.ones(len(texts), bool)
        matched = state & self.end
        begins = np.cumsum(lengths) - lengths
        letters = np.concatenate([texts[i] for i in order]) if len(texts) else np.empty(0, np.int64)
        found = np.searchsorted(self.codes, letters).clip(max=len(self.codes) - 1)
        found = np.where(self.codes[found] == letters, found, len(self.codes))
        for i in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(-lengths, -i))  # texts that have a letter i
            now = state[:live]
            inside[:live] &= letters[begins[:live] + i] != BORDER
            carry = np.zeros_like(now)
            carry[:, 1:] = now[:, :-1] >> np.uint64(63)
            loops = now & np.where(inside[:live, None], self.loop, self.path_loop)
            state[:live] = (now << np.uint64(1) | carry) & self.masks[found[begins[:live] + i]] | loops
            matched[:live] |= state[:live] & self.end
            if not state[:live].any():
                break
        ends = np.array(self.ends)
        hit = matched[:, ends // 64] >> (ends % 64).astype(np.uint64) & np.uint64(1)
        result = np.empty(hit.shape, bool)
        result[order] = hit.astype(bool)
        return result


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str, url: str = "url") -> DataFrame:
    """Add each URL's ``host``, ``path``, longest fitting ``rule`` and ``verdict`` to its row.

    The host is what follows the first ``://`` up to a slash, question mark or
    hash, with A-Z lower-cased; the path goes on to a question mark or hash.
    Both are empty for a null URL or one without ``://``. Where no rule fits,
    ``rule`` is null and the verdict is ``otherwise``. Of equally long rules
    the first given wins. Columns named like a result are replaced.
    """
    automaton = WildcardAutomaton([p for rule in rules for p in rule.patterns()])
    longest = sorted(range(len(rules)), key=lambda i: -len(rules[i].name))

    @F.pandas_udf("int")
    def fitting(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        codes = [np.array([*map(ord, h), BORDER, *map(ord, p)]) for h, p in zip(hosts, paths)]
        hits = automaton.match(codes).reshape(len(codes), len(rules), 2).any(axis=2)[:, longest]
        return pd.Series(np.where(hits.any(axis=1), np.array(longest)[hits.argmax(axis=1)], len(rules)),
                         dtype="int32")

    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    address = F.coalesce(F.col(f"`{url}`"), F.lit(""))
    rows = pages.select(*(F.col(f"`{c}`") for c in pages.columns if c.lower() not in RESULTS),
                        ascii_lower(F.regexp_extract(address, parts, 1)).alias("host"),
                        F.regexp_extract(address, parts, 2).alias("path"))
    place = (fitting("host", "path") + 1).alias("place")
    names = F.array(*(F.lit(r.name) for r in rules), F.lit(None).cast("string"))
    verdicts = F.array(*(F.lit(r.verdict) for r in rules), F.lit(otherwise))
    return (rows.withColumn("_place", place)
            .withColumns({"rule": F.element_at(names, F.col("_place")),
                          "verdict": F.element_at(verdicts, F.col("_place"))}).drop("_place"))
