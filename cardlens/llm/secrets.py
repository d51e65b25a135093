"""Secrets in texts: trigram index first, regular expressions on what it leaves."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.spans import joined, of_kind
from cardlens.sources import read_table

try:  # the parser of regular expressions moved in Python 3.11
    from re import _constants as sre, _parser
except ImportError:
    import sre_constants as sre
    import sre_parse as _parser


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and what a match must fulfil besides."""

    kind: str
    pattern: str
    accepts: Callable[[re.Match], bool] = lambda m: True
    any_case: bool = False

    @property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


#: Kinds that every scan reports, in the order in which spans of one start are listed.
BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 12,
        any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Further formats with a fixed opening.
MORE_RULES = (
    Rule("private", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url", r"[a-z][a-z0-9+.-]{0,20}://[^\s/:@]{1,100}:[^\s/:@]{3,100}@"),
)
RULES = BASE_RULES + MORE_RULES


def required_trigrams(pattern: str) -> frozenset[frozenset[str]] | None:
    """A Boolean query that every match of a pattern fulfils: any one of the sets, with all its trigrams.

    Trigrams are in lower case.  None stands for a pattern that can match without
    a known trigram, so that nothing can be ruled out.
    """

    def walk(items) -> list[tuple[str | None, ...]]:
        """The literal runs of each alternative; None marks a gap of unknown text."""
        ways: list[tuple[str | None, ...]] = [()]
        for op, arg in items:
            if op is sre.LITERAL:
                ways = [(*w[:-1], w[-1] + chr(arg)) if w and w[-1] is not None else (*w, chr(arg)) for w in ways]
                continue
            if op is sre.SUBPATTERN:
                more = walk(arg[3])
            elif op is sre.BRANCH:
                more = [w for branch in arg[1] for w in walk(branch)]
            elif op is sre.MAX_REPEAT and tuple(arg[:2]) == (0, 1) and len(arg[2]) == 1 and arg[2][0][0] is sre.LITERAL:
                more = [(), (chr(arg[2][0][1]),)]
            elif op is sre.MAX_REPEAT and arg[0] > 0:
                more = [(None, *w, None) for w in walk(arg[2])]
            else:
                more = [(None,)]
            ways = [
                (*a[:-1], a[-1] + b[0], *b[1:]) if a and b and a[-1] is not None and b[0] is not None else (*a, *b)
                for a in ways
                for b in more
            ]
            if len(ways) > 100:
                ways = [(None,)]
        return ways

    sets = {
        frozenset(run[i : i + 3].lower() for run in way if run for i in range(len(run) - 2)) for way in walk(_parser.parse(pattern))
    }
    return None if frozenset() in sets else frozenset(sets)


class TrigramIndex:
    """Inverted index over a block of texts, for the trigrams that a set of rules asks for."""

    def __init__(self, wanted: list[str]):
        self.slot = np.full(1 << 24, -1, np.int16)
        self.names = {}
        for i, t in enumerate(wanted):
            a, b, c = t.encode("ascii")
            self.slot[a | b << 8 | c << 16] = i
            self.names[t] = i

    def postings(self, texts: list[str]) -> np.ndarray:
        """For each wanted trigram, which texts hold it in any case (a Boolean matrix)."""
        out = np.zeros((len(self.names), len(texts)), bool)
        for at, text in enumerate(texts):
            b = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8).astype(np.int32)
            found = self.slot[b[:-2] | b[1:-1] << 8 | b[2:] << 16]
            out[found[found >= 0], at] = True
        return out


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` (array of kind, start, end) of every text, by start and then by rule.

    Matches of one rule don't overlap and are found from the left; those that fail
    the rule's condition are dropped.  Offsets count characters; ends are exclusive.
    Null and empty texts have no spans.  A block of texts is indexed by the trigrams
    that the rules need.  A rule's pattern runs on the texts in which the posting
    lists meet, and on all texts if it has no such trigrams.
    """
    queries = [required_trigrams(r.pattern) for r in rules]
    wanted = sorted({t for q in queries if q for own in q for t in own})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, patterns = TrigramIndex(wanted), [r.regex for r in rules]
        for batch in batches:
            for at in range(0, len(batch), 500):
                pdf = batch.iloc[at : at + 500]
                texts = [t or "" for t in pdf["text"]]
                postings = index.postings(texts)
                spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
                for k, (rule, query, pattern) in enumerate(zip(rules, queries, patterns)):
                    holds = np.ones(len(texts), bool)
                    if query:
                        holds = np.any([np.all([postings[index.names[t]] for t in own], axis=0) for own in query], axis=0)
                    for i in np.flatnonzero(holds):
                        spans[i] += [(m.start(), k, m.end()) for m in pattern.finditer(texts[i]) if rule.accepts(m)]
                found = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(own)] for own in spans]
                yield pd.DataFrame({"doc_id": pdf["doc_id"].to_numpy(), "spans": found})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, spans array<struct<kind string, start int, end int>>")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the base kinds, and all spans."""
    found, base = find_secrets(read_table(spark, tables, "documents")), [r.kind for r in BASE_RULES]
    return found.select(
        "doc_id",
        *[of_kind(F.col("spans"), k).alias(f"n_{k}") for k in base],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
