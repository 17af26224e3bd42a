"""URL filter: host and path rules first, then a weighted vocabulary of terms.

Rules decide the urls they fit. For all others one pass of an Aho-Corasick automaton
over the url counts two kinds of terms: a single strict term rejects, soft terms
reject once several different ones occur. A term only counts between boundaries, so
that it is not found inside a longer word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote_plus

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One of these is enough to reject.
STRICT_TERMS = (
    "porn", "porno", "xxx", "hentai", "escort", "escorts", "camgirl", "camgirls", "casino", "casinos",
    "viagra", "cialis", "warez", "keygen", "phishing", "malware",
)
#: Harmless alone; different ones together reject.
SOFT_TERMS = (
    "adult", "bet", "betting", "bonus", "cheap", "crack", "dating", "discount", "free", "gamble", "hot", "jackpot",
    "loan", "loans", "nude", "payday", "pharmacy", "pill", "pills", "poker", "replica", "sex", "sexy", "slots",
    "torrent", "win",
)


#: What is found out about a url beside its host and path.
VERDICT = ["rule", "verdict", "strict_terms", "soft_terms"]


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and all its subdomains if the url's path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlFilter:
    """rules: the longest that fits decides. soft_limit: different soft terms that reject."""

    rules: Sequence[Rule] = ()
    strict: Sequence[str] = STRICT_TERMS
    soft: Sequence[str] = SOFT_TERMS
    soft_limit: int = 2
    _kept: dict = field(default_factory=dict, compare=False, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_kept": {}}

    def _automaton(self) -> ahocorasick.Automaton:
        if "terms" not in self._kept:
            found = ahocorasick.Automaton()
            for strict, terms in ((False, self.soft), (True, self.strict)):
                for term in terms:
                    found.add_word(term.lower(), (strict, term.lower()))
            found.make_automaton()
            self._kept["terms"] = found
        return self._kept["terms"]

    def _by_host(self) -> dict[str, list[Rule]]:
        if "hosts" not in self._kept:
            by_host: dict[str, list[Rule]] = {}
            for rule in self.rules:
                by_host.setdefault(rule.host, []).append(rule)
            self._kept["hosts"] = by_host
        return self._kept["hosts"]

    def fitting_rule(self, host: str, path: str) -> Rule | None:
        by_host = self._by_host()
        best, rest = None, host
        while rest:
            for rule in by_host.get(rest, ()):
                if path.startswith(rule.path) and (best is None or len(rule.name) > len(best.name)):
                    best = rule
            rest = rest.partition(".")[2]
        return best

    def terms_in(self, url: str) -> tuple[int, int]:
        """Numbers of different strict and soft terms that stand between boundaries, escaped characters decoded."""
        url = unquote_plus(url).lower()
        automaton = self._automaton()
        if not len(automaton):
            return 0, 0
        seen = {
            found
            for end, found in automaton.iter(url)
            if not url[end + 1 : end + 2].isalnum() and not url[max(0, end - len(found[1])) : end - len(found[1]) + 1].isalnum()
        }
        strict = sum(is_strict for is_strict, _ in seen)
        return strict, len(seen) - strict

    def judge(self, url: str, host: str, path: str) -> tuple[str | None, str, int, int]:
        rule = self.fitting_rule(host, path)
        strict, soft = self.terms_in(url)
        rejected = strict > 0 or soft >= self.soft_limit
        return rule and rule.name, rule.verdict if rule else "block" if rejected else "allow", strict, soft


def with_vocabulary(terms: DataFrame, rules: Sequence[Rule] = (), soft_limit: int = 2, most: int = 1_000_000) -> UrlFilter:
    """A filter whose terms come from a table: ``term``, and ``strict`` for those that reject alone.

    So a vocabulary may cover any languages and be kept by others. A term that is listed as both
    is strict; null and empty terms are left out. Every task holds the whole vocabulary, so a
    table with over ``most`` different terms is refused.
    """
    found = terms.where("term <> ''").groupBy(F.lower("term").alias("term")).agg(F.coalesce(F.max("strict"), F.lit(False)).alias("strict"))
    rows = found.limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"the vocabulary has over {most} different terms")
    of = lambda strict: tuple(sorted(r.term for r in rows if r.strict == strict))
    return UrlFilter(rules, of(True), of(False), soft_limit)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host (A-Z lower-cased), then the path.

    The host ends at ``/``, ``?`` or ``#``, the path at ``?`` or ``#``. Both are empty
    for a null url and for one without ``://``.
    """
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, url_filter: UrlFilter, url: str = "url", keep: Iterable[str] = ("page_id",)) -> DataFrame:
    """A row for each page: ``keep``, host, path, rule, verdict, strict_terms, soft_terms.

    verdict is ``allow`` or ``block``; rule is null where the terms decided. Repeated
    pages get a row each; a column of ``keep`` that has the name of a result gives way to it.
    Terms are searched in the whole url with its query and fragment, percent escapes decoded,
    and also if it has no ``://`` and so no host for the rules. A null
    or empty url is allowed. Rows are judged alone, so there is no shuffle, and no other column is read.
    """
    host, path = host_and_path(F.col(url))
    keep = [c for c in keep if c not in ("host", "path", *VERDICT)]

    @F.pandas_udf("rule string, verdict string, strict_terms int, soft_terms int")
    def judged(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for parts in batches:
            rows = [url_filter.judge(*page) for page in zip(*parts, strict=True)]
            yield pd.DataFrame(rows, columns=VERDICT)

    parts = pages.select(*keep, F.coalesce(F.col(url), F.lit("")).alias("_url"), host.alias("host"), path.alias("path"))
    return parts.withColumn("_judged", judged("_url", "host", "path")).select(*keep, "host", "path", "_judged.*")
