"""Allow or block addresses by host rules and a weighted vocabulary.

Rules decide first: the longest rule that fits an address wins.  For all others an
Aho-Corasick automaton finds the vocabulary's terms in all that follows ``://``.  A term counts
only between characters that are no letters or digits.  One strict term blocks an
address, and so do several distinct soft ones.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT, SOFT = True, False
TERMS_FILE = Path(__file__).with_name("url_terms.txt")


def read_vocabulary(path: str | Path = TERMS_FILE) -> dict[str, bool]:
    """Terms of a file whose lines hold ``strict`` or ``soft`` and then terms; lines that start with # are notes."""
    vocabulary = {}
    for line in Path(path).read_text(encoding="utf-8").splitlines():
        if line.strip() and not line.startswith("#"):
            weight, *terms = line.lower().split()
            if weight not in ("strict", "soft"):
                raise ValueError(f"{path}: a line must start with strict, soft or #, not {weight!r}")
            vocabulary |= dict.fromkeys(terms, STRICT if weight == "strict" else SOFT)
    return vocabulary


ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def judge_url(url: Column, rules: Sequence[tuple[str, str, str]], vocabulary: Mapping[str, bool] | None = None,
              soft_limit: int = 2) -> Column:
    """A struct of host, path, rule and verdict (``allow`` or ``block``) for an address.

    A rule ``(verdict, host, path)`` fits the host, its subdomains and paths that start
    with its path; ``rule`` is host and path of the one that decided, else NULL.  A NULL
    address and one without ``://`` have an empty host and path and are allowed.
    ``vocabulary`` maps lower-case terms to STRICT or SOFT; without one, that of ``TERMS_FILE`` counts.
    """
    vocabulary = read_vocabulary() if vocabulary is None else dict(vocabulary)
    by_length = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))

    @F.arrow_udf("host string, path string, rule string, verdict string")
    def judge(urls: pa.Array) -> pa.Array:
        terms = ahocorasick.Automaton()
        for term, strict in vocabulary.items():
            terms.add_word(term, (term, strict))
        terms.make_automaton()

        def blocked(text: str) -> bool:
            soft = set()
            for end, (term, strict) in terms.iter(text) if vocabulary else ():
                start = end - len(term)
                if (start < 0 or not text[start].isalnum()) and not text[end + 1:end + 2].isalnum():
                    if strict:
                        return True
                    soft.add(term)
            return len(soft) >= soft_limit

        rows = []
        for url in urls:
            found = ADDRESS.search(url.as_py() or "")
            host, path = (found[1].translate(UPPER_TO_LOWER), found[2]) if found else ("", "")
            rule = next((r for r in by_length if path.startswith(r[2]) and f".{host}".endswith(f".{r[1]}")), None)
            address = found.string[found.start() + 3:] if found else ""
            verdict = rule[0] if rule else "block" if blocked(address.lower()) else "allow"
            rows.append({"host": host, "path": path, "rule": rule and rule[1] + rule[2], "verdict": verdict})
        return pa.array(rows, pa.struct([(name, pa.string()) for name in ("host", "path", "rule", "verdict")]))

    return judge(url)


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]],
                vocabulary: Mapping[str, bool] | None = None, soft_limit: int = 2) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row; further columns are ignored."""
    return pages.select("page_id", judge_url(F.col("url"), rules, vocabulary, soft_limit).alias("found")).select(
        "page_id", "found.*")
