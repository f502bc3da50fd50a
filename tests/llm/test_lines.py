"""Repeated lines against brute force, on lines made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from seamline.llm import line_dedup
from seamline.llm.line_dedup import repeated_line_bitmaps, without_repeated_lines
from tests.llm.rows import documents, texts


def page(pick: random.Random, lines: int) -> str:
    return "\n".join(pick.choice(("", " ", "Menu\t", "  mENU", "a", "b", f"own {pick.random()}", f"one of {pick.randrange(40)}")) for _ in range(lines))


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def brute(rows, least_docs, least_chars, keep_first):
    places = defaultdict(list)
    for doc in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        for at, line in enumerate((doc[1] or "").split("\n")):
            places[key(line)].append((doc, at))
    gone = set()
    for line, found in places.items():
        if len(line) >= least_chars and len({doc for doc, _ in found}) >= least_docs:
            gone.update(found[keep_first:])
    out = Counter()
    for doc in rows:
        lines = (doc[1] or "").split("\n")
        kept = [line for at, line in enumerate(lines) if (doc, at) not in gone]
        out[doc[0], "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    return out


@pytest.mark.parametrize("hot_lines", [1, 1000])
@pytest.mark.parametrize(("least_docs", "least_chars", "keep_first"), [(10, 1, False), (2, 0, False), (3, 2, True)])
def test_repeated_lines_equal_brute_force(spark, monkeypatch, hot_lines, least_docs, least_chars, keep_first):
    monkeypatch.setattr(line_dedup, "HOT_LINES", hot_lines)
    pick = random.Random(4)
    rows = texts() + [(1000 + i, page(pick, pick.choice((1, 3, 10)))) for i in range(60)]
    rows += [(2000, page(pick, 1500)), (2001, "x\n" * 500 + "Menu"), (None, "Menu\nlost"), (2002, "Menu\nfirst"), (2002, "Menu\nsecond")]
    rows += rows[-70:-60]
    docs = documents(spark, rows)
    found = without_repeated_lines(docs, repeated_line_bitmaps(docs, least_docs=least_docs, least_chars=least_chars, keep_first=keep_first))
    assert Counter(map(tuple, found.collect())) == brute(rows, least_docs, least_chars, keep_first)


def test_an_empty_table_has_no_lines(spark):
    docs = documents(spark, [])
    assert without_repeated_lines(docs, repeated_line_bitmaps(docs)).count() == 0
