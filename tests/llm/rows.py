"""Documents made up for the tests: copies, near copies, ties, empty, null and very long texts."""

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "su", "ter", "ÉL", "Or") for b in ("n", "ra", "bel", "st", "ño", "ed")]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(("", "", "", ",", ".\n")) for _ in range(words)).replace("\n ", "\n")


def texts() -> list[tuple[int, str | None]]:
    base = prose(1, 400)
    out = [(i, prose(i, 5 + 7 * i)) for i in range(2, 40)]
    out += [(100, base), (101, base), (102, base.replace(" ", "  ")), (103, base.replace("\n", "")), (99, base + " end")]
    out += [(200, None), (201, ""), (202, " \t\n"), (203, "one"), (204, "ONE  two"), (205, "one two three"), (206, "a\x1cb\x85 c")]
    out += [(300, prose(300, 30_000)), (301, "x" * 50_000), (302, "<|endoftext|> it's 10:30...   \n\n well  ")]
    return out + [(203, "one")]  # a repeated row


def documents(spark, rows=None):
    """With extra columns whose names the operators use themselves."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, i, "x", 1.5, None) for i, t in rows],
                                 "doc_id long, text string, id long, digest string, size double, `count` string")
