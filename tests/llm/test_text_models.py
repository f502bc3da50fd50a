"""Quality rules, the language model, benchmark passages and shards."""

import itertools
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from seamline.llm.decontamination import WINDOW, benchmark_matches, contamination
from seamline.llm.hidden_markov import STATES, Model, expected_counts, language_scores, log_likelihoods
from seamline.llm.kd_shards import kd_tree_shards
from seamline.llm.quality_rules import quality_scores
from tests.llm.rows import documents, prose, texts


def test_quality_of_held_out_texts(spark):
    """Made-up junk: shouting, symbols and repetition. Held-out rows are told apart; odd texts get a score too."""
    junk = [lambda t: t.upper() + "!!", lambda t: t.replace(" ", "### "), lambda t: " ".join(w for w in t.split()[:9] for _ in range(20))]
    rows = [(i, junk[i % 3](prose(i, 80 + i % 50)) if i % 4 == 0 else prose(i, 80 + i % 50)) for i in range(1000, 1600)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i, _ in rows] + [(3, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r for r in quality_scores(documents(spark, rows + texts()), labels, F.col("doc_id") % 5 == 0).collect()}
    held = [(r["score"] >= 0.3) == (i % 4 != 0) for i, r in scores.items() if i >= 1000 and r["held_out"]]
    assert len(held) == 120 and sum(held) > 0.97 * len(held)
    assert all(0 <= r["score"] <= 1 for r in scores.values()) and len(scores) == len({i for i, _ in rows + texts()})
    assert {r["score"] for r in quality_scores(documents(spark), labels.where("quality = 1"), F.lit(False)).collect()} == {0.5}


def test_forward_recursion_sums_over_all_paths():
    model = Model.first(np.array([0.5, 0.3, 0.2]))
    for text in ([0], [2, 1], [0, 1, 2, 2]):
        total = 0.0
        for path in itertools.product(range(STATES), repeat=len(text)):
            p = model.start[path[0]]
            for t, (state, symbol) in enumerate(zip(path, text, strict=True)):
                p *= model.emissions[symbol, state] * (model.moves[path[t - 1], state] if t else 1)
            total += p
        assert math.isclose(log_likelihoods(model, [np.array([1] * 7), np.array(text)])[1], math.log10(total))


def test_baum_welch_never_lowers_the_likelihood():
    pick = random.Random(2)
    runs = [np.array([pick.choice((0, 1) if i % 2 else (2, 3)) for _ in range(3 + i)]) for i in range(40)]
    sizes, share = np.array([len(r) for r in runs]), np.full(4, 0.25)
    model, before = Model.first(share), -math.inf
    for _ in range(12):
        now = log_likelihoods(model, runs).sum()
        assert now > before - 1e-9
        before, counts = now, expected_counts(model, np.concatenate(runs), np.cumsum(sizes) - sizes, sizes)
        assert math.isclose(counts[:4].sum(), sizes.sum()) and math.isclose(counts[4:-1].sum(), (sizes - 1).sum())
        model = Model(counts[-1] / counts[-1].sum(), counts[4:-1] / counts[4:-1].sum(1, keepdims=True), counts[:4] / counts[:4].sum(0))


def test_language_scores(spark, monkeypatch):
    """The frequency score equals brute force, with words looked up and joined; two made-up languages favour states."""
    from seamline.llm import hidden_markov
    monkeypatch.setattr(hidden_markov, "LOOKED_UP", 30)
    monkeypatch.setattr(hidden_markov, "OWN_SYMBOLS", 20)
    tongues = ["un deux trois quatre cinq six sept huit neuf dix".split(), "one two three four five seven eight nine ten zero".split()]
    pick = random.Random(1)
    rows = texts() + [(i, " ".join(pick.choice(tongues[i % 2]) for _ in range(60))) for i in range(1000, 1400)]
    lower = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [""]
    held = lambda i: i % 7 == 2
    counts = Counter(w for i, t in rows if not held(i) for w in lower(t))
    total, types, got = sum(counts.values()), len(counts), {}
    for r in language_scores(documents(spark, rows), F.col("doc_id") % 7 == 2).collect():
        got[r["doc_id"]] = r
    for i, t in rows:
        words = lower(t)
        base = sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words)
        assert (got[i]["held_out"], got[i]["n_tokens"], got[i]["train_tokens"]) == (held(i), len(words), total)
        assert got[i]["n_known"] == sum(w in counts for w in words)
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9)
    new = [r for i, r in got.items() if i >= 1000 and held(i)]
    assert sum(r["score"] for r in new) > 0.95 * sum(r["base_score"] for r in new)
    assert language_scores(documents(spark, []), F.lit(False)).count() == 0


def test_contamination_equals_brute_force(spark):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, prose(7, 30)), (2, "one two three"), (10, prose(11, 12)), (3, None), (4, "... !"), (5, "unseen words only"), (6, prose(7, 30))]
    rows = texts() + [(400, "so " + prose(7, 30)[20:] + " " + prose(11, 12)), (401, "ONE, two; three one two three"), (402, prose(7, 9))]
    want = Counter()
    for key, text in rows:
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            run = split(passage)
            for window in [run[i:i + WINDOW] for i in range(max(1, len(run) - WINDOW + 1))] if run else []:
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(item))
        want[key, len(words), len(hit), tuple(sorted(found))] += 1
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(documents(spark, rows), bench).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in got) == want
    assert {r["n_hit"] for r in contamination(documents(spark), bench.limit(0)).collect()} == {0}
    near = benchmark_matches(documents(spark, [(1, "three two one")]), bench).collect()
    assert [(r["item"], r["exact"]) for r in near] == [(2, False)]


def test_shards_have_near_equal_bytes(spark):
    rows = texts()[:-5] + [(i, prose(i % 2500, 20 + i % 90)) for i in range(1000, 4000)]
    docs = documents(spark, rows)
    for shards in (8, 3):
        got = kd_tree_shards(docs, {"size": F.length("text"), "unknown": F.lit(None), "half": F.col("doc_id") % 2}, shards).collect()
        size, slots = Counter(), defaultdict(list)
        assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter(
            (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
        for r in got:
            size[r["shard"]] += r["size"]
            slots[r["shard"]].append(r["slot"])
        assert set(size) == set(range(shards)) and max(size.values()) - min(size.values()) < 0.03 * sum(size.values()) / shards
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert kd_tree_shards(documents(spark, []), {"size": F.length("text")}, 8).count() == 0


def test_shards_keep_equal_texts_together(spark):
    """Groups of copies weigh up to a third of a shard, and one more than a shard."""
    copies = [prose(i, 60) for i in range(12)]
    rows = [(i, prose(i, 20 + i % 90)) for i in range(1000, 3000)] + [(10_000 + i, copies[i % 12]) for i in range(12 * 60)]
    rows += [(20_000 + i, prose(13, 60)) for i in range(500)]
    size, shards = Counter(), defaultdict(set)
    for r in kd_tree_shards(documents(spark, rows), {"size": F.length("text"), "half": F.crc32("text") % 2}, 8).collect():
        size[r["shard"]] += r["size"]
        shards[r["text_crc32"]].add(r["shard"])
    assert max(size.values()) - min(size.values()) < 0.05 * sum(size.values()) / 8
    heavy = zlib.crc32(prose(13, 60).encode())
    assert all(len(found) == 1 for text, found in shards.items() if text != heavy) and len(shards[heavy]) <= 3


def test_shards_keep_equal_texts_together_whatever_their_metadata(spark):
    """Empty, null and repeated texts with languages of their own."""
    rows = [(i, prose(i, 20 + i % 90), i % 3) for i in range(1000, 3000)]
    rows += [(i, ("", None, "same text", prose(5, 40))[i % 4], (None, 0, 1, 2)[i // 4 % 4]) for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang int")
    shards = defaultdict(set)
    for r in kd_tree_shards(docs, {"lang": F.col("lang"), "size": F.length("text")}, 8).collect():
        shards[r["text_crc32"]].add(r["shard"])
    assert {len(found) for found in shards.values()} == {1} and len(set.union(*shards.values())) == 8
