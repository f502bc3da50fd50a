"""Exact and near duplicates against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash

from seamline.llm import simhash
from seamline.llm.components import connected_components
from seamline.llm.exact_dedup import exact_duplicates
from seamline.llm.simhash import bucket_links, near_duplicates
from tests.llm.rows import documents, texts


def test_exact_duplicates_equal_brute_force(spark):
    groups = defaultdict(list)
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    for key, text in texts():
        groups[bare(text)].append((-len(text or ""), key))
    want = Counter((key, min(groups[bare(t)])[1], len(groups[bare(t)]), key == min(groups[bare(t)])[1],
                    hashlib.sha256(bare(t).encode()).hexdigest()) for key, t in texts())
    assert Counter(map(tuple, exact_duplicates(documents(spark)).collect())) == want
    assert exact_duplicates(documents(spark, [])).count() == 0


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], radius: int) -> dict[int, int]:
    root = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            root[a] = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= radius)
    return root


def test_near_duplicates_equal_brute_force(spark):
    prints = {key: brute_fingerprint(text) for key, text in texts()}
    root = components(prints, 2)
    want = Counter((key, f"{prints[key]:016x}", root[key]) for key, _ in texts())
    assert Counter(map(tuple, near_duplicates(documents(spark)).collect())) == want
    assert near_duplicates(documents(spark, [])).count() == 0


def test_large_buckets_lose_no_link(spark, monkeypatch):
    """Chains of fingerprints one to three bits apart, with buckets that must be divided again."""
    pick = random.Random(5)
    prints, value = [], 0
    for i in range(300):
        value = pick.getrandbits(64) if i % 30 == 0 else value ^ sum(1 << b for b in pick.sample(range(64), pick.choice((1, 2, 2, 3))))
        prints.append(value)
    want = components(dict(enumerate(prints)), 2)
    signed = [(i, p - (1 << 64) * (p >> 63)) for i, p in enumerate(prints)]
    distinct = spark.createDataFrame(signed, "id long, fingerprint long")
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 3)
    buckets = simhash.candidate_buckets(distinct, 2)
    links = (buckets.repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(lambda batches: simhash.links_of_partition(batches, 2), "a long, b long"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {i: found.get(i, i) for i in want} == want


def test_bit_planes_find_exactly_the_close_fingerprints():
    pick = random.Random(3)
    values = [0, (1 << 64) - 1] + [sum(1 << b for b in pick.sample(range(64), pick.randint(0, 5))) for _ in range(150)]
    for radius in (0, 1, 2, 3, 5):
        planes = [sum((v >> b & 1) << i for i, v in enumerate(values)) for b in range(64)]
        for probe in values[:20]:
            near = simhash.within(planes, probe, (1 << len(values)) - 1, radius)
            assert [i for i in range(len(values)) if near >> i & 1] == [i for i, v in enumerate(values) if (v ^ probe).bit_count() <= radius]
    assert len(bucket_links(np.array([1, 3, 7, 1 << 60], "<u8"), 1)) == 2
