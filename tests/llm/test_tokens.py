"""Token files and packing give back exactly what the tokenizer gives."""

import os
import time
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seamline.llm.packing import Index, Sequences, Weights, fill, packed_sequences
from seamline.llm.token_files import read_token_files, train_dictionary, write_token_files
from seamline.llm.tokenizing import PieceEncoder, tokenizer_path
from tests.llm.rows import documents, prose, texts

FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_add_up_to_the_whole_text(ids_of):
    odd = ["a  b", " a", "a ", "\n", "a \n b", "a\n\nb", "a\t b", "a\t  b", "don't. we've, 'll.", "x\0y z", "a\u3000 b", "10:30, 5.", "é. É, ñ!",
           "wait?! no", "a.\nB. c", "\0", "tab\tin word.", "a\x1f b", "a \x1f b"]
    encoder = PieceEncoder(tokenizer_path(FILE))
    everything = odd + [t for _, t in texts() if t]
    for text, ids in zip(everything, encoder.encode(everything), strict=True):
        assert np.frombuffer(ids, encoder.dtype).tolist() == ids_of(text), text[:50]


def test_mixed_white_space_is_encoded_as_in_the_whole_text(ids_of):
    """Every order of words, tabs, no-break spaces, blanks and line ends, also where surplus ones and tabs are equally many."""
    mixed = ["a\tb\tc\n\n", "a\u00a0b  c"] + ["".join(p) for n in range(7) for p in product(("a", "\t", "\u00a0", " ", "\n"), repeat=n)]
    encoder = PieceEncoder(tokenizer_path(FILE))
    for text, ids in zip(mixed, encoder.encode(mixed), strict=True):
        assert np.frombuffer(ids, encoder.dtype).tolist() == ids_of(text), repr(text)


def test_token_files_round_trip(spark, tmp_path, ids_of):
    folder = f"{tmp_path}/tokens"
    manifest = write_token_files(documents(spark), folder, tokenizer_path(FILE), end_id=0)
    got = sorted((r["start"], r["id"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist()) for r in read_token_files(manifest, folder).collect())
    want, start = [], 0
    for key, text in sorted(texts(), key=lambda r: r[0]):
        ids = [*ids_of(text), 0]
        want.append((start, key, len(ids), ids))
        start += len(ids)
    assert got == want
    assert len(train_dictionary(documents(spark).select("id", F.coalesce("text", F.lit("")).alias("text")), tokenizer_path(FILE))) > 1000
    assert read_token_files(write_token_files(documents(spark, []), folder, tokenizer_path(FILE), 0), folder).count() == 0


def test_packing_uses_every_token_once_and_pads_nothing(spark, ids_of):
    pieces, docs, sequences = packed_sequences(documents(spark), tokenizer_path(FILE), end_id=1, length=2048).collect(), defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"]
        docs[p["doc_id"]].append((p["start"], ids, p["doc_tokens"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    copies = Counter(key for key, _ in texts())
    for key, text in texts():
        whole = [*ids_of(text), 1]
        assert Counter(i for start, ids, _ in docs[key] for i in range(start, start + len(ids))) == Counter({i: copies[key] for i in range(len(whole))})
        assert all(whole[start:start + len(ids)] == ids and total == len(whole) for start, ids, total in docs[key])
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0
    assert packed_sequences(documents(spark, []), tokenizer_path(FILE), end_id=1).count() == 0


def test_packing_puts_related_documents_together(spark):
    """Four subjects with words of their own, in turns; most neighbours in a sequence share the subject."""
    subjects = ["harbour ship anchor sail mast crew tide port", "oven flour butter sugar dough yeast bake crust",
                "goal match referee league penalty striker", "violin cello chord tempo opera sonata"]
    rows = [(i, " ".join((subjects[i % 4] + " " + prose(i, 3)).split() * 6)) for i in range(120)]
    pieces = packed_sequences(documents(spark, rows), tokenizer_path(FILE), end_id=1, length=1024).orderBy("sequence_id", "offset").collect()
    pairs = [a["doc_id"] % 4 == b["doc_id"] % 4 for a, b in zip(pieces, pieces[1:]) if a["sequence_id"] == b["sequence_id"]]
    assert sum(pairs) > 0.8 * len(pairs)


def test_packing_finds_a_related_document_anywhere_in_the_corpus(spark):
    """Pairs share rare words, and hundreds of documents lie between their ids; a sequence has room for one pair."""
    pairs = 400
    tokens = sorted(t[1:] for t in Tokenizer.from_file(tokenizer_path(FILE)).get_vocab() if len(t) > 7 and t[0] == "Ġ" and t[1:].isascii() and t[1:].isalpha())
    rare = [" ".join(tokens[3 * i:3 * i + 3] * 30) for i in range(pairs)]
    rows = [(i + pairs * half, f"the text {rare[i]} of the text") for half in (0, 1) for i in range(pairs)]
    pieces = packed_sequences(documents(spark, rows), tokenizer_path(FILE), end_id=1, length=200).orderBy("sequence_id", "offset").collect()
    order = list(dict.fromkeys(p["doc_id"] for p in pieces))
    follow = {frozenset(pair) for pair in zip(order, order[1:])}
    assert sum(frozenset((i, i + pairs)) in follow for i in range(pairs)) > 0.9 * pairs


def test_short_documents_take_time_in_proportion():
    """Texts without a useful term, and texts of one rare term each: ten times as many take about ten times as long."""
    def seconds(docs: int) -> float:
        spread = np.r_[docs, np.ones(docs)]
        ids = [np.array([0] if i % 2 else [i + 1, 0]) for i in range(docs)]
        sequences = Sequences(2048, 0)
        start = time.perf_counter()
        fill(sequences, list(range(docs)), ids, Weights(docs, 2 * docs, spread))
        sequences.finish()
        assert sorted({row[0] for row in sequences.rows}) == list(range(docs))
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(100_000) < 40 * seconds(10_000)


def test_neighbours_come_in_the_order_of_their_scores():
    """Against BM25 summed term by term."""
    pick = np.random.default_rng(3)
    docs = [pick.choice(60, pick.integers(1, 30), p=np.arange(60, 0, -1) / 1830) for _ in range(300)]
    spread = np.bincount(np.concatenate([np.unique(d) for d in docs]), minlength=60)
    weights = Weights(len(docs), sum(map(len, docs)), spread)
    index, unused = Index(docs, weights), pick.random(len(docs)) < 0.7

    def score(seed, doc):
        size = 1.2 * (0.25 + 0.75 * len(docs[doc]) / weights.mean_size)
        return sum(float(weights.rarity[t]) * 2.2 * n / (n + size) for t in set(docs[seed].tolist()) if (n := int((docs[doc] == t).sum())))

    for seed in range(20):
        found = list(index.related(seed, unused))
        scores = [score(seed, doc) for doc in found]
        assert set(found) == {d for d in np.flatnonzero(unused).tolist() if score(seed, d) > 0}
        assert all(a > b - 1e-5 for a, b in zip(scores, scores[1:]))
