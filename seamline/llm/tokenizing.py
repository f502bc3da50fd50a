"""Token ids of whole texts by a byte-level BPE tokenizer file, encoding each distinct word once.

Such a tokenizer splits a text by a pattern before it merges bytes, and never joins characters across the start of
white space. So a text can be cut before every white space that follows another character, and the ids of the pieces,
kept from text to text, add up to the ids of the whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import batched

import numpy as np
from tokenizers import Tokenizer

#: White space as the split pattern of the tokenizer sees it, then anything else.
PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: Marks a piece that stands for itself; other pieces stand for a space and themselves.
LITERAL = "\0"
PUNCTUATION = ".,;:!?"
#: Pieces kept by a Python worker; beyond it, the worker starts anew.
KEPT_PIECES = 1_500_000
#: New pieces encoded together as one text.
CHAINED_PIECES = 100
CHARS_AT_ONCE = 1_000_000


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has one task for each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        size = self.tokenizer.get_vocab_size()
        self.dtype = "<u2" if size <= 1 << 16 else "<u4"
        # The tokenizer's alphabet has one character for each byte.
        self.token_bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)])
        self.ids: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        # Where all white space stands singly between words, splitting at spaces and line ends is the same and much faster.
        if text and len(" ".join(text.split())) == len(text) and LITERAL not in text:
            return (LITERAL + text).replace("\n", " \n").split(" ")
        return [LITERAL + piece for piece in PIECES.findall(text)]

    def learn(self, pieces: set[str]) -> None:
        """Add the ids of ``pieces``. A word's closing punctuation is encoded apart from it, as the pattern splits it."""
        stems = {p: stem for p in pieces if (stem := p.rstrip(PUNCTUATION)) != p and stem[-1:].isalpha()}
        tails = {p: LITERAL + p[len(stem):] for p, stem in stems.items()}
        new = pieces.difference(stems).union(stems.values(), tails.values()).difference(self.ids)
        texts = {p: p[1:] if p[:1] == LITERAL else p if p[:1] == "\n" else " " + p for p in new}
        # What starts with white space and ends without can follow any other such piece.
        chained = {p: t for p, t in texts.items() if t[0] in " \n" and not t[-1].isspace()}
        for some in batched(chained.items(), CHAINED_PIECES):
            self.add_chained(*zip(*some, strict=True))
        single = [p for p in new if p not in chained]
        for piece, encoding in zip(single, self.tokenizer.encode_batch_fast([texts[p] for p in single], add_special_tokens=False), strict=True):
            self.ids[piece] = np.array(encoding.ids, self.dtype).tobytes()
        for piece, stem in stems.items():
            self.ids[piece] = self.ids[stem] + self.ids[tails[piece]]

    def add_chained(self, pieces: tuple[str, ...], texts: tuple[str, ...]) -> None:
        """Encode ``texts`` as one, then tell by the bytes of each token where each text's ids end."""
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(texts)], add_special_tokens=False)[0].ids, self.dtype)
        sizes = np.fromiter((len(t.encode()) for t in texts), np.int64, len(texts))
        ends = (np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(sizes)) + 1) * ids.itemsize
        data, start = ids.tobytes(), 0
        for piece, end in zip(pieces, ends.tolist(), strict=True):
            self.ids[piece] = data[start:end]
            start = end

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian integers of ``dtype``."""
        at = 0
        while at < len(texts):
            some, chars = [], 0
            while at < len(texts) and (not some or chars + len(texts[at]) <= CHARS_AT_ONCE):
                some.append(self.pieces(texts[at]))
                chars += len(texts[at])
                at += 1
            if len(self.ids) > KEPT_PIECES:
                self.ids.clear()
            self.learn(set().union(*some).difference(self.ids))
            for pieces in some:
                yield b"".join(map(self.ids.__getitem__, pieces))


@cache
def encoder(path: str) -> PieceEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return PieceEncoder(path)
