"""Byte-pair encoding and decoding with a published word-level vocabulary.

Normalising a word and cutting it into pieces is left to the tokenizer file's
own rules; merging, the heavy part, is done here.
A word's parts lie in one array with the merge rank of each adjacent pair
beside them.  The smallest rank is found by a scan, its boundary is deleted
and the two neighbouring ranks are looked up anew, until no pair can merge.
Words are short, so the scan beats keeping a queue; the few very long ones
use a queue that gives the same merges.
"""

from __future__ import annotations

import heapq
import json

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from jobfeed.llm.texts import RecentlyUsed, map_texts

# Above this many parts a word is merged through a queue instead of repeated scans.
LONG_WORD = 200
NO_MERGE = 1 << 60


class WordBpe:
    """Encoder and decoder for a tokenizer file whose BPE marks the ends of words."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, end = spec["model"], spec["model"]["end_of_word_suffix"]
        vocabulary = model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max(*vocabulary.values(), *special.values()))
        for token, i in [*vocabulary.items(), *special.items()]:
            self.tokens[i] = token
        self.special = {text: np.array([i], "<u4").tobytes() for text, i in special.items()}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocabulary[a], vocabulary[b]] = (rank, vocabulary[a + b])
        self.vocabulary, self.end = vocabulary, end
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.normalise = tokenizer.normalizer.normalize_str
        self.pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        # Neither step looks beyond white space, so results are kept per space-separated word,
        # and merges per piece, as "word", "Word" and "word," share one.
        self.words = regex.compile(r"\S+")
        self.ids = RecentlyUsed(self.encode_word)
        self.piece_ids = RecentlyUsed(self.encode_piece)

    def merge(self, parts: list[int]) -> list[int]:
        if len(parts) > LONG_WORD:
            return self.merge_long(parts)
        merges, none = self.merges, (NO_MERGE, 0)
        ranks = [merges.get(pair, none)[0] for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != NO_MERGE:
            at = ranks.index(least)
            parts[at] = merges[parts[at], parts[at + 1]][1]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = merges.get((parts[at - 1], parts[at]), none)[0]
            if at < len(ranks):
                ranks[at] = merges.get((parts[at], parts[at + 1]), none)[0]
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(parts) and (found := self.merges.get((parts[at], parts[after[at]]))):
                heapq.heappush(queue, (found[0], at, parts[at], parts[after[at]]))

        for i in range(len(parts)):
            offer(i)
        while queue:
            _, at, left, right = heapq.heappop(queue)
            if parts[at] != left or after[at] >= len(parts) or parts[after[at]] != right:
                continue
            gone = after[at]
            parts[at], parts[gone] = self.merges[left, right][1], -1
            after[at] = after[gone]
            if after[gone] < len(parts):
                before[after[gone]] = at
            offer(before[at])
            offer(at)
        return [p for p in parts if p >= 0]

    def encode_word(self, word: str) -> bytes:
        return b"".join([self.piece_ids[piece] for piece, _ in self.pieces(self.normalise(word))])

    def encode_piece(self, piece: str) -> bytes:
        parts = [self.vocabulary[x] for x in (*piece[:-1], piece[-1] + self.end)]
        return np.array(self.merge(parts), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        out = []
        for part in self.special_split.split(text):
            if part in self.special:
                out.append(self.special[part])
            else:
                out += map(self.ids.__getitem__, self.words.findall(part))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str, text: str = "text",
                     passing: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, the token ``ids`` and the ``decoded`` text.

    ``ids`` is binary, little-endian unsigned 32-bit integers, the layout that
    training loaders map into memory.  A null text is encoded as an empty one:
    no tokens.  The tokenizer file is read on the driver and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())

    def prepare():
        bpe = WordBpe(spec.value)

        def derive(texts):
            ids = [bpe.encode((t or b"").decode()) for t in texts]
            return {"n_tokens": [len(i) // 4 for i in ids], "ids": ids, "decoded": [bpe.decode(i) for i in ids]}

        return derive

    return map_texts(docs, prepare, "n_tokens long, ids binary, decoded string", text, passing)
