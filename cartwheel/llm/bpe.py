"""Byte-level BPE encoding and decoding of whole documents with a published rank file.

Distinct pieces of text (words, numbers, runs of signs or spaces) are encoded together: pieces of
like length form the rows of a padded matrix, and each round merges every row's leftmost pair of
lowest rank. Repeated words are looked up.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import extended, read_table
from cartwheel.llm.merges import PairMerger

#: How the vocabulary's text is cut into pieces before any merge.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Encoded words that a worker remembers before it starts afresh; bounds its memory only.
REMEMBERED = 600_000
#: Documents that are encoded together.
TOGETHER = 1000


def pieces_of_word(word: str) -> list[str]:
    """The pieces of a word with the space in front of it."""
    letters = word.rstrip(punctuation)
    if letters.isalpha():
        return [" " + letters, word[len(letters) :]] if len(letters) < len(word) else [" " + word]
    return PIECES.findall(" " + word)


class BytePairs:
    """A vocabulary of byte strings by rank, with the encodings of words met so far.

    A single space between two visible characters always starts the piece behind it, so a text that has
    no other spaces splits there into words that are encoded alone.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        single = np.array([ranks[bytes([i])] for i in range(256)])
        self.merger = PairMerger(
            {
                (ranks[t[:i]], ranks[t[i:]]): rank
                for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
            },
            single, single,
        )
        self.known: dict[str, bytes] = {}

    def encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Packed ids of distinct pieces; a piece that is a token itself needs no merges."""
        raw = [p.encode() for p in pieces]
        found = {p: self.ranks[r].to_bytes(4, "little") for p, r in zip(pieces, raw) if r in self.ranks}
        rest = [(p, r) for p, r in zip(pieces, raw) if r not in self.ranks]
        found.update(zip((p for p, _ in rest), self.merger.merge(r for _, r in rest)))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [text.split(" ") for text in texts]
        new = set().union(*(words[1:] for words in split)) - self.known.keys()
        uneven = {w for w in new if not w or w[0].isspace() or w[-1].isspace()}
        cut = {w: pieces_of_word(w) for w in new - uneven}
        plain = [words[0] != "" and not words[0][-1].isspace() and uneven.isdisjoint(words[1:]) for words in split]
        whole = [PIECES.findall(words[0] if alone else text) for alone, words, text in zip(plain, split, texts)]
        ids = self.encode_pieces(list({p for pieces in (*cut.values(), *whole) for p in pieces}))
        self.known.update((w, b"".join([ids[p] for p in pieces])) for w, pieces in cut.items())
        start = [b"".join([ids[p] for p in pieces]) for pieces in whole]
        return [b"".join([s, *map(self.known.__getitem__, words[1:])]) if alone else s for s, alone, words in zip(start, plain, split)]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def byte_pairs(rank_file: bytes) -> BytePairs:
    """The vocabulary of a rank file's content: per line a token in base 64 and its rank."""
    return BytePairs({base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())})


def encode(documents: DataFrame, rank_file: bytes, *, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add column ``ids``: every text's token ids, packed as little-endian unsigned 32-bit integers.

    Special tokens are ordinary text. Null text counts as empty, which has no ids. A column of that name is replaced.
    """
    kept = documents.drop(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(rank_file)
        for batch in batches:
            for i in range(0, len(batch), TOGETHER):
                part = batch.slice(i, TOGETHER)
                found = pairs.encode([t or "" for t in part.column(text).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())], [*part.schema.names, ids])

    return kept.mapInArrow(run, extended(kept, f"`{ids}` binary"))


def decode(encoded: DataFrame, rank_file: bytes, *, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add column ``decoded``: the bytes that each row's packed ids stand for; null ids give no bytes."""
    kept = encoded.drop(decoded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(rank_file)
        for batch in batches:
            for i in range(0, len(batch), TOGETHER):
                part = batch.slice(i, TOGETHER)
                found = [pairs.decode(x or b"") for x in part.column(ids).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())], [*part.schema.names, decoded])

    return kept.mapInArrow(run, extended(kept, f"`{decoded}` binary"))


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token count and digests of its ids and of the text decoded from them.

    ``tokenizers``: the folder of the vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    rank_file = Path(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return decode(encode(documents, rank_file).drop("text"), rank_file).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
