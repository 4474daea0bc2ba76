"""Count the pieces a greedy longest-match tokenizer would cut a text into, without cutting it.

The vocabulary is a trie whose nodes know two things: where matching goes on
when no edge fits the next character (a failure link), and how many pieces are
complete by then.  Counting reads each character once, however long the pieces
are (Song et al., 2021).
"""

from __future__ import annotations

import functools
import json
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import small_batches, tokenizer_file
from tidemark.sources.tables import read_table

MAX_WORDS = 200_000  # counts remembered per process, about 20 MB


class LongestMatchCounter(dict):
    """Maps a word to its number of longest-match pieces.

    Every single character counts as a piece, also one that the vocabulary lacks.
    ``spelling`` rewrites characters as the vocabulary spells them.
    """

    def __init__(self, pieces: Iterable[str], spelling: dict[int, str] | None = None):
        super().__init__()
        self.spelling = spelling or {}
        pieces = set(pieces) - {""}
        self.edges: list[dict[str, int]] = [{}]
        complete = set()
        for piece in pieces | {character for piece in pieces for character in piece}:
            node = 0
            for character in piece:
                follower = self.edges[node].setdefault(character, len(self.edges))
                if follower == len(self.edges):
                    self.edges.append({})
                node = follower
            complete.add(node)
        # rest: the node of what is left once the complete pieces are taken off; taken: how many those are
        self.rest, self.taken = [0] * len(self.edges), [0] * len(self.edges)
        waiting = deque([0])
        while waiting:
            node = waiting.popleft()
            for character, follower in self.edges[node].items():
                waiting.append(follower)
                if follower in complete:
                    self.taken[follower] = 1
                    continue
                rest, taken = self.rest[node], self.taken[node]
                while character not in self.edges[rest]:
                    rest, taken = self.rest[rest], taken + self.taken[rest]
                self.rest[follower], self.taken[follower] = self.edges[rest][character], taken

    def count(self, word: str) -> int:
        node = pieces = 0
        edges, rest, taken = self.edges, self.rest, self.taken
        for character in word:
            while node and character not in edges[node]:
                pieces, node = pieces + taken[node], rest[node]
            if character in edges[node]:
                node = edges[node][character]
            else:
                pieces += 1  # at the root: no piece has this character
        while node:
            pieces, node = pieces + taken[node], rest[node]
        return pieces

    def __missing__(self, word: str) -> int:
        # one character per byte, so that the spelling covers every text
        pieces = self.count((" " + word).encode().decode("latin-1").translate(self.spelling) if self.spelling else word)
        if len(self) < MAX_WORDS and len(word) < 40:
            self[word] = pieces
        return pieces


@functools.lru_cache(maxsize=1)
def byte_level_counter(definition: str) -> LongestMatchCounter:
    """The process's counter for a byte-level vocabulary (the JSON text of its tokenizer file)."""
    # printable Latin-1 bytes are spelled as themselves, the others as the characters from 256 on
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    spelled = {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}
    return LongestMatchCounter(json.loads(definition)["model"]["vocab"], spelled)


def token_counts(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens``: greedy longest-match pieces of every whole text.

    Words are runs without white space; each is matched with the space before it, byte by byte, so
    every text can be counted.  Null, empty and blank texts have 0 of both.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = byte_level_counter(definition)
        for batch in small_batches(batches):
            words = [(text.as_py() or "").split() for text in batch.column(1)]
            totals = [sum(map(counter.__getitem__, w)) for w in words]
            lengths = pa.array(map(len, words), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), lengths, pa.array(totals, pa.int64())], names=["doc_id", "n_words", "n_tokens"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(counted, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and longest-match pieces of every document, by the 50k byte-level vocabulary."""
    return token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
