"""Token counts by greedy longest match, without building the tokens.

Each word of a text, with one space before it, is cut greedily into the longest pieces
of a vocabulary. The pieces form a trie; every node has a failure link to where matching
goes on once the node's text can't grow, and the number of pieces that leaving it cuts
off. A word's count then takes one pass over its bytes, whatever the pieces are.

The vocabulary must hold every single byte, as byte-level vocabularies do, so that any
text can be cut. NULL and blank texts have no words and no tokens.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose counts a task remembers; the memory starts afresh beyond it.
REMEMBERED_WORDS = 500_000


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a rank file: one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceCounter:
    """The matching automaton of a vocabulary."""

    def __init__(self, pieces: Iterable[bytes]):
        #: Child of node n at byte b, by n * 256 + b; node 0 is the root.
        self.step: dict[int, int] = {}
        whole = set()
        nodes = 1
        for piece in pieces:
            node = 0
            for byte in piece:
                key = node * 256 + byte
                if key not in self.step:
                    self.step[key] = nodes
                    nodes += 1
                node = self.step[key]
            whole.add(node)
        if any(self.step.get(byte) not in whole for byte in range(256)):
            raise ValueError("the vocabulary lacks a single byte")
        self.failure, self.cut = [0] * nodes, [0] * nodes
        children: dict[int, list[tuple[int, int]]] = {}
        for key, child in self.step.items():
            children.setdefault(key >> 8, []).append((key & 255, child))
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for byte, child in children.get(node, ()):
                queue.append(child)
                if child in whole:
                    self.cut[child] = 1
                    continue
                at, pieces_cut = self.failure[node], self.cut[node]
                while at * 256 + byte not in self.step:
                    pieces_cut += self.cut[at]
                    at = self.failure[at]
                self.failure[child], self.cut[child] = self.step[at * 256 + byte], pieces_cut

    def count(self, word: bytes) -> int:
        """The number of pieces that greedy longest matching cuts ``word`` into."""
        step, node, total = self.step, 0, 0
        for byte in word:
            while (after := step.get(node * 256 + byte)) is None:
                total += self.cut[node]
                node = self.failure[node]
            node = after
        while node:
            total += self.cut[node]
            node = self.failure[node]
        return total


def _text_counter(pieces) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = PieceCounter(pieces.value)
        known: dict[str, int] = {}
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                found = (text.as_py() or "").split()
                total = 0
                for word in found:
                    n = known.get(word)
                    if n is None:
                        n = known[word] = automaton.count(b" " + word.encode())
                    total += n
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                words.append(len(found))
                tokens.append(total)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["id", "n_words", "n_tokens"],
            )

    return count


def count_tokens(documents: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, n_words, n_tokens) per document; ``vocabulary`` is a rank file's path."""
    pieces = documents.sparkSession.sparkContext.broadcast(read_pieces(vocabulary))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = dict(texts.dtypes)["id"]
    counted = texts.mapInArrow(_text_counter(pieces), f"id {kind}, n_words long, n_tokens long")
    return counted.withColumnRenamed("id", id_column)
