"""Packing tokenised documents into training sequences of a fixed length, in order.

The documents of a partition form one stream of token ids. Dynamic programming chooses
where to cut it: a cut between documents is free, one between sentences costs little, and
every token of padding costs one. A sentence is only cut where it fits into no sequence. Since a sequence's
padding depends only on where it begins and ends, the best beginning for each end is the
least of a sliding window, kept in a monotone queue.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dumpling.llm.textblocks import slices
from dumpling.session import ship_package

END = 0  # the id that closes every document
SENTENCE_CUT = 2
STEP = 16  # inside a sentence, cuts are tried every so many tokens
LONG_GAP = 10_000  # characters of white space; the splitting pattern gives up on far longer ones
RUN_TOKENS = 1 << 20
# Words with the space in front of them, numbers, signs and white space.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

_LONG_GAPS = re.compile(rf"\s{{{LONG_GAP},}}")


class ByteTokenizer:
    """A byte-level BPE tokenizer from a file of ranks (base64 of a token's bytes, its id).

    The id after the last rank is that of ``<|endoftext|>``, also where a text spells it out.
    """

    def __init__(self, ranks: bytes):
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=vocabulary, special_tokens={"<|endoftext|>": max(vocabulary.values()) + 1})
        self.ends_sentence = np.zeros(max(vocabulary.values()) + 2, bool)
        self.ends_sentence[[i for token, i in vocabulary.items() if b"\n" in token or token.rstrip(b"\"')").endswith((b".", b"!", b"?"))]] = True

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, then ``END``."""
        ids, at = [], 0
        for gap in _LONG_GAPS.finditer(text) if len(text) > LONG_GAP else ():
            # The pattern takes a gap as one piece, but for the last character, which belongs to a word behind it.
            end = gap.end() - (gap.end() < len(text))
            ids += self.encoding.encode(text[at : gap.start()], allowed_special="all")
            ids += self.encoding._encode_single_piece(text[gap.start() : end])
            at = end
        return np.array([*ids, *self.encoding.encode(text[at:], allowed_special="all"), END], "<u4")


@lru_cache(1)
def _tokenizer(ranks: bytes) -> ByteTokenizer:
    return ByteTokenizer(ranks)


def choose_cuts(places: list[int], costs: list[int], length: int) -> list[int]:
    """Where to end each sequence so that padding and the costs of cuts are least.

    ``places`` are the possible ends in ascending order, no two further apart than
    ``length``, and the last of them ends the last sequence.
    """
    # best[i]: least cost of all up to places[i], plus that place; what comes before a later end adds nothing to it.
    best, origin = [0], [-1]
    ends = [0, *places]
    queue, head = [0], 0
    for i, (place, cost) in enumerate(zip(places, costs, strict=True), 1):
        low = place - length
        while ends[queue[head]] < low:
            head += 1
        source = queue[head]
        value = best[source] + length + cost
        best.append(value)
        origin.append(source)
        while len(queue) > head and best[queue[-1]] >= value:
            queue.pop()
        queue.append(i)
    cuts, at = [], len(places)
    while at > 0:
        cuts.append(ends[at])
        at = origin[at]
    return cuts[::-1]


def _possible_cuts(ids: np.ndarray, document_ends: np.ndarray, tokenizer: ByteTokenizer, length: int) -> tuple[list[int], list[int]]:
    costs = np.full(len(ids) + 1, -1, np.int64)
    costs[STEP::STEP] = 2 * length  # more than any padding that ends a sequence earlier
    costs[1:][tokenizer.ends_sentence[ids]] = SENTENCE_CUT
    costs[document_ends] = 0
    costs[len(ids)] = 0
    costs[0] = -1
    places = np.flatnonzero(costs >= 0)
    return places.tolist(), costs[places].tolist()


def pack_documents(docs: DataFrame, ranks_file: str, length: int = 1024) -> DataFrame:
    """Lay the token ids of all documents into sequences of at most ``length`` tokens.

    Takes ``doc_id`` and ``text`` and returns the pieces that documents are cut into: doc_id,
    start (the document's ids before the piece), length, doc_tokens (ids of the whole document,
    with the closing one), sequence_id, offset (where the piece lies in its sequence) and ids
    (little-endian unsigned 32-bit). Every partition is packed in its own order. What remains
    at its end fills sequences whose lengths are powers of two, which need no padding. A null or
    empty text has the closing id alone; repeated rows are packed each time they occur. A text of
    any length is tokenised as a whole, and then laid out about a million tokens at a time.
    """
    ship_package(docs.sparkSession)
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple[int | None, int, int, np.ndarray]] = []  # doc_id, ids before, ids of the document, ids
        tokens = 0
        for batch in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = tokenizer.encode(text or "")
                for at in range(0, len(ids), RUN_TOKENS):
                    waiting.append((doc_id, at, len(ids), ids[at : at + RUN_TOKENS]))
                    tokens += len(waiting[-1][3])
                    if tokens >= RUN_TOKENS:
                        pieces, waiting, sequence = _lay_out(waiting, tokenizer, length, sequence, last=False)
                        tokens = sum(len(w[3]) for w in waiting)
                        yield pieces
        if waiting:
            yield _lay_out(waiting, tokenizer, length, sequence, last=True)[0]

    schema = T.StructType([T.StructField(name, T.BinaryType() if name == "ids" else T.LongType()) for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")])
    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def _lay_out(waiting: list, tokenizer: ByteTokenizer, length: int, sequence: int, last: bool) -> tuple[pa.RecordBatch, list, int]:
    """Cut what waits into sequences; unless it is the last, the final sequence goes on waiting."""
    ids = np.concatenate([w[3] for w in waiting])
    ends = np.cumsum([len(w[3]) for w in waiting])
    whole = np.array([w[1] + len(w[3]) == w[2] for w in waiting])
    cuts = choose_cuts(*_possible_cuts(ids, ends[whole], tokenizer, length), length)
    final = cuts.pop()
    cut = cuts[-1] if cuts else 0
    if last:
        for power in (1 << i for i in range(length.bit_length() - 1, -1, -1)):
            while final - cut >= power:
                cuts.append(cut := cut + power)
    edges = np.unique(np.concatenate([[0], cuts, ends[ends < cut]])).astype(np.int64)
    starts, stops = edges[:-1], edges[1:]
    document = np.searchsorted(ends, starts, "right")
    before = np.array([w[1] for w in waiting]) - (ends - [len(w[3]) for w in waiting])
    place = np.searchsorted(cuts, starts, "right")
    pieces = pa.record_batch({
        "doc_id": pa.array([w[0] for w in waiting], pa.int64()).take(pa.array(document)),
        "start": starts + before[document],
        "length": stops - starts,
        "doc_tokens": np.array([w[2] for w in waiting], np.int64)[document],
        "sequence_id": sequence + place,
        "offset": starts - np.concatenate([[0], cuts]).astype(np.int64)[place],
        "ids": pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((edges * 4).astype(np.int32).tobytes()), pa.py_buffer(ids[:cut].tobytes())]),
    })
    rest = [(w[0], w[1] + max(0, cut - (end - len(w[3]))), w[2], w[3][max(0, cut - (end - len(w[3]))) :]) for w, end in zip(waiting, ends.tolist(), strict=True) if end > cut]
    return pieces, rest, sequence + len(cuts)


def default_ranks() -> str:
    """The rank file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
