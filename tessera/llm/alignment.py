"""Which tokens of two tokenizers belong together in the same text.

Both tokenizers cut a text into pieces that cover its bytes. The piece of the other side that
covers the start of a token is found with an as-of join, once in each direction; together the two
give every overlap. Where overlapping tokens end at the same byte, a group ends: the shortest run
of tokens on both sides that spell the same bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm.bpe import WITH_SPACE, byte_characters
from tessera.llm.texts import sliced

#: Pairs of ids up to which their counts are broadcast (some 100 MB); more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000

SLICE_BYTES = 1 << 20  # texts aligned at a time; each byte can be a token of its own
#: White space too long for the fast encoder, whose stack grows with it.
LONG_SPACE = re.compile(r"\s{10000}").search

SCHEMA = "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"


class Tokenizers:
    """A byte-level tokenizer (side A, the text of its file) and a sentence-piece model with byte
    fallback (side B, its file's bytes). Strings of special tokens are plain text for both."""

    def __init__(self, definition: str, model: bytes):
        library = self.library = Tokenizer.from_str(definition)
        library.encode_special_tokens = True
        special = {t.content for t in library.get_added_tokens_decoder().values()}
        byte_of = {shown: b for b, shown in byte_characters().items()}
        ranks = {
            bytes(byte_of.get(c, ord(c)) for c in piece): i for piece, i in library.get_vocab().items() if piece not in special
        }
        self.a = tiktoken.Encoding("a", pat_str=WITH_SPACE, mergeable_ranks=ranks, special_tokens={})
        self.a_size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_size[list(ranks.values())] = list(map(len, ranks))
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = range(self.b.get_piece_size())
        self.b_bytes = [
            bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in ((i, self.b.id_to_piece(i)) for i in pieces)
        ]
        self.b_size = np.array(list(map(len, self.b_bytes)))
        # Each id as text with the sign that may follow it.
        self.shown = [f"{i}{sign}" for i in range(max(len(self.a_size), len(self.b_size))) for sign in ",|;"]

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of both sides for each text with a space before it; none for a text that is null or
        empty, or that side B doesn't spell byte for byte."""
        a, b = [], self.b.encode([t or "" for t in texts], num_threads=1)
        for i, text in enumerate(texts):
            spaced = f" {text}"
            same = bool(text) and b"".join(map(self.b_bytes.__getitem__, b[i])) == spaced.encode()
            a.append(self._encode_a(spaced) if same else [])
            b[i] = b[i] if same else []
        return a, b

    def _encode_a(self, text: str) -> list[int]:
        if LONG_SPACE(text):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.a.encode_ordinary(text)


@cache
def _tokenizers(definition: str, model: bytes) -> Tokenizers:
    return Tokenizers(definition, model)


def _tokens(ids: list[list[int]], sizes: np.ndarray) -> pd.DataFrame:
    """One row for each token, in order: its text's number, its first byte (counted over all texts), its
    place, id and end."""
    n = np.array(list(map(len, ids)))
    flat = np.fromiter(chain.from_iterable(ids), np.int64, n.sum())
    end = np.cumsum(sizes[flat])
    return pd.DataFrame(
        {"text": np.repeat(np.arange(len(ids)), n), "start": end - sizes[flat], "place": np.arange(len(flat)), "id": flat, "end": end}
    )


def _partners(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """For each token of ``a``, the place of the overlapping token of ``b`` with the same end, or -1."""
    covering = lambda of, by: pd.merge_asof(of[["text", "start"]], by[["text", "start", "place"]], on="start", by="text")["place"].to_numpy()
    over_a, over_b = covering(a, b), covering(b, a)
    a_end, b_end = a["end"].to_numpy(), b["end"].to_numpy()
    partner = np.full(len(a), -1)
    together = b_end[over_a] == a_end
    partner[together] = over_a[together]
    together = a_end[over_b] == b_end
    partner[over_b[together]] = np.flatnonzero(together)
    return partner


def align_ids(a_ids: list[list[int]], b_ids: list[list[int]], using: Tokenizers) -> tuple:
    """Per text: the number of groups, the groups as text, and the pairs of ids that end together
    with how often they do, as two list arrays."""
    a, b = _tokens(a_ids, using.a_size), _tokens(b_ids, using.b_size)
    partner = _partners(a, b) if len(a) else np.zeros(0, np.int64)
    linked = partner >= 0
    closes = np.zeros(len(b), bool)
    closes[partner[linked]] = True

    # In the text, the tokens of A in a group come before those of B.
    a_group, b_group = np.cumsum(linked) - linked, np.cumsum(closes) - closes
    a_of, b_of = np.bincount(a_group), np.bincount(b_group)
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + (np.cumsum(b_of) - b_of)[a_group]] = 3 * a["id"] + linked
    order[np.arange(len(b)) + np.cumsum(a_of)[b_group]] = 3 * b["id"] + 2 * closes
    shown = list(map(using.shown.__getitem__, order.tolist()))
    bounds = np.cumsum([0, *(len(x) + len(y) for x, y in zip(a_ids, b_ids, strict=True))]).tolist()
    groups = ["".join(shown[i:j])[:-1] for i, j in zip(bounds, bounds[1:])]

    text = a["text"].to_numpy()[linked]
    many = len(using.a_size) * len(using.b_size)
    pair = a["id"].to_numpy()[linked] * len(using.b_size) + b["id"].to_numpy()[partner[linked]]
    found, times = np.unique(text * many + pair, return_counts=True)
    first = pa.array(np.searchsorted(found, np.arange(len(a_ids) + 1) * many).astype(np.int32))
    pair = (found % many // len(using.b_size) << 32) | found % many % len(using.b_size)
    lists = [pa.ListArray.from_arrays(first, pa.array(v)) for v in (pair, times.astype(np.int32))]
    return np.bincount(text, minlength=len(a_ids)), groups, *lists


def align(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``; other columns are ignored), repeated rows
    included: a ``row`` number of its own; ``n_a``, ``n_b`` and ``n_groups``; ``groups``, such as
    ``a1,a2|b1;a3|b2,b3`` with the ids in order; and ``pairs`` with ``times``: which ids (A's in the
    upper 32 bits, B's in the lower) end together, and how often.

    Tokens are those of the text with a space before it. A null or empty text, or one that the piece
    model doesn't spell byte for byte, has none. The files are read here and sent to the tasks.
    """
    with open(byte_level_path, encoding="utf-8") as definition, open(piece_path, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((definition.read(), model.read()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        using, row = _tokenizers(*files.value), TaskContext.get().partitionId() << 40

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal row
            a, b = using.encode(batch.column("text").to_pylist())
            n_groups, groups, pairs, times = align_ids(a, b, using)
            rows = np.arange(row, row + len(a))
            row += len(a)
            numbers = [rows, batch.column("doc_id").cast(pa.int64()), *(np.array(list(map(len, x)), np.int64) for x in (a, b)), n_groups]
            return pa.RecordBatch.from_arrays(
                [*map(pa.array, numbers), pa.array(groups, pa.string()), pairs, times], [f.split()[0] for f in SCHEMA.split(", ")]
            )

        yield from sliced(work, most=SLICE_BYTES)(batches)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def link_counts(aligned: DataFrame) -> DataFrame:
    """Per ``row`` of a stored result of :func:`align` that has links: ``count_sum``, the sum over its
    links of how many links in all texts have the same two ids; and ``n_best``, its links whose ids
    are linked as often as those of any link with the same id of side B."""
    zipped = F.explode(F.arrays_zip("pairs", "times")).alias("l")
    links = aligned.select("row", zipped).select("row", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times"))
    counts = links.groupBy("pair").agg(F.sum("times").alias("n")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)).checkpoint()
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    known = counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    if counts.count() <= BROADCAST_PAIRS:
        known = F.broadcast(known)
    best = F.when(F.col("best"), F.col("times")).otherwise(0)
    return links.join(known, "pair").groupBy("row").agg(
        F.sum(best).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum")
    )
