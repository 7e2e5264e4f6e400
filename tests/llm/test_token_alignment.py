"""Token alignment against a plain version that walks over both sides' ends."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import accumulate

import pytest
from corpus import ODD_TEXTS, by_id, documents
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import alignment, jobs
from tessera.llm.tokens import tokenizer_path

TEXTS = [*ODD_TEXTS, "<s> </s> <unk> <0x41>", "a▁b", "x" * 100_000, " " * 1_000_000 + "x", "\n\n  two\r\n\r\n   three   four　", "é é ﬁ"]


def groups_of(text, byte_level, pieces) -> tuple[list, list, list]:
    if not text:
        return [], [], []
    a = byte_level.encode(" " + text, add_special_tokens=False).ids
    size = {i: len(byte_level.id_to_token(i)) for i in set(a)}  # one character for each byte
    b = pieces.encode(text)
    spelled = [bytes([int(p[3:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
    if b"".join(spelled) != (" " + text).encode():
        return [], [], []
    a_ends, b_ends = list(accumulate(size[i] for i in a)), list(accumulate(map(len, spelled)))
    groups, i, j = [], 0, 0
    for cut in sorted(set(a_ends) & set(b_ends)):
        x, y = a_ends.index(cut, i) + 1, b_ends.index(cut, j) + 1
        groups.append((a[i:x], b[j:y]))
        i, j = x, y
    return a, b, groups


@pytest.mark.parametrize("broadcast", [alignment.BROADCAST_PAIRS, 0])
def test_alignment(spark, scratch, monkeypatch, broadcast):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast)
    byte_level = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    want = [groups_of(t, byte_level, pieces) for t in TEXTS]
    counts = Counter((a[-1], b[-1]) for _, _, groups in want for a, b in groups)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    documents(spark, TEXTS).write.parquet(f"{scratch}/documents.parquet")
    got = by_id(jobs.token_alignment(spark, scratch))
    for i, (a, b, groups) in enumerate(want):
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert tuple(got[i]) == (
            i, len(a), len(b), len(groups), len(groups), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ), repr(TEXTS[i])[:80]


def test_no_documents_and_extra_columns(spark, scratch):
    empty = documents(spark, ["x"]).where("false").selectExpr("*", "1 AS pairs", "'' AS row")
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    assert alignment.align(empty, *paths).count() == 0
    twice = documents(spark, ["one two"]).selectExpr("*", "1 AS pairs", "'' AS row")
    rows = alignment.align(twice.unionAll(twice), *paths).collect()
    assert len({r.row for r in rows}) == 2 and len({r.groups for r in rows}) == 1
