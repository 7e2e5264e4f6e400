"""Small made-up documents for the tests, odd ones among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    syllables = ["ta", "ri", "mo", "len", "so", "ver", "ka", "pi", "dun", "est", "é", "ño"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


#: Made up: numbers, addresses and keys below belong to nobody.
ODD_TEXTS = [
    None, "", " ", "\n\n \t", "x", "One", "a b", "!!! ???", "\x1c\x1d a\x85b", "日本語 の テスト", "İstanbul K mit licenSe ß",
    "tab\tand\x0bvertical\x0cfeed\r\nend", "word" * 3000, "a " * 4000, prose(1, 6000), prose(2, 300), prose(2, 300),
    prose(2, 299) + " changed", "same line here\n" * 30, "GNU General\nPublic LICENSE and cc-by / CC BY. MIT License",
    "this is mit licens e", "mail a.b@c.de_f@g.hi, x@y @z.w 1.2.3.4.5 256.1.1.1 001.002.003.004",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, +1 (555) 010-9999 and +12 34", "<|endoftext|> it's <|startoftext|>",
    "\U0001f600 " * 50, "1 2 3 4 5 6 7 8 9 0 " * 20, "a@" * 500, "." * 2000,
]


def documents(spark, texts=None, first: int = 0):
    texts = ODD_TEXTS if texts is None else texts
    rows = [(first + i, t, None if i % 3 else "en", None if i % 2 else "src", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df) -> dict:
    rows = df.collect()
    out = {r[0]: r for r in rows}
    assert len(out) == len(rows)
    return out


def lowered(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
