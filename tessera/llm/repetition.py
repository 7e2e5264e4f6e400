"""Quality rules on repetition: which share of a text's characters lies in repeated runs of words
or in repeated lines.

Repetition inside one text needs no other text, so every rule is computed where the document is
read, with no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.texts import SPACE, byte_buffer, count_bytes, find_words, repeated_runs, sliced, word_hashes

BASE_RUN = 5
MIN_WORDS = 10
MAX_REPEATED_WORDS = 20  # percent of the words
#: Largest share of a text's word characters that repeated runs of so many words may hold. One line
#: that a short but good text repeats stays below.
MAX_RUN_SHARE = {3: 0.25, 5: 0.20, 10: 0.18}
MAX_LINE_SHARE = 0.20

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80  # second and later bytes of a character

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, run_share double, line_share double"
)


def repeated_lines(data: bytes) -> tuple[int, int]:
    """How many lines that hold a word equal an earlier line, and their length in bytes."""
    seen: set[bytes] = set()
    count = size = 0
    for line in data.split(b"\n"):
        if line.strip(b" \t\n\r\x0b\x0c"):
            if line in seen:
                count, size = count + 1, size + len(line)
            else:
                seen.add(line)
    return count, size


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, bounds = byte_buffer(batch.column("text"))
    words = find_words(data, bounds, ~SPACE)
    hashes = word_hashes(words)
    n = words.counts
    inner = np.concatenate([[0], np.cumsum(_CONTINUES[data])])
    chars = (words.ends - words.starts) - (inner[words.ends] - inner[words.starts])
    total = words.per_text(chars)
    failed_share = np.zeros(len(n), bool)
    run_share = np.zeros(len(n))
    repeated = np.zeros(len(n), np.int64)
    for length, most in MAX_RUN_SHARE.items():
        hit = repeated_runs(words, hashes, length)
        share = words.per_text(chars * hit) / np.maximum(total, 1)
        failed_share |= share > most
        run_share = np.maximum(run_share, share)
        if length == BASE_RUN:
            repeated = words.per_text(hit)
    flat = data.tobytes()
    lines = np.array([repeated_lines(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]).reshape(-1, 2)
    line_share = lines[:, 1] / np.maximum(np.diff(bounds), 1)
    base_failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_WORDS * n)
    kept = ~base_failed & ~failed_share & (line_share <= MAX_LINE_SHARE)
    columns = {
        "doc_id": batch.column("doc_id").cast(pa.int64()), "n_words": n, "word_chars": total,
        "n_symbols": count_bytes(data, bounds, SYMBOLS), "n_dup_lines": lines[:, 0], "n_repeat_words": repeated,
        "base_failed": base_failed, "kept": kept, "run_share": run_share, "line_share": line_share,
    }
    return pa.RecordBatch.from_arrays([pa.array(v) for v in columns.values()], list(columns))


def repetition(docs: DataFrame) -> DataFrame:
    """Repetition measures and a verdict for every row of ``docs`` (``doc_id``, ``text``; other
    columns are ignored). Words are runs of characters other than ASCII white space.

    A row gives one row, repeated rows included. A null or empty text has no words and fails for
    being too short; a null ``doc_id`` stays null.
    """
    return docs.select("doc_id", "text").mapInArrow(sliced(_measure), SCHEMA)
