"""The stages together: what each one takes out, and that everything else gets through."""

from __future__ import annotations

import os
import sys

from corpus import by_id, documents, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(__file__))))

import corpus_pipeline

from tessera.llm.tokens import tokenizer_path


def test_stages(spark, scratch):
    item = prose(900, 30)
    good = [prose(i, 120) for i in range(60)]
    bad = ["@@ ## !! " * 20 + str(i) for i in range(30)]
    # Made up: the address belongs to nobody.
    texts = [*good, *bad, good[3], good[4] + " end", good[0] + " " + item + " tail " + prose(77, 90), prose(78, 90) + " a.b@c.org"]
    docs = documents(spark, texts)
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = docs.where("doc_id < 90").select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    labels.write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch).checkpoint()
        assert kept.columns == docs.columns, name
    got = by_id(kept)
    assert set(got) == {*range(60), 92, 93}
    assert [got[i].text for i in range(60)] == good
    assert item not in got[92].text and got[92].text.startswith(good[0]) and got[92].n_chars == len(got[92].text)
    assert got[93].text == prose(78, 90) + " [EMAIL]"
    packed = corpus_pipeline.run(spark, scratch)
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    want = {i: len(library.encode(r.text, add_special_tokens=False).ids) + 1 for i, r in got.items()}
    assert {r.doc_id: r["sum(length)"] for r in packed.groupBy("doc_id").sum("length").collect()} == want
