import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tonkm.llm.bpe import read_tokenizer


def test_stages_keep_the_columns_and_use_up_their_input(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] and counts[4] > 0


def test_the_whole_run_gives_the_library_tokens_of_odd_documents(spark, odd):
    out = corpus_pipeline.run(spark, odd)
    library = Tokenizer.from_str(read_tokenizer())
    for r in out.limit(50).collect():
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.n_tokens and ids.max(initial=0) < library.get_vocab_size()
