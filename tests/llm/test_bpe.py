import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tonkm.llm.bpe import Codec, decode, encode, read_tokenizer

ODD = [None, "", " \n", "Hello, WORLD's don't  x'll", "aaaa aaaaaaa ababab", "<|endoftext|>a<|startoftext|> <|endoftext|",
       "é ́x y z \x1c\x1f\x85", "Σίσυφος ΣΑΣ İstanbul ǅ ß", "数字123 ½ Ⅷ ٣", "\U0001F600\U0001F468‍\U0001F469 \x00 �",
       "loves" * 5000, "' 's 'S ''s -- ... !!!", "x" * 30_000]


@pytest.fixture(scope="module")
def file_text():
    return read_tokenizer()


def test_ids_and_decoded_text_equal_the_library(file_text):
    library, own = Tokenizer.from_str(file_text), Codec(file_text)
    rng = random.Random(4)
    letters = "aebcdth  '.,!<|>\n\t́éÉß" + "".join(chr(rng.randrange(0x20, 0xD7FF)) for _ in range(200))
    made_up = ["".join(rng.choice(letters) for _ in range(rng.randrange(200))) for _ in range(800)]
    for texts in (ODD, made_up):
        for text, ids in zip(texts, own.encode(texts)):
            want = library.encode(text or "", add_special_tokens=False).ids
            assert ids.tolist() == want
            assert own.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_frames_keep_other_columns_and_every_row(spark, file_text):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(3, ODD[3], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    library = Tokenizer.from_str(file_text)
    got = decode(encode(docs, file_text), file_text).collect()
    assert len(got) == len(rows)
    for r in got:
        want = library.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.decoded == library.decode(want, skip_special_tokens=False)
    assert encode(docs.limit(0), file_text).count() == 0
