import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelstats.llm.bpe import read_vocabulary
from reelstats.llm.tokencounts import count_tokens

from .texts import ODD_TEXTS, frame


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def library_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary)
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_counts_equal_the_library(spark, data_dir, vocabulary):
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(frame(spark, texts), vocabulary).collect()}
    ids = library_ids(vocabulary, texts)
    assert got == {i: (len((t or "").encode()), len(n), len(n) > 1024) for i, (t, n) in enumerate(zip(texts, ids))}
