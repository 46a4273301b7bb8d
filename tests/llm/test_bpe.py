"""Token ids and decoded texts equal those of the vocabulary's own library."""

import os
import random

from made import texts
from quaysight.llm import bpe
from tokenizers import Tokenizer


def test_ids_and_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, vocabulary = Tokenizer.from_file(path), bpe.load_vocabulary(path)
    r = random.Random(4)
    bits = ["a", "a", "the", " ", "  ", "\n", "\t", "\x1c", "\x85", "\u3000", "é", "ß", "1", "²", "\u0301", "中", "😀", "!", "'s", "<|endoftext|>", "\0", "\u200b", "٣", "\xa0"]
    rows = texts(6) + [(1000 + i, "".join(r.choice(bits) for _ in range(r.randrange(30)))) for i in range(2000)] + [(9999, "ab" * 20_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    found = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert len(found) == len(rows)
    for x in found:
        ids = own.encode(x.text or "", add_special_tokens=False).ids
        assert bytes(x.token_ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert x.decoded == (x.text or "")
