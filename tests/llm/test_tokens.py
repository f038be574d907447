"""Token counts, encoding and decoding against the tokenizers library."""

import os

import pytest
from tokenizers import Tokenizer

from ionospark.llm import bpe, token_counts
from ionospark.llm.words import read_spec

# made up for the tests: special tokens' strings, odd white space, other scripts, long and empty texts
TEXTS = [
    None, "", "   ", "The cat's hat, it'll don't!!'s", "Grüße aus Köln 1234 ½ ²", "ΑΣ ΣΑΣ İstanbul",
    "a<|endoftext|>b <|startoftext|> c<|endoftext|>", "x\x1cy\x85z w v", "日本語 テキスト 🙂🙂 éa",
    "the the the", "the the the", "word " * 30_000, "a" * 5_000, "\x00 \x01", "< |endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x", 1), (None, "no id", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, part int")


def test_counts_equal_the_library(docs, path):
    library = Tokenizer.from_file(path)
    got = docs.select("text", token_counts.token_count("text", read_spec(path)).alias("n")).collect()
    assert len(got) == len(TEXTS) + 2
    for row in got:
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text


def test_ids_and_decoded_text_equal_the_library(docs, path):
    library = Tokenizer.from_file(path)
    got = bpe.encode_documents(docs, read_spec(path)).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r.doc_id) for r in docs.collect())
    texts = dict(enumerate(TEXTS)) | {None: "no id"}
    for row in got:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_empty_table(spark, docs, path):
    assert bpe.encode_documents(docs.limit(0), read_spec(path)).count() == 0


def test_whole_tokens_encode_alone_as_one_token(path):
    whole = token_counts.whole_tokens(read_spec(path))
    library = Tokenizer.from_file(path)
    assert len(whole) > 20_000 and "the" in whole
    assert all(len(library.encode(w, add_special_tokens=False).ids) == 1 for w in whole[::50])
