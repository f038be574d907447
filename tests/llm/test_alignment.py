"""Token alignment against a plain version that works character by character."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from ionospark.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
SPEC = open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8").read()
MODEL = open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb").read()


def brute(texts):
    """Per text (n_a, n_b, n_groups, n_links, n_best, count_sum, groups)."""
    first = Tokenizer.from_str(SPEC)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    letters = alignment.byte_letters()
    aligned = []
    for text in texts:
        body = b" " + (text or "").encode()
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(
            " " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
              else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text or "")]
        groups = []
        if text and b"".join(p for _, p in a) == b"".join(p for _, p in b) == body:
            own, other, end_a, end_b = [], [], 0, 0
            left_a, left_b = list(a), list(b)
            while left_a or left_b:
                if end_a <= end_b:
                    i, piece = left_a.pop(0)
                    own.append(i)
                    end_a += len(piece)
                else:
                    i, piece = left_b.pop(0)
                    other.append(i)
                    end_b += len(piece)
                if end_a == end_b and own and other:
                    groups.append((own, other))
                    own, other = [], []
        aligned.append(groups)
    links = [[(x, y) for own, other in groups for x in own for y in other] for groups in aligned]
    counts = Counter(pair for own in links for pair in set(own))
    most = {}
    for (x, _), n in counts.items():
        most[x] = max(n, most.get(x, 0))
    return [(sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(own),
             sum(counts[p] == most[p[0]] for p in own), sum(counts[p] for p in own),
             ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g))
            for g, own in zip(aligned, links, strict=True)]


def test_equals_plain_alignment(spark, monkeypatch):
    # made up for the test: odd spacing, scripts, special tokens' strings, long words and repeated rows
    texts = [None, "", " ", "a", "the cat sat on the mat", "the cat sat on the mat", "  two  spaces \n\n lines\t tab ",
             "Übergrößenträger naïve café 12345 3.14", "東京は日本の首都です。 Привет мир", "<|endoftext|> <s> </s> <unk> <0x41>",
             "▁marked ▁ text", "x" * 3000, "emoji 👩‍👩‍👧 end", "\x00 zero", "it's we'll THEY'RE", "é combining",
             "ﬁ ligature ①", " leading and trailing  "] + [f"word{i} the number {i * 7919} of many" for i in range(300)]
    monkeypatch.setattr(alignment, "CHUNK_BYTES", 700)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 3000)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string")
    rows = {r.doc_id: r for r in alignment.align_documents(df, SPEC, MODEL).collect()}
    want = brute(texts)
    assert len(rows) == len(texts)
    for i, expected in enumerate(want):
        r = rows[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) == expected, texts[i]
        assert r.groups_sha256 == (hashlib.sha256(r.groups.encode()).hexdigest() if r.n_a else "")
    short = {r.doc_id: r for r in alignment.align_documents(df, SPEC, MODEL, with_groups=False).collect()}
    assert all(short[i].asDict().items() <= rows[i].asDict().items() for i in rows)


def test_long_and_missing_texts(spark):
    long = " ".join(f"w{i % 5000}" for i in range(200_000))
    df = spark.createDataFrame([(1, long), (None, "the end"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in alignment.align_documents(df, SPEC, MODEL).collect()}
    assert got[1].n_groups >= 200_000 and got[None].n_a == 2 and got[2].n_links == 0
    assert alignment.align_documents(df.limit(0), SPEC, MODEL).count() == 0
