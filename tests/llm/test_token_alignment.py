import hashlib
import os
from bisect import bisect_right
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from courselake.llm import token_alignment
from courselake.llm.token_count import _byte_letters

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not os.path.exists(os.path.join(FOLDER, token_alignment.BYTE_VOCABULARY)),
                                reason="needs TOKENIZER_DIR")


@pytest.fixture(scope="module")
def files():
    names = token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_VOCABULARY
    return [open(os.path.join(FOLDER, name), "rb").read() for name in names]


def plain(files, docs):
    """The same result token by token, with the libraries that the vocabularies were made for."""
    a_lib = tokenizers.Tokenizer.from_str(files[0].decode())
    a_lib.encode_special_tokens = True
    b_lib = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    letters = {letter: byte for byte, letter in _byte_letters().items()}

    def ends(pieces):
        out, at = [], 0
        for piece in pieces:
            at += len(piece)
            out.append(at)
        return out

    rows, counts = [], Counter()
    for doc_id, text in docs:
        raw = f" {text or ''}".encode()
        a = a_lib.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_lib.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a_lib.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_lib.id_to_piece(i)[3:5], 16)]) if b_lib.is_byte(i) else b_lib.id_to_piece(i).replace("▁", " ").encode()
                   for i in b]
        if b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            a, b, a_bytes, b_bytes = [], [], [], []
        ends_a, ends_b = ends(a_bytes), ends(b_bytes)
        cuts = sorted(set(ends_a) & set(ends_b))
        groups, start = [], 0
        for cut in cuts:
            groups.append(tuple(",".join(map(str, ids[bisect_right(where, start):bisect_right(where, cut)]))
                                for ids, where in ((a, ends_a), (b, ends_b))))
            start = cut
        ending_b = dict(zip(ends_b, b))
        links = [(x, ending_b[end]) for x, end in zip(a, ends_a) if end in ending_b]
        counts.update(links)
        written = ";".join("|".join(g) for g in groups)
        rows.append((doc_id, len(a), len(b), len(groups), links, hashlib.sha256(written.encode()).hexdigest() if a else ""))
    top = Counter()
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    return sorted((i, n_a, n_b, n, len(links), sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links), sha)
                  for i, n_a, n_b, n, links, sha in rows)


def test_odd_texts_equal_the_plain_version(spark, files):
    texts = [None, "", " ", "a", "Hello, world! It's 12,345.", "naïve über 東京 🙂🙃 ﬁne", "two  blanks\n\nand\ttabs ", "<|endoftext|> <s> </s> <0x41>",
             "a real ▁ block", "ab " * 900, "x" * 3000, " " * 7000 + "end", "việc học trực tuyến", "　\xa0 ", "Hello, world! It's 12,345."]
    docs = [(i, t) for i, t in enumerate(texts)] + [(4, texts[4])]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, n_a int, links string")
    assert sorted(map(tuple, token_alignment.align_tokenizers(table, *files).collect())) == plain(files, docs)
    assert token_alignment.align_tokenizers(table.limit(0), *files).count() == 0


def test_stored_documents_equal_the_plain_version(spark, files, data_root):
    data = os.path.join(data_root, "sf0.001")
    docs = [(r.doc_id, r.text) for r in token_alignment.read_table(spark, data, "documents").collect() if len(r.text or "") < 20_000]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(map(tuple, token_alignment.align_tokenizers(table, *files).collect())) == plain(files, docs)


@given(st.sets(st.integers(0, 300)), st.sets(st.integers(0, 300)))
def test_common_ends_equal_the_intersection(a, b):
    a, b = np.array(sorted(a | {301})), np.array(sorted(b | {301}))
    found = token_alignment.common_ends(a, b, np.array([0]), np.array([len(a)]))
    assert a[found].tolist() == sorted(set(a) & set(b))
