import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courselake.llm import token_count

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), token_count.VOCABULARY)
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="needs TOKENIZER_DIR")


@pytest.fixture(scope="module")
def both():
    library = Tokenizer.from_file(PATH)
    return token_count.PairCounter(*token_count.load_vocabulary(PATH)), (
        lambda t: len(library.encode(t, add_special_tokens=False).ids))


TEXTS = ["", " ", "\n\n x", "a" * 5000, "it's we'll I'D 12,345", "naïve über 東京 🙂🙃", "x<|endoftext|> y<|endoftext|>",
         "\x1c\x1f a\x85b　​c", "tail   ", "ab " * 3000, "\x00\t\x0b"]


@pytest.mark.parametrize("text", TEXTS)
def test_counts_equal_the_tokenizer_library(both, text):
    ours, library = both
    assert ours.count(text) == library(text)


@settings(max_examples=400, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs", "Cn"])) | st.text("aehinrst 'ld.\n1", max_size=200))
def test_random_texts_equal_the_tokenizer_library(both, text):
    ours, library = both
    assert ours.count(text) == library(text)


def test_table_with_null_text_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "hello world", 6), (2, "hello world", 6), (3, "", 7)],
                                 "doc_id long, text string, n_tokens int")
    rows = sorted(map(tuple, token_count.count_tokens(docs, PATH, limit=1).collect()))
    assert rows == [(1, 0, 0, False), (2, 11, 2, True), (2, 11, 2, True), (3, 0, 0, False)]
    assert token_count.count_tokens(docs.limit(0), PATH).count() == 0
