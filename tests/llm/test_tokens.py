"""Tests that token counts match those from running the tokenizer libraries on the full text."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spintally.llm.queries import read_table, token_counts
from spintally.llm.tokens import TokenCountTable, count_tokens
from tests.llm.plain import EDGE_CASE_DOCUMENTS, make_documents_df, to_multiset
from tests.support import get_physical_plan

# Synthetic fragments that exercise edge cases at pre-token boundaries.
FRAGMENTS = [
    *"a The WORD it's 'll ' 12 3 . ... ΟΔΟΣ İ é 数 🙂 ▁ <|endoftext|> <|startoftext|> <|end <s> </s>".split(),
    *[" "] * 12,
    *"\n\t\r\x0b\x00\x1c\x7f\x85\u00a0\u0301\u1680\u2003\u200b\u2028\u3000\ufeff",
]


def load_reference_token_counter(filename):
    path = os.path.join(os.environ["TOKENIZER_DIR"], filename)
    if filename.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return path, lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return path, lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def expected_token_counts(rows, count_fn, limit):
    sizes = [
        (doc_id, len((text or "").encode()), count_fn(text or ""))
        for doc_id, text in rows
    ]
    return Counter((*row, row[2] > limit) for row in sizes)


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_edge_case_token_counts_match_reference_with_small_hash_tables(spark, name):
    rng, (path, count_fn) = random.Random(1), load_reference_token_counter(name)
    rows = EDGE_CASE_DOCUMENTS + [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))))
        for doc_id in range(3000)
    ]
    counts_df = count_tokens(
        make_documents_df(spark, rows),
        path,
        limit=10,
        table_bits=8,
        cache_bits=8,
        sample_docs=100,
    )
    assert to_multiset(counts_df, "*") == expected_token_counts(rows, count_fn, 10)


def test_counts_sample_document_tokens_without_shuffle(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    counts_df = token_counts(spark, sample_dir)
    assert to_multiset(counts_df, "*") == expected_token_counts(
        rows, load_reference_token_counter("word_bpe_49k.json")[1], 2048
    )
    assert (
        "Exchange" not in get_physical_plan(counts_df)
        and get_physical_plan(counts_df).count("ArrowEvalPython") == 1
    )


def test_token_count_table_returns_miss_on_overflow_or_slot_collision():
    table = TokenCountTable(8)
    hashes = np.array([0, 1, 257, 2, 2**64 - 1], np.uint64)
    assert table.get(hashes).tolist() == [-1] * 5
    table.put(hashes, np.array([0, 5, 6, 255, 254]))
    assert table.get(hashes).tolist() == [0, -1, 6, -1, 254]


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="neither"):
        count_tokens(
            make_documents_df(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
        )
