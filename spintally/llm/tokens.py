"""Map-side token counting with a two-tier lookup.

A tokenizer never merges across certain spaces, so a text's token count is the sum over the pre-tokens between
them. Counts for frequent pre-tokens come from a broadcast hash table, and counts for recent ones from a
cache in each Python worker. Only cache misses are encoded, and counting requires no shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spintally.llm.batches import make_text_udf, chunk_text_batches
from spintally.llm.words import Words, encode_texts
from spintally.operators.tasks import Columns, map_batches

_SAMPLING_TASKS = 8

# UTF-8 lead bytes of non-ASCII whitespace, and the last byte of SentencePiece's space marker.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_SPACE_MARKER_LAST_BYTE = 0x81

# A pre-tokenizer is only used if it reproduces the tokenizer's own counts on these texts.
_PROBE_TEXTS = (
    "It's one of the 12 unquestionably antediluvian e-mails, in New York.",
    "  two  spaces,\ta tab \n\n and lines\r\n",
    "größer 数 字 \u00a0 \u2003 a \u0301 ",
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = 2048,
    table_bits: int = 20,
    cache_bits: int = 22,
    sample_docs: int = 20_000,
) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and over_limit (n_tokens > `limit`) for each row.

    `tokenizer_path` is a local `tokenizers` file (.json) or SentencePiece model (.model). No special tokens are
    added, truncation and padding are disabled, and special tokens in the text follow the library's defaults.
    The broadcast table and each worker's cache have 2 ** bits slots of 8 bytes. The table is built from a sample
    of about `sample_docs` documents, which affects performance but never the counts.

    Null text is treated as empty. Duplicate rows and rows with a null doc_id are counted normally.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    vocabulary = _SerializableTokenizer(tokenizer_path)
    sample = texts.sample(min(1.0, sample_docs / max(texts.count(), 1)), seed=0)
    table = _build_token_count_table(sample, vocabulary, table_bits)
    # Each worker deserializes a broadcast once, so the counter's cache is reused across that worker's tasks.
    counter = spark.sparkContext.broadcast(
        _TwoTierCounter(vocabulary, table, cache_bits)
    )
    count_udf = make_text_udf(
        spark, lambda batch: {"n_tokens": counter.value.count(batch)}, "n_tokens long"
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    doc_counts = docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        count_udf("text")["n_tokens"].alias("n_tokens"),
    )
    return doc_counts.withColumn("over_limit", F.col("n_tokens") > limit)


class TokenCountTable:
    """Token counts keyed by pre-token hash. The low bits select a slot, which stores the high bits and the count."""

    def __init__(self, bits: int) -> None:
        if bits < 8:
            raise ValueError("a table needs at least 8 bits")
        self._slots = np.zeros(1 << bits, np.int64)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count for each hash, or -1 on a miss."""
        keys = hashes.view(np.int64)
        entries = self._slots[keys & (len(self._slots) - 1)]
        return np.where(entries >> 8 == keys >> 8, entries & 0xFF, 0) - 1

    def put(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Store the counts that fit in a byte. On a slot collision, the later entry evicts the earlier one."""
        fits_in_byte = counts < 0xFF
        keys = hashes.view(np.int64)[fits_in_byte]
        self._slots[keys & (len(self._slots) - 1)] = (
            keys & ~0xFF | counts[fits_in_byte] + 1
        )


class _SerializableTokenizer:
    """A tokenizer serialized as its file contents, together with a compatible pre-tokenizer."""

    def __init__(self, path: str) -> None:
        self._kind = Path(path).suffix
        self._content = Path(path).read_bytes()
        if self._kind not in (".json", ".model"):
            raise ValueError(
                f"{path} is neither a tokenizers file (.json) nor a SentencePiece model (.model)"
            )
        encode = self.encoder()
        expected_counts = encode([probe.encode() for probe in _PROBE_TEXTS])
        for pre_tokenize in (
            Words.of,
            partial(_split_on_spaces, keep_space=True),
            partial(_split_on_spaces, keep_space=False),
        ):
            pre_tokens = pre_tokenize(pa.array(_PROBE_TEXTS))
            if np.array_equal(
                pre_tokens.totals(encode(pre_tokens.spelled(slice(None)))),
                expected_counts,
            ):
                self.pre_tokens: Callable[[pa.Array], Words] = pre_tokenize
                return
        raise ValueError(f"the tokens of {path} reach across spaces")

    def encoder(self) -> Callable[[list[bytes]], np.ndarray]:
        """Return a function that counts the tokens in each string. Parallelism is left to Spark."""
        if self._kind == ".model":
            encode = partial(
                SentencePieceProcessor(model_proto=self._content).encode, num_threads=1
            )
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(self._content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        return lambda strings: np.fromiter(
            map(len, encode([s.decode(errors="replace") for s in strings])), np.int64
        )


def _split_on_spaces(texts: pa.Array, keep_space: bool) -> Words:
    """Split on isolated spaces. Set `keep_space` to prefix each to the next pre-token, unless the tokenizer adds its own."""
    data, offsets = encode_texts(texts)
    spaces = np.flatnonzero(data == 0x20)
    prev_bytes = data[spaces - 1]
    next_bytes = data[spaces + 1]
    split_points = spaces[
        (prev_bytes > 0x20)
        & (prev_bytes != _SPACE_MARKER_LAST_BYTE)
        & (next_bytes > 0x20)
        & ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES)
    ]
    starts = np.concatenate(
        [offsets[:-1], split_points if keep_space else split_points + 1]
    )
    return Words(
        data,
        np.sort(starts),
        np.sort(np.concatenate([split_points, offsets[1:] - 1])),
        offsets,
    )


class _TwoTierCounter:
    def __init__(
        self,
        vocabulary: _SerializableTokenizer,
        table: TokenCountTable,
        cache_bits: int,
    ) -> None:
        self._vocabulary = vocabulary
        self._table = table
        self._cache_bits = cache_bits

    @cached_property
    def _cache(self) -> TokenCountTable:
        return TokenCountTable(self._cache_bits)

    @cached_property
    def _encode(self) -> Callable[[list[bytes]], np.ndarray]:
        return self._vocabulary.encoder()

    def count(self, texts: pa.Array) -> np.ndarray:
        pre_tokens = self._vocabulary.pre_tokens(texts)
        counts = self._table.get(pre_tokens.hashes)
        table_misses = np.flatnonzero(counts < 0)
        counts[table_misses] = self._cache.get(pre_tokens.hashes[table_misses])
        cache_misses = table_misses[counts[table_misses] < 0]
        hashes, first_indices, inverse = np.unique(
            pre_tokens.hashes[cache_misses], return_index=True, return_inverse=True
        )
        new_counts = self._encode(pre_tokens.spelled(cache_misses[first_indices]))
        self._cache.put(hashes, new_counts)
        counts[cache_misses] = new_counts[inverse]
        return pre_tokens.totals(counts)


def _build_token_count_table(
    sample: DataFrame, vocabulary: _SerializableTokenizer, bits: int
) -> TokenCountTable:
    """Build the table from the most frequent pre-tokens, splitting its capacity evenly over a fixed number of tasks."""
    table = TokenCountTable(bits)
    max_per_task = (1 << bits) // _SAMPLING_TASKS

    def find_top_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        batch_counts = [
            _count_pre_tokens(vocabulary.pre_tokens(batch["text"]))
            for batch in chunk_text_batches(batches)
        ]
        if batch_counts:
            counts = (
                pa.concat_tables(batch_counts)
                .group_by(["hash", "piece"], use_threads=False)
                .aggregate([("n", "sum")])
            )
            top = counts.sort_by([("n_sum", "descending")])[:max_per_task]
            yield {
                "hash": top["hash"].to_numpy(),
                "piece": top["piece"].to_pylist(),
                "n": top["n_sum"].to_numpy(),
            }

    candidates = map_batches(
        sample.repartition(_SAMPLING_TASKS),
        find_top_pre_tokens,
        "hash long, piece binary, n long",
    )
    merged = (
        candidates.toArrow()
        .group_by(["hash", "piece"])
        .aggregate([("n", "sum")])
        .sort_by("n_sum")
    )
    merged = merged.filter(merged["n_sum"].to_numpy() > 1)
    table.put(
        merged["hash"].to_numpy(), vocabulary.encoder()(merged["piece"].to_pylist())
    )
    return table


def _count_pre_tokens(pre_tokens: Words) -> pa.Table:
    hashes, first_indices, counts = np.unique(
        pre_tokens.hashes, return_index=True, return_counts=True
    )
    pre_token_bytes = pa.array(pre_tokens.spelled(first_indices), pa.binary())
    return pa.table(
        {"hash": hashes.view(np.int64), "piece": pre_token_bytes, "n": counts}
    )
