"""Round-trip checksums for validating formatted conversations against their source without transferring the text."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.functions.columns import evaluate_once
from spintally.llm.chat import extract_loss_texts, parse_turns
from spintally.operators.tasks import Columns, map_batches
from spintally.sources.scratch import materialize


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Return conv_id, n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars for each conversation.

    `turns_sha256` hashes the role and text of every turn, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the loss span texts, concatenated without a separator. Partial digests cannot be merged,
    so a split conversation is hashed incrementally, without collecting all its parts in memory.
    """
    turns = parse_turns(F.col("text"))
    loss_text = F.array_join(extract_loss_texts(F.col("text"), F.col("loss_spans")), "")
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed_df = formatted_df.select("*", evaluate_once(turns=turns, learned=loss_text))
    audits_df = parsed_df.withColumn("said", F.array_join(lines, "")).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        "sha2(said, 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
        "IF(n_parts > 1, struct(part, said, learned), NULL) AS piece",
    )
    audits_df = materialize(audits_df, "audits")
    single_part_df = audits_df.filter("piece IS NULL").drop("piece")
    multipart_df = audits_df.filter("piece IS NOT NULL")
    if multipart_df.isEmpty():
        return single_part_df
    sorted_df = multipart_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "piece.part"
    )
    return single_part_df.union(
        map_batches(sorted_df, _audit_batches, single_part_df.schema.toDDL())
    )


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        totals, turns_hash, loss_hash = (
            dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0),
            sha256(),
            sha256(),
        )
        for part in parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            turns_hash.update(part["piece"]["said"].encode())
            loss_hash.update(part["piece"]["learned"].encode())
        audit = totals | {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield {name: [value] for name, value in audit.items()}
