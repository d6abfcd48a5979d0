"""Table fingerprints that let a restarted job detect whether its inputs have changed."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame

from spintally.functions.columns import quoted


def content_fingerprint(rows: DataFrame) -> str:
    """Fingerprint all values, ignoring row order. Null flags are included because Spark's hash skips nulls."""
    hash_args = ", ".join(
        f"{quoted(name)}, isnull({quoted(name)})" for name in rows.columns
    )
    count, checksum = rows.selectExpr(
        "count(*)", f"sum(CAST(xxhash64({hash_args}) AS decimal(38)))"
    ).first()
    return f"{count}:{checksum}"


def file_fingerprint(rows: DataFrame) -> str:
    """Fingerprint input files by path, size and mtime without opening them; hash the rows if there are no files."""
    escaped_paths = [
        re.sub(r"[\\*?[\]{}]", r"\\\g<0>", unquote(file)) for file in rows.inputFiles()
    ]
    if not escaped_paths:
        return content_fingerprint(rows)
    return content_fingerprint(
        rows.sparkSession.read.format("binaryFile").load(escaped_paths).drop("content")
    )
