"""Read corpus tables from a data directory and resolve tokenizer file paths.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `embeddings`
(vec_id, embedding), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` from `data_dir`, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.

    The file only needs to exist on the machine that submits the job.
    """
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
