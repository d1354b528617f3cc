"""Token counts of whole texts, for budgets and length filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.bpe import tokenizer, vocabulary_text
from quarry.llm.frames import by_batch, key_type
from quarry.session import read_table


def token_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", limit: int = 512,
                 vocabulary: str | None = None) -> DataFrame:
    """UTF-8 bytes and tokens of each text, and whether the tokens exceed ``limit``.

    ``vocabulary`` is the path of a byte-level BPE file of the ``tokenizers``
    library.  Pre-tokens are merged in ragged arrays, a batch at a time, and the
    surviving symbols are counted, so no list of tokens is ever built.  One row
    comes back per input row, repeated rows included; a null text counts as
    empty, a null key stays null, and other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))

    def work(keys, texts):
        counts = tokenizer(shared.value).count(texts)
        return {key: keys, "n_bytes": [len((t or "").encode("utf-8")) for t in texts],
                "n_tokens": counts, "over_limit": counts > limit}

    return by_batch(docs, [key, text], f"`{key}` {key_type(docs, key)}, n_bytes long, n_tokens long, over_limit boolean", work)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in bytes and tokens, flagging those above 512 tokens."""
    return token_counts(read_table(spark, root, "documents"))
