"""Token counts of whole texts, with a cache keyed by content and tokenizer version.

The cache is a Parquet table (tokenizer, digest, n_tokens): ``tokenizer`` is
the SHA-256 of the vocabulary file and ``digest`` that of the normalised text.
Normalising must not change a count, so it only turns null into empty.

Only texts that the cache lacks are encoded, each once however often it is
copied.  A text found once in the corpus is encoded where it lies; only copied
ones are moved, to bring their copies together.  The new counts are appended
to the cache before the result reads it, so a job that stops later does not
lose them.

Special strings inside a text, such as an end-of-text mark, count as the one
token they stand for; no tokens are added at the ends and nothing is cut.
Repeated rows get the same count.  An empty table gives none.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.key_filter import mark_possible
from salesmart.session import checkpoint_root

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"

# How the vocabularies of .tiktoken files split a text before merging bytes, and their one special token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

# The split pattern fails on about a million white-space characters in a row, so long runs are cut out where it would
# cut them: before the last character if more text follows.  Python alone takes U+001C to U+001F for white space.
_SPACE = r"[^\S\x1c-\x1f]"
LONG_RUN = 100_000
_LONG_SPACE = re.compile(rf"(?<!{_SPACE}){_SPACE}{{{LONG_RUN},}}(?={_SPACE}|{re.escape(END_OF_TEXT)}|\Z)")


@functools.lru_cache(maxsize=2)
def token_counter(path: str) -> Callable[[str], int]:
    """A function from a text to its number of tokens, by the library that the file is made for."""
    if path.endswith(".tiktoken"):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {END_OF_TEXT: max(ranks.values()) + 1}
        encoding, spaces = (
            tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special) for pattern in (SPLIT_PATTERN, r"\s+")
        )

        def count(text: str) -> int:
            total, at = 0, 0
            for run in _LONG_SPACE.finditer(text) if len(text) >= LONG_RUN else ():
                total += len(encoding.encode(text[at : run.start()], allowed_special="all")) + len(spaces.encode(run[0]))
                at = run.end()
            return total + len(encoding.encode(text[at:], allowed_special="all"))

        return count
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(pieces.encode(text))
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def _file_digest(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def _cached(docs: DataFrame, cache_path: str, version: str) -> DataFrame:
    """The stored counts of this tokenizer: (digest, n_tokens), one row per digest."""
    try:
        stored = docs.sparkSession.read.schema(CACHE_SCHEMA).parquet(cache_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = docs.sparkSession.createDataFrame([], CACHE_SCHEMA)
    # Two jobs at a time may both have stored a text.
    return stored.where(F.col("tokenizer") == version).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_bytes, n_tokens.

    ``tokenizer_path`` names the vocabulary file, at the same place on every
    machine; ``cache_path`` a folder that all machines share.
    """
    checkpoint_root(docs.sparkSession)
    version = _file_digest(tokenizer_path)
    content = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select("doc_id", content.alias("text"), F.unhex(F.sha2(content, 256)).alias("digest"))
    rows = texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")).checkpoint()

    cached = _cached(docs, cache_path, version)
    distinct = rows.groupBy("digest").count().join(cached, "digest", "left").checkpoint()
    missing = distinct.where("n_tokens IS NULL").select("digest")

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = token_counter(tokenizer_path)
        for batch in batches:
            yield pa.array([count(text.as_py()) for text in batch], pa.int64())

    # Texts that are stored or copied need a look at the others; the rest are new and occur once.
    shared = distinct.where("n_tokens IS NOT NULL OR count > 1").select("digest")
    marked = mark_possible(texts.select("digest", "text"), shared, "digest")
    single = marked.where("NOT __may_match").select("digest", "text")
    copied = marked.where("__may_match").select("digest", "text").join(missing, "digest", "left_semi").dropDuplicates(["digest"])
    for part in (single, copied):
        counted = part.select(F.lit(version).alias("tokenizer"), "digest", tokens("text").alias("n_tokens"))
        counted.write.mode("append").parquet(cache_path)
    return rows.join(_cached(docs, cache_path, version), "digest").select("doc_id", "n_bytes", "n_tokens")
