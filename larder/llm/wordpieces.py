"""Subword ids of texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import os
from functools import lru_cache

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: How byte-level BPE parts text before it merges: contractions, letters, digits, other signs, white space.
WORD_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's path in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer's definition (a file of fixed size) for all tasks, read on the driver only."""
    with open(path or tokenizer_file(), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def _byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: itself where it prints."""
    printed = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def subword_encoder(definition: str):
    """A function from text to ids, several times as fast as the tokenizer itself.

    Each worker process makes it once for all its tasks.

    Ids of a byte-level BPE vocabulary are in the order of its merges, so they serve as ranks.
    Text with a special token in it goes to the tokenizer.
    """
    whole = Tokenizer.from_str(definition)
    letters, special = _byte_letters(), {t.content for t in whole.get_added_tokens_decoder().values()}
    ranks = {bytes(letters[c] for c in token): k for token, k in whole.get_vocab().items() if token not in special}
    fast = tiktoken.Encoding("subwords", pat_str=WORD_PARTS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(text: str) -> list[int]:
        if "<|" in text and any(s in text for s in special):
            return whole.encode(text, add_special_tokens=False).ids
        return fast(text)

    return encode
