"""Small synthetic corpora for the tests."""

import os
import random
import re
import struct
import zlib
from functools import cache

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyfit.sources.tables import create_local_dataframe

LONG_TEXT = " ".join(f"w{n * n % 9973}" for n in range(60_000))

# Nulls, empty, blank and very long texts, duplicate rows, a duplicate ID, and min/max bigint IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\n"),
    (9004, "!!! ???"),
    (None, "a row without any id, which is still a document"),
    (None, None),
    (9005, "a row that is delivered twice over"),
    (9005, "a row that is delivered twice over"),
    (9006, "one text under a shared id"),
    (9006, "quite another text under the same id"),
    (9007, "Ünïcödé ÉTÉ 😀 中文\x00 tail\r\n"),
    (9008, LONG_TEXT),
    (-(2**63), "the very smallest id"),
    (2**63 - 1, "largest"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "doc_key",
    "score",
    "words",
    "line",
    "kept",
    "digest",
    "size",
    "rank",
    "_repeat",
]


def make_documents_df(spark, rows):
    """Build a three-partition DataFrame of (ID, text) rows, plus ``lang`` and conflicting columns."""
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return docs.withColumns({"lang": lit(None).cast("string"), **extra_columns})


def generate_text(rng: random.Random, n_words: int) -> str:
    syllables = [
        "ka",
        "lo",
        "mi",
        "tu",
        "ren",
        "sa",
        "vé",
        "on",
        "di",
        "ber",
        "yu",
        "fa",
    ]
    words = (rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(n_words))
    return " ".join(map("".join, words))


def tokenize_words(text):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())


@cache
def tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def ids_of(text, eos_token_id):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, eos_token_id]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def checksum(ids):
    return zlib.crc32(pack_token_ids(ids))
