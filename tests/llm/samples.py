"""Small sample documents shared across tests. All text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.frames import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "word",
    "It's 3 o'clock,  isn't it?\n\nThey'll say: no.\r\n Yes...\n",
    "Ünïcödé e\u0301 İstanbul ΟΔΟΣ 漢字かな 😀👩‍👩‍👧 a\u00a0b \u2003c \u3000 \x85d \x00 \x1c end",
    "<|endoftext|> is only text, as is <|startoftext|>.",
    "x" * 5000,
]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
_FUNCTION_WORDS = "the of and to in a is that".split()


def prose(seed: int, words: int = 80, words_per_line: int = 20) -> str:
    """Generate synthetic text that passes the quality rules and has almost no overlap across seeds."""
    rng = random.Random(seed)
    tokens = [
        (
            rng.choice(_FUNCTION_WORDS)
            if i % 3 == 1
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for i in range(words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + words_per_line])
        for i in range(0, words, words_per_line)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering each edge-case text, a very long text, extreme, null and duplicate ids, and a duplicate row."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (1 << 62, prose(1, 30_000)),
        (-5, prose(2)),
        (None, prose(3)),
        (40, prose(4)),
        (40, prose(5)),
        (41, prose(6)),
        (41, prose(6)),
    ]


def create_documents_df(spark: SparkSession, rows, *extra_columns: str) -> DataFrame:
    """Create a multi-partition documents DataFrame, adding constant ``extra_columns`` to test name collisions."""
    return create_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {name: lit("mine") for name in extra_columns}
    )
