"""Synthetic texts and DataFrame helpers for the LLM tests."""

import hashlib
import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "nul\x00inside no\u00a0break wide\u3000space next\u0085line sep\u2028arator unit\x1fmark",
    "İstanbul ǅ STRASSE straße ÉCOLE école",
    "日本語のテキスト、そして 🙂👩‍👩‍👧 emoji",
    "it's we'LL 12,345.60 $%& <a|b> #*",
    "same line\nsame line\r\n\n \nsame line\n",
    "a a a a a a a a",
]
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_text(seed, n_words: int) -> str:
    """Generate a text of ``n_words`` random words, so that repeated content is unlikely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed, n_edits: int) -> str:
    """Apply up to ``n_edits`` random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{rng.randrange(5)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def documents(spark, texts, ids=None) -> DataFrame:
    """Build a documents DataFrame from texts, numbered from 0 unless ``ids`` are given."""
    id_text_pairs = zip(ids or range(len(texts)), texts)
    return make_df(
        spark,
        [(i, text, "en", "src", len(text or "")) for i, text in id_text_pairs],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal or output columns."""
    return df.withColumns(
        {name: F.lit("clash") for name in (*names, "_salt", "_salts", "count")}
    )


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )


def get_executed_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
