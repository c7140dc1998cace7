"""Small document tables that the tests build; all texts are made up."""

from __future__ import annotations

import os
import random

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, n: int) -> str:
    """``n`` invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ten", "sur", "vé", "X"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Copies, near copies, shared and repeated passages, and odd texts."""
    a, b, shared = prose(1, 300), prose(2, 120), prose(3, 40)
    near = a.split()
    near[50] = "changed"
    return [
        a, a, " ".join(near), b, shared + " " + prose(4, 60), prose(5, 60) + "\n" + shared, None, "", "  \t\n", "one", "One", "one two three",
        " ".join(["same"] * 60), b + " " + b, "it's 12 o'clock,  isn't it?\r\n", "日本語 の テキスト 😀", "x" * 5000, prose(6, 5000), shared, None,
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "aa" if i % 2 else None, f"s{i % 3}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, None, None, None, None)], DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def benchmark_items(spark, texts):
    return spark.createDataFrame([(1, texts[4][:400].upper()), (2, "One two, three"), (3, None), (3, None), (10, texts[4][:400]), (None, "..")], "item_id bigint, text string")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
