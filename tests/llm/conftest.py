import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, digest int"


def _prose(rng: random.Random, n: int) -> str:
    """Invented sentences of seven words."""
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n)]
    return " ".join(w + "." * (i % 7 == 6) for i, w in enumerate(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Small invented documents: copies, edited copies, a shared passage, and odd ones."""
    rng = random.Random(4)
    base, passage = _prose(rng, 120), _prose(rng, 56)
    edited = base.split()
    edited[60] = "changed"
    out = {
        0: base,
        1: " ".join(edited),
        2: base.upper(),
        3: _prose(rng, 40) + " " + passage + " " + _prose(rng, 40),
        4: _prose(rng, 30) + " " + passage,
        5: None,
        6: "",
        7: "  \n\t ",
        8: "one two three",
        9: "One two THREE",
        10: "12 34 !!",
        11: "é" * 99 + " ünïcödé 漢字 " + "na " * 400,
        12: _prose(rng, 20_000),
        13: "before <|endoftext|> after<|endoftext|>  end",
    }
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, [None, "x", "y"][i % 3], 1, "mine", 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
