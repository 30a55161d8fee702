"""Small made-up corpora for the corpus operators' tests."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, shard string, row long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices("abcdeéimnorstuüß", k=draw.randint(2, 8))) for _ in range(words)) + "."


def documents() -> list[tuple[int, str | None]]:
    """Plain texts, near and exact copies, a shared passage, a long text, and nulls, blanks and odd spacing."""
    draw = random.Random(5)
    texts: list[str | None] = [sentence(draw, draw.randint(12, 90)) for _ in range(40)]
    long = sentence(draw, 400)
    words = long.split(" ")
    for i in range(6):  # near copies, one or two words apart
        texts.append(" ".join([*words[:40 * i], "other", *words[40 * i + 1:]]))
    shared = sentence(draw, 60)
    texts += [texts[0], texts[0], f"{texts[1]} {shared}", f"{shared}\n{texts[2]}", f"{texts[3]} {shared} {texts[4]}"]
    texts += [None, "", " \t\n", "one", "a  b\n c\td ", "x" * 450, "The The The " * 60, "<|endoftext|> 's !!", sentence(draw, 6000)]
    return list(enumerate(texts))


def frame(spark, docs: list[tuple[int, str | None]]):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, None, -1, "none", 0) for i, text in docs]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)
