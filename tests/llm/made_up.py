"""Rows of documents, all made up for the tests."""

import random

# The last columns have names that operators use themselves.
SCHEMA = "doc_id long, text string, source string, kept boolean, copies int, shard int, print string, block int"


def made_up_rows():
    """Invented texts: ordinary, repetitive, near copies, nulls, empty, white space, long, repeated rows."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choice("abcdefgéж") for _ in range(draw.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    base = prose(300)
    texts = [prose(draw.randint(1, 120)) for _ in range(30)]
    texts += [base, base, base.replace(" ", "  ", 3), base + " end", "one two three four five " * 20, None, "", " \n\t ", "x"]
    texts += ["a\nb\na\n\n \na", "# $ <b> " * 5, prose(9_000), "word" * 9_000, "Released under the MIT License.", None]
    texts += ["Licensed CC BY and\nthe General Public\nLicense. All rights reserved. " + prose(20)]
    rows = [(i, t, ["s1", "s2", None][i % 3], None, 1, 2, "p", 3) for i, t in enumerate(texts)]
    return rows + [rows[0], rows[30], (None, "text without an id", "s1", None, 1, 2, "p", 3)]
