"""Frequent lines against a plain count over small rows."""

import random
from collections import Counter, defaultdict

from ridelake.llm.line_dedup import drop_frequent_lines

BLANKS = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def plain(rows, least):
    seen = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            seen[key(line)].add((i, text if i is None else None))
    gone = {k for k, docs in seen.items() if k and len(docs) >= least}
    out = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) not in gone]
        out[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    return out


def found(spark, rows, least):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as key", "2 as part", "3 as position")
    return Counter(tuple(r) for r in drop_frequent_lines(docs, least).collect())


def test_matches_a_plain_count(spark):
    choose = random.Random(5)
    lines = ["Home | About", " home | about\t", "É", "é", "", "  ", "\x0bend\r", *(f"line {k}" for k in range(40))]
    rows = [(choose.choice([None, k, k, k // 3]), "\n".join(choose.choices(lines, k=choose.randrange(1, 9)))) for k in range(150)]
    rows += [(500, None), (501, ""), (502, "\n\n"), *rows[:20]]
    for least in (1, 2, 10, 30):
        assert found(spark, rows, least) == plain(rows, least)


def test_a_document_delivered_ten_times_keeps_its_lines(spark):
    rows = [(1, "only here\nand here")] * 10 + [(k, "menu\nown " + str(k)) for k in range(2, 12)]
    result = found(spark, rows, 10)
    assert result[1, 2, 0, "only here\nand here"] == 10
    assert result[2, 2, 1, "own 2"] == 1


def test_a_text_of_many_frequent_lines(spark):
    text = "\n".join(f"row {k}" for k in range(100_000))
    rows = [(k, text) for k in range(3)] + [(9, "row 5\nelse")]
    assert found(spark, rows, 3) == plain(rows, 3)
