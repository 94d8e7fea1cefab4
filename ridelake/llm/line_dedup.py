"""Drop lines that many documents repeat, such as menus, notices and licence headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.storage import stored
from ridelake.sources.tables import read_table

#: A key with more than this share of all frequent lines is dealt to several tasks.
HOT_SHARE = 1e-4
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lower_ascii(text: Column) -> Column:
    """Text with A-Z in lower case; ``lower`` does just that where all characters are ASCII."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _line_keys(text: Column) -> Column:
    """Two 64-bit hashes of each line, stripped and in lower case; null for a key that is empty."""
    def key(line: Column) -> Column:
        line = F.btrim(line, F.lit(BLANKS))
        return F.when(line != "", F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b")))

    return F.transform(F.split(_lower_ascii(text), "\n", -1), key)


def _shares(frequent: DataFrame) -> DataFrame:
    """In how many parts the lines of each key are dealt: one for each ``HOT_SHARE`` of all frequent lines."""
    total = frequent.agg(F.sum("n")).first()[0] or 1
    return frequent.select("key", F.ceil(F.col("n") / F.lit(total * HOT_SHARE)).cast("int").alias("parts"))


def drop_frequent_lines(docs: DataFrame, least_docs: int = 10,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every line whose key at least ``least_docs`` documents contain.

    Lines end at a line feed. The key of a line is the line without white
    space at its ends and with A-Z in lower case; lines with an empty key
    always stay. A key counts once per document, however often it occurs
    there. Returns ``doc_id``, ``n_lines`` (before dropping), ``n_dropped``
    and ``text``, the other lines in their order, for every row.

    A null or empty text is one empty line. Rows with one id are one
    document, so that a document delivered ten times makes no line frequent.
    Rows without an id are different documents if their texts differ.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")) \
        .withColumn("text_hash", F.xxhash64("text"))
    lines = docs.select("doc_id", "text_hash", F.posexplode(_line_keys(F.col("text"))).alias("position", "key")).where("key is not null")
    document = F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.col("text_hash")))
    frequent = stored(lines.groupBy("key").agg(F.count_distinct(document).alias("n")).where(F.col("n") >= least_docs), "frequent-lines")
    shares = _shares(frequent)
    # At most 1 / HOT_SHARE keys have more than one part.
    dealt = lines.join(F.broadcast(shares.where("parts > 1")), "key", "left").withColumn(
        "part", F.pmod("text_hash", F.coalesce("parts", F.lit(1))).cast("int"))
    every_part = shares.select("key", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    dropped = dealt.join(every_part, ["key", "part"], "left_semi").groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text")).agg(
        F.collect_set("position").alias("dropped"))
    marked = docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text")), "left") \
        .select("doc_id", F.split("text", "\n", -1).alias("lines"), "dropped")
    stays = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", F.array().cast("array<int>")))
    return marked.select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(F.transform(stays, lambda k: F.get("lines", k)), "\n").alias("text"))


def frequent_line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the lines dropped because ten or more documents have them, and a digest of the rest."""
    return drop_frequent_lines(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: Lines of each document before dropping and the digest of those that stay.
FREQUENT_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, i, line,
           translate(trim(line, E' \t\n\x0b\x0c\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
                 generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS i FROM documents)),
frequent AS (SELECT key FROM lines WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10),
marked AS (SELECT *, key IN (SELECT key FROM frequent) AS gone FROM lines)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
