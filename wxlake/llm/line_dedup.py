"""Removal of lines that several documents share, in DataFrame operations alone.

Lines are normalised and hashed; a first pass counts the documents of each
hash, a second finds where the repeated ones stand. Only hashes, ids and
positions are shuffled for that. Texts move once, to meet the list of the
positions that they lose, and are put together again in line order.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm.columns import free_names, read_table

#: Stripped from both ends of a line before comparison: space and the characters \x09 to \x0D.
BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: F.Column) -> F.Column:
    """A line without blanks at its ends and with A-Z (only those) in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def _hashes(key: F.Column) -> list[F.Column]:
    """128 bits in two columns, so that different lines don't meet even among trillions."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def repeated_lines(docs: DataFrame, id_column: str, text_column: str, min_length: int, min_docs: int) -> DataFrame:
    """Hashes of the lines found in at least ``min_docs`` documents, with the smallest id that holds each."""
    keys = F.transform(F.split(F.col(text_column), "\n", -1), line_key)
    long_keys = F.array_distinct(F.filter(keys, lambda k: F.length(k) >= min_length))
    hashes = (
        docs.where(F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("id"), F.explode(long_keys).alias("key"))
        .select("id", *_hashes(F.col("key")))
    )
    # Rows that repeat an id are one document. The first and last id tell two documents apart; more must be counted.
    return (
        (hashes.distinct() if min_docs > 2 else hashes)
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("n"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where((F.col("n") >= min_docs) & (F.col("first_id") != F.col("last_id")))
        .select("h1", "h2", "first_id")
    )


def dedup_lines(docs: DataFrame, min_length: int = 10, min_docs: int = 2, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Drop shared lines everywhere but in the document with the smallest id that holds them.

    Lines count as equal when their ``line_key`` is; lines whose key has fewer
    than ``min_length`` characters always stay. Returns every row and column of
    ``docs`` with the text column cut, and ``n_lines`` (before) and ``n_dropped``
    in place of any columns of those names. A null text is one empty line. Rows
    without an id keep all lines and are no document of any line. Copies of a
    row are one document: an id never loses a line to itself.
    """
    docs = docs.drop("n_lines", "n_dropped")
    own_id, mark, lost = free_names(docs, "line_doc", "line_text", "lost_lines")
    docs = docs.withColumn(text_column, F.coalesce(F.col(text_column), F.lit("")))
    shared = repeated_lines(docs, id_column, text_column, min_length, min_docs)
    # The text's hash tells apart different rows that carry the same id.
    lines = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias(own_id), F.xxhash64(text_column).alias(mark), F.split(F.col(text_column), "\n", -1).alias("lines"),
    ).select(own_id, mark, F.posexplode("lines").alias("pos", "line")).withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_length)
    losses = (
        lines.select(own_id, mark, "pos", *_hashes(F.col("key")))
        .join(shared, ["h1", "h2"])
        .where(F.col(own_id) != F.col("first_id"))
        .groupBy(own_id, mark)
        .agg(F.sort_array(F.collect_set("pos")).alias(lost))
    )
    cut = docs.join(losses, (docs[id_column] == losses[own_id]) & (F.xxhash64(docs[text_column]) == losses[mark]), "left")
    all_lines = F.split(F.col(text_column), "\n", -1)
    n_lost = F.coalesce(F.size(lost), F.lit(0))
    def without_lost(held: F.Column) -> F.Column:
        """The runs of lines before the first lost one, between two of them, and after the last."""
        return F.flatten(F.transform(F.sequence(F.lit(1), F.size(held["bounds"]) - 1), lambda i: F.slice(
            held["lines"], F.element_at(held["bounds"], i) + 2,
            F.element_at(held["bounds"], i + 1) - F.element_at(held["bounds"], i) - 1)))

    bounds = F.concat(F.array(F.lit(-1)), F.col(lost), F.array(F.size(all_lines)))
    # As the only element of an array, lines and bounds are worked out once, not for every run.
    held = F.array(F.struct(all_lines.alias("lines"), bounds.alias("bounds")))
    kept = F.when(F.col(lost).isNull(), F.col(text_column)).otherwise(
        F.array_join(F.get(F.transform(held, without_lost), F.lit(0)), "\n"))
    return cut.select(
        *[kept.alias(c) if c == text_column else F.col(c) for c in docs.columns],
        F.size(all_lines).cast("long").alias("n_lines"), n_lost.cast("long").alias("n_dropped"),
    )


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of every document and the hash of the text that stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: What `run_line_dedup` returns, stated for the table `documents` in DuckDB's SQL.
LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, min(doc_id) AS first_id FROM keyed
    WHERE length(key) >= 10 GROUP BY key HAVING count(DISTINCT doc_id) >= 2
)
SELECT k.doc_id, count(*) AS n_lines,
       count(*) FILTER (s.key IS NOT NULL AND k.doc_id <> s.first_id) AS n_dropped,
       sha256(coalesce(string_agg(k.line, chr(10) ORDER BY k.pos)
                       FILTER (s.key IS NULL OR k.doc_id = s.first_id), '')) AS kept_sha256
FROM keyed k LEFT JOIN shared s ON k.key = s.key
GROUP BY k.doc_id
"""
