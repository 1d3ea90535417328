"""Lines that many documents repeat, such as menus, footers and notices.

Lines are compared by 128-bit hashes of their normalised form. A document names each of
its lines once, so counting the rows of a hash counts documents, and the counts are
partly summed before they are shuffled. Only hashes and places travel in the joins;
texts meet the places of their repeated lines by document and are cut there. All of it
is column expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm.skew import spread_join
from dispensary.llm.tables import load, stored, texts

#: A line is dropped when at least so many documents hold it.
DOCUMENTS = 10
#: Shorter lines are kept, however many documents hold them.
CHARACTERS = 1
BLANKS = " \t\n\v\f\r"


def split_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def normalised(line: Column) -> Column:
    """A line without blanks at its ends, its letters A to Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    )


def line_hash(line: Column, characters: int) -> Column:
    """The hash of the normalised line, null for lines that are too short to count."""

    def hashed(key: Column) -> Column:
        return F.when(F.char_length(key) >= characters, F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")))

    # A transform over one item binds the normalised line to a name, so it is computed once.
    return F.transform(F.array(normalised(line)), hashed)[0]


def drop_repeated_lines(docs: DataFrame, documents: int = DOCUMENTS, characters: int = CHARACTERS) -> DataFrame:
    """doc_id, ``n_lines`` and ``n_dropped`` of every document, and its ``text`` without the repeated lines.

    A line found in at least ``documents`` documents is dropped from all of them, each time it occurs.
    Every input row counts as a document, also when its doc_id or text is null or occurs before, and
    gives one row. A document that loses all its lines keeps an empty text.
    """
    docs = texts(docs).withColumn("_digest", F.xxhash64("text"))
    hashes = F.transform(split_lines(F.col("text")), lambda line: line_hash(line, characters))
    # Each document names a line once.
    named = docs.select(F.explode(F.array_compact(F.array_distinct(hashes))).alias("line"))
    counts = named.groupBy("line").agg(F.count("*").alias("_documents")).where(F.col("_documents") >= documents)
    counts = stored(counts, "repeated-lines")
    places = docs.select("doc_id", "_digest", F.posexplode(hashes).alias("_place", "line")).where("line is not null")
    dropped = (
        spread_join(places, counts, "line", "_documents", by="doc_id")
        .groupBy("doc_id", "_digest")
        .agg(F.sort_array(F.collect_set("_place")).alias("_dropped"))
        .select(F.col("doc_id").alias("_id"), F.col("_digest").alias("_text"), "_dropped")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_text"))
    lines, gone = F.col("_lines"), F.col("_dropped")
    # The lines between one dropped place and the next; taking whole runs keeps long texts linear.
    after = F.concat(F.array(F.lit(-1)), gone)
    until = F.concat(gone, F.array(F.size(lines)))
    runs = F.zip_with(after, until, lambda a, b: F.slice(lines, a + 2, b - a - 1))
    return (
        docs.join(dropped, same, "left")
        .withColumn("_lines", split_lines(F.col("text")))
        .select(
            "doc_id",
            F.size(lines).cast("long").alias("n_lines"),
            F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_dropped"),
            F.when(gone.isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(F.flatten(runs), "\n")).alias("text"),
        )
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses, and the SHA-256 hash of the text that is left."""
    return drop_repeated_lines(load(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


#: The same result for DuckDB.
REPEATED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key FROM keyed WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT doc_id) >= 10
), marked AS (
    SELECT keyed.*, repeated.key IS NOT NULL AS dropped FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
