"""Line dedup: remove passages of three or more lines that stood earlier in the corpus.

DataFrame and SQL work only. Lines without a word neither form windows nor are
removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.session import materialize

_SPACES = r"concat(' ', char(9), char(10), char(11), char(12), char(13))"

# One entry for each three consecutive lines with words: two hashes (96 bits together) and the lines' positions.
_WINDOWS = f"""
transform(array(filter(transform(split(text, '\\n'), (l, i) -> struct(l AS l, i AS i)), x -> btrim(x.l, {_SPACES}) != '')), x ->
  CASE WHEN size(x) < 3 THEN array() ELSE
    transform(slice(x, 1, size(x) - 2), (a, i) -> struct(
      xxhash64(a.l, x[i + 1].l, x[i + 2].l) AS h, hash(x[i + 2].l, x[i + 1].l, a.l) AS g,
      array(a.i, x[i + 1].i, x[i + 2].i) AS lines))
  END)[0]
"""


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Lines to remove: (doc_id, lines), the sorted positions covered by later occurrences of a window.

    Documents come in the order of doc_id, windows in the order of their lines;
    a later occurrence never takes lines of the first one of the same window, which it
    may overlap in its own document.
    """
    windows = materialize(
        documents.where("doc_id IS NOT NULL AND text IS NOT NULL")
        .select("doc_id", F.explode(F.expr(_WINDOWS)).alias("w"))
        .select("w.h", "w.g", "doc_id", "w.lines")
    )
    at = F.struct("doc_id", "lines")
    firsts = windows.groupBy("h", "g").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first != last")
    later = windows.join(firsts.select("h", "g", "first"), ["h", "g"]).where(at > F.col("first"))
    beyond = F.when(F.col("doc_id") == F.col("first.doc_id"), F.array_except("lines", "first.lines")).otherwise(F.col("lines"))
    covered = later.select("doc_id", F.explode(beyond).alias("line")).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    return covered.withColumn("lines", F.sort_array("lines"))


def dedup_lines(documents: DataFrame) -> DataFrame:
    """Documents without their repeated passages, and ``removed``, the positions of the lines taken out.

    Returns (row, text, removed) with the input row as a struct, so extra columns
    of any name pass through. Null texts and rows without doc_id stay as they are;
    rows that share a doc_id count as one document.
    """
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    found = rows.join(repeated_lines(documents), "doc_id", "left")
    kept = """
      CASE WHEN lines IS NULL THEN row.text ELSE
        transform(array(split(row.text, '\\n')), l ->
          array_join(transform(array_except(sequence(0, size(l) - 1), lines), i -> l[i]), '\\n'))[0]
      END"""
    return found.select("row", F.expr(kept).alias("text"), F.coalesce("lines", F.array().cast("array<int>")).alias("removed"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The same documents and columns, with text (and n_chars, if present) after line dedup."""
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return dedup_lines(documents).select(
        *(
            new[name].cast(kind).alias(name) if name in new else F.col("row").getField(name).alias(name)
            for name, kind in documents.dtypes
        )
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document after line dedup: doc_id, n_lines_removed and the text that is left."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(documents).select("row.doc_id", F.size("removed").alias("n_lines_removed"), "text")
