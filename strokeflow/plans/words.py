"""Word splitting and counting over document texts.

Words are maximal runs of characters other than space, tab, carriage return
and line feed. Other white space (such as a no-break space) and punctuation
stay inside words; case and Unicode form are kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strokeflow.sources.tables import read_table

# The characters that separate words: space, tab, carriage return, line feed.
WORD_SEPARATORS = "[ \\t\\r\\n]+"


def split_words_col(text: Column | str) -> Column:
    """The words of a text in order; an empty array for no words, null for null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(c, WORD_SEPARATORS, -1), "")


def word_counts_of(texts: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of each word over all texts; a partial aggregate per word,
    so very common words cost one partial count per partition."""
    words = texts.select(F.explode(split_words_col(text)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def split_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", split_words_col("text").alias("words"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_counts_of(read_table(spark, tables_dir, "documents"))


WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '[ \\t\\r\\n]+')) AS word FROM documents)
WHERE word <> '' GROUP BY word
"""

SPLIT_WORDS_SQL = """
SELECT doc_id, list_filter(regexp_split_to_array(text, '[ \\t\\r\\n]+'), lambda w: w <> '') AS words FROM documents
"""
