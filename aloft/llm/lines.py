"""Recurring lines across documents, by a tree of line templates.

As in log parsing, a line goes down a tree of fixed depth: first by its number
of words, then by its leading words, where words with digits count as
variable.  The rest of the line is cut into a few parts, and a template leaves
one part open.  Lines that follow one path and agree in all other parts share
a template, whatever stands in the open one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.llm.common import read_table, written
from aloft.llm.simhash import near_duplicate_groups

LEADING_WORDS = 3
PARTS = 4
# Lines of fewer words are compared as they are, without open words: in scripts
# without spaces one "word" may be a whole sentence.
MIN_WORDS = 3
# Such lines with fewer letters are brackets, rules and numbers, which are part of the text.
MIN_LETTERS = 4
MIN_DOCS = 5
# A document with more than this share of its characters in recurring lines may
# itself be a copy, so near-duplicates among such documents count once.
COPIED_SHARE = 0.5


def template_keys(line: Column, leading: int = LEADING_WORDS, parts: int = PARTS, min_words: int = MIN_WORDS) -> Column:
    """Keys of the templates that a line fits: the line with variable words open, then with one part open each.

    A line of under ``min_words`` words has one key, for the line as it is, or none if it has under ``MIN_LETTERS`` letters.
    """
    masked = F.regexp_replace(line, r"\S*[0-9]\S*", "<*>")
    words = F.filter(F.split(masked, r"\s+"), lambda w: w != "")

    def keys(words: Column) -> Column:
        n, step = F.size(words), F.ceil((F.size(words) - leading) / parts).cast("int")
        path = F.array_join(F.slice(words, 1, leading), " ")

        def open_part(i: int) -> Column:
            low = leading + i * step
            return F.xxhash64(n, path, F.lit(i), F.array_join(F.slice(words, leading + 1, i * step), " "),
                              F.array_join(F.slice(words, low + step + 1, n), " "))

        whole = F.xxhash64(n, F.array_join(words, " "))
        return F.when((n < min_words) & line.rlike(rf"(\p{{L}}\P{{L}}*){{{MIN_LETTERS}}}"), F.array(F.xxhash64(F.trim(line)))).when(
            n < min_words, F.array().cast("array<bigint>")).when(
            n < leading + 2 * parts, F.array(whole)).otherwise(F.array(whole, *map(open_part, range(parts))))

    return F.element_at(F.transform(F.array(words), keys), 1)


def drop_recurring_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_docs: int = MIN_DOCS,
                         copied_share: float = COPIED_SHARE) -> DataFrame:
    """``docs`` without the lines whose template recurs in at least ``min_docs`` documents.

    Documents that consist mostly of recurring lines may be copies of each
    other.  Near-duplicates among them count as one document, so a group of
    copies keeps its text; but lines that recur elsewhere are dropped from them
    too.  A line that too few other documents hold stays in one document, so
    that no text is lost where copies differ too much to be grouped.  Lines of under
    ``MIN_WORDS`` words and ``MIN_LETTERS`` letters stay.  Null and empty texts stay as they are, and a
    text that loses all lines becomes empty.  Every row and column is kept;
    equal rows are treated alike and count once each.
    """
    # Rows are known by id and text, as ids may be null or repeat.
    row = F.xxhash64(F.col(doc_id), F.col(text))
    per_doc = docs.where(F.length(text) > 0).select(row.alias("row"), F.length(text).alias("chars"), F.transform(
        F.split(F.col(text), "\n"), lambda line, i: F.struct(
            i.alias("at"), F.length(line).alias("chars"), template_keys(line).alias("keys"))).alias("lines"))
    per_doc = written(per_doc, "line-keys")
    # Within a document a key counts once, so plain counts are counts of documents.
    # Key lists are written before they are joined, so that adaptive execution can split a very common key.
    recurring = written(per_doc.select(F.explode(F.array_distinct(F.flatten("lines.keys"))).alias("key"))
                        .groupBy("key").count().where(F.col("count") >= min_docs).select("key"), "recurring-keys")
    lines = per_doc.select("row", F.col("chars").alias("doc_chars"), F.explode("lines").alias("line")) \
        .select("row", "doc_chars", "line.at", "line.chars", F.explode("line.keys").alias("key"))
    # Lists of keys and lines grow with the corpus, so none is broadcast.
    found = written(lines.join(recurring.hint("merge"), "key"), "recurring-lines")
    copied = found.groupBy("row", "at").agg(F.first("chars").alias("chars"), F.first("doc_chars").alias("doc_chars")) \
        .groupBy("row").agg((F.sum("chars") > copied_share * F.first("doc_chars")).alias("copied"))
    copied = written(copied.where("copied").select(F.col("row").alias("copied_row")), "copied-rows")
    texts = docs.select(row.alias("row"), F.col(text).alias("text")).join(copied, F.col("row") == F.col("copied_row"), "left_semi")
    groups = near_duplicate_groups(texts, "row", "text").select(F.col("doc_id").alias("row"), "component_id").distinct()
    counted = found.select("row", "key").distinct().join(groups, "row", "left") \
        .groupBy("key", F.coalesce("component_id", "row").alias("unit")).agg(
            F.min("row").alias("row"), F.max(F.col("component_id").isNull().cast("int")).alias("other"))
    boilerplate = written(counted.groupBy("key").agg(
        F.count("unit").alias("units"), F.sum("other").alias("others"), F.min("row").alias("first_row"))
        .where(F.col("units") >= min_docs)
        .select("key", F.when(F.col("others") < min_docs, F.col("first_row")).alias("kept_row")), "boilerplate-keys")
    dropped = found.join(boilerplate.hint("merge"), "key").where("kept_row is null or kept_row <> row").groupBy("row").agg(
        F.collect_set("at").alias("__dropped")).withColumnRenamed("row", "__row")
    kept = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda _, i: ~F.array_contains("__dropped", i)), "\n")
    return docs.join(dropped.hint("merge"), row == F.col("__row"), "left").withColumn(
        text, F.when(F.col("__dropped").isNull(), F.col(text)).otherwise(kept)).drop("__row", "__dropped")


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its recurring lines dropped, and the number of characters that went."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.length("text").alias("chars"))
    return drop_recurring_lines(docs).select(
        "doc_id", "text", (F.col("chars") - F.length("text")).alias("dropped_chars"))
