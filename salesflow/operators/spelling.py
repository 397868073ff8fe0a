"""Fuzzy matching of strings within edit distance 1, without pairwise comparison.

A pattern is a string with a span of characters masked out. Each string also generates the patterns
it would have if it were one character longer. Two distinct strings are one edit apart if and only
if they share a pattern with a single masked character, in which case they also share every pattern
with a wider span around it. Wide spans are matched first, and only the shared ones are checked
character by character.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    least,
    left,
    length,
    lit,
    right,
    sequence,
    sqrt,
    xxhash64,
)

from salesflow.operators.joins import lookup_join
from salesflow.storage.scratch import stage


def one_edit_links(
    df: DataFrame, node_col: str, text_col: str, block: str
) -> DataFrame:
    """Return edges (a, b) between nodes with the same blocking key and text within edit distance 1.

    An edit inserts, deletes or replaces one code point. Nodes that all match each other are linked
    only to the smallest of them, which gives the same connectivity as linking all pairs while
    keeping the edge count linear in the input size. Text values must not be empty or null.
    """
    df = df.select(
        col(node_col).alias("node"),
        col(block).alias("block"),
        col(text_col).alias("text"),
    )
    spellings = stage(
        df.groupBy("block", "text").agg(
            F.min("node").alias("a"), F.max("node").alias("last")
        )
    )
    duplicates = spellings.filter("a <> last").drop("last")
    exact_matches = lookup_join(df, duplicates, ["block", "text"], "inner").selectExpr(
        "a", "node AS b"
    )
    return exact_matches.union(_link_similar_spellings(spellings.drop("last")))


def _link_similar_spellings(spellings: DataFrame) -> DataFrame:
    spans = _split_into_spans(spellings).withColumn(
        "pattern", _masked_text_hash(col("start"), col("end"))
    )
    shared_patterns = stage(
        spans.groupBy("pattern").count().filter("count > 1").select("pattern")
    )
    position = col("letter")
    # Spellings in a window partition differ by one code point, so the alphabet bounds its size.
    # Two 64-bit hashes give 128 bits, making collisions between patterns negligible.
    pattern_window = Window.partitionBy(
        *(_masked_text_hash(position, position + 1, seed) for seed in (1, 2))
    )
    return (
        lookup_join(spans, shared_patterns, ["pattern"], "left_semi")
        .withColumn("letter", explode(sequence("start", col("end") - 1)))
        .select("a", F.min("a").over(pattern_window).alias("b"))
        .filter("a <> b")
    )


def _split_into_spans(spellings: DataFrame) -> DataFrame:
    """Split each string of length n into spans about sqrt(n) wide, for lengths n and n + 1."""
    text_length = length("text")
    pattern_length = col("length")
    width = ceil(sqrt(pattern_length)).cast("int")
    return (
        spellings.withColumn("length", explode(array(text_length, text_length + 1)))
        .withColumn("start", explode(sequence(lit(0), pattern_length - 1, width)))
        .withColumn("end", least(col("start") + width, pattern_length))
    )


def _masked_text_hash(start: Column, end: Column, seed: int = 0) -> Column:
    """Hash the text as a pattern of `length` characters with positions [`start`, `end`) masked."""
    prefix = left("text", start)
    suffix = right("text", col("length") - end)
    return xxhash64(lit(seed), "block", "length", start, prefix, suffix)
