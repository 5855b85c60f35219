"""Find all id pairs whose texts are within edit distance 1, exactly and without a cross join.

Each text is expanded into patterns with a wildcard in place of one character, or between two.
Two distinct texts share a pattern if and only if they differ by one insertion, deletion or
substitution. Every candidate is therefore a match, and the cost scales with the output size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lodgelake.functions.columns import column
from lodgelake.sources.scratch import materialize

# Ids that share a text are split into tiles of about this size, and each tile is paired in its own task.
TILE_SIZE = 256


def within_one_edit(
    df: DataFrame, id_col: str, text_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return one row per pair `id_a` < `id_b` with matching texts, and their minimum edit `distance` (0 or 1)."""
    id_texts = df.select(
        column(id_col).alias("id"), column(text_col).alias("text")
    ).distinct()
    id_texts = materialize(
        id_texts.withColumn("text_key", xxhash64("text")), "texts"
    ).where(col("text") != "")
    id_counts = id_texts.groupBy("text_key").agg(count("*").alias("owners"))
    tile_counts = id_counts.select(
        "text_key", ceil(col("owners") / tile_size).alias("tiles")
    )

    exact_matches = id_counts.where(col("owners") > 1).select(
        "text_key", col("text_key").alias("partner_key")
    )
    key_pairs = _find_one_edit_pairs(
        id_texts.select("text_key", "text").distinct()
    ).unionByName(exact_matches)
    left = (
        id_texts.join(key_pairs, "text_key")
        .select(
            col("id").alias("asker"),
            col("text").alias("asked"),
            col("partner_key").alias("text_key"),
        )
        .join(tile_counts, "text_key")
        .select(
            "asker",
            "asked",
            "text_key",
            explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
        )
    )
    right = id_texts.join(tile_counts, "text_key").withColumn(
        "tile", pmod(xxhash64("id"), col("tiles"))
    )

    # Each tile fans out in the join, so its partitions must not be coalesced based on input size.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = left.repartition(num_partitions, "text_key", "tile").join(
        right.hint("merge"), ["text_key", "tile"]
    )
    # Computing the distance also filters out false matches caused by hash collisions.
    return (
        pairs.where(col("asker") != col("id"))
        .select(
            least("asker", "id").alias("id_a"),
            greatest("asker", "id").alias("id_b"),
            when(col("asked") == col("text"), 0)
            .otherwise(levenshtein("asked", "text", 1))
            .alias("distance"),
        )
        .where(col("distance") >= 0)
        .groupBy("id_a", "id_b")
        .agg(F.min("distance").alias("distance"))
    )


def _find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return the key pairs of texts one edit apart. A pattern matches at most one text per value of its wildcard."""
    # Even wildcard positions fall between characters; odd ones replace one. A pattern is the prefix and suffix around it.
    positions = texts.withColumn("hole", explode(sequence(lit(0), 2 * length("text"))))
    pattern_hash = expr(
        "xxhash64(left(text, hole div 2), substr(text, (hole + 3) div 2))"
    )
    patterns = positions.select("text_key", pattern_hash.alias("pattern"))
    # Spark estimates the size of the patterns from the far fewer texts, and would broadcast them without the hint.
    right = patterns.withColumnRenamed("text_key", "partner_key").hint("merge")
    return (
        patterns.join(right, "pattern")
        .where("text_key < partner_key")
        .drop("pattern")
        .distinct()
    )
