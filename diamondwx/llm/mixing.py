"""Mix sources to target weights, repeating documents up to a maximum number of epochs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diamondwx.llm.stored import stored
from diamondwx.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Parts of a source that are taken or left together; one at most is taken in part.
PARTS = 4096


def word_count(text: Column) -> Column:
    """Words of a text as a long; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _part(seed: int, id_column: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(PARTS)).cast("int")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, epochs: float) -> DataFrame:
    """Each source's target: its weight's part of ``share`` times all sizes, at most ``epochs`` times its own.

    sizes has source and source_size. Weights go to the sources by name, nulls last, and
    start again when used up. What a capped source can't take is shared out by weight among
    the others. Sources are capped in order of size per weight, so one running sum finds them all.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    everything = Window.partitionBy()
    tight_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = tight_first.rowsBetween(Window.unboundedPreceding, -1)

    def earlier(column: str) -> Column:
        return F.coalesce(F.sum(column).over(before), F.lit(0.0))

    left_over = F.greatest(F.col("total") - earlier("cap"), F.lit(0.0)) / (F.col("all_weights") - earlier("weight"))
    capped = F.when(F.col("is_capped"), F.col("cap")).otherwise(0.0)
    free = F.when(F.col("is_capped"), 0.0).otherwise(F.col("weight"))
    level = (F.col("total") - F.sum(capped).over(everything)) / F.sum(free).over(everything)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn.cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(epochs)))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("all_weights", F.sum("weight").over(everything))
        .withColumn("is_capped", left_over * F.col("weight") >= F.col("cap"))
        .withColumn("target", F.when(F.col("is_capped"), F.col("cap")).otherwise(F.col("weight") * level))
        .select("source", "source_size", "target")
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    epochs: float = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """All rows of documents with how many of their words the mix takes.

    Adds size (words), source_size, target (words due from the source), repeats (whole
    copies) and taken (words with repeats; what exceeds whole copies is a part of the text).
    Columns of these names are replaced. A source's documents fall into parts by a seeded
    hash of their ids; a run of parts gets one copy more than the rest and the part where it
    ends a fraction of one, so the source meets its target but for rounding. Reruns agree.
    Null sources form a source of their own, null texts have size 0, repeated rows are
    documents of their own, and an empty table stays empty. Nothing is taken of a source
    without words.
    """
    own = ["size", "source_size", "target", "repeats", "taken"]
    sized = documents.select(
        F.struct(documents.drop(*own)["*"]).alias("row"),
        word_count(F.col(text_column)).alias("size"),
        _part(seed, id_column).alias("part"),
        F.col(source_column).alias("source"),
    )
    parts = stored(
        sized.groupBy("source", "part").agg(F.sum("size").alias("size")),
        "mixing-parts",
    )
    targets = source_targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, epochs)

    in_order = Window.partitionBy("source").orderBy("part")
    before = F.col("reached") - F.col("size")
    ends_here = (before <= F.col("extra")) & (F.col("extra") < F.col("reached"))
    plan = stored(
        parts.withColumn("reached", F.sum("size").over(in_order))
        .join(targets.withColumnRenamed("source", "planned"), F.col("source").eqNullSafe(F.col("planned")))
        .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))
        .groupBy("planned", "source_size", "target", "whole", "extra")
        .agg(
            F.min(F.when(ends_here, F.col("part"))).alias("edge"),
            F.min(F.when(ends_here, F.try_divide(F.col("extra") - before, "size"))).alias("fraction"),
        ),
        "mixing-plan",
    )

    partial = F.when(F.col("part") == F.col("edge"), F.round(F.col("fraction") * F.col("size"))).otherwise(0)
    one_more = F.when((F.col("extra") > 0) & (F.col("part") < F.coalesce("edge", F.lit(PARTS))), 1).otherwise(0)
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("planned")))
        .withColumn("repeats", F.col("whole") + one_more)
        .withColumn("taken", F.col("repeats") * F.col("size") + partial.cast("long"))
        .select("row.*", *own)
    )


def repeat_documents(mixed: DataFrame, text_column: str = "text") -> DataFrame:
    """The texts that the mix takes: a row for each copy, the last one cut where its words end.

    Returns the columns of mixed; documents of which nothing is taken are left out.
    """
    rest = F.col("taken") - F.col("repeats") * F.col("size")
    # Possessive repetition runs as a loop; any other would need stack space for each word.
    one_word = r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"
    first_words = F.concat(F.lit(one_word), F.col("_rest").cast("string"), F.lit("}+"))
    copies = F.sequence(F.lit(1), (F.col("repeats") + F.when(F.col("_rest") > 0, 1).otherwise(0)).cast("int"))
    is_part = F.col("_copy") > F.col("repeats")
    return (
        mixed.withColumn("_rest", rest)
        .where("repeats > 0 or _rest > 0")
        .withColumn("_copy", F.explode(copies))
        .withColumn(
            text_column, F.when(is_part, F.regexp_substr(text_column, first_words)).otherwise(F.col(text_column))
        )
        .select(*mixed.columns)
    )


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix takes that is half as large again as all documents."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(documents).select("doc_id", "size", "source_size", "target", "taken")
