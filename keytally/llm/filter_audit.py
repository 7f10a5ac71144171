"""How the filters of a corpus overlap, and what each removes depending on their order.

Each filter has a table of the documents that fail it. What a filter removes after some
others is what is left of its table once the tables of those others are taken away, by
anti-joins on the document. All 16 sets of others are taken away together: a row is
repeated for each set, and one anti-join per filter drops it from the sets that have the
filter. The order within a set doesn't matter, so the steps of all orders follow from these.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytally.session import ensure_checkpoint_dir, fresh_path


def is_copy(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (row, doc_id, digest) whose text a smaller id has too."""
    # A null id has no order: it is neither smaller nor a copy.
    named = docs.where(F.col("doc_id").isNotNull())
    first = named.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return named.join(first, ["digest", "doc_id"], "left_anti")


def failing_tables(docs: DataFrame, filters: Mapping[str, Column], copies: str, part: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Reads the texts once and stores, under ``path``, a table of all documents (row,
    doc_id, part) and, in a folder for each filter, one of its failing rows (row, filter);
    returns both."""
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        text.alias("text"),
    ).select(
        "row",
        "doc_id",
        "part",
        F.sha2(F.col("text").cast("binary"), 256).alias("digest"),
        F.array_compact(F.array(*[F.when(fails, name) for name, fails in filters.items()])).alias("fails"),
    )
    found.write.parquet(f"{path}/documents")
    found = spark.read.schema(found.schema).parquet(f"{path}/documents")
    failing = found.select("row", F.explode("fails").alias("filter"))
    failing = failing.union(is_copy(found).select("row", F.lit(copies)))
    failing.write.partitionBy("filter").parquet(f"{path}/failing")
    return found.select("row", "doc_id", "part"), spark.read.schema("row long, filter string").parquet(f"{path}/failing")


def removals(docs: DataFrame, failing: DataFrame, names: str) -> DataFrame:
    """Documents that each filter removes after each set of other filters. Columns: part,
    filter, before (the set, one bit for each of ``names`` in order), removed, good_lost
    and toxic_lost. ``docs`` has the columns row, part, good and toxic."""
    each = F.explode(F.array(*map(F.lit, names)))
    rows = docs.withColumn("filter", each).join(failing, ["row", "filter"], "left_semi").withColumn("before", F.lit(0))
    for n, name in enumerate(names):
        bit = F.lit(1 << n)
        sets = F.when(F.col("filter") == name, F.array("before")).otherwise(F.array("before", F.col("before") + bit))
        rows = rows.withColumn("before", F.explode(sets)).alias("a")
        gone = (F.col("a.row") == F.col("b.row")) & (F.col("a.before").bitwiseAND(bit) != 0)
        rows = rows.join(failing.where(F.col("filter") == name).select("row").alias("b"), gone, "left_anti")
    return rows.groupBy("part", "filter", "before").agg(
        F.count("*").alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost")
    )


def _steps(names: str) -> Column:
    """Every step of every order of the filters, as an array of structs."""
    bits = {name: 1 << n for n, name in enumerate(names)}
    steps = [
        F.struct(
            F.lit("".join(order)).alias("filter_order"),
            F.lit(step + 1).alias("step"),
            F.lit(name).alias("filter"),
            F.lit(sum(bits[own] for own in order[:step])).alias("before"),
            F.lit(sum(bits.values()) - bits[name]).alias("others"),
        )
        for order in permutations(names)
        for step, name in enumerate(order)
    ]
    return F.array(*steps)


def audit_filters(
    docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column], copies: str = "E", part: str = "lang", path: str | None = None
) -> DataFrame:
    """One row per part of the documents, order of the filters and step: part,
    filter_order, step, kept (documents after the step), removed (by it), redundant (fail
    its filter but went earlier), unique_fails (fail no other filter), good_lost and
    toxic_lost (removed ones that are labelled so) and shapley (what its filter removes,
    summed over all orders).

    ``filters`` maps a letter to a condition on the column ``text`` that a document fails
    if it is true; ``copies`` is the letter of one more filter, failed by texts that a
    smaller doc_id has too. A null text is empty and a null part is the empty string. Rows
    with a repeated id count each; a row with a null id is no copy and has no labels. Of
    several labels for one id, any that says good or toxic counts. No documents give no
    rows. The tables are kept under ``path``, by default a new folder in shared storage.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    every, failing = failing_tables(docs, filters, copies, part, path or fresh_path(spark, "filter-audit"))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    labelled = every.join(known, "doc_id", "left").select("row", "part", "good", "toxic")
    names = "".join([*filters, copies])
    # A few rows, read several times below.
    found = removals(labelled, failing, names).checkpoint()

    sizes = every.groupBy("part").agg(F.count("*").alias("n_docs"))
    steps = sizes.withColumn("_step", F.explode(_steps(names))).select("part", "n_docs", "_step.*")
    alone = found.where("before = 0").select("part", "filter", F.col("removed").alias("fails"))
    last = found.select("part", "filter", F.col("before").alias("others"), F.col("removed").alias("unique_fails"))
    joined = steps.join(found, ["part", "filter", "before"], "left").join(alone, ["part", "filter"], "left")
    joined = joined.join(last, ["part", "filter", "others"], "left").na.fill(0)
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return joined.select(
        "part",
        "filter_order",
        F.col("step").cast("int").alias("step"),
        (F.col("n_docs") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails",
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
