"""Which operator a name or a line belongs to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.text import fold_accents, fold_accents_lower, input_value


def name_words(name: str) -> Column:
    """The words of a name, lower-cased and without accents or punctuation."""
    words = F.split(fold_accents_lower(name), r"[^\p{L}\p{N}]+")
    return F.filter(words, lambda w: w != "")


def word_runs(words: Column) -> Column:
    """Every unbroken run of words, joined by blanks; ``words`` must not be empty."""
    def from_word(i: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(words) - i + 1), lambda n: F.array_join(F.slice(words, i, n), " "))
    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), F.size(words)), from_word)))


def operator_name_link(catalog: DataFrame, companies: DataFrame) -> DataFrame:
    """Link each operator name of the catalog to its code in the directory.

    Two names fit if all words of one stand in the other in one run; the longest
    fit wins, and a tie between codes is ``ambiguous``.  A fit makes one name equal
    to a run of the other, so it is found by joins on equal text.
    """
    names = catalog.select("company_name").distinct()
    ours = names.withColumn("_words", name_words("company_name")).where(F.size("_words") > 0)
    theirs = (companies.where(F.col("company_reference_code").isNotNull())
              .select(F.col("company_reference_code").alias("_code"), name_words("company_name").alias("_words"))
              .where(F.size("_words") > 0).distinct())

    def whole(df: DataFrame, column: str) -> DataFrame:
        return df.select(column, F.array_join("_words", " ").alias("_text"), F.size("_words").alias("_length"))

    def runs(df: DataFrame, column: str) -> DataFrame:
        return df.select(column, F.explode(word_runs(F.col("_words"))).alias("_text"))

    columns = ["company_name", "_code", "_length"]
    fits = (whole(ours, "company_name").join(runs(theirs, "_code"), "_text").select(*columns)
            .unionByName(runs(ours, "company_name").join(whole(theirs, "_code"), "_text").select(*columns)))
    best = fits.groupBy("company_name").agg(
        F.max(F.struct("_length", F.col("_code").alias("code")))["code"].alias("_high"),
        F.max(F.struct("_length", (-F.col("_code").cast("long")).alias("code")))["code"].alias("_low"))
    one = F.col("_high") == -F.col("_low")
    linked = names.join(best.withColumnRenamed("company_name", "_name"),
                        F.col("company_name").eqNullSafe(F.col("_name")), "left")
    return linked.select(
        "company_name", F.when(one, F.col("_high")).alias("company_reference_code"),
        F.when(one, "linked").when(F.col("_high").isNotNull(), "ambiguous").otherwise("unmatched").alias("status"))


def line_operator_history(pages: DataFrame) -> DataFrame:
    """Periods in which each line sign had one operator, from all its stored pages.

    Pages that name no operator are passed over.  Names are extracted before the
    shuffle, so no page text moves.
    """
    value = F.regexp_replace(input_value("html", "empresa", filled=True), r"^\s+|\s+$", "")
    named = pages.select("line_sign", "fetched_at", "page_id", F.lower(fold_accents(value)).alias("operator_name"))
    at_once = (named.where(F.col("operator_name").isNotNull()).groupBy("line_sign", "fetched_at")
               .agg(F.max(F.struct("page_id", "operator_name"))["operator_name"].alias("operator_name")))
    sign = Window.partitionBy("line_sign").orderBy("fetched_at")
    starts = (at_once.withColumn("_before", F.lag("operator_name").over(sign))
              .where(~F.col("operator_name").eqNullSafe(F.col("_before"))))
    return starts.select("line_sign", "operator_name", F.col("fetched_at").alias("valid_from"),
                         F.lead("fetched_at").over(sign).alias("valid_to"))
