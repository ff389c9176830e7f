"""Answered questions with much the same title as one that waits for an answer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpling.plans.expertise import first_rows
from dumpling.session import materialize


def title_words(title) -> F.Column:
    """The different runs of letters and digits of a title, lower-cased."""
    return F.array_distinct(F.regexp_extract_all(F.lower(title), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))


def _keys(titles: DataFrame, least: float, waits: bool) -> DataFrame:
    """Keys of titles such that two titles share one if their likeness is ``least`` or more.

    Both sizes tell how many words two titles must have in common, and so how many of its rarest words a title can
    spend before two of the common ones have come. A key is both sizes and two of these words, or one where one is enough.
    """
    size = F.size("words")
    sized = titles.select("title", "words", F.explode(F.sequence(F.ceil(size * least - 1e-9), F.floor(size / least + 1e-9)).cast("array<int>")).alias("other"))
    common = F.ceil((size + F.col("other")) * (least / (1 + least)) - 1e-9).cast("int")
    sized = sized.withColumn("rare", F.slice("words", 1, size - common + F.least(common, F.lit(2))))
    sizes = [size, F.col("other")] if waits else [F.col("other"), size]
    pairs = F.transform("rare", lambda one, i: F.transform(F.slice("rare", i + 2, F.size("rare")), lambda two: F.xxhash64(*sizes, one, two)))
    keys = F.when(common > 1, F.flatten(pairs)).otherwise(F.transform("rare", lambda one: F.xxhash64(*sizes, one)))
    return sized.select("title", F.explode(keys).alias("key"))


def alike_titles(waiting: DataFrame, solved: DataFrame, least: float) -> DataFrame:
    """All pairs of a waiting and a solved title with a likeness of ``least`` or more: title, other and Likeness.

    Both tables hold a number (title) and different words, rarest first (words).
    """
    pairs = _keys(waiting, least, True).join(_keys(solved, least, False).withColumnRenamed("title", "other"), "key").select("title", "other").distinct()
    pairs = pairs.join(waiting.select("title", "words"), "title").join(solved.select(F.col("title").alias("other"), F.col("words").alias("others")), "other")
    common = F.size(F.array_intersect("words", "others"))
    return pairs.select("title", "other", (common / (F.size("words") + F.size("others") - common)).alias("Likeness")).where(F.col("Likeness") >= least)


def answered_elsewhere(posts: DataFrame, k: int = 5, least: float = 0.5) -> DataFrame:
    """For each open question without an answer, up to ``k`` answered ones whose titles share enough of their words.

    Likeness is the share of common words among all of both titles. Titles with the same words count as
    one, so copies don't multiply. Very similar titles are looked for first, and less similar ones
    only for titles that have fewer than ``k`` by then; none is missed.
    """
    answered = posts.where("PostTypeId = 2 and ParentId is not null").select(F.col("ParentId").alias("Id"), F.lit(True).alias("answered")).distinct()
    asked = posts.where("PostTypeId = 1").select("Id", "ClosedDate", F.array_sort(title_words("Title")).alias("text")).dropDuplicates(["Id"]).where("size(text) > 0")
    asked = materialize(asked.join(answered, "Id", "left"))
    waiting = asked.where("answered is null and ClosedDate is null").select("Id", "text")
    solved = first_rows(asked.where("answered").select("Id", "text"), "text", [F.asc("Id")], k, "n").groupBy("text").agg(F.collect_list("Id").alias("ids"))

    # A title is known by the smallest Id that has it.
    titles = waiting.groupBy("text").agg(F.min("Id").alias("title"), F.lit(None).cast("array<bigint>").alias("ids")).union(solved.select("text", F.array_min("ids"), "ids"))
    held = titles.select("title", F.explode("text").alias("word"))
    rarest = held.join(held.groupBy("word").agg(F.count("*").alias("df")), "word").groupBy("title").agg(F.array_sort(F.collect_list(F.struct("df", "word")))["word"].alias("words"))
    titles = materialize(titles.join(rarest, "title"))
    left, solved = titles.where("ids is null").select("title", "text", "words"), titles.where("ids is not null")

    done = []
    for bound in [*(b for b in (0.7, 0.6) if b > least), least]:
        pairs = alike_titles(left, solved, bound).join(solved.select(F.col("title").alias("other"), "ids"), "other")
        found = pairs.select("title", "Likeness", F.explode("ids").alias("AnsweredId"))
        found = materialize(first_rows(found, "title", [F.desc("Likeness"), F.asc("AnsweredId")], k, "Position"))
        full = found.where(F.col("Position") == k).select("title")
        done.append(found if bound == least else found.join(full, "title", "left_semi"))
        left = left.join(full, "title", "left_anti")
    named = waiting.join(titles.where("ids is null").select("text", "title"), "text")
    return named.join(reduce(DataFrame.union, done), "title").select("Id", "Position", "AnsweredId", "Likeness")
