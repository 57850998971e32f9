"""Benchmark decontamination by template matching, in DataFrame functions only.

Numbers, the units after them, and names become typed placeholders, so a
question with other values still has the same template.  Windows of template
words are joined by hash, and those that lie in one place make an alignment.
Where it has placeholders, the values in the document must map one-to-one to
the values in the benchmark item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterscope.llm.text import materialize

WINDOW = 6
TOLERANCE = 8  # words put in or left out within one copy
SHARE = 0.5
BROADCAST_ROWS = 200_000

# Placeholders are control characters that mark the value behind them.
NUMBER, NAME, UNIT = "\x01", "\x02", "\x03"
UNITS = ("mm|cm|dm|m|km|in|ft|yd|mi|miles?|met(?:er|re)s?|kg|g|mg|t|lbs?|oz|l|ml|s|sec(?:ond)?s?|min(?:ute)?s?|h|hours?|days?|weeks?|"
         "months?|years?|kmh|mph|hz|w|kw|v|a|j|kj|cal|kcal|n|pa|c|f|k|percent|dollars?|cents?|euros?|usd|eur|gbp")
NUMBER_PATTERN = r"([0-9](?<![\p{L}0-9][0-9])[0-9]*)"
UNIT_PATTERN = rf"({NUMBER}[0-9]* +){NAME}?({UNITS})(?![\p{{L}}\p{{N}}])"
# A capitalised word that does not begin a sentence.
NAME_PATTERN = r"(\p{Lu}(?<=[\p{L}\p{N},;] \p{Lu})\p{L}*)"
SEPARATOR = r"[\s!-/:-@\[-`{-~]+"  # white space and ASCII punctuation


def marked_words(text: Column) -> Column:
    """The words of a text in lower case; numbers, units and names have their placeholder in front."""
    named = F.regexp_replace(F.coalesce(text, F.lit("")), NAME_PATTERN, f"{NAME}$1")
    numbered = F.regexp_replace(named, NUMBER_PATTERN, f" {NUMBER}$1 ")
    marked = F.lower(F.regexp_replace(numbered, f"(?i){UNIT_PATTERN}", f"$1{UNIT}$2"))
    return F.filter(F.split(marked, SEPARATOR), lambda w: w != "")


def is_slot(word: Column) -> Column:
    return word < "\x04"


def with_windows(texts: DataFrame, columns: list[str], lengths: list[int]) -> DataFrame:
    """``columns``, n_words, pos, length and hash of every window of words of the given lengths.

    A window with names has a second hash, of the same words with names as plain
    words: in capitals every word looks like a name.
    """
    template = F.transform("words", lambda w: F.xxhash64(F.when(is_slot(w), F.substring(w, 1, 1)).otherwise(w)))
    plain = F.transform("words", lambda w: F.xxhash64(
        F.when(w.startswith(NAME), F.ltrim(w, F.lit(NAME))).when(is_slot(w), F.substring(w, 1, 1)).otherwise(w)))
    hashed = (texts.select(*columns, marked_words(F.col("text")).alias("words"))
              .select(*columns, F.size("words").alias("n_words"), template.alias("template"), plain.alias("plain")))

    def of(length: int) -> Column:
        return F.when(F.col("n_words") >= length, F.transform(F.sequence(F.lit(0), F.col("n_words") - length), lambda i: F.struct(
            i.alias("pos"), F.lit(length).alias("length"), F.xxhash64(F.slice("template", i + 1, F.lit(length))).alias("hash"),
            F.xxhash64(F.slice("plain", i + 1, F.lit(length))).alias("plain_hash")))).otherwise(F.array())

    each = hashed.select(*columns, "n_words", F.inline(F.concat(*map(of, lengths)) if len(lengths) > 1 else of(lengths[0])))
    hashes = F.when(F.col("hash") == F.col("plain_hash"), F.array("hash")).otherwise(F.array("hash", "plain_hash"))
    return each.select(*columns, "n_words", "pos", "length", F.explode(hashes).alias("hash"))


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """(doc_id, text_hash, item_id, share): benchmark items of which a document holds a large part.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  ``share`` is
    the least part of an item's words that must recur in one place, in runs of
    at least WINDOW words; a shorter item must recur whole.  Null and empty
    texts match nothing.  Repeated rows give one result; ``text_hash``
    (xxhash64 of the text) tells rows with one doc_id apart.
    """
    items = (benchmark.filter("item_id is not null").dropDuplicates(["item_id", "text"])
             .select("item_id", F.xxhash64("text").alias("item_hash"), "text"))
    item_windows = (with_windows(items, ["item_id", "item_hash"], list(range(1, WINDOW + 1)))
                    .filter(F.col("length") == F.least("n_words", F.lit(WINDOW))).withColumnRenamed("pos", "item_pos"))
    lengths = [r.length for r in item_windows.groupBy("length").count().collect()]
    if item_windows.count() <= BROADCAST_ROWS:  # a few megabytes; more are joined by a shuffle
        item_windows = F.broadcast(item_windows)
    key, item = ["doc_id", "text_hash"], ["item_id", "item_hash", "n_words"]
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    doc_windows = with_windows(texts, key, sorted(lengths) or [WINDOW]).drop("n_words")
    matches = materialize(doc_windows.join(item_windows, ["hash", "length"]).select(
        *key, *item, "length", "item_pos", (F.col("pos") - F.col("item_pos")).alias("shift")), "template-matches")

    # An alignment lays the item over the document at one shift; words put in or left out join neighbouring shifts.
    covered = F.array_distinct(F.flatten(F.transform("starts", lambda s: F.sequence(s, s + F.col("length") - 1))))
    shifts = (matches.groupBy(*key, *item, "length", "shift").agg(F.collect_set("item_pos").alias("starts"))
              .select(*key, *item, "shift", covered.alias("covered")))
    places = F.array(F.struct(F.lit(0).alias("kind"), F.col("shift").cast("long").alias("at")),
                     *(F.struct(F.lit(k).alias("kind"), F.floor((F.col("shift") + k * TOLERANCE) / (2 * TOLERANCE)).alias("at")) for k in (1, 2)))
    parts = (shifts.select("*", F.explode(places).alias("place")).groupBy(*key, *item, "place")
             .agg(F.sort_array(F.collect_list(F.struct(F.size("covered").alias("n"), "shift", "covered")), asc=False).alias("parts"))
             .filter(F.aggregate("parts", F.lit(0), lambda n, p: n + p["n"]) >= share * F.col("n_words")))
    # For every word of the item, the shift of the longest part that covers it.
    path = F.transform(F.sequence(F.lit(0), F.col("n_words") - 1), lambda i: F.get(
        F.filter("parts", lambda p: F.array_contains(p["covered"], i)), F.lit(0))["shift"])
    found = materialize(parts.withColumn("path", path).withColumn("share", F.size(F.filter("path", lambda s: s.isNotNull())) / F.col("n_words"))
                        .filter(F.col("share") >= share).select(*key, *item, "path", "share", F.col("parts")[0].alias("main")), "alignments")

    # Written out, so that the words are made once and not for each use.
    both = (found.join(items.select("item_id", "item_hash", marked_words(F.col("text")).alias("item_words")), ["item_id", "item_hash"])
            .join(texts.toDF("__id__", "__hash__", "text"), F.col("doc_id").eqNullSafe(F.col("__id__")) & (F.col("text_hash") == F.col("__hash__")))
            .select(*key, "item_id", "share", "path", "main", "item_words", marked_words(F.col("text")).alias("doc_words")))
    both = materialize(both, "aligned-words")

    def facing(word: Column, i: Column) -> Column:
        """{a, b, slot}: a word of the item and the one that the document has in its place, if that counts."""
        shift = F.get("path", i)
        main = F.get("doc_words", i + F.col("main.shift"))
        inside = (i > F.array_min("main.covered")) & (i < F.array_max("main.covered"))
        other = F.when(shift.isNotNull(), F.get("doc_words", i + shift)).when(inside & word.startswith(NAME) & main.startswith(NAME), main)
        value = lambda w: F.translate(w, NUMBER + NAME + UNIT, "")
        return F.struct(value(word).alias("a"), value(other).alias("b"), is_slot(word).alias("slot"))

    aligned = both.withColumn("facing", F.filter(F.transform("item_words", facing), lambda p: p["b"].isNotNull()))
    slots = aligned.withColumn("slots", F.array_distinct(F.filter("facing", lambda p: p["slot"])))
    one_to_one = [F.size("slots") == F.size(F.array_distinct(F.col(f"slots.{side}"))) for side in "ab"]
    worded = F.exists("facing", lambda p: ~p["slot"]) | F.forall("slots", lambda p: p["a"] == p["b"])  # bare numbers must be the same
    return slots.filter(one_to_one[0] & one_to_one[1] & worded).groupBy(*key, "item_id").agg(F.max("share").alias("share"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a large part of a benchmark item."""
    found = contaminated(docs, benchmark).select("doc_id", "text_hash").distinct()
    return docs.join(found, docs.doc_id.eqNullSafe(found.doc_id) & (F.xxhash64(docs.text) == found.text_hash), "left_anti")
