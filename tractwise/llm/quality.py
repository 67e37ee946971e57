"""Line-first text cleaning.

Web text goes bad line by line: a menu here, a row of symbols there. So every
line is judged by itself, failing lines are removed, and only a document that
loses too much of its text is rejected. Everything is a native expression over
one row, so the job is a single scan without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.llm.frames import GAP, without, words_of

#: Phrases of page furniture, matched in lines of at most MAX_FURNITURE_WORDS words.
FURNITURE = (
    r"(?i)\b(accept (all )?cookies|cookie (policy|settings)|privacy policy|terms of (use|service)"
    r"|enable javascript|skip to (main )?content|sign (in|up)|log ?in|subscribe (now|to our)"
    r"|share (this|on)|read more|click here|back to top|all rights reserved)\b"
)
MAX_FURNITURE_WORDS = 20

ADDED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "lost_share", "kept"]


def judged(line: Column) -> Column:
    """A line with its number of words and its signs, each found once."""
    signs = F.regexp_replace(line, r"[^#*$%&|<>{}!?»›•·]++", "")
    return F.struct(line.alias("text"), F.size(F.split(line, " ")).alias("words"), signs.alias("signs"))


def line_passes(line: Column) -> Column:
    """The rules of one judged line: punctuation, navigation, boilerplate.

    * punctuation: at most two symbols or exclamation or question marks per 5
      words, beyond two;
    * navigation: at most one menu separator per 5 words, beyond two;
    * boilerplate: no page-furniture phrase in a short line, and no line of 10
      or more words in which fewer than a fifth of them differ.
    """
    words = line["words"]
    many = F.length(line["signs"]) > 2
    noisy = many & (F.length(F.regexp_replace(line["signs"], "[|»›•·]", "")) * 5 > words * 2)
    menu = many & (F.length(F.regexp_replace(line["signs"], "[^|»›•·]", "")) * 5 > words)
    furniture = (words <= MAX_FURNITURE_WORDS) & line["text"].rlike(FURNITURE)
    monotone = (words >= 10) & (F.size(F.array_distinct(F.split(line["text"], " "))) * 5 < words)
    return ~(noisy | menu | furniture | monotone)


def _windows(words: Column) -> Column:
    """Every 3-word window as one long: hash above, position in the low bits; sorted."""
    return F.sort_array(
        F.transform(
            F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
            lambda w, i: F.call_function("shiftleft", F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), F.col("__bits")).bitwiseOR(i),
        )
    )


def _repeated_starts(words: Column, windows: Column) -> Column:
    """Starts of the windows that a text holds twice, in order, some of them twice.

    Equal windows lie side by side. They are compared by their words too, so an
    accidental hash match never counts.
    """
    span = F.col("__span")

    def at(x: Column) -> Column:
        return x.bitwiseAND(span - 1).cast("int")

    def equals(step: int):
        def same(x: Column, i: Column) -> Column:
            other = F.get(windows, i + step)
            equal = x.bitwiseXOR(other).between(F.lit(0), span)
            for k in range(3):
                equal = equal & (F.get(words, at(x) + k) == F.get(words, at(other) + k))
            return equal

        return same

    found = F.concat(F.filter(windows, equals(1)), F.filter(windows, equals(-1)))
    return F.sort_array(F.transform(found, at))


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = 0.4, min_words: int = 50) -> DataFrame:
    """Judge every line of every document and every document by what is left.

    Adds the text's counts, ``base_failed`` (under ``min_words`` words, or more
    than half of the words inside repeated 3-word windows), ``lost_share`` (part
    of the words' characters in removed lines) and ``kept``: not base_failed and
    at most ``max_lost`` lost. ``text`` becomes the lines that passed, in order.

    A null text has no words and no lines: it fails, and stays null. A line that
    repeats an earlier one is counted but not removed. Input columns named like an
    added one are replaced. Rows are independent, so repeated rows all return.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words, n = F.col("__words"), F.size("__words")
    counted = (
        without(docs, [*ADDED, "__words", "__bits", "__span", "__windows", "__starts", "__lines", "__good"])
        .withColumn("__words", words_of(F.col(text)))
        .withColumn("__bits", F.length(F.bin(F.size("__words").cast("long"))))
        .withColumn("__span", F.expr("shiftleft(1L, __bits)"))
        .withColumn("__windows", _windows(words))
        .withColumn("__starts", _repeated_starts(words, F.col("__windows")))
    )
    lines = F.filter(F.split(body, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = counted.withColumn("__lines", lines)
    gaps = F.transform(
        F.col("__starts"), lambda p, i: F.least(F.lit(3), F.coalesce(F.get(F.col("__starts"), i + 1) - p, F.lit(3)))
    )
    counted = counted.withColumn("__good", F.filter(F.transform("__lines", judged), line_passes)["text"]).select(
        *[F.col(f"`{c}`") for c in counted.columns if not c.startswith("__")],
        F.col("__lines"),
        F.col("__good"),
        n.cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]++", "")).cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(gaps, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_repeat_words"),
    )
    chars = lambda lines: F.length(F.regexp_replace(F.array_join(lines, " "), GAP, ""))
    lost = F.when(F.col("word_chars") > 0, 1 - chars(F.col("__good")) / F.col("word_chars")).otherwise(F.lit(0.0))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        counted.withColumn("base_failed", failed)
        .withColumn("lost_share", lost)
        # rand() is never below 0. It keeps a filter on this column from being moved below the
        # steps above, where their expressions would be nested and run again for every word.
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost) & (F.rand(0) >= 0))
        .withColumn(text, F.when(F.col(text).isNotNull(), F.array_join("__good", "\n")))
        .drop("__lines", "__good")
    )
