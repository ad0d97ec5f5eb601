"""Line-first cleaning: drop bad lines, then documents that lose too much text.

Everything is built-in functions on the text column: one pass over the table, no
shuffle.  Word statistics of the whole text come along, as most pipelines gate on
them as well.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
SPLIT = r"[\x20\x09-\x0D]+"
#: Lines that web templates repeat on every page.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|privacy policy|terms of (use|service)|cookie (policy|settings)|accept (all )?cookies"
    r"|licensed under|subscribe to our|sign (in|up) (now|here|to)|click here|enable javascript|skip to (main )?content)\b"
)
SENTENCE_END = "[.!?…。！？][\"'”’»)\\]]*\\s*$"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where lambdas use it repeatedly."""
    return F.transform(F.array(value), body)[0]


def without(text: Column, characters: str) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c)), characters, text)


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Number of words that lie in a ``width``-word window found twice or more."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def of_sorted(rows: Column) -> Column:
            same = lambda row, i: F.coalesce(F.get(rows, i)["h"] == row["h"], F.lit(False))
            again = F.filter(rows, lambda row, i: same(row, i - 1) | same(row, i + 1))
            return let(
                F.sort_array(F.transform(again, lambda row: row["i"])),
                lambda at: F.aggregate(
                    F.transform(at, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - p, F.lit(width)))),
                    F.lit(0),
                    lambda total, n: total + n,
                ),
            )

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(ordered, of_sorted))

    hashed = lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(width)))
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - width), hashed)
    return F.when(F.size(words) < width, 0).otherwise(let(windows, covered))


def good_line(line: Column) -> Column:
    """A line stays unless it reads like navigation, template text or symbol noise, or is
    a stub of under five words that doesn't end like a sentence."""
    size = F.size(F.split(F.trim(line), SPLIT))
    bare = F.length(without(line, SPACES))
    navigation = (F.length(line) - F.length(without(line, "|»›•"))) * 4 >= size
    noise = (bare - F.length(without(without(line, SPACES), SYMBOLS + "{}~^\\"))) * 10 >= bare
    stub = (size < 5) & ~line.rlike(SENTENCE_END)
    return ~(navigation | noise | stub | line.rlike(BOILERPLATE))


def line_quality(documents: DataFrame, least_kept: float = 0.5, least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """One row per row of ``documents``: word statistics, the cleaned text and a verdict.

    ``base_failed`` marks texts of under ``least_words`` words or with more than the share
    ``most_repeated`` of words in repeated three-word windows.  ``cleaned`` is the text
    without its bad lines (see :func:`good_line`); blank lines stay and count for nothing.
    ``kept`` needs a text that didn't fail and keeps ``least_kept`` of its characters outside
    white space.  A null text counts as empty: all statistics 0, failed, not kept.  Other
    columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, SPLIT), "")
    counted = let(words, lambda w: F.struct(F.size(w).alias("n"), repeated_window_words(w).alias("repeated")))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(without(line, SPACES)) > 0)
    duplicate = let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))
    blank_or_good = lambda line: (F.length(without(line, SPACES)) == 0) | good_line(line)
    cleaned = F.array_join(F.filter(F.split(text, "\n"), blank_or_good), "\n")
    measured = documents.select(
        "doc_id",
        counted.alias("counted"),
        F.length(without(text, SPACES)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        duplicate.cast("long").alias("n_dup_lines"),
        cleaned.alias("cleaned"),
    )
    n, repeated = F.col("counted.n").cast("long"), F.col("counted.repeated").cast("long")
    failed = (n < least_words) | (repeated > most_repeated * n)
    left = F.length(without(F.col("cleaned"), SPACES)) >= least_kept * F.col("word_chars")
    return measured.select(
        "doc_id", n.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & left).alias("kept"), "cleaned",
    )
