"""Text columns: cashtags, letter runs, tokens and normalised words.

Everything here is a built-in Spark expression (regular expressions and
higher-order array functions), evaluated in the JVM inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A cashtag is '$' followed by letters A-Z, matched in upper-cased text.
CASHTAG_PATTERN = r"\$[A-Z]+"
# Runs of Unicode letters: the words a sentiment lexicon is matched against.
LETTER_RUN_PATTERN = r"\p{L}+"
# Unicode category C (controls, format characters, unassigned, private use).
CONTROL_PATTERN = r"\p{C}"
# Everything that is not a Unicode letter or decimal digit.
NOT_LETTER_OR_DIGIT_PATTERN = r"[^\p{L}\p{Nd}]"


def cashtags(text: Column) -> Column:
    """Distinct cashtags of a text, upper case with '$', in order of first
    appearance; an empty array for null text."""
    found = F.regexp_extract_all(F.upper(text), F.lit(CASHTAG_PATTERN), 0)
    return F.coalesce(F.array_distinct(found), F.array().cast("array<string>"))


def tracked(tags: Column, tracked_tags: list[str]) -> Column:
    """The elements of ``tags`` that are among ``tracked_tags``."""
    wanted = [t.upper() for t in tracked_tags]
    return F.filter(tags, lambda t: t.isin(wanted))


def letter_runs(text: Column) -> Column:
    """Runs of Unicode letters of the lower-cased text (null for null)."""
    return F.regexp_extract_all(F.lower(text), F.lit(LETTER_RUN_PATTERN), 0)


def space_pieces(text: Column) -> Column:
    """``text`` split on the single space character, empty pieces kept."""
    return F.split(text, " ", -1)


def clean_token(piece: Column) -> Column:
    """Replace every category C character by '?'."""
    return F.regexp_replace(piece, CONTROL_PATTERN, "?")


def normalise_word(token: Column) -> Column:
    """Lower-case and keep only Unicode letters and digits."""
    return F.regexp_replace(F.lower(token), NOT_LETTER_OR_DIGIT_PATTERN, "")


def explode_char_grams(df: DataFrame, keep: list[str], text: str = "text", sizes=(1, 2, 3)) -> DataFrame:
    """One row per occurrence of every run of ``n`` consecutive characters
    (code points) of the lower-cased text, for each ``n`` in ``sizes``.

    ``keep`` columns are carried along.  The text is split into characters
    once and each gram joined from neighbours, so the cost grows in proportion
    to its length; an empty or null text gives one row with a null gram.
    """
    chars = F.filter(F.split(F.lower(F.col(text)), ""), lambda c: c != "")
    split = df.select(*keep, chars.alias("_chars"))
    shifted = [F.slice("_chars", F.lit(k + 1), F.greatest(F.size("_chars") - k, F.lit(0))) for k in range(max(sizes))]
    runs = [F.col("_chars")]
    for k in range(1, max(sizes)):
        # Runs that would pass the end are null.
        runs.append(F.zip_with(runs[-1], shifted[k], lambda a, b: F.concat(a, b)))
    grams = F.filter(F.concat(*[runs[n - 1] for n in sizes]), lambda g: g.isNotNull())
    return split.select(*keep, F.explode_outer(grams).alias("gram"))
