"""Groups spelling variants: rare words beside a much more frequent word one letter away.

Near words are found through an index of grams of variable length:

1. Every place of a word starts a gram.  It begins with ``SHORTEST`` characters
   and takes one more for as long as it is frequent, up to ``LONGEST``.  Frequent
   grams are a small dictionary; all others are pruned from it.
2. One edit can only affect grams that hold the edited place.  So a word asks for
   its rarest grams, as many as it takes until no edit affects all of them.
3. Near words have one of those grams, at the same place or the next.  The lists
   of words asked for are merged, split by place and word length, and each pair is
   verified by its edit distance before it leaves the merge.

Words are at least ``SHORTEST_WORD`` characters long, so that their first and
last gram never overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.staging import staged

#: Runs of basic and accented Latin letters, at least as long as a word must be before a deletion.
SHORTEST_WORD = 7
RUN = f"[A-Za-zÀ-ÿ]{{{SHORTEST_WORD},}}"
#: Characters of a gram, word marks included.
SHORTEST, LONGEST = 3, 6
#: A gram at more places than this, and at more than one in SPARSE words, takes another character.
FREQUENT, SPARSE = 50, 20_000
#: A word is a variant of a near one that is this many times as frequent.
TIMES = 10

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(runs: DataFrame, least: int = 2) -> DataFrame:
    """``word`` and its number of uses ``n``, for words used at least ``least`` times."""
    long = runs.where(F.length("word") >= SHORTEST_WORD)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def runs(docs: DataFrame) -> DataFrame:
    """Every long run of letters in the texts, A-Z lower-cased: ``doc_id``, ``word``."""
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), 0)).alias("word"))
    return found.withColumn("word", F.translate("word", UPPER, LOWER))


def _marked(words: DataFrame) -> DataFrame:
    """One row for each place of each word where a gram can start; ``marked`` has a mark at each end."""
    marked = words.select("word", F.concat(F.lit("^"), F.col("word"), F.lit("$")).alias("marked"))
    places = F.sequence(F.lit(0), F.length("marked") - SHORTEST)
    return marked.select("word", "marked", F.explode(places).alias("place"))


def _gram(length: int) -> Column:
    return F.substring("marked", F.col("place") + 1, F.lit(length))


def frequent_grams(words: DataFrame) -> DataFrame:
    """``gram`` and number of places ``held``, for short grams at more than one place in ``SPARSE`` words.

    There are at most ``SPARSE`` times the average number of places in a word,
    for each length, so the table is small however many words there are.
    """
    least = max(FREQUENT, words.count() // SPARSE)
    short = F.array(*[_gram(n) for n in range(SHORTEST, LONGEST)])
    each = _marked(words).select(F.explode(F.array_distinct(short)).alias("gram"))
    return each.groupBy("gram").agg(F.count("*").alias("held")).where(F.col("held") > least)


def grams(words: DataFrame, frequent: DataFrame) -> DataFrame:
    """The grams of each word: an array ``grams`` of (held, place, end, gram).

    ``held`` is the number of places with the frequent gram that was made longer, 0 if there was none.
    """
    found = _marked(words).withColumns({"gram": _gram(SHORTEST), "held": F.lit(0).cast("long")})
    for length in range(SHORTEST, LONGEST):
        known = F.broadcast(frequent.select(F.col("gram").alias("known"), F.col("held").alias("more")))
        found = found.join(known, F.col("gram") == F.col("known"), "left").select(
            "word", "marked", "place", F.coalesce("more", "held").alias("held"),
            F.when(F.col("more").isNotNull(), _gram(length + 1)).otherwise(F.col("gram")).alias("gram"),
        )
    gram = F.struct("held", "place", (F.col("place") + F.length("gram")).alias("end"), "gram")
    return found.groupBy("word").agg(F.array_sort(F.collect_list(gram)).alias("grams"))


def asked(grams: Column) -> Column:
    """The rarest grams, as many as it takes until no edit affects all of them.

    An edit affects the grams that hold its place, so it affects all only where they overlap.
    """
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("low"), F.lit(2**31 - 1).alias("high"))
    overlap = F.aggregate(
        grams,
        start,
        lambda s, g: F.when(s["low"] >= s["high"], s).otherwise(
            F.struct(
                (s["n"] + 1).alias("n"),
                F.greatest(s["low"], g["place"]).alias("low"),
                F.least(s["high"], g["end"]).alias("high"),
            )
        ),
    )
    return F.slice(grams, F.lit(1), overlap["n"])


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs of words that one inserted, deleted or replaced character tells apart: ``word``, ``near``, both ways."""
    decomposed = staged(grams(words, staged(frequent_grams(words), "frequent")), "grams")
    size = F.length("word")
    lists = decomposed.select(F.col("word").alias("near"), size.alias("size"), F.explode("grams").alias("g"))
    lists = lists.select("near", "size", "g.place", "g.gram")
    # A word looks for others of its size, and for longer ones, whose grams may have moved on by one place.
    where = F.array(*[F.struct((size + m).alias("size"), F.lit(k).alias("moved")) for m, k in ((0, 0), (1, 0), (1, 1))])
    asking = decomposed.select("word", F.explode(asked(F.col("grams"))).alias("g"), where.alias("where"))
    asking = asking.select("word", "g.gram", "g.place", F.explode("where").alias("w"))
    asking = asking.select("word", "gram", (F.col("place") + F.col("w.moved")).alias("place"), "w.size")
    once = (F.length("near") > size) | (F.col("word") < F.col("near"))
    found = asking.join(lists, ["gram", "place", "size"]).where(once & (F.levenshtein("word", "near", 1) == 1))
    pairs = found.select("word", "near").distinct()
    return pairs.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("p")).select("p.*")


def variants(words: DataFrame) -> DataFrame:
    """Each word's near words and the form that it most likely stands for.

    ``words`` has distinct ``word`` of at least seven characters, and ``n``.
    Adds ``n_near``; ``form``, the most frequent near word (ties: first in order
    of code points), if it is at least ten times as frequent, and its ``form_n``,
    else null; and ``root``, reached by following forms to the last one.
    """
    words = staged(words.select("word", "n"), "words")
    near = near_pairs(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    fits = -F.col("best.less") >= TIMES * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n"),
    )
    found = staged(found, "forms")
    return found.join(roots(found), "word", "left").withColumn("root", F.coalesce("root", "word"))


def roots(found: DataFrame) -> DataFrame:
    """The last form of each word that has one.

    Frequencies grow tenfold with each form, so a few rounds, each of which
    doubles the steps taken, reach the end of every chain.
    """
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = staged(steps.join(onward, "root", "left").select("word", "root", "next"), "roots")
        steps = longer.select("word", F.coalesce("next", "root").alias("root"))
        if longer.where("next is not null").isEmpty():
            return steps
