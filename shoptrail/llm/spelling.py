"""Group the spellings of a word: find words one edit apart and the common form that each leads to.

Words are looked up through their rotations: ``word$`` is turned so that each of
its letters comes last once. Two words that differ by one replaced letter have a
rotation that is equal but for its last character. A word with one letter less
has a rotation that equals this common part. So each rotation is filed under
itself and under itself without its last character, and a group of rows with
the same key holds neighbours only: at most one word for each letter, and one
without it. No two words are compared, and no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.storage import stored
from shoptrail.llm.tables import ascii_lower

LETTERS = r"([A-Za-zÀ-ÿ]+)"
END = "$"


def words_in(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for each run of letters of ``docs`` (doc_id, text), A-Z lower-cased; none for a NULL text."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(LETTERS), 1)).alias("word"))


def _filed_rotations(words: DataFrame) -> DataFrame:
    """``key, last, word, n``: each rotation as it is (``last`` empty), and without its last letter."""
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")).withColumn(
        "rotation", F.concat(F.expr("substring(word, at + 1)"), F.lit(END), F.expr("left(word, at)")))
    whole = F.struct(F.col("rotation").alias("key"), F.lit("").alias("last"))
    cut = F.struct(F.expr("left(rotation, length(rotation) - 1)").alias("key"), F.expr("right(rotation, 1)").alias("last"))
    return turned.select(F.inline(F.array(whole, cut)), "word", "n").where(F.col("last") != END)


def _neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near, best`` for words with a neighbour; ``best`` (rank, word) is the commonest one.

    A letter next to an equal one can be taken out at either place with the same
    result. Such a pair shares several groups, and is counted where the letter is
    the last of its run.
    """
    group = Window.partitionBy("key")
    ranked = group.orderBy("rank", "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    member = F.struct("rank", "word")
    is_short, repeats = F.col("last") == "", F.col("last") == F.expr("left(key, 1)")
    scanned = _filed_rotations(words).withColumn("rank", -F.col("n")).select(
        "word", is_short.alias("is_short"), repeats.alias("repeats"),
        F.count("*").over(group).alias("members"),
        F.max(is_short.cast("int")).over(group).alias("shorts"), F.max(repeats.cast("int")).over(group).alias("repeating"),
        F.first(member).over(ranked).alias("first"), F.nth_value(member, 2).over(ranked).alias("second"),
    ).where("members > 1")
    near = F.when(F.col("is_short"), F.col("members") - 1 - F.col("repeating")).otherwise(
        F.col("members") - 1 - F.when(F.col("repeats"), F.col("shorts")).otherwise(0))
    other = F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first"))
    return scanned.groupBy("word").agg(F.sum(near).alias("n_near"), F.min(other).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for words with a form: the last form reached. Each round doubles the steps taken."""
    current = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(current.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        current = moved.select("word", "root")


def spelling_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3, times_commoner: int = 2) -> DataFrame:
    """Each word with the commoner spelling that it seems to be a variant of.

    ``words`` has one row for each use of a ``word``; other columns are ignored,
    as are NULLs. Words count from ``least_letters`` letters and ``least_count``
    uses on. Returns ``word``; ``form``, the commonest word one inserted,
    deleted or replaced letter away (of equally common ones the first in
    code-point order) if it is at least ``times_commoner`` times as common, else
    NULL; ``root``, where following forms ends (the word itself without a form);
    its uses ``n``; its number of such neighbours ``n_near``; and the form's
    uses ``form_n``.
    """
    if times_commoner < 2:
        raise ValueError("times_commoner must be 2 or more, or forms could lead in a circle")
    counts = stored(words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
                    .where(F.col("n") >= least_count), "words")
    likely = -F.col("best.rank") >= F.col("n") * times_commoner
    found = stored(counts.join(_neighbours(counts), "word", "left").select(
        "word", F.when(likely, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(likely, -F.col("best.rank")).alias("form_n")), "forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
