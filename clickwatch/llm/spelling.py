"""Groups of spelling variants: words that differ by one character, led to the most frequent form.

Two words are near if inserting, deleting or replacing one character turns one
into the other. Asymmetric chunks find them without comparing all words. The
shorter word contributes two disjoint chunks, its halves, and one edit leaves
one of them whole. The other word contributes the grams of the same lengths
that lie where such a chunk can be after the edit, which moves it by at most
one place. Equal chunks and grams bring the two words together, and their edit
distance is then verified.

In a large vocabulary thousands of words have half of their characters in
common. The other half is therefore chunked in the same way, and a pair must
also share the half of it that the edit leaves whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwatch.llm.text import lower_ascii
from clickwatch.session import run_dir

LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LENGTH, LEAST_COUNT = 7, 2
# A word leads its variants if it is this many times as frequent.
LEAD = 10
# A task sends its word counts on when it holds this many words.
HELD_WORDS = 300_000


def word_counts(texts: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: all runs of letters in ``text`` with A-Z in lower case, and how often each occurs.

    Shorter and rarer words are left out.
    """
    run = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def sent() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())],
                                              ["word", "n"])
        for batch in batches:
            for text in batch.column("text"):
                held.update(run.findall(lower_ascii(text.as_py() or "")))
                if len(held) > HELD_WORDS:
                    yield sent()
                    held.clear()
        yield sent()

    return (texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= least_count))


def _shared_parts(word: Column, length: Column, moved: int) -> Column:
    """What a word shares with one of ``length`` characters after an edit in each quarter of the latter.

    ``moved`` is how many characters the word is longer: behind the edit,
    everything lies that many places further on. An edit in the first two
    quarters leaves the second half whole and one quarter of the first half.
    """
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    return F.array(*[F.xxhash64(length.cast("int"), F.lit(i), F.substring(word, F.lit(1), cuts[i].cast("int")),
                                F.substring(word, (cuts[i + 1] + moved + 1).cast("int"), F.length(word)))
                     for i in range(4)])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: all pairs of ``words`` that differ by one edit, in both directions."""
    length = F.length("word")
    chunks = words.select("word", "n", F.explode(_shared_parts(F.col("word"), length, 0)).alias("part"))
    grams = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.concat(
        _shared_parts(F.col("word"), length, 0), _shared_parts(F.col("word"), length - 1, 1))).alias("part"))
    one_edit = F.levenshtein("word", "near", 1) == 1
    # Words of one length contribute to both sides; one order of each pair is enough.
    pairs = (chunks.join(grams, "part").filter(((F.length("near") > length) | (F.col("word") < F.col("near"))) & one_edit)
             .select("word", "n", "near", "near_n").distinct())
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"),
                            F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def spelling_variants(texts: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the column ``text``.

    Words are runs of letters with at least ``LEAST_LENGTH`` characters and
    ``LEAST_COUNT`` occurrences. ``form`` is the most frequent near word (the
    first in code-point order, if several are), if it is ``LEAD`` times as
    frequent as the word. ``root`` is where following the forms ends. Null and
    empty texts have no words, and other columns are ignored.
    """
    spark, path = texts.sparkSession, run_dir(texts.sparkSession, "spelling")
    word_counts(texts).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    leads = -F.col("best.order") >= LEAD * F.col("n")
    (words.join(best, "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, F.col("best.near")).alias("form"),
             F.when(leads, -F.col("best.order")).alias("form_n")).write.parquet(f"{path}/forms"))
    forms = spark.read.parquet(f"{path}/forms")
    roots, step, moved = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), 0, 1
    # Each step doubles the way that was followed. Counts grow tenfold along it, so a few steps reach every end.
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        (roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                    F.col("next").isNotNull().alias("moved"))
         .write.parquet(f"{path}/roots-{step}"))
        stepped = spark.read.parquet(f"{path}/roots-{step}")
        roots, moved, step = stepped.drop("moved"), stepped.filter("moved").count(), step + 1
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
