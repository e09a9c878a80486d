"""Rule-based quality filtering with thresholds learned per language and source.

Every document gets a few counts.  Their distributions are kept as quantile
sketches per language and source; sketches merge, so no task sees a whole
source.  A document is rejected when one of its signals lies far outside what
is usual for its group, or when it fails the two fixed base rules.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickframe.llm.batches import add_columns, store

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# A group smaller than this uses the merged sketch of its language, or of all.
MIN_GROUP = 200
# A signal is far out beyond lower quartile + SPREADS x (lower quartile - LOWEST quantile) + its
# slack.  Junk raises the signals, so it gathers above these quantiles and hardly moves them.
# The slack keeps a group whose values are nearly all equal from rejecting small departures.
LOWEST = 0.05
SPREADS = 3.5
SLACK = {"symbols_per_word": 0.1, "dup_line_share": 0.3, "repeat_word_share": 0.2,
         "chars_per_word": 1.0}


def text_counts(text: bytes) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one text."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (len(words), len(b"".join(words).decode("utf-8", "replace")),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which occurs at least twice in the text."""
    n = len(words)
    if n < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    window = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    order = np.argsort(window)
    same = window[order[1:]] == window[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(n + 2, bool)
    starts = np.concatenate((order[1:][same], order[:-1][same]))
    for k in range(3):
        repeated[starts + k] = True
    return int(repeated.sum())


def add_counts(df: DataFrame, source: str = "text") -> DataFrame:
    """Add the counts of ``COUNTS``; a null text has all of them zero."""
    return add_columns(df, source, StructType([StructField(c, LongType()) for c in COUNTS]),
                       lambda: lambda rows: [list(c) for c in zip(*map(text_counts, rows))])


def signals() -> dict[str, Column]:
    """The judged ratios, from the counts; zero for a text without words."""
    words = F.greatest("n_words", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words,
            "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeat_word_share": F.col("n_repeat_words") / words,
            "chars_per_word": F.col("word_chars") / words}


def base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def thresholds(counted: DataFrame) -> DataFrame:
    """The upper limit of every signal for each language and source, null ones included.

    One quantile sketch per signal and group is built with partial aggregation.
    Merging the groups' sketches gives those of the languages and of the whole table,
    which stand in for groups of fewer than ``MIN_GROUP`` documents.  They also bound a
    source that is mostly junk: its lower quartile is far out for the language, but its
    lowest documents are not.  A source that differs as a whole keeps its own limits.
    """
    names = list(SLACK)
    size = f"kll_sketch_get_n_double({names[0]})"
    groups = (counted.where(~base_failed()).select("lang", "source", *[c.alias(k) for k, c in signals().items()])
              .groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(k).alias(k) for k in names]))
    groups = store(groups, "quality-sketches")
    merged = [F.kll_merge_agg_double(k).alias(k) for k in names]
    langs = groups.groupBy("lang").agg(*merged)
    everything = groups.agg(*merged)

    def limits(df: DataFrame, name: str, *keys: str) -> DataFrame:
        low = {k: F.kll_sketch_get_quantile_double(k, F.array(F.lit(LOWEST), F.lit(0.25)))
               for k in names}
        return df.where(F.col(names[0]).isNotNull()).select(*keys, F.struct(
            F.expr(size).alias("n"),
            *[(q[1] + SPREADS * (q[1] - q[0]) + SLACK[k]).alias(k) for k, q in low.items()],
            *[q.alias(f"{k}_low") for k, q in low.items()]).alias(name))

    own = limits(groups, "own", "lang", "source")
    by_lang = limits(langs, "by_lang", F.col("lang").alias("group_lang"))
    overall = limits(everything, "overall")

    def chosen(k: str) -> Column:
        own, usual, low = F.col(f"own.{k}"), F.col(f"by_lang.{k}"), F.col(f"own.{k}_low")
        mostly_junk = (low[0] <= usual) & (low[1] > usual)
        return (F.when(F.col("own.n") >= MIN_GROUP, F.when(mostly_junk, usual).otherwise(own))
                .when(F.col("by_lang.n") >= MIN_GROUP, usual)
                .otherwise(F.col(f"overall.{k}")))

    return (own.join(by_lang, F.col("lang").eqNullSafe(F.col("group_lang")))
            .join(F.broadcast(overall), F.lit(True))  # one row
            .select(F.col("lang").alias("group_lang"), F.col("source").alias("group_source"),
                    F.struct(*[chosen(k).alias(k) for k in names]).alias("limit")))


def judge(counted: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` by joining each document to its group's limits.

    A document whose group has no limits (all its documents failed the base rules)
    is judged by the base rules alone.
    """
    fits = F.lit(True)
    for name, value in signals().items():
        fits &= value <= F.col(f"limit.{name}")
    return (counted.join(limits, F.col("lang").eqNullSafe(F.col("group_lang"))
                         & F.col("source").eqNullSafe(F.col("group_source")), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(True)))
            .drop("group_lang", "group_source", "limit"))


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Counts and verdict of every document row; repeated rows are judged each on their own."""
    counted = store(add_counts(documents.select("doc_id", "lang", "source", "text")).drop("text"),
                    "quality-counts")
    return judge(counted, store(thresholds(counted), "quality-limits"))


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns unchanged.

    The counts are made twice, once for the limits and once for the filter, so
    that the texts need not be shuffled or stored in between.
    """
    narrow = add_counts(documents.select("lang", "source", "text")).drop("text")
    limits = store(thresholds(narrow), "quality-limits")
    keep = documents.columns
    return (judge(add_counts(documents.select(F.struct("*").alias("row"), "lang", "source", "text"))
                  .drop("text"), limits)
            .where("kept").select("row.*").select(*keep))
