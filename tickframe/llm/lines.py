"""Remove lines that many documents share, such as menus, notices and footers.

A line's key is the line without surrounding ASCII white space, with A-Z lower-cased.
How many documents hold each key is kept in sorted runs on shared storage.  Every batch
of documents adds one run; four runs that cover equally many batches are merged into one
of the next level, so a store of many batches stays a handful of runs.  A key that has
reached the limit needs no more counting: new batches are anti-joined with such keys
before they are added.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.batches import store
from tickframe.sources.tables import finished_stages, new_run_dir

ASCII_SPACE = " \t\n\x0b\x0c\r"
KEY = ["a", "b"]  # two 64-bit hashes of a line


class LineRuns:
    """Document counts of line hashes in levels of sorted runs under ``folder``.

    A run's name tells which batches it covers.  A merged run takes the place of the runs
    it covers as soon as it is completely written, so a stopped merge loses nothing.
    Runs that a merge has replaced stay on disk until the folder's owner removes them.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int, fanout: int = 4):
        self.spark, self.folder, self.min_docs, self.fanout = spark, folder, min_docs, fanout

    def live(self) -> list[tuple[int, int]]:
        """First and last batch of the runs in use, in order and without gaps."""
        spans = [tuple(map(int, n.split("-"))) for n in finished_stages(self.spark, self.folder)]
        longest = dict(sorted(spans))
        found: list[tuple[int, int]] = []
        while (first := found[-1][1] + 1 if found else 0) in longest:
            found.append((first, longest[first]))
        return found

    def _read(self, spans: list[tuple[int, int]]) -> DataFrame:
        runs = self.spark.read.schema("a long, b long, docs long")
        return runs.parquet(*[f"{self.folder}/{a:08d}-{b:08d}" for a, b in spans])

    def _write(self, counts: DataFrame, first: int, last: int) -> None:
        path = f"{self.folder}/{first:08d}-{last:08d}"
        counts.sortWithinPartitions(*KEY).write.mode("overwrite").parquet(path)

    def common(self) -> DataFrame:
        """The keys (a, b) that at least ``min_docs`` documents hold."""
        spans = self.live()
        if not spans:
            return self.spark.createDataFrame([], "a long, b long")
        return self._read(spans).groupBy(*KEY).agg(F.sum("docs").alias("docs")).where(
            F.col("docs") >= self.min_docs).select(*KEY)

    def add(self, keys: DataFrame) -> None:
        """Add one batch: a row (a, b) for every line key of every document, once a document."""
        spans = self.live()
        counts = keys.groupBy(*KEY).agg(F.count("*").alias("docs"))
        if spans:
            counts = counts.join(self.common(), KEY, "left_anti")
        new = spans[-1][1] + 1 if spans else 0
        self._write(counts, new, new)
        spans.append((new, new))
        while len(spans) >= self.fanout and len({b - a for a, b in spans[-self.fanout:]}) == 1:
            merged = spans[-self.fanout:]
            counts = self._read(merged).groupBy(*KEY).agg(F.sum("docs").alias("docs"))
            self._write(counts, merged[0][0], merged[-1][1])
            spans[-self.fanout:] = [(merged[0][0], merged[-1][1])]


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends, with A-Z lower-cased."""
    bare = F.btrim(line, F.lit(ASCII_SPACE))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, ascii_uppercase, ascii_lowercase))


def hashed_lines(text: Column, min_chars: int) -> Column:
    """The key hashes of a text's lines in order; NULL for keys under ``min_chars`` code points."""
    keys = F.transform(F.split(text, "\n"), line_key)
    return F.transform(keys, lambda k: F.when(
        F.char_length(k) >= min_chars,
        F.struct(F.xxhash64(k).alias("a"), F.xxhash64(F.lit(1), k).alias("b"))))


def drop_common_lines(docs: DataFrame, id_column: str = "doc_id", source: str = "text",
                      min_docs: int = 10, min_chars: int = 1, batches: int = 4,
                      folder: str | None = None) -> DataFrame:
    """Add ``kept``, ``n_lines`` and ``n_dropped``: each text without the lines that many documents share.

    A line goes if its key has at least ``min_chars`` code points and at least ``min_docs``
    documents hold it, those of earlier calls with the same ``folder`` included.  All its
    places go, in every document.  Null and empty texts count as one empty line.  Every row
    counts as a document, so repeated rows count repeatedly; ids may repeat or be null.
    Texts of any length are split inside one row.  Own columns with the names of the added
    ones are replaced.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(source), F.lit(""))
    keyed = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("version"),
                        hashed_lines(text, min_chars).alias("lines"))
    keyed = store(keyed.withColumn("batch", F.pmod("version", F.lit(batches)).cast("int")), "lines")
    runs = LineRuns(spark, folder or new_run_dir(spark, "line-runs"), min_docs)
    for k in range(batches):
        lines = keyed.where(F.col("batch") == k).select(F.explode(F.array_distinct("lines")).alias("key"))
        runs.add(lines.where("key is not null").select("key.*"))

    places = keyed.select("id", "version", F.posexplode("lines").alias("at", "key")).where("key is not null")
    dropped = (places.select("id", "version", "at", "key.*").join(runs.common(), KEY)
               .groupBy("id", "version").agg(F.collect_set("at").alias("dropped")))
    names = {"kept", "n_lines", "n_dropped"}
    rows = docs.select(F.struct(*[c for c in docs.columns if c.lower() not in names]).alias("row"),
                       F.col(id_column).alias("own_id"), text.alias("own_text"))
    joined = rows.join(dropped, F.col("own_id").eqNullSafe(F.col("id"))
                       & (F.xxhash64("own_text") == F.col("version")), "left")
    return joined.select(
        "row.*", F.when(F.col("dropped").isNull(), F.col("own_text")).otherwise(_without("own_text", "dropped"))
        .alias("kept"),
        (F.octet_length("own_text") - F.octet_length(F.replace("own_text", F.lit("\n"), F.lit(""))) + 1)
        .cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def _without(text: str, places: str) -> Column:
    """A text without the lines at the given places."""
    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(places))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # The lines are bound once, then picked by place.
    return F.get(F.transform(F.array(F.split(text, "\n")), rest), F.lit(0))
