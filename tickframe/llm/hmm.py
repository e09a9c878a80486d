"""A hidden Markov language model trained and applied with Spark.

Words are emitted by a few latent states.  Each frequent word is a symbol of its own;
the open-ended rest is grouped by the word's shape.  Which word of a shape a state emits
follows the word's own expected counts in that state, and one more share goes to words
never seen.  The table of these counts has a row for every word of the corpus and stays in
Spark; only the symbols' table, which has a fixed size, is sent to every task.

Baum-Welch training sums expected counts over all training texts, task by task.  The
scaled forward recursion then gives the exact probability of each text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from tickframe.llm.batches import add_columns, slices, store, texts

END = b"\n"  # closes every text; no word holds white space
FREQUENT = 50_000
STATES = 8
SHAPES = 16
PASSES = 3

# Baum-Welch starts from a model fitted on this many texts, chosen by a hash of their
# ids.  They only set the starting point; the passes over all texts replace every count.
START_TEXTS = 600
START_PASSES = 25
# Each state's emissions are smoothed with this many tokens of the overall distribution.
PRIOR_TOKENS = 200.0
# A word's own mix of states is smoothed with this many tokens of its shape's mix.
PRIOR_WORD = 2.0
COUNTED_WORDS = 200_000
# Texts run through the recursions together up to this many bytes of symbols (two each).
SYMBOL_BYTES = 1 << 20


def shape(word: bytes) -> int:
    """One of ``SHAPES`` groups: by length, non-ASCII letters, and digits or marks at the end."""
    return (min(3, (len(word) - 1) // 4) * 4 + 2 * (not word.isascii()) + (not word[-1:].isalpha() and word[-1] < 128))


def tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


@dataclass
class Model:
    """start[k], move[k, j] and emit[symbol, k]; symbols are frequent words, then shapes."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


@dataclass
class Batch:
    """Texts side by side, longest first; ``symbols`` runs through time step by time step."""

    symbols: np.ndarray
    widths: np.ndarray  # texts still running at each step
    order: np.ndarray   # the text in each lane
    places: np.ndarray  # where each token lies in ``symbols``, text after text in ``order``


def line_up(rows: list[np.ndarray]) -> Batch:
    lengths = np.array([len(r) for r in rows])
    order = np.argsort(-lengths, kind="stable")
    ranked = lengths[order]
    widths = np.searchsorted(-ranked, -np.arange(ranked[0]), "left")
    begins = np.concatenate(([0], np.cumsum(widths)))
    time = np.arange(ranked.sum()) - np.repeat(np.cumsum(ranked) - ranked, ranked)
    places = begins[time] + np.repeat(np.arange(len(rows)), ranked)
    symbols = np.empty(len(time), np.int64)
    symbols[places] = np.concatenate([rows[i] for i in order])
    return Batch(symbols, widths, order, places)


def forward(model: Model, batch: Batch, emitted: np.ndarray,
            keep: bool = False) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
    """Natural log-probability per text, and the scaled forward values and scales if kept.

    ``emitted`` holds each token's probability in every state.
    """
    total = np.zeros(len(batch.order))
    saved = np.empty((len(batch.symbols), len(model.start))) if keep else None
    scales = np.empty(len(batch.symbols)) if keep else None
    alpha, at = None, 0
    for m in batch.widths:
        alpha = (model.start if alpha is None else alpha[:m] @ model.move) * emitted[at:at + m]
        scale = alpha.sum(1)
        alpha /= scale[:, None]
        total[:m] += np.log(scale)
        if keep:
            saved[at:at + m], scales[at:at + m] = alpha, scale
        at += m
    logs = np.empty_like(total)
    logs[batch.order] = total
    return logs, saved, scales


def expected_counts(model: Model, batch: Batch) -> tuple[Model, np.ndarray]:
    """How often each state is expected to start, follow another and emit each symbol.

    Also returns each token's probabilities of the states, given its whole text.
    """
    emitted = model.emit[batch.symbols]
    _, alpha, scale = forward(model, batch, emitted, keep=True)
    k = len(model.start)
    moves, beta, after = np.zeros((k, k)), None, 0
    at = len(batch.symbols)
    state = np.empty_like(alpha)
    for m in batch.widths[::-1]:
        at -= m
        now = np.ones((m, k))
        if beta is not None:
            ahead = slice(at + m, at + m + after)
            pull = emitted[ahead] * beta / scale[ahead, None]
            moves += alpha[at:at + after].T @ pull
            now[:after] = pull @ model.move.T
        beta, after = now, m
        state[at:at + m] = alpha[at:at + m] * beta
    emits = np.stack([np.bincount(batch.symbols, state[:, i], len(model.emit)) for i in range(k)], 1)
    return Model(state[:batch.widths[0]].sum(0), moves * model.move, emits), state


def normalised(counts: Model, overall: np.ndarray) -> Model:
    emit = counts.emit + PRIOR_TOKENS * overall[:, None]
    move = counts.move + 1.0
    start = counts.start + 1.0
    return Model(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


class Vocabulary:
    """Symbols of the frequent words and of the shapes that stand for all others."""

    def __init__(self, frequent: dict[bytes, int], totals: tuple[int, int], shape_tokens: np.ndarray,
                 shape_words: np.ndarray):
        self.symbol = {w: i for i, w in enumerate(frequent)}
        self.counts = np.array([*frequent.values()], np.int64)
        self.n_tokens, self.n_words = totals
        self.size = len(frequent) + SHAPES
        # Every shape has a share for its tokens, one more for each word, and one for unseen words.
        self.shares = shape_tokens + shape_words + 1
        # The end counts at least once, so that texts have a probability without training rows too.
        symbols = np.maximum(np.concatenate((self.counts, self.shares)), 1).astype(float)
        self.overall = symbols / symbols.sum()

    def read(self, text: bytes) -> tuple[np.ndarray, list[bytes]]:
        """The symbols of a text (16-bit numbers) and its words outside the frequent ones."""
        words, get = tokens(text), self.symbol.get
        ids = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        rare = np.flatnonzero(ids < 0)
        others = [words[i] for i in rare]
        ids[rare] = [len(self.symbol) + shape(w) for w in others]
        return ids.astype("<u2"), others


def count_words(training: DataFrame, source: str) -> DataFrame:
    """(word, shape, n) over all tokens of the texts, summed in each task before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            words = list(held)
            made = pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array([-1 if w == END else shape(w) for w in words], pa.int64()),
                 pa.array([held[w] for w in words], pa.int64())], ["word", "shape", "n"])
            held.clear()
            return made

        for batch in batches:
            for part in slices(batch, source):
                for t in texts(part.column(0)):
                    held.update(tokens(t))
                if len(held) > COUNTED_WORDS:
                    yield flush()
        yield flush()

    return (training.select(F.coalesce(source, F.lit("")).alias(source))
            .mapInArrow(run, "word binary, shape long, n long")
            .groupBy("word", "shape").agg(F.sum("n").alias("n")))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Collects at most ``FREQUENT`` words, one row per shape and one per count level.

    Levels are steps of a sixteenth of a power of two, so there are at most about a
    thousand.  The frequent words are those of the highest levels that fit together.
    """
    level = F.floor(16 * F.log2("n"))
    cut, room = 0, FREQUENT - 1
    for r in counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        cut, room = r["level"] + 1, room - r["words"]
        if room < 0:
            break
        cut = r["level"]
    top = counts.where(level >= cut).orderBy(F.desc("n"), "word").collect()
    frequent = {bytes(r["word"]): r["n"] for r in top}
    if END not in frequent:
        end = counts.where(F.col("word") == F.lit(END)).first()
        frequent[END] = end["n"] if end else 0
    shape_tokens, shape_words = np.zeros(SHAPES, np.int64), np.zeros(SHAPES, np.int64)
    totals = [0, 0]
    for r in counts.groupBy("shape").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        totals[0] += r["n"]
        totals[1] += r["words"]
        if r["shape"] >= 0:
            shape_tokens[r["shape"]], shape_words[r["shape"]] = r["n"], r["words"]
    for w, n in frequent.items():
        if w != END:
            shape_tokens[shape(w)] -= n
            shape_words[shape(w)] -= 1
    return Vocabulary(frequent, tuple(totals), shape_tokens, shape_words)


def starting_model(rows: list[np.ndarray], vocab: Vocabulary, states: int) -> Model:
    """Baum-Welch on a few texts; each state begins with the words of a random share of them."""
    draw = np.random.default_rng(7)
    k = np.arange(states)
    counts = np.zeros((vocab.size, states))
    for row in rows:
        np.add.at(counts, (row, draw.integers(states)), 1.0)
    move = np.full((states, states), 1.0) + 50.0 * (k[:, None] == k)
    model = normalised(Model(np.ones(states), move, counts), vocab.overall)
    if rows:
        batch = line_up(rows)
        for _ in range(START_PASSES):
            model = normalised(expected_counts(model, batch)[0], vocab.overall)
    return model


def symbol_rows(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u2") for x in column.to_pylist()]


def word_states(batch: Batch, state: np.ndarray, rare: pa.Array, first_shape: int) -> tuple[np.ndarray, ...]:
    """Symbol, word, count and expected state counts of each word outside the frequent ones."""
    at = batch.places[batch.symbols[batch.places] >= first_shape]
    coded = rare.take(pa.array(batch.order)).flatten().dictionary_encode()
    ids, size = coded.indices.to_numpy(), len(coded.dictionary)
    symbol = np.empty(size, np.int64)
    symbol[ids] = batch.symbols[at]
    sums = np.stack([np.bincount(ids, state[at, k], size) for k in range(state.shape[1])], 1)
    # Whole sixteenths of a token keep what the words' mixes can hold, and compress well.
    return symbol, coded.dictionary, np.bincount(ids, minlength=size), np.rint(sums * 16) / 16


def train_pass(training: DataFrame, vocab: Vocabulary, model: Model, words: bool = False) -> tuple[Model, DataFrame]:
    """Expected counts over all texts' ``symbols``, and with ``words`` a table of those of rare words.

    The words' table (symbol, word, n and one count per state) stays in Spark.
    """
    states, first_shape = len(model.start), len(vocab.symbol)
    shared = training.sparkSession.sparkContext.broadcast(model)
    names = ["symbol", "word", "n", *[f"s{i}" for i in range(states)]]

    def rows(symbol: np.ndarray, word: pa.Array, n: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(symbol, pa.int64()), word, pa.array(n, pa.int64()), *[pa.array(x) for x in sums.T]], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in slices(batch, "symbols", SYMBOL_BYTES):
                lanes = line_up(symbol_rows(part.column("symbols")))
                c, state = expected_counts(shared.value, lanes)
                table = np.concatenate((c.emit, c.move, c.start[None]))
                total = table if total is None else total + table
                if words:
                    yield rows(*word_states(lanes, state, part.column("rare"), first_shape))
        if total is not None:
            used = np.flatnonzero(total.any(1))
            yield rows(used, pa.nulls(len(used), pa.binary()), np.zeros(len(used)), total[used])

    schema = "symbol long, word binary, n long, " + ", ".join(f"s{i} double" for i in range(states))
    summed = (training.select("symbols", *(["rare"] if words else [])).mapInArrow(run, schema)
              .groupBy("symbol", "word").agg(*[F.sum(c).alias(c) for c in names[2:]]))
    if words:
        summed = store(summed, "state-counts")
    found = summed.where("word is null").drop("word", "n").toPandas()
    size = vocab.size
    table = np.zeros((size + states + 1, states))
    table[found["symbol"].to_numpy(np.int64)] = found.drop(columns="symbol").to_numpy(float)
    return Model(table[-1], table[size:-1], table[:size]), summed.where("word is not null")


@dataclass
class WordMix:
    """How the states share out the words of each shape.

    ``words`` holds every rare word with a code: its count, then ``bits`` bits per state for
    the state's share of the word, in steps of the root of a half.  A word never seen has its shape's
    own shares, ``unseen``.  A state draws a word of a shape by (count + 1) * share /
    ``total``, which adds up to one over all words of the shape and one unseen word.
    """

    words: DataFrame | None
    bits: int
    unseen: np.ndarray
    total: np.ndarray

    def read(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts and shares of the words with these codes."""
        states = self.unseen.shape[1]
        steps = codes[:, None] >> self.bits * np.arange(states) & (1 << self.bits) - 1
        return codes >> self.bits * states, 0.5 ** (steps / 2)


def mix_words(counted: DataFrame, counts: Model, vocab: Vocabulary) -> WordMix:
    """The words' shares from the tables of the last training pass."""
    states = len(counts.start)
    bits = min(4, 32 // states)
    shapes = counts.emit[len(vocab.symbol):] + 1.0
    shapes /= shapes.sum(1, keepdims=True)
    place = (F.col("symbol") - len(vocab.symbol)).cast("int")
    steps = []
    for k in range(states):
        usual = F.get(F.array(*[F.lit(float(x)) for x in shapes[:, k]]), place)
        share = (F.col(f"s{k}") + PRIOR_WORD * usual) / (F.col("n") + PRIOR_WORD)
        steps.append(F.least(F.lit((1 << bits) - 1), F.greatest(F.lit(0), F.floor(F.lit(0.5) - 2 * F.log2(share)))))
    code = sum((F.shiftleft(f"m{k}", bits * k) for k in range(states)), F.shiftleft("n", bits * states))
    mixed = counted.select("word", "n", place.alias("shape"), *[x.cast("long").alias(f"m{k}") for k, x in enumerate(steps)])
    words = store(mixed.select("word", "shape", code.alias("code")), "word-shares")
    total = shapes.copy()
    drawn = [F.sum((F.shiftright("code", bits * states) + 1) * F.pow(
        F.lit(0.5), F.shiftright("code", bits * k).bitwiseAND(F.lit((1 << bits) - 1)) / 2)) for k in range(states)]
    for r in words.groupBy("shape").agg(*drawn).collect():
        total[r[0]] += r[1:]
    return WordMix(words.select("word", "code"), bits, shapes, total)


READ = StructType([StructField("symbols", BinaryType()), StructField("rare", ArrayType(BinaryType()))])
SCORED = StructType([StructField("n_tokens", LongType()), StructField("n_known", LongType()),
                     StructField("count_log", DoubleType()), StructField("score", DoubleType())])


def score_symbols(read: DataFrame, key: str, vocab: Vocabulary, model: Model, mix: WordMix) -> DataFrame:
    """Per text: tokens, known tokens, their log10 counts, and the model's log10 probability.

    The rare words' counts and shares come by a join, in the order of the text.
    """
    found = (read.select("row", F.posexplode("rare").alias("at", "word")).join(mix.words, "word", "left")
             .select("row", "at", F.coalesce("code", F.lit(0)).alias("code"))
             .repartition("row").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("at", "code"))).alias("rare")))
    texts_read = read.select("row", key, "held_out", "symbols").join(found, "row", "left").drop("row")
    first_shape = len(vocab.symbol)
    log_counts = np.concatenate((np.log10(vocab.counts + 1.0), np.zeros(SHAPES)))
    known = np.concatenate((vocab.counts > 0, np.zeros(SHAPES, bool)))
    shares = replace(mix, words=None)  # the words' table stays in Spark
    shared = read.sparkSession.sparkContext.broadcast((model, log_counts, known, shares))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, counted, seen, shares = shared.value
        for batch in batches:
            for part in slices(batch, "symbols", SYMBOL_BYTES):
                rows = symbol_rows(part.column("symbols"))
                lanes = line_up(rows)
                emitted = fitted.emit[lanes.symbols]
                logs, is_known = counted[lanes.symbols], seen[lanes.symbols]
                at = lanes.places[lanes.symbols[lanes.places] >= first_shape]
                if len(at):
                    codes = part.column("rare").take(pa.array(lanes.order)).flatten().flatten()[1]
                    n, share = shares.read(codes.to_numpy())
                    shapes = lanes.symbols[at] - first_shape
                    share = np.where(n[:, None] > 0, share, shares.unseen[shapes])
                    emitted[at] *= (n[:, None] + 1.0) * share / shares.total[shapes]
                    logs[at], is_known[at] = np.log10(n + 1.0), n > 0
                lengths = np.array([len(r) for r in rows])
                begins = np.cumsum(lengths[lanes.order]) - lengths[lanes.order]
                n_known, count_log = np.empty(len(rows), np.int64), np.empty(len(rows))
                n_known[lanes.order] = np.add.reduceat(is_known[lanes.places].astype(np.int64), begins)
                count_log[lanes.order] = np.add.reduceat(logs[lanes.places], begins)
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), part.column("held_out"), pa.array(lengths), pa.array(n_known), pa.array(count_log),
                     pa.array(forward(fitted, lanes, emitted)[0] / np.log(10))], [key, "held_out", *SCORED.names])

    return texts_read.mapInArrow(run, StructType(texts_read.select(key, "held_out").schema.fields + SCORED.fields))


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", source: str = "text",
                states: int = STATES) -> DataFrame:
    """Train on the rows where ``held_out`` is false and score every row.

    Returns key, held_out, n_tokens, n_known, train_tokens, base_score and score.  Both
    scores are log10 probabilities of the whole text with its end: the base uses single
    token counts with one added, ``score`` the hidden Markov model.  Null and empty texts
    hold only the end.  Repeated rows are scored each on their own; with no training rows
    every token is unseen.
    """
    spark = docs.sparkSession
    docs = docs.select(key, F.coalesce(held_out, F.lit(False)).alias("held_out"), source)
    training = docs.where("not held_out")
    counts = store(count_words(training, source), "word-counts")
    vocab = vocabulary(counts)
    hashes = training.select(F.xxhash64(key).alias("h")).orderBy("h").limit(START_TEXTS).agg(F.max("h")).first()[0]
    first = training.where(F.xxhash64(key) <= F.lit(hashes)).select(source).limit(START_TEXTS).collect()
    model = starting_model([vocab.read((r[0] or "").encode())[0] for r in first], vocab, states)
    shared = spark.sparkContext.broadcast(vocab)

    def kernel():
        def apply(rows: list[bytes]) -> list:
            found = [shared.value.read(t) for t in rows]
            return [[ids.tobytes() for ids, _ in found], [rare for _, rare in found]]

        return apply

    read = store(add_columns(docs, source, READ, kernel).drop(source)
                 .withColumn("row", F.monotonically_increasing_id()), "symbols")
    training = read.where("not held_out")
    for i in range(PASSES):
        counts, words = train_pass(training, vocab, model, words=i == PASSES - 1)
        model = normalised(counts, vocab.overall)
    size = float(np.log10(vocab.n_tokens + vocab.n_words + 1))
    return score_symbols(read, key, vocab, model, mix_words(words, counts, vocab)).select(
        key, "held_out", "n_tokens", "n_known", F.lit(vocab.n_tokens).cast("long").alias("train_tokens"),
        (F.col("count_log") - F.col("n_tokens") * size).alias("base_score"), "score")
