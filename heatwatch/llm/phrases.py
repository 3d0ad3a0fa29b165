"""Phrases whose words occur together far more often than by chance.

Phrases are counted exactly in weighted acyclic automata: every state stands for a phrase,
each arc adds a word, and a state's weight is how often the phrase occurs. The work takes
three passes over the texts:

1. Words are counted. A phrase can only be frequent if its words are.
2. Pairs of frequent words are counted, for the same reason.
3. Each task sorts the phrases of its texts that consist of frequent pairs, adds them to an
   automaton batch by batch, and hands it on in ranges of phrases in sorted order. The automata of a range are united,
   weights added, and rare phrases left out.

Each frequent phrase is then cut in two at every place. The counts of the parts are looked up by composing
the sorted list of parts with the automaton of their range.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwatch.llm.wordhash import hashed_words, joined_texts, mixed
from heatwatch.session import materialize

#: Characters that end a piece of text, which no phrase crosses, and those between words.
BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
GAPS = BREAKS + b"\x20\x09"

#: Frequent words and pairs are known to the tasks by one bit for each value of their hash's lowest bits, this many (2 MB).
FILTER_BITS = 24

#: Different phrases that one range of automata holds, about, before rare ones are left out.
RANGE_PHRASES = 1_000_000

#: Words with their spelling that a task holds before it hands on their counts.
HELD_WORDS = 100_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


class CountAutomaton:
    """Phrases as paths of words from a start state, with a weight on every state.

    ``layers`` holds, for each length, the arcs into the states of that length, sorted by the state
    they leave and their word: ``source``, ``word`` and ``weight``.
    """

    def __init__(self, layers: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        self.layers = layers

    @classmethod
    def from_phrases(cls, words: np.ndarray, weights: np.ndarray, longest: int) -> CountAutomaton:
        """Build from phrases, one row of word numbers each, padded with zeros; weights of equal phrases add up."""
        order = np.lexsort(words.T[::-1])
        words, weights = words[order], weights[order]
        layers, state = [], np.zeros(len(words), np.int64)
        for depth in range(longest):
            alive = words[:, depth] != 0
            words, weights, state = words[alive], weights[alive], state[alive]
            word = words[:, depth]
            new = np.ones(len(word), bool)
            new[1:] = (state[1:] != state[:-1]) | (word[1:] != word[:-1])
            ends = words[:, depth + 1] == 0 if depth + 1 < longest else np.ones(len(word), bool)
            source, number = state[new], np.cumsum(new) - 1
            weight = np.zeros(len(source), np.int64)
            np.add.at(weight, number[ends], weights[ends])
            layers.append((source, word[new], weight))
            state = number
        return cls(layers)

    def __len__(self) -> int:
        return sum(len(weight) for *_, weight in self.layers)

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases with a weight, in order of length, as word rows and weights."""
        longest, found, weights = len(self.layers), [], []
        above = np.zeros((1, longest), np.uint64)
        for depth, (source, word, weight) in enumerate(self.layers):
            above = above[source]
            above[:, depth] = word
            found.append(above[weight > 0])
            weights.append(weight[weight > 0])
        return np.concatenate(found), np.concatenate(weights)

    def union(self, others: Iterable[CountAutomaton]) -> CountAutomaton:
        """The phrases of several automata, with the sums of their weights."""
        words, weights = zip(*(automaton.phrases() for automaton in [self, *others]))
        return self.from_phrases(np.concatenate(words), np.concatenate(weights), len(self.layers))

    def compose(self, words: np.ndarray) -> np.ndarray:
        """The weights of the given phrases, zero for unknown ones, found by following all of them word by word."""
        state, result = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for depth, (source, word, weight) in enumerate(self.layers):
            alive = np.flatnonzero((state >= 0) & (words[:, depth] != 0))
            arcs = np.rec.fromarrays([source, word], names="source,word")
            asked = np.rec.fromarrays([state[alive], words[alive, depth]], names="source,word")
            both, place = np.unique(np.concatenate([arcs, asked]), return_inverse=True)
            target = np.full(len(both), -1)
            target[place[: len(arcs)]] = np.arange(len(arcs))
            state[alive] = target[place[len(arcs) :]]
            ends = alive[(words[alive, depth + 1] == 0) if depth + 1 < words.shape[1] else np.ones(len(alive), bool)]
            known = ends[state[ends] >= 0]
            result[known] = weight[state[known]]
            state[ends] = -1
        return result

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.layers), *(len(weight) for *_, weight in self.layers)], np.int64)
        return b"".join([sizes.tobytes(), *(part.tobytes() for layer in self.layers for part in layer)])

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        longest = int(np.frombuffer(data, np.int64, 1)[0])
        at, layers = 8 * (longest + 1), []
        for size in np.frombuffer(data, np.int64, longest, 8).tolist():
            parts = []
            for kind in (np.int64, np.uint64, np.int64):
                parts.append(np.frombuffer(data, kind, size, at))
                at += 8 * size
            layers.append(tuple(parts))
        return cls(layers)


def _tokens(batch: pd.DataFrame) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Data, word numbers by language, piece, document, start and end of all words, chunk by chunk."""
    seed = np.array([xxhash.xxh64_intdigest(lang.encode()) for lang in batch["lang"]], np.uint64)
    done, is_break = 0, np.zeros(256, bool)
    is_break[list(BREAKS)] = True
    for data, places in joined_texts(batch["text"]):
        words, starts, ends = hashed_words(data, GAPS)
        doc = done + np.searchsorted(places, starts, "right") - 1
        piece = np.searchsorted(np.flatnonzero(is_break[np.frombuffer(data, np.uint8)]), starts)
        number = mixed(words ^ seed[doc])
        yield data, np.where(number == 0, _STEP, number), piece, doc, starts, ends
        done += len(places) - 1


def _pairs(words: np.ndarray) -> np.ndarray:
    return mixed(words[:-1] * _STEP + words[1:])


def _order_key(words: np.ndarray) -> np.ndarray:
    """A number that rises with phrases in sorted order: the first 16 bits of their first words."""
    key = np.zeros(len(words), np.uint64)
    for depth in range(4):
        key <<= np.uint64(16)
        if depth < words.shape[1]:
            key |= words[:, depth] >> np.uint64(48)
    return key >> np.uint64(1)


def _merged_words(found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    """Counts of several chunks of text as one table with each word once."""
    numbers, ns, words, lang = (np.concatenate(column) for column in zip(*found))
    number, first, place = np.unique(numbers, return_index=True, return_inverse=True)
    return pd.DataFrame({
        "lang": lang[first],
        "word": [word.decode("utf-8", "replace") for word in words[first]],
        "number": number.astype(np.uint64).view(np.int64),
        "n": np.bincount(place, ns, len(number)).astype(np.int64),
    })


def _counted_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words of the texts with their counts, handed on in parts so that few spellings are in memory at a time."""
    for batch in batches:
        langs, found, size = batch["lang"].to_numpy(), [], 0
        for data, words, _, doc, starts, ends in _tokens(batch):
            number, first, n = np.unique(words, return_index=True, return_counts=True)
            text = np.array([data[a:b] for a, b in zip(starts[first], ends[first])] + [None], object)[:-1]
            found.append((number, n, text, langs[doc[first]]))
            size += len(number)
            if size > HELD_WORDS:
                yield _merged_words(found)
                found, size = [], 0
        if size:
            yield _merged_words(found)


def _word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``word``, its number and how often it occurs."""
    counts = texts.mapInPandas(_counted_words, "lang string, word string, number long, n long")
    return counts.groupBy("lang", "word", "number").agg(F.sum("n").alias("n"))


def _filter(numbers: DataFrame) -> np.ndarray:
    """One bit for each value of the lowest bits of ``number`` that occurs; at most 2**18 rows reach the driver."""
    place = F.col("number").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    rows = (
        numbers.groupBy(F.shiftright(place, 6).alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(number & 63 AS int))")).alias("bits"))
        .toPandas()
    )
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bits[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return bits.view(np.uint64)


def _passes(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    place = numbers & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _joined_pairs(words: np.ndarray, piece: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Where a word and the next one lie in one piece and are both frequent."""
    known = _passes(frequent, words)
    return (piece[:-1] == piece[1:]) & known[:-1] & known[1:]


def _pair_counts(texts: DataFrame, frequent_words) -> DataFrame:
    """Number of each pair of frequent words, how often it occurs, and its place in the order of phrases."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for _, words, piece, *_ in _tokens(batch):
                at = np.flatnonzero(_joined_pairs(words, piece, frequent_words.value))
                found.append((_pairs(words)[at], _order_key(np.stack([words[at], words[at + 1]], axis=1))))
            numbers, keys = (np.concatenate(column) for column in zip(*found)) if found else [np.empty(0, np.uint64)] * 2
            number, first, n = np.unique(numbers, return_index=True, return_counts=True)
            yield pd.DataFrame({"number": number.view(np.int64), "key": keys[first].view(np.int64), "n": n})

    return texts.mapInPandas(count, "number long, key long, n long").groupBy("number", "key").agg(F.sum("n").alias("n"))


def _bounds(pairs: DataFrame, longest: int) -> np.ndarray:
    """Where ranges of phrases end, so that each holds about ``RANGE_PHRASES`` phrases of the texts.

    The counts of pairs are summed by the start of their place in the order. A start that is
    crowded is cut evenly, and so is a single pair with very many phrases.
    """
    starts, weights = [], []
    for shift, least in ((47, 0), (31, RANGE_PHRASES)):
        summed = pairs.groupBy(F.shiftright("key", shift).alias("start")).agg((F.sum("n") * (longest - 1)).alias("n"))
        rows = summed.where(F.col("n") > least).toPandas()
        for start, n in zip(rows["start"].tolist(), rows["n"].tolist()):
            parts = -(-n // RANGE_PHRASES)
            starts += [(start << shift) + i * (1 << shift) // parts for i in range(parts)]
            weights += [n / parts] * parts
    order = np.argsort(np.array(starts, np.uint64), kind="stable")
    filled = np.cumsum(np.array(weights, float)[order]) // RANGE_PHRASES
    return np.array(starts, np.uint64)[order][1:][np.diff(filled) > 0]


def _by_range(words: np.ndarray, weights: np.ndarray, bounds: np.ndarray) -> pd.DataFrame:
    """Phrases as one automaton for each range that they lie in."""
    place = np.searchsorted(bounds, _order_key(words), "right")
    ranges, longest = np.unique(place), words.shape[1]
    parts = [CountAutomaton.from_phrases(words[place == r], weights[place == r], longest).to_bytes() for r in ranges]
    return pd.DataFrame({"range": ranges, "automaton": parts})


def _text_automata(texts: DataFrame, frequent_words, frequent_pairs, bounds: np.ndarray, longest: int) -> DataFrame:
    """Automata of the phrases that consist of frequent pairs, by task and range."""

    def phrases(words: np.ndarray, piece: np.ndarray) -> CountAutomaton:
        linked = _joined_pairs(words, piece, frequent_words.value)
        linked[linked] = _passes(frequent_pairs.value, _pairs(words)[linked])
        starts, number, rows, weights = np.flatnonzero(linked), words, [np.zeros((0, longest), np.uint64)], [np.zeros(0, np.int64)]
        for size in range(2, longest + 1):
            number = mixed(number[: len(words) - size + 1] * _STEP + words[size - 1 :])
            _, first, n = np.unique(number[starts], return_index=True, return_counts=True)
            row = np.zeros((len(first), longest), np.uint64)
            for i in range(size):
                row[:, i] = words[starts[first] + i]
            rows.append(row)
            weights.append(n)
            starts = starts[starts + size - 1 < len(linked)]
            starts = starts[linked[starts + size - 1]]
        return CountAutomaton.from_phrases(np.concatenate(rows), np.concatenate(weights), longest)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = empty = CountAutomaton.from_phrases(np.zeros((0, longest), np.uint64), np.zeros(0, np.int64), longest)
        for batch in batches:
            total = total.union(phrases(words, piece) for _, words, piece, *_ in _tokens(batch))
            if len(total) > RANGE_PHRASES:
                yield _by_range(*total.phrases(), bounds)
                total = empty
        yield _by_range(*total.phrases(), bounds)

    return texts.mapInPandas(build, "range long, automaton binary")


def _word_automata(words: DataFrame, bounds: np.ndarray, longest: int) -> DataFrame:
    """The frequent words as phrases of one word."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            phrases = np.zeros((len(batch), longest), np.uint64)
            phrases[:, 0] = batch["number"].to_numpy(np.int64).view(np.uint64)
            yield _by_range(phrases, batch["n"].to_numpy(np.int64), bounds)

    return words.select("number", "n").mapInPandas(build, "range long, automaton binary")


def _padded(phrases: pd.Series, longest: int) -> np.ndarray:
    rows = np.zeros((len(phrases), longest), np.uint64)
    for row, phrase in zip(rows, phrases):
        row[: len(phrase)] = np.asarray(phrase, np.int64).view(np.uint64)
    return rows


def _part_counts(automata: DataFrame, parts: DataFrame, bounds: np.ndarray, longest: int) -> DataFrame:
    """How often each ``part``, an array of word numbers, occurs."""

    @F.pandas_udf("long")
    def range_of(phrases: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, _order_key(_padded(phrases, longest)), "right"))

    def look_up(automaton: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(automaton) or not len(asked):
            return pd.DataFrame({"part": pd.Series(dtype=object), "n": pd.Series(dtype="int64")})
        counts = CountAutomaton.from_bytes(automaton["automaton"][0]).compose(_padded(asked["part"], longest))
        return pd.DataFrame({"part": asked["part"], "n": counts})

    asked = parts.select("part", range_of("part").alias("range")).groupBy("range")
    return automata.groupBy("range").cogroup(asked).applyInPandas(look_up, "part array<long>, n long")


def _listed(automata: DataFrame) -> DataFrame:
    """All phrases of the automata, as arrays of word numbers, with their counts."""

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for automaton in batch["automaton"]:
                words, weights = CountAutomaton.from_bytes(automaton).phrases()
                rows = [row[:size] for row, size in zip(words.view(np.int64), (words != 0).sum(axis=1))]
                yield pd.DataFrame({"phrase": rows, "a": weights})

    return automata.mapInPandas(phrases, "phrase array<long>, a long")


def _uncovered(phrases: DataFrame, percent: int, longest: int) -> DataFrame:
    """Leave out phrases inside a longer one that occurs in at least ``percent`` of their places."""
    size = F.size("phrase")
    inner = [
        F.when((size > length) & (size >= start + length - 1), F.slice("phrase", start, length))
        for length in range(2, longest)
        for start in range(1, longest - length + 2)
    ]
    covers = phrases.where(size > 2).select(F.explode(F.array_compact(F.array(*inner))).alias("phrase"), F.col("a").alias("cover"))
    covers = covers.groupBy("phrase").agg(F.max("cover").alias("cover"))
    kept = F.col("cover").isNull() | (F.col("cover") * 100 < F.col("a") * percent)
    return phrases.join(covers, "phrase", "left").where(kept).select("phrase", "a")


def collocations(
    docs: DataFrame,
    longest: int = 5,
    least: int = 100,
    covered: int = 100,
    most: int = 2000,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """The phrases of each language whose parts occur together most above chance.

    A phrase has 2 to ``longest`` words of one piece of text, between punctuation marks or line ends, and
    occurs at least ``least`` times. With ``a`` its count, ``l`` and ``r`` those of its two parts and ``n`` all
    words of the language, its score is 1000 * a * n / (l * r), rounded down, at the cut where that is lowest. Phrases inside a longer
    one that covers at least ``covered`` percent of their occurrences are left out. Returns the ``most``
    highest-scoring phrases of each language by ``rank``. A null language is ``und``; null and empty texts hold
    no words. A-Z is lower-cased. Every row counts, repeated ones too. Words are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    words = materialize(_word_counts(texts))
    frequent = words.where(F.col("n") >= least)
    word_bits = spark.sparkContext.broadcast(_filter(frequent))
    pairs = materialize(_pair_counts(texts, word_bits).where(F.col("n") >= least))
    pair_bits = spark.sparkContext.broadcast(_filter(pairs))
    bounds = _bounds(pairs, longest)

    def unite(group: pd.DataFrame) -> pd.DataFrame:
        first, *others = map(CountAutomaton.from_bytes, group["automaton"])
        found, counts = first.union(others).phrases()
        known = counts >= least
        united = CountAutomaton.from_phrases(found[known], counts[known], longest)
        return pd.DataFrame({"range": group["range"][:1], "automaton": [united.to_bytes()]})

    shards = _text_automata(texts, word_bits, pair_bits, bounds, longest).union(_word_automata(frequent, bounds, longest))
    automata = materialize(shards.groupBy("range").applyInPandas(unite, "range long, automaton binary"))

    phrases = materialize(_listed(automata).where(F.size("phrase") > 1))
    cuts = _uncovered(phrases, covered, longest).select(
        "phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("cut")
    )
    first, rest = F.expr("slice(phrase, 1, cut)"), F.expr("slice(phrase, cut + 1, size(phrase))")
    cuts = materialize(cuts.withColumns({"first": first, "rest": rest}))
    parts = cuts.select(F.explode(F.array("first", "rest")).alias("part")).distinct()
    counts = materialize(_part_counts(automata, parts, bounds, longest))
    cuts = cuts.join(counts.toDF("first", "l"), "first").join(counts.toDF("rest", "r"), "rest")

    spelled = (
        phrases.join(cuts.select("phrase").distinct(), "phrase", "left_semi")
        .select("phrase", F.posexplode("phrase").alias("at", "number"))
        .join(frequent.select("number", "lang", "word"), "number")
        .groupBy("phrase")
        .agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
        .select(F.col("phrase").alias("numbers"), "lang", F.array_join("words.word", " ").alias("phrase"))
    )
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    exact = {name: F.col(name).cast("decimal(19,0)") for name in "anlr"}
    scored = cuts.withColumnRenamed("phrase", "numbers").join(spelled, "numbers").join(F.broadcast(totals), "lang")
    scored = scored.withColumns({"over": exact["a"] * 1000 * exact["n"], "under": exact["l"] * exact["r"]})
    scored = scored.withColumn("score", F.expr("over div under"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
