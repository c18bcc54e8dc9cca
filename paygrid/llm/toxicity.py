"""Toxicity scores from two class-conditional Kneser-Ney character models.

One model of the letters of words is counted on toxic texts and one on
ordinary texts. Both back off to one shared model, whose counts are the
numbers of different contexts a letter follows in either class, so an
expression that is rare in both classes says little, and one that is known
only from toxic texts says much, also in words never seen before.

A text is scored by the difference of its log-likelihoods under the two
models, normalised by its number of words: over the whole text and over its
most toxic passage, so a short outburst in a long text isn't diluted. A
logistic curve turns the two into a probability; it is fitted on texts whose
words the models had not counted.

All labelled texts are counted, by Spark aggregations, and the finished model
is a table that stays one: it has a row for each different word beginning and
grows with the vocabulary. Each different word of the texts is scored once,
next to the part of the model that shares its first letters. Only words that
are clearly likelier in toxic texts are evidence; these few go to the texts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from .tables import stored, stored_for_now, texts
from .words import WordTable, chunks, few_at_once, mix, word_hashes

ORDERS = (12, 10, 8, 6, 4, 2, 1)  # letters looked at together: by class, then by the shared model
TOXIC_SHARE = 0.01  # expected share of toxic expressions in a toxic text
DISCOUNT = 0.75
PASSAGE_WORDS = 40
MOST_DRAWN = 2000  # texts per class that the curve is fitted on
MOST_SENT = 5_000_000  # labels sent to every executor
GRAMS_AT_ONCE = 100_000
WORDS_AT_ONCE = 400_000  # different words held before they are passed on
MARKS = "evidence found so far"
MARKS_TYPE = ArrayType(StructType([StructField("at", LongType()), StructField("value", DoubleType())]))
THRESHOLD = 0.7
LONGEST = ORDERS[0]
PAD = " " * (LONGEST - 1)
HEAD = 3  # first letters by which words and model meet
LEAST_EVIDENCE = 0.02  # of a word, as a log-likelihood ratio of mixed texts
WORDS_SENT = 5_000_000  # words of evidence sent to the texts in one pass, 12 bytes each
CLASSES = ("ordinary", "toxic")
HALVES, ALL = (0, 1), 2  # parts of the labelled texts that have a model of their own
LETTER = np.uint64(0x9E3779B97F4A7C15)
FOUND = pa.schema([("part", pa.int32()), ("number", pa.int64()), ("word", pa.string()), ("ratio", pa.float64())])


def _hashes(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each context, and of context and letter; one array of characters for each place."""
    context = np.zeros(len(columns[-1]), np.uint64)
    for codes in columns[:-1]:
        context = (context + codes + np.uint64(1)) * LETTER
        context ^= context >> np.uint64(29)
    return context, mix(context + columns[-1])


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


def grams(pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each letter of each piece: hash of its context, hash of context and letter, piece number.

    The context is the ``LONGEST - 1`` characters before the letter; blanks
    stand before a piece.
    """
    codes = _codes("".join(f"{PAD}{p}" for p in pieces))
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    owner = np.repeat(np.arange(len(pieces)), sizes)
    at = np.arange(len(owner)) + (owner + 1) * len(PAD)
    return *_hashes([codes[at - back] for back in range(len(PAD), -1, -1)]), owner


def _first_seen(numbers: np.ndarray) -> np.ndarray:
    """Place of each number's first occurrence, where numbers were given in order of arrival."""
    return np.flatnonzero(np.diff(np.maximum.accumulate(numbers), prepend=-1))


def _get(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, default: float) -> np.ndarray:
    found, values = table
    if not len(found):
        return np.full(len(keys), default)
    at = np.minimum(np.searchsorted(found, keys), len(found) - 1)
    return np.where(found[at] == keys, values[at], default)


def _forgetful(run):
    """``run`` in a worker that first forgets the words that other jobs left there."""
    def start(batches: Iterator) -> Iterator:
        WordTable.release()
        return run(batches)

    return start


def _words_of(docs: DataFrame, columns: tuple[str, ...], collect: type[set] | type[Counter]) -> DataFrame:
    """``word``, the named whole-number columns and, from a ``Counter``, ``n``: the lower-cased words of the texts.

    A worker holds some ``WORDS_AT_ONCE`` different words, however many texts
    come at once; a word that comes again later is one more row.
    """
    def rows(key: tuple[int, ...], words: set[str] | Counter[str]) -> pa.RecordBatch:
        found = {"word": pa.array(list(words), pa.string())}
        found |= {c: pa.array(np.full(len(words), value, np.int32)) for c, value in zip(columns, key)}
        if collect is Counter:
            found["n"] = pa.array(list(words.values()), pa.int64())
        return pa.RecordBatch.from_pydict(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(collect)
        for batch in few_at_once(batches):
            keys = zip(*(batch.column(c).to_pylist() for c in columns)) if columns else repeat(())
            for key, text in zip(keys, batch.column("text").to_pylist()):
                found[key].update(text.lower().split())
            if sum(map(len, found.values())) > WORDS_AT_ONCE:
                yield from (rows(*item) for item in found.items())
                found.clear()
        yield from (rows(*item) for item in found.items())

    schema = ["word string", *[f"{c} int" for c in columns], *["n long"] * (collect is Counter)]
    return docs.select("text", *columns).mapInArrow(_forgetful(run), ", ".join(schema))


def count_words(labelled: DataFrame) -> DataFrame:
    """``word`` and how often each class of each half has it, from rows ``text, toxic, half``."""
    found = _words_of(labelled, ("half", "toxic"), Counter)
    return found.groupBy("word").agg(*[
        F.sum(F.when((F.col("half") == half) & (F.col("toxic") == toxic), F.col("n")).otherwise(0))
        .alias(f"{name}{half}") for half in HALVES for toxic, name in enumerate(CLASSES)])


def count_letters(words: DataFrame) -> DataFrame:
    """``gram`` (a letter after its context) and how often each class of each half has it."""
    columns = [f"{name}{half}" for half in HALVES for name in CLASSES]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            padded = [f"{PAD}{w} " for w in batch["word"]]
            times = [len(w) - len(PAD) for w in padded]
            found = {c: np.repeat(batch[c].to_numpy(), times) for c in columns}
            yield pd.DataFrame({"gram": [w[i:i + LONGEST] for w, n in zip(padded, times) for i in range(n)],
                                **found})

    found = words.mapInPandas(run, "gram string, " + ", ".join(f"{c} long" for c in columns))
    return found.groupBy("gram").agg(*[F.sum(c).alias(c) for c in columns])


def _smoothed(context: np.ndarray, letter: np.ndarray, counts: np.ndarray, backoff: np.ndarray) -> np.ndarray:
    """Kneser-Ney probability of each row's letter, from the count of each numbered letter."""
    once = _first_seen(letter)
    seen = np.bincount(context[once], counts[letter[once]])[context]
    kinds = np.bincount(context[once])[context]
    return (np.maximum(counts[letter] - DISCOUNT, 0) + DISCOUNT * kinds * backoff) / seen


def _pair_backoff(pairs: pd.DataFrame, part: int) -> tuple[np.ndarray, np.ndarray]:
    """Probability of a letter after one other, by hash, from all pairs and their numbers of contexts."""
    pairs = pairs[pairs[f"n{part}"] > 0]
    codes = _codes("".join(pairs["pair"])).reshape(-1, 2)
    letter = pd.factorize(codes[:, 1])[0]
    alone = _smoothed(np.zeros_like(letter), letter, np.bincount(letter), np.full(len(letter), 1 / 256))
    chance = _smoothed(pd.factorize(codes[:, 0])[0], np.arange(len(codes)), pairs[f"n{part}"].to_numpy(), alone)
    keys = _hashes(list(codes.T))[1]
    order = np.argsort(keys)
    return keys[order], chance[order]


def _ratios(codes: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray,
            pairs: tuple[np.ndarray, np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, hash and log-likelihood ratio of each context, and of the distinct letters in context ``codes``.

    In the shared model a letter counts once for each different context of the
    next longer order that it follows.
    """
    columns = list(codes.T)
    levels = [[pd.factorize(x)[0] for x in _hashes(columns[-order:])] for order in ORDERS[1:-2]]
    longer = [np.arange(len(codes)), *(letter for _, letter in levels)]
    backoff = _get(pairs, _hashes(columns[-2:])[1], np.nan)
    for (context, letter), above in reversed(list(zip(levels, longer))):
        backoff = _smoothed(context, letter, np.bincount(letter[_first_seen(above)]), backoff)
    places, keys = _hashes(columns)
    before, places = pd.factorize(places)
    ratio, spare = np.zeros(len(keys)), np.zeros(len(places))
    for sign, counts in ((1, toxic), (-1, ordinary)):
        seen = np.bincount(before, counts, len(places))
        kinds = np.bincount(before[counts > 0], minlength=len(places))
        left = np.where(seen > 0, DISCOUNT * kinds / np.maximum(seen, 1), 1.0)
        own = np.maximum(counts - DISCOUNT, 0) / np.maximum(seen[before], 1)
        ratio += sign * np.log(own + left[before] * backoff)
        spare += sign * np.log(left)
    return [(_first_seen(before), places, spare), (np.arange(len(keys)), keys, ratio)]


def _together(beginning: str) -> int:
    """Number of the words and of the part of the model that begin like this; -1 where all need it."""
    return -1 if len(beginning) < HEAD else crc32(beginning[:HEAD].encode("utf-8", "surrogatepass"))


def letter_ratios(counts: DataFrame, parts: tuple[int, ...]) -> DataFrame:
    """``part, head, key, ratio``: the word models of ``parts``, of contexts and of letters in context.

    ``head`` stands for the first letters of the gram or context.
    All orders from four letters up look at three letters or more before the
    letter, so grams that agree in those are worked on together, apart from
    all others. Only the pairs of letters, which are few, are needed everywhere.
    """
    held = [F.col(f"ordinary{half}") + F.col(f"toxic{half}") > 0 for half in HALVES]
    fours = counts.groupBy(F.substring("gram", -4, 4).alias("four")).agg(
        *[F.max(h).cast("int").alias(f"n{half}") for half, h in zip(HALVES, held)], F.lit(1).alias(f"n{ALL}"))
    pairs = fours.groupBy(F.substring("four", 3, 2).alias("pair")).agg(
        *[F.sum(f"n{part}").alias(f"n{part}") for part in parts]).toPandas()
    sent = counts.sparkSession.sparkContext.broadcast({part: _pair_backoff(pairs, part) for part in parts})

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        codes, out = _codes("".join(rows["gram"])).reshape(-1, LONGEST), []
        heads = [np.array([_together(gram[:end].lstrip(" ")) for gram in rows["gram"]]) for end in (-1, LONGEST)]
        by_half = [[rows[f"{name}{half}"].to_numpy() for name in CLASSES] for half in HALVES]
        by_part = [*by_half, [sum(x) for x in zip(*by_half)]]
        for part in parts:
            ordinary, toxic = by_part[part]
            own = np.flatnonzero(ordinary + toxic)
            if len(own):
                found = _ratios(codes[own], ordinary[own], toxic[own], sent.value[part])
                out += [pd.DataFrame({"part": part, "head": head[own[at]], "key": keys.view(np.int64), "ratio": ratio})
                        for head, (at, keys, ratio) in zip(heads, found)]
        return pd.concat(out)

    groups = counts.count() // GRAMS_AT_ONCE + 1
    together = F.pmod(F.xxhash64(F.substring("gram", LONGEST - 3, 3)), F.lit(groups))
    return counts.groupBy(together.alias("together")).applyInPandas(
        run, "part int, head long, key long, ratio float")


def distinct_words(docs: DataFrame, *columns: str) -> DataFrame:
    """``word`` and the named columns: each different word of the texts once, lower-cased."""
    return _words_of(docs, columns, set).distinct()


def word_ratios(words: DataFrame, ratios: DataFrame, least: float = -np.inf) -> DataFrame:
    """``part, word, ratio``: each word's log-likelihood ratio under the model of its ``part``.

    All letters of a word but those far behind share its first letters with
    their grams, so a word meets only that part of the model. The letters of
    long words whose gram doesn't reach the beginning go apart, each with its
    gram. What belongs to shorter beginnings is needed by all: pairs of
    letters at most, which are few. Words below ``least`` may be left out.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for part, word, number in zip(batch["part"], batch["word"], batch["number"]):
                whole = f"{word} "
                if len(whole) <= LONGEST:
                    rows.append((part, None, word, None, _together(whole)))
                    continue
                rows.append((part, number, word, whole[:LONGEST], _together(whole)))
                rows += [(part, number, None, whole[end - LONGEST:end], _together(whole[end - LONGEST:end]))
                         for end in range(LONGEST + 1, len(whole) + 1)]
                if len(rows) > GRAMS_AT_ONCE:
                    yield _pieces(rows)
                    rows = []
            yield _pieces(rows)

    def _pieces(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["part", "number", "word", "piece", "head"]).astype({"number": "Int64"})

    # Numbers below 2 ** 52 survive the way through doubles that pandas takes for columns with nulls.
    number = F.shiftright(F.xxhash64("word"), 12).alias("number")
    pieces = words.select("part", "word", number).mapInPandas(
        cut, "part int, number long, word string, piece string, head long")
    shared = ratios.filter("head = -1").toPandas()
    tables = {part: _lookup(own) for part, own in shared.groupby("part")}
    sent = words.sparkSession.sparkContext.broadcast(tables)
    nothing = np.zeros(0, np.uint64), np.zeros(0, np.float32)

    def rate(pieces: pd.DataFrame, near: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[pd.DataFrame]:
        for part, own in pieces.groupby("part"):
            context, letter, owner = grams(own["piece"].fillna(own["word"] + " ").tolist())

            def known(keys: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
                found = _get(near.get(part, nothing), keys, np.nan)
                found = np.where(np.isnan(found), _get(sent.value.get(part, nothing), keys, np.nan), found)
                return np.where(np.isnan(found), otherwise, found)

            ratio = known(letter, known(context, 0.0))
            # Of a piece from within a word only the last letter is asked for.
            last = np.append(owner[1:] != owner[:-1], True) if len(owner) else np.zeros(0, bool)
            ratio = np.where(last | own["word"].notna().to_numpy()[owner], ratio, 0)
            found = own[["part", "number", "word"]].assign(ratio=np.bincount(owner, ratio, len(own)))
            yield found[found["number"].notna() | (found["ratio"] >= least)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Remember the part of the model, which comes first, then let the words pass by."""
        model, near = [], None
        for batch in batches:
            known = len(batch) - batch.column("ratio").null_count
            if known:
                model.append(pd.DataFrame({c: batch.column(c)[:known].to_numpy() for c in ("part", "key", "ratio")}))
            if known == len(batch):
                continue
            if near is None:
                near = {part: _lookup(own) for part, own in pd.concat(model).groupby("part")} if model else {}
                model.clear()
            asked = batch.slice(known).select(["part", "key", "word", "piece"]).rename_columns(
                ["part", "number", "word", "piece"])
            for found in rate(asked.to_pandas(), near):
                yield pa.RecordBatch.from_pandas(found, FOUND, preserve_index=False)

    # Only words are without a ratio, so that they follow the model.
    pieces = pieces.select("head", "part", F.col("number").alias("key"), "word", "piece",
                           F.lit(None).cast("float").alias("ratio"))
    dealt = ratios.filter("head != -1").unionByName(pieces, allowMissingColumns=True).repartition(
        ratios.count() // GRAMS_AT_ONCE + 1, "head").sortWithinPartitions(F.col("ratio").isNull())
    found = dealt.mapInArrow(run, "part int, number long, word string, ratio double")
    whole = found.groupBy("part", F.coalesce("number", F.xxhash64("word"))).agg(
        F.max("word").alias("word"), F.sum("ratio").alias("ratio"))
    return whole.select("part", "word", "ratio")


def _lookup(model: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    keys = model["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], model["ratio"].to_numpy(np.float32)[order]


def evidence(words: DataFrame, ratios: DataFrame) -> DataFrame:
    """``part, key, value``: the words that are clearly likelier in toxic texts, by hash, and how much they tell.

    Most words of a toxic text are ordinary, so the toxic side is a mixture.
    """
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = word_hashes(batch["word"].tolist())[0]
            yield batch[["part", "value"]].assign(key=keys.view(np.int64))

    toxic = F.exp(F.least(F.col("ratio"), F.lit(30.0)))
    value = F.log(F.lit(1 - TOXIC_SHARE) + F.lit(TOXIC_SHARE) * toxic)
    least = float(np.log((np.exp(LEAST_EVIDENCE) - 1 + TOXIC_SHARE) / TOXIC_SHARE)) - 1e-6
    found = word_ratios(words, ratios, least).select("part", "word", value.cast("float").alias("value"))
    return stored(found.filter(F.col("value") >= LEAST_EVIDENCE).mapInPandas(
        hashed, "part int, key long, value float"), "evidence")


def text_features(at: np.ndarray, values: np.ndarray, n: int) -> tuple[float, float]:
    """Mean evidence of a text's ``n`` words, and that of its most toxic passage, from the words that have any."""
    if not len(at):
        return 0.0, 0.0
    run = np.concatenate([[0.0], np.cumsum(values)])
    ends = np.searchsorted(at, at + PASSAGE_WORDS)
    return run[-1] / n, (run[ends] - run[:-1]).max() / PASSAGE_WORDS


def _marks(texts: list[str | None], words: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Of each text: places and values of the words that are in ``words``, and its number of words."""
    split = [" ".join((text or "").lower().split()) for text in texts]
    for start, end in chunks(split):
        keys, firsts = word_hashes(split[start:end])
        values = _get(words, keys, 0.0)
        at = np.flatnonzero(values)
        cuts = np.searchsorted(at, firsts)
        for a, b, first, after in zip(cuts[:-1], cuts[1:], firsts[:-1], firsts[1:]):
            yield at[a:b] - first, values[at[a:b]].astype(np.float64), int(after - first)


def _with_features(docs: DataFrame, words: DataFrame, finish: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
                   schema: StructType | str) -> DataFrame:
    """``finish(rows, features)`` for all rows of ``docs``, whose texts are looked up in ``words``.

    ``words`` (``key, value``) go to the texts, which stay where they are: at
    most ``WORDS_SENT`` or so in one pass, and what a pass finds is kept with
    the row for the next one.
    """
    passes, plain = words.count() // WORDS_SENT + 1, docs.schema.fields
    remove = None
    for number in range(passes):
        own = words.filter(F.pmod("key", F.lit(passes)) == number).select("key", F.col("value").alias("ratio"))
        sent = docs.sparkSession.sparkContext.broadcast(_lookup(own.toArrow().to_pandas()))

        def run(batches: Iterator[pa.RecordBatch], sent=sent, number=number) -> Iterator[pa.RecordBatch]:
            WordTable.release()
            for batch in few_at_once(batches):
                found = list(_marks(batch.column("text").to_pylist(), sent.value))
                rows = batch
                if number:
                    rows = batch.drop_columns([MARKS])
                    found = [_joined(marks, earlier) for marks, earlier in zip(found, batch.column(MARKS).to_pylist())]
                if number == passes - 1:
                    yield finish(rows, np.array([text_features(*f) for f in found]).reshape(-1, 2))
                else:
                    marks = [[{"at": a, "value": v} for a, v in zip(at.tolist(), values.tolist())] for at, values, _ in found]
                    yield rows.append_column(MARKS, pa.array(marks, pa.list_(pa.struct(
                        [("at", pa.int64()), ("value", pa.float64())]))))

        if number == passes - 1:
            return docs.mapInArrow(run, schema)
        docs, done = stored_for_now(docs.mapInArrow(run, StructType([*plain, StructField(MARKS, MARKS_TYPE)])), "marked")
        if remove:
            remove()
        remove = done


def _joined(marks: tuple[np.ndarray, np.ndarray, int], earlier: list[dict]) -> tuple[np.ndarray, np.ndarray, int]:
    """``marks`` of a text together with those that earlier passes found, by place."""
    at = np.concatenate([marks[0], np.array([m["at"] for m in earlier], np.int64)])
    values = np.concatenate([marks[1], np.array([m["value"] for m in earlier], np.float64)])
    order = np.argsort(at)
    return at[order], values[order], marks[2]


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights and, last, the intercept of a ridge-penalised logistic regression (Newton's method).

    The penalty holds for features scaled to unit spread.
    """
    spread = np.maximum(features.std(axis=0), 1e-9)
    x = np.hstack([features / spread, np.ones((len(features), 1))])
    weights, ridge = np.zeros(x.shape[1]), np.diag([penalty] * features.shape[1] + [1e-6])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge,
                               x.T @ (labels - p) - ridge @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights / np.append(spread, 1.0)


@dataclass
class ToxicityModel:
    """The word model, as a table, and the curve that turns text features into a probability."""

    ratios: DataFrame
    curve: np.ndarray

    def evidence(self, docs: DataFrame) -> DataFrame:
        """The words of the texts that point to toxicity."""
        # Stored on their own, so that the files of one shuffle are gone before the next ones are written.
        words, remove = stored_for_now(distinct_words(docs).withColumn("part", F.lit(ALL)), "words")
        found = evidence(words, self.ratios)
        remove()
        return found


def probability(features: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ curve[:-1] + curve[-1], -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST_DRAWN) -> ToxicityModel | None:
    """Count the letters of all texts that ``labels`` (``doc_id, toxic``) names, then fit the curve.

    Copies of a text count once. The curve is fitted on about ``most`` texts of
    each class, drawn by a hash of doc_id, alike on every run; each is scored
    by a model of the half of the texts that it isn't in. Rows without a label
    are left out. None when a class has no text.
    """
    known = labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = stored(known, "labels")
    found = docs.filter("text is not null").select("doc_id", "text")
    digest = F.xxhash64("text")
    # Copies of one text would tie the two halves together.
    single = _with_texts(found, known).select("doc_id", "toxic", digest.alias("digest")).groupBy("digest").agg(
        F.max(F.struct("toxic", "doc_id")).alias("first"))
    single = stored(single.select("first.doc_id", "first.toxic", F.pmod("digest", F.lit(2)).cast("int")
                                  .alias("half")), "labelled")
    counts = {r["toxic"]: r["n"] for r in single.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return None
    letters, remove_letters = stored_for_now(count_letters(count_words(_with_texts(found, single))), "letters")
    halves, remove_halves = stored_for_now(letter_ratios(letters, HALVES), "ratios")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000))
    share = F.when(F.col("toxic") == 1, most / counts[1]).otherwise(most / counts[0])
    drawn = _with_texts(found, single.filter(draw < share * 1_000_000))
    drawn = stored(drawn.select("toxic", "text", (1 - F.col("half")).alias("part")), "drawn")
    words = evidence(distinct_words(drawn, "part"), halves)
    rows = pd.concat([_features(drawn.filter(F.col("part") == half), words.filter(F.col("part") == half))
                      for half in HALVES])
    remove_halves()
    ratios = stored(letter_ratios(letters, (ALL,)), "ratios")
    remove_letters()
    return ToxicityModel(ratios, fit_logistic(rows[["whole", "passage"]].to_numpy(), rows["toxic"].to_numpy()))


def _with_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled texts. Labels are a hundredth of their texts or less, so up to a limit they are
    sent to the texts, which then stay where they are."""
    return docs.join(F.broadcast(labels) if labels.count() <= MOST_SENT else labels, "doc_id")


def _features(drawn: DataFrame, words: DataFrame) -> pd.DataFrame:
    """``toxic`` and the two features of each text."""
    def finish(rows: pa.RecordBatch, features: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([rows.column("toxic"), *map(pa.array, features.T.copy())],
                                          names=["toxic", "whole", "passage"])

    return _with_features(drawn, words, finish, "toxic int, whole double, passage double").toPandas()


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id, score`` for every document; higher means more likely toxic.

    Null and empty texts score as texts without evidence. Without a model
    every score is 0.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    curve, rows = model.curve, texts(docs)

    def finish(rows: pa.RecordBatch, features: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(probability(features, curve))],
                                          names=["doc_id", "score"])

    return _with_features(rows, model.evidence(rows), finish, "doc_id long, score double")


def held_out(doc_id: str = "doc_id"):
    """True for the third of all documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """The documents scored below ``threshold``, with all their columns.

    Null and empty texts are scored as texts without evidence. Without a model
    all documents stay.
    """
    if model is None:
        return docs
    curve = model.curve

    def finish(rows: pa.RecordBatch, features: np.ndarray) -> pa.RecordBatch:
        return rows.filter(pa.array(probability(features, curve) < threshold))

    return _with_features(docs, model.evidence(texts(docs)), finish, docs.schema)
