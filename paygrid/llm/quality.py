"""Document quality from a classifier and what is known of the site it comes from.

A small classifier reads the text alone. Its evidence is then combined with
the share of good documents of the document's host and of its path (section)
on that host. Those shares are posteriors: a path is pulled towards its host
and a host towards all documents, the more so the fewer documents it has. How
strongly is estimated from the spread between hosts and between paths
(empirical Bayes). All of this is sums over groups, so a host with a third of
all documents is no trouble.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored, texts
from .toxicity import fit_logistic

MOST_LABELLED = 20_000
THRESHOLD = 0.5
# Byte classes whose shares describe a text: A-Z, a-z, digits, blanks, line feeds,
# full stops and commas, marks of exclamation and question, table and code marks, other
# ASCII marks, and bytes of other letters.
CLASSES = [range(65, 91), range(97, 123), range(48, 58), (9, 32), (10, 13), b".,", b"!?", b"|<>{}[]=;/\\",
           b"#$%&*@^~_+-()'\":`", range(128, 256)]
CLASS_OF = np.full(256, len(CLASSES))
for _number, _members in enumerate(CLASSES):
    CLASS_OF[list(_members)] = _number
FEATURES = len(CLASSES) + 5


def text_features(text: str) -> list[float]:
    """Shares of byte classes, length, word length, and how much words and lines repeat."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    shares = np.bincount(CLASS_OF[data], minlength=len(CLASSES) + 1)[:len(CLASSES)] / max(1, len(data))
    words, lines = text.split(), text.splitlines()
    return [*np.sqrt(shares), np.log1p(len(words)) / 10, len(text) / (10 * len(words) + 1),
            len(set(words)) / (len(words) + 1), len(set(lines)) / (len(lines) + 1),
            float(len(words) < 20)]


def with_evidence(docs: DataFrame, curve: np.ndarray) -> DataFrame:
    """``doc_id``, ``host``, ``path`` and ``evidence``: the classifier's log odds of good text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array([text_features(t) for t in batch["text"]]).reshape(-1, FEATURES)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "host": batch["host"], "path": batch["path"],
                                "evidence": np.clip(x @ curve[:-1] + curve[-1], -12, 12)})

    return docs.mapInPandas(run, "doc_id long, host string, path string, evidence double")


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> np.ndarray:
    """Classifier weights from about ``most`` rows of ``labels`` (``doc_id, quality``) drawn by hash.

    Without both labels the classifier has no opinion (all weights zero).
    """
    known = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    total = known.count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000)) < 1e6 * most / max(1, total)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "x": [text_features(t) for t in batch["text"]]})

    # The drawn labels are about ``most`` short rows whatever the input, so they go to the texts.
    rows = texts(docs).join(F.broadcast(known.filter(draw)), "doc_id").select("text", "quality").mapInPandas(
        run, "quality int, x array<double>").toPandas()
    if rows["quality"].nunique() < 2:
        return np.zeros(FEATURES + 1)
    return fit_logistic(np.array(rows["x"].tolist()), rows["quality"].to_numpy())


def _strength(groups: DataFrame, parent: str) -> float:
    """How many documents a group's prior is worth, from the spread of groups around their parents.

    The method of moments for a beta prior: with little spread beyond chance
    the prior counts for much.
    """
    share, n, mean = F.col("good") / F.col("n"), F.col("n"), F.col(parent)
    row = groups.filter("n > 1").agg(
        F.sum(n * (share - mean) ** 2), F.sum(mean * (1 - mean)),
        F.sum(n * mean * (1 - mean)), F.count("*")).first()
    if not row[3]:
        return 1.0
    beyond = max(0.0, row[0] - row[1]) / max(1e-9, row[2] - row[1])
    return float(np.clip(1 / max(beyond, 1e-6) - 1, 1.0, 1e5))


def log_odds(p: Column) -> Column:
    inside = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(inside / (1 - inside))


def site_posteriors(evidence: DataFrame) -> DataFrame:
    """``host, path, path_share``: posterior share of good documents, and ``overall``."""
    good = 1 / (1 + F.exp(-F.col("evidence")))
    paths = stored(evidence.groupBy("host", "path").agg(F.sum(good).alias("good"), F.count("*").alias("n")),
                   "paths")
    total = paths.agg(F.sum("good"), F.sum("n")).first()
    overall = F.lit(float(total[0] / total[1]) if total[1] else 0.5)
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")).withColumn(
        "overall", overall)
    weight = _strength(hosts, "overall")
    hosts = hosts.select(F.col("host").alias("of_host"), "overall",
                         ((F.col("good") + weight * F.col("overall")) / (F.col("n") + weight))
                         .alias("host_share"))
    paths = stored(paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))), "hosts")
    weight = _strength(paths, "host_share")
    return paths.select("host", "path", "overall", "host_share", (
        (F.col("good") + weight * F.col("host_share")) / (F.col("n") + weight)).alias("path_share"))


def score(docs: DataFrame, curve: np.ndarray, host: str, path: str) -> DataFrame:
    """``doc_id, text_score, site_score, score`` of every document; higher is better.

    ``host`` and ``path`` name columns; null is a host or path of its own.
    Null and empty texts are judged as texts without words.
    """
    rows = texts(docs, F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path"))
    evidence = stored(with_evidence(rows, curve), "evidence")
    sites = stored(site_posteriors(evidence), "sites").select(
        F.col("host").alias("h"), F.col("path").alias("p"), "overall", "path_share")
    joined = evidence.join(sites, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")))
    combined = F.col("evidence") - log_odds(F.col("overall")) + log_odds(F.col("path_share"))
    return joined.select("doc_id", (1 / (1 + F.exp(-F.col("evidence")))).alias("text_score"),
                         F.col("path_share").alias("site_score"), (1 / (1 + F.exp(-combined))).alias("score"))
