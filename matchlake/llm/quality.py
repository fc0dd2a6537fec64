"""Document quality: a classifier's evidence, weighed with what its site and path are like.

Boosted trees judge each document from its form and from words that told good
and bad documents apart in a labelled sample. The share of good documents is
then estimated for every site, and for every path within it. Sites and paths
with few documents are drawn towards the level above, by as much as the spread
between groups warrants (empirical Bayes). A path's share is the prior that a
document's own evidence is added to.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.boosting import BoostedTrees
from matchlake.llm.spread import saved
from matchlake.llm.words import ALPHANUMERIC, alphanumeric_words, document_key, without_documents

#: Labelled documents that the classifier learns from, about, and telling words it knows, at most.
SAMPLE = 20_000
TELLING_WORDS = 2_000
#: Bytes of a word that make its stems.
STEMS = (5, 6, 7)
_UPPER = string.ascii_uppercase.encode()
_MARKS = bytes(b for b in range(33, 127) if not ALPHANUMERIC[b] and b not in b".,;:!?'\"()-")


def vocabulary(words: list[bytes]) -> set[bytes]:
    """The distinct words, and the stems of longer ones, which inflected and compound forms share."""
    distinct = set(words)
    return distinct.union(*[{w[:size] + b"*" for w in distinct if len(w) > size} for size in STEMS])


def document_features(text: str | None, telling: dict[bytes, float]) -> list[float]:
    """Form of a text, and how strongly its telling words point to bad documents."""
    raw, words = (text or "").encode(), alphanumeric_words(text)
    size, n = max(1, len(raw)), max(1, len(words))
    told = [telling[w] for w in vocabulary(words) & telling.keys()] or [0.0]
    return [math.log1p(len(words)), len(set(words)) / n, sum(a == b for a, b in zip(words, words[1:])) / n,
            (len(raw) - len(raw.translate(None, _UPPER))) / size, (len(raw) - len(raw.translate(None, _MARKS))) / size,
            raw.count(b"!") / n, size / n, max(told), sum(t > 3 for t in told), sum(told) / len(told)]


def telling_words(sample: DataFrame) -> dict[bytes, float]:
    """Words whose share of documents differs most between bad and good ones, with the log ratio of these shares."""
    n = sample.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()

    @F.pandas_udf("array<binary>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(vocabulary(alphanumeric_words(t))))

    table = (sample.select("good", F.explode(words("text")).alias("word"))
             .groupBy("word").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    good, bad = (F.col("good") + 0.5) / (n[0] + 1), (F.col("bad") + 0.5) / (n[1] + 1)
    spread = F.abs(bad - good) / F.sqrt(good / (n[0] + 1) + bad / (n[1] + 1))
    rows = (table.where("good + bad >= 5").select("word", F.log(bad / good).alias("ratio"), spread.alias("spread"))
            .orderBy(F.desc("spread"), "word").limit(TELLING_WORDS).collect())
    return {bytes(r["word"]): r["ratio"] for r in rows}


class Classifier:
    """Log-odds that a document is good, relative to the labelled sample's own odds."""

    def __init__(self, telling: dict[bytes, float], trees: BoostedTrees | None):
        self.telling, self.trees = telling, trees

    def evidence(self, texts: pd.Series) -> np.ndarray:
        if self.trees is None or not len(texts):
            return np.zeros(len(texts))
        bad = self.trees.probability(np.array([document_features(t, self.telling) for t in texts]))
        bad = np.clip(bad, 1e-6, 1 - 1e-6)
        return np.log(1 - bad) - np.log(bad) + self.trees.base


def train_classifier(docs: DataFrame, labels: DataFrame, key: str, text: str) -> Classifier:
    """Fit on about ``SAMPLE`` labelled documents; words are learnt from one half, trees from the other.

    ``labels`` has the documents' ids and the column ``good``. Rows without a
    label are left out. Without labels of both kinds there is no evidence.
    """
    known = labels.where("good is not null").select(F.col(key).alias("_key"), "good")
    part = int(1e6 * min(1.0, SAMPLE / max(1, known.count())))
    chosen = known.where(F.pmod(F.xxhash64("_key"), F.lit(1_000_000)) < part)
    sample = saved(docs.join(F.broadcast(chosen), docs[key] == chosen["_key"])
                   .select("good", docs[text].alias("text"), (F.xxhash64("_key", F.lit(1)) % 2 == 0).alias("for_words")))
    telling = telling_words(sample.where("for_words"))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: document_features(t, telling))

    rows = sample.where("not for_words").select("good", features("text").alias("x")).collect()
    bad = np.array([not r["good"] for r in rows], float)
    if not 0 < bad.sum() < len(bad):
        return Classifier(telling, None)
    return Classifier(telling, BoostedTrees().fit(np.array([r["x"] for r in rows]), bad))


def shrunk_shares(groups: DataFrame, prior: Column) -> DataFrame:
    """Add ``share``: each group's good share drawn towards ``prior``.

    ``groups`` has ``n`` documents and ``good``, the sum of their chances to be
    good. The prior weighs as many documents as the spread between groups
    suggests: shares that differ no more than chance would have it get a heavy one.
    """
    share = F.col("good") / F.col("n")
    noise = prior * (1 - prior) / F.col("n")
    moments = groups.agg(F.avg((share - prior) ** 2 - noise).alias("between"), F.avg(prior * (1 - prior)).alias("whole")).first()
    between = max(moments["between"] or 0.0, 1e-4)
    weight = min(max((moments["whole"] or 0.0) / between - 1, 1.0), 1e4)
    return groups.withColumn("share", (F.col("good") + weight * prior) / (F.col("n") + weight))


def score_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    site: str = "source", path: str = "lang") -> DataFrame:
    """One row for each document: ``document`` (see ``document_key``), its id, ``evidence``, ``prior`` and ``quality``.

    ``quality`` is the chance that the document is good. Null sites and paths
    are groups of their own; null and blank texts are judged by their form.
    """
    classifier = train_classifier(docs, labels, key, text)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series(classifier.evidence(texts))

    def chance(log_odds: Column) -> Column:
        return 1 / (1 + F.exp(-log_odds))

    def odds(share: Column) -> Column:
        share = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), share))
        return F.log(share / (1 - share))

    rows = saved(docs.select(document_key(F.col(key), F.col(text)).alias("document"), F.col(key).alias("id"),
                             F.struct(F.col(site).alias("site")).alias("site"),
                             F.struct(F.col(site).alias("site"), F.col(path).alias("path")).alias("path"),
                             evidence(F.col(text)).alias("evidence")))
    base = -classifier.trees.base if classifier.trees else 0.0
    paths = rows.groupBy("site", "path").agg(F.count(F.lit(1)).alias("n"), F.sum(chance(F.col("evidence") + base)).alias("good"))
    sites = paths.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    whole = sites.agg((F.sum("good") + 1) / (F.sum("n") + 2)).first()[0]
    sites = shrunk_shares(sites, F.lit(whole if whole is not None else 0.5)).select("site", F.col("share").alias("site_share"))
    paths = shrunk_shares(saved(paths.join(sites, "site")), F.col("site_share"))
    return (rows.join(paths.select("path", F.col("share").alias("prior")), "path")
            .select("document", F.col("id").alias(key), "evidence", "prior",
                    chance(F.col("evidence") + odds(F.col("prior"))).alias("quality")))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5, key: str = "doc_id", text: str = "text",
                   site: str = "source", path: str = "lang") -> DataFrame:
    """The documents whose quality is ``least`` or more, with all their columns."""
    bad = score_documents(docs, labels, key, text, site, path).where(F.col("quality") < least).select("document").distinct()
    return without_documents(docs, bad, key, text)
