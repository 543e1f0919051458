"""A positional inverted index of a corpus, and phrase and proximity search in it. Built-in functions only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaymill.functions.text import let
from quaymill.llm.common.frames import (
    broadcast_if_small,
    row_key,
    split_by_membership,
    stored,
    materialize_summary,
)
from quaymill.llm.common.words import extract_words
from quaymill.operators.common.ordered import top_k


class PhraseIndex:
    """Stored postings, a row of ``term``, ``document`` and ``position`` for every word of ``docs``.

    Each input partition becomes one Parquet segment. So building shuffles nothing, and the list of even the commonest
    word is spread as evenly as the corpus. Terms and documents are 64-bit hashes, which is harmless because every match
    is confirmed on the words themselves.
    """

    def __init__(self, docs: DataFrame, postings: DataFrame):
        self.docs = docs
        self.postings = postings

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PhraseIndex":
        """Index ``docs`` in the new folder ``path``, to serve later benchmarks too, or else in scratch space.

        The segments of an index that is kept are sorted by term, which makes them smaller. One search does not repay
        the memory and time of that sort.
        """
        postings = (
            _texts(docs)
            .select(
                "document",
                F.posexplode(extract_words("text")).alias("position", "word"),
            )
            .select(F.xxhash64("word").alias("term"), "document", "position")
        )
        if path is None:
            return cls(docs, stored(postings))
        postings.sortWithinPartitions("term").write.parquet(path)
        return cls.open(docs, path)

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> "PhraseIndex":
        """The index at ``path``, for searching ``docs``: the documents that it was built from, or some of them."""
        return cls(docs, docs.sparkSession.read.parquet(path))

    def search(self, phrases: DataFrame, slop: int = 0, anchors: int = 2) -> DataFrame:
        """Where each ``phrase``, an array of words, occurs: the document's ``key``, ``start`` and exclusive ``end``.

        The postings of a phrase's ``anchors`` rarest words are moved by their offsets in it and intersected, rarest
        first. No other word's list is shuffled. With a ``slop``, the rarest word fixes the start, and every other
        word may lie that many places from where it belongs. Of equally rare words the earlier counts as rarer.
        Null and empty phrases match nothing; repeated phrases and documents give each occurrence once. Texts of any
        length are indexed and searched whole.
        """
        if slop < 0 or not 1 <= anchors <= 62:
            raise ValueError("Need a slop of 0 or more and from 1 to 62 anchors")
        phrases = phrases.select("phrase").filter(F.size("phrase") > 0).distinct()
        phrases = stored(
            phrases.withColumn("phrase_id", F.monotonically_increasing_id())
        )
        candidates = stored(
            self._intersect(
                materialize_summary(self._rarest_terms(phrases, anchors)), anchors, slop
            )
        )
        end = F.least(
            F.col("start") + F.col("length"), F.col("first") + F.size("context")
        )
        return (
            self._contexts(candidates, slop)
            .join(candidates, ["document", "start", "length"])
            .join(phrases, "phrase_id")
            .filter(_matches_within_slop(slop))
            .select(
                "key",
                F.greatest("start", F.lit(0)).alias("start"),
                end.alias("end"),
                "phrase",
            )
        )

    def _rarest_terms(self, phrases: DataFrame, anchors: int) -> DataFrame:
        terms = phrases.select(
            "phrase_id",
            F.size("phrase").alias("length"),
            F.posexplode("phrase").alias("offset", "word"),
        ).withColumn("term", F.xxhash64("word"))
        wanted = broadcast_if_small(stored(terms.select("term").distinct()))
        frequencies = (
            self.postings.join(wanted, "term", "left_semi").groupBy("term").count()
        )
        rarest_first = [F.col("count").asc_nulls_first(), "offset"]
        rarest = top_k(
            terms.join(frequencies, "term", "left"),
            ["phrase_id"],
            rarest_first,
            anchors,
            "rank",
        )
        so_far = Window.partitionBy("phrase_id").orderBy("rank")
        return (
            rarest.withColumn("lead", F.first("offset").over(so_far))
            .withColumn("distance", F.col("offset") - F.col("lead"))
            .withColumn(
                "path",
                F.xxhash64(F.collect_list(F.struct("term", "distance")).over(so_far)),
            )
            .withColumn("parent", F.lag("path").over(so_far))
        )

    def _intersect(self, terms: DataFrame, anchors: int, slop: int) -> DataFrame:
        """The starts on which the lists of all of a phrase's anchors agree.

        A ``path`` names the first few anchors of a phrase with their distances from the rarest, and is followed once
        for all phrases that share it. A posting thus leads to one look-up per distance, however many phrases there are.
        """
        wanted = broadcast_if_small(
            stored(terms.groupBy("term").agg(F.collect_set("rank").alias("ranks")))
        )
        lists = stored(self.postings.join(wanted, "term"))

        def of_rank(rank: int, *columns: str) -> DataFrame:
            return broadcast_if_small(
                stored(terms.filter(F.col("rank") == rank).select(*columns).distinct())
            )

        def postings(rank: int) -> DataFrame:
            return lists.filter(F.array_contains("ranks", rank)).drop("ranks")

        place = ["document", "position"]
        reached = (
            postings(1)
            .join(of_rank(1, "term", "path"), "term")
            .withColumnRenamed("position", "origin")
        )
        found = reached = reached.select("document", "origin", "path")
        for rank in range(2, anchors + 1):
            expected = F.col("origin") + F.col("distance")
            reached = (
                reached.withColumnRenamed("path", "parent")
                .join(of_rank(rank, "parent", "distance"), "parent")
                .withColumn(
                    "position", F.explode(F.sequence(expected - slop, expected + slop))
                )
                .join(postings(rank).dropDuplicates(place), place)
                .join(
                    of_rank(rank, "parent", "distance", "term", "path"),
                    ["parent", "distance", "term"],
                )
                .select(*found.columns)
            )
            reached = stored(reached.distinct())
            found = found.union(reached)
        whole = terms.filter(F.col("rank") == F.least("length", F.lit(anchors)))
        ends = found.join(
            broadcast_if_small(whole.select("path", "lead", "length", "phrase_id")),
            "path",
        )
        start = (F.col("origin") - F.col("lead")).alias("start")
        return ends.select("document", start, "length", "phrase_id").distinct()

    def _contexts(self, candidates: DataFrame, slop: int) -> DataFrame:
        """The words around each candidate. A text is split once, however many candidates it has."""

        def cut(text_words: Column, span: Column) -> Column:
            first = F.greatest(span["start"] - slop, F.lit(0))
            context = F.slice(
                text_words, first + 1, span["start"] + span["length"] + slop - first
            )
            return span.withField("first", first).withField("context", context)

        spans = candidates.groupBy("document").agg(
            F.collect_set(F.struct("start", "length")).alias("spans")
        )
        contexts = let(
            extract_words("text"),
            lambda text_words: F.transform("spans", lambda span: cut(text_words, span)),
        )
        texts, _ = split_by_membership(
            _texts(self.docs), F.col("document"), candidates.select("document")
        )
        texts = texts.join(stored(spans), "document").dropDuplicates(
            ["document", "key"]
        )
        return texts.select("key", "document", F.inline(contexts))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), "text").withColumn("document", F.xxhash64("key"))


def _matches_within_slop(slop: int) -> Column:
    """Whether each word of the ``phrase`` is in the ``context``, at most ``slop`` places from where it belongs."""
    if not slop:
        return F.col("context") == F.col("phrase")

    def is_near(word: Column, offset: Column) -> Column:
        place = F.col("start") + offset - F.col("first")
        return F.exists(
            F.sequence(place - slop, place + slop),
            lambda at: F.get("context", at).eqNullSafe(word),
        )

    return F.array_min(F.transform("phrase", is_near))
