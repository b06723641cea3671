"""Finding benchmark passages in a corpus with a positional inverted index.

The index stores a posting for every place where an anchor term stands: term, document,
position and the words around it.  A phrase is looked up by its rarest terms.  Their lists,
each shifted by the term's offset in the phrase, are intersected: an exact match has all of
them at one start.  A proximity match may lack any terms, but not many, so that it must
contain one of the rarest when enough of them are posted.  The words around the posting then
tell whether the other terms are there too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrends.llm.tables import stored
from snaptrends.llm.text import ascii_lower

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CELLS = 2048


def terms(text: Column) -> Column:
    """Lower-cased runs of digits, letters and characters beyond ASCII; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), GAP), "")


def _bit(term: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), term), F.lit(CELLS * 64)).cast("int")


def membership(vocabulary: DataFrame):
    """A test that passes every term of ``vocabulary`` and few others.

    The table behind it has CELLS numbers whatever the vocabulary's size; a larger vocabulary
    lets more other terms pass, which the later join on the term itself removes.
    """
    bits = vocabulary.select(F.explode(F.array(_bit(F.col("term"), 1), _bit(F.col("term"), 2))).alias("bit"))
    filled = bits.groupBy(F.floor(F.col("bit") / 64).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, bit % 64)")).alias("value"))
    cells = {r["cell"]: r["value"] for r in filled.collect()}
    table = F.from_json(F.lit(str([cells.get(i, 0) for i in range(CELLS)])), "array<bigint>")

    def passes(term: Column) -> Column:
        tests = [F.getbit(F.get(table, F.floor(_bit(term, s) / 64).cast("int")), _bit(term, s) % 64) == 1 for s in (1, 2)]
        return tests[0] & tests[1]
    return passes


def phrases(items: DataFrame, width: int = 10) -> DataFrame:
    """Every ``width`` consecutive terms of each item, or all terms of a shorter one."""
    words = items.select("item_id", terms(F.col("text")).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, width))).alias("phrase"))


def build_index(docs: DataFrame, passes, width: int) -> DataFrame:
    """One row per document with its number of terms and its postings of anchor terms."""
    words = docs.select("doc_id", terms(F.col("text")).alias("words"))

    def posting(term: Column, at: Column) -> Column:
        first = F.greatest(at - (width - 1), F.lit(0))
        return F.when(passes(term), F.struct(
            term.alias("term"), at.alias("position"), F.slice("words", first + 1, at - first + width).alias("near")))
    postings = F.filter(F.transform("words", posting), lambda p: p.isNotNull())
    return stored(words.select("doc_id", F.monotonically_increasing_id().alias("row"),
                               F.size("words").cast("long").alias("n_words"), postings.alias("postings")), "term-index")


def anchors(wanted: DataFrame, counted: DataFrame, near_share: float | None) -> DataFrame:
    """``phrase, term, offsets, lists``: the rarest terms of each phrase, by ``counted (term, count)``.

    For exact matches these are the two rarest, and phrases with a term that no text has fall
    out.  With ``near_share``, a match may lack all but that share of the distinct terms, so one
    more than it may lack are taken; terms that no text has are among them but have no list.
    """
    places = wanted.select("phrase", F.posexplode("phrase").alias("offset", "term"))
    terms_of = places.groupBy("phrase", "term").agg(F.collect_list("offset").alias("offsets"))
    rated = terms_of.join(counted, "term", "left").groupBy("phrase").agg(F.sort_array(F.collect_list(
        F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term", "offsets"))).alias("rated"))
    n = F.size("rated")
    if near_share is None:
        rated, most = rated.filter("rated[0].count > 0"), F.least(n, F.lit(2))
    else:
        most = n - F.ceil(near_share * n).cast("int") + 1
    chosen = rated.select("phrase", F.slice("rated", F.lit(1), most).alias("rated"))
    return chosen.select("phrase", F.aggregate("rated", F.lit(0), lambda n, r: n + F.size(r["offsets"])).alias("lists"),
                         F.explode("rated").alias("r")).filter("r.count > 0").select("phrase", "lists", "r.term", "r.offsets")


def find_phrases(docs: DataFrame, items: DataFrame, width: int = 10, near_share: float | None = 0.8) -> tuple[DataFrame, DataFrame]:
    """The index, and one row for every place where a phrase of an item stands in a document.

    Matches have ``row, doc_id, item_id, phrase, start, length, exact``; an inexact one is a place
    where at least ``near_share`` of the phrase's distinct terms stand within ``width`` terms of one
    of the rarest, and ``start`` is where the phrase would begin.  With a null ``near_share`` only
    exact matches are sought, which takes fewer postings.  Null texts have no terms and match
    nothing; repeated items count as one phrase.
    """
    wanted = stored(phrases(items, width), "phrases")
    distinct = wanted.select("phrase").distinct()
    vocabulary = distinct.select(F.explode("phrase").alias("term")).distinct()
    known = membership(vocabulary)
    counted = docs.select(F.explode(F.filter(terms(F.col("text")), known)).alias("term")).groupBy("term").count()
    rarest = stored(anchors(distinct, counted, near_share), "anchors")
    index = build_index(docs, membership(rarest.select("term").distinct()), width)
    posted = index.select("row", "doc_id", F.explode("postings").alias("p")).select("row", "doc_id", "p.*")
    length = F.size("phrase")
    first = F.greatest(F.col("position") - (width - 1), F.lit(0))
    exact = (F.col("start") >= 0) & (F.slice("near", F.greatest(F.col("start") - first, F.lit(0)) + 1, length) == F.col("phrase"))
    close = F.lit(False) if near_share is None else (
        F.size(F.array_intersect("near", "phrase")) >= near_share * F.size(F.array_distinct("phrase")))
    shifted = posted.join(rarest, "term").withColumn("offset", F.explode("offsets")).withColumn("start", F.col("position") - F.col("offset"))
    lists = shifted.select("row", "doc_id", "phrase", "start", "lists", exact.alias("exact"), close.alias("close")).filter("exact or close")
    # An exact match stands in every list of the phrase, at the same start.
    matches = (lists.groupBy("row", "phrase", "start").agg(
        F.first("doc_id").alias("doc_id"), (F.count_if("exact") == F.first("lists")).alias("exact"), F.max("close").alias("close"))
        .filter("exact or close").withColumn("length", length).drop("close"))
    return index, matches.join(wanted, "phrase")


def overlap(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """Per document, the terms inside exact matches and the items they come from.

    Returns ``doc_id, n_words, n_hit, items`` (sorted as text) for every row of ``docs``.
    Overlapping matches count each term once.
    """
    index, matches = find_phrases(docs, items, width, near_share=None)
    exact = matches.filter("exact")
    end = F.col("start") + F.col("length")
    before = F.max(end).over(Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1))
    spans = exact.groupBy("row", "start").agg(F.max("length").alias("length"))
    hit = (spans.withColumn("fresh", F.greatest(end - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0)))
           .groupBy("row").agg(F.sum("fresh").alias("n_hit")))
    named = exact.select("row", F.col("item_id").cast("string").alias("item")).distinct().groupBy("row").agg(
        F.sort_array(F.collect_list("item")).alias("items"))
    return (index.select("row", "doc_id", "n_words").join(hit, "row", "left").join(named, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
