"""I-Match fingerprints, made by Spark's own functions alone.

Terms that too many documents hold are left out; of the others, each of many randomised
lexicon subsets keeps a few per document, and the sorted distinct terms of a subset are
hashed together.  Equal texts have equal hashes throughout, and the share of subsets on
which two texts agree tells how much they have in common.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.text import read_table
from vigil.session import storage_root

#: Lexicon subsets: SIDE groups of SIDE.
SIDE = 8

#: Code points per term, roughly; it only sets how many terms of a long text count.
TERM_CHARS = 7

#: Common terms are looked up in so many lists, by their hash.
LISTS = 4096

#: Documents are put in order within ranges of ids, of about so many and at most so many.
RANGE, RANGES = 2048, 100_000

#: Quantiles of the ids at which ranges are cut first.
QUANTILES = 100


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _terms(text: Column) -> Column:
    """Hashes of all terms of a text, in order."""
    return F.transform(F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def _short(term: Column) -> Column:
    """The upper half of a term's hash, by which common terms are known.  Some ten thousand
    terms are common, so a rare one is taken for common less than once in 100,000 times."""
    return F.shiftright(term, 32).cast("int")


def lexicon_mask(text: Column) -> Column:
    """The bits that are 0 in the hash of each term of the text's lexicons.

    The lexicons thin out by powers of two with the length of the text, so that a
    subset keeps about one term of it.
    """
    thin = F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(F.lit(1), F.length(text)) / (TERM_CHARS * SIDE * SIDE)))).cast("int")
    return F.pow(F.lit(2), thin).cast("long") - 1


def lexicon_terms(text: Column, mask: Column) -> Column:
    """Sorted distinct hashes of the terms that fall into any lexicon subset."""
    return F.array_sort(F.array_distinct(F.filter(_terms(text), lambda h: h.bitwiseAND(mask) == 0)))


def common_terms(docs: DataFrame, most: float) -> Column:
    """Short hashes of all terms in more than the share ``most`` of distinct texts, as LISTS lists.

    There are at most (mean number of distinct terms per document) / ``most`` of them,
    whatever the number of documents, so they travel inside the query.
    """
    distinct = docs.select(F.xxhash64("text").alias("h")).distinct().count()
    texts = docs.select(F.xxhash64("text").alias("h"), F.array_distinct(F.transform(_terms(F.col("text")), _short)).alias("terms")).dropDuplicates(["h"])
    held = texts.select(F.explode("terms").alias("term")).groupBy("term").count()
    lists: list[list[int]] = [[] for _ in range(LISTS)]
    for row in held.where(F.col("count") > max(1.0, most * distinct)).select("term").collect():
        lists[(row.term >> 8) % LISTS].append(row.term)
    return F.from_json(F.lit(json.dumps(lists)), "array<array<int>>")


def subsets(terms: Column, rare: Column) -> Column:
    """One hash of four hexadecimal digits per lexicon subset, '----' where it has no term.
    A subset without rare terms is judged by its common ones, so that near copies stay
    alike even where they are so many that their shared terms are common."""
    def part(terms: Column, shift: int, i: Column) -> Column:
        return F.filter(terms, lambda h: F.pmod(F.shiftright(h, shift), F.lit(SIDE)) == i)

    def digits(own: Column) -> Column:
        return F.when(F.size(own) == 0, "----").otherwise(F.lower(F.substring(F.lpad(F.hex(F.xxhash64(own)), 16, "0"), 13, 4)))

    def judged(terms: Column, rare: Column, i: Column) -> Column:
        return bound(bound(part(rare, 43, i), lambda kept: F.when(F.size(kept) > 0, kept).otherwise(part(terms, 43, i))), digits)

    each = F.sequence(F.lit(0), F.lit(SIDE - 1))
    groups = F.transform(each, lambda i: F.struct(part(terms, 40, i).alias("terms"), part(rare, 40, i).alias("rare")))
    return F.flatten(F.transform(groups, lambda g: F.transform(each, lambda i: judged(g["terms"], g["rare"], i))))


def _thinned(terms: Column, mask: Column) -> Column:
    return F.filter(terms, lambda h: h.bitwiseAND(mask) == 0)


def fingerprint(text: Column, common: Column) -> Column:
    """(mask, own, next, terms, rare): the ``subsets`` of a text in its own lexicons and in the
    next thinner ones, and the terms behind them, all and those that are not common."""
    def rare(terms: Column) -> Column:
        return F.filter(terms, lambda h: ~F.array_contains(F.get(common, F.pmod(F.shiftright(h, 40), F.lit(LISTS)).cast("int")), _short(h)))

    def hashed(mask: Column, terms: Column, rare: Column) -> Column:
        thinner = subsets(_thinned(terms, 2 * mask + 1), _thinned(rare, 2 * mask + 1))
        return F.struct(mask.alias("mask"), subsets(terms, rare).alias("own"), thinner.alias("next"), terms.alias("terms"), rare.alias("rare"))

    return bound(lexicon_mask(text), lambda mask: bound(lexicon_terms(text, mask), lambda terms: bound(rare(terms), lambda kept: hashed(mask, terms, kept))))


def written(found: Column) -> Column:
    """A fingerprint as text: two digits for how thin its lexicons are, and its hashes."""
    thin = F.round(F.log2(found["mask"] + 1)).cast("int").cast("string")
    return F.concat(F.lpad(thin, 2, "0"), F.concat_ws("", found["own"]), F.concat_ws("", found["next"]))


def likeness(a: Column, b: Column) -> Column:
    """The share of subsets on which two fingerprints agree, of those in which either has
    a term; 1 for two texts without terms.  Texts of different lengths are compared in the
    lexicons of the longer one, to which the shorter one's terms are thinned out."""
    def share(x: Column, y: Column) -> Column:
        same = F.size(F.filter(F.zip_with(x, y, lambda p, q: (p == q) & (p != "----")), lambda p: p))
        used = F.size(F.filter(F.zip_with(x, y, lambda p, q: (p != "----") | (q != "----")), lambda p: p))
        return F.when(used > 0, same / used)

    def within(x: Column, mask: Column) -> Column:
        return (F.when(x["mask"] == mask, x["own"]).when(2 * x["mask"] + 1 == mask, x["next"])
                 .otherwise(subsets(_thinned(x["terms"], mask), _thinned(x["rare"], mask))))

    thinnest = bound(F.greatest(a["mask"], b["mask"]), lambda mask: share(within(a, mask), within(b, mask)))
    return F.coalesce(thinnest, F.when(a["mask"] != b["mask"], 0.0), F.lit(1.0))


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each document beside the one with the next larger id,
    and the last beside the first.

    Documents are ordered within ranges of ids; the first of each range is also put at
    the end of the range before it.  Ranges are cut at quantiles of the ids, and then into
    equal parts, so that a few outlying ids don't put all others into one range.
    """
    shares = [i / QUANTILES for i in range(1, QUANTILES)]
    low, high, cuts, n = docs.agg(F.min("doc_id"), F.max("doc_id"), F.percentile_approx("doc_id", shares), F.count(F.lit(1))).first()
    edges = sorted({low or 0, *(cuts or ())})
    steps = max(1, min(RANGES, n // RANGE) // len(edges))
    widths = [(after - edge) // steps + 1 for edge, after in zip(edges, [*edges[1:], (high or 0) + 1], strict=True)]
    part = F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge <= F.col("doc_id"))) - 1
    ranged = docs.withColumn("own", bound(part, lambda i: i * F.lit(steps).cast("long") + F.floor(
        (F.col("doc_id") - F.get(F.array(*map(F.lit, edges)), i)) / F.get(F.array(*map(F.lit, widths)), i))))
    heads = ranged.groupBy("own").agg(F.min("doc_id").alias("doc_id"))  # at most RANGES rows
    last = F.max("own").over(Window.partitionBy())
    heads = heads.select("doc_id", F.coalesce(F.lag("own").over(Window.orderBy("own")), last).alias("before"))
    places = F.array(F.struct(F.col("own").alias("range"), F.lit(False).alias("end")), F.struct(F.col("before").alias("range"), F.lit(True).alias("end")))
    placed = (ranged.join(F.broadcast(heads), "doc_id", "left").select("doc_id", "text", F.explode(places).alias("at"))
                    .where("at.range is not null").select("doc_id", "text", "at.range", "at.end"))
    order = Window.partitionBy("range").orderBy("end", "doc_id", "text")
    return placed.withColumn("next_text", F.lead("text").over(order)).where("not end").select("doc_id", "text", "next_text")


def document_fingerprints(docs: DataFrame, most: float = 0.02) -> DataFrame:
    """(doc_id, fingerprint) for each row; a null text is an empty one, and an empty text
    has no term in any subset."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return docs.select("doc_id", bound(fingerprint(F.col("text"), common_terms(docs, most)), written).alias("fingerprint"))


def edit_robustness(docs: DataFrame, most: float = 0.02) -> DataFrame:
    """How far fingerprints hold when half of a text is replaced.

    The second half of each text gives way to the first part of the next document's.
    ``near_edited`` is the likeness of the text to its edited form, ``near_next`` to the
    next document.  Rows without a doc_id take no part; rows with the same doc_id follow
    each other in the order of their texts.
    """
    storage_root(docs.sparkSession)
    docs = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    common = common_terms(docs, most)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    prints = F.transform(F.array("text", "edited", "next_text"), lambda t: fingerprint(t, common))
    found = with_next(docs).withColumn("edited", edited).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        bound(prints, lambda p: F.struct(written(p[0]).alias("fingerprint"), written(p[1]).alias("edited_fingerprint"),
                                         likeness(p[0], p[1]).alias("near_edited"), likeness(p[0], p[2]).alias("near_next"))).alias("of"))
    return found.select("doc_id", "n_chars", "edited_sha256", "of.*")


def fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do fingerprints find a half-rewritten document, and tell others apart?"""
    return edit_robustness(read_table(spark, tables_dir, "documents"))
