"""Removal of repeated passages, wherever they begin and end: anchors find them, windows of words mark them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.scratch import stage

#: Fewer words than this stay if a passage ends so soon after a line's begin, or begins so shortly before its end.
LEAST_IN_LINE = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for each row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    return F.split(text, r"\s+")


def _span(first: Column, last: Column) -> Column:
    """The numbers from ``first`` to ``last``, none if ``last`` is smaller."""
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def _over_runs(values: Column, size: int, combine: Callable[..., Column]) -> Column:
    """``combine`` of every run of ``size`` values, from runs a third as long; the last ``size - 1`` results hold too few values."""

    def grown(done: Column, have: int) -> Column:
        if have == size:
            return done
        reached = size if size <= 4 * have else 3 * have
        steps = [*range(have, reached - have, have), reached - have]
        return _let(F.transform(done, lambda x, i: combine(x, *[F.get(done, i + k) for k in steps])), lambda longer: grown(longer, reached))

    return _let(values, lambda v: grown(v, 1))


def _anchors(text: Column, window: int, words: int) -> Column:
    """Hashes of runs of ``words`` words that begin at the word with the least hash of ``window`` words.

    ``at`` and ``more`` tell for which windows a run is that: those that begin at ``at`` or up to ``more`` words
    later. The choice depends on ``window + words - 1`` words alone, so their repeats have the same anchor.
    """

    def chosen(each: Column) -> Column:
        ranked = F.transform(each, lambda x, i: F.shiftleft(F.xxhash64(x), 32).bitwiseOR(i.cast("long")))
        count = F.greatest(F.size(each) - (window + words - 2), F.lit(0))

        def anchors(least: Column) -> Column:
            starts = F.filter(_span(F.lit(0), count - 1), lambda i: ~F.get(least, i).eqNullSafe(F.get(least, i - 1)))
            place = lambda i: F.get(least, i).bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
            return _let(starts, lambda all_: F.transform(all_, lambda i, k: F.struct(
                i.alias("at"),
                (F.coalesce(F.get(all_, k + 1), count) - i - 1).alias("more"),
                F.xxhash64(F.slice(each, place(i) + 1, words)).alias("hash"),
            )))

        return _let(_over_runs(ranked, window, F.least), anchors)

    return _let(_words(text), chosen)


def _windows(text: Column, anchors: Column, min_words: int) -> Column:
    """Position and hash of all runs of ``min_words`` words whose anchor is one of ``anchors``."""

    def around(hashes: Column) -> Column:
        starts = F.flatten(F.transform(anchors, lambda a: F.sequence(a["at"], a["at"] + a["more"])))
        return F.transform(starts, lambda i: F.struct(i.alias("at"), F.get(hashes, i).alias("hash")))

    return _let(_over_runs(_words(text), min_words, F.xxhash64), around)


def _rows_of(texts: DataFrame, found: Column) -> DataFrame:
    """A row for each hash found in a text, with the text's id and hash.

    In one step with ``found``, the text's hash would be computed again for every row. The outer form spares a filter that
    would compute ``found`` twice.
    """
    return texts.select("id", "text_hash", found.alias("found")).select("id", "text_hash", F.inline_outer("found")).where("hash is not null")


def _passages(tokens: Column, starts: Column, min_words: int) -> Column:
    """Begin and end of what the windows at ``starts`` cover, without a few words of a line that goes on differently."""
    ends_line = lambda i: F.get(tokens, i).contains("\n")

    def trimmed(begin: Column, end: Column) -> Column:
        breaks = F.filter(_span(begin, begin + LEAST_IN_LINE - 2), ends_line)
        first = F.when((begin > 0) & ~ends_line(begin - 1), F.get(breaks, F.lit(0)) + 1)
        breaks_before = F.filter(_span(end - LEAST_IN_LINE, end - 2), ends_line)
        last = F.when((end < F.size(tokens)) & ~ends_line(end - 1), F.array_max(breaks_before) + 1)
        return F.struct(F.coalesce(first, begin).alias("begin"), F.coalesce(last, end).alias("end"))

    def merged(at: Column) -> Column:
        begins = F.filter(at, lambda x, k: (k == 0) | (F.get(at, k - 1) + min_words < x))
        ends = F.filter(at, lambda x, k: F.coalesce(F.get(at, k + 1) > x + min_words, F.lit(True)))
        return F.zip_with(begins, ends, lambda a, b: trimmed(a, F.least(b + min_words, F.size(tokens))))

    return F.filter(_let(F.array_sort(starts), merged), lambda x: x["end"] > x["begin"])


def _without(text: Column, starts: Column, copy: Column, min_words: int) -> Column:
    """The text that is left and the number of words taken out."""

    def cut(tokens: Column) -> Column:
        whole = F.array(F.struct(F.lit(0).alias("begin"), F.size(tokens).alias("end")))
        nothing = F.slice(whole, 1, 0)
        gone = F.when(~copy, _passages(tokens, starts, min_words)).when(F.size(tokens) >= min_words, whole).otherwise(nothing)

        def rest(gone: Column) -> Column:
            begins = F.concat(F.array(F.lit(0)), F.transform(gone, lambda x: x["end"]))
            ends = F.concat(F.transform(gone, lambda x: x["begin"]), F.array(F.size(tokens)))
            parts = F.zip_with(begins, ends, lambda a, b: F.array_join(F.slice(tokens, a + 1, b - a), ""))
            removed = F.aggregate(gone, F.lit(0), lambda n, x: n + x["end"] - x["begin"])
            # The line break before a passage at the end of a text goes with it.
            left = F.array_join(parts, "")
            at_end = F.coalesce(F.element_at(ends, -1) == F.element_at(begins, -1), F.lit(False)) & (F.size(gone) > 0)
            return F.struct(F.when(at_end, F.regexp_replace(left, r"\s+\z", "")).otherwise(left).alias("text"), removed.alias("removed"))

        return _let(gone, rest)

    return _let(F.split(text, r"(?<=\s)(?=\S)"), cut)


def remove_repeated_passages(docs: DataFrame, min_words: int = 30, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take passages of ``min_words`` or more words that an earlier document already has out of every text.

    A passage may begin and end anywhere, also inside a line, and its lines may
    be of any length or broken elsewhere. Of each run of ``min_words`` words, the first
    occurrence by id and position stays; all words of later ones go, if they don't
    overlap the first. Only where a line goes on differently, fewer than
    ``LEAST_IN_LINE`` words of it stay with it. Runs of words are compared by 64-bit hashes.

    Returns all columns of ``docs`` and ``removed_words``. A text may become
    empty. NULL and empty texts stay as they are. Rows with equal id and text
    are one document: they keep or lose the same passages.

    Anchors, about one for every ten words, tell which stretches of text may be
    repeated. Only there every run of ``min_words`` words is compared. Copies
    of a whole text are found by its hash and take no part in that.
    """
    words = max(1, min_words // 3)
    own = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text")).where("text != ''")
    firsts = own.groupBy("text_hash").agg(F.min(F.struct("id")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = own.select("id", "text_hash").join(firsts, "text_hash").where("not (id <=> first.id)").select("id", "text_hash").distinct()
    copies = stage(copies, "copies")

    # Both anchors and windows are many short rows: they are shuffled once, by hash, and compared where they lie.
    alike = Window.partitionBy("hash")
    place = F.col("text_hash").bitwiseXOR(F.col("at").cast("long"))
    anchors = _rows_of(own, _anchors(F.col("text"), min_words - words + 1, words))
    often = anchors.withColumn("often", F.min(place).over(alike) != F.max(place).over(alike)).where("often")
    found = often.groupBy("id", "text_hash").agg(F.collect_set(F.struct("at", "more")).alias("anchors"))
    found = found.join(copies.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")), F.expr("id <=> _id and text_hash = _hash"), "left_anti")
    found = stage(found.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "anchors"), "suspects")

    same = F.expr("id <=> _id and text_hash = _hash")
    windows = _rows_of(own.join(found, same), _windows(F.col("text"), F.col("anchors"), min_words))
    first = F.first(F.struct("id", "text_hash", "at")).over(alike.orderBy("id", "text_hash", "at").rowsBetween(Window.unboundedPreceding, 0))
    again = windows.withColumn("first", first).where(f"not (id <=> first.id and text_hash = first.text_hash) or at >= first.at + {min_words}")
    gone = again.groupBy("id", "text_hash").agg(F.collect_set("at").alias("starts")).withColumn("copy", F.lit(False))
    gone = gone.unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)
    gone = stage(gone.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "starts", "copy"), "removals")

    names = [c for c in docs.columns if c != "removed_words"]
    others = [F.col(f"`{c}`") for c in names if c not in (id_col, text_col)]
    rows = docs.select(F.struct(F.lit(0), *others).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text")).join(gone, same, "left")
    rest = F.when(F.col("copy").isNotNull(), _without(F.col("text"), F.col("starts"), F.col("copy"), min_words))
    rows = rows.select("row", "id", F.when(F.col("copy").isNull(), F.struct("text", F.lit(0).alias("removed"))).otherwise(rest).alias("rest"))
    known = {id_col: F.col("id"), text_col: F.col("rest.text")}
    return rows.select(*[known.get(c, F.col(f"row.`{c}`")).alias(c) for c in names], F.col("rest.removed").cast("long").alias("removed_words"))
