"""Fingerprints of documents from closed syncmers, in DataFrame functions only.

A text is read as units: words, or single characters where a word is so long that the script or the data
doesn't set words apart. A run of four units is an anchor if the least hash among them is that of its first
or last unit. Whether a run is an anchor depends on nothing outside it, so texts that share a
passage share its anchors wherever it stands. A fingerprint holds every anchor with its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Units in a run, and bytes from which a word is read as characters.
RUN, LONG_WORD = 4, 33
#: Low bits of an anchor that hold its position, and bits above them that hold its hash; two stay free for comparing.
PLACE_BITS, HASH_BITS = 30, 32


def bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def anchors(text: Column) -> Column:
    """All anchors of a text, sorted: each a hash in the high bits and the number of units before it in the low ones.

    Before and after the text stand units that are never the least, so every text has anchors, short and empty ones too.
    """
    def units(words: Column) -> Column:
        long = lambda w: F.octet_length(w) >= LONG_WORD
        return F.when(F.exists(words, long), F.flatten(F.transform(
            words, lambda w: F.when(long(w), F.split(w, "")).otherwise(F.array(w))))).otherwise(words)

    def select(hashes: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            later = [F.get(hashes, i + j) for j in range(1, RUN)]
            at_edge = F.least(first, later[-1]) <= F.least(*later[:-1])
            place = F.shiftleft(F.xxhash64(first, *later).bitwiseAND(F.lit(2 ** HASH_BITS - 1)), PLACE_BITS).bitwiseOR(i.cast("long"))
            return F.when(later[-1].isNotNull() & at_edge, place)

        return F.array_compact(F.transform(hashes, anchor))

    edge = F.array_repeat(F.lit(2 ** 63 - 1), RUN - 1)
    hashes = F.transform(bind(F.split(text, " "), units), lambda u: F.xxhash64(u))
    return F.sort_array(bind(F.concat(edge, hashes, edge), select))


def likeness(a: Column, b: Column) -> Column:
    """Share of the anchors of two texts that the other text has too, at about the same place; from 0 to 1.

    A place is about the same if it is off by no more than a quarter of the anchors of both texts. Equal texts give 1.
    """
    def matched(rows: Column) -> Column:
        reach = F.size(rows) / 4 * 2 + 1  # places are doubled, to make room for the bit that tells the texts apart

        def near(x: Column, y: Column) -> Column:
            return F.coalesce((x.bitwiseXOR(y).bitwiseAND(F.lit(1)) == 1) & (F.abs(x - y) <= reach), F.lit(False))

        found = F.filter(rows, lambda x, i: near(x, F.get(rows, i + 1)) | near(x, F.get(rows, i - 1)))
        return F.size(found) / F.size(rows)

    side = lambda x, bit: F.transform(x, lambda v: F.shiftleft(v, 1).bitwiseOR(F.lit(bit).cast("long")))
    return bind(F.sort_array(F.concat(side(a, 0), side(b, 1))), matched)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal numbers of 16 digits, one after the other."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row that follows in order of ``key``; the first row follows the last.

    Rows are split at quantiles of the key, and the first row of each range is
    also sent to the range before, so no task sees more than one range. Rows
    with equal keys follow each other by content.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    least, cuts = docs.agg(F.min(key), F.percentile_approx(key, shares, 10 * ranges)).first()
    if least is None:
        return docs.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    bounds = sorted({least, *cuts})
    wide = int(len(bounds) ** 0.5) + 1  # looked up in two steps: a group of bounds, then the bound
    groups = [bounds[i:i + wide] for i in range(0, len(bounds), wide)]
    literal = "array(" + ",".join("array(" + ",".join(f"{b}L" for b in g) + ")" for g in groups) + ")"
    at = F.col(key)

    def place(table: Column) -> Column:
        group = F.size(F.filter(table, lambda g: g[0] <= at))
        return bind(group, lambda g: (g - 1) * wide + F.size(F.filter(F.get(table, g - 1), lambda b: b <= at)) - 1)

    here = bind(F.expr(literal), place)
    is_bound = F.exists(F.get(F.expr(literal), F.floor(here / wide).cast("int")), lambda b: b == at)
    before = F.when(here == 0, len(bounds) - 1).otherwise(here - 1)
    ranged = (docs.withColumn("range", F.explode(F.when(is_bound, F.array(
                  F.struct(here.alias("id"), F.lit(False).alias("guest")),
                  F.struct(before.alias("id"), F.lit(True).alias("guest"))))
                  .otherwise(F.array(F.struct(here.alias("id"), F.lit(False).alias("guest"))))))
              .select(*docs.columns, F.col("range.id").alias("range"), F.col("range.guest").alias("guest")))
    order = Window.partitionBy("range").orderBy("guest", key, *columns)
    return (ranged.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
            .where("not guest").drop("range", "guest"))


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a version whose last quarter comes from the next document.

    The last ``floor(n_chars / 4)`` characters are replaced by as many from the
    start of the next text in order of doc_id. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next. Null texts count as empty; repeated rows each get a row.
    """
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_chars = F.length("text")
    moved = F.floor(n_chars / 4).cast("int")
    # anchors are made after the shuffle, of the next text too, since they take as much room as the text
    marked = (with_next(source, "doc_id", ["text"])
              .select("doc_id", n_chars.cast("long").alias("n_chars"), anchors(F.col("text")).alias("anchors"),
                      anchors(F.col("next_text")).alias("next_anchors"),
                      F.concat(F.substring("text", F.lit(1), n_chars - moved),
                               F.substring("next_text", F.lit(1), moved)).alias("edited"))
              .withColumn("edited_anchors", anchors(F.col("edited"))))
    return marked.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("anchors")).alias("fingerprint"), as_text(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"))
