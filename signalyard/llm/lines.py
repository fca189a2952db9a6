"""Line de-duplication within an edit distance of one, with DataFrame functions only.

Equal lines share a hash, whatever their length. Longer lines also match nearly equal ones.
Lines that differ by one changed, missing or extra character share a deletion variant:
the text with one character left out. All variants are emitted as hashed keys, equal
keys are brought together, and the edit distance of each match is verified. Only lines
that share their first or second half with another line can match, so only those emit
variants. Of matching lines the earliest stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.llm.tables import cut_lineage, possibly_in, row_key


def has_print(text: Column) -> Column:
    """Whether the text has anything but white space and line ends."""
    return text.rlike(r"(?U)\S")


def _half_keys(line: Column) -> Column:
    """Hashes of the line's halves; two lines one edit apart have at least one in common.

    The halves of a line of length n match those of length n and of length n + 1, so an
    even line also gives the halves that the line one shorter would have.
    """
    n = F.length(line)
    keys = []
    for half in (F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")):
        keys += [F.xxhash64(F.lit("first"), half, F.left(line, half)),
                 F.xxhash64(F.lit("last"), half, F.right(line, half))]
    return F.array_distinct(F.array(*keys))


def _variants(lines: DataFrame) -> DataFrame:
    """``id, cut, key`` for each way to leave out one character, and ``cut = -1`` for the line as it is.

    A text's key combines a hash of every character with its place. Running combinations
    before and after the cut give all variants of a line in one pass over it.
    """
    chars = lines.select("id", F.posexplode(F.split("line", "")).alias("i", "char"))
    before = Window.partitionBy("id").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = chars.select("id", "i", F.xxhash64("char", "i").alias("here"),
                        F.xxhash64("char", F.col("i") - 1).alias("moved"))
    sums = sums.select("id", "i", "here", "moved", F.bit_xor("here").over(before).alias("head"),
                       F.bit_xor("moved").over(before).alias("shifted"),
                       F.bit_xor("moved").over(Window.partitionBy("id")).alias("all_shifted"))
    without = (F.col("head").bitwiseXOR(F.col("here"))
               .bitwiseXOR(F.col("all_shifted")).bitwiseXOR(F.col("shifted")))
    hashes = F.transform(F.split("line", ""), lambda char, i: F.xxhash64(char, i))
    whole = F.aggregate(hashes, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))
    return (sums.select("id", F.col("i").alias("cut"), without.alias("key"))
            .union(lines.select("id", F.lit(-1), whole)))


def _matches(lines: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of line ids with equal variants: candidates for one edit."""
    alike = Window.partitionBy("key")  # no more lines than one text has neighbours one character longer
    shared = cut_lineage(_variants(lines).withColumn("low", F.min("id").over(alike))
                         .withColumn("high", F.max("id").over(alike)).where("low <> high").select("id", "cut", "key"))
    cut, whole = shared.where("cut >= 0"), shared.where("cut < 0").select(F.col("id").alias("other"), "key")
    longer = cut.join(whole, "key").select("id", "other")
    # Lines that agree but for the character at one place are all one edit apart, so each
    # needs only the earliest.
    changed = cut.join(lines.select("id", "place"), "id")
    earliest = changed.groupBy("cut", "key").agg(F.min(F.struct("place", "id"))["id"].alias("other"))
    pairs = longer.union(changed.join(earliest, ["cut", "key"]).select("id", "other")).where("id <> other")
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def deduplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 20) -> DataFrame:
    """Removes every line of which an equal or nearly equal one came earlier.

    Earlier means a smaller id, then a smaller line number. Lines under ``min_chars``
    characters go only when an equal one came earlier: short lines differ by one character
    and mean other things. Blank ones of that length set paragraphs apart and always stay.
    Returns all columns of ``docs`` with the new text, plus ``lines`` and
    ``dropped_lines``, which replace columns of those names. A null text stays null and has
    no lines. Rows repeated in full are one document, so each keeps the same lines; an id
    repeated with another text is another document. An empty table stays empty.
    """
    keyed = docs.withColumn("_row", row_key(id_col, text_col))
    split = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)

    def compared(line: Column) -> Column:
        return (F.length(line) >= min_chars) | has_print(line)

    lines = keyed.select("_row", F.posexplode(split).alias("at", "line")).where(compared(F.col("line")))
    # A line of min_chars can be nearly equal to one a character shorter.
    halves = F.when(F.length("line") >= min_chars - 1, _half_keys(F.col("line"))).otherwise(F.array().cast("array<long>"))
    hashed = lines.select(F.struct("_row", "at").alias("place"), F.xxhash64("line").alias("id"),
                          F.xxhash64(F.lit(1), "line").alias("id2"), halves.alias("halves"))
    firsts = cut_lineage(hashed.groupBy("id", "id2", "halves").agg(F.min("place").alias("place"))
                         .select("id", "halves", "place"))
    halves = firsts.select("id", F.explode("halves").alias("half"))
    shared = cut_lineage(halves.groupBy("half").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                         .where("low <> high").select("half"))
    near = cut_lineage(possibly_in(halves, "half", shared).join(shared, "half", "left_semi").select("id").distinct())
    texts = possibly_in(lines.select(F.xxhash64("line").alias("id"), "line"), "id", near)
    places = possibly_in(firsts.select("id", "place"), "id", near)
    texts = cut_lineage(texts.distinct().join(near, "id", "left_semi").join(places, "id"))
    a = texts.select(F.col("id").alias("a"), F.col("place").alias("a_place"), F.col("line").alias("a_line"))
    b = texts.select(F.col("id").alias("b"), F.col("place").alias("b_place"), F.col("line").alias("b_line"))
    second = F.when(F.col("a_place") > F.col("b_place"), F.col("a_line")).otherwise(F.col("b_line"))
    later = (_matches(texts).join(a, "a").join(b, "b").where(F.levenshtein("a_line", "b_line", 1) >= 0)
             .where(F.length(second) >= min_chars).select(F.greatest("a_place", "b_place").alias("place")).distinct())
    kept = (firsts.select("place").join(later, "place", "left_anti")
            .groupBy(F.col("place._row").alias("_row")).agg(F.collect_list("place.at").alias("_kept")))

    def rebuild(parts: Column) -> Column:
        """The text of the kept lines and the blank ones, in order, and how many those are."""
        blank = F.filter(F.transform(parts, lambda line, i: F.when(~compared(line), i)), lambda i: i.isNotNull())
        stay = F.array_sort(F.concat(F.coalesce(F.col("_kept"), F.array().cast("array<int>")), blank))
        return F.struct(F.array_join(F.transform(stay, lambda i: F.get(parts, i)), "\n").alias("text"),
                        F.size(parts).alias("lines"), F.size(stay).alias("stay"))

    # The split text is a lambda's argument, so it is computed once for each row.
    built = F.transform(F.array(split), rebuild)[0]
    done = keyed.join(kept, "_row", "left").withColumn("_built", built)
    others = [F.col(name) if name != text_col else
              F.when(F.col(text_col).isNotNull(), F.col("_built.text")).alias(text_col)
              for name in docs.columns if name.lower() not in {"lines", "dropped_lines"}]
    has_text = F.col(text_col).isNotNull()
    return done.select(*others, F.when(has_text, F.col("_built.lines")).otherwise(0).alias("lines"),
                       F.when(has_text, F.col("_built.lines") - F.col("_built.stay")).otherwise(0)
                       .alias("dropped_lines"))
