"""Quality rules for documents, with lines that recur across a host's documents taken out.

Menus, notices and licences come back line by line in many documents of a host.
Each line, with case, digits and outer white space evened out, is hashed; lines found in more
documents than the limit are common and are removed, and a document of which little
remains is rejected. Near copies of one document also share their lines, so they count
once: a text that consists mostly of word sequences found in several others is known by
the first of those in hash order, which is the same in nearly all copies.

All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.documents import folded, unfolded
from tickwise.session import work_dir

WORD_BREAKS = r"[\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Documents of a host that may share a line.
MAX_DOCUMENTS = 20
#: Three-word windows by which texts are compared: those of a text with the smallest hashes.
SKETCH_WINDOWS = 32
#: Share of these that other texts have too, from which on a text counts as a near copy.
MIN_SHARED = 0.7
#: Share of its characters that a document must keep.
MIN_LEFT = 0.3

#: Bits for a window's place in its document beside the first bits of its hash.
PLACE_BITS = 24


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """``docs`` (``_words``) with ``n_repeat_words``: words in three-word windows that occur twice or more.

    Sorting numbers made of a hash's first bits and a place brings likely repetitions together; whole
    hashes then decide among those. Each step is a column, so that it is worked out once.
    """
    count = F.greatest(F.size("_hashes") - 2, F.lit(0))
    after = lambda column, n: F.slice(column, n + 1, F.greatest(F.size(column) - n, F.lit(0)))
    place = lambda x: x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
    numbered = lambda w, i: F.struct(F.xxhash64(w).alias("h"), i.alias("at"))
    fits = F.size("_hashes") < (1 << PLACE_BITS)
    steps = {
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        "_windows": F.slice(F.arrays_zip("_hashes", after("_hashes", 1), after("_hashes", 2)), F.lit(1), count),
        "_marked": F.when(fits, F.transform("_windows", lambda w, i: F.xxhash64(w).bitwiseAND(F.lit(-1 << PLACE_BITS)).bitwiseOR(i.cast("bigint")))),
        "_sorted": F.sort_array("_marked"),
        "_pairs": F.filter(F.arrays_zip(F.col("_sorted").alias("a"), after("_sorted", 1).alias("b")), lambda p: F.shiftright(p["a"].bitwiseXOR(p["b"]), PLACE_BITS) == 0),
        "_likely": F.array_distinct(F.flatten(F.transform("_pairs", lambda p: F.array(place(p["a"]), place(p["b"]))))),
        "_whole": F.sort_array(F.when(fits, F.transform("_likely", lambda i: numbered(F.get("_windows", i), i))).otherwise(F.transform("_windows", numbered))),
        "_equal": F.filter(F.arrays_zip(F.col("_whole").alias("a"), after("_whole", 1).alias("b")), lambda p: p["a"]["h"] == p["b"]["h"]),
        "_places": F.sort_array(F.array_distinct(F.flatten(F.transform("_equal", lambda p: F.array(p["a"]["at"], p["b"]["at"]))))),
        "_new": F.transform(F.arrays_zip(F.col("_places").alias("a"), after("_places", 1).alias("b")), lambda p: F.least(F.lit(3), p["b"] - p["a"])),
        "n_repeat_words": F.aggregate("_new", F.lit(0).cast("bigint"), lambda n, x: n + x),
    }
    for name, step in steps.items():
        docs = docs.withColumn(name, step)
    return docs.drop(*[name for name in steps if name != "n_repeat_words"])


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``; a null text has no words."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    none = F.array().cast("array<string>")
    docs = docs.withColumn("_trimmed", _trimmed(text))
    docs = docs.withColumn("_words", F.when(F.col("_trimmed") == "", none).otherwise(F.split("_trimmed", WORD_BREAKS)))
    docs = docs.withColumn("_lines", F.filter(F.split(text, "\n", -1), lambda line: _trimmed(line) != ""))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.size(F.split(text, SYMBOLS, -1)) - 1,
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
    }
    docs = docs.withColumns({k: v.cast("bigint") for k, v in counts.items()})
    return _repeated_words(docs).drop("_trimmed", "_words", "_lines")


def _even(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), "[1-9]", "0")


def _even_lines(text: Column) -> Column:
    """Hashes of the text's lines, the same for lines that differ only in case, digits or outer white space."""
    return F.transform(F.split(_even(text), "\n", -1), lambda line: F.xxhash64(_trimmed(line)))


def _lines(docs: DataFrame) -> DataFrame:
    """A row for each line with a word: ``_hash``, its place ``_at`` and its characters ``_n``."""
    docs = docs.withColumn("_text", F.regexp_replace(_trimmed(F.col("_text")), r"\n[\x20\x09-\x0D]+", "\n"))
    docs = docs.withColumn("_hashes", _even_lines(F.col("_text"))).withColumn("_split", F.split("_text", "\n", -1))
    line = lambda h, i: F.struct(h.alias("_hash"), i.alias("_at"), F.length(_trimmed(F.get("_split", i))).alias("_n"))
    return docs.select("_host", "_id", "_key", F.inline(F.transform("_hashes", line))).where("_n > 0")


def _sketches(docs: DataFrame) -> DataFrame:
    """``_doc`` (a hash of host and text) and ``_sketch`` (the smallest hashes of host and three-word window) of each distinct text."""
    after = lambda n: F.slice("_hashes", n + 1, F.greatest(F.size("_hashes") - n, F.lit(0)))
    count = F.greatest(F.size("_hashes") - 2, F.lit(0))
    steps = {
        "_doc": F.xxhash64("_host", "_key"),
        "_hashes": F.transform(F.split(_trimmed(_even(F.col("_text"))), WORD_BREAKS), lambda w: F.xxhash64(w)),
        "_windows": F.slice(F.arrays_zip("_hashes", after(1), after(2)), F.lit(1), count),
        "_sketch": F.slice(F.array_distinct(F.sort_array(F.transform("_windows", lambda w: F.xxhash64("_host", w)))), 1, SKETCH_WINDOWS),
    }
    for name, step in steps.items():
        docs = docs.withColumn(name, step)
    return docs.select("_doc", "_sketch").dropDuplicates(["_doc"])


def _near_copies(sketches: DataFrame) -> DataFrame:
    """``_doc`` and ``_group`` of the texts that consist mostly of windows of others; near copies share their group."""
    windows = sketches.select("_doc", F.explode("_sketch").alias("_window"))
    shared = windows.groupBy("_window").count().where(2 * F.col("count") > MAX_DOCUMENTS).select(F.col("_window").alias("_shared"))
    found = windows.join(shared, F.expr("_window = _shared"), "left").groupBy("_doc")
    found = found.agg(F.min("_shared").alias("_group"), (F.count("_shared") / F.count("*")).alias("_share"))
    return found.where(F.col("_share") >= MIN_SHARED).select("_doc", "_group")


def common_lines(docs: DataFrame) -> DataFrame:
    """Every place of a line that too many documents of its host share, with the columns of :func:`_lines`; near copies count as one document."""
    spark = docs.sparkSession
    folder = work_dir(spark, "common-lines")
    lines = _lines(docs)
    many = lines.select("_host", "_hash", "_key").distinct().groupBy("_host", "_hash").count().where(F.col("count") > MAX_DOCUMENTS)
    many = many.select(F.col("_host").alias("_common_host"), F.col("_hash").alias("_common_hash"))
    same_line = F.expr("_hash = _common_hash AND _host <=> _common_host")
    lines.join(many, same_line, "left_semi").write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    holders = lines.select("_host", "_hash", F.xxhash64("_host", "_key").alias("_doc")).distinct()
    _sketches(docs).join(holders.select("_doc").distinct(), "_doc", "left_semi").write.parquet(f"{folder}/sketches")
    copies = _near_copies(spark.read.parquet(f"{folder}/sketches"))
    counted = holders.join(copies, "_doc", "left").select("_host", "_hash", F.coalesce("_group", "_doc").alias("_group")).distinct()
    common = counted.groupBy("_host", "_hash").count().where(F.col("count") > MAX_DOCUMENTS)
    common = common.select(F.col("_host").alias("_common_host"), F.col("_hash").alias("_common_hash"))
    return lines.join(common, same_line, "left_semi")


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """``docs`` with its measures, ``n_common_chars``, ``common_lines`` (hashes), ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of them in repeated windows. ``kept``: not so, and
    at least three tenths of the characters lie outside common lines. Rows without a host form one host; rows that
    repeat an id and a text get the same verdict. Columns of ``docs`` with the names of new ones are replaced.
    """
    host, name, text = F.col(host_column), F.col(id_column), F.coalesce(text_column, F.lit(""))
    keys = {"_host": host, "_id": name, "_key": F.xxhash64(text)}
    hits = common_lines(docs.select(*[v.alias(k) for k, v in keys.items()], text.alias("_text"))).dropDuplicates(["_host", "_id", "_key", "_at"])
    hits = hits.groupBy("_host", "_id", "_key").agg(F.sum("_n").alias("_common"), F.collect_set("_hash").alias("_common_lines"))
    hits = hits.withColumnsRenamed({k: f"{k}_hit" for k in keys})
    measured = measure(docs, text_column).withColumns(keys | {"_chars": F.length(text)})
    judged = measured.join(hits, F.expr("_key = _key_hit AND _id <=> _id_hit AND _host <=> _host_hit"), "left")
    judged = judged.withColumns({"n_common_chars": F.coalesce("_common", F.lit(0)), "common_lines": F.coalesce("_common_lines", F.array().cast("array<bigint>"))})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    depleted = F.col("_chars") - F.col("n_common_chars") < MIN_LEFT * F.col("_chars")
    # One sum, as a filter on a part of it would move below the join and work out the measures many times over.
    faults = failed.cast("int") + depleted.cast("int")
    judged = judged.withColumns({"base_failed": failed, "kept": faults == 0})
    return judged.drop(*keys, *[f"{k}_hit" for k in keys], "_common", "_common_lines", "_chars")


def clean(docs: DataFrame) -> DataFrame:
    """The documents that :func:`judge` keeps, without their common lines; other columns stay as they are.

    A null or empty text fails the rules. Repeated rows get the same verdict and all stay. An empty table gives no rows.
    """
    used = ("doc_id", "text", "source")
    judged = judge(folded(docs, *used)).where("kept").withColumn("_hashes", _even_lines(F.col("text")))
    left = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("common_lines", F.get("_hashes", i)))
    text = F.when(F.size("common_lines") == 0, F.col("text")).otherwise(F.array_join(left, "\n"))
    return unfolded(judged.withColumn("text", text), docs, *used)
