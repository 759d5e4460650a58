"""Personal data in texts: known forms, and identifiers that only their context gives away.

Mail and network addresses, card and phone numbers have forms of their own. They are also
the seeds of a search for identifiers without one, such as customer numbers: the two words
before its start are a pattern, and what else the pattern introduces may be personal too.
Patterns and identifiers score each other in turns: a pattern by the share of what it
introduces that is personal, an identifier by the patterns that introduce it. What sure patterns
introduce is reported.

All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.documents import folded, unfolded
from tickwise.session import work_dir

BASE_KINDS = ["email", "ip", "card", "phone"]

#: The four forms. They begin only where a run of their characters does, which keeps them fast on
#: long runs, and the card form takes only runs of 16 to 19 digits.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Words that may be identifiers: at least six characters of any number, without marks around them, with a digit among the
#: first thousand. That bound keeps the search fast on long runs without digits or spaces.
CANDIDATE = r"(?<![^\s(\"'])(?=[^\s0-9]{0,999}+[0-9])[A-Za-z0-9][^\s]{4,}[A-Za-z0-9](?![A-Za-z0-9])"
CONTEXT_WORDS = 2
#: Different personal identifiers that a pattern must introduce, and the share of all that it introduces.
MIN_SEEDS = 5
MIN_SCORE = 0.8
ROUNDS = 3


def _last_words(text: Column) -> Column:
    """The end of ``text`` with its last words: in lower case, one space for other characters, and 0 for any number."""
    words = F.substring_index(F.regexp_replace(F.lower(text), r"[\s\p{Punct}]+", " "), " ", -CONTEXT_WORDS - 1)
    return F.regexp_replace(words, "[0-9]+", "0")


def _places(text: Column, pattern: str, context: bool = False) -> Column:
    """Matches of ``pattern`` as (start, end, hit, before): end exclusive, in code points; before: with ``context``, the last words before the match."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    words = _last_words if context else lambda part: F.lit("")
    joined = lambda a, b: words(F.concat(a, b))
    pair = lambda hit, gap: F.struct(hit.alias("hit"), F.length(gap).alias("gap"), words(gap).alias("before"), words(hit).alias("words"))
    pairs = F.zip_with(hits, F.slice(gaps, 1, F.greatest(F.size(hits), F.lit(0))), pair)
    none = F.array().cast("array<struct<start: int, end: int, hit: string, before: string>>")

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["hit"])
        before = joined(done["words"], pair["before"])
        place = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("hit"), before.alias("before"))
        return F.struct(end.alias("at"), F.concat(done["places"], F.array(place)).alias("places"), joined(before, pair["words"]).alias("words"))

    first = F.struct(F.lit(0).alias("at"), none.alias("places"), F.lit("").alias("words"))
    return F.aggregate(pairs, first, add, lambda done: done["places"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(card: Column) -> Column:
    """Every second digit from the right counts double, its digits added; the sum must end in 0."""
    digits = F.split(F.reverse(_digits(card)), "")
    value = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.element_at(F.array(*map(F.lit, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9])), d.cast("int") + 1))
    return F.aggregate(F.transform(F.filter(digits, lambda d: d != ""), value), F.lit(0), lambda a, b: a + b) % 10 == 0


def _small_parts(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^([0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))


def _known_places(text: Column, context: bool) -> list[tuple[str, Column]]:
    """Each kind of the four forms with its places, as in :func:`_places`."""
    forms = [
        ("email", EMAIL, F.contains(text, F.lit("@")), lambda hit: F.lit(True)),
        ("ip", ADDRESS, text.rlike(r"[0-9]\.[0-9]"), _small_parts),
        ("card", CARD, text.rlike(r"[0-9][\x20-]?[0-9][\x20-]?[0-9]"), _passes_luhn),
        ("phone", PHONE, text.rlike(r"\+[0-9]"), lambda hit: F.length(_digits(hit)).between(8, 15)),
    ]
    found = []
    for kind, pattern, possible, valid in forms:
        places = F.filter(_places(text, pattern, context), _on_hit(valid))
        none = F.array().cast("array<struct<start: int, end: int, hit: string, before: string>>")
        found.append((kind, F.when(possible, places).otherwise(none)))
    return found


def base_spans(text: Column) -> Column:
    """Spans (kind, start, end) of the four forms, by kind and then by start."""
    return F.concat(*[F.transform(places, _as_span(kind)) for kind, places in _known_places(text, context=False)])


def _on_hit(valid: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda place: valid(place["hit"])


def _as_span(kind: str) -> Callable[[Column], Column]:
    return lambda place: F.struct(F.lit(kind).alias("kind"), place["start"].alias("start"), place["end"].alias("end"))


def candidates(docs: DataFrame) -> DataFrame:
    """Known personal data and possible identifiers outside it, of ``docs`` (``_id``, ``_key``, ``_text``), with a row each.

    ``pattern`` is the two words before it, as :func:`_last_words` writes them, ``name`` what stands there, ``start`` and
    ``end`` its place; ``seed`` tells that it is known.
    """
    known = F.concat(*[places for _, places in _known_places(F.col("_text"), context=True)])
    words = F.when(F.col("_text").rlike("[0-9]"), _places(F.col("_text"), CANDIDATE, context=True))
    docs = docs.select("_id", "_key", known.alias("_known"), words.alias("_words"))
    apart = lambda w: ~F.exists("_known", lambda k: (k["start"] < w["end"]) & (k["end"] > w["start"]))
    marked = lambda places, seed: F.transform(places, lambda p: F.struct(*[p[k].alias(k) for k in ("start", "end", "hit", "before")], F.lit(seed).alias("seed")))
    others = F.coalesce(marked(F.filter("_words", apart), False), F.array().cast("array<struct<start: int, end: int, hit: string, before: string, seed: boolean>>"))
    found = docs.select("_id", "_key", F.inline(F.concat(marked("_known", True), others)))
    before = F.filter(F.split("before", " "), lambda w: w != "")
    found = found.select("_id", "_key", "start", "end", F.col("hit").alias("name"), before.alias("before"), "seed").where(F.size("before") >= CONTEXT_WORDS)
    return found.withColumn("pattern", F.array_join(F.slice("before", -CONTEXT_WORDS, CONTEXT_WORDS), " ")).drop("before")


def sure_patterns(found: DataFrame) -> DataFrame:
    """``pattern`` of those that mostly introduce personal data, after :data:`ROUNDS` turns of scoring."""
    links = found.groupBy("pattern", "name").agg(F.max("seed").alias("seed"))
    names = links.withColumn("sure", F.col("seed").cast("double"))
    for turn in range(ROUNDS):
        scored = names.groupBy("pattern").agg(F.avg("sure").alias("score"), F.count_if(F.col("sure") >= MIN_SCORE).alias("seeds"))
        scored = scored.where((F.col("seeds") >= MIN_SEEDS) & (F.col("score") >= (0.5 if turn < ROUNDS - 1 else MIN_SCORE)))
        if turn < ROUNDS - 1:
            best = links.join(scored, "pattern").groupBy("name").agg(F.max("score").alias("found"))
            names = links.join(best, "name", "left").withColumn("sure", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("found", F.lit(0.0))))
    return scored.select("pattern")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``spans`` (kind, start, end in code points, end exclusive): the four forms in order, then ``context``.

    A null or empty text has none. Rows that repeat an id and a text get the same spans.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    marked = docs.withColumns({"_id": F.col(id_column), "_key": F.xxhash64(text), "_spans": base_spans(text)})
    folder = work_dir(docs.sparkSession, "identifiers")
    candidates(marked.withColumn("_text", text)).write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    more = found.where("NOT seed").join(sure_patterns(found), "pattern").groupBy(F.col("_id").alias("_of"), F.col("_key").alias("_of_key"))
    more = more.agg(F.sort_array(F.collect_set(F.struct(F.lit("context").alias("kind"), "start", "end"))).alias("_more"))
    none = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    spans = F.concat("_spans", F.coalesce("_more", none))
    return marked.join(more, F.expr("_key = _of_key AND _id <=> _of"), "left").withColumn("spans", spans).drop("_id", "_key", "_spans", "_of", "_of_key", "_more")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind, as in ``<email>``; other columns stay as they are.

    A null text stays null. Repeated rows change alike. An empty table gives no rows.
    """

    def add(done: Column, span: Column) -> Column:
        between = F.substr("text", done["at"] + 1, span["start"] - done["at"])
        new = F.concat(done["text"], between, F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(span["start"] >= done["at"], new).otherwise(done["text"]).alias("text"))

    order = F.sort_array(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    text = F.aggregate(order, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add, lambda done: F.concat(done["text"], F.substr("text", done["at"] + 1)))
    found = find_personal_data(folded(docs, "doc_id", "text"))
    return unfolded(found.withColumn("text", F.when(F.size("spans") == 0, F.col("text")).otherwise(text)), docs, "doc_id", "text")
