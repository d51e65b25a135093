"""Personal data in texts: candidate spans, judged by fixed rules and by boosted trees."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.llm.spans import blocks, joined, let, of_kind, running
from cardlens.session import shared_root
from cardlens.sources import read_table

_LOCAL = "[A-Za-z0-9._%+-]"
#: What proposes spans of each kind, in the order in which kinds are listed.  The patterns match from
#: the left without overlap; possessive repeats and looking back keep them linear in the text's length.
GENERATORS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "number": r"[0-9](?:[ ().-]{0,3}[0-9]){8,}+",
}
BASE = ("email", "ip", "card", "phone")
#: Characters before and behind a candidate that the trees learn from.
CONTEXT = 30
#: The precision that a threshold must reach.
PRECISION = 0.95
#: Candidates in a part of those that the trees learn from, at least (about).
PART = 20_000
#: Words that name numbers of things, and dates at the start of a number.
OTHER_WORD = r"order|invoice|version|isbn|page|date|serial"
DATE = r"^(?:(?:19|20)[0-9]{2}[.-][01]?[0-9][.-][0-3]?[0-9]|[0-3]?[0-9][.-][0-3]?[0-9][.-](?:19|20)[0-9]{2})(?![0-9])"
#: How card numbers are written: in one piece, or in groups after a first one of four digits.
CARD_FORM = r"^(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{3,6}(?:\1[0-9]{3,6}){1,3})$"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Array of ``kind, start, end, value, before, behind`` of a pattern's matches; offsets count characters."""
    def placed(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return end, F.struct(
            F.lit(kind).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            pair["value"].alias("value"),
            F.right(pair["gap"], F.lit(CONTEXT)).alias("before"),
            F.left(pair["next"], F.lit(CONTEXT)).alias("behind"),
        )

    def pairs(m: Column) -> Column:
        found, gaps = m["found"], m["gaps"]
        return F.arrays_zip(found.alias("value"), F.slice(gaps, 1, F.size(found)).alias("gap"), F.slice(gaps, 2, F.size(found)).alias("next"))

    both = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))
    span = "struct<kind string, start int, end int, value string, before string, behind string>"
    return running(let(both, pairs), F.lit(0), placed, span)


def passes_luhn(digits: Column) -> Column:
    """True if a string of digits has a right Luhn check digit."""
    def worth(i: Column) -> Column:
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda a, i: a + worth(i)) % 10 == 0


def candidates(docs: DataFrame) -> DataFrame:
    """One row per proposed span of every text: its place, text, surroundings, and ``base``, the fixed rules' verdict."""
    text = F.col("text")
    hints = {"email": text.contains("@"), "phone": text.contains("+"), "ip": text.rlike(r"[0-9]\.[0-9]")}
    digital = text.rlike("[0-9][ ().-]{0,3}[0-9]")
    parts = [F.when(hints.get(k, digital), matches(text, p, k)) for k, p in GENERATORS.items()]
    spans = docs.select("doc_id", F.explode(F.flatten(F.array_compact(F.array(*parts)))).alias("s")).select("doc_id", "s.*")
    digits = F.regexp_replace("value", "[^0-9]", "")
    n = F.length(digits)
    rules = {
        "email": F.lit(True),
        "ip": F.col("value").rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": n.between(13, 19) & passes_luhn(digits),
        "phone": n.between(9, 15),
    }
    verdict = reduce(lambda w, k: w.when(F.col("kind") == k, rules[k]), BASE[1:], F.when(F.col("kind") == BASE[0], rules[BASE[0]]))
    return spans.withColumn("base", F.coalesce(verdict, F.lit(False)))


def joined_numbers(spans: DataFrame) -> DataFrame:
    """Card and phone numbers within runs that the fixed rules reject, as candidates of kind ``number``.

    A number that follows another one after a blank or dash forms one run with it.
    So all parts of a rejected card run that consist of whole digit groups and have
    13 to 19 digits and a right check digit are proposed; they may overlap.  ``base``
    is true for those written as cards are.  Of a phone run that is too long, the
    longest start that can be a phone number counts.
    """
    runs = spans.where("kind = 'card' and not base")
    groups = runs.select("doc_id", "start", "before", "behind", F.posexplode(F.regexp_extract_all("value", F.lit("[0-9]+[ -]?"), F.lit(0))).alias("i", "group"))
    place = Window.partitionBy("doc_id", "start").orderBy("i")

    def text(first: int, last: int) -> Column:
        return F.array_join(F.collect_list("group").over(place.rowsBetween(first, last)), "")

    cards = (
        groups.select(
            "doc_id",
            (F.col("start") + F.sum(F.length("group")).over(place.rowsBetween(Window.unboundedPreceding, 0)) - F.length("group")).cast("int").alias("start"),
            F.right(F.concat("before", text(-CONTEXT, -1)), F.lit(CONTEXT)).alias("before"),
            F.concat(text(0, 18 + CONTEXT), "behind").alias("rest"),
        )
        .withColumn("value", F.explode(F.array(*[F.regexp_extract("rest", rf"^[0-9](?:[ -]?[0-9]){{{n - 1}}}(?![0-9])", 0) for n in range(13, 20)])))
        .where((F.col("value") != "") & passes_luhn(F.regexp_replace("value", "[^0-9]", "")))
        .withColumns({"behind": F.substring("rest", F.length("value") + 1, F.lit(CONTEXT)), "base": F.col("value").rlike(CARD_FORM)})
    )
    phone = F.regexp_extract("value", r"^\+[0-9](?:[ ().-]*+[0-9]){8,14}(?![0-9]|\.[0-9])", 0)
    phones = spans.where("kind = 'phone' and not base").withColumns({"value": phone, "behind": F.lit(""), "base": F.lit(True)}).where("value <> ''")
    both = cards.withColumn("kind", F.lit("number")).unionByName(phones.withColumn("kind", F.lit("number")), allowMissingColumns=True)
    return both.withColumn("end", F.col("start") + F.length("value")).select(spans.columns)


def _features() -> dict[str, Column]:
    """Format and context of a candidate, without what the fixed rules decide by (check digits, a leading plus)."""
    value, before, behind = F.col("value"), F.lower("before"), F.lower("behind")
    marks = {"blanks": " ", "dots": r"\.", "dashes": "-", "brackets": r"[()]", "digits": "[0-9]"}
    return {
        **{k: F.regexp_count(value, F.lit(p)) for k, p in marks.items()},
        "lead": F.substring(value, 1, 1).cast("int"),
        "length": F.length(value),
        "groups": F.size(F.split(value, "[^0-9]+")),
        "longest": F.array_max(F.transform(F.split(value, "[^0-9]+"), F.length)),
        "word_before": before.rlike(r"\p{L}[ :.,]*$").cast("int"),
        "joined_before": before.rlike(r"[^\s(:,;]$").cast("int"),
        "joined_behind": behind.rlike(r"^[\p{L}0-9%€$/_]").cast("int"),
        "phone_word": before.rlike(r"phone|tel|call|mobile|fax|cell").cast("int"),
        "card_word": before.rlike(r"card|visa|credit|payment").cast("int"),
        "other_word": before.rlike(OTHER_WORD).cast("int"),
    }


def _with_features(spans: DataFrame) -> DataFrame:
    made = {f"f_{k}": F.coalesce(c.cast("double"), F.lit(0.0)) for k, c in _features().items()}
    return VectorAssembler(inputCols=list(made), outputCol="features").transform(spans.withColumns(made)).drop(*made)


def judged_numbers(spans: DataFrame) -> DataFrame:
    """Number candidates with ``personal``: true where they meet an accepted span, false where a rule speaks against them.

    Against them speak a wrong check digit, a letter right beside them, a date, and a
    word that names numbers of things.  Null where no rule has judged.
    """
    digits = F.regexp_replace("value", "[^0-9]", "")
    refused = (
        (F.length(digits).between(13, 19) & ~passes_luhn(digits))
        | F.col("before").rlike(r"[\p{L}_]$")
        | F.col("behind").rlike(r"^[\p{L}_]")
        | F.col("value").rlike(DATE)
        | F.lower("before").rlike(OTHER_WORD)
    )
    # The furthest end of all accepted spans that start before the candidate's end.
    place = F.when(F.col("base"), F.col("start")).otherwise(F.col("end"))
    earlier = Window.partitionBy("doc_id").orderBy(place).rangeBetween(Window.unboundedPreceding, -1)
    reach = F.max(F.when(F.col("base"), F.col("end"))).over(earlier)
    judged = spans.where("base or kind = 'number'").withColumn("personal", F.when(reach > F.col("start"), True).when(refused, False))
    return judged.where("not base").drop("base", "kind")


def learn_numbers(numbers: DataFrame) -> tuple[GBTClassificationModel, float] | None:
    """Boosted trees that tell numbers which belong to people from others, and their threshold.

    The fixed rules' verdicts are the labels; numbers that no rule has judged teach
    nothing.  The trees learn from all judged numbers.  For the threshold, trees that learned from
    one half score the other half, so that all judged numbers count there too: it is the least
    probability, one half or more, from which PRECISION of them are personal.
    None if there are too few examples, only one label, or no such threshold.
    """
    judged = numbers.where("personal is not null").withColumn("label", F.col("personal").cast("double"))
    half = F.pmod(F.xxhash64("doc_id", "start"), F.lit(2)).alias("half")
    rows = _with_features(judged).select(half, "features", "label").checkpoint()
    counts = [r["count"] for r in rows.groupBy("half", "label").count().collect()]
    if len(counts) < 4 or min(counts) < 10:
        return None

    def fitted(examples: DataFrame) -> GBTClassificationModel:
        trees = GBTClassifier(maxIter=8, maxDepth=3, maxBins=16, stepSize=0.3, seed=1)
        return trees.fit(examples.coalesce(2 + sum(counts) // PART))

    one, other = rows.where("half = 0"), rows.where("half = 1")
    scored = fitted(one).transform(other).union(fitted(other).transform(one))
    scored = scored.groupBy(F.floor(vector_to_array("probability")[1] * 100).alias("p"))
    total = right = 0.0
    threshold = None
    for p, seen, personal in sorted(scored.agg(F.count("*"), F.sum("label")).collect(), reverse=True):
        total, right = total + seen, right + personal
        if p >= 50 and right >= PRECISION * total:
            threshold = p / 100
    return None if threshold is None else (fitted(rows), threshold)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every document with personal data, by kind and start.

    Spans that the fixed rules accept always count.  Card and phone numbers that run
    into another number count as kind ``number``.  So do other numbers of nine or more
    digits that no rule has judged, if boosted trees that learned from the judged ones'
    format and surroundings are sure enough.  Null and empty texts have no spans.
    """
    shared_root(docs.sparkSession)
    spans = candidates(docs.select("doc_id", "text")).checkpoint()
    spans = spans.union(joined_numbers(spans).checkpoint())
    found = spans.where("base").select("doc_id", "kind", "start", "end")
    numbers = judged_numbers(spans).checkpoint()
    if learned := learn_numbers(numbers):
        model, threshold = learned
        sure = vector_to_array("probability")[1] >= threshold
        more = model.transform(_with_features(numbers.where("personal is null"))).where(sure)
        found = found.union(more.select("doc_id", F.lit("number"), "start", "end"))
    order = F.array_position(F.array(*map(F.lit, GENERATORS)), F.col("kind"))
    return (
        found.groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct(order.alias("place"), "start", "end", "kind"))).alias("spans"))
        .withColumn("spans", F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with each span of its ``text`` replaced by its kind in brackets; overlapping spans by the first one's."""
    found = "_personal_spans"
    while found in docs.columns:
        found += "_"
    by_place = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(at: Column, s: Column) -> tuple[Column, Column]:
        piece = F.struct(at.alias("from"), s["start"].alias("to"), s["kind"].alias("kind"))
        return F.greatest(at, s["end"]), F.when(s["start"] >= at, piece)

    def written(own: Column) -> Column:
        first = F.get(own, F.lit(0))["from"]
        part = F.substring("text", first + 1, F.get(own, F.size(own) - 1)["to"] - first)
        kept = lambda t, p: F.substring(t, p["from"] - first + 1, p["to"] - p["from"])
        return let(part, lambda t: F.array_join(F.transform(own, lambda p: F.concat(kept(t, p), F.lit("["), F.upper(p["kind"]), F.lit("]"))), ""))

    pieces = F.filter(running(by_place, F.lit(0), cut, "struct<from int, to int, kind string>"), lambda p: p.isNotNull())
    end = F.coalesce(F.array_max(F.transform(found, lambda s: s["end"])), F.lit(0))
    text = F.concat(F.array_join(F.transform(blocks(pieces), written), ""), F.substring("text", end + 1, F.length("text")))
    joined_docs = docs.join(spans.select("doc_id", F.col("spans").alias(found)), "doc_id", "left")
    return joined_docs.withColumn("text", F.when(F.col(found).isNotNull(), text).otherwise(F.col("text"))).select(docs.columns)


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the base kinds, and all spans."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    none = F.array().cast("array<struct<kind string, start int, end int>>")
    found = docs.select("doc_id").join(find_personal_data(docs), "doc_id", "left").withColumn("spans", F.coalesce("spans", none))
    return found.select(
        "doc_id",
        *[of_kind(F.col("spans"), k).alias(f"n_{k}") for k in BASE],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*BASE))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
