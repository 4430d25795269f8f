"""Personal data in texts: fixed formats, and boosted trees for what only resembles them.  DataFrame operations only."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.session import materialize
from rentwise.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
# A match may only start where a run of its first characters starts or the last match ended.  That finds the same
# matches as without the condition, without trying each place in a long run.
_LOCAL, _DIGIT = r"[A-Za-z0-9._%+-]", r"[0-9]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": rf"(?:(?<!{_DIGIT})|\G)[0-9]++(?:\.[0-9]++){{3}}",
    "card": r"(?=[0-9](?:[ -]?[0-9]){13})[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Spans that may be personal data: addresses with spelled-out signs, and any longer number.
GENERATORS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++ ?[(\[] ?at ?[)\]] ?[A-Za-z0-9-]++(?:(?:\.| \. | ?[(\[] ?dot ?[)\]] ?)[A-Za-z0-9-]++)++",
    "phone": r"(?:\([0-9]|(?<![0-9])[0-9])[ ().0-9-]{6,}[0-9]",
}
# Ordinary words around "at" and a full stop or decimal point ("was at home. Then"), from which addresses are told apart.
PHRASE = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++ at [A-Za-z0-9-]++\.(?: [A-Za-z0-9-]++|[0-9]++)"
ADDRESS_FEATURES = ["labels", "host", "ending", "known", "cue"]
NUMBER_FEATURES = ["groups", "longest", "spaces", "hyphens", "dots", "brackets", "cue"]
# Numbers that are no phone numbers: IP addresses, and dates, with or without a time.
OTHER_NUMBERS = (r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
                 r"|^(?:19|20)[0-9]{2}([-. ]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12][0-9]|3[01])(?:[^0-9]|(?:[01][0-9]|2[0-3])(?:[0-5][0-9]|\z))"
                 r"|^(?:0?[1-9]|[12][0-9]|3[01])([-.])(?:0?[1-9]|1[0-2])\2(?:19|20)[0-9]{2}(?![0-9])")
# Text before a number that makes it part of a longer token, or names it as something else.
OTHER_BEFORE = (r"[\p{L}_]\z|[0-9]\p{L}+-\z|#\z"
                r"|\b(?:order|invoice|isbn|ean|article|item|ticket|serial|ref|reference|id|version|timestamp)\b[^0-9\p{L}]*(?:(?:no|nr|number|id)\b[^0-9\p{L}]*)?\z")
ENDINGS = ("com org net edu gov mil int info biz name pro dev app ai io co me tv ac ar at au be bg br ca ch cl cn cz de dk ee es eu fi fr gr hk hr hu id ie il in is it "
           "jp ke kr lt lu lv mx my ng nl no nz pe ph pk pl pt ro rs ru sa se sg si sk th tr tw ua uk us vn za").split()
# At most this many distinct feature rows, the most frequent, are used to fit the trees.
FITTED_ROWS = 20_000
PRECISION = 0.99


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the checksum of card numbers."""
    from_right = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    double = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(from_right, lambda c, i: F.when(i % 2 == 1, double(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _book_number(digits: Column) -> Column:
    """Whether a string of digits is an ISBN of 13 digits."""
    values = F.transform(F.filter(F.split(digits, ""), lambda c: c != ""), lambda c, i: c.cast("int") * F.when(i % 2 == 1, 3).otherwise(1))
    return digits.rlike(r"^97[89][0-9]{10}\z") & (F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0)


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(r"^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])\z"))
    if kind == "card":
        return F.length(_digits(match)).between(14, 19) & luhn(_digits(match))
    return F.length(_digits(match)).between(10, 15) if kind == "phone" else F.lit(True)


def _matches(text: Column, kind: str, pattern: str, base: bool) -> Column:
    """All matches as structs; ``gap`` is the number of characters since the previous match.  Those that trees learn from or judge keep their text."""
    kept = not base or kind == "email"
    valid = (lambda m: _valid(kind, m)) if base else (lambda m: F.lit(False))
    describe = lambda gaps: lambda m, i: F.struct(
        F.lit([*KINDS, "phrase"].index(kind)).alias("kind"), F.lit(base).alias("base"), i.alias("place"), F.length(F.get(gaps, i)).alias("gap"), F.length(m).alias("size"),
        valid(m).alias("valid"), m.alias("match") if kept else F.lit("").alias("match"),
        F.lower(F.right(F.get(gaps, i), F.lit(32))).alias("before") if kept else F.lit("").alias("before"),
        F.left(F.get(gaps, i + 1), F.lit(1)).alias("after") if kept else F.lit("").alias("after"))
    # An array of one makes the text between the matches once, not once per match; texts without a match aren't split at all.
    found = F.filter(F.array(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), lambda matches: F.size(matches) > 0)
    return F.flatten(F.transform(found, lambda matches: F.transform(F.array(F.split(text, pattern, -1)), lambda gaps: F.transform(matches, describe(gaps)))[0]))


def _candidates(rows: DataFrame) -> DataFrame:
    """One row per match of any pattern with ``start`` and ``end``, and one without a match for a text that has none."""
    text = F.coalesce("text", F.lit(""))
    arrays = [_matches(text, k, p, True) for k, p in PATTERNS.items()] + [_matches(text, k, p, False) for k, p in (GENERATORS | {"phrase": PHRASE}).items()]
    found = rows.select(F.monotonically_increasing_id().alias("row"), "id", F.xxhash64("text").alias("text_key"), F.concat(*arrays).alias("found"))
    flat = found.select("row", "id", "text_key", F.explode_outer("found").alias("m")).select("row", "id", "text_key", "m.*")
    along = Window.partitionBy("row", "kind", "base").orderBy("place")
    end = F.sum(F.col("gap") + F.col("size")).over(along).cast("int")
    return flat.withColumn("end", end).withColumn("start", F.col("end") - F.col("size")).drop("gap", "size", "place")


def _addresses(found: DataFrame) -> DataFrame:
    """Domain and context of addresses as small numbers, whichever way their signs are written.

    The label is 1 for addresses of fixed format, 0 for ordinary phrases, null for spelled-out addresses.
    """
    email = F.col("kind") == KINDS.index("email")
    signs = F.regexp_replace(F.regexp_replace("match", r" ?[(\[] ?at ?[)\]] ?| at ", "@"), r" ?[(\[] ?dot ?[)\]] ?| ?\. ?", ".")
    domain = F.substring_index(signs, "@", -1)
    ending = F.lower(F.substring_index(domain, ".", -1))
    small = lambda n: F.least(n, F.lit(20)).cast("double")
    return found.where(email | (F.col("kind") == len(KINDS))).select(
        "*", small(F.size(F.split(domain, r"\."))).alias("labels"), small(F.length(domain) - F.length(ending)).alias("host"), small(F.length(ending)).alias("ending"), ending.isin(ENDINGS).cast("double").alias("known"),
        F.col("before").rlike("mail|contact|write|reach").cast("double").alias("cue"),
        F.when(F.col("base"), 1.0).when(~email, 0.0).alias("label"))


def _numbers(found: DataFrame) -> DataFrame:
    """Format and context of generated numbers of 10 to 13 digits as small numbers.

    The label is 1 after a plus sign, 0 for what is known to be another kind of
    number or part of a longer token, else null.  What decides it is no feature.
    Numbers with a country code are described without it too, as others lack it.
    """
    plus = F.col("before").endswith("+")
    other = F.col("match").rlike(OTHER_NUMBERS) | F.col("before").rlike(OTHER_BEFORE) | F.col("after").rlike("[\\p{L}_&&[^xX]]") | _book_number(_digits(F.col("match")))
    national = F.regexp_replace("match", r"^[0-9]{1,3}(?:[ .-]+|(?=\())", "")
    numbers = found.where(~F.col("base") & (F.col("kind") == KINDS.index("phone")) & F.length(_digits(F.col("match"))).between(10, 13)).select(
        "*", F.when(plus, 1.0).when(other, 0.0).alias("label"), F.explode(F.when(plus, F.array("match", national)).otherwise(F.array("match"))).alias("form"))
    small = lambda n: F.least(n, F.lit(20)).cast("double")
    count = lambda chars: small(F.length(F.regexp_replace("form", f"[^{chars}]", "")))
    groups = F.regexp_extract_all("form", F.lit("[0-9]+"), F.lit(0))
    return numbers.select(
        "*", small(F.size(groups)).alias("groups"), small(F.array_max(F.transform(groups, F.length))).alias("longest"),
        count(" ").alias("spaces"), count(r"\-").alias("hyphens"), count(".").alias("dots"), count("()").alias("brackets"),
        F.col("before").rlike("tel|phone|call|mobile|fax|contact|reach").cast("double").alias("cue"))


def _accepted(described: DataFrame, features: list[str]) -> DataFrame:
    """Of the undecided spans of one kind, those that boosted trees find as likely as real ones.

    The trees learn from spans with a label; those of a fifth of the texts are
    held out, and the threshold is the lowest score above which these reach
    PRECISION.  Both labels weigh the same, as their shares among undecided spans
    are unknown.  Without examples of both nothing is accepted.
    """
    undecided = described.where("label is null")
    if undecided.isEmpty():
        return undecided
    held = F.pmod("text_key", F.lit(5)) == 0
    seen = described.where("label is not null").groupBy(*features, "label", held.alias("held")).agg(F.count("*").cast("double").alias("n"))
    seen = materialize(seen)
    totals = {(r.held, r.label): r.n for r in seen.groupBy("held", "label").agg(F.sum("n").alias("n")).collect()}
    sample = materialize(seen.where("not held").orderBy(F.desc("n"), *features, "label").limit(FITTED_ROWS))
    if len(totals) < 4 or sample.select("label").distinct().count() < 2:
        return undecided.where("false")
    share = lambda held: F.col("n") * 1000 / F.when(F.col("label") == 1, totals[held, 1.0]).otherwise(totals[held, 0.0])
    assemble = VectorAssembler(inputCols=features, outputCol="features")
    fitted = assemble.transform(sample.withColumn("weight", share(False))).coalesce(1)
    model = GBTClassifier(weightCol="weight", maxIter=8, maxDepth=3, stepSize=0.3, seed=1).fit(fitted)
    score = lambda df: model.transform(assemble.transform(df)).withColumn("score", F.round(vector_to_array("probability")[1], 6))
    down = Window.orderBy(F.desc("score"))
    by_score = score(seen.where("held").withColumn("weight", share(True))).groupBy("score").agg(
        F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("right"))
    precise = by_score.select("score", (F.sum("right").over(down) / F.sum("n").over(down)).alias("precision")).where(F.col("precision") >= PRECISION)
    threshold = precise.agg(F.min("score")).first()[0]
    if threshold is None:
        return undecided.where("false")
    return score(undecided).where(F.col("score") >= max(threshold, 0.5)).select(*undecided.columns)


def _spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All spans of personal data as rows, and a row without a span for each text.

    Generated spans stay only if the trees accept them and no span of fixed
    format overlaps them.  ``upto`` is the end of what came before in the text.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    found = materialize(_candidates(rows))
    judged = [_accepted(_addresses(found), ADDRESS_FEATURES), _accepted(_numbers(found), NUMBER_FEATURES)]
    columns = ["row", "id", "text_key", "kind", "base", "start", "end"]
    spans = reduce(DataFrame.unionByName, [a.withColumn("base", F.lit(False)).select(*columns) for a in judged], found.where("base and valid").select(*columns))
    order = Window.partitionBy("row").orderBy("start", "kind", "end")
    back = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind"), F.desc("end"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    fixed = lambda c: F.when(F.col("base"), F.col(c))
    free = (F.coalesce(F.max(fixed("end")).over(before(order)), F.lit(0)) <= F.col("start")) & (F.coalesce(F.min(fixed("start")).over(before(back)), F.col("end")) >= F.col("end"))
    spans = spans.withColumn("free", free).where("base or free").drop("free")
    spans = spans.withColumn("upto", F.coalesce(F.max("end").over(before(order)), F.lit(0)))
    return spans.unionByName(found.select("row", "id", "text_key").distinct(), allowMissingColumns=True)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data, one row per input row.

    Returns the id, ``text_key`` (a hash of the text), ``base`` and ``spans``:
    arrays of (start, kind, end) in code points, end exclusive, sorted.  ``base``
    has what matches a fixed format; ``spans`` adds generated spans that the
    trees accept and that overlap no base span.  Null and empty texts have none;
    repeated rows are treated each for itself; an empty table gives no rows.
    Texts of any length are searched whole.
    """
    span = F.struct("start", "kind", "end")
    grouped = _spans(docs, id_col, text_col).groupBy("row", "id", "text_key").agg(
        F.sort_array(F.collect_list(F.when(F.col("base"), span))).alias("base"), F.sort_array(F.collect_list(F.when(F.col("start").isNotNull(), span))).alias("spans"))
    return grouped.select(F.col("id").alias(id_col), "text_key", "base", "spans")


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace all personal data in the texts by its kind in brackets; all other columns and rows stay as they are.

    Of overlapping spans, the first gives the kind.  The work grows with the text's length, however many spans it has.
    """
    spans = _spans(docs, id_col, text_col).where("start is not null")
    found = spans.groupBy("row", "id", "text_key").agg(
        F.sort_array(F.collect_list(F.when(F.col("start") >= F.col("upto"), F.struct("start", "upto", "kind")))).alias("cuts"), F.max("end").alias("done"))
    found = found.drop("row").dropDuplicates(["id", "text_key"])
    named = docs.toDF(*[f"c{k}" for k in range(len(docs.columns))])  # the columns may have any names
    text = F.col(f"c{docs.columns.index(text_col)}")
    # With four bytes for each character, a piece is found without reading what stands before it.
    wide, mark = F.encode(text, "UTF-32"), F.lit(bytearray(b"\x00\x00\xfe\xff"))
    piece = lambda data, first, last: F.decode(F.concat(mark, data.substr(4 * first + 1, 4 * (last - first))), "UTF-32")
    tags = F.lit([f"[{k.upper()}]" for k in KINDS])
    new = F.transform(F.array(wide), lambda data: F.concat(
        F.array_join(F.transform("cuts", lambda s: F.concat(piece(data, s["upto"], s["start"]), F.element_at(tags, s["kind"] + 1))), ""),
        piece(data, F.col("done"), F.length(text))))[0]
    joined = named.join(found, F.col(f"c{docs.columns.index(id_col)}").eqNullSafe(F.col("id")) & (F.xxhash64(text) == F.col("text_key")), "left")
    new = F.when(F.col("done").isNull(), text).otherwise(new)
    return joined.select(*[(new if c == text_col else F.col(f"c{k}")).alias(c) for k, c in enumerate(docs.columns)])


def document_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts per kind, a checksum of the fixed-format spans, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    named = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", F.element_at(F.lit(KINDS), s["kind"] + 1), s["start"], s["end"])), ",")
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(named("base"), 256).alias("base_sha256"), named("spans").alias("spans"))
