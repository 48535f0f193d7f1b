"""Surrogates for personal data: every detected entity is replaced by an invented one of the same kind and form.

E-mail addresses, phone, social security and bank account numbers, payment cards, IP addresses and secrets are
found by pattern, people by a title before their name. Each word of such a name is then replaced wherever the
text has it, with a title or without, and also in capitals or as part of a double name. An entity's surrogate follows
from a secret key and the entity alone, so it is the same wherever the entity is mentioned. Each letter becomes a
letter of the same script and case, each digit a digit; card and account numbers keep valid check digits, and names
keep their title and last letter, which carry the gender. Surrogates are checked against each other and against all
real entities, and drawn again on a clash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from octetflow.llm.storage import stored, table

TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Sir|Herr|Frau|Monsieur|Madame|Señor|Señora|Господин|Госпожа"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Kinds in the order in which they are tried at one place in the text.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"\b(?:[0-9a-f]{32,}|[0-9A-F]{32,}|AKIA[0-9A-Z]{16}|(?:gh[pousr]|sk|xox[abprs])[_-][A-Za-z0-9_-]{16,})\b",
    "ip": rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?![\d]|\.\d)",
    "phone": r"(?<![\p{L}\d])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\p{L}\d])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)"
    r"|(?<![\p{L}\d.-])\d{3}(?:-\d{3}-|\.\d{3}\.)\d{4}(?![\d-])",
    "social": r"(?<![\p{L}\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "account": r"(?<![\p{L}\d])[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){1,6}(?: ?\d{1,3})?(?![\p{L}\d])",
    "card": r"(?<![\p{L}\d])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\p{L}\d])",
}
NUMBERS = ("phone", "social", "card")
#: A word that may be part of a name, such as O'Brien or McDonald; Smith-Jones is two.
NAME = r"(?<![\p{L}\p{N}])\p{Lu}(?:['’]\p{Lu})?\p{L}+"
#: What follows a title: initials, up to three names and the small words between them.
TITLED = rf"(?<=(?<!\p{{L}})(?:{TITLES})\.? )(?:\p{{Lu}}\.? ?){{0,3}}(?:(?:van|von|de|der|den|del|la|di|da) ){{0,2}}{NAME}(?:[ -](?:\p{{Lu}}\. |(?:van|von|de|der|den|del|la|di|da) ){{0,2}}{NAME}){{0,2}}"
ENTITY = "|".join(f"(?:{p})" for p in KINDS.values())
#: What a text with an entity has at least; most texts are done with this test.
HINT = rf"[\d@_-]|AKIA|(?:{TITLES})\.? \p{{Lu}}"
#: Draws for one entity before the job gives up.
MAX_DRAWS = 40


def valid_card(number: Column) -> Column:
    """Whether 13 to 19 digits end with the check digit of payment cards."""
    digits = F.regexp_replace(number, r"\D", "")
    return F.char_length(digits).between(13, 19) & (_check_sum(digits) % 10 == 0)


def _check_sum(digits: Column) -> Column:
    def value(digit: Column, i: Column) -> Column:
        n = digit.cast("int")
        return F.when(i % 2 == 0, n).otherwise(n * 2 - F.when(n > 4, 9).otherwise(0))

    each = F.transform(F.array_remove(F.split(F.reverse(digits), ""), ""), value)
    return F.aggregate(each, F.lit(0), lambda total, n: total + n)


def _remainder(signs: Column) -> Column:
    """Digits and small letters, where a is 10 and z is 35, read as one long number: its remainder by 97."""
    def add(total: Column, sign: Column) -> Column:
        return F.when(sign.rlike(r"^\d$"), total * 10 + sign.cast("int")).otherwise(total * 100 + F.ascii(sign) - 87) % 97

    return F.aggregate(F.array_remove(F.split(signs, ""), ""), F.lit(0), add)


def valid_account(number: Column) -> Column:
    """Whether an international bank account number has the right check digits after its country."""
    signs = F.lower(F.regexp_replace(number, " ", ""))
    return _remainder(F.concat(F.substring(signs, F.lit(5), F.char_length(signs)), F.substring(signs, F.lit(1), F.lit(4)))) == 1


def kind_of(entity: Column) -> Column:
    """The kind of a matched string, or NULL for a number whose check digits are wrong."""
    kind = F.lit("name")
    for name, pattern in reversed(KINDS.items()):
        kind = F.when(entity.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    wrong = ((kind == "card") & ~valid_card(entity)) | ((kind == "account") & ~valid_account(entity))
    return F.when(~wrong, kind)


def _canonical(kind: Column, entity: Column) -> Column:
    """One spelling for all mentions: digits alone for numbers, lower case for the rest."""
    plain = F.when(kind == "account", F.regexp_replace(entity, " ", "")).otherwise(entity)
    return F.when(kind.isin(*NUMBERS), F.regexp_replace(entity, r"\D", "")).otherwise(F.lower(plain))


def _draw(kind: Column, canonical: Column, attempt: Column, key: str) -> Column:
    """Letters and digits of the surrogate, from a keyed hash of each place."""
    signs = F.array_remove(F.split(F.regexp_replace(canonical, r"[^\p{L}\p{N}]", ""), ""), "")
    # After many clashes a name may grow, since short ones are few.
    longer = F.when(kind == "name", F.array_repeat(F.lit("n"), F.greatest(attempt - 8, F.lit(0)).cast("int"))).otherwise(F.array().cast("array<string>"))
    signs = F.concat(longer, signs)
    tail = F.when(kind == "email", F.char_length(F.regexp_extract(canonical, r"\.([^.]+)$", 1))).when(kind == "name", 1).otherwise(0)

    def pick(letters: str, chance: Column) -> Column:
        return F.substring(F.lit(letters), (F.pmod(chance, F.lit(len(letters))) + 1).cast("int"), F.lit(1))

    def sign(s: Column, i: Column) -> Column:
        chance = F.xxhash64(F.sha2(F.concat_ws("\n", F.lit(key), kind, canonical, attempt.cast("string"), i.cast("string")), 256))
        return (
            F.when(i >= F.size(signs) - tail, s)
            .when((kind.isin(*NUMBERS) & (i == 0)) | ((kind == "account") & (i < 4)), s)
            .when(s.rlike(r"^\p{N}$"), pick("0123456789", chance))
            .when((kind == "secret") & s.rlike("^[a-f]$"), pick("abcdef", chance))
            .when(s.rlike(r"^[aeiou]$"), pick("aeiou", chance))
            .when(s.rlike(r"^\p{IsCyrillic}$"), pick("абвгдежзиклмнопрстуфхцчшэюя", chance))
            .when(s.rlike(r"^\p{IsGreek}$"), pick("αβγδεζηθικλμνξοπρστυφχψω", chance))
            .when(s.rlike(r"^\p{IsHan}$"), pick("王李张刘陈杨黄赵吴周徐孙马朱胡林郭何高罗", chance))
            .otherwise(pick("bcdfghklmnprstvwz", chance))
        )

    drawn = F.array_join(F.transform(signs, sign), "")
    body = F.substring(drawn, F.lit(1), F.char_length(drawn) - 1)
    check = F.pmod(F.lit(10) - _check_sum(F.concat(body, F.lit("0"))) % 10, F.lit(10)).cast("string")

    country, own = F.substring(drawn, F.lit(1), F.lit(2)), F.substring(drawn, F.lit(5), F.char_length(drawn))
    account = F.concat(country, F.lpad((98 - _remainder(F.concat(own, country, F.lit("00")))).cast("string"), 2, "0"), own)

    def octet(s: Column, i: Column) -> Column:
        chance = F.xxhash64(F.sha2(F.concat_ws("\n", F.lit(key), canonical, attempt.cast("string"), i.cast("string")), 256))
        wide = (attempt > 8) | (F.char_length(s) == 3)
        return F.when(wide, 100 + F.pmod(chance, F.lit(156))).when(F.char_length(s) == 2, 10 + F.pmod(chance, F.lit(90))).otherwise(1 + F.pmod(chance, F.lit(9))).cast("string")

    address = F.array_join(F.transform(F.split(canonical, r"\."), octet), ".")
    return F.when(kind == "ip", address).when(kind == "card", F.concat(body, check)).when(kind == "account", account).otherwise(drawn)


def _pour(kind: Column, entity: Column, drawn: Column) -> Column:
    """The surrogate in the form of this mention: its separators, its upper and lower case."""
    extra = F.char_length(drawn) - F.char_length(F.regexp_replace(entity, r"[^\p{L}\p{N}]", ""))

    def place(s: Column, i: Column) -> Column:
        nth = F.char_length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), r"[^\p{L}\p{N}]", ""))
        # Letters that a grown name has more than the entity come with its first letter.
        new = F.when(nth == 1, F.substring(drawn, F.lit(1), extra + 1)).otherwise(F.substring(drawn, nth + extra, F.lit(1)))
        cased = F.when(F.lower(s) != s, F.when(F.upper(entity) == entity, F.upper(new)).otherwise(F.initcap(new))).otherwise(new)
        return F.when(s.rlike(r"^[\p{L}\p{N}]$"), cased).otherwise(s)

    return F.when(kind == "ip", drawn).otherwise(F.array_join(F.transform(F.array_remove(F.split(entity, ""), ""), place), ""))


def surrogate_codes(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for every distinct (kind, canonical): columns kind, canonical and drawn, no two alike in a kind.

    Each round draws for all entities still open. A draw stands if it is no real entity, nobody
    has it yet, and no other open entity that comes before drew it too.
    """
    known = stored(entities.select("kind", "canonical").distinct(), "entities")
    real = known.select("kind", F.when(F.col("kind") == "ip", F.col("canonical")).otherwise(F.regexp_replace("canonical", r"[^\p{L}\p{N}]", "")).alias("drawn"))
    taken, open_, settled = real, known, None
    for attempt in range(MAX_DRAWS):
        drawn = open_.select("kind", "canonical", _draw(F.col("kind"), F.col("canonical"), F.lit(attempt), key).alias("drawn"))
        first = drawn.groupBy("kind", "drawn").agg(F.min("canonical").alias("canonical"))
        new = stored(first.join(taken, ["kind", "drawn"], "left_anti").select("kind", "canonical", "drawn"), "surrogates")
        settled = new if settled is None else settled.unionByName(new)
        open_ = stored(open_.join(new, ["kind", "canonical"], "left_anti"), "open-entities")
        if open_.isEmpty():
            return settled
        taken = taken.unionByName(new.select("kind", "drawn"))
    raise RuntimeError(f"some entities still clash after {MAX_DRAWS} draws")


def replace_entities(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``documents`` with surrogates in ``text``, and ``n_entities``, the number of mentions replaced.

    Each word of a name counts as a mention. A word that is also a name in the same text, such as Will, is
    replaced wherever it has a capital. ``key`` must stay secret: with it, guesses of an entity can be tested. Numbers
    that only look like cards or accounts stay as they are. NULL and empty texts stay, and so do all other columns.
    """
    body, none = documents[text], F.array().cast("array<string>")
    row = F.struct(*[documents[c].alias(c) for c in documents.columns])
    names = F.regexp_extract_all(F.array_join(F.regexp_extract_all(body, F.lit(TITLED), F.lit(0)), " "), F.lit(NAME), F.lit(0))
    named = F.when(body.rlike(HINT), F.transform(F.array_distinct(names), F.lower))
    read = documents.select(row.alias("row"), body.alias("body"), F.coalesce(named, none).alias("names"))

    def with_names(use: Callable[[str], Column]) -> Column:
        # Only texts that name someone are searched for words with a capital.
        return F.when(F.size("names") > 0, use(f"{ENTITY}|{NAME}")).otherwise(use(ENTITY))

    found = F.when(F.col("body").rlike(HINT), with_names(lambda pattern: F.regexp_extract_all("body", F.lit(pattern), F.lit(0))))
    marked = read.withColumn("found", F.coalesce(found, none)).withColumn("page", F.when(F.size("found") > 0, F.md5("body")))
    mentions = marked.where(F.size("found") > 0).select("page", "names", F.explode(F.array_distinct("found")).alias("entity"))
    typed = mentions.withColumn("kind", kind_of(F.col("entity")))
    typed = typed.where((F.col("kind") != "name") | F.array_contains("names", F.lower("entity"))).select("page", "entity", "kind").distinct()
    mentions = stored(typed.withColumn("canonical", _canonical(F.col("kind"), F.col("entity"))), "mentions")
    codes = surrogate_codes(mentions, key)
    poured = mentions.join(codes, ["kind", "canonical"]).withColumn("surrogate", _pour(F.col("kind"), F.col("entity"), F.col("drawn")))
    pages = poured.groupBy("page").agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("new"))
    joined = marked.where(F.col("page").isNotNull()).join(pages, "page", "left")
    new = F.transform("found", lambda e: F.coalesce(F.col("new")[e], e))
    between = with_names(lambda pattern: F.split("body", pattern, -1))
    pieces = F.zip_with(between, new, lambda before, entity: F.concat(before, F.coalesce(entity, F.lit(""))))
    count = F.size(F.filter("found", lambda e: F.col("new")[e].isNotNull()))

    def rows(frame: DataFrame, replaced: Column, n: Column) -> DataFrame:
        done = frame.select("row", replaced.alias("replaced"), n.alias("n"))
        columns = [(done["replaced"] if c == text else done["row"][c]).alias(c) for c in documents.columns if c != "n_entities"]
        return done.select(*columns, done["n"].alias("n_entities"))

    untouched = rows(marked.where(F.col("page").isNull()), F.col("body"), F.lit(0))
    return untouched.unionByName(rows(joined, F.array_join(pieces, ""), F.coalesce(count, F.lit(0))))


def protect_documents(spark: SparkSession, data_dir: str, key: str = "documents") -> DataFrame:
    """All documents with surrogates for the personal data in them. Pass a secret ``key`` for texts that leave the house."""
    return replace_entities(table(spark, data_dir, "documents"), key)
