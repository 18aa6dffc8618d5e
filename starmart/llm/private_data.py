"""Replace personal data and secrets in texts by made-up values, with DataFrame functions only.

Each distinct value gets one surrogate wherever it occurs, so texts still refer to
the same person or account. Surrogates follow from a secret key and keep the
value's form: letters stay letters of the same script and case, digits stay
digits, card numbers keep a valid check digit, and first names follow the gender
that the title before them tells. A title shows that a name is one; each word of it
is then replaced in the whole text, also without the title, and has a surrogate of
its own, so "Mr John Smith", "John Smith" and "Mr Smith" still share their surname. Where two values would get the same surrogate, or a
surrogate is somebody's real value, the value is drawn anew until all differ;
later draws are longer, so that a free one always exists.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.config import checkpoint_root

MALE = r"(?:Mr|Herr|Monsieur|Señor|Sr|Signor|Господин)"
FEMALE = r"(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|Госпожа)"
NAME = r"\p{Lu}\p{L}+(?:[ -]\p{Lu}\p{L}+(?![\p{L}\p{N}])){0,2}"
#: Java expressions by kind of data, the first that fits a place wins.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"AKIA[0-9A-Z]{16}|(?<=[=:]\s{0,3}[\"']?)(?<![A-Za-z0-9_+/-])(?<=(?i:password|passwd|pwd|secret|token|api_key|apikey)[\"']?\s{0,3}[=:]\s{0,3}[\"']?)[A-Za-z0-9_+/-]{8,}",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "card": r"(?<![\p{L}\p{N}])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\p{L}\p{N}])|(?<![\p{L}\p{N}])3[47]\d{2}[ -]?\d{6}[ -]?\d{5}(?![\p{L}\p{N}])",
    "ip": r"(?<![\p{L}\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?![\p{L}\p{N}])",
    "phone": r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?)?\(\d{2,5}\)[ .-]?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)|(?<![\p{L}\p{N}-])\d{3}[-.]\d{3}[-.]\d{4}(?![\p{N}-])",
    "id": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{N}-])",
}
MAN = rf"(?=\p{{Lu}})(?<=\s)(?<=\b{MALE}\.? ){NAME}"
WOMAN = rf"(?=\p{{Lu}})(?<=\s)(?<=\b{FEMALE}\.? ){NAME}"
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values()).replace(r"([ -]?)\d{4}\1\d{4}\1\d{4}", r"[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}")
TITLES = [t for pattern in (MALE, FEMALE) for t in pattern[3:-1].split("|")]

MEN = ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Karl", "Leon", "Marco", "Noah", "Oscar", "Paul", "Simon"]
WOMEN = ["Alice", "Bella", "Clara", "Diana", "Emma", "Flora", "Greta", "Helen", "Irene", "Julia", "Karin", "Laura", "Maria", "Nora", "Paula", "Sonia"]
MEN_CYRILLIC = ["Адам", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Захар", "Иван", "Кирилл", "Лев", "Максим", "Никита", "Олег", "Павел", "Роман", "Степан"]
WOMEN_CYRILLIC = ["Алина", "Белла", "Вера", "Галина", "Дарья", "Елена", "Зоя", "Ирина", "Клара", "Лидия", "Мария", "Нина", "Ольга", "Полина", "Раиса", "Софья"]


#: Kinds of words in names: surnames, and first names by gender.
NAMES = ("family", "man", "woman")
#: Draws after which surrogates other than names get one more character.
DRAWS_BY_LENGTH = 4


def _stream(key: str, salt: Column) -> Column:
    """512 keyed hex digits for a value."""
    parts = [F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(i)), F.col("kind"), F.col("value"), salt.cast("string")), 512) for i in range(4)]
    return F.concat(*parts)


def _number(at: Column) -> Column:
    """0 to 255 from two digits of the stream."""
    return F.conv(F.substr("stream", 1 + (at * 2) % 512, F.lit(2)), 16, 10).cast("int")


def _letter(at: Column, letters: str) -> Column:
    return F.substr(F.lit(letters), 1 + _number(at) % len(letters), F.lit(1))


def _longer() -> Column:
    """How many characters the present draw adds to a value's length."""
    return F.floor(F.col("draw") / DRAWS_BY_LENGTH).cast("int")


def _same_form() -> Column:
    """Each character replaced by another of its kind; what ends a mail address or marks a key stays."""
    form = F.when(F.col("kind") == "email", F.concat(F.repeat(F.lit("a"), _longer()), "value")).otherwise(F.concat("value", F.repeat(F.lit("0"), _longer())))
    kept = F.when(F.col("kind") == "email", F.length(form) - F.length(F.substring_index("value", ".", -1)) - 1)
    head = F.when(F.col("value").startswith("AKIA"), 4).when(F.col("kind") == "iban", 2).otherwise(0)
    hexadecimal = F.col("value").rlike("^[0-9a-f]+$")

    def swap(c: Column, i: Column) -> Column:
        return (F.when((i < head) | (i >= F.coalesce(kept, F.length(form))), c)
                .when(hexadecimal & c.rlike("[a-f]"), _letter(i, "abcdef"))
                .when(c.rlike("[0-9]"), (_number(i) % 10).cast("string"))
                .when(c.rlike(r"\p{IsCyrillic}"), F.when(c.rlike(r"\p{Lu}"), _letter(i, "АБВГДЕЖЗИКЛМНОПРСТУФ")).otherwise(_letter(i, "абвгдежзиклмнопрстуф")))
                .when(c.rlike(r"\p{Lu}"), _letter(i, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).when(c.rlike(r"\p{L}"), _letter(i, "abcdefghijklmnopqrstuvwxyz")).otherwise(c))

    return F.array_join(F.transform(F.split(form, ""), swap), "")


def _checked(number: Column) -> Column:
    """A card number with its last digit set so that the usual checksum holds."""
    digits = F.reverse(F.split(F.regexp_replace(number, "[^0-9]", ""), ""))
    values = F.transform(digits, lambda d, i: F.when(i == 0, 0).when(i % 2 == 1, (d.cast("int") * 2) % 10 + F.floor(d.cast("int") * 2 / 10)).otherwise(d.cast("int")).cast("int"))
    total = F.aggregate(values, F.lit(0), lambda a, b: a + b)
    return F.concat(F.substr(number, F.lit(1), F.length(number) - 1), ((10 - total % 10) % 10).cast("string"))


def _name() -> Column:
    """A first name or surname; a Cyrillic surname keeps its own ending's gender."""
    cyrillic = F.col("value").rlike(r"\p{IsCyrillic}")
    pick = lambda names: F.get(F.array(*map(F.lit, names)), _number(F.lit(0)) % len(names))
    first = (F.when(cyrillic & (F.col("kind") == "man"), pick(MEN_CYRILLIC)).when(cyrillic, pick(WOMEN_CYRILLIC))
             .when(F.col("kind") == "man", pick(MEN)).otherwise(pick(WOMEN)))
    syllable = lambda at: F.when(cyrillic, F.concat(_letter(at, "бвгдклмнпрст"), _letter(at + 1, "аеиоу"))).otherwise(F.concat(_letter(at, "bdfgklmnprst"), _letter(at + 1, "aeiou")))
    syllables = lambda count: F.array_join(F.transform(F.sequence(F.lit(1), count), lambda i: syllable(2 * i - 1)), "")
    family = F.concat(F.initcap(syllables(F.col("draw") + 3)), F.when(cyrillic, F.when(F.col("value").rlike("[ая]$"), "ева").otherwise("ев")).otherwise("n"))
    return F.when(F.col("kind") == "family", family).when(F.col("draw") == 0, first).otherwise(F.concat(first, syllables(F.greatest(F.col("draw"), F.lit(1)))))


def _surrogates(values: DataFrame, key: str) -> DataFrame:
    """kind, value and surrogate, all surrogates distinct from each other and from all values."""
    drawn = values.withColumn("draw", F.lit(0))
    settled = None
    while True:
        octets = F.array_join(F.transform(F.sequence(F.lit(0), 3 + _longer()), lambda i: (1 + _number(i) % 254).cast("string")), ".")
        made = (drawn.withColumn("stream", _stream(key, F.col("draw")))
                .select("kind", "value", "draw", F.when(F.col("kind") == "ip", octets).when(F.col("kind") == "card", _checked(_same_form()))
                        .when(F.col("kind").isin(*NAMES), _name()).otherwise(_same_form()).alias("surrogate")))
        taken = values.select(F.col("value").alias("surrogate"))
        if settled is not None:
            taken = taken.union(settled.select("surrogate"))
        firsts = made.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("owner"))
        made = (made.join(firsts, "surrogate").join(taken.distinct().withColumn("taken", F.lit(True)), "surrogate", "left")
                .withColumn("good", F.col("taken").isNull() & (F.col("owner") == F.struct("kind", "value"))).checkpoint())
        good = made.where("good").select("kind", "value", "surrogate")
        settled = good if settled is None else settled.union(good)
        drawn = made.where("not good").select("kind", "value", (F.col("draw") + 1).alias("draw"))
        if drawn.isEmpty():
            return settled


def _name_words() -> Column:
    """The words of all names that stand after a title in a text, by kind."""
    titled = lambda titles, pattern: F.when(reduce(Column.__or__, [F.col("text").contains(t) for t in titles]), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
    men, women = titled(TITLES, MAN), titled(TITLES, WOMAN)
    surname = lambda name: F.substring_index(name, " ", -1)
    family = F.flatten(F.transform(F.concat(men, women), lambda n: F.split(surname(n), "-")))
    first = lambda names: F.filter(F.flatten(F.transform(names, lambda n: F.split(F.left(n, F.length(n) - F.length(surname(n))), "[ -]"))), lambda w: w != "")
    return F.struct(family.alias("family"), first(men).alias("man"), first(women).alias("woman"))


def _kind(value: Column) -> Column:
    kind = reduce(lambda found, name: found.when(F.array_contains(f"names.{name}", value), name), NAMES, F.when(F.lit(False), ""))
    for name in ("email", "ip", "id", "iban", "card", "phone"):
        kind = kind.when(value.rlike(f"^(?:{PATTERNS[name]})$"), name)
    return kind.otherwise("secret")


def replace_private_data(documents: DataFrame, key: str, keep: bool = False) -> DataFrame:
    """Each text with its personal data and secrets replaced: doc_id, text and n_replaced.

    key: the secret that surrogates follow from; the same key and values give the same ones.
    keep: return all columns of the documents, with the new text, in place of these three.
    Reads doc_id and text; other columns are ignored and each row stands for itself, a null
    doc_id included. A null text stays null; a text without such data stays as it is.
    Words of one name that follow each other count as one replacement.
    """
    checkpoint_root(documents.sparkSession)
    rest = F.struct(*[F.col(c) for c in documents.columns if keep and c != "text"] or [F.lit(0)])
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), rest.alias("rest"))
    # Cheap tests first: most texts hold nothing that the search could find.
    hint = reduce(Column.__or__, [F.col("text").contains(t) for t in TITLES], F.col("text").rlike("[0-9@=:]"))
    held = F.coalesce(hint & F.col("text").rlike(f"{ANY}|{MAN}|{WOMAN}"), F.lit(False))
    named = texts.where(held).withColumn("names", _name_words())
    words = F.array_join(F.array_distinct(F.concat(*[f"names.{n}" for n in NAMES])), "|")
    pattern = F.when(words == "", ANY).otherwise(F.concat(F.lit(rf"{ANY}|(?<!\p{{L}})(?:"), words, F.lit(r")(?!\p{L})")))
    gaps = named.withColumn("pattern", pattern).select("doc_id", "rest", "names", F.uuid().alias("row"), F.regexp_extract_all("text", F.col("pattern"), F.lit(0)).alias("values"), F.split("text", F.col("pattern"), -1).alias("gaps"))
    pieces = gaps.select("doc_id", "rest", "row", "gaps", F.transform("values", lambda v: F.struct(_kind(v).alias("kind"), v.alias("value"))).alias("values")).checkpoint()
    single = pieces.select("row", F.posexplode("values").alias("at", "v")).select("row", "at", "v.*")
    surrogates = _surrogates(single.select("kind", "value").distinct().checkpoint(), key)
    filled = single.join(surrogates, ["kind", "value"]).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("at", "surrogate"))).alias("filled"))
    joined = F.zip_with("gaps", "filled.surrogate", lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    is_name = lambda i: F.get("values", i)["kind"].isin(*NAMES)
    begins = F.filter(F.sequence(F.lit(0), F.size("values") - 1), lambda i: (i == 0) | ~(is_name(i) & is_name(F.greatest(i - 1, F.lit(0))) & F.get("gaps", i).isin(" ", "-")))
    replaced = pieces.join(filled, "row").select("doc_id", "rest", F.array_join(joined, "").alias("text"), F.size(begins).cast("bigint").alias("n_replaced"))
    done = texts.where(~held).select("doc_id", "rest", "text", F.lit(0).cast("bigint").alias("n_replaced")).union(replaced)
    return done.select("rest.*", "text") if keep else done.drop("rest")
