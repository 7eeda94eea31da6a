"""Personal data replaced by keyed surrogates of the same type, script, case and format."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.tables import saved

# Titles that introduce a name. The title stays, so the surrogate keeps the gender it states.
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora", "Sr", "Sra", "Господин", "Госпожа", "Κύριος", "Κυρία")

# What is found, in order of precedence. Text in look-behinds is context and stays. Patterns are
# tried at every character of every text, so each begins with a test of the next character or its
# neighbour, which fails at most places; only then does it look back for words such as "token".
PATTERNS = {
    "mail address": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "secret": r"(?<=[=:\s\"'])(?=[A-Za-z0-9+/_-]{8})(?<=(?i:token|password|passwd|secret|api_key|apikey)\s{0,3}[=:]\s{0,3}[\"']?)[A-Za-z0-9+/_-]{8,}+",
    "network address": r"(?=\d)(?<![\d.])(?<!(?i:version|release|ver|v)[ .]{0,2})(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "international phone number": r"(?=\+)(?<![\p{L}\p{N}+(])\+\d{1,3}(?:[ ./()-]{0,2}\d){7,12}(?!\d)",
    "phone number": r"(?=[(\d])(?<![\p{L}\p{N}+(.,/-])(?:\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|0\d{2,4}[ /-]\d{5,9}|0\d{2,3} \d{3,4} \d{4}|0[1-9](?:[ .]\d\d){4})(?!\d)",
    "account number": r"(?=[A-Z\d])(?<![\p{L}\p{N}])(?:[A-Z]{2}\d{2} ?)?(?:\d{4}[ -]?){3}\d{1,7}(?![\p{L}\p{N}])",
    "identity number": r"(?=\d)(?<![\p{L}\p{N}])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}])",
    "name": r"(?=\p{Lu})(?<=(?<!\p{L})(?:" + "|".join(TITLES) + r")\.? )\p{Lu}\p{Ll}+(?:[ -]\p{Lu}\p{Ll}+){0,2}",
}
FOUND = "|".join(PATTERNS.values())
# A long number without letters is a card number only if its check digit is right.
LONG_NUMBER = r"^(?:\d{4}[ -]?){3}\d{1,7}$"
# Texts without any of these hold nothing to find. Titles are only tried at their first letters.
SIGNS = "[0-9@:=]"
TITLED = "(?=[" + "".join(sorted({title[0] for title in TITLES})) + "])(?:" + "|".join(TITLES) + ")"

# A character is only ever replaced by one of its own row: vowels by vowels, so names can be
# spoken, and letters by letters of the same script and case.
ALPHABETS = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóú", "àèìòù", "äöü", "âêîôû", "çñßøåžšł", "ÁÉÍÓÚ", "ÄÖÜ", "ÇÑØÅŽŠŁ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
)
ROUNDS = 4


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def permuted(tokens: Column, key: str, moved: Callable[[Column, Column], Column]) -> Column:
    """A keyed permutation of arrays of tokens under which no array stays as it is.

    Tokens at odd and even places take turns: one half is moved by a keyed hash of the other
    half, which ignores case (a Feistel network). Then every token moves one step, and the
    turns are undone. So no two arrays end up the same, and none ends where it began.
    """
    def turned(now: Column, turn: Column, way: int) -> Column:
        other = F.concat_ws(",", F.filter(now, lambda t, i: (i + turn) % 2 == 1))
        digest = F.sha2(F.concat_ws("|", F.lit(key), turn, F.size(now), F.lower(other)), 256)

        def step(token: Column, i: Column, seed: Column) -> Column:
            number = F.conv(F.substring(F.sha2(F.concat_ws("|", seed, i), 256), 1, 12), 16, 10).cast("bigint")
            return F.when((i + turn) % 2 == 0, moved(token, way * number)).otherwise(token)

        return _bound(digest, lambda seed: F.transform(now, lambda token, i: step(token, i, seed)))

    there = F.reduce(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), tokens, lambda now, turn: turned(now, turn, 1))
    aside = F.transform(there, lambda token: moved(token, F.lit(1)))
    return F.reduce(F.sequence(F.lit(ROUNDS - 1), F.lit(0)), aside, lambda now, turn: turned(now, turn, -1))


def _spelt(value: Column, key: str, alphabets: tuple[str, ...] = ALPHABETS) -> Column:
    """Permute all values that are written alike; signs and rare letters stay."""
    def moved(char: Column, number: Column) -> Column:
        row = F.coalesce(F.get(F.filter(F.array(*map(F.lit, alphabets)), lambda a: F.contains(a, char)), F.lit(0)), F.lit(""))
        return _bound(row, lambda a: F.when(a == "", char).otherwise(F.substring(a, F.pmod(F.position(char, a) - 1 + number, F.length(a)).cast("int") + 1, F.lit(1))))

    return F.concat_ws("", permuted(F.split(value, ""), key, moved))


def _octet(octet: Column, number: Column) -> Column:
    """Move a part of a network address; 01 and 1 are written differently, so a leading zero stays."""
    padded = F.concat(F.lit("0"), F.pmod(F.substring(octet, 2, 1).cast("bigint") + number, F.lit(10)).cast("string"))
    return F.when(octet.rlike("^0[0-9]$"), padded).otherwise(F.pmod(octet.cast("bigint") + number, F.lit(256)).cast("string"))


def _check_sum(number: Column) -> Column:
    """The Luhn sum of a number's digits; a multiple of ten if the last digit is right."""
    def counted(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(i % 2 == 0, digit.cast("int")).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    digits = F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), "")
    return F.aggregate(F.transform(digits, counted), F.lit(0), lambda total, digit: total + digit)


def is_personal(value: Column) -> Column:
    """Whether a found value is personal data; long numbers with a wrong check digit are not."""
    return ~(value.rlike(LONG_NUMBER) & (_check_sum(value) % 10 != 0))


def _card(value: Column, key: str) -> Column:
    """Another card number: all digits but the last are permuted, and the last one is made right."""
    checked = lambda start: F.concat(start, F.pmod(-_check_sum(F.concat(start, F.lit("0"))), F.lit(10)).cast("string"))
    return _bound(_spelt(F.substring(value, F.lit(1), F.length(value) - 1), key), checked)


def surrogate(value: Column, key: str) -> Column:
    """The surrogate of a found value: equal values share it, different ones never do.

    Each word of a name has its own, so a surname keeps its surrogate where it stands alone,
    and in words of four letters or more the last letter, which often marks gender, stays.
    A mail address keeps its top-level domain, a phone number its country, a network address
    remains valid, a card number keeps a right check digit, and hexadecimal secrets remain
    hexadecimal. No value is its own surrogate.
    """
    def word(w: Column) -> Column:
        ending = F.when(F.length(w) > 3, F.right(w, F.lit(1))).otherwise("")
        return F.concat(_spelt(F.substring(w, F.lit(1), F.length(w) - F.length(ending)), key), ending)

    mail = F.concat(_spelt(F.substring_index(value, "@", 1), key), F.lit("@"), _spelt(F.regexp_extract(value, r"@(.*)\.", 1), key), F.lit("."), F.substring_index(value, ".", -1))
    country = F.regexp_extract(value, r"^\+\d{1,3}(?!\d)", 0)
    octets = F.concat_ws(".", permuted(F.split(value, r"\."), key, _octet))
    return (
        F.when(F.contains(value, F.lit("@")), mail)
        .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), octets)
        .when(value.rlike(LONG_NUMBER), _card(value, key))
        .when(value.rlike(r"^\p{Lu}\p{Ll}+([ -]\p{Lu}\p{Ll}+)*$"), F.concat_ws(" ", F.transform(F.split(value, " "), word)))
        .when(value.rlike(r"^(?=.*[a-f])[0-9a-f]{16,}$"), _spelt(value, key, ("0123456789abcdef",)))
        .when(value.rlike(r"^(?=.*[A-F])[0-9A-F]{16,}$"), _spelt(value, key, ("0123456789ABCDEF",)))
        .otherwise(F.concat(country, _spelt(F.substring(value, F.length(country) + 1, F.length(value)), key)))
    )


def patterns_of(text: Column) -> Column:
    """What to look for in a text: the patterns above, and the words of its titled names wherever they stand."""
    names = F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0)), lambda name: F.split(name, " "))))
    anywhere = F.concat(F.lit(FOUND + r"|(?<![\p{L}\p{N}])(?:"), F.concat_ws("|", names), F.lit(r")(?![\p{L}\p{N}])"))
    return F.when(text.rlike(PATTERNS["name"]), anywhere).otherwise(F.lit(FOUND))


def found_values(text: Column) -> Column:
    """All that looks like personal data in a text, in order; see :func:`is_personal`."""
    return F.when(text.rlike(SIGNS) | text.rlike(TITLED), F.regexp_extract_all(text, patterns_of(text), F.lit(0))).otherwise(F.array().cast("array<string>"))


def colliding(values: DataFrame, key: str) -> DataFrame:
    """Surrogates that several different values (column ``value``) would share."""
    pairs = values.select(surrogate(F.col("value"), key).alias("surrogate"))
    return pairs.groupBy("surrogate").count().where("count > 1")


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in every document: (doc_id, text, replaced).

    ``replaced`` counts the replacements; a text without any comes back unchanged, null as null.
    The same value gets the same surrogate in all documents, and a name that follows a title is
    replaced wherever the document repeats one of its words. Before any text is changed, the
    corpus's different values are checked for surrogates that two of them would share, and
    if there are any the key is varied until there are none. Rows that repeat an id are
    treated alike, other columns are not read, and an empty table gives an empty result.
    """
    values = docs.select(F.explode(found_values(F.col("text"))).alias("value")).where(is_personal(F.col("value")))
    values = saved(values.distinct(), "personal_values")
    used, attempt = key, 0
    while not colliding(values, used).isEmpty():
        attempt += 1
        used = f"{key}#{attempt}"
    found = docs.select("doc_id", "text", found_values(F.col("text")).alias("found"))
    between = F.split("text", patterns_of(F.col("text")), -1)
    replaced = lambda value: F.when(value.isNull(), "").when(is_personal(value), surrogate(value, used)).otherwise(value)
    rebuilt = F.concat_ws("", F.zip_with(between, F.col("found"), lambda gap, value: F.concat(gap, replaced(value))))
    size = F.coalesce(F.size(F.filter("found", is_personal)), F.lit(0))
    return found.select("doc_id", F.when(size > 0, rebuilt).otherwise(F.col("text")).alias("text"), size.alias("replaced"))
