"""Replace personal data in texts by keyed pseudonyms of the same format.

Numbers, dates and addresses are found by pattern and validated (check digits,
octets, calendar). Each is permuted within its own format by a Feistel network
whose round function is a SHA-256 of the secret key: a card number becomes
another valid card number, a date another date. The same value gives the same
pseudonym in every document, so records stay linked, and different values of a
format never collide. Without the key the original can't be told.

- card numbers (13 to 19 digits with a valid check digit): all digits, with a new check digit
- phone numbers and national numbers like 123-45-6789: all digits after a country code
- e-mail addresses: letters and digits of the part before the @
- IPv4 addresses: as a 32-bit number
- dates from 1900 to 2099: as a day number
- hexadecimal secrets of 32 to 128 characters: all digits and letters

Everything runs on DataFrame functions inside the JVM.

Odd input: a NULL text stays NULL and an empty one empty, both with no
replacements. What fails validation stays as it is. Other columns and repeated
rows pass through; a column named like the count is replaced. An empty table
gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,}"
IP_ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\d(])\(?\d{3}(?:\) ?|[ .-])\d{3}[ .-]\d{4}(?!\d)"
NATIONAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
DATE = r"(?<![\d-])(?:19|20)\d\d-\d\d-\d\d(?![\d-])|(?<![\d./])\d\d(?<sep>[./])\d\d\k<sep>(?:19|20)\d\d(?!\d)"
# Card numbers in the usual groups: unbroken, 4-6-5 or by fours. A number beside an unbroken one is not part of it.
# Groups of four can have others beside them, such as an expiry date or a security code; check digits tell them apart.
USUAL_CARD = (r"(?<!\d)(?<!\D-)(?:\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}"
              r"|\d{4}(?:[ -]\d{4}){3,}(?:[ -]\d{3}(?![\d-]|[ .]\d{3}[ .-]\d{4}(?!\d)))?)(?!\d|-\D|-\d\d-\d\d(?!\d))")
# In any other groups, unless a usual card number begins among them.
CARD = rf"{USUAL_CARD}|(?<![\d-])(?!\d(?:[ -]?\d){{0,11}}[ -]{USUAL_CARD})\d(?:[ -]?\d){{12,18}}(?![\d-])"
SECRET = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])"
# Every number begins with a digit, + or (. Asked first, this spares all other characters the five patterns for numbers.
PERSONAL = rf"{EMAIL}|{SECRET}|(?=[\d+(])(?:{IP_ADDRESS}|{DATE}|{NATIONAL}|{PHONE}|{CARD})"

ROUNDS = 8
FIRST_DAY = "1900-01-01"
DAY_FACTORS = (150, 487)  # Their product is the number of days up to 2100-01-01.


def _round_hash(key: str, kind: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), turn, half).cast("binary"), 256)


def permuted_number(value: Column, factors: tuple[int, int], key: str, kind: str) -> Column:
    """A keyed permutation of the whole numbers from 0 up to the product of ``factors``."""
    left, right = factors

    def turn(state: Column, place: Column) -> Column:
        def moved(half: Column, other: Column, size: int, side: str) -> Column:
            shift = F.conv(F.substring(_round_hash(key, kind + side, place, other), 1, 12), 16, 10).cast("long")
            return F.pmod(half + shift, F.lit(size).cast("long"))
        a = moved(state["a"], state["b"], left, "a")
        return F.struct(a.alias("a"), moved(state["b"], a, right, "b").alias("b"))

    start = F.struct(F.floor(value / right).cast("long").alias("a"), F.pmod(value, F.lit(right)).cast("long").alias("b"))
    turns = F.array(*[F.lit(i) for i in range(ROUNDS // 2)])
    return F.aggregate(turns, start, turn, lambda s: s["a"] * right + s["b"])


def permuted_text(value: Column, key: str, kind: str, letters: int = 26) -> Column:
    """A keyed permutation of texts of one format: digits stay digits, letters keep their case, the rest stays.

    ``letters`` is the size of the alphabet, 6 for hexadecimal digits.
    """
    def shifted(half: Column, stream: Column) -> Column:
        def one(char: Column, place: Column) -> Column:
            step = F.conv(F.substr(stream, F.pmod(place * 2, F.lit(62)) + 1, F.lit(2)), 16, 10).cast("int")

            def within(first: str, size: int) -> Column:
                return F.char(F.pmod(F.ascii(char) - ord(first) + step, F.lit(size)) + ord(first))
            return (F.when(char.between("0", "9"), within("0", 10))
                    .when(char.between("a", "z"), within("a", letters))
                    .when(char.between("A", "Z"), within("A", letters)).otherwise(char))
        return F.array_join(F.transform(F.split(half, ""), one), "")

    def turn(state: Column, place: Column) -> Column:
        return F.struct(state["b"].alias("a"), shifted(state["a"], _round_hash(key, kind, place, state["b"])).alias("b"))

    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), middle).alias("a"), F.substr(value, middle + 1).alias("b"))
    turns = F.array(*[F.lit(i) for i in range(ROUNDS)])
    return F.aggregate(turns, start, turn, lambda s: F.concat(s["a"], s["b"]))


def check_digit(payload: Column) -> Column:
    """The Luhn check digit that belongs behind a number; separators are ignored."""
    digits = F.reverse(F.regexp_extract_all(payload, F.lit(r"\d"), F.lit(0)))

    def value(digit: Column, place: Column) -> Column:
        number = digit.cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return F.when(number > 9, number - 9).otherwise(number)
    total = F.aggregate(F.transform(digits, value), F.lit(0), lambda a, b: a + b)
    return F.pmod(-total, F.lit(10)).cast("string")


def respelled(shape: Column, digits: Column) -> Column:
    """``digits`` in place of those in ``shape``, between its separators."""
    def one(char: Column, place: Column) -> Column:
        number = F.length(F.regexp_replace(F.substr(shape, F.lit(1), place + 1), r"\D", ""))
        return F.when(char.between("0", "9"), F.substr(digits, number, F.lit(1))).otherwise(char)
    return F.array_join(F.transform(F.split(shape, ""), one), "")


def _bare(number: Column) -> Column:
    return F.regexp_replace(number, r"\D", "")


def _is_card(number: Column) -> Column:
    return check_digit(F.substr(number, F.lit(1), F.length(number) - 1)) == F.right(number, F.lit(1))


def _card(found: Column, key: str) -> Column:
    """``found`` with a new card number, or with one for each that its groups of four digits contain."""
    def changed(number: Column) -> Column:
        # The digits alone are permuted, so a number has one pseudonym in every spelling.
        payload = permuted_text(F.substr(_bare(number), F.lit(1), F.length(_bare(number)) - 1), key, "card")
        return F.element_at(F.transform(F.array(payload), lambda p: respelled(number, F.concat(p, check_digit(p)))), 1)

    def turn(state: Column, _: Column) -> Column:
        """Moves a card number, or else a single group or separator, from the rest to what is done."""
        fours = r"^\d{4}(?:[ -]\d{4}){3}"
        numbers = F.array(*[F.regexp_extract(state["rest"], pattern, 0) for pattern in (fours + r"[ -]\d{3}$", fours)])
        card = F.get(F.filter(numbers, _is_card), F.lit(0))
        taken = F.coalesce(card, F.regexp_extract(state["rest"], r"^(?:\d+|[ -])", 0))
        return F.struct(F.concat(state["done"], F.coalesce(changed(card), taken)).alias("done"),
                        F.substr(state["rest"], F.length(taken) + 1).alias("rest"))

    groups = F.regexp_extract_all(found, F.lit(r"\d+|[ -]"), F.lit(0))
    start = F.struct(F.lit("").alias("done"), found.alias("rest"))
    return (F.when((F.length(F.regexp_replace(found, r"\D", "")) <= 19) & _is_card(found), changed(found))
            .when(found.rlike(r"^\d{4}(?:[ -]\d{4}){3,}"), F.aggregate(groups, start, turn, lambda s: s["done"]))
            .otherwise(found))


def _address(found: Column, key: str) -> Column:
    octets = F.transform(F.split(found, r"\."), lambda o: o.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda a, o: a * 256 + o)
    changed = permuted_number(number, (1 << 16, 1 << 16), key, "ip")
    parts = [F.pmod(F.shiftright(changed, shift), F.lit(256)).cast("string") for shift in (24, 16, 8, 0)]
    return F.when(F.forall(octets, lambda o: o < 256), F.concat_ws(".", *parts)).otherwise(found)


def _date(found: Column, key: str) -> Column:
    result = found
    for separator, layout in ((r"-", "yyyy-MM-dd"), (r"\.", "dd.MM.yyyy"), (r"/", "dd/MM/yyyy")):
        day = F.datediff(F.try_to_timestamp(found, F.lit(layout)), F.lit(FIRST_DAY).cast("date"))
        changed = F.date_add(F.lit(FIRST_DAY).cast("date"), permuted_number(day, DAY_FACTORS, key, "date").cast("int"))
        result = F.when(found.rlike(separator) & day.isNotNull(), F.date_format(changed, layout)).otherwise(result)
    return result


def _phone(found: Column, key: str) -> Column:
    country = F.regexp_extract(found, r"^\+\d{1,3}(?=\D)", 0)
    number = F.substr(found, F.length(country) + 1)
    changed = F.transform(F.array(permuted_text(_bare(number), key, "phone")), lambda digits: respelled(number, digits))
    return F.concat(country, F.element_at(changed, 1))


def _email(found: Column, key: str) -> Column:
    name, domain = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    return F.concat(permuted_text(name, key, "email"), F.lit("@"), domain)


def pseudonymised(found: Column, key: str) -> Column:
    """The pseudonym of one matched value."""
    def whole(pattern: str) -> Column:
        return found.rlike(f"^(?:{pattern})$")
    return (F.when(found.contains("@"), _email(found, key))
            .when(whole(SECRET) & found.rlike("[A-Fa-f]"), permuted_text(found, key, "secret", letters=6))
            .when(whole(IP_ADDRESS), _address(found, key))
            .when(whole(DATE), _date(found, key))
            .when(whole(NATIONAL), permuted_text(found, key, "national"))
            .when(whole(PHONE), _phone(found, key))
            .otherwise(_card(found, key)))


def pseudonymise(documents: DataFrame, key: str, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """``documents`` with personal data in ``text_col`` replaced, and the number of replacements."""
    kept = [c for c in documents.columns if c != count_col]
    found = documents.select(*kept, F.regexp_extract_all(text_col, F.lit(PERSONAL), F.lit(0)).alias("__found"))
    # A column of its own, so that a text is split once, and only if something was found in it.
    changed = found.withColumns({"__changed": F.transform("__found", lambda value: pseudonymised(value, key)),
                                 "__between": F.when(F.size("__found") > 0, F.split(F.col(text_col), PERSONAL, -1))})
    between = F.col("__between")
    rest = F.slice(between, F.lit(2), F.greatest(F.size(between) - 1, F.lit(0)))
    joined = F.concat(F.element_at(between, 1), F.array_join(F.zip_with("__changed", rest, lambda new, text: F.concat(new, text)), ""))
    text = F.when(F.size("__found") > 0, joined).otherwise(F.col(text_col))
    replaced = F.size(F.filter(F.arrays_zip("__found", "__changed"), lambda p: p["__found"] != p["__changed"]))
    return changed.select(*[text.alias(c) if c == text_col else F.col(c) for c in kept],
                          F.greatest(replaced, F.lit(0)).alias(count_col))


def document_pseudonyms(spark: SparkSession, tables_dir: str, key: str = "replace-this-key") -> DataFrame:
    """``doc_id, text, n_replaced`` of every document; a real run passes its own secret ``key``."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymise(documents, key)
