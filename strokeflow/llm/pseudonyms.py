"""Format-preserving pseudonyms for personal data in texts.

Card and account numbers, phone numbers, social security numbers, IPv4
addresses and dates are permuted within their own format by a keyed Feistel
network: the result is again a number, address or date of the same shape, equal
values stay equal in every document, and the key turns them back. A card number
that passes the Luhn check still passes it. Mail addresses and hexadecimal
secrets get a keyed hash of the same shape, which cannot be turned back.

Everything is a column expression over one text: no shuffle, no state, nothing
to collect. A null text stays null, an empty one empty; a text without personal
data is returned unchanged. Look-behinds let a match start only where a token
starts, so a very long text is scanned in linear time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strokeflow.llm.columns import let

ROUNDS = 10
KEY_SETTING = "strokeflow.pseudonyms.key"

DATE = r"(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
SECRET = r"(?<![0-9A-Za-z])(?=[0-9]*+[A-Fa-f])(?=[A-Fa-f]*+[0-9])[0-9A-Fa-f]{32,}+(?![0-9A-Za-z])"
NUMBER = (
    rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\d|\.\d)"
    rf"|(?<![\d-]){DATE}(?![\d-])"
    r"|(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
    r"|(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
    r"|(?<![\d+])\+\d{8,15}(?!\d)"
    r"|(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
)
PERSONAL = f"{EMAIL}|{SECRET}|{NUMBER}"


def _feistel(key: Column, tweak: Column, x: Column, y: Column, a: Column, b: Column, back: bool) -> Column:
    """The pair (x, y) of ``Z_a`` and ``Z_b`` permuted; ``back`` undoes it."""

    def mixed(i: Column, v: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", key, tweak, i.cast("string"), v.cast("string")).cast("binary"), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def forth(p: Column, i: Column) -> Column:
        first = (p["x"] + mixed(i, p["y"])) % a
        return let(first, lambda x: F.struct(x.alias("x"), ((p["y"] + mixed(-i, x)) % b).alias("y")))

    def undo(p: Column, i: Column) -> Column:
        second = F.pmod(p["y"] - mixed(-i, p["x"]), b)
        return let(second, lambda y: F.struct(F.pmod(p["x"] - mixed(i, y), a).alias("x"), y.alias("y")))

    order = F.sequence(F.lit(ROUNDS), F.lit(1)) if back else F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(order, F.struct(x.cast("long").alias("x"), y.cast("long").alias("y")), undo if back else forth)


def _power(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def _digits(key: Column, tweak: str, digits: Column, back: bool) -> Column:
    """A string of digits as another string of as many digits."""
    n = F.length(digits)
    left = F.floor(n / 2).cast("int")
    pair = _feistel(
        key, F.concat(F.lit(tweak), n.cast("string")),
        digits.substr(F.lit(1), left), digits.substr(left + 1, n), _power(left), _power(n - left), back,
    )
    return let(pair, lambda p: F.concat(F.lpad(p["x"].cast("string"), left, "0"), F.lpad(p["y"].cast("string"), n - left, "0")))


def _luhn(payload: Column) -> Column:
    """The check digit of a string of digits."""
    n = F.length(payload)

    def add(total: Column, i: Column) -> Column:
        d = payload.substr(n - i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return (F.lit(10) - F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10) % 10


def _account(key: Column, digits: Column, back: bool) -> Column:
    """All but the last digit are permuted; the last keeps its distance from the right check digit."""
    n = F.length(digits)
    old = digits.substr(F.lit(1), n - 1)
    off = digits.substr(n, F.lit(1)).cast("int") - _luhn(old)
    return let(_digits(key, "account", old, back), lambda new: F.concat(new, F.pmod(_luhn(new) + off, F.lit(10)).cast("string")))


def _phone(key: Column, digits: Column, back: bool) -> Column:
    """The last ten digits are permuted, so a country code stays."""
    kept = F.greatest(F.length(digits) - 10, F.lit(0))
    return F.concat(digits.substr(F.lit(1), kept), _digits(key, "phone", digits.substr(kept + 1, F.lit(10)), back))


def _in_shape(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced, one by one, by ``digits``."""

    def put(a: Column, i: Column) -> Column:
        c = found.substr(i, F.lit(1))
        digit = c.between("0", "9")
        return F.struct(
            F.concat(a["out"], F.when(digit, digits.substr(a["k"], F.lit(1))).otherwise(c)).alias("out"),
            (a["k"] + digit.cast("int")).alias("k"),
        )

    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("k"))
    return F.aggregate(F.sequence(F.lit(1), F.length(found)), start, put, lambda a: a["out"])


def _ipv4(key: Column, found: Column, back: bool) -> Column:
    part = lambda i: F.split(found, r"\.")[i].cast("long")
    two = F.lit(65536).cast("long")
    pair = _feistel(key, F.lit("ipv4"), part(0) * 256 + part(1), part(2) * 256 + part(3), two, two, back)
    octets = lambda v: [F.floor(v / 256).cast("string"), (v % 256).cast("string")]
    return let(pair, lambda p: F.concat_ws(".", *octets(p["x"]), *octets(p["y"])))


def _date(key: Column, found: Column, back: bool) -> Column:
    """The 73,049 = 17 x 4,297 days of 1900 to 2099 are permuted among themselves."""
    day = F.datediff(F.try_to_timestamp(found, F.lit("yyyy-MM-dd")).cast("date"), F.lit("1900-01-01").cast("date"))
    rows, days = F.lit(17).cast("long"), F.lit(4297).cast("long")
    pair = _feistel(key, F.lit("date"), F.floor(day / 4297), day % 4297, rows, days, back)
    new = let(pair, lambda p: F.date_add(F.lit("1900-01-01").cast("date"), (p["x"] * 4297 + p["y"]).cast("int")).cast("string"))
    return F.when(day.isNull(), found).otherwise(new)


def _hashed(key: Column, found: Column) -> Column:
    """Hexadecimal digits in the length and case of ``found``."""
    digest = F.sha2(F.concat_ws(":", key, F.lit("secret"), found).cast("binary"), 256)
    own = F.rpad(digest, F.length(found), digest)
    return F.when(found.rlike("[A-F]"), F.upper(own)).otherwise(own)


def pseudonym(found: Column, key: Column, back: bool = False) -> Column:
    """The pseudonym of one match of ``PERSONAL``; ``back`` gives the value behind a permuted one."""
    digits = F.regexp_replace(found, r"\D", "")
    mail = F.concat(F.lit("user-"), F.substring(F.sha2(F.concat_ws(":", key, F.lit("mail"), F.lower(found)).cast("binary"), 256), 1, 16), F.lit("@mail.invalid"))
    shaped = lambda change: _in_shape(found, let(digits, lambda d: change(d)))
    return (
        F.when(found.contains("@"), found if back else mail)
        .when(found.rlike("[A-Fa-f]"), found if back else _hashed(key, found))
        .when(found.rlike(r"^\d+\.\d+\.\d+\.\d+$"), _ipv4(key, found, back))
        .when(found.rlike(rf"^{DATE}$"), _date(key, found, back))
        .when(found.rlike(r"^\d{3}-\d\d-\d{4}$"), shaped(lambda d: _digits(key, "ssn", d, back)))
        .when(found.rlike(r"^[+(]|^\d{3}[ .-]\d{3}[ .-]\d{4}$"), shaped(lambda d: _phone(key, d, back)))
        .otherwise(shaped(lambda d: _account(key, d, back)))
    )


def replaced(text: Column, key: str, back: bool = False) -> Column:
    """A struct of ``text`` with every personal value replaced, and ``n`` of them."""
    secret = F.lit(key)

    def put(found: Column) -> Column:
        between = F.split(text, PERSONAL, -1)
        new = F.concat(F.transform(found, lambda m: pseudonym(m, secret, back)), F.array(F.lit("")))
        whole = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, b)), "")
        return F.struct(F.when(F.size(found) > 0, whole).otherwise(text).alias("text"), F.size(found).cast("long").alias("n"))

    # every kind holds a digit or an @, so a text without either is not searched further
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)))
    return let(F.coalesce(found, F.array().cast("array<string>")), put)


def pseudonymised(docs: DataFrame, key: str, back: bool = False) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all other columns stay."""
    return docs.withColumn("text", replaced(F.col("text"), key, back)["text"])


def key_of(spark: SparkSession) -> str:
    """The key named by ``strokeflow.pseudonyms.key``; production sets its own secret."""
    return spark.conf.get(KEY_SETTING, "no secret: set strokeflow.pseudonyms.key")


def private_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their personal data replaced, and how many values that were."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return docs.select("doc_id", replaced(F.col("text"), key_of(spark)).alias("new")).select(
        "doc_id", F.col("new.text").alias("text"), F.col("new.n").alias("n_replaced")
    )
