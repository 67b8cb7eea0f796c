"""Find personal data: patterns propose, checksums confirm, context adjusts the score.

Everything is column expressions, so a scan is one map over the texts without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsift.llm.spans import digits, listed, matches, running, with_value

_LOCAL = "A-Za-z0-9._%+-"

# A run of address characters can only match from its first character, or from where the
# match before it ended; saying so keeps long runs linear.
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Account numbers have a fixed length in each country; the words or numbers that follow one
# are not part of it.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def _account(length: int, countries: str) -> str:
    groups, rest = divmod(length - 4, 4)
    return rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else "")


_ANY_ACCOUNT = r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?"
IBAN = (
    r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:"
    + "|".join([*(_account(*item) for item in _IBAN_LENGTHS.items()), _ANY_ACCOUNT])
    + r")(?![A-Za-z0-9])"
)
SHORT_CARD = r"(?<![0-9]|[0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,14}(?![\x20-]?[0-9])"
LOCAL_PHONE = r"(?<![0-9+(.-])\(?[0-9]{2,4}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"
SOCIAL_NUMBER = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

BASE_KINDS = ("email", "ip", "card", "phone")
REPORT_FROM = 0.6


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    backwards = F.reverse(number)

    def value(i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(i % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda s, i: s + value(i))
    return (F.length(number) > 0) & (total % 10 == 0)


def passes_mod97(account: Column) -> Column:
    """Whether an international account number has a valid ISO 7064 mod-97 check."""
    plain = F.regexp_replace(account, r"\x20", "")
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


def _octets_fit(address: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return F.rlike(address, F.lit(rf"^{octet}(?:\.{octet}){{3}}$"))


@dataclass(frozen=True)
class Kind:
    """A pattern, the share of certainty its form and checksum give, and words that, within
    40 characters of a match, raise it by 0.3."""

    name: str
    pattern: str
    score: float
    words: str

    def found(self, text: Column) -> Column:
        confirmed = F.filter(matches(text, self.name, self.pattern, context=True), lambda m: self.confirmed(m["value"]))
        named = lambda context: F.rlike(context, F.lit(rf"(?i)(?<!\pL)(?:{self.words})(?!\pL)"))
        near = lambda m: named(m["before"]) | named(m["after"])
        return F.transform(
            confirmed,
            lambda m: F.struct(
                m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                F.round(F.lit(self.score) + F.when(near(m), 0.3).otherwise(0.0), 2).alias("score"),
            ),
        )

    def confirmed(self, value: Column) -> Column:
        count = F.length(digits(value))
        if self.name == "ip":
            return _octets_fit(value)
        if self.name == "card":
            return count.between(16, 19) & passes_luhn(digits(value))
        if self.name == "phone":
            return count.between(8, 15)
        if self.name == "short_card":
            return passes_luhn(digits(value))
        if self.name == "iban":
            return passes_mod97(value)
        return F.lit(True)


_CALL = "phone|tel|telephone|call|mobile|fax|telefon|handy|téléphone|portable|teléfono|móvil"
_PAY = "card|credit|debit|visa|amex|mastercard|karte|kreditkarte|carte|tarjeta"

KINDS = (
    Kind("email", EMAIL, 0.7, "mail|email|e-mail|contact|write|kontakt|correo|courriel"),
    Kind("ip", IP, 0.6, "ip|address|host|server|adresse|dirección"),
    Kind("card", CARD, 0.7, _PAY),
    Kind("phone", PHONE, 0.7, _CALL),
    Kind("iban", IBAN, 0.7, "iban|account|konto|compte|cuenta"),
    Kind("short_card", SHORT_CARD, 0.4, _PAY),
    Kind("local_phone", LOCAL_PHONE, 0.4, _CALL),
    Kind("social_number", SOCIAL_NUMBER, 0.4, "ssn|social security|social security number"),
)


def _apart(likely: Column, certain: Column) -> Column:
    """The ``likely`` matches that touch no ``certain`` one, in their present order. Both are looked
    at in order of their starts, with the end of the certain ones before and the start of the next."""
    tagged = lambda found, sure: F.transform(
        found, lambda m, i: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(sure).alias("sure"), i.alias("place"), m.alias("match"))
    )
    together = F.array_sort(F.concat(tagged(certain, True), tagged(likely, False)))
    beyond = 2**31 - 1

    def marked(rows: Column) -> Column:
        before = running(rows, F.lit(0), lambda at, m: F.when(m["sure"], F.greatest(at, m["end"])).otherwise(at), "int")
        after = running(F.reverse(rows), F.lit(beyond), lambda at, m: F.when(m["sure"], m["start"]).otherwise(at), "int")
        free = lambda row: ~row["m"]["sure"] & (row["before"] <= row["m"]["start"]) & (row["after"] >= row["m"]["end"])
        sides = F.arrays_zip(rows.alias("m"), before.alias("before"), F.reverse(after).alias("after"))
        placed = F.transform(F.filter(sides, free), lambda row: F.struct(row["m"]["place"].alias("place"), row["m"]["match"].alias("match")))
        return F.transform(F.array_sort(placed), lambda row: row["match"])

    return F.when((F.size(certain) > 0) & (F.size(likely) > 0), with_value(together, marked)).otherwise(likely)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``findings`` (kind, start, end, score) of every document.

    Of ``docs`` only ``doc_id`` and ``text`` are read. Positions count code points, the end
    is exclusive, and findings are ordered by kind as listed in ``KINDS``, then by start.
    Email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers
    are always reported. The other kinds are reported when their score reaches 0.6 (which
    takes a checksum over the whole number or a fitting word near it) and when they touch
    no finding of those four. A null or empty text has no findings; repeated rows are
    reported each, and an empty table has none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    certain = F.concat(*[k.found(text) for k in KINDS if k.name in BASE_KINDS])
    likely = F.concat(*[k.found(text) for k in KINDS if k.name not in BASE_KINDS])
    found = docs.select("doc_id", certain.alias("certain"), likely.alias("likely"))
    added = _apart(F.filter("likely", lambda m: m["score"] >= REPORT_FROM), F.col("certain"))
    return found.select("doc_id", F.concat("certain", added).alias("findings"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of findings of the four certain kinds, a digest of them, and
    all findings as ``kind:start:end`` text."""
    base = F.filter("findings", lambda m: m["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("findings", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs).select(
        "doc_id",
        *[count(kind) for kind in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
        "findings",
    )
