"""Replace personal data by pseudonyms of the same format.

Card numbers, phone numbers, network addresses, dates and mail names are checked first and then put
through a keyed Feistel permutation of all values of their format. The same value always gets the same
pseudonym, in every document, so records stay linked; without the key it can't be traced back. A card
number stays valid, a date stays a date.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
KINDS = ("card", "phone", "address", "date", "mail")
FIRST_DAY = datetime.date(1900, 1, 1)
DAYS = (datetime.date(2100, 1, 1) - FIRST_DAY).days

PLAIN_KINDS = (
    r"(?P<mail>(?<![\w.+-])[A-Za-z0-9][\w.+-]*(?=@[\w-]+(?:\.[\w-]+)+))"
    r"|(?<![\w.])(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?![\w]|\.\d)"
    r"|(?<![\w./-])(?P<date>\d{4}-\d{2}-\d{2}|\d{1,2}[./-]\d{1,2}[./-]\d{4})(?![\w]|[./-]\d)"
)
PHONE = (
    r"(?<![\w+])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,5}\)|\d{1,5})(?:[ .-]?\d{2,5}){1,4}"
    r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)"
)
#: A row of digit groups, which may hold cards, other numbers or both.
DIGIT_ROW = r"(?<!\w)(?P<card>\d(?:[ -]?\d){12,})(?!\w)"
BESIDE_CARDS = re.compile(f"{PLAIN_KINDS}|{PHONE}")
PATTERN = re.compile(f"{PLAIN_KINDS}|{DIGIT_ROW}|{PHONE}")
CARD_LENGTHS = range(13, 20)
#: Cards are written in up to five groups; longer runs of short groups are tables of numbers.
CARD_GROUPS = 5

#: Codes in use, none of which starts another one; nothing if a number has none of them.
COUNTRY_CODE = re.compile(
    r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
    r"|21[12368]|2[2-4]\d|25[0-8]|26\d|29[01789]|35\d|37\d|38[0-35-79]|42[013]|50\d|59\d|67[02-9]|68[0-35-9]|69[0-2]"
    r"|80[08]|85[02356]|87[08]|88[0-368]|96[0-8]|97[0-79]|99[1-68]|"
)


class Pseudonyms:
    """Keyed permutations of the values of each format."""

    def __init__(self, key: bytes):
        self.key = key

    def permuted(self, value: int, size: int, kind: str) -> int:
        """A keyed permutation of 0 .. size - 1: a Feistel network, walked until it lands inside."""
        half = max(1, -(-(size - 1).bit_length() // 2))
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for turn in range(ROUNDS):
                message = f"{kind}:{size}:{turn}:{right}".encode()
                digest = blake2b(message, key=self.key, digest_size=max(8, half // 8 + 8)).digest()
                left, right = right, left ^ int.from_bytes(digest, "little") & mask
            value = left << half | right
            if value < size:
                return value

    def digits(self, text: str, kind: str) -> str:
        return str(self.permuted(int(text), 10 ** len(text), kind)).zfill(len(text))

    def letters(self, text: str, kind: str) -> str:
        """Lower-case a to z only."""
        value = 0
        for letter in text:
            value = value * 26 + ord(letter) - 97
        value, out = self.permuted(value, 26 ** len(text), kind), []
        for _ in text:
            value, letter = divmod(value, 26)
            out.append(chr(97 + letter))
        return "".join(reversed(out))

    def card(self, text: str) -> str:
        """A number with a right check digit becomes another one."""
        body = self.digits(re.sub(r"\D", "", text)[:-1], "card")
        return refilled(text, body + check_digit(body))

    def phone(self, text: str) -> str:
        """The country code stays; how a number is spaced makes no difference."""
        digits = re.sub(r"\D", "", text)
        code = COUNTRY_CODE.match(digits)[0] if text[0] == "+" else ""
        return refilled(text, code + self.digits(digits[len(code) :], "phone"))

    def address(self, text: str) -> str | None:
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return None
        value = self.permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, "address")
        return ".".join(str(b) for b in value.to_bytes(4, "big"))

    def date(self, text: str) -> str | None:
        """Year first, or day (else month) first; the order and the separators stay."""
        numbers = [int(n) for n in re.split(r"\D", text)]
        for order in ((0, 1, 2), (2, 1, 0), (2, 0, 1)):
            try:
                day = (datetime.date(*(numbers[i] for i in order)) - FIRST_DAY).days
            except ValueError:
                continue
            if 0 <= day < DAYS:
                new = FIRST_DAY + datetime.timedelta(self.permuted(day, DAYS, "date"))
                fields = dict(zip(order, new.isoformat().split("-")))
                first, second = re.findall(r"\D", text)
                return fields[0] + first + fields[1] + second + fields[2]
        return None

    def mail(self, text: str) -> str:
        """Letters become letters and digits digits; the mail server's name stays."""
        change = lambda m: self.digits(m[0], "mail") if m[0].isdigit() else self.letters(m[0], "mail")
        return re.sub(r"[0-9]+|[a-z]+", change, text.lower())


def check_digit(digits: str) -> str:
    """The last digit that makes a card number valid (Luhn)."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return str(-(doubled + sum(map(int, digits[-2::-2]))) % 10)


def card_spans(row: str) -> list[tuple[int, int]]:
    """Where the cards lie in a row of digit groups: whole groups with a right check digit.

    Of runs that overlap, one that starts like a card (3 to 6) and has the usual 16 digits is taken
    first, then the longest.
    """
    groups = [m.span() for m in re.finditer(r"\d+", row)]
    runs = {(begin, end) for i, (begin, _) in enumerate(groups) for _, end in groups[i : i + CARD_GROUPS]}
    if len(row) < 2 * CARD_LENGTHS.stop:
        runs.add((0, len(row)))
    valid = []
    for begin, end in runs:
        digits = re.sub(r"\D", "", row[begin:end])
        if len(digits) in CARD_LENGTHS and check_digit(digits[:-1]) == digits[-1]:
            valid.append((digits[0] not in "3456", len(digits) != 16, -len(digits), begin, end))
    taken, spans = bytearray(len(row)), []
    for *_, begin, end in sorted(valid):
        if not any(taken[begin:end]):
            taken[begin:end] = b"\1" * (end - begin)
            spans.append((begin, end))
    return sorted(spans)


def refilled(text: str, digits: str) -> str:
    """``text`` with its digits replaced one by one."""
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), text)


def pseudonymised(docs: DataFrame, key: bytes) -> DataFrame:
    """Documents (``doc_id``, ``text``) with personal data replaced.

    Returns doc_id, text and the number of replaced values of each kind. Values that fail their check
    (no such date, wrong check digit) stay. A null text stays null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonyms(key)
        for batch in batches:
            texts, counts = [], []
            for text in batch["text"].to_pylist():
                found = dict.fromkeys(KINDS, 0)

                def replace(match: re.Match) -> str:
                    kind = match.lastgroup
                    if kind == "card":
                        return replace_row(match[0])
                    new = getattr(names, kind)(match[0])
                    found[kind] += new is not None
                    return match[0] if new is None else new

                def replace_row(row: str) -> str:
                    out, at = [], 0
                    for begin, end in card_spans(row):
                        out += [BESIDE_CARDS.sub(replace, row[at:begin]), names.card(row[begin:end])]
                        found["card"] += 1
                        at = end
                    return "".join(out) + BESIDE_CARDS.sub(replace, row[at:])

                texts.append(PATTERN.sub(replace, text) if text else text)
                counts.append(tuple(found.values()))
            columns = [pa.array(c, pa.int64()) for c in zip(*counts)] if counts else [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.string()), *columns],
                ["doc_id", "text", *(f"n_{k}" for k in KINDS)],
            )

    schema = "doc_id long, text string, " + ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def private_data(spark, sf_dir: str, key: bytes = b"example key, set your own") -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return pseudonymised(spark.read.parquet(f"{sf_dir}/documents.parquet"), key)
