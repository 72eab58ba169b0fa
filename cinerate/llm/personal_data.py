"""Find and mask e-mail addresses, IP addresses, card and phone numbers, also disguised ones.

A transducer rewrites disguises (full-width, Cyrillic and Greek look-alikes, spelled
digits, "(at)" and "dot") into plain characters and keeps for each new character
where it came from. The same rules then run on the original and on the rewritten
text, and spans found in the latter are mapped back to the original characters.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cinerate.llm.text_arrays import row_slices

KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint,disguised:boolean>>"

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
               "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
# Cyrillic and then Greek letters that look like the Latin ones below them
LOOK_ALIKES = str.maketrans("асеорхуіјѕһԁԛԝАВСЕНКМОРТХУІЈЅԚԜ" "αικνορυχϲϳΑΒΕΖΗΙΚΜΝΟΡΤΥΧϹͿ",
                            "aceopxyijshdqwABCEHKMOPTXYIJSQW" "aikvopuxcjABEZHIKMNOPTYXCJ")
_ALIKE = "".join(map(chr, LOOK_ALIKES))
_DIGIT = f"(?a:{'|'.join(DIGIT_WORDS)})"
_NO_LETTER_BEFORE, _NO_LETTER_AFTER = r"(?<![^\W\d_])", r"(?![^\W\d_])"
_DISGUISE = re.compile(
    r"(?P<wide>[！-～]+)"
    rf"|(?P<alike>[{_ALIKE}]+)"
    r"|(?P<at>\s?[\[({<]\s?at\s?[\])}>]\s?)"
    r"|(?P<dot>\s?[\[({<]\s?dot\s?[\])}>]\s?)"
    r"|(?P<plain_at>(?<=[A-Za-z0-9])\sat\s(?=[A-Za-z0-9-]+\sdot\s[A-Za-z]))"
    r"|(?P<plain_dot>(?<=[A-Za-z0-9])\sdot\s(?=[A-Za-z0-9]))"
    rf"|(?P<digits>{_NO_LETTER_BEFORE}{_DIGIT}(?:[ -]{_DIGIT})*{_NO_LETTER_AFTER})", re.IGNORECASE)
_HINT = re.compile(rf"[！-～{_ALIKE}]|[\[({{<]\s?(?:at|dot)\s?[\])}}>]|\sdot\s"
                   rf"|{_DIGIT}[ .-]?(?:[0-9]|{_DIGIT})|[0-9][ .-]?{_DIGIT}", re.IGNORECASE)
_ONE_WORD = re.compile(rf"[ ().-]*{_DIGIT}", re.IGNORECASE)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for found in _DOMAIN.finditer(text) if "@" in text else ():
        start = found.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            end = found.end()
            yield start, end


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for found in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) < 4 and int(part or 0) <= 255 for p in found[0].split(".")):
            yield found.span()


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 14:
            digits = found[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                yield found.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for found in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in found[0]) <= 15:
            yield found.span()


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (as numbered in ``KINDS``) and end of every identifier written plainly, in order."""
    rules: tuple[Callable, ...] = (_emails, _ips, _cards, _phones)
    return sorted((start, kind, end) for kind, rule in enumerate(rules) for start, end in rule(text))


def undisguise(text: str) -> tuple[str, np.ndarray]:
    """The text with disguises rewritten, and where each of its characters starts in the original.

    The positions have one more entry, the original's length.
    """
    out, starts, at = [], [], 0
    for found in _DISGUISE.finditer(text):
        own, kind = found[0], found.lastgroup
        out.append(text[at:found.start()])
        starts.append(np.arange(at, found.start()))
        at = found.end()
        if kind == "digits":
            words = list(re.finditer("[A-Za-z]+", own))
            out.append("".join(DIGIT_WORDS[w[0].lower()] for w in words))
            starts.append(np.array([found.start() + w.start() for w in words]))
        elif kind in ("wide", "alike"):
            out.append("".join(chr(ord(c) - 0xFEE0) for c in own) if kind == "wide" else own.translate(LOOK_ALIKES))
            starts.append(np.arange(found.start(), at))
        else:
            out.append("@" if kind.endswith("at") else ".")
            starts.append(np.array([found.start()]))
    out.append(text[at:])
    starts.append(np.arange(at, len(text) + 1))
    return "".join(out), np.concatenate(starts)


def find_spans(text: str) -> list[tuple[int, int, int, bool]]:
    """Start, kind, end and whether disguised, of every identifier.

    A disguised one is left out if a plain one of its kind covers it, or all of it but
    one digit word at its end: that is most likely the next word of the sentence.
    """
    plain = plain_spans(text)
    spans = [(*span, False) for span in plain]
    if _HINT.search(text):
        clear, source = undisguise(text)
        for start, kind, end in plain_spans(clear):
            first, last = int(source[start]), int(source[end])
            while last > first and text[last - 1].isspace():
                last -= 1
            if not any(k == kind and s <= first and (last <= e or _ONE_WORD.fullmatch(text, e, last))
                       for s, k, e in plain):
                spans.append((first, kind, last, True))
    return sorted(spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in the whole text of each row of ``docs`` (doc_id, text).

    Returns doc_id and ``spans`` (kind, start, end in code points with the end
    exclusive, and whether the method had to undo a disguise), ordered by start and
    then as in ``KINDS``. A null or empty text has none. Other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                spans = [[{"kind": KINDS[kind], "start": start, "end": end, "disguised": hidden}
                          for start, kind, end, hidden in find_spans(text or "")]
                         for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, pa.list_(pa.struct([
                    ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])))],
                    ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, spans {SPANS_TYPE}")


def mask(text: str) -> str:
    """The text with each identifier replaced by its kind, such as ``<email>``; overlapping ones share one mark."""
    out, at = [], 0
    for start, kind, end, _ in find_spans(text):
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``; all other columns, and null texts, stay as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                masked = [text and mask(text) for text in part.column("text").to_pylist()]
                at = part.schema.get_field_index("text")
                yield part.set_column(at, part.schema.field(at), pa.array(masked, part.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
