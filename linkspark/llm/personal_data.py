"""Personal data in texts: e-mail and IP addresses, card and phone numbers, accounts.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits, URL schemes
and words that introduce an identifier. A local parser then expands each anchor to the
boundaries of the item around it and validates what it found, so the parsers only ever
read the few characters near an anchor.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame

from linkspark.llm.spans import SPANS, span_array
from linkspark.llm.texts import map_texts

KINDS = ("email", "ip", "card", "phone", "account", "login", "handle")

# Words that announce an account, tax, social-security or passport number.
CUES = ("iban", "account", "acct", "konto", "compte", "cuenta", "ssn", "social security",
        "passport", "tax id", "steuernummer")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"(?:[ \t]*+(?:no\.?|number|nr\.?|id))?[ \t]*+[:#=]?[ \t]*+"
                      r"([A-Za-z]{0,2}[0-9](?:[ -]?[A-Za-z0-9]){5,32})(?![A-Za-z0-9])", re.I | re.A)
#: Letters and digits of an IBAN by country.
IBAN_SIZES = {x[:2]: int(x[2:]) for x in """AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28
    CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23
    IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28
    NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23
    TN24 TR26 UA29 VA22 VG24 XK20""".split()}
_LOGIN = re.compile(r"://([^\s/@:]+(?::[^\s/@]*)?)@[A-Za-z0-9.-]+")
_HANDLE = re.compile(r"@[A-Za-z_][A-Za-z0-9_]{2,29}(?![A-Za-z0-9_@]|\.[A-Za-z0-9])")


def luhn(digits: str) -> bool:
    """Whether a digit string carries a valid Luhn check digit."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def valid_iban(value: str) -> bool:
    """Whether a value that looks like an IBAN passes its modulo-97 check."""
    moved = (value[4:] + value[:4]).upper()
    return moved.isascii() and moved.isalnum() and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def account_length(found: str) -> int:
    """How many characters of ``found``, an account number and perhaps words after it, are the
    number; 0 if there is none or its check fails."""
    ends = [m.end() for m in re.finditer("[A-Za-z0-9]+", found)]
    values = [re.sub("[ -]", "", found[:e]) for e in ends]
    if re.match("[A-Za-z]{2}[0-9]{2}", values[-1]):
        size = IBAN_SIZES.get(values[-1][:2].upper())
        return next((e for e, v in zip(reversed(ends), reversed(values), strict=True)
                     if (len(v) == size if size else len(v) >= 15) and valid_iban(v)), 0)
    end = size = 0
    for m in re.finditer("[^ ]+", found):
        if re.search("[0-9]", m[0]):
            end = m.end()
        elif size >= 6 or not m[0].isupper():  # a word of the text, not a part such as in "12 ABC 345"
            break
        size += len(m[0].replace("-", ""))
    return end if len(re.sub("[ -]", "", found[:end])) >= 6 else 0


def lower_in_place(text: str) -> str:
    """``text`` in lower case, with every character at its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)


def anchors() -> ahocorasick.Automaton:
    """The automaton of anchor strings in lower case; each carries the kind of parser to run there."""
    found = ahocorasick.Automaton()
    for sign in "@+":
        found.add_word(sign, (sign, 1))
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    found.add_word("://", ("scheme", 3))
    for cue in CUES:
        found.add_word(cue, ("cue", len(cue)))
    found.make_automaton()
    return found


def scan(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int, bool]]:
    """All spans of one text by start, then kind. Of overlapping plain matches of one kind the
    leftmost stays; a match that fails its check is dropped and its characters are not retried."""
    out: list[tuple[str, int, int, bool]] = []
    email = ip = card = phone = account = 0  # where each kind may start again
    for last, (what, length) in automaton.iter(lower_in_place(text)):
        at = last - length + 1
        if what == "digit":
            fresh = at == 0 or text[at - 1] not in "0123456789"
            if at >= ip and (fresh or at == ip) and (m := _IP.match(text, at)):
                ip = m.end()
                if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                    out.append(("ip", at, ip, True))
            if at >= card and (m := _CARD.match(text, at)):
                card = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    out.append(("card", at, card, True))
        elif what == "@":
            start = at
            while start > email and text[start - 1] in _LOCAL_CHARS:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                email = m.end()
                out.append(("email", start, email, True))
            elif start == at and (at == 0 or not text[at - 1].isalnum()) and (m := _HANDLE.match(text, at)):
                out.append(("handle", at, m.end(), False))
        elif what == "+":
            if at >= phone and (m := _PHONE.match(text, at)):
                phone = m.end()
                if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
                    out.append(("phone", at, phone, True))
        elif what == "scheme":
            if m := _LOGIN.match(text, at):
                out.append(("login", m.start(1), m.end(1), False))
        elif at >= account and (at == 0 or not text[at - 1].isalnum()) and (m := _ACCOUNT.match(text, last + 1)):
            if length := account_length(m[1]):
                account = m.start(1) + length
                out.append(("account", m.start(1), account, False))
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_personal_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, spans)``: the personal data of every row's whole text.

    ``spans`` holds kind, start, end (code points, end exclusive) and whether the item has
    a plain format (``basic``): e-mail address, dotted IP address, card number with a valid
    check digit, phone number with a leading plus. Beyond these come accounts announced by a
    cue word, login names inside URLs, and handles. A null or empty text has no spans;
    repeated rows give repeated results.
    """
    def setup():
        automaton = anchors()
        return lambda texts: [span_array([scan(t, automaton) for t in texts])]

    return map_texts(df, id_col, text_col, [SPANS], setup)
