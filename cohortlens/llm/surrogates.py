"""Personal data replaced by keyed surrogates of the same kind and format.

A surrogate is the entity under a keyed permutation of all strings of its
format: digits stay digits, vowels vowels, and letters keep script and case.
The same entity therefore gets the same surrogate in every document, and two
entities never share one.  Properties that a reader checks are preserved by
permuting again until they match: card check digits, account check sums, valid
addresses.  Names are replaced word by word, so a person keeps one surrogate with or
without a title or a middle name; listed first names stay within those of their gender.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b
from unicodedata import category

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that stand in for each other, by script and case-folded.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöøùúûü", "çñ", "αεηιουω", "βγδζθκλμνξπρσςτφχψ",
             "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ")
HEX = ("0123456789", "abcdef")

#: Common first names by gender, and those that either may have.
FEMALE = """anna maria julia laura sarah emma lisa sofia clara elena marta lucie camille alice eva nina carmen ines paula irene
    mary patricia jennifer linda elizabeth barbara susan jessica karen nancy betty margaret sandra ashley emily donna michelle carol amanda melissa
    deborah stephanie rebecca sharon cynthia kathleen amy angela shirley brenda pamela nicole samantha katherine catherine christine debra rachel
    carolyn janet heather diane olivia julie joyce ruth evelyn joan christina lauren megan hannah jacqueline martha gloria teresa ann anne annie sara
    janice kathryn abigail sophia frances judy isabella beverly denise danielle marilyn amber theresa diana brittany natalie rose charlotte grace
    ella chloe lucy ellen fiona claire zoe molly naomi esther ursula petra sabine monika birgit heike claudia katharina johanna greta ingrid astrid
    helga renate gisela silke anja katja susanne marie sophie juliette isabelle nathalie sylvie valerie aurelie celine helene brigitte monique
    francoise margaux manon lea chiara giulia francesca valentina martina federica alessandra giovanna paola lucia rosa ana isabel pilar dolores
    mercedes rocio beatriz raquel silvia gabriela fernanda daniela mariana juana josefa catarina joana olga natalia tatiana svetlana irina ekaterina
    anastasia ludmila galina nadia oksana yulia agnieszka katarzyna malgorzata ewa joanna zofia magdalena barbora jana hana lenka ivana jelena
    milica fatima aisha zainab maryam leila layla yasmin amina khadija ayse elif zeynep emine priya anita sunita deepika kavita lakshmi pooja neha
    yuki sakura yoko keiko naoko mei xiu ling sigrid solveig kirsten annika linnea freja saga aino""".split()
MALE = """john peter paul james david thomas michael martin daniel lucas hugo louis pierre carlos jose miguel hans karl felix simon
    robert william richard joseph charles christopher matthew anthony mark donald steven andrew joshua kenneth kevin brian george timothy ronald
    jason edward jeffrey ryan jacob gary nicholas eric jonathan stephen larry justin scott brandon benjamin samuel gregory alexander patrick frank
    raymond jack dennis jerry tyler aaron henry douglas adam nathan zachary kyle walter harold carl jeremy keith roger gerald ethan arthur terry
    lawrence sean albert joe bruce willie billy bryan ralph roy eugene russell philip harry vincent bobby johnny logan oliver oscar liam noah owen
    dylan luke isaac ian graham nigel colin trevor alan alastair duncan klaus juergen wolfgang dieter manfred uwe stefan andreas matthias sebastian
    tobias florian lukas jonas moritz friedrich heinrich otto ludwig johann georg jacques michel philippe alain bernard christophe laurent
    nicolas julien antoine francois olivier mathieu guillaume marco giuseppe giovanni antonio mario luigi francesco lorenzo matteo alessandro
    roberto stefano paolo juan luis javier manuel francisco pedro pablo diego alejandro fernando sergio jorge alberto rafael ricardo eduardo joao
    paulo tiago bruno rui ivan dmitri sergei vladimir alexei mikhail nikolai boris yuri igor oleg viktor pavel andrei piotr krzysztof tomasz
    andrzej marek jakub jan jiri petr milan zoran dragan nikola mohammed muhammad mohamed ahmed ali omar hassan hussein ibrahim khalid yusuf mustafa
    mehmet emre murat raj rahul amit sanjay vijay arjun ravi suresh rajesh anil hiroshi takashi kenji haruto wei jun ming lars erik anders bjorn
    magnus sven nils olaf mikko""".split()
EITHER = "andrea jean alex robin kim sasha nicola taylor morgan jamie leslie casey kelly tracy chris sam pat lee dominique claude".split()

#: Small words within names, which stay.
PARTICLES = frozenset("van von der den de del della di da dos du la le ten ter zu bin ibn al el".split())

_LISTED = {n: names for names in (FEMALE, MALE, EITHER) for n in names}


def _any_name() -> str:
    """A pattern of the listed first names, written Like or LIKE this."""
    by_initial: dict[str, list[str]] = {}
    for n in _LISTED:
        by_initial.setdefault(n[0].upper(), []).append(f"{n[1:]}|{n[1:].upper()}")
    return rf"(?:{'|'.join(f'{c}(?:{chr(124).join(rest)})' for c, rest in by_initial.items())})\b"


_FIRST = _any_name()
_SMALL = rf"(?:(?i:{'|'.join(sorted(PARTICLES))}) ){{0,3}}"
_WORD = r"[^\W\d_a-z][^\W\d_]+(?:-[^\W\d_a-z][^\W\d_]+)*"
_LAST = rf"{_SMALL}(?:[DLO]['’])?{_WORD}"
_FULL = rf"{_FIRST}(?:[ -]{_FIRST}|-{_WORD}| [A-Z]\.)* {_LAST}"
_TITLED = rf"\.? ({_FULL}|{_LAST}(?: [A-Z]\.)?(?: {_LAST})?)"
_INTRODUCED = (r"(?i:\b(?:my name is|name:|dear|sincerely|regards|signed|attn|patient:|author:|mein name ist|ich heiße|je m['’]appelle|me llamo|mi chiamo))"
               rf"[,:.]?\s+({_WORD}(?: [A-Z]\.)? {_LAST})")
_CALL = r"(?i:\b(?:tel|telephone|telefon|teléfono|téléphone|phone|mobile|cell|fax|call|handy|móvil|portable|whatsapp)\b)[^\w\n(+]{1,4}"


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed([int(c) for c in digits if c.isdigit()])):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _address(text: str) -> bool:
    parts = text.split(".")
    return all(int(p) < 256 and str(int(p)) == p for p in parts)


def _hexadecimal(text: str) -> bool:
    return re.fullmatch(r"[0-9a-f\W_]+", text) is not None


def _account(text: str) -> bool:
    moved = re.sub(r"\W", "", text).upper()
    moved = moved[4:] + moved[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


#: Kind, what it looks like (group 1, if any, is the entity), and the property that its surrogate shares.
KINDS: tuple[tuple[str, re.Pattern, Callable[[str], bool] | None], ...] = (
    ("email", re.compile(r"(?<![\w.+%-])[\w+%-](?:[\w.+%-]*[\w+%-])?@[^\W_](?:[\w-]*\w)?(?:\.[\w-]*[^\W_])+"), None),
    ("secret", re.compile(r"(?i)\b(?:token|secret|password|passwd|api[_-]?key)\b\s*[=:]\s*[\"']?([\w+/=.-]{8,}[\w+/=])"), None),
    ("secret", re.compile(r"\bAKIA([0-9A-Z]{16})\b"), None),
    ("account", re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"), _account),
    ("address", re.compile(r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d|\w)"), _address),
    ("phone", re.compile(r"(?<![\w+])\+\d{1,3}([ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4})(?!\w)"), None),
    ("phone", re.compile(r"(?<![\w(])(\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}|[2-9]\d\d [2-9]\d\d \d{4})(?!\w)"), None),
    # With a trunk zero (but no date), with an area code in brackets (but no year), or after a word that announces it.
    ("phone", re.compile(r"(?<![\w.,/:-])(?<!\d )(?!\d\d[ ./-]\d\d[ ./-]\d{4}\b)(?=(?:[ ./-]?\d){9,12}(?![ ./-]?\d))0(\d{1,4}(?:[ ./-]?\d{2,8}){1,5})(?![\w:])"), None),
    ("phone", re.compile(r"(?<![\w(])(?!\((?:19|20)\d\d\))(\(\d{2,5}\) ?\d{3,5}(?:[ -]\d{2,4}){1,2})(?!\w)"), None),
    ("phone", re.compile(_CALL + r"((?=(?:[ ()./-]{0,2}\d){7,12}(?!\d))\(?\d{2,5}\)?(?:[ ./-]?\d{2,5}){1,5})(?!\w)"), None),
    ("card", re.compile(r"(?<![\w.])\d(?:[ -]?\d){12,18}(?![\w]|\.\d)"), _luhn),
    ("identity", re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"), None),
    ("name", re.compile(rf"\b(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|Mr|Herr|Monsieur|Señor|Sr|Signor|Dr|Prof){_TITLED}"), None),
    ("name", re.compile(rf"\b({_FULL})"), None),
    ("name", re.compile(_INTRODUCED), None),
)

#: Kinds that need a digit.
_NUMBERS = {"account", "address", "phone", "card", "identity"}
_DIGIT = re.compile(r"\d")


@lru_cache(10_000)
def _alphabet(c: str) -> str | None:
    """The characters that may stand in for a case-folded one.  Letters that no listed alphabet
    has are exchanged within their neighbourhood of the character set, and so keep their script."""
    if known := next((a for a in ALPHABETS if c in a), None):
        return known
    first = ord(c) & ~127
    near = "".join(n for n in map(chr, range(first, first + 128)) if n.isalpha() and n == n.lower() and len(n.upper()) == 1
                   and category(n) == category(c) and not any(n in a for a in ALPHABETS))
    return near if c in near and len(near) > 1 else None


def _permute(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of 0 .. size - 1, or its inverse: a Feistel network, walked until it lands inside."""
    a = int(size**0.5) + 1
    b = -(-size // a)
    while True:
        left, right = divmod(value, b)
        for r in reversed(range(6)) if back else range(6):
            fixed = left if r % 2 else right
            change = int.from_bytes(blake2b(b"%d,%d" % (r, fixed), key=key).digest()[:40], "big") * (-1 if back else 1)
            if r % 2:
                right = (right + change) % b
            else:
                left = (left + change) % a
        value = left * b + right
        if value < size:
            return value


def _exchange(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of 0 .. size - 1 that moves every value, if there are several."""
    return _permute((_permute(value, size, key) + 1) % size, size, key, back=True)


def _step(text: str, key: bytes, alphabet: Callable[[str], str | None]) -> str:
    """Permute the characters of a case-folded text that belong to an alphabet."""
    places = [(i, found) for i, c in enumerate(text) if (found := alphabet(c))]
    value, size = 0, 1
    for i, a in places:
        value, size = value * len(a) + a.index(text[i]), size * len(a)
    value = _exchange(value, size, key)
    out = list(text)
    for i, a in reversed(places):
        value, at = divmod(value, len(a))
        out[i] = a[at]
    return "".join(out)


def _fold(text: str) -> str:
    return "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def _name(entity: str, key: bytes) -> str:
    """Every word of a name under a permutation of its own: listed first names within their
    list, others within the words that are neither listed nor particles."""
    parts = re.split(r"([^\W\d_]+)", entity)
    words = [_fold(w) for w in parts[1::2]]
    for i, word in enumerate(words):
        if word in PARTICLES:
            continue
        if names := _LISTED.get(word):
            new = names[_exchange(names.index(word), len(names), key)]
            parts[2 * i + 1] = new.upper() if parts[2 * i + 1].isupper() else new.title()
            continue
        new = _step(word, key, _alphabet)
        while new in _LISTED or new in PARTICLES:
            new = _step(new, key, _alphabet)
        parts[2 * i + 1] = "".join(c.upper() if o.isupper() and len(c.upper()) == 1 else c for c, o in zip(new, parts[2 * i + 1]))
    return "".join(parts)


def surrogate(kind: str, entity: str, key: bytes, shares: Callable[[str], bool] | None = None) -> str:
    """The stand-in for an entity.  An entity without any known letter or digit, or the only
    one of its format, stays as it is."""
    own = blake2b(kind.encode(), key=key, digest_size=32).digest()
    if kind == "name":
        return _name(entity, own)
    folded = _fold(entity)
    fixed = folded.rfind(".") if kind == "email" else len(folded)  # the top-level domain stays
    head, tail = folded[:fixed], folded[fixed:]
    marks = [i for i, c in enumerate(head) if c.isalnum()]  # separators do not change who is meant
    bare = "".join(head[i] for i in marks)
    alphabet = _alphabet
    if kind == "secret":  # hexadecimal ones stay so, and no other becomes one
        if _hexadecimal(bare):
            alphabet, shares = lambda c: next(a for a in HEX if c in a), None
        else:
            shares = _hexadecimal

    def whole(text: str) -> str:
        out = list(head)
        for i, c in zip(marks, text):
            out[i] = c
        return "".join(out)

    wanted, new = shares and shares(head), _step(bare, own, alphabet)
    while shares and shares(whole(new)) != wanted:
        new = _step(new, own, alphabet)
    head = whole(new)
    return "".join(c.upper() if o.isupper() and len(c.upper()) == 1 else c for c, o in zip(head + tail, entity))


def find(text: str) -> list[tuple[int, int, str, Callable[[str], bool] | None]]:
    """Start, end, kind and shared property of the entities of a text, in order.  Of
    entities that overlap, the kind that is listed first wins."""
    found: list[tuple] = []
    digits = _DIGIT.search(text)
    for kind, pattern, shares in KINDS:
        if kind == "email" and "@" not in text or kind in _NUMBERS and not digits:
            continue
        for m in pattern.finditer(text):
            found.append((*m.span(m.lastindex or 0), kind, shares))
    chosen: list[tuple] = []
    taken: dict[int, int] = {}
    for span in found:
        blocks = range(span[0] >> 6, (span[1] >> 6) + 1)
        if not any(chosen[i][0] < span[1] and span[0] < chosen[i][1] for b in blocks for i in taken.get(b, ())):
            for b in blocks:
                taken[b] = (*taken.get(b, ()), len(chosen))
            chosen.append(span)
    return sorted(chosen, key=lambda s: s[0])


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text", entities_col: str = "entities") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and ``entities_col``: for each
    replacement its ``kind``, ``start`` and ``length`` in the new text, ``surrogate`` and
    ``entity``, a keyed digest that is equal for equal originals.

    Whole texts are read.  A null text stays null and has no entities.  All other
    columns stay as they are; one named like ``entities_col`` is replaced.  Whoever holds ``key`` can link surrogates to guesses.
    """
    secret = blake2b(key.encode(), digest_size=32).digest()

    @F.pandas_udf("text string, entities array<struct<kind:string,start:long,length:long,surrogate:string,entity:string>>")
    def replace(texts: pd.Series) -> pd.DataFrame:
        new_texts, all_found = [], []
        for text in texts:
            parts, found, at, length = [], [], 0, 0
            for start, end, kind, shares in find(text or ""):
                new = surrogate(kind, text[start:end], secret, shares)
                parts += [text[at:start], new]
                length += start - at
                plain = text[start:end].lower()
                if kind not in ("email", "address"):  # elsewhere separators do not tell entities apart, but words do
                    plain = re.sub(r"[\W_]+", " " if kind == "name" else "", plain).strip()
                found.append({"kind": kind, "start": length, "length": len(new), "surrogate": new,
                              "entity": blake2b(f"{kind}:{plain}".encode(), key=secret, digest_size=12).hexdigest()})
                length, at = length + len(new), end
            new_texts.append(None if text is None else "".join(parts) + text[at:])
            all_found.append(found)
        return pd.DataFrame({"text": new_texts, "entities": all_found})

    done = docs.select(F.struct("*").alias("row"), replace(F.col(text_col)).alias("new"))
    kept = [F.col("new.text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != entities_col]
    return done.select(*kept, F.col("new.entities").alias(entities_col))


def surrogate_collisions(replaced: DataFrame, entities_col: str = "entities") -> DataFrame:
    """Surrogates that stand for more than one entity, and how many: none, unless texts
    were replaced with different keys."""
    low = F.lower("e.surrogate")
    plain = F.when(F.col("e.kind").isin("email", "address"), low).when(
        F.col("e.kind") == "name", F.trim(F.regexp_replace(low, r"[^\p{L}\p{N}]+", " "))).otherwise(F.regexp_replace(low, r"[^\p{L}\p{N}]+", ""))
    pairs = replaced.select(F.explode(entities_col).alias("e")).select("e.kind", plain.alias("surrogate"), "e.entity").distinct()
    return pairs.groupBy("kind", "surrogate").agg(F.count("*").alias("entities")).where("entities > 1")
