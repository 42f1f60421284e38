"""Personal data replaced by surrogates of the same kind and form.

Each detected entity gets a replacement drawn from a keyed hash: letters stay letters of
their script and case, digits stay digits, separators stay. The same
entity gets the same replacement in all documents, however it is written. A check over all entities redraws
replacements that two entities share or that are someone's real data.

People are found by a title before their name. Each word of a name is an entity of its own, so
that a surname keeps its replacement with and without given names, and the words of a name
are replaced wherever else they stand in the same document."""

from __future__ import annotations

import hashlib
import os
import re
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import materialize, read_table

TITLES = {
    "m": ("Mr", "Herr", "Monsieur", "Señor", "Господин"),
    "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа"),
}
# Given names by gender and script; drawn syllables follow, as there are more people than these
GIVEN = {
    ("m", "latin"): ("Adam", "Bruno", "Daniel", "Felix", "Jonas", "Lukas", "Martin", "Oscar", "Paul", "Simon", "Thomas", "Victor"),
    ("f", "latin"): ("Anna", "Clara", "Elena", "Emma", "Julia", "Laura", "Lucia", "Maria", "Nora", "Olivia", "Sofia", "Vera"),
    ("m", "cyrillic"): ("Андрей", "Борис", "Виктор", "Иван", "Михаил", "Олег", "Павел", "Сергей"),
    ("f", "cyrillic"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Татьяна"),
}
SYLLABLES = {"latin": ("bdfgklmnprstvz", "aeiou"), "cyrillic": ("бвгдклмнпрст", "аеиоу")}
# Capitalised words that end a name, as in headings, and offices that follow a title like a name.
# Right after a title they are replaced, but not in the rest of the document
NO_NAMES = frozenset(
    "A An And As At But By For From He Her His I In Is It Of On Or Our She That The They This To Was We With You Your"
    " Aber Als Am Auf Das Dem Den Der Des Die Ein Eine Er Es Im Ist Mit Sie Und Von Wir Zu"
    " Au Aux Ce Dans De Des Du Elle En Et Il La Le Les Nous Par Pour Sur Un Une Vous"
    " Con Del El Ella Las Los Para Por Que Se Su Una Y В И На Не Но Он Она С"
    " Ambassador Chairman Director Judge Minister President Secretary Speaker Präsident Président Presidente Президент".split()
)
_TITLE = "|".join(t for ts in TITLES.values() for t in ts)
_UPPER = r"[^\W\d_a-zß-öø-ÿа-џα-ω]"
_WORD = rf"(?!(?:{_TITLE})\b)(?:{_UPPER}['’])?{_UPPER}[^\W\d_]+(?:['’-]{_UPPER}[^\W\d_]+)*"
# Initials and particles, which stand before a word of a name
_LINKS = rf"(?:{_UPPER}\. ?|{_UPPER} (?={_UPPER})|(?i:v[ao]n de[rn]?|von und zu|de l[ao]s?|de los|v[ao]n|del?|della|d[aiou]s?|te[nr]|bin|ibn|al|el) |(?i:al|el)-)*"
_MORE = rf"(?: {_LINKS}(?!(?:{'|'.join(NO_NAMES)})\b){_WORD})*"
NAME_PART = re.compile(rf"(?P<word>{_WORD})|(?P<initial>\b{_UPPER}\b)")
# Phone numbers: international ones by their + and number of digits, then national ones of three,
# three and four digits, with a leading 0 (in pairs, after an area code, or in one), and Spanish ones
_PHONE = (
    r"(?<![\w+])\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?![\w-])"
    r"|(?<![\w+])\+[1-9](?:(?:[ ./-]| ?\(|\) ?| [/-] )?\d){7,14}(?![\w-])"
    r"|(?<![\w.])\(?\d{3}\)?[ .-]\d{3}[ .-]?\d{4}(?![\w-])|(?<![\w.])\(\d{3}\)\d{3}[ .-]?\d{4}(?![\w-])"
    r"|(?<![\w.])\d{3}[ .-]?\d{3}[ .-]\d{4}(?![\w-])|(?<![\w.-])(?:[2-9]\d{9}|0[1-9]\d{8,10})(?![\w-]|\.\d)"
    r"|(?<![\w.-])0[1-9](?:[ .-]\d\d){4}(?![\w-])|(?<![\w.-])\(?0[1-9]\d{1,3}(?:\) ?| ?[/-] ?| )\d(?:[ -]?\d){4,8}(?![\w-])"
    r"|(?<![\w.-])[6-9]\d\d(?:[ .-]\d\d){3}(?![\w-])"
)
# Country codes of one and two digits; all others have three
_COUNTRY = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
ENTITY = re.compile(
    # an address starts where its characters do, so that a very long word is read once
    r"(?P<email>(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?P<secret>(?i:password|passwd|secret|token|api[_-]?key)\s*[=:]\s*[\"']?(?P<value>[^\s\"']{8,}))"
    r"|(?P<cloud_key>\b(?:AKIA|ASIA)[A-Z0-9]{16}\b)"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d))"
    r"|(?P<isbn>\bISBN(?:-1[03])?:?\s?(?:97[89][ -]?)?\d(?:[ -]?\d){8}[ -]?[\dX]\b)"
    r"|(?P<iban>\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-]))"
    rf"|(?=[+(\d])(?P<phone>{_PHONE})"
    rf"|(?P<name>\b(?P<title>{_TITLE})\.?\s(?:(?:Dr|Prof)\. ?|(?:Doktor|Professor) )*(?P<full>(?:de[rn]? |la )?{_LINKS}{_WORD}{_MORE}))"
)
# which texts can hold an entity at all: one cheap look before the full pattern, which
# must match wherever any of its kinds does
MAY_HOLD = re.compile(rf"@|\d\W{{0,3}}\d|[=:]|AKIA|ASIA|\b(?:{_TITLE})\b")


# What follows "password: " in ordinary writing
PLAIN_WORD = re.compile(r"[^\W\d_](?:[^\W\d_A-Z]|['’-])++[.,;:!?)\"'”]*")


def _account_rest(account: str) -> int:
    """The remainder that an international account number leaves; 1 if its check digits are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _is_book(digits: str) -> bool:
    """Whether 13 digits are a book number with the right check digit."""
    return len(digits) == 13 and digits[:3] in ("978", "979") and sum(int(d) * (1 + i % 2 * 2) for i, d in enumerate(digits)) % 10 == 0


def _entities(text: str) -> Iterator[re.Match]:
    """Matches that are personal data or secrets. Book numbers are none, and neither is a
    plain word after "password: ". What looks like an account number but has wrong check
    digits is read again for other numbers."""
    at = 0
    while m := ENTITY.search(text, at):
        at = m.end()
        if m["iban"] and _account_rest(m["iban"].replace(" ", "")) != 1:
            at = m.start() + 2
        elif m["secret"] and text[m.start("value") - 1].isspace() and "=" not in text[m.start() : m.start("value")] and PLAIN_WORD.fullmatch(m["value"]):
            at = m.start("value")
        elif not m["isbn"] and not (m["card"] and _is_book(re.sub(r"\D", "", m["card"]))):
            yield m


def _national(phone: str) -> str:
    """The digits of a phone number without its country code and leading zeros, which are
    the same at home and from abroad."""
    digits = re.sub(r"\D", "", phone)
    if phone.startswith("+"):
        digits = digits[_COUNTRY.match(digits).end() :]
    return digits.lstrip("0") or digits


def _people(found: list[re.Match]) -> dict[str, tuple[str, str]]:
    """Kind and entity of each word of the names that follow a title. The first of several words
    is a given name, unless it is a surname elsewhere in the document."""
    given, surnames = {}, {}
    for m in found:
        if m["name"]:
            first, *others = [p["word"] for p in NAME_PART.finditer(m["full"]) if p["word"]]
            if others:
                given.setdefault(first.lower(), ("given", f"{'m' if m['title'] in TITLES['m'] else 'f'} {first.lower()}"))
            surnames.update({w.lower(): ("surname", w.lower()) for w in others or [first]})
    return given | surnames


def _name_parts(people: dict[str, tuple[str, str]], text: str, start: int, end: int) -> Iterator[tuple[str, str, int, int, bool]]:
    first = True
    for p in NAME_PART.finditer(text, start, end):
        part = people.get(p[0].lower()) if p["word"] else ("initial", p[0])
        if part:  # a capitalised particle may be none
            yield *part, *p.span(), first
            first = False


def _mentions(text: str) -> Iterator[tuple[str, str, int, int, bool]]:
    """Kind, entity and place of each mention, and whether it is the first part of one: names
    have a part for each word. Written forms of one entity agree."""
    if not MAY_HOLD.search(text):
        return
    found = list(_entities(text))
    people = _people(found)
    known = {p["word"] for m in found if m["name"] for p in NAME_PART.finditer(m["full"]) if p["word"] and p["word"].title() not in NO_NAMES}
    again = None
    if known:
        known |= {form for w in known for form in (w.upper(), w.title())}
        word = "|".join(re.escape(w) for w in sorted(known, key=len, reverse=True))
        again = re.compile(rf"(?<!\w)(?:{_UPPER}\. ?)*(?:{word})(?: {_LINKS}(?:{word}))*(?!\w)")
    at = 0
    for m in [*found, None]:
        if again:  # the same people without a title, between the other mentions
            for n in again.finditer(text, at, m.start() if m else len(text)):
                yield from _name_parts(people, text, *n.span())
        if not m:
            return
        at = m.end()
        if m["name"]:
            yield from _name_parts(people, text, *m.span("full"))
            continue
        kind = next(k for k in ("email", "secret", "cloud_key", "ip", "iban", "card", "phone") if m[k])
        group = "value" if kind == "secret" else kind
        shown = m[group]
        if kind in ("card", "phone"):
            entity = _national(shown) if kind == "phone" else re.sub(r"\D", "", shown)
        else:
            entity = shown.lower() if kind == "email" else shown.replace(" ", "") if kind == "iban" else shown
        yield kind, entity, *m.span(group), True


class Surrogates:
    """Draws replacements under a secret key."""

    def __init__(self, key: str):
        self.key = hashlib.sha256(key.encode()).digest()

    def _numbers(self, kind: str, entity: str, attempt: int) -> Iterator[int]:
        block = 0
        while True:
            yield from hashlib.blake2b(f"{kind}\0{attempt}\0{block}\0{entity}".encode(), key=self.key).digest()
            block += 1

    @staticmethod
    def _like(c: str, n: int) -> str:
        for first, last in (("0", "9"), ("a", "z"), ("A", "Z"), ("а", "я"), ("А", "Я"), ("α", "ω"), ("Α", "Ω")):
            if first <= c <= last:
                new = chr(ord(first) + n % (ord(last) - ord(first) + 1))
                return new if new.isalnum() else first
        return chr(ord("a") + n % 26) if c.isalpha() and c.islower() else chr(ord("A") + n % 26) if c.isalpha() else c

    def draw(self, kind: str, entity: str, attempt: int) -> str:
        numbers = self._numbers(kind, entity, attempt)
        if kind == "ip":
            return ".".join(str(1 + next(numbers) % 254) for _ in range(4))
        if kind == "email":  # the last part of the domain stays
            body, dot, top = entity.rpartition(".")
            return "".join(self._like(c, next(numbers)) for c in body) + dot + top
        if kind == "cloud_key":
            return entity[:4] + "".join(self._like(c, next(numbers)) for c in entity[4:])
        if kind == "given":
            gender, name = entity.split(" ", 1)
            script = "cyrillic" if "а" <= name[0] <= "џ" else "latin"
            letters = [SYLLABLES[script][i % 2] for i in range(4 + 2 * attempt)]
            names = GIVEN[gender, script]
            return names[next(numbers) % len(names)] + "".join(x[next(numbers) % len(x)] for x in letters)
        if kind == "surname":  # short ones may run out, so later attempts are longer
            entity += "a" * (attempt // 4)
        if kind == "secret" and re.fullmatch(r"[0-9a-f]+", entity):  # hexadecimal stays so
            return "".join("0123456789abcdef"[next(numbers) % 16] for _ in entity)
        new = "".join(self._like(c, next(numbers)) for c in entity)
        if kind == "iban":  # the country stays, and the check digits are right
            new = entity[:2] + "00" + new[4:]
            return f"{new[:2]}{98 - _account_rest(new):02}{new[4:]}"
        if kind == "card" and _luhn(entity) == 0:  # a valid number stays valid
            new = new[:-1] + "0"
            new = new[:-1] + str(-_luhn(new) % 10)
        return new


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _shown(kind: str, surrogate: str, mention: str) -> str:
    """A surrogate in the written form of a mention."""
    if kind == "given":
        return surrogate.upper() if mention.isupper() else surrogate
    if kind == "surname":
        cases = mention + mention[-1] * (len(surrogate) - len(mention))
        return "".join(s.upper() if c.isupper() else s for s, c in zip(surrogate, cases))
    if kind == "email":
        return surrogate.upper() if mention.isupper() else surrogate
    if kind in ("card", "phone", "iban"):
        places = [i for i, c in enumerate(mention) if c.isalnum()][-len(surrogate) :]
        out = list(mention)
        for i, d in zip(places, surrogate):
            out[i] = d
        return "".join(out)
    return surrogate


def redrawn_entities(entities: DataFrame, surrogates: Surrogates) -> DataFrame:
    """``kind``, ``entity`` and ``attempt`` of the entities (distinct ``kind``, ``entity``) whose
    first surrogate is not theirs alone. Attempts go up until every surrogate
    belongs to one entity and is no entity itself."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[c] for c in ("kind", "entity", "attempt")]
            new = [surrogates.draw(*x) for x in zip(*(c.to_pylist() for c in columns))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(new, pa.string())], ["kind", "entity", "attempt", "surrogate"])

    state = entities.select("kind", "entity", F.lit(0).alias("attempt"))
    while True:
        drawn = materialize(state.mapInArrow(draw, "kind string, entity string, attempt int, surrogate string"), "surrogates")
        real = entities.select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
        holders = drawn.groupBy("kind", "surrogate").agg(F.count("*").alias("n"), F.min("entity").alias("keeper")).join(real, ["kind", "surrogate"], "left")
        clashes = materialize(holders.where("n > 1 OR real").select("kind", "surrogate", "keeper", F.coalesce("real", F.lit(False)).alias("real")), "surrogate_clashes")
        if clashes.isEmpty():
            return drawn.where("attempt > 0").select("kind", "entity", "attempt")
        again = F.coalesce(F.col("real") | (F.col("entity") != F.col("keeper")), F.lit(False)).cast("int")
        state = drawn.join(clashes, ["kind", "surrogate"], "left").select("kind", "entity", (F.col("attempt") + again).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``row`` (the columns of ``docs``), ``safe_text`` and ``n_replaced``.

    Surrogates are the same in every run with the same ``key`` and entities. Texts without an entity
    stay as they are, null stays null. Redrawn surrogates find their rows by a hash of the text, so
    ids play no part. Texts that share a hash only get surrogates they do not need."""
    surrogates = Surrogates(key)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *e) for i, t in zip(batch["text_hash"].to_pylist(), batch["text"].to_pylist()) for e in sorted({m[:2] for m in _mentions(t) if m[0] != "initial"})]
            columns = list(zip(*found)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.string()))], ["text_hash", "kind", "entity"])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, redrawn in zip(batch["text"].to_pylist(), batch["redrawn"].to_pylist()):
                attempts = {(r["kind"], r["entity"]): r["attempt"] for r in redrawn or ()}
                parts, at, n = [], 0, 0
                for kind, entity, start, end, first in _mentions(text or ""):
                    new = surrogates.draw(kind, entity, attempts.get((kind, entity), 0))
                    parts += [text[at:start], _shown(kind, new, text[start:end])]
                    at = end
                    n += first
                texts.append("".join([*parts, text[at:]]) if parts else text)
                counts.append(n)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string()), pa.array(counts, pa.int64())], ["row", "safe_text", "n_replaced"])

    text_hash = F.xxhash64("text").alias("text_hash")
    texts = docs.where("text IS NOT NULL").select(text_hash, "text")
    mentions = materialize(texts.mapInArrow(find, "text_hash long, kind string, entity string"), "mentions")
    redrawn = redrawn_entities(materialize(mentions.select("kind", "entity").distinct(), "entities"), surrogates)
    # few or no entities are redrawn, so Spark joins this table without moving texts
    by_text = mentions.join(redrawn, ["kind", "entity"]).groupBy("text_hash").agg(F.collect_set(F.struct("kind", "entity", "attempt")).alias("redrawn"))
    by_text = materialize(by_text, "redrawn_by_text")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text_hash).join(by_text, "text_hash", "left")
    rows = rows.select("row", F.col("row.text").alias("text"), "redrawn")
    return rows.mapInArrow(replace, f"row {docs.schema.simpleString()}, safe_text string, n_replaced long")


def document_surrogates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its personal data and secrets replaced. The key is read from
    SURROGATE_KEY; without it each run draws its own."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    safe = replace_personal_data(docs, os.environ.get("SURROGATE_KEY") or secrets.token_hex(32))
    return safe.select("row.doc_id", F.col("safe_text").alias("text"), "n_replaced")
