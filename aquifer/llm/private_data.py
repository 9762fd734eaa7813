"""Surrogates for personal data and secrets: found entities are replaced by keyed look-alikes.

A surrogate keeps its entity's kind, script, gender and format, is the same wherever the entity
occurs, and differs from the surrogate of every other entity and from every real value found in
the corpus; initials only differ from each other. Surrogates are first drawn from a keyed hash alone.
One pass over the distinct entities then looks for collisions, and only the colliding ones are drawn
again.

A name is one entity wherever it stands, as a given name or a surname and under any title. Names are
found after a form of address, and from there on anywhere in the same text; a text that never gives a
person a title keeps that person's name.
"""

from __future__ import annotations

import bisect
import hashlib
import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.llm.tables import arrow_schema, batch_of_rows, frugal, prepare, read_table, written

# Replace this key to get surrogates that nobody else can compute.
DEFAULT_KEY = "aquifer surrogates"

# Forms of address, by the gender they tell.
TITLES = {
    "m": ["Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Господин"],
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra", "Госпожа"],
    "n": ["Dr", "Prof"],
}
GENDERS = {title: gender for gender, titles in TITLES.items() for title in titles}

# A name is a capitalised word, also with apostrophes and hyphens but without a genitive's 's.
# Initials and particles may stand before it.
CAPITAL = r"[^\W\d_a-zà-öø-ÿа-яё]"
NAME = rf"(?:[dl]['’]|al-|el-)?{CAPITAL}(?:[^\W\d_]|(?:['’](?!s\b)|-)(?=[^\W\d_]))+"
PARTICLE = r"(?:v[ao]n(?: de[rn]?| het| 't)?|vom|te[rn]|de(?: l[ao]s?)?|del|della|di|da|dos?|du|bin|ibn|al)"
FULL_NAME = rf"(?:{CAPITAL}(?:\.[ -]?| ))*(?:{PARTICLE} )?{NAME}"
NAME_PART = re.compile(rf"{PARTICLE}(?= )|{CAPITAL}(?:\.|(?= ))|{NAME}")
PATTERNS = {
    "secret": re.compile(
        r"""(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']?\s*[:=]\s*["']?(?P<v>(?=[+/=._-]*[^\W_])[\w+/=.-]{8,})"""
        r"""|\b(?P<w>AKIA[0-9A-Z]{16}|gh[pousr]_\w{30,}|[0-9a-f]{40}|[0-9a-f]{64}|[0-9A-F]{40})\b"""
    ),
    "email": re.compile(r"[\w.+-]*\w@\w[\w-]*(?:\.\w[\w-]*)+"),
    "iban": re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "ip": re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"),
    "phone": re.compile(
        r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)"
        r"|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\d-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])"
        # National numbers in groups: 555 123 4567, 020 7946 0958, 07700 900123, 01 23 45 67 89.
        r"|(?<![\d.,-])(?<!\d )(?:(?:1 )?\d{3} \d{3} \d{4}|0\d(?: \d\d){4}"
        r"|(?:0\d{1,4}|\(0\d{1,4}\)) (?:\d{3,4} \d{3,4}|\d{6,8}))(?![\d-])"
    ),
    "card": re.compile(
        r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}([ -])\d{6}\2\d{5})(?!\d)"
    ),
    "social": re.compile(r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"),
    "name": re.compile(rf"\b(?P<title>{'|'.join(GENDERS)})\b\.? (?P<v>{FULL_NAME}(?: {FULL_NAME}){{0,2}})"),
}

# Cheap conditions without which a text holds no mention of a kind, so that most texts skip most
# patterns: five characters of a number, a keyword's mark, or a word as long as a key.
NUMBER = re.compile(r"\d[\d .()-]{3,}\d")
NUMBERS = ("ip", "phone", "card", "social")
KEY_CHARS = 20

# A word after "token:" or "secret:" in a sentence, which is no key: "The secret: understanding people".
PLAIN_WORD = re.compile(r"[^\W\d_][a-zà-öø-ÿа-яё]+(?:[-.][a-zà-öø-ÿа-яё]+)*\.?")

# Words that follow a form of address without being a name ("Yes, Sir. We did", "Mr President").
# Elsewhere in the text they stay.
NO_NAMES = frozenset(
    "a an and as at but by for from he her here his how i if in is it its my no not of on or our she so that the their "
    "then there these they this those to we what when where who why with yes you your "
    "chairman minister president secretary speaker "
    "aber das der die ein eine er es ich ihr sie und wir präsident "
    "elle et il je la le les nous on un une vous président "
    "el ella ellos en las los nosotros una y yo presidente он она они мы вы я в и на президент".split()
)

VOWELS = {"latin": "aeiou", "cyrillic": "аеиоу"}
CONSONANTS = {"latin": "bcdfghjklmnprstvz", "cyrillic": "бвгдзклмнпрстф"}

# After each so many attempts surrogates get one character longer, since those of the entity's own
# length may all be taken.
WIDER_AFTER = 4


class Entity(NamedTuple):
    """A mention: its place in the text, and the kind and normalised value that identify it."""

    start: int
    end: int
    kind: str
    value: str


def identity(kind: str) -> str:
    """The kind under which an entity is known in the whole corpus: all parts of names share one."""
    return "name" if kind == "surname" or kind.startswith("given") else kind


def is_prose(match: re.Match) -> bool:
    """Whether a keyword and what follows it are words of a sentence."""
    keyword = match[0][: match.start("v") - match.start()]
    return keyword[-1:].isspace() and keyword[:6].lower() in ("token:", "secret") and ":" in keyword and bool(
        PLAIN_WORD.fullmatch(match["v"])
    )


def name_parts(match: re.Match) -> Iterator[Entity]:
    """Given names and surname as entities of their own, so that later short forms still agree."""
    start = match.start("v")
    parts = [p for p in NAME_PART.finditer(match["v"]) if not p[0].islower()]
    for k, part in enumerate(parts):
        if len(part[0].rstrip(".")) == 1:
            yield Entity(start + part.start(), start + part.start() + 1, "initial", part[0][0].lower())
            continue
        kind = "surname" if k == len(parts) - 1 else f"given-{GENDERS[match['title']]}"
        yield Entity(start + part.start(), start + part.end(), kind, part[0].lower().replace("’", "'"))


def bare_names(text: str, found: list[Entity]) -> Iterator[Entity]:
    """Mentions without a title of the names in ``found``, wherever they stand in the same text."""
    known: dict[str, Entity] = {}
    for entity in found:
        if identity(entity.kind) == "name" and entity.value not in NO_NAMES:
            spelled = text[entity.start : entity.end].replace("’", "'")
            for form in (spelled, spelled.upper(), spelled.capitalize()):
                known.setdefault(form, entity)
    if not known:
        return
    forms = "|".join(re.escape(form).replace("'", "['’]") for form in sorted(known, key=len, reverse=True))
    taken = [(entity.start, entity.end) for entity in found]
    for match in re.finditer(rf"(?:{forms})(?![^\W_])", text):
        start, end = match.span()
        k = bisect.bisect_left(taken, (end,))
        if not text[max(start - 1, 0) : start].isalnum() and (k == 0 or taken[k - 1][1] <= start):
            entity = known[match[0].replace("’", "'")]
            yield Entity(start, end, entity.kind, entity.value)


def digits_of(text: str) -> str:
    """The digits of a number, whatever their script, as 0 to 9."""
    digits = re.sub(r"\D", "", text)
    return digits if digits.isascii() else "".join(str(unicodedata.decimal(d)) for d in digits)


def possible_kinds(text: str) -> list[str]:
    """The kinds that a text may mention."""
    kinds = set(PATTERNS)
    if "@" not in text:
        kinds.remove("email")
    if not NUMBER.search(text):
        kinds.difference_update(NUMBERS)
    if ":" not in text and "=" not in text and max(map(len, text.split()), default=0) < KEY_CHARS:
        kinds.remove("secret")
    return [kind for kind in PATTERNS if kind in kinds]


def find(text: str) -> list[Entity]:
    """All mentions in a text, without overlaps; earlier kinds of PATTERNS take precedence."""
    found: list[Entity] = []
    for kind in possible_kinds(text):
        new: list[Entity] = []
        for match in PATTERNS[kind].finditer(text):
            if kind == "name":
                mentions = list(name_parts(match))
            elif kind == "secret":
                if match["v"] and is_prose(match):
                    continue
                group = "v" if match["v"] else "w"
                mentions = [Entity(*match.span(group), kind, match[group])]
            elif kind in ("email", "ip"):
                mentions = [Entity(*match.span(), kind, match[0].lower())]
            elif kind == "iban":
                mentions = [Entity(*match.span(), kind, match[0].replace(" ", ""))]
            elif match[0].startswith("+"):
                # At least four digits follow the country's.
                country, number = re.match(r"\+(\d{1,3})(?=(?:\D*\d){4})(.*)", match[0]).groups()
                mentions = [Entity(*match.span(), kind, f"+{digits_of(country)} {digits_of(number)}")]
            else:
                mentions = [Entity(*match.span(), kind, digits_of(match[0]))]
            new += mentions
        # Mentions of one kind never overlap, so each is compared with its neighbour of earlier kinds only.
        free, ends = [], [f.end for f in found]
        for mention in new:
            after = bisect.bisect_right(ends, mention.start)
            if after == len(ends) or found[after].start >= mention.end:
                free.append(mention)
        found = sorted([*found, *free])
    return sorted([*found, *bare_names(text, found)])


class Draws:
    """Numbers drawn from a keyed hash of an entity and the attempt."""

    def __init__(self, key: str, *parts: object):
        self.seed = hashlib.blake2b("\0".join(map(str, parts)).encode("utf-8", "replace"),
                                    key=hashlib.sha256(key.encode()).digest()).digest()
        self.block, self.at, self.count = b"", 0, 0

    def below(self, n: int) -> int:
        if self.at + 4 > len(self.block):
            self.block = hashlib.blake2b(self.seed + self.count.to_bytes(4, "big")).digest()
            self.at, self.count = 0, self.count + 1
        self.at += 4
        return int.from_bytes(self.block[self.at - 4 : self.at], "big") % n


def look_alikes(letter: str) -> list[str]:
    """Letters of the same case and script, the letter itself included."""
    near = [chr(ord(letter) // 32 * 32 + k) for k in range(32)]
    return [n for n in near if n.isalpha() and n.islower() == letter.islower() and n.isupper() == letter.isupper()]


def same_shape(value: str, draws: Draws) -> str:
    """Digits and letters for others of the same script, letters also of the same case; marks stay."""
    hexadecimal = re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value) is not None
    made = []
    for c in value:
        if c.isdecimal():
            made.append(chr(ord(c) - unicodedata.decimal(c) + draws.below(10)))
        elif hexadecimal:
            made.append(chr(ord("a" if c.islower() else "A") + draws.below(6)))
        elif c.isalpha():
            near = look_alikes(c)
            made.append(near[draws.below(len(near))])
        else:
            made.append(c)
    return "".join(made)


def luhn_ok(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def made_up_name(kind: str, value: str, attempt: int, draws: Draws) -> str:
    """A pronounceable name of about the same length; given names end by gender."""
    script = "cyrillic" if re.search("[а-яё]", value) else "latin"
    if script == "latin" and not re.search("[a-zà-öø-ÿ]", value):
        return same_shape(value + value[-1] * (attempt // WIDER_AFTER), draws)
    letters = [CONSONANTS[script], VOWELS[script]]
    size = max(4, min(len(value), 10)) + attempt // WIDER_AFTER
    made = [letters[k % 2][draws.below(len(letters[k % 2]))] for k in range(size)]
    if kind == "given-f":
        made[-1] = letters[1][0]
    elif kind == "given-m" and made[-1] in letters[1]:
        made.append("n" if script == "latin" else "н")
    return "".join(made)


def surrogate(kind: str, value: str, attempt: int, key: str) -> str:
    """The normalised replacement of an entity; another attempt gives another one, later ones longer."""
    draws = Draws(key, identity(kind), value, attempt)
    more = "0" * (attempt // WIDER_AFTER)
    if kind == "email":
        local, domain = value.split("@")
        first = domain.split(".")[0]
        return f"{same_shape(local + more, draws)}@{same_shape(first, Draws(key, 'domain', domain))}.example.com"
    if kind == "ip":
        return ".".join(str(low + draws.below(n)) for low, n in ((1, 223), (0, 256), (0, 256), (1, 254)))
    if kind == "iban":
        body = same_shape(value[4:] + more, draws)
        number = int("".join(str(int(c, 36)) for c in body + value[:2] + "00"))
        return f"{value[:2]}{98 - number % 97:02d}{body}"
    if kind == "phone" and value.startswith("+"):
        country, number = value.split(" ")
        return f"{country} {same_shape(number + more, draws)}"
    if kind == "card" and luhn_ok(value):
        body = same_shape(value[:-1] + more, draws)
        return next(body + str(d) for d in range(10) if luhn_ok(body + str(d)))
    if kind == "initial":
        # Too few for free ones to be left: the alphabet is turned, so that different initials still differ.
        near = look_alikes(value)
        turn = 1 + Draws(key, kind).below(max(len(near) - 1, 1))
        return near[(near.index(value) + turn) % len(near)]
    if identity(kind) == "name":
        return made_up_name(kind, value, attempt, draws)
    return same_shape(value + more, draws)


def in_script_of(original: str, character: str) -> str:
    """A digit from 0 to 9 as the original digit's script writes it; other characters stay."""
    if original.isascii() or not character.isdecimal():
        return character
    return chr(ord(original) - unicodedata.decimal(original) + int(character))


def written_like(original: str, kind: str, replacement: str) -> str:
    """A normalised replacement in the original's spelling: its separators and capitals."""
    if kind in ("phone", "card", "social", "iban"):
        characters = iter(re.sub(r"[^0-9A-Za-z]", "", replacement))
        made = [in_script_of(c, next(characters)) if c.isalnum() else c for c in original]
        return "".join([*made, *characters])
    if kind == "secret":
        return replacement
    if original.isupper():
        return replacement.upper()
    return replacement.capitalize() if original[:1].isupper() and kind != "email" else replacement


def replaced(text: str, choices: dict[tuple[str, str], tuple[str, int]], key: str) -> str:
    """The text with every mention replaced.

    ``choices`` gives the form and the attempt for entities that need more than a first draw: names of
    a known gender, and whatever was drawn again. Other names are drawn like surnames.
    """
    made, at = [], 0
    for start, end, kind, value in find(text):
        known_as = identity(kind)
        form, attempt = choices.get((known_as, value), (PLAIN_FORMS.get(known_as, kind), 0))
        other = surrogate(form, value, attempt, key)
        made += [text[at:start], written_like(text[start:end], kind, other)]
        at = end
    return "".join([*made, text[at:]])


MENTIONS = "text_key long, kind string, form string, value string"
DRAWN = "kind string, form string, value string, drawn string, attempt int"
CHOICES = "array<struct<kind string, value string, form string, attempt int>>"
# The form of a name without a known gender.
PLAIN_FORMS = {"name": "surname"}


def mentions_of(docs: DataFrame) -> DataFrame:
    """Distinct entities per text, which is known by its hash: equal texts are treated alike."""
    schema = arrow_schema(MENTIONS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_key, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = {(identity(m.kind), m.kind, m.value) for m in find(text) if m.kind != "initial"}
                if found:
                    yield batch_of_rows([(text_key, *entity) for entity in sorted(found)], schema)

    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_key"), "text")
    return texts.mapInArrow(frugal(run), MENTIONS)


def entities_of(mentions: DataFrame) -> DataFrame:
    """Distinct entities with one form each; a name takes the gender that most texts give it."""
    men, women = (F.count_if(F.col("form") == form) for form in ("given-m", "given-f"))
    by_gender = F.when(men > women, "given-m").when(women > men, "given-f").otherwise(PLAIN_FORMS["name"])
    form = F.when(F.col("kind") == "name", F.col("gendered")).otherwise(F.col("kind"))
    entities = mentions.groupBy("kind", "value").agg(by_gender.alias("gendered"))
    return entities.select("kind", form.alias("form"), "value")


def drawn_again(mentions: DataFrame, key: str) -> DataFrame | None:
    """Entities that need more than a plain first draw, with the form and attempt that gave a free surrogate.

    A surrogate is free when no other entity of its kind drew it and it is not itself a value
    found in the corpus. Each round draws only the entities left without one; the first in order
    of value keeps a contested surrogate. Returns None when plain first draws do for all.
    """
    schema = arrow_schema(DRAWN)
    real = written(entities_of(mentions), "entities")
    taken = real.select("kind", F.col("value").alias("drawn"), F.lit(None).cast("string").alias("owner"))
    left, settled, attempt = real, None, 0
    while True:

        def draw(batches: Iterator[pa.RecordBatch], attempt: int = attempt) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entities = zip(*(c.to_pylist() for c in batch.columns))
                yield batch_of_rows([(k, f, v, surrogate(f, v, attempt, key), attempt) for k, f, v in entities], schema)

        drawn = written(left.mapInArrow(draw, DRAWN), "surrogates")
        claims = taken.withColumn("taken", F.lit(True)).unionByName(
            drawn.select("kind", "drawn", F.col("value").alias("owner"), F.lit(False).alias("taken"))
        )
        free = claims.groupBy("kind", "drawn").agg(F.min("owner").alias("value"), F.max("taken").alias("taken"))
        won = drawn.join(free.where("not taken").select("kind", "drawn", "value"), ["kind", "drawn", "value"], "left_semi")
        left = written(drawn.join(won, ["kind", "value"], "left_anti").select("kind", "form", "value"), "collisions")
        won = written(won, "settled")
        chosen = won if attempt else won.where(F.col("form").startswith("given"))
        settled = chosen if settled is None else settled.unionByName(chosen)
        if left.isEmpty():
            return None if settled.isEmpty() else settled
        taken = taken.unionByName(won.select("kind", "drawn", F.col("value").alias("owner")))
        attempt += 1


def with_surrogates(docs: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """The documents with every found entity in ``text`` replaced; all columns and rows stay.

    Null and empty texts stay as they are, and so do texts without entities. Repeated texts get
    equal replacements. ``key`` decides the surrogates; the same key gives the same ones as long
    as the corpus holds the same entities.
    """
    prepare(docs.sparkSession)
    mentions = written(mentions_of(docs), "mentions")
    again = drawn_again(mentions, key)

    @F.udf("string", useArrow=True)
    def rewrite(text, redrawn):
        choices = {(r["kind"], r["value"]): (r["form"], r["attempt"]) for r in redrawn or []}
        return None if text is None else replaced(text, choices, key)

    if again is None:
        return docs.withColumn("text", rewrite("text", F.lit(None).cast(CHOICES)))
    per_text = (
        mentions.select("text_key", "kind", "value")
        .join(again.select("kind", "value", "form", "attempt"), ["kind", "value"])
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("kind", "value", "form", "attempt")).alias("redrawn"))
    )
    per_text = written(per_text, "redrawn-by-text")
    # Rows travel as one struct, so a column of theirs named like a helper column does no harm.
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key")).join(per_text, "text_key", "left")
    text = rewrite("row.text", "redrawn")
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def surrogate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data and secrets replaced by surrogates."""
    return with_surrogates(read_table(spark, folder, "documents"))
